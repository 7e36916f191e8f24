"""Keeping stored tables current: the match log upsert and the incremental feature refresh."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formline.plans.features import FEATURE_COLUMNS, FEATURE_KEY, build_features
from formline.session import stored
from formline.sources.schemas import MATCH_LOG
from formline.sources.versioned import VersionedTable

LOG_KEY = ["league", "season", "team", "date"]


def match_log_table(spark: SparkSession, root: str) -> VersionedTable:
    """The match log keyed by (league, season, team, date), latest scrape winning, partitioned by season."""
    return VersionedTable(spark, root, MATCH_LOG, LOG_KEY, "scraped_at", ["season"])


BATCH_DAYS = 7
"""Rows scraped in the same week (counted from 1970-01-01) arrive as one batch."""


def scrape_batches(log: DataFrame, days: int = BATCH_DAYS) -> DataFrame:
    """Batch number of each row: the scrape-time window of ``days`` days it falls in."""
    day = F.datediff(F.to_date("scraped_at"), F.lit("1970-01-01").cast("date"))
    return log.withColumn("_batch", F.floor(day / days).cast("long"))


def batch_ids(log: DataFrame) -> list[tuple[int, int]]:
    """The weeks present, oldest first, each with an id of its present rows.

    A week that has got more rows since it was merged has a new id and is merged again,
    which changes nothing for the rows that were there.
    """
    rows = F.sum(F.xxhash64(*log.columns).cast("decimal(38,0)")).alias("rows")
    weeks = scrape_batches(log).groupBy("_batch").agg(F.count("*").alias("n"), rows)
    return [tuple(r) for r in weeks.select("_batch", F.xxhash64("_batch", "n", "rows")).orderBy("_batch").collect()]


def upsert_batches(spark: SparkSession, log: DataFrame, root: str) -> VersionedTable:
    """Apply the log week by week, in scrape order, to the stored table; weeks merged with the same rows are skipped."""
    table = match_log_table(spark, root)
    staged = scrape_batches(log)
    for week, b in batch_ids(log):
        table.merge(staged.filter(F.col("_batch").eqNullSafe(F.lit(week))).drop("_batch"), b)
    return table


class FeatureVersions:
    """Stored features by league-season, each in one version per refresh that touched it; readers get the newest.

    A refresh adds one folder with the league-seasons that it covers, however many these are.
    """

    def __init__(self, spark: SparkSession, root: str):
        version = T.StructField("version", T.LongType())
        season = [T.StructField("league", T.LongType()), T.StructField("season", T.IntegerType())]
        features = [
            *season,
            T.StructField("round", T.IntegerType()),
            T.StructField("date", T.DateType()),
            *[T.StructField(c, T.StringType()) for c in ["team", "opponent", "venue", "result"]],
            *[T.StructField(c, T.DoubleType()) for c in ["sh_diff", "sot_diff", "gf_diff", "ga_diff", "xg_diff", "xga_diff", "poss_diff"]],
            *[T.StructField(c, T.IntegerType()) for c in ["unbeaten_streak_diff", "last_season_rank", "promoted_matchup", "target"]],
        ]
        self.rows = VersionedTable(spark, os.path.join(root, "rows"), T.StructType([*features, version]), FEATURE_KEY, None, ["version"])
        self.covered = VersionedTable(spark, os.path.join(root, "covered"), T.StructType([*season, version]), ["league", "season"], None, ["version"])

    def committed(self, batch_id: int) -> bool:
        return self.covered.committed(batch_id)

    def replace(self, rows: DataFrame, covered: DataFrame, batch_id: int) -> None:
        """Make ``rows`` the features of the ``covered`` league-seasons; it counts once their list is stored, after the rows."""
        version = F.lit((self.covered.read().agg(F.max("version")).first()[0] or 0) + 1)
        self.rows.replace_partitions(rows.withColumn("version", version), batch_id)
        self.covered.replace_partitions(covered.withColumn("version", version), batch_id)

    def read(self) -> DataFrame:
        newest = self.covered.read().groupBy("league", "season").agg(F.max("version").alias("version"))
        return self.rows.read().join(newest, ["league", "season", "version"], "left_semi").select(*FEATURE_COLUMNS)


def refresh_features(spark: SparkSession, log: DataFrame, aliases: DataFrame, prior_ranks: DataFrame, root: str) -> FeatureVersions:
    """Keep a stored feature table equal to the features of the stored log, batch by batch.

    A batch touches some league-seasons. Their features and those of the
    following season (whose last-season ranks they feed) are recomputed from
    the current log of the touched leagues and replace only those league-seasons.
    """
    logs = match_log_table(spark, os.path.join(root, "match_log"))
    feats = FeatureVersions(spark, os.path.join(root, "features"))
    staged = scrape_batches(log)
    for week, b in batch_ids(log):
        if feats.committed(b):
            continue
        batch = staged.filter(F.col("_batch").eqNullSafe(F.lit(week))).drop("_batch")
        logs.merge(batch, b)
        touched = stored(batch.select("league", "season").distinct(), "touched_seasons")
        affected = touched.unionByName(touched.select("league", (F.col("season") + 1).alias("season"))).distinct()
        # Features are built of the latest scrapes, so replaced ones may be among the rows.
        current = logs.versions().join(touched.select("league").distinct(), ["league"], "left_semi")
        fresh = build_features(current, aliases, prior_ranks).join(affected, ["league", "season"], "left_semi")
        feats.replace(fresh, affected, b)
    return feats
