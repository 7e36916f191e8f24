"""Summaries of hyper-parameter search results recorded per (search, candidate, fold)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARAMS = [
    "family",
    "n_estimators",
    "max_depth",
    "min_samples_split",
    "min_samples_leaf",
    "max_features",
    "learning_rate",
    "subsample",
]


def cv_results(folds: DataFrame, run: str = "run_id") -> DataFrame:
    """Mean train and validation score per candidate, with its rank in the search.

    Means are compared after rounding to 12 decimals, so candidates whose
    scores differ only by float noise tie; ties share the lowest rank.
    """
    present = [p for p in PARAMS if p in folds.columns]
    agg = folds.groupBy(run, "candidate").agg(
        *[F.first(p, ignorenulls=True).alias(p) for p in present],
        F.count(F.lit(1)).cast("int").alias("n_folds"),
        F.avg("train_score").alias("mean_train_score"),
        F.avg("test_score").alias("mean_test_score"),
    )
    w = Window.partitionBy(run).orderBy(F.round("mean_test_score", 12).desc())
    return agg.withColumn("rank_test_score", F.rank().over(w).cast("int"))


def top_candidates(results: DataFrame, k: int = 5, run: str = "run_id") -> DataFrame:
    """The ``k`` best candidates of each search by rank, then candidate number."""
    w = Window.partitionBy(run).orderBy("rank_test_score", "candidate")
    return results.withColumn("pos", F.row_number().over(w).cast("int")).filter(F.col("pos") <= k)


def overfit_gap(results: DataFrame) -> DataFrame:
    """Mean train score minus mean validation score; large gaps flag overfitting."""
    return results.withColumn("gap", F.col("mean_train_score") - F.col("mean_test_score"))

CV_LEADERBOARD_SQL = """
WITH g AS (
    SELECT run_id, candidate, any_value(family) AS family, any_value(n_estimators) AS n_estimators,
        max(max_depth) AS max_depth, max(min_samples_leaf) AS min_samples_leaf,
        count(*)::INT AS n_folds, avg(train_score) AS mean_train_score, avg(test_score) AS mean_test_score
    FROM search_folds GROUP BY run_id, candidate
)
SELECT g.*, (1 + (SELECT count(*) FROM g h WHERE h.run_id = g.run_id
                  AND round(h.mean_test_score, 12) > round(g.mean_test_score, 12)))::INT AS rank_test_score
FROM g
"""

TOP_CANDIDATES_SQL = f"""
WITH lb AS ({CV_LEADERBOARD_SQL})
SELECT * FROM (
    SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY rank_test_score, candidate)::INT AS pos,
        candidate, n_estimators, max_depth, mean_train_score, mean_test_score, rank_test_score
    FROM lb
) WHERE pos <= 5
"""

SEARCH_OVERFIT_GAP_SQL = f"""
WITH lb AS ({CV_LEADERBOARD_SQL})
SELECT run_id, candidate, max_depth, min_samples_leaf, mean_train_score - mean_test_score AS gap FROM lb
"""


def search_cost(fits: DataFrame) -> DataFrame:
    """Finished fits and their seconds per search, for each model family; a fit logged repeatedly counts once."""
    seconds = (F.unix_micros(F.col("finished_at").cast("timestamp")) - F.unix_micros(F.col("started_at").cast("timestamp"))) / 1e6
    once = fits.dropDuplicates(["fit_id"]).withColumn("seconds", F.when(F.col("finished_at") >= F.col("started_at"), seconds))
    totals = once.groupBy("family").agg(
        F.countDistinct("run_id").alias("searches"), F.count("seconds").alias("finished_fits"), F.avg("seconds").alias("seconds_per_fit"), F.sum("seconds").alias("total")
    )
    return totals.select(
        "family",
        "searches",
        "finished_fits",
        (F.col("finished_fits") / F.col("searches")).alias("fits_per_search"),
        "seconds_per_fit",
        (F.coalesce("total", F.lit(0.0)) / F.col("searches")).alias("seconds_per_search"),
    )


SEARCH_COST_SQL = """
WITH fits AS (
    SELECT DISTINCT fit_id, family, run_id, started_at,
           CASE WHEN finished_at >= started_at THEN epoch_us(finished_at) - epoch_us(started_at) END / 1e6 AS seconds
    FROM search_fits
)
SELECT family, count(DISTINCT run_id) AS searches, count(seconds) AS finished_fits,
       count(seconds) / count(DISTINCT run_id) AS fits_per_search, avg(seconds) AS seconds_per_fit,
       coalesce(sum(seconds), 0) / count(DISTINCT run_id) AS seconds_per_search
FROM fits GROUP BY family
"""
