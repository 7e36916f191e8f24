"""Current rows of a scraped log and the audit of the rows they replaced.

A key may be scraped several times; the row with the latest ``scraped_at``
is the current one. Rows equal in key and ``scraped_at`` are exact copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from formline.sources.sql_fragments import CURRENT_CLUBS, CURRENT_ROWS

MATCH_KEY = ("league", "season", "team", "date")


def current_rows(
    df: DataFrame,
    key=MATCH_KEY,
    order: str = "scraped_at",
    cluster_by=None,
) -> DataFrame:
    """Keep the latest row of each key.

    ``row_number() = 1`` lets Spark insert a partial per-key limit before the
    shuffle, so repeated scrapes are thinned map-side. ``cluster_by`` names a
    prefix of the key to partition on when a later window groups by that
    prefix, so both windows share one exchange.
    """
    key = list(key)
    part = key if cluster_by is None else list(cluster_by) + [k for k in key if k not in cluster_by]
    w = Window.partitionBy(*part).orderBy(F.col(order).desc())
    if cluster_by is not None:
        df = df.repartition(*cluster_by)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def superseded_rows(df: DataFrame, key=MATCH_KEY, order: str = "scraped_at") -> DataFrame:
    """Scrapes of a key that are not current ('superseded'), and current rows stored twice ('repeat').

    Counting exact copies is an aggregate with a map-side combine; the latest
    scrape per key is a window over the already-collapsed rows.
    """
    key = list(key)
    counted = df.groupBy(*key, order).agg(F.count(F.lit(1)).alias("n"))
    latest = F.max(order).over(Window.partitionBy(*key))
    marked = counted.withColumn("_latest", latest)
    return (
        marked.withColumn(
            "kind",
            F.when(F.col(order) < F.col("_latest"), "superseded").when(F.col("n") > 1, "repeat"),
        )
        .filter(F.col("kind").isNotNull())
        .select(*key, order, "kind", "n")
    )

SUPERSEDED_ROWS_SQL = """
WITH c AS (
    SELECT league, season, team, date, scraped_at, count(*) AS n FROM match_log GROUP BY ALL
),
m AS (SELECT *, max(scraped_at) OVER (PARTITION BY league, season, team, date) AS latest FROM c)
SELECT league, season, team, date, scraped_at,
    CASE WHEN scraped_at < latest THEN 'superseded' ELSE 'repeat' END AS kind, n
FROM m WHERE scraped_at < latest OR n > 1
"""

FIRST_MATCH_PER_TEAM_SEASON_SQL = f"""
WITH {CURRENT_ROWS}
SELECT league, season, team, date, opponent, venue, result FROM (
    SELECT *, row_number() OVER (PARTITION BY league, season, team ORDER BY date) AS r FROM current
) WHERE r = 1
"""

ROUND_COMPLETENESS_SQL = f"""
WITH {CURRENT_ROWS}
SELECT league, season, try_cast(regexp_extract(round, '(\\d+)', 1) AS INTEGER) AS round_no,
    count(*) AS n_rows, count(result) AS n_played
FROM current WHERE round_no IS NOT NULL GROUP BY ALL
"""

PARSE_CALENDAR_SQL = f"""
WITH {CURRENT_ROWS},
p AS (
    SELECT *, CASE WHEN regexp_matches(date, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN try_cast(date AS DATE) END AS match_date
    FROM current
)
SELECT league, season, team, date,
    try_cast(regexp_extract(round, '(\\d+)', 1) AS INTEGER) AS round_no,
    match_date,
    try_cast(regexp_extract(time, '(\\d{{2}}):\\d{{2}}', 1) AS INTEGER) AS hour,
    isodow(match_date) - 1 AS day_code
FROM p
"""

ORDER_MATCHES_SQL = f"""
WITH {CURRENT_ROWS}
SELECT (row_number() OVER (ORDER BY team ASC NULLS LAST, season ASC NULLS LAST, date ASC NULLS LAST,
                                  league ASC NULLS LAST) - 1) AS row_no,
    league, season, team, date, opponent, venue, result
FROM current
"""
