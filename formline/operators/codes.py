"""Dictionary codes and counts over match rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.functions.calendar import round_number
from formline.operators.ranking import exact_rank, prefix_bucket


def category_codes(df: DataFrame, cols) -> DataFrame:
    """0-based codes of each column's distinct non-null values in binary order; NULL gets -1.

    Output: (column_name, value, code). Values of all columns are stacked and
    de-duplicated in one aggregate; codes come from a bucketed exact rank so a
    column with many values is not numbered in one task.
    """
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])).alias("_kv")
    ).select("_kv.*").distinct()
    present = stacked.filter(F.col("value").isNotNull())
    ranked = exact_rank(present, ["column_name"], ["value"], prefix_bucket(F.col("value"), 2), "code")
    coded = ranked.select("column_name", "value", (F.col("code") - 1).cast("int").alias("code"))
    nulls = stacked.filter(F.col("value").isNull()).select("column_name", "value", F.lit(-1).alias("code"))
    return coded.unionByName(nulls)


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per non-null value of ``col``."""
    return df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def round_completeness(cur: DataFrame) -> DataFrame:
    """Rows and played rows per (league, season, round number); rounds without digits are left out."""
    return (
        cur.withColumn("round_no", round_number("round"))
        .filter(F.col("round_no").isNotNull())
        .groupBy("league", "season", "round_no")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count("result").alias("n_played"))
    )


def class_extremes(df: DataFrame, label: str = "target") -> DataFrame:
    """Majority and minority class of a binary label with their sizes.

    On equal counts class 0 is the majority; a class that never occurs is
    the minority with size 0.
    """
    counts = df.agg(
        F.count_if(F.col(label) == 0).alias("n0"),
        F.count_if(F.col(label) == 1).alias("n1"),
    )
    maj0 = F.col("n0") >= F.col("n1")
    rows = F.array(
        F.struct(F.lit("majority").alias("role"), F.when(maj0, 0).otherwise(1).alias(label),
                 F.when(maj0, F.col("n0")).otherwise(F.col("n1")).alias("n")),
        F.struct(F.lit("minority").alias("role"), F.when(maj0, 1).otherwise(0).alias(label),
                 F.when(maj0, F.col("n1")).otherwise(F.col("n0")).alias("n")),
    )
    return counts.select(F.inline(rows))

CATEGORY_CODES_SQL = """
WITH v AS (
    SELECT DISTINCT 'venue' AS column_name, venue AS value FROM match_log
    UNION SELECT DISTINCT 'opponent', opponent FROM match_log
)
SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INT AS code
FROM v WHERE value IS NOT NULL
UNION ALL SELECT column_name, value, -1 FROM v WHERE value IS NULL
"""
