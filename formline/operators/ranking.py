"""Exact, gapless ranks without putting a whole group into one task.

A plain ``row_number()`` over a window partitioned by a few values (a binary
label, one large league-season) sorts each value's rows in a single task.
Here the order is cut into buckets by a column that is monotone in the sort
order; each (group, bucket) is numbered in its own task, and bucket offsets
come from a small count table with a running sum. The result equals
``row_number()`` over the whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formline.session import stored


def hash_bucket(h: Column, bits: int = 10) -> Column:
    """Top ``bits`` bits of a 64-bit hash, monotone in the hash's signed order within a bucket."""
    return F.shiftrightunsigned(h, 64 - bits)


def prefix_bucket(c: Column, chars: int = 2) -> Column:
    """Leading characters of a string; monotone in binary string order."""
    return F.substring(c, 1, chars)


def exact_rank(
    df: DataFrame,
    partition_cols,
    order_cols,
    bucket: Column,
    out: str = "rank",
) -> DataFrame:
    """Add ``out`` = 1-based row number of each row in its group, ordered by ``order_cols``.

    ``bucket`` must be non-decreasing along ``order_cols`` inside a group.
    """
    partition_cols = list(partition_cols)
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*partition_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*partition_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0))).drop("_n")
    local = Window.partitionBy(*partition_cols, "_bucket").orderBy(*order_cols)
    numbered = b.withColumn("_local", F.row_number().over(local))
    joined = numbered.join(offsets, [*partition_cols, "_bucket"], "inner")
    return joined.withColumn(out, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_bucket", "_local", "_offset"
    )


def range_rank(df: DataFrame, order_cols, out: str = "rank") -> DataFrame:
    """Add ``out`` = 0-based position of each row in the order of ``order_cols``.

    Spark samples the order and deals the rows into ranges of about equal size,
    whatever their values have in common. Each range is sorted by its own task
    and stored, as ranges are sampled anew by every run; the rows before a range
    come from a count per range.
    """
    rows_of_a_range = 33  # bits that monotonically_increasing_id gives to a row's place in its partition
    placed = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols).withColumn("_at", F.monotonically_increasing_id())
    placed = stored(placed, "ordered_rows").withColumn("_range", F.shiftright("_at", rows_of_a_range))
    counts = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # One row per range, and ranges are as many as shuffle partitions.
    joined = placed.join(F.broadcast(offsets), ["_range"], "inner")
    return joined.withColumn(out, F.col("_before") + F.col("_at") - F.shiftleft("_range", rows_of_a_range)).drop("_range", "_before", "_at")
