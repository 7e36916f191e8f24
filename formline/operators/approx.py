"""Mergeable sketches: approximate quantiles and distinct counts.

``percentile_approx`` and ``approx_count_distinct`` keep fixed-size
partial states that combine map-side, so their cost per group does not
depend on the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot(df: DataFrame, keys, cols, name: str = "measure", value: str = "value") -> DataFrame:
    """Long form: one row per key and column, with the column's name and its value as double."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols])
    return df.select(*keys, F.inline(pairs))


def approx_quantiles(
    long: DataFrame,
    keys,
    qs,
    value: str = "value",
    accuracy: int = 10000,
    with_count: bool = False,
) -> DataFrame:
    """Approximate quantiles ``qs`` of ``value`` per group; groups without values are absent.

    With accuracy A the rank error is at most n / A.
    """
    qs = [float(q) for q in qs]
    aggs = [F.percentile_approx(value, qs, accuracy).alias("_qv"), F.count(value).alias("n")]
    g = long.groupBy(*keys).agg(*aggs).filter(F.col("n") > 0)
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_qv").alias("value"))
    out = g.select(*keys, "n", F.inline(pairs))
    cols = [*keys, "q", "value"] + (["n"] if with_count else [])
    return out.select(*cols)


def approx_distinct(df: DataFrame, keys, col: str, rsd: float = 0.01, out: str = "n_distinct") -> DataFrame:
    """HyperLogLog++ estimate of the distinct values of ``col`` per group, as double."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(col, rsd).cast("double").alias(out))
