"""Seeded, exact-size splitting and resampling.

Every draw is a hash of the seed and the row's key, so results do not depend
on input order or partitioning. Sizes are exact: rows are ranked by that hash
(a bucketed exact rank, so a binary label does not put each class in one
task) and cut at a computed count. Counts are global aggregates used as
scalar subqueries, which Spark evaluates once and inlines as constants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.operators.ranking import exact_rank, hash_bucket
from formline.session import stored

KEY = ["league", "season", "date", "team"]


def hash_rank(df: DataFrame, seed: int, key=KEY, by=(), out: str = "_rank", bits: int = 10, purpose: str | None = None) -> DataFrame:
    """1-based position of each row in a seeded random order, within groups ``by``.

    Orders of different ``purpose`` are independent, also with equal seeds: rows
    that were drawn by one order are not bunched together in another.
    """
    salt = int(seed) if purpose is None else f"{purpose} {seed}"
    staged = df.withColumn("_h", F.xxhash64(F.lit(salt), *[F.col(k) for k in key]))
    ranked = exact_rank(staged, list(by), [F.col("_h"), *[F.col(k) for k in key]], hash_bucket(F.col("_h"), bits), out)
    return ranked.drop("_h")


def _scalar(df: DataFrame, expr: Column) -> Column:
    return df.agg(expr).scalar()


def shuffle_rows(df: DataFrame, seed: int = 1, key=KEY, out: str = "pos") -> DataFrame:
    """A seeded uniform permutation: ``pos`` 0..n-1."""
    return hash_rank(df, seed, key, out=out, purpose="shuffle").withColumn(out, F.col(out) - 1)


def random_split(df: DataFrame, train: float = 0.8, seed: int = 1, key=KEY) -> DataFrame:
    """Exactly round(train * n) rows (half to even) get split 'train', the rest 'test'."""
    k = _scalar(df, F.bround(F.count(F.lit(1)) * F.lit(train), 0))
    ranked = hash_rank(df, seed, key)
    return ranked.withColumn("split", F.when(F.col("_rank") <= k, "train").otherwise("test")).drop("_rank")


def _class_quotas(df: DataFrame, label: str, share: float) -> DataFrame:
    """Per class: rows to draw when ceil(share * n) rows are drawn in proportion, by largest remainder."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    total = F.sum("_nc").over(_all())
    target = F.ceil(total * F.lit(share))
    exact = target * F.col("_nc") / total
    staged = counts.withColumn("_target", target).withColumn("_exact", exact).withColumn("_floor", F.floor("_exact"))
    short = F.col("_target") - F.sum("_floor").over(_all())
    order = _all().orderBy((F.col("_exact") - F.col("_floor")).desc(), F.col(label))
    staged = staged.withColumn("_short", short).withColumn("_pos", F.row_number().over(order))
    quota = F.col("_floor") + F.when(F.col("_pos") <= F.col("_short"), 1).otherwise(0)
    return staged.select(label, quota.cast("long").alias("_quota"))


def _all():
    from pyspark.sql import Window

    return Window.partitionBy(F.lit(0))


def stratified_split(df: DataFrame, label: str = "target", test: float = 0.2, seed: int = 42, key=KEY) -> DataFrame:
    """'test' for ceil(test * n) rows drawn per class in proportion (floor or ceiling of the share), else 'train'.

    The quota table has one row per class value, so it is broadcast.
    """
    quotas = _class_quotas(df, label, test)
    ranked = hash_rank(df, seed, key, by=[label])
    joined = ranked.join(F.broadcast(quotas), [label], "left")
    split = F.when(F.col("_rank") <= F.coalesce(F.col("_quota"), F.lit(0)), "test").otherwise("train")
    return joined.withColumn("split", split).drop("_rank", "_quota")


def stratified_folds(df: DataFrame, label: str = "target", k: int = 5, seed: int = 42, key=KEY, out: str = "fold") -> DataFrame:
    """Fold 0..k-1 dealt round-robin in seeded random order within each class."""
    ranked = hash_rank(df, seed, key, by=[label])
    return ranked.withColumn(out, ((F.col("_rank") - 1) % k).cast("int")).drop("_rank")


def class_sizes(df: DataFrame, label: str = "target"):
    """Scalar columns: majority label, minority label, and their sizes (class 0 wins ties)."""
    n0 = F.count_if(F.col(label) == 0)
    n1 = F.count_if(F.col(label) == 1)
    sizes = _scalar(
        df,
        F.struct(
            F.when(n0 >= n1, 0).otherwise(1).alias("maj"),
            F.greatest(n0, n1).alias("n_maj"),
            F.least(n0, n1).alias("n_min"),
        ),
    )
    return sizes["maj"], sizes["n_maj"], sizes["n_min"]


def downsample(df: DataFrame, label: str = "target", seed: int = 1, key=KEY) -> DataFrame:
    """All minority rows plus as many distinct, uniformly drawn majority rows."""
    maj, _, n_min = class_sizes(df, label)
    ranked = hash_rank(df, seed, key, by=[label])
    keep = (F.col(label) != maj) | (F.col("_rank") <= n_min)
    return ranked.filter(keep).drop("_rank")


def upsample(df: DataFrame, label: str = "target", seed: int = 42, key=KEY, out: str = "copies") -> DataFrame:
    """Majority rows once each; the minority replaced by n_majority uniform draws with replacement.

    Each majority row is one draw: its seeded rank j picks minority rank
    hash(seed, j) mod n_minority + 1, so the draws are spread over the
    majority's partitions. Drawn minority rows carry their draw count.
    """
    maj, n_maj, n_min = class_sizes(df, label)
    # Majority and minority both read the ranked rows; rank once.
    ranked = stored(hash_rank(df, seed, key, by=[label]), "ranked_rows")
    majority = ranked.filter(F.col(label) == maj)
    minority = ranked.filter(F.col(label) != maj)
    pick = F.pmod(F.xxhash64(F.lit(int(seed)), F.lit("draw"), F.col("_rank")), n_min) + 1
    draws = majority.select(pick.alias("_rank")).groupBy("_rank").agg(F.count(F.lit(1)).cast("int").alias(out))
    drawn = minority.join(draws, ["_rank"], "inner")
    return majority.withColumn(out, F.lit(1)).unionByName(drawn).drop("_rank")


def expand_copies(df: DataFrame, copies: str = "copies", out: str = "copy") -> DataFrame:
    """One row per copy, numbered 1..copies."""
    return df.withColumn(out, F.explode(F.sequence(F.lit(1), F.col(copies))))
