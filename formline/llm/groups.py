"""Buckets of candidates dealt to tasks, and connected components of links."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.llm.storage import stored


def packed(members: DataFrame, pack: int, block: int) -> DataFrame:
    """Rows (bucket, id) of buckets with two members or more, with the task that compares them.

    Small buckets share a ``task`` of about ``pack`` rows. A bucket above ``block`` rows is cut
    into blocks, and each pair of blocks is a task, so no task holds more than two blocks
    and every two members still meet. There ``side`` tells the blocks apart (0 and 1);
    elsewhere it is null, and all members are to be compared.
    """
    sizes = stored(members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket-sizes")
    tasks = max(1, math.ceil((sizes.agg(F.sum("n")).first()[0] or 0) / pack))
    blocks = F.ceil(F.col("n") / block).cast("long")
    own = F.pmod(F.xxhash64("id"), blocks)
    placed = members.join(sizes, "bucket").withColumn("own", own)
    dealt = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    task = F.when(blocks == 1, F.pmod(F.xxhash64("bucket"), F.lit(tasks))).otherwise(F.xxhash64("bucket", low, high))
    return dealt.select("bucket", "id", task.alias("task"), F.when(low != high, (F.col("own") == high).cast("int")).alias("side"))


def components(links: DataFrame) -> DataFrame:
    """Rows (id, component) for links (a, b): the smallest id that each linked id can reach, for all but that id itself.

    Alternates two steps that hang every id below the smallest neighbour until nothing
    moves; the rounds grow with the logarithm of the longest chain of links.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = stored(ordered.distinct(), "links"), None
    while True:
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        both = edges.union(edges.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "least-neighbours")
        large = stored(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "links")
        nearest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(nearest, "a").select(F.col("b").alias("a"), "m").union(nearest).where("a <> m")
        edges, before = stored(small.select("a", F.col("m").alias("b")).distinct(), "links"), state
