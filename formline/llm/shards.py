"""Sharding by extendible hashing: every shard is a hash prefix, and only overfull ones split on another bit.

Rows hash to 64 bits. All start in shards of a few leading bits; a shard above the byte limit
splits in two on its next bit, again and again. The first 40 bits come from the row's
content, the others from its place in a stored table, so that even many equal rows part. A
single row above the limit gets a shard of its own.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.llm.storage import stored

CONTENT_BITS = 40

#: Bits by which one pass over the rows can deepen a shard.
STEP = 7


def assign_shards(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Rows (doc_id, n_bytes, shard, shard_bytes); ``shard`` is a string of bits. Null texts have no bytes but get a shard."""
    content = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - CONTENT_BITS)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = stored(docs.select("doc_id", n_bytes.alias("n_bytes"), content.alias("content"), F.monotonically_increasing_id().alias("place")), "shard-rows")
    bits = F.shiftleft("content", 64 - CONTENT_BITS).bitwiseOR(F.shiftrightunsigned(F.xxhash64("place"), CONTENT_BITS))
    open_rows = rows.select("doc_id", "n_bytes", F.lpad(F.bin(bits), 64, "0").alias("bits"))
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    depth = max(1, math.ceil(math.log2(max(1, total) / max_bytes)))
    done = []
    while True:
        # Sizes of the finest prefixes of this pass give those of all shorter ones without reading the rows again.
        deepest = min(64, depth + STEP)
        cells = open_rows.withColumn("cell", F.substring("bits", 1, deepest))
        sizes = stored(cells.groupBy("cell").agg(F.sum("n_bytes").alias("n"), F.count("*").alias("n_rows")), "shard-sizes")
        prefixes = sizes.withColumn("shard", F.explode(F.transform(F.sequence(F.lit(depth), F.lit(deepest)), lambda d: F.substring("cell", F.lit(1), d))))
        totals = prefixes.groupBy("shard").agg(F.sum("n").alias("shard_bytes"), F.sum("n_rows").alias("n_rows"))
        fits = (F.col("shard_bytes") <= max_bytes) | (F.col("n_rows") == 1) | (F.length("shard") == 64)
        fitting = prefixes.select("cell", "shard").join(totals.where(fits).drop("n_rows"), "shard")
        directory = stored(fitting.groupBy("cell").agg(F.min_by(F.struct("shard", "shard_bytes"), F.length("shard")).alias("found")), "shard-directory")
        done.append(cells.join(directory, "cell").select("doc_id", "n_bytes", "found.shard", "found.shard_bytes"))
        if sizes.join(directory, "cell", "left_anti").isEmpty():
            break
        open_rows = stored(cells.join(directory, "cell", "left_anti").drop("cell"), "shard-rows")
        depth = deepest + 1
    return functools.reduce(DataFrame.unionByName, done)


def write_shards(docs: DataFrame, path: str, max_bytes: int) -> None:
    """Write ``docs`` as Parquet under ``path``, a folder for each shard; a column ``shard`` of theirs is left out.

    Rows meet their shard by a key of their own, so repeated and missing ids are no exception to the limit.
    """
    rows = stored(docs.drop("shard").select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "keyed-rows")
    shards = assign_shards(rows.select(F.col("key").alias("doc_id"), "row.text"), max_bytes).select(F.col("doc_id").alias("key"), "shard")
    rows.join(shards, "key").select("row.*", "shard").repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str, max_bytes: int = 32 << 20) -> DataFrame:
    """The shard of every document, with shards of at most 32 MB of text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return assign_shards(docs, max_bytes)
