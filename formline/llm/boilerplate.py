"""Line dedup: removing lines that many distinct sites share.

Every line is hashed, and a HyperLogLog sketch per hash counts the sites that use it;
sketches merge in the aggregation, so a line on every page costs no more than a rare one.
Lines whose estimate is near the limit get an exact count. A document made up mostly of
such lines may be a copy of a whole text, which is for near-duplicate removal to judge. So a
shared line counts as boilerplate if many sites have it in other documents too, or if most of
its documents are others; it then goes from every document, copies and short pages included.
Only a document of which nothing would remain stays as it is. Blank lines stay. A null text
stays null; lines of documents without a site count for no site but are removed like others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.llm.storage import stored
from formline.llm.words import SPACES

#: log2 of the sketches' registers, and the share by which an estimate may be off: 4 standard errors.
SKETCH_BITS = 10
MARGIN = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)


def line_hash(line: Column) -> Column:
    """Hash of a line without the white space around it; null for a blank one."""
    body = F.btrim(line, F.lit(SPACES))
    return F.when(body != "", F.xxhash64(body))


def line_hashes(text: Column) -> Column:
    return F.array_compact(F.transform(F.split(text, "\n"), line_hash))


def shared_lines(docs: DataFrame, min_sites: int, site: str = "source") -> DataFrame:
    """Hashes of the lines found on ``min_sites`` distinct sites or more."""
    lines = docs.select(F.col(site).alias("site"), F.explode(F.array_distinct(line_hashes(F.col("text")))).alias("line"))
    spread = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.coalesce("site", F.lit("")), F.lit(SKETCH_BITS))).alias("sites"))
    # A missing site is counted as one more here, so the lower bound leaves room for it.
    spread = stored(spread.where(F.col("sites") >= min_sites * (1 - MARGIN)), "line-spread")
    clear = F.col("sites") > (min_sites + 1) * (1 + MARGIN)
    near = lines.join(spread.where(~clear), "line", "left_semi").groupBy("line", "site").agg(F.lit(1))
    exact = near.groupBy("line").agg(F.count("site").alias("sites")).where(F.col("sites") >= min_sites)
    return stored(spread.where(clear).select("line").union(exact.select("line")), "shared-lines")


def boilerplate_lines(docs: DataFrame, min_sites: int, max_share: float) -> DataFrame:
    """Rows (key, found) for ``docs`` of (key, site, text): the hashes of the boilerplate lines in each text that has any."""
    shared = shared_lines(docs, min_sites, "site")
    placed = F.transform(F.split("text", "\n"), lambda x: F.struct(line_hash(x).alias("line"), F.length(x).alias("chars")))
    lines = docs.select("key", "site", F.length("text").alias("size"), F.posexplode(placed).alias("at", "place"))
    held = lines.select("key", "site", "size", "at", "place.*").join(shared, "line")
    # Rows alike in all columns have one key, so their places are a set.
    texts = held.groupBy("key").agg(F.first("site").alias("site"), F.first("size").alias("size"), F.collect_set(F.struct("line", "at", "chars")).alias("places"))
    texts = stored(texts, "shared-places")
    chars = F.aggregate("places", F.lit(0).cast("long"), lambda total, x: total + x.chars)
    each = F.explode(F.array_distinct("places.line")).alias("line")
    marked = texts.select("site", (chars <= max_share * F.col("size")).alias("mixed"), each)
    by_site = marked.groupBy("line", "site").agg(F.count("*").alias("n"), F.count_if("mixed").alias("n_mixed"))
    by_line = by_site.groupBy("line").agg(F.sum("n").alias("n"), F.sum("n_mixed").alias("n_mixed"), F.count(F.when(F.col("n_mixed") > 0, F.col("site"))).alias("sites"))
    boilerplate = stored(by_line.where((F.col("sites") >= min_sites) | (2 * F.col("n_mixed") > F.col("n"))).select("line"), "boilerplate-lines")
    return stored(texts.select("key", each).join(boilerplate, "line").groupBy("key").agg(F.collect_set("line").alias("found")), "document-lines")


def remove_shared_lines(docs: DataFrame, min_sites: int = 10, max_share: float = 0.5, site: str = "source") -> DataFrame:
    """``docs`` with shared lines cut from ``text``, as rows (row, n_lines, n_removed); ``row`` has the input's columns.

    Documents with more than ``max_share`` of their text in shared lines may be copies and don't tell
    which of these lines are boilerplate. With 1 every document tells, and a text may become empty.
    """
    key = lambda row: F.xxhash64(row("doc_id"), row(site), row("text"))
    found = boilerplate_lines(docs.select(key(F.col).alias("key"), F.col(site).alias("site"), "text"), min_sites, max_share)
    # Documents that hold shared lines grow with the corpus, so their list is never broadcast; texts are shuffled once.
    found = found.toDF("_key", "_found").hint("merge")
    joined = docs.select(F.struct("*").alias("row")).join(found, key(lambda name: F.col("row")[name]) == F.col("_key"), "left")
    text = F.col("row.text")
    split = F.split(text, "\n")
    left = F.when(F.col("_found").isNull(), split).otherwise(
        F.filter(split, lambda x: ~F.coalesce(F.array_contains("_found", line_hash(x)), F.lit(False)))
    )
    held = joined.withColumns({"_n": F.coalesce(F.size(split), F.lit(0)), "_left": left})
    rest = F.array_join("_left", "\n")
    cut = (F.btrim(rest, F.lit(SPACES)) != "") | F.lit(max_share >= 1)
    return held.select(
        F.col("row").withField("text", F.when(cut, rest).otherwise(text)).alias("row"),
        F.when(text.isNull(), 0).otherwise(F.col("_n")).alias("n_lines"),
        F.when(cut, F.col("_n") - F.size("_left")).otherwise(0).alias("n_removed"),
    )


def site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten sites or more share."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return remove_shared_lines(docs).select("row.doc_id", "n_lines", "n_removed", "row.text")
