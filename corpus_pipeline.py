"""From raw documents to token ids: toxic documents, boilerplate lines and near copies go, sources are mixed, texts are encoded.

Each stage takes (spark, docs, sf_dir) and returns the documents for the next one; the last
returns token ids with the text decoded from them. Between stages the documents are written
as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.llm.boilerplate import remove_shared_lines
from formline.llm.bpe import encode, vocabulary_source
from formline.llm.mixing import mix
from formline.llm.near_duplicates import near_duplicates
from formline.llm.storage import stored
from formline.llm.toxicity import fit_severity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the severity model doesn't grade as toxic."""
    model = fit_severity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return model.score(docs).where(~F.col("toxic")).select("row.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many sites share; ``n_chars`` follows the text."""
    cleaned = remove_shared_lines(docs).select("row.*")
    return cleaned.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id.

    Rows are told apart by a key of their own, as ids can be missing or repeated.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "keyed-rows")
    groups = near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text")).select(F.col("doc_id").alias("key"), "component_id")
    order = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row.doc_id", F.xxhash64("row.text").alias("digest"), "key")
    first = rows.select("key", order.alias("order")).join(groups, "key").groupBy("component_id").agg(F.min("order").alias("order"))
    # What stays grows with the corpus, so its list is never broadcast.
    return rows.join(first.select("order.key").hint("merge"), "key", "left_semi").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the training mix takes them."""
    return mix(docs)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    tokens = encode(docs.withColumn("digest", F.xxhash64(F.coalesce("text", F.lit("")))), vocabulary_source(), decoded=True)
    exact = F.xxhash64("text") == F.col("digest")
    return tokens.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"), exact.alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near-duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
