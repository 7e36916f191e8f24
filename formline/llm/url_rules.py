"""URL rules: a list of hosts and paths to allow or block, matched against every page's address.

An entry fits its host and all subdomains, for paths that start with its own; the longest
entry wins. Each address is turned into the canonical entries that would fit it (every parent
domain with every path prefix of a length that the list has). A blocked Bloom filter of
the list drops nearly all of them, and an exact hash join removes its false positives.
The filter's size is fixed by parameter whatever the list's length, so it can be broadcast.

An address that is null or has no ``://`` has neither host nor path, and no entry fits it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Addresses that the crawl may use and those it must leave out, as (entry, verdict).
CRAWL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)

#: Blocks of the Bloom filter (64 bits each, 3 set by an entry): 512 KB in all.
BLOCKS = 1 << 16
BITS_PER_ENTRY = 3


def listing(spark: SparkSession, rules=CRAWL_RULES) -> DataFrame:
    """Rules given in code as a table (rule, verdict)."""
    rows = [F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for rule, verdict in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def host_and_path(url: Column) -> tuple[Column, Column]:
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    lowered = F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(lowered, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def bloom_block(entry: Column) -> Column:
    return F.pmod(F.xxhash64(entry), F.lit(BLOCKS))


def bloom_bits(entry: Column) -> Column:
    """A 64-bit mask with the bits that the entry sets in its block."""
    mask = F.lit(0).cast("long")
    for i in range(BITS_PER_ENTRY):
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(entry, F.lit(i)), F.lit(64))))
    return mask


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Rows (page_id, host, path, rule, verdict) for every page; without a fitting rule, ``default`` holds."""
    rules = rules.where("rule is not null").groupBy("rule").agg(F.min("verdict").alias("verdict"))
    path_at = F.coalesce(F.nullif(F.locate("/", F.col("rule")), F.lit(0)), F.length("rule") + 1)
    lengths = [r[0] for r in rules.select((F.length("rule") - path_at + 1).alias("n")).distinct().collect()]
    bloom = rules.groupBy(bloom_block(F.col("rule")).alias("block")).agg(F.bit_or(bloom_bits(F.col("rule"))).alias("bits"))

    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    parents = F.transform(labels, lambda x, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    long_enough = [F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]
    starts = F.array_compact(F.array(*long_enough)) if lengths else F.array().cast("array<string>")
    fitting = F.flatten(F.transform(parents, lambda h: F.transform(starts, lambda p: F.concat(h, p))))
    # The null entry keeps pages without any fitting rule.
    asked = judged.withColumn("entry", F.explode(F.array_union(fitting, F.array(F.lit(None).cast("string")))))
    asked = asked.withColumn("block", bloom_block(F.col("entry")))
    possible = asked.join(F.broadcast(bloom), "block", "left").where(
        F.col("entry").isNull() | (F.col("bits").bitwiseAND(bloom_bits(F.col("entry"))) == bloom_bits(F.col("entry")))
    )
    hits = possible.select("page_id", "host", "path", "entry").join(rules, F.col("entry") == F.col("rule"), "left")
    best = F.max(F.when(F.col("rule").isNotNull(), F.struct(F.length("rule").alias("n"), "rule", "verdict")))
    # Equal rows have equal verdicts: they are counted, judged once and told apart again.
    found = hits.groupBy("page_id", "host", "path").agg(best.alias("best"), F.count_if(F.col("entry").isNull()).alias("copies"))
    return found.select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"), F.explode(F.sequence(F.lit(1).cast("long"), "copies"))
    ).drop("col")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the crawl rules let each page's address pass."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, listing(spark))
