"""Mixing sources: how many words of each source a training mix takes, and which documents give them.

Each source has a share weight and a size in words. The mix is ``share`` times all sizes;
it is dealt to the sources by weight, but no source gives more than ``most`` times its size:
what is above goes to the others by weight. A source first gives complete epochs (every
document once), then a weighted random part of its documents for the rest: each document
draws an exponential key that is smaller the better the document is (Efraimidis-Spirakis),
and documents are taken in key order until their sizes reach the rest.

Keys are hashes of the id and a seed, so reruns agree. A source is cut into buckets along
its keys, so even one that holds most documents is never sorted by one task. Repeated rows
share a key: they are added up before the sort, and where the rest ends among them, a random
part of them is taken. Null texts have size 0; a null source is a source of its own. An empty
table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formline.llm.storage import stored
from formline.llm.words import words
from formline.operators.ranking import exact_rank

BUCKETS = 4096


def quality_weight(text: Column, size: Column) -> Column:
    """From 0.5 to 1, highest for texts whose words have a usual mean length."""
    mean = F.try_divide(F.length(text), size)
    return F.coalesce(0.5 + 0.5 * F.exp(-F.abs(F.ln(mean / 6.0))), F.lit(0.5))


def keyed(docs: DataFrame, seed: int = 0, weight=quality_weight) -> DataFrame:
    """Add ``mix``: the document's size in words, sampling key, bucket of the key, and a tie-breaker."""
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + F.lit(1)) / F.lit(float(2**53 + 1))
    held = docs.withColumn("mix", F.size(words(F.col("text"))).cast("long"))
    key = -F.ln(uniform) / weight(F.col("text"), F.col("mix"))
    sized = held.withColumn("mix", F.struct(F.col("mix").alias("size"), key.alias("key"), F.xxhash64("text").alias("tie")))
    bucket = F.floor(BUCKETS * (1 - F.exp(-F.col("mix.key")))).cast("int")
    return sized.withColumn("mix", F.struct("mix.size", bucket.alias("bucket"), F.struct("mix.key", "mix.tie").alias("key")))


def source_targets(sizes: DataFrame, weights=(5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target`` to rows (source, source_size).

    ``weights`` repeat over the sources in code point order, null last. The target is the
    smaller of ``most`` times the size and ``level`` times the weight; the level rises as
    long as sources above their limit leave words to the others.
    """
    last = F.lit("\U0010ffff" * 5)
    order = F.coalesce("source", last)
    ranked = exact_rank(sizes.withColumn("_order", order), [], ["_order"], F.substring("_order", 1, 4)).drop("_order")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("rank") - 1) % len(weights) + 1).cast("int"))
    weighed = stored(ranked.select("source", "source_size", weight.alias("weight")), "mix-weights")
    limit = most * F.col("source_size")
    total = share * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        above = limit <= level * F.col("weight")
        n, given, free = weighed.agg(F.count_if(above), F.sum(F.when(above, limit)), F.sum(F.when(~above, F.col("weight")))).first()
        if n == full or not free:
            break
        full, level = n, (total - (given or 0.0)) / free
    return weighed.withColumn("target", F.least(limit, level * F.col("weight"))).drop("weight")


def mix_plan(docs: DataFrame, **targets) -> DataFrame:
    """One row per source: size, target, complete epochs, and where the fractional part ends: the last key and the part of its rows."""
    cells = stored(docs.groupBy("source", "mix.bucket").agg(F.sum("mix.size").alias("words")), "mix-cells")
    planned = source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")), **targets)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    planned = planned.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    planned = stored(planned, "mix-plan")
    up_to = Window.partitionBy("source").orderBy("bucket")
    before = cells.withColumn("before", F.sum("words").over(up_to) - F.col("words")).alias("c")
    same = F.col("c.source").eqNullSafe(F.col("p.source"))
    edge = before.join(planned.alias("p"), same).where("before <= rest and rest < before + words")
    edge = stored(edge.select("c.source", "bucket", "before", "rest"), "mix-edges")
    inside = docs.alias("d").join(edge.alias("e"), F.col("d.source").eqNullSafe(F.col("e.source")) & (F.col("d.mix.bucket") == F.col("e.bucket")))
    alike = inside.groupBy("e.source", "bucket", "before", "rest", "mix.key").agg(F.sum("mix.size").alias("words"), F.count("*").alias("n"))
    in_order = Window.partitionBy("source", "bucket").orderBy("key")
    left = F.col("rest") - F.col("before") - (F.sum("words").over(in_order) - F.col("words"))
    last = alike.withColumn("left", left).where("0 <= left and left < words")
    # Of equal rows as many are taken as come nearest to the rest; a single row, if half of it fits.
    part = F.floor(F.col("n") * F.col("left") / F.col("words") + 0.5) / F.col("n")
    found = last.select("source", "bucket", F.col("key").alias("last"), part.alias("part"))
    plan = planned.alias("p").join(found.alias("f"), F.col("p.source").eqNullSafe(F.col("f.source")), "left")
    return stored(plan.select("p.source", "source_size", "target", "epochs", "bucket", "last", "part"), "mix-plan")


def with_times(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Join the plan to keyed documents as ``plan`` and add ``times``, how often the mix holds each document."""
    whole = plan.select(F.col("source").alias("_source"), F.struct("source_size", "target", "epochs", "bucket", "last", "part").alias("plan"))
    draw = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << 30)) / (1 << 30)
    joined = docs.withColumn("_draw", draw).join(whole, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    mine, edge = F.col("mix.bucket"), F.col("plan.bucket")
    at_last = (F.col("mix.key") == F.col("plan.last")) & (F.col("_draw") < F.col("plan.part"))
    extra = F.coalesce((mine < edge) | ((mine == edge) & ((F.col("mix.key") < F.col("plan.last")) | at_last)), F.lit(False))
    return joined.withColumn("times", (F.col("plan.epochs") + extra.cast("long")).cast("int")).drop("_draw")


def mix(docs: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """The documents of the mix with the columns of ``docs``; one taken twice comes in two rows."""
    packed = docs.select("doc_id", "source", "text", F.struct("*").alias("row"))
    plan = mix_plan(stored(keyed(docs.select("doc_id", "source", "text"), seed).drop("text"), "mix-keys"), **targets)
    chosen = with_times(keyed(packed, seed), plan).where("times > 0")
    return chosen.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, source target and words taken of every document in a mix of 150% of the corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    sized = stored(keyed(docs).drop("text"), "mix-keys")
    taken = F.col("mix.size") * F.col("times")
    return with_times(sized, mix_plan(sized)).select(
        "doc_id", F.col("mix.size").alias("size"), F.col("plan.source_size").alias("source_size"), F.col("plan.target").alias("target"), taken.alias("taken"), "source", "times"
    )
