"""Filter interaction audit: what each filter of a chain removes, for every order of the filters.

After some filters have run, the documents left depend only on which filters those were, not on
their order. So the states of a chain are the subsets of its filters, a lattice in which every
order is a path and every edge applies one filter. One pass over the documents counts those that
each state leaves. The steps of all orders are then read from the lattice's edges, and a filter's
Shapley value weighs the removals on its edges by the number of orders that use them: orders
reaching the edge's start times orders leaving its end.

Texts are judged whole. A null text counts as empty and a null source as an empty name. Rows that
repeat an id and its text are both judged, and neither is a copy of the other; a row without an id
is no copy either. Documents without labels count as neither good nor toxic, and labels that
contradict each other count with the larger value. No documents give no rows.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.llm.words import once, words

SYMBOLS = "#$%&*|"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: A: too few words, B: too few distinct words, C: too many capitals, D: holds a symbol, E: copy of an earlier document.
FILTERS = "ABCDE"


def bits(flags: dict[str, Column], filters: str = FILTERS) -> Column:
    """A number with the bit of each filter whose flag is true."""
    return sum((F.when(flag, 1 << filters.index(name)).otherwise(0) for name, flag in flags.items()), F.lit(0))


def text_faults(text: Column, min_words: int = 200, min_distinct_percent: int = 50, max_capitals_percent: int = 2) -> Column:
    """Bits of the filters that a text fails by itself."""
    without = lambda letters: F.length(F.translate(text, letters, ""))

    def judged(sizes: Column) -> Column:
        n, distinct = sizes["n"], sizes["distinct"]
        return bits({
            "A": n < min_words,
            "B": 100 * distinct < min_distinct_percent * n,
            "C": 100 * (F.length(text) - without(CAPITALS)) > max_capitals_percent * F.length(text),
            "D": without(SYMBOLS) < F.length(text),
        })

    return once(once(words(text), lambda w: F.struct(F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("distinct"))), judged)


def failed_filters(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, part, failed): the source of each document and the bits of all filters that it fails."""
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(text, 256))
    judged = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text_faults(text).alias("faults"), digest.alias("digest"))
    # Each text's first document is joined by text and id, so that many copies of one text don't meet in one task.
    first = docs.select("doc_id", digest.alias("digest")).groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.lit(True).alias("first"))
    copied = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return judged.join(first, ["digest", "doc_id"], "left").select("doc_id", "part", (F.col("faults") + bits({"E": copied})).alias("failed"))


def orders_through(n: int) -> dict[tuple[int, int], int]:
    """For each edge (state, filter's bit) of the lattice of ``n`` filters: the orders that apply the filter in that state."""
    states = range(1 << n)
    others = lambda state: [1 << i for i in range(n) if not state >> i & 1]
    reaching, leaving = [1] + [0] * (len(states) - 1), [0] * (len(states) - 1) + [1]
    for state in states:
        for bit in others(state):
            reaching[state | bit] += reaching[state]
    for state in reversed(states):
        for bit in others(state):
            leaving[state] += leaving[state | bit]
    return {(state, bit): reaching[state] * leaving[state | bit] for state in states for bit in others(state)}


def left_in_states(judged: DataFrame, n: int) -> DataFrame:
    """Rows (part, left): for each state of the chain, in order of its bits, the documents that it leaves in a part.

    ``judged`` has (part, failed, good, toxic). It is counted by these before parts are put together,
    so a part costs a few rows however many documents it has.
    """
    sums = ("n", "good", "toxic")
    kinds = judged.groupBy("part", "failed").agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    passing = F.filter(F.sequence(F.lit(0), F.lit((1 << n) - 1)), lambda state: state.bitwiseAND(F.col("failed")) == 0)
    states = kinds.select("part", *sums, F.explode(passing).alias("state")).groupBy("part", "state").agg(*[F.sum(c).alias(c) for c in sums])
    held = states.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("state", F.struct(*sums)))).alias("held"))
    none = F.struct(*[F.lit(0).cast("long").alias(c) for c in sums])
    return held.select("part", F.transform(F.sequence(F.lit(0), F.lit((1 << n) - 1)), lambda s: F.coalesce(F.try_element_at("held", s), none)).alias("left"))


def filter_steps(judged: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, with what the step removes and what it leaves."""
    n, everything = len(filters), (1 << len(filters)) - 1
    at = lambda state: F.get("left", state)
    edges = orders_through(n)
    removals = lambda bit: sum(k * (at(F.lit(s))["n"] - at(F.lit(s | bit))["n"]) for (s, b), k in edges.items() if b == bit)
    parts = left_in_states(judged, n).withColumn("shapley", F.array(*[removals(1 << i) for i in range(n)]))

    every = F.array(*[F.lit("".join(order)) for order in permutations(filters)])
    steps = parts.withColumn("filter_order", F.explode(every)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n))))
    place = lambda step: F.call_function("locate", F.substring("filter_order", step, F.lit(1)), F.lit(filters)) - 1
    bit = lambda step: F.call_function("shiftleft", F.lit(1), place(step))
    before = F.aggregate(F.sequence(F.lit(0), F.col("step") - 1), F.lit(0), lambda state, i: state + F.when(i > 0, bit(i)).otherwise(0))
    steps = steps.withColumns({"bit": bit(F.col("step")), "before": before, "own": place(F.col("step"))})
    start, end = at(F.col("before")), at(F.col("before") + F.col("bit"))
    removed = start["n"] - end["n"]
    failing = at(F.lit(0))["n"] - at(F.col("bit"))["n"]
    return steps.select(
        "part",
        "filter_order",
        "step",
        end["n"].alias("kept"),
        removed.alias("removed"),
        (failing - removed).alias("redundant"),
        (at(everything - F.col("bit"))["n"] - at(F.lit(everything))["n"]).alias("unique_fails"),
        (start["good"] - end["good"]).alias("good_lost"),
        (start["toxic"] - end["toxic"]).alias("toxic_lost"),
        F.get("shapley", F.col("own")).alias("shapley"),
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The steps of every order of the filters over ``docs``, for each source."""
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return filter_steps(failed_filters(docs).join(known, "doc_id", "left"))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each filter costs each source of the documents table, in every order of the filters."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return audit_filters(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
