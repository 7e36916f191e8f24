"""Conversation structure repair: the cheapest edits that give a conversation a sound order of roles.

A sound conversation is empty, or has an optional system turn and then exchanges of a user turn
and an assistant turn. Turns that are blank or repeat an earlier turn's role and text must go.
A parser reads the roles and keeps every stack that edits could lead to: it keeps, deletes or
reroles each turn, or inserts an empty one. Stacks with equal tops accept the same rest, so they
merge and the cheapest edits stay, those with the least audit trail among equals.

The parser sees two letters per turn, never texts. Turns are numbered in ranges of their turn
number, so a very long conversation is sorted by many tasks, and they are joined to their edits by
number. Turns without a number come first; equal numbers are ordered by role and text. A null role
or text counts as empty, and an empty role fits nowhere. Turns without a conversation id form one
conversation. Of repeated rows all but the first are duplicates. No turns give no rows.
"""

from __future__ import annotations

import functools
import os
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.llm.storage import stored
from formline.llm.words import SPACES
from formline.operators.ranking import exact_rank

# Workers get this module's code with the job and need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3

#: Initials of the roles that may follow each stack top; "x" stands for exchanges read so far.
FOLLOWING = {"": "su", "s": "u", "u": "a", "x": "u"}
ROLES = {"u": "user", "a": "assistant"}
SOUND_PAIRS = {"su", "ua", "au"}

#: Bits of the turn number that one task sorts, and turns whose letters are put together first.
RANGE_BITS = 10
BLOCK = 1024

#: Conversations up to this many turns are remembered, as their roles and faults are often alike.
REMEMBERED_TURNS = 64


def shifted(stack: str, role: str) -> str:
    """The stack after a turn: a user and an assistant turn reduce to an exchange, and exchanges to one."""
    return (stack + role).replace("ua", "x").replace("xx", "x")


def offer(tops: dict, stack: str, cost: int, audit: str) -> bool:
    """Merge a stack into those with the same top; tells whether it is the best of them."""
    held = tops.get(stack[-1:])
    if held and held[:2] <= (cost, audit):
        return False
    tops[stack[-1:]] = (cost, audit, stack)
    return True


def with_inserts(tops: dict) -> dict:
    """The stacks, and those reached from them by inserting turns."""
    waiting = list(tops)
    while waiting:
        cost, audit, stack = tops[waiting.pop()]
        longer = shifted(stack, FOLLOWING[stack[-1:]][-1])
        if offer(tops, longer, cost + INSERT, audit + "I"):
            waiting.append(longer[-1:])
    return tops


def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """Cost and audit trail of the edits: K(eep), D(elete), R(erole) and I(nsert), in order."""
    tops, settled = with_inserts({"": (0, "", "")}), []
    for place, (initial, fault) in enumerate(zip(initials, faults), 1):
        found: dict = {}
        for cost, audit, stack in tops.values():
            offer(found, stack, cost + DELETE, audit + "D")
            if fault in "bd":
                continue
            cost += TRUNCATED * (fault == "t")
            following = FOLLOWING[stack[-1:]]
            if initial in following:
                offer(found, shifted(stack, initial), cost, audit + "K")
            offer(found, shifted(stack, following[-1]), cost + REROLE, audit + "R")
        tops = with_inserts(found)
        if place % BLOCK == 0:
            # What the trails of all stacks begin with is settled; carrying it on would copy it with every turn.
            common = os.path.commonprefix([audit for _, audit, _ in tops.values()])
            settled.append(common)
            tops = {top: (cost, audit[len(common) :], stack) for top, (cost, audit, stack) in tops.items()}
    cost, audit, _ = min(tops[top] for top in ("", "x") if top in tops)
    return cost, "".join([*settled, audit])


def outline(initials: str, audit: str) -> tuple[list[int], str]:
    """For each turn of the repaired conversation: its former number or 0, and its new role's initial or a dot."""
    places, roles, stack, place = [], [], "", 0
    for edit in audit:
        place += edit != "I"
        if edit != "D":
            role = initials[place - 1] if edit == "K" else FOLLOWING[stack[-1:]][-1]
            stack = shifted(stack, role)
            places.append(0 if edit == "I" else place)
            roles.append("." if edit == "K" else role)
    return places, "".join(roles)


def repaired(initials: str, faults: str) -> tuple[int, int, str, list[int], str]:
    illegal = sum(a + b not in SOUND_PAIRS for a, b in zip(initials, initials[1:]))
    cost, audit = cheapest_edits(initials, faults)
    return illegal, cost, audit, *outline(initials, audit)


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Turns with their place in the conversation and their first fault by itself: b(lank), t(runcated) or a dot."""
    key = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))
    named = turns.select(key.alias("key"), "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    part = F.coalesce(F.shiftright("turn", RANGE_BITS), F.lit(-(1 << 62)))
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    body = F.btrim("text", F.lit(SPACES))
    fault = F.when(body == "", "b").when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "t").otherwise(".")
    return exact_rank(named, ["key"], order, part, "place").withColumns({
        "initial": F.rpad(F.substring("role", 1, 1), 1, " "),
        "fault": fault,
        "message": F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))),
    })


def letters(turns: DataFrame) -> DataFrame:
    """Rows (key, initials, faults): a letter of each for every turn of a conversation, in order."""
    first = turns.groupBy("key", "message").agg(F.min("place").alias("place")).select("key", "place", F.lit(True).alias("first"))
    again = F.col("first").isNull() & (F.col("fault") != "b")
    marked = turns.select("key", "place", "initial", "fault").join(first, ["key", "place"], "left").withColumn("fault", F.when(again, "d").otherwise(F.col("fault")))

    def together(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
        held = rows.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(order, "initial", "fault"))).alias("held"))
        return held.select(*keys, *[F.array_join(f"held.{c}", "").alias(c) for c in ("initial", "fault")])

    blocks = together(marked.withColumn("block", F.floor(F.col("place") / BLOCK)), ["key", "block"], "place")
    return together(blocks, ["key"], "block").toDF("key", "initials", "faults")


def repair_reports(turns: DataFrame) -> DataFrame:
    """For each conversation of ``numbered_turns``: its faults, and the cost and outline of its repair."""
    schema = "key string, blank long, duplicate long, truncated long, illegal long, cost long, audit string, places array<int>, roles string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered = functools.lru_cache(1 << 14)(repaired)
        for batch in batches:
            rows = []
            for key, initials, faults in zip(*(c.to_pylist() for c in batch.columns)):
                repair = remembered if len(initials) <= REMEMBERED_TURNS else repaired
                rows.append((key, *map(faults.count, "bdt"), *repair(initials, faults)))
            types = [pa.string(), *[pa.int64()] * 5, pa.string(), pa.list_(pa.int32()), pa.string()]
            names = [part.split()[0] for part in schema.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(types), types)], names=names)

    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = turns.groupBy("key").agg(F.first("conv_id").alias("conv_id"), F.coalesce(span, F.lit(0)).alias("gaps"))
    return gaps.join(letters(turns).mapInArrow(run, schema), "key")


def repaired_turns(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """Rows (key, conv_id, at, role, text): the turns of the repaired conversations, ``at`` from 0."""
    steps = reports.select("key", "conv_id", "roles", F.posexplode("places").alias("at", "place"))
    new_role = F.substring("roles", F.col("at") + 1, F.lit(1))
    steps = steps.select("key", "conv_id", "at", "place", *[F.when(new_role == i, name).alias(name) for i, name in ROLES.items()])
    held = steps.join(turns.select("key", "place", "role", "text"), ["key", "place"], "left")
    return held.select("key", "conv_id", "at", F.coalesce(*ROLES.values(), "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reports and repaired turns of the conversations in ``turns`` (conv_id, turn, role, text)."""
    numbered = stored(numbered_turns(turns), "conversation-turns")
    reports = stored(repair_reports(numbered), "conversation-repairs")
    return reports, repaired_turns(numbered, reports)


def repair_digests(turns: DataFrame) -> DataFrame:
    """The report of each conversation with a digest of its repaired turns, which are put together for it."""
    reports, fixed = repair(turns)
    line = F.concat("role", F.lit(":"), "text").alias("line")
    text = F.array_join(F.col("held.line"), "\n")
    texts = fixed.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("at", line))).alias("held")).select("key", F.sha2(text, 256).alias("digest"))
    digest = F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    return reports.join(texts, "key", "left").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", digest)
