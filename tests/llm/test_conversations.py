import hashlib
import heapq
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from formline.llm.conversations import cheapest_edits, repair, repair_digests

SCHEMA = "conv_id long, turn long, role string, text string"
SOUND = re.compile("(s?(ua)+)?")


def plain_repair(rows):
    """Cheapest edits of a short conversation, by trying them in order of cost and audit trail."""
    rows = [(role or "", text or "") for _, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))]
    faults = []
    for i, (role, text) in enumerate(rows):
        body = text.strip(" \t\n\x0b\x0c\r")
        faults.append("b" if not body else "d" if (role, text) in rows[:i] else "." if body[-1] in ".!?" else "t")
    waiting = [(0, "", 0, ())]
    while True:
        cost, audit, place, turns = heapq.heappop(waiting)
        if place == len(rows) and SOUND.fullmatch("".join((r or " ")[0] for r, _ in turns)):
            return faults, cost, audit, turns
        for role in ("user", "assistant"):
            if len(turns) < len(rows) + 3:
                heapq.heappush(waiting, (cost + 3, audit + "I", place, (*turns, (role, ""))))
        if place < len(rows):
            role, text = rows[place]
            heapq.heappush(waiting, (cost + 4, audit + "D", place + 1, turns))
            if faults[place] in ".t":
                more = cost + 3 * (faults[place] == "t")
                heapq.heappush(waiting, (more, audit + "K", place + 1, (*turns, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(waiting, (more + 3, audit + "R", place + 1, (*turns, (new, text))))


def conversations(rng, n):
    """Invented chats with missing, repeated, cut-off and misplaced turns."""
    roles = ["user", "assistant", "system", "user", "assistant", "tool", None]
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", None, "Is it?  ", "Fine."]
    return {i: [(rng.choice([None, 0, 1, 2, 3, 9]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 5))] for i in range(n)}


def test_repairs_match_a_search_over_all_edits(spark):
    chats = conversations(random.Random(4), 150)
    chats[None] = [(0, "user", "Hi."), (1, "user", "Hi."), (1, "assistant", "Hello.")]
    rows = [(i, *turn) for i, turns in chats.items() for turn in turns]
    table = spark.createDataFrame(rows, SCHEMA).withColumns({"place": F.lit("x"), "key": F.lit(1)})
    got = {r.conv_id: r for r in repair_digests(table.repartition(3)).collect()}
    assert got.keys() == chats.keys()
    for i, turns in chats.items():
        faults, cost, audit, fixed = plain_repair(turns)
        row = got[i]
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(faults.count, "bdt"))
        assert (row.cost, row.audit) == (cost, audit), turns
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in fixed).encode()).hexdigest()
        known = {t for t, _, _ in turns if t is not None}
        assert row.gaps == (max(known) - min(known) + 1 - len(known) if known else 0)


def test_repaired_turns(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "assistant", "Hello."), (1, 2, "user", "Bye."), (2, 0, "user", " ")]
    reports, fixed = repair(spark.createDataFrame(rows, SCHEMA))
    assert {(r.conv_id, r.audit, r.cost, r.illegal) for r in reports.collect()} == {(1, "KIKKI", 6, 1), (2, "D", 4, 0)}
    got = defaultdict(list)
    for r in sorted(fixed.collect(), key=lambda r: r.at):
        got[r.conv_id].append((r.role, r.text))
    assert got == {1: [("system", "Be brief."), ("user", ""), ("assistant", "Hello."), ("user", "Bye."), ("assistant", "")]}


def test_no_turns_and_a_very_long_conversation(spark):
    assert repair_digests(spark.createDataFrame([], SCHEMA)).count() == 0
    n = 30_000
    rows = spark.range(n).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.concat("id", F.lit(".")).alias("text"))
    (row,) = repair_digests(rows.where("turn <> 7")).collect()
    assert (row.gaps, row.illegal, row.cost, len(row.audit)) == (1, 1, 3, n)
    assert cheapest_edits("ua" * 5000, "." * 10_000) == (0, "K" * 10_000)
