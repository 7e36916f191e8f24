import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from formline.llm.filter_audit import audit_filters
from tests.llm.rows import documents, odd_documents

WORD = r"[^\x20\x09-\x0D]+"


def plain_audit(docs, labels):
    """Every order applied to the documents one filter at a time."""
    failed = []
    for doc_id, text, _ in docs:
        text = text or ""
        words = re.findall(WORD, text)
        capitals = len(re.findall("[A-Z]", text))
        copy = any(i is not None and doc_id is not None and i < doc_id and (t or "") == text for i, t, _ in docs)
        found = [len(words) < 200, 2 * len(set(words)) < len(words), 100 * capitals > 2 * len(text), bool(re.search(r"[#$%&*|]", text)), copy]
        failed.append({name for name, bad in zip("ABCDE", found) if bad})
    rows, removals = {}, Counter()
    for part in {s or "" for _, _, s in docs}:
        own = [(f, *labels.get(i, (0, 0))) for (i, _, s), f in zip(docs, failed) if (s or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                failing = sum(name in f for f, _, _ in own)
                alone = sum(f == {name} for f, _, _ in own)
                rows[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), alone, sum(g for _, g, _ in gone), sum(t for _, _, t in gone)]
                removals[part, name] += len(gone)
    return {(p, o, s): (*row, removals[p, o[s - 1]]) for (p, o, s), row in rows.items()}


def audited(docs, labels):
    got = audit_filters(docs, labels).collect()
    held = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley) for r in got}
    assert len(held) == len(got)
    return held


def test_steps_match_filters_applied_one_by_one(spark):
    long = " ".join(f"word{i}" for i in range(250))
    texts = [long, long, long + " #1", "Few Words", "same " * 300, long.upper(), "Same $ " * 210, "", None, long, "a & b", long.replace("word", "Word")]
    rows = [(3 * i % 37, text, ["a.example", "b.example", None][i % 3]) for i, text in enumerate(texts * 3)]
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(0, 30)}
    table = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    assert audited(documents(spark, rows), table) == plain_audit(rows, labels)


def test_odd_rows(spark):
    docs = odd_documents(spark).withColumn("failed", F.lit("x")).withColumn("part", F.lit(1))
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1), (None, 1, 1), (2, None, None)], "doc_id long, quality int, toxic int")
    rows = [(r.doc_id, r.text, r.source) for r in docs.collect()]
    assert audited(docs, labels) == plain_audit(rows, {1: (1, 1)})
    assert audit_filters(docs.limit(0), labels).count() == 0
    assert audited(docs, labels.limit(0)) == plain_audit(rows, {})
