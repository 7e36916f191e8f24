import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from formline.llm.licenses import NOTICES, scan
from formline.llm.toxicity import fit_severity
from tests.llm.rows import documents, odd_documents

FILLER = [f"{a}{b}" for a in ("ba", "ri", "to", "lu", "ne", "ka") for b in ("mo", "ste", "vi", "ran", "do", "sil")]
#: Invented insults for the tests, one of them with changing endings.
INSULTS = ["grumph", "snorkwit", "blatherer"]


def text(rng, insults=0):
    words = [rng.choice(FILLER) for _ in range(60)]
    for _ in range(insults):
        words[rng.randrange(60)] = rng.choice([*INSULTS, f"zorb{rng.choice('aeiou')}{rng.choice('lmnr')}"])
    return " ".join(words)


def labelled(spark, n):
    rng = random.Random(11)
    rows = [(i, text(rng, rng.choice([1, 3, 9]) if i % 5 == 0 else 0), f"site{i % 3}") for i in range(n)]
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(n)], "doc_id long, quality int, toxic int")
    return documents(spark, rows), labels


def test_severity_of_held_out_texts(spark):
    docs, labels = labelled(spark, 1500)
    model = fit_severity(docs, labels.where("doc_id < 1000"))
    assert sorted(model.thresholds(), reverse=True) == model.thresholds()
    got = model.score(docs.where("doc_id >= 1000")).select("row.doc_id", "severity", "toxic").collect()
    wrong = [r for r in got if r.toxic != (r.doc_id % 5 == 0)]
    assert len(wrong) <= 5
    odd = odd_documents(spark).withColumn("terms", F.lit(0)).withColumn("features", F.lit(0))
    rows = model.score(odd).select("row.*", "toxic").collect()
    assert len(rows) == odd.count() and not any(r.toxic for r in rows)
    assert model.score(odd.limit(0)).count() == 0


def test_without_two_classes_nothing_is_toxic(spark):
    docs, labels = labelled(spark, 50)
    for known in (labels.limit(0), labels.where("toxic = 1"), labels.where("toxic = 0")):
        rows = fit_severity(docs, known).score(docs).collect()
        assert len(rows) == 50 and not any(r.toxic or r.severity for r in rows)
    assert fit_severity(docs.limit(0), labels).score(docs.limit(0)).count() == 0


def test_pipeline_takes_empty_tables(spark, tmp_path):
    docs, labels = labelled(spark, 10)
    docs.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    labels.limit(0).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_notices_are_found_wherever_they_stand(spark):
    rng = random.Random(2)
    rows, expected = [], set()
    for i, (name, notice) in enumerate(NOTICES.items()):
        for k, before in enumerate((0, 3, 61, 500)):
            words = [rng.choice(FILLER) for _ in range(before)]
            rows.append((10 * i + k, " ".join([*words, notice.upper() if k == 1 else notice, *words[:7]])))
            expected.add((10 * i + k, name))
    rows.append((999, "Licensed under a license, released under some terms of the river"))
    got = scan(documents(spark, rows)).collect()
    assert {(r.doc_id, r.license) for r in got} == expected
    assert all(r.containment == 1 for r in got)
    assert scan(odd_documents(spark)).count() == 0


def test_notice_with_a_changed_word(spark):
    notice = NOTICES["BSD"].replace("are met", "hold")
    (row,) = scan(documents(spark, [(1, f"ba ri to {notice} lu ne")])).collect()
    assert row.license == "BSD" and 0.75 <= row.containment < 1


def test_notices_of_related_licenses_are_told_apart(spark):
    terms = "is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by"
    gpl, lgpl, agpl = (terms.format(f"{x}General Public License") for x in ("", "Lesser ", "Affero "))
    rows = {
        1: (f"This program {agpl}", {"AGPL notice"}),
        2: (f"This library {lgpl}", {"LGPL notice"}),
        3: (f"This program {lgpl}", {"LGPL notice"}),
        4: (f"This library {gpl}", {"GPL notice"}),
        5: (f"This library {gpl} us. This program {agpl} them", {"GPL notice", "AGPL notice"}),
        6: ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", {"MPL-2.0"}),
        7: ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.", {"CC0-1.0"}),
    }
    got = {i: set() for i in rows}
    for r in scan(documents(spark, [(i, text) for i, (text, _) in rows.items()])).collect():
        got[r.doc_id].add(r.license)
    assert got == {i: want for i, (_, want) in rows.items()}


def test_one_row_of_each_group_of_copies_stays(spark):
    rng = random.Random(5)
    a, b, c, d = (text(rng) for _ in range(4))
    rows = [(1, a), (7, a), (7, b), (8, c), (8, c), (None, d), (None, d), (9, d), (None, None), (10, "")]
    kept = corpus_pipeline.drop_near_copies(spark, documents(spark, rows).repartition(3), "")
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, a), (7, b), (8, c), (9, d), (None, None), (10, "")])


def test_pipeline_stages_take_effect(spark, tmp_path):
    docs, labels = labelled(spark, 600)
    copies = docs.where("doc_id = 1").withColumn("doc_id", F.explode(F.array(F.lit(5001), F.lit(5002)).cast("array<long>")))
    docs = docs.unionByName(copies).unionByName(odd_documents(spark).where("doc_id > 1"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in result}
    assert all(r.exact and len(r.token_ids) == r.n_tokens for r in result)
    assert not ids & {5001, 5002}
    assert len([i for i in ids if i < 600 and i % 5 == 0]) <= 5
