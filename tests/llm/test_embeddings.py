import math

import numpy as np

from formline.llm import embeddings


def plain_links(rows):
    ids = [i for i, v in rows]
    sound = [v is not None and len(v) > 0 and all(x is not None and math.isfinite(x) for x in v) and any(v) for _, v in rows]
    unit = [np.array(v) / np.linalg.norm(v) if ok else None for (_, v), ok in zip(rows, sound)]
    near = [[a is not None and b is not None and i != j and len(a) == len(b) and a @ b >= 0.95 for j, b in enumerate(unit)] for i, a in enumerate(unit)]
    group = dict(zip(ids, ids))
    for _ in ids:
        for i, row in zip(ids, near):
            group[i] = min([group[i], *(group[j] for j, n in zip(ids, row) if n)])
    return {i: (sum(row), group[i], group[i] == i) for i, row in zip(ids, near)}


def test_links_match_a_comparison_of_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((20, 32))
    vectors = [c + rng.standard_normal(32) * rng.choice([0.05, 0.2, 0.3]) for c in centres for _ in range(15)]
    vectors += [vectors[3], vectors[3], 2 * vectors[3], vectors[40][:8], np.zeros(32), [float("nan")] * 32, [float("inf")] * 32]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors, 5)] + [(900, None), (901, []), (902, [1.0, None])]
    got = embeddings.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == plain_links(rows)
    # The same with buckets cut into blocks.
    whole = embeddings.packed
    monkeypatch.setattr(embeddings, "packed", lambda members, pack, block: whole(members, pack, 4))
    got = embeddings.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == plain_links(rows)


def test_vectors_without_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [1.0, 0.0])], "vec_id long, embedding array<double>")
    got = {(r.vec_id, r.n_links, r.component_id, r.kept) for r in embeddings.linked_vectors(rows).collect()}
    assert got == {(None, 0, None, True), (1, 2, 1, True)}
    assert embeddings.linked_vectors(rows.limit(0)).count() == 0
