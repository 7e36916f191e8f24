import random

import numpy as np

from formline.llm.groups import components
from formline.llm.near_duplicates import WordHashes, likely_similarity, near_duplicates, shingles, sketches
from tests.llm.rows import documents, odd_documents


def plain_groups(rows):
    """Smallest id that each document reaches, by comparing all pairs."""
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] > group[j]:
                    group[i], changed = group[j], True
    return {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    rows = []
    for base in range(12):
        words = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([8, 60, 200]))]
        rows += [edited(rng, words, rng.choice([0, 0, 1, 2, 4, 8])) for _ in range(14)]
    rows += ["Short text", "short  TEXT", "", None, " \n"]
    rng.shuffle(rows)
    rows = list(enumerate(rows, 10))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents(spark, rows)).collect()}
    assert got == plain_groups(rows)


def test_likelihood_estimates_the_overlap():
    hashes = WordHashes()
    words = [f"w{i}" for i in range(3000)]
    a, b = shingles(" ".join(words[:2400]), hashes), shingles(" ".join(words[300:2700]), hashes)
    ra, rb = sketches([a, b])
    true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    found = likely_similarity(ra[None], rb[None], np.array([len(a)]), np.array([len(b)]))[0]
    assert abs(found - true) < 0.15


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, 9), (9, 8), (5, 5)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(101, 161)}, 8: 7, 9: 7}


def test_near_duplicates_take_odd_rows(spark):
    docs = odd_documents(spark)
    got = near_duplicates(docs).collect()
    assert len(got) == docs.count()
    assert {r.component_id for r in got if r.doc_id == 1} == {1}
    assert all(r.n_shingles == 0 and r.kept for r in got if r.doc_id in (2, 3, 4))
    assert near_duplicates(docs.limit(0)).count() == 0
