"""Hold-out studies and untuned fits on small forests, and the stacked logs, against rows chosen in plain Python."""

import os
from collections import Counter

import pytest

from formline import jobs


def key(r):
    return r["league"], r["season"], r["date"], r["team"]


@pytest.fixture(scope="module")
def features(spark, tiny_dir):
    return {key(r): r for r in jobs.features_of(spark, tiny_dir).collect()}


def cutoff(features):
    newest = [r for r in features.values() if r["season"] == 2025]
    last = min(19, max(r["round"] for r in newest))
    return min(r["date"] for r in newest if r["round"] == last)


def test_holdout_by_time_predicts_what_follows_the_cutoff(spark, tiny_dir, features):
    after = {k: r["target"] for k, r in features.items() if r["date"] > cutoff(features)}
    got = {key(r): r for r in jobs.holdout_by_time(spark, tiny_dir).collect()}
    assert {k: r["actual"] for k, r in got.items()} == after
    assert {r["predicted"] for r in got.values()} <= {0, 1}


def test_balanced_holdout_draws_both_classes_alike(spark, tiny_dir, features):
    smaller = min(Counter(r["target"] for r in features.values()).values())
    rows = jobs.holdout_balanced(spark, tiny_dir).collect()
    assert len(rows) == 2 * smaller - round(0.8 * 2 * smaller)
    assert len({key(r) for r in rows}) == len(rows) and all(features[key(r)]["target"] == r["actual"] for r in rows)
    share = sum(r["actual"] for r in rows) / len(rows)
    assert abs(share - 0.5) < 2 / len(rows) ** 0.5
    assert sum(r["actual"] == r["predicted"] for r in rows) / len(rows) > 0.5


@pytest.mark.parametrize("job", [jobs.holdout_by_time, jobs.holdout_stratified, jobs.holdout_balanced])
def test_holdout_scores_its_rows_once(spark, tiny_dir, job):
    """The report and the caller read stored predictions instead of splitting and scoring again."""
    files = job(spark, tiny_dir).inputFiles()
    assert files and all("/holdout_predictions/" in f for f in files)


def test_boosted_trees_score_every_row(spark, tiny_dir, features):
    rows = jobs.fit_boosted_trees(spark, tiny_dir).collect()
    assert {key(r) for r in rows} == set(features) and len(rows) == len(features)
    assert all(0 <= r["p_win"] <= 1 and r["predicted"] == (r["p_win"] > 0.5) for r in rows)
    learned = [r for r in rows if r["date"] < cutoff(features)]
    right = sum(r["predicted"] == r["target"] for r in learned)
    assert right > max(Counter(r["target"] for r in learned).values())


def test_stacked_logs_keep_every_row(spark, tiny_dir):
    rows = Counter(map(tuple, jobs.union_logs(spark, tiny_dir).drop("gf", "ga").collect()))
    log = spark.read.parquet(os.path.join(tiny_dir, "match_log.parquet")).collect()
    pages = jobs.build_match_log(spark, tiny_dir).collect()
    shown = ("league", "season", "team", "opponent", "date", "result")
    want = Counter(("log", *(r[c] for c in shown), r["scraped_at"]) for r in log) + Counter(("pages", *(r[c] for c in shown), None) for r in pages)
    assert rows == want
