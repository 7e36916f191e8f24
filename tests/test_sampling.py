"""Splits and resampling: exact sizes, disjointness and independence from partitioning."""

import math

import pytest
from pyspark.sql import functions as F

from formline.operators import sampling as S

KEY = ["league", "season", "date", "team"]


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up feature rows for the test: 1,003 rows, about 40 percent positive.
    data = [(1 + i % 3, 2016 + i % 10, f"2020-01-{1 + i % 28:02d}", f"club {i}", int(i % 5 < 2)) for i in range(1003)]
    df = spark.createDataFrame(data, "league long, season int, d string, team string, target int")
    return df.withColumn("date", F.to_date("d")).drop("d")


def _shuffled(df):
    return df.repartition(7).sortWithinPartitions(F.rand(5))


def _as_set(df, cols):
    return {tuple(r) for r in df.select(*cols).collect()}


def test_random_split_exact_and_stable(rows):
    a = S.random_split(rows, 0.8, seed=1)
    assert a.filter("split = 'train'").count() == round(0.8 * 1003)
    assert a.count() == 1003
    b = S.random_split(_shuffled(rows), 0.8, seed=1)
    assert _as_set(a, KEY + ["split"]) == _as_set(b, KEY + ["split"])


def test_stratified_split_quotas(rows):
    s = S.stratified_split(rows, test=0.2, seed=42)
    n_test = math.ceil(0.2 * 1003)
    counts = {(r["target"], r["split"]): r["count"] for r in s.groupBy("target", "split").count().collect()}
    assert counts[(0, "test")] + counts[(1, "test")] == n_test
    n1 = rows.filter("target = 1").count()
    share = n_test * n1 / 1003
    assert counts[(1, "test")] in (math.floor(share), math.ceil(share))
    other = S.stratified_split(_shuffled(rows), test=0.2, seed=42)
    assert _as_set(s, KEY + ["split"]) == _as_set(other, KEY + ["split"])
    assert _as_set(s, KEY + ["split"]) != _as_set(S.stratified_split(rows, test=0.2, seed=7), KEY + ["split"])


def test_folds_balanced(rows):
    f = S.stratified_folds(rows, k=5, seed=42)
    for t in (0, 1):
        sizes = [r["count"] for r in f.filter(F.col("target") == t).groupBy("fold").count().collect()]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_downsample_balances_without_repeats(rows):
    d = S.downsample(rows, seed=1)
    n1 = rows.filter("target = 1").count()
    assert d.filter("target = 0").count() == n1 and d.filter("target = 1").count() == n1
    assert d.select(*KEY).distinct().count() == d.count()


def test_upsample_copies_sum(rows):
    u = S.upsample(rows, seed=42)
    n0 = rows.filter("target = 0").count()
    assert u.filter("target = 1").agg(F.sum("copies")).first()[0] == n0
    assert u.filter("target = 0").agg(F.min("copies"), F.max("copies")).first() == (1, 1)
    other = S.upsample(_shuffled(rows), seed=42)
    assert _as_set(u, KEY + ["copies"]) == _as_set(other, KEY + ["copies"])


def test_shuffle_is_permutation(rows):
    s = S.shuffle_rows(rows, seed=1)
    assert sorted(r["pos"] for r in s.collect()) == list(range(1003))
