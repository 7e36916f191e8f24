"""Stored results that are found again, exact numbering in ranges, and jobs built on both."""

import os
import random
import shutil

from pyspark.sql import functions as F

from formline import jobs
from formline.operators.ranking import range_rank
from formline.operators.windows import previous_value
from formline.plans.logbook import league_table


def test_features_are_stored_once_per_input(spark, tiny_dir, tmp_path, monkeypatch):
    for name in ("match_log", "team_aliases", "prior_ranks"):
        shutil.copyfile(os.path.join(tiny_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    builds, build = [], jobs.feat.build_features
    monkeypatch.setattr(jobs.feat, "build_features", lambda *args: builds.append(1) or build(*args))
    before = jobs.build_features(spark, str(tmp_path))
    n = before.count()
    assert jobs.class_balance(spark, str(tmp_path)).agg(F.sum("n")).first()[0] == n
    assert len(builds) == 1
    log = spark.read.parquet(os.path.join(tiny_dir, "match_log.parquet")).filter("season < 2025").toPandas()
    log.to_parquet(tmp_path / "match_log.parquet", coerce_timestamps="us")
    after = jobs.build_features(spark, str(tmp_path))
    assert len(builds) == 2 and after.count() == before.filter("season < 2025").count() < n


def test_ranges_number_rows_exactly(spark):
    """Most names share a long prefix, some rows have none."""
    names = [f"Association Football Club {random.Random(i).random():.9f}" for i in range(5000)] + [None, None, "A", "Z"]
    rows = spark.createDataFrame([(n, i % 3) for i, n in enumerate(names)], "name string, season int").repartition(7)
    got = range_rank(rows, [F.col("name").asc_nulls_last(), F.col("season").asc_nulls_last()], "row_no").collect()
    want = sorted(((n, i % 3) for i, n in enumerate(names)), key=lambda r: (r[0] is None, r[0] or "", r[1]))
    assert [(r["name"], r["season"]) for r in sorted(got, key=lambda r: r["row_no"])] == want
    assert {r["row_no"] for r in got} == set(range(len(names)))
    assert range_rank(rows.limit(0), ["name"]).count() == 0


def test_previous_value_restarts_each_season(spark):
    rows = [(1, 2024, "A", "2024-01-02", True), (1, 2024, "A", "2024-01-01", False), (1, 2025, "A", "2024-09-01", True), (1, 2024, "B", "2024-01-01", True)]
    df = spark.createDataFrame(rows, "league long, season int, team string, date string, unbeaten boolean")
    got = {(r["season"], r["team"], r["date"]): r["before"] for r in previous_value(df, "unbeaten", "before").collect()}
    assert got == {(2024, "A", "2024-01-01"): None, (2024, "A", "2024-01-02"): False, (2025, "A", "2024-09-01"): None, (2024, "B", "2024-01-01"): None}


def test_league_table_counts_each_match_once(spark):
    """Made-up league of three clubs; the pages of C were lost, and the long spelling of B never meets its opponents' rows."""
    rows = [
        ("A", "B", "2024-01-01", 2.0, 1.0),
        ("B", "A", "2024-01-01", 1.0, 2.0),
        ("A", "C", "2024-01-08", 0.0, 0.0),
        ("B-Town", "C", "2024-01-15", 3.0, 0.0),
        ("A", "B", "2024-01-22", None, None),
    ]
    log = spark.createDataFrame([(1, "L", 2024, *r) for r in rows], "league long, comp string, season int, team string, opponent string, date string, gf double, ga double")
    got = {r["team"]: (r["played"], r["points"], r["goal_difference"], r["goals_for"], r["position"]) for r in league_table(log, log).collect()}
    assert got == {"A": (2, 4, 1.0, 2.0, 1), "C": (2, 1, -3.0, 0.0, 2), "B": (1, 0, -1.0, 1.0, 3)}
