"""Stored tables: late rows, emptied partitions, unreadable indexes, changed inputs and folder streams."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formline import jobs
from formline.operators.search import SEARCH_COST_SQL, search_cost
from formline.plans.maintenance import match_log_table, upsert_batches
from tests.oracle import duck


def test_late_rows_of_a_merged_week_arrive(spark, tiny_dir, tmp_path):
    log = jobs._log(spark, tiny_dir)
    part = log.where(F.pmod(F.xxhash64("team"), F.lit(2)) == 0)
    upsert_batches(spark, part, str(tmp_path / "log"))
    table = upsert_batches(spark, log, str(tmp_path / "log"))
    assert table.read().count() == log.select("league", "season", "team", "date").distinct().count()


def test_partitions_without_new_rows_are_emptied(spark, tmp_path):
    table = match_log_table(spark, str(tmp_path / "t"))
    row = {f.name: None for f in table.schema.fields}
    rows = spark.createDataFrame([tuple((row | {"league": 1, "season": s, "team": "a", "date": "2020-01-01"}).values()) for s in (2019, 2020)], table.schema)
    table.replace_partitions(rows, 1)
    table.replace_partitions(rows.where("season = 2019"), 2, covered=rows.select("season"))
    assert [r.season for r in table.read().collect()] == [2019]


def test_a_damaged_index_is_an_error(spark, tmp_path):
    table = match_log_table(spark, str(tmp_path / "t"))
    assert table.read().count() == 0
    (tmp_path / "t" / "_commits").mkdir(parents=True)
    (tmp_path / "t" / "_commits" / "part-0.parquet").write_text("damaged for the test")
    with pytest.raises(Exception):
        table.read().count()


def test_features_follow_a_changed_log(spark, tiny_dir, tmp_path):
    for name in ("team_aliases", "prior_ranks", "match_log"):
        spark.read.parquet(f"{tiny_dir}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    before = jobs.build_features(spark, str(tmp_path)).count()
    smaller = spark.read.parquet(f"{tiny_dir}/match_log.parquet").where("season < 2020")
    smaller.write.mode("overwrite").parquet(str(tmp_path / "match_log.parquet"))
    after = jobs.build_features(spark, str(tmp_path))
    assert 0 < after.count() < before
    assert after.where("season >= 2020").isEmpty()


def test_streams_read_tables_of_several_files(spark, tiny_dir, tmp_path):
    spark.read.parquet(f"{tiny_dir}/match_scores.parquet").repartition(4).write.parquet(str(tmp_path / "match_scores.parquet"))
    streamed = jobs.stream_model_accuracy(spark, str(tmp_path), str(tmp_path / "run")).collect()
    assert len(list((tmp_path / "run" / "checkpoint" / "commits").glob("[0-9]*"))) == 1  # small files share a batch
    assert streamed and sorted(map(str, streamed)) == sorted(map(str, jobs.stream_model_accuracy(spark, tiny_dir).collect()))


def test_search_cost_counts_repeated_lines_once(spark):
    at = lambda s: dt.datetime(2024, 1, 1) + dt.timedelta(seconds=s)
    rows = [(1, 7, "forest", at(0), at(10)), (1, 7, "forest", at(0), at(10)), (2, 7, "forest", at(0), None), (3, 8, "forest", at(5), at(7.5)), (4, 9, "boosted", at(5), at(1))]
    got = search_cost(spark.createDataFrame(rows, "fit_id long, run_id long, family string, started_at timestamp, finished_at timestamp")).collect()
    assert sorted(map(tuple, got), key=str) == [("boosted", 1, 0, 0.0, None, 0.0), ("forest", 2, 2, 1.0, 6.25, 6.25)]


def test_search_cost_matches_its_sql(spark, tiny_dir):
    expected = duck(tiny_dir).sql(SEARCH_COST_SQL).fetchall()
    got = list(map(tuple, jobs.search_cost_report(spark, tiny_dir).collect()))
    assert sorted(r[:3] for r in got) == sorted(r[:3] for r in expected)
    assert [x for r in sorted(got) for x in r[3:]] == pytest.approx([x for r in sorted(expected) for x in r[3:]])


def test_drift_shows_nine_rows_a_season(spark, tiny_dir):
    seasons = jobs._log(spark, tiny_dir).select("league", "season").distinct().count()
    drift = jobs.feature_drift(spark, tiny_dir)
    assert drift.count() == 9 * seasons
    assert drift.where("prev_n is null").select("league").distinct().count() >= 1
