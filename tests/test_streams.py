"""Streams and incremental jobs end equal to their batch counterparts, and replays change nothing."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from formline import jobs
from tests.oracle import rows_of_spark


def same(a, b, cols=None):
    cols = cols or a.columns
    assert rows_of_spark(a, cols) == rows_of_spark(b, cols)


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="formline-stream-test-")


def test_stream_upsert_equals_current_rows(spark, tiny_dir, root):
    out = jobs.stream_match_log_upsert(spark, tiny_dir, root)
    batch = jobs.upsert_match_log(spark, tiny_dir, os.path.join(root, "batch"))
    same(out, batch.select(*out.columns))
    again = jobs.stream_match_log_upsert(spark, tiny_dir, root)
    same(out, again)
    assert out.count() == out.select("league", "season", "team", "date").distinct().count()


def test_stream_form_equals_batch(spark, tiny_dir, root):
    out = jobs.stream_team_form(spark, tiny_dir, root)
    same(out, jobs.team_rolling_form(spark, tiny_dir).select(*out.columns))


def test_stream_accuracy_and_counts(spark, tiny_dir, root):
    same(jobs.stream_model_accuracy(spark, tiny_dir, os.path.join(root, "a")), jobs.accuracy_by_model(spark, tiny_dir))
    looked = jobs.lookup_features(spark, tiny_dir)
    reqs = spark.read.parquet(f"{tiny_dir}/fixture_requests.parquet").select("request_id", "league")
    want = looked.join(reqs, ["request_id"]).groupBy("league", "status").agg(F.count(F.lit(1)).alias("n"))
    same(jobs.stream_request_status_counts(spark, tiny_dir, os.path.join(root, "c")), want)
    lk = jobs.stream_fixture_lookup(spark, tiny_dir, os.path.join(root, "l"))
    same(lk, looked.select(*lk.columns))


def test_refresh_equals_full_build(spark, tiny_dir, root):
    out = jobs.refresh_features(spark, tiny_dir, root)
    same(out, jobs.build_features(spark, tiny_dir).select(*out.columns))


def test_stream_page_ingest_equals_batch(spark, tiny_dir, root):
    out = jobs.stream_page_ingest(spark, tiny_dir, root)
    same(out, jobs.build_match_log(spark, tiny_dir, os.path.join(root, "batch")).select(*out.columns))


def test_requests_in_several_files_and_a_restart(spark, tiny_dir, root, tmp_path):
    for name in ("match_log", "team_aliases", "prior_ranks"):
        shutil.copy(os.path.join(tiny_dir, f"{name}.parquet"), tmp_path)
    requests = spark.read.parquet(f"{tiny_dir}/fixture_requests.parquet").repartition(6, "request_id").persist()
    folder = str(tmp_path / "fixture_requests.parquet")
    answered = {}
    for late in (False, True):
        requests.filter(F.pmod("request_id", F.lit(2)) == int(late)).write.mode("append").parquet(folder)
        out = jobs.stream_fixture_lookup(spark, str(tmp_path), root)
        same(out, jobs.lookup_features(spark, str(tmp_path)).select(*out.columns))
        files = set(out.inputFiles())
        assert set(answered) <= files  # earlier answers stay in the files that they were written to
        answered = dict.fromkeys(files)
    assert out.count() == requests.count() and len(answered) > 2


@pytest.mark.parametrize("table, stream, batch", [
    ("match_scores", jobs.stream_model_accuracy, jobs.accuracy_by_model),
    ("fixture_requests", jobs.stream_request_status_counts, None),
])
def test_counts_add_up_over_batches_without_state(spark, tiny_dir, root, tmp_path, table, stream, batch):
    for name in ("match_log", "team_aliases", "prior_ranks"):
        shutil.copy(os.path.join(tiny_dir, f"{name}.parquet"), tmp_path)
    rows = spark.read.parquet(f"{tiny_dir}/{table}.parquet")
    for late in (False, True):
        part = F.pmod(F.xxhash64(*rows.columns), F.lit(2)) == int(late)
        rows.filter(part).write.mode("append").parquet(str(tmp_path / f"{table}.parquet"))
        out = stream(spark, str(tmp_path), root)
    assert not os.path.exists(os.path.join(root, "checkpoint", "state"))
    same(out, batch(spark, tiny_dir) if batch else jobs.stream_request_status_counts(spark, tiny_dir))
