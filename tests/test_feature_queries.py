"""Queries over the feature table against their reference SQL."""

import pytest

from formline import jobs
from formline.plans import features
from formline.sources.schemas import MEASURES
from formline.sources.tables import read_table


def test_lookup_answers_every_request_once(spark, small_dir):
    out = jobs.lookup_features(spark, small_dir)
    reqs = spark.read.parquet(f"{small_dir}/fixture_requests.parquet")
    assert out.count() == reqs.count() == out.select("request_id").distinct().count()
    assert out.filter("status = 'found'").count() > 0
    assert out.filter("status = 'not_found'").count() > 0


def test_rows_carry_differences_instead_of_both_forms(spark, small_dir):
    log, aliases, priors = (read_table(spark, small_dir, t) for t in ("match_log", "team_aliases", "prior_ranks"))
    columns = set(features.side_table(log, aliases, priors).columns)
    assert {f"{m}_diff" for m in features.REQUIRED_DIFFS} <= columns
    assert not {c for m in MEASURES for c in (m, f"{m}_form", f"opp_{m}_form")} & columns
