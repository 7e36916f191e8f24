"""Sketch accuracy against exact answers, and the exported log's exact round trip."""

import math
import os
import tempfile
from bisect import bisect_left, bisect_right

from formline import jobs
from tests.oracle import duck, rows_of_spark


def test_distinct_clubs_within_five_percent(spark, small_dir):
    exact = dict(
        duck(small_dir).sql(
            "SELECT league, count(DISTINCT coalesce(a.alias, m.team)) FROM match_log m "
            "LEFT JOIN team_aliases a ON m.team = a.name GROUP BY league"
        ).fetchall()
    )
    for r in jobs.approx_distinct_teams(spark, small_dir).collect():
        assert abs(r["n_clubs"] - exact[r["league"]]) <= 0.05 * exact[r["league"]]


def test_measure_quantiles_rank_error(spark, small_dir):
    con = duck(small_dir)
    rows = con.sql(
        "SELECT league, season, xg FROM (SELECT *, row_number() OVER (PARTITION BY league, season, team, date "
        "ORDER BY scraped_at DESC) rn FROM match_log) WHERE rn = 1 AND xg IS NOT NULL AND NOT isnan(xg)"
    ).fetchall()
    groups = {}
    for league, season, v in rows:
        groups.setdefault((league, season), []).append(v)
    for g in groups.values():
        g.sort()
    got = jobs.approx_measure_quantiles(spark, small_dir).filter("measure = 'xg'").collect()
    assert got
    for r in got:
        vals = groups[(r["league"], r["season"])]
        n = len(vals)
        assert r["n"] == n
        target = math.ceil(r["q"] * n)
        lo, hi = bisect_left(vals, r["value"]) + 1, bisect_right(vals, r["value"])
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_export_round_trip(spark, tiny_dir):
    out = tempfile.mkdtemp(prefix="formline-export-")
    back = jobs.export_match_log(spark, tiny_dir, os.path.join(out, "x"))
    orig = spark.read.parquet(os.path.join(tiny_dir, "match_log.parquet"))
    assert back.columns == orig.columns
    assert rows_of_spark(back, back.columns) == rows_of_spark(orig, back.columns)
    assert os.path.isdir(os.path.join(out, "x", "csv"))
