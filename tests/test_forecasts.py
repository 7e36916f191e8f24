"""Ratings, stored predictions, alias proposals, crawl plans and forecasts on small made-up tables."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from formline import jobs
from formline.operators.names import propose_aliases
from formline.plans import features as feat
from formline.plans.crawl import crawl_plan
from formline.plans.ratings import team_ratings
from formline.sources.schemas import WEB_PAGES
from tests.test_ingest import A_ROWS, A_SHOTS, club_page, shoot_page, standings

CLUB_ROW = "league long, comp string, season int, date string, team string, opponent string, venue string, result string"


def club_rows(spark, rows):
    """Made-up current rows of league 1 from (comp, season, date, team, opponent, venue, result)."""
    return spark.createDataFrame([(1, *r) for r in rows], CLUB_ROW)


def test_ratings_follow_results_across_seasons(spark):
    cur = club_rows(
        spark,
        [
            ("A", 2020, "2020-01-01", "x", "y", "Home", "W"),
            ("A", 2020, "2020-01-01", "y", "x", "Away", "L"),
            ("A", 2021, "2021-01-01", "x", "y", "Away", "D"),  # only the guest's row
            ("A", 2021, "2021-01-02", "x", "y", "Home", None),  # still to be played
            ("B", 2021, "2021-01-02", "x", "y", "Home", "L"),  # another competition starts afresh
            ("A", 2021, "2021-01-03", "misspelt", "y", "Home", "W"),
        ],
    )
    rows = {(r.comp, r.date): r for r in team_ratings(cur).collect()}
    assert set(rows) == {("A", "2020-01-01"), ("A", "2021-01-01"), ("A", "2021-01-02"), ("B", "2021-01-02")}
    assert (rows["A", "2020-01-01"].home_rating, rows["A", "2020-01-01"].expected) == (1500, 0.5)
    drawn = rows["A", "2021-01-01"]
    assert (drawn.team, drawn.home_rating, drawn.away_rating) == ("y", 1490, 1510)
    assert drawn.expected == pytest.approx(0.4712494361)
    last = rows["A", "2021-01-02"]
    assert last.home_rating == pytest.approx(1510 - 20 * (0.5 - 0.4712494361))
    assert last.home_rating + last.away_rating == pytest.approx(3000)
    assert rows["B", "2021-01-02"].home_rating == 1500


def test_every_rating_is_the_sum_of_earlier_gains(spark, tiny_dir):
    rows = jobs.team_ratings(spark, tiny_dir).collect()
    assert rows
    results = {}
    for r in jobs._current_clubs(spark, tiny_dir).select("league", "comp", "season", "date", "team", "opponent", "venue", "result").collect():
        home = r.venue == "Home"
        key = (r.league, r.comp, r.season, r.date, *((r.team, r.opponent) if home else (r.opponent, r.team)))
        if r.result:
            results.setdefault(key, {})[home] = {"W": 1, "D": 0.5, "L": 0}[r.result] if home else {"W": 0, "D": 0.5, "L": 1}[r.result]
    gains = defaultdict(list)
    for r in rows:
        known = results.get((r.league, r.comp, r.season, r.date, r.team, r.opponent), {})
        score = known.get(True, known.get(False))
        if score is not None:
            gains[r.league, r.comp, r.team].append((r.date, 20 * (score - r.expected)))
            gains[r.league, r.comp, r.opponent].append((r.date, -20 * (score - r.expected)))
    for r in rows:
        for club, rating in ((r.team, r.home_rating), (r.opponent, r.away_rating)):
            assert rating == pytest.approx(1500 + sum(g for date, g in gains[r.league, r.comp, club] if date < r.date))


def test_aliases_are_read_off_the_other_sides_rows(spark):
    home = lambda date, team, opponent: ("A", 2020, date, team, opponent, "Home", "W")
    cur = club_rows(
        spark,
        [
            home("d1", "Long Name", "x"), home("d1", "x", "L-Name"),
            home("d2", "Long Name", "y"), home("d2", "y", "L-Name"),
            home("d3", "Long Name", "x"), home("d3", "x", "A-Name"),
            home("d4", "Long Name", "x"), home("d4", "x", "y"),  # names a club of the league: no evidence
            home("d5", "Alone", "nobody"),
        ],
    )
    found = {(r.name, r.alias, r.matches) for r in propose_aliases(cur).collect()}
    assert found == {("Long Name", "L-Name", 2), ("Alone", None, 0)}


def test_crawl_plan_names_the_first_reason(spark):
    site = "https://stats.example"
    clubs = [("a1", "Ay-United", "Ay United"), ("b2", "Bee-Town", "Bee Town"), ("c3", "Cee-City", "Cee City")]
    shots = "/en/squads/{}/2024-2025/matchlogs/all_comps/shooting/X"
    played = [A_ROWS[0]]
    pages = [
        ("/en/comps/9/Testland-League-Stats", standings(9, "Testland League", "2024-2025", None, clubs)),
        ("/en/squads/a1/Ay-United-Stats", club_page(shots.format("a1"), A_ROWS)),  # a match of 8 August has no result yet
        (shots.format("a1"), shoot_page(A_SHOTS)),
        ("/en/squads/b2/Bee-Town-Stats", club_page(shots.format("b2"), played, closed=False)),
    ]

    def plan(last_fetch):
        rows = [(i, site + url, last_fetch, 200, html) for i, (url, html) in enumerate(pages)]
        found = crawl_plan(spark.createDataFrame(rows, WEB_PAGES), per_minute=2).orderBy("position").collect()
        assert [r.position for r in found] == list(range(1, len(found) + 1))
        assert [r.minute for r in found] == [i // 2 for i in range(len(found))]
        return {r.url.removeprefix(site): r.reason for r in found}

    lacking = {"/en/squads/b2/Bee-Town-Stats": "broken", shots.format("b2"): "missing", "/en/squads/c3/Cee-City-Stats": "missing"}
    assert plan(dt.datetime(2024, 8, 8, 23)) == lacking
    assert plan(dt.datetime(2024, 8, 9)) == lacking | {"/en/squads/a1/Ay-United-Stats": "outdated", shots.format("a1"): "outdated"}


def made_up_features(spark, n=400):
    """Rows whose target follows ``poss_diff`` alone; ``promoted_matchup`` never changes."""
    rows = spark.range(n).select(
        F.lit(1).cast("long").alias("league"), F.lit(2020).alias("season"), F.lit("2020-01-01").cast("date").alias("date"),
        F.concat(F.lit("t"), "id").alias("team"),
        *[(F.pmod(F.hash("id", F.lit(p)), F.lit(100)) - 50).cast("double").alias(p) for p in feat.PREDICTORS if p != "promoted_matchup"],
        F.lit(0).alias("promoted_matchup"), F.lit("?").alias("result"),
    )
    return rows.withColumn("target", (F.col("poss_diff") > 0).cast("int"))


def test_forecast_covers_the_fixtures_to_come(spark, small_dir, tmp_path):
    out = str(tmp_path / "forecast")
    rows = jobs.forecast_from_pages(spark, small_dir, out).collect()
    features = spark.read.parquet(f"{out}/features")
    assert {(r.league, r.date, r.team) for r in rows} == {(r.league, r.date, r.team) for r in features.filter("result IS NULL").collect()}
    assert all((r.outcome == "Win") == (r.p_win > 0.5) and 0 <= r.p_win <= 1 for r in rows)
    for part in ("match_log", "rejects", "model/metadata", "forecasts"):
        assert (tmp_path / "forecast" / part).is_dir()
