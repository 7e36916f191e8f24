"""Views of the match log: snapshots, orderings and audits built on current rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formline.functions.calendar import day_code, kickoff_hour, parse_date, round_number
from formline.functions.labels import unbeaten_flag
from formline.operators.current import current_rows
from formline.operators.ranking import range_rank
from formline.sources.sql_fragments import CURRENT_CLUBS, CURRENT_ROWS


def order_matches(log: DataFrame) -> DataFrame:
    """Current rows numbered from 0 in (team, season, date, league) order, NULLs last.

    The rows are numbered in sampled ranges, not in a single-partition sort.
    """
    order = [F.col(c).asc_nulls_last() for c in ("team", "season", "date", "league")]
    return range_rank(current_rows(log), order, "row_no").select(
        "row_no", "league", "season", "team", "date", "opponent", "venue", "result"
    )


def league_table(cur: DataFrame, log: DataFrame) -> DataFrame:
    """Points, goals and position of every club per competition and season, from match results.

    ``cur`` holds current rows with aliased ``team``. Each row tells of both
    clubs, so a club whose own pages were lost keeps its matches: per club and
    date its own row counts, else its opponent's. Clubs are the names that
    occur as an opponent in ``log``.
    """
    match = ["league", "comp", "season", "date"]
    side = lambda club, scored, conceded, own: F.struct(
        F.col(club).alias("team"), F.lit(own).alias("own"), F.col(scored).alias("scored"), F.col(conceded).alias("conceded")
    )
    both = F.explode(F.array(side("team", "gf", "ga", True), side("opponent", "ga", "gf", False)))
    played = cur.dropna(subset=["gf", "ga"]).select(*match, both.alias("side")).select(*match, "side.*")
    names = log.select("league", "season", F.col("opponent").alias("team")).distinct()
    best = played.groupBy(*match, "team").agg(F.max(F.struct("own", "scored", "conceded")).alias("m")).join(names, ["league", "season", "team"], "left_semi")
    won, drawn = F.col("m.scored") > F.col("m.conceded"), F.col("m.scored") == F.col("m.conceded")
    table = best.groupBy("league", "comp", "season", "team").agg(
        F.count(F.lit(1)).cast("int").alias("played"),
        F.sum(F.when(won, 3).when(drawn, 1).otherwise(0)).cast("int").alias("points"),
        F.sum(F.col("m.scored") - F.col("m.conceded")).alias("goal_difference"),
        F.sum("m.scored").alias("goals_for"),
    )
    # A competition of one season has a few dozen clubs at most.
    order = [F.desc("points"), F.desc("goal_difference"), F.desc("goals_for"), "team"]
    return table.withColumn("position", F.row_number().over(Window.partitionBy("league", "comp", "season").orderBy(*order)).cast("int"))


LEAGUE_TABLE_SQL = f"""
WITH {CURRENT_CLUBS},
names AS (SELECT DISTINCT league, season, opponent AS team FROM match_log),
sides AS (
    SELECT league, comp, season, date, team, 1 AS own, gf AS scored, ga AS conceded FROM clubs_current
    UNION ALL
    SELECT league, comp, season, date, opponent, 0, ga, gf FROM clubs_current
),
best AS (
    SELECT * FROM sides SEMI JOIN names USING (league, season, team)
    WHERE NOT isnan(scored) AND NOT isnan(conceded)
    QUALIFY row_number() OVER (PARTITION BY league, comp, season, date, team ORDER BY own DESC, scored DESC, conceded DESC) = 1
),
t AS (
    SELECT league, comp, season, team, count(*)::INT AS played,
        sum(CASE WHEN scored > conceded THEN 3 WHEN scored = conceded THEN 1 ELSE 0 END)::INT AS points,
        sum(scored - conceded) AS goal_difference, sum(scored) AS goals_for
    FROM best GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY league, comp, season
    ORDER BY points DESC, goal_difference DESC, goals_for DESC, team)::INT AS position
FROM t
"""


def parse_calendar(log: DataFrame) -> DataFrame:
    """Round number, date, kick-off hour and weekday code of each current row."""
    cur = current_rows(log)
    d = parse_date("date")
    return cur.select(
        "league",
        "season",
        "team",
        "date",
        round_number("round").alias("round_no"),
        d.alias("match_date"),
        kickoff_hour("time").alias("hour"),
        day_code(d).alias("day_code"),
    )


def team_form_snapshot(cur: DataFrame, season: int, cols=("gf", "ga", "xg", "xga"), n: int = 5) -> DataFrame:
    """Per (league, club) in ``season``: played count, form over the last ``n`` played rows,
    current unbeaten run and next unplayed fixture.

    ``cur`` holds current rows with aliased ``team``. One window orders each
    club-season with played rows first, newest first; one aggregate then
    reads everything off that order.
    """
    rows = cur.filter(F.col("season") == season)
    played = F.col("result").isNotNull()
    w = Window.partitionBy("league", "team").orderBy(F.col("result").isNull(), F.col("date").desc())
    ranked = rows.withColumn("_rn", F.row_number().over(w))
    recent = played & (F.col("_rn") <= n)
    n_played = F.count_if(played)
    first_break = F.min(F.when(played & ~unbeaten_flag("result"), F.col("_rn")))
    aggs = [n_played.cast("int").alias("n_played")]
    aggs += [F.avg(F.when(recent, F.col(c))).alias(f"{c}_form") for c in cols]
    aggs += [
        F.coalesce(first_break - 1, n_played).cast("int").alias("streak"),
        F.min_by(F.struct(parse_date("date").alias("d"), F.col("opponent").alias("o")), F.when(~played, F.col("date"))).alias("_next"),
    ]
    g = ranked.groupBy("league", "team").agg(*aggs)
    return g.select(
        "league",
        "team",
        "n_played",
        *[f"{c}_form" for c in cols],
        "streak",
        F.col("_next.d").alias("next_date"),
        F.col("_next.o").alias("next_opponent"),
    )

TEAM_FORM_SNAPSHOT_SQL = f"""
WITH {CURRENT_CLUBS},
s AS (
    SELECT *, row_number() OVER (PARTITION BY league, team ORDER BY result IS NULL, date DESC) AS rn
    FROM clubs_current WHERE season = 2025
)
SELECT league, team, count(*) FILTER (WHERE result IS NOT NULL)::INT AS n_played,
    avg(gf) FILTER (WHERE result IS NOT NULL AND rn <= 5) AS gf_form,
    avg(ga) FILTER (WHERE result IS NOT NULL AND rn <= 5) AS ga_form,
    avg(xg) FILTER (WHERE result IS NOT NULL AND rn <= 5) AS xg_form,
    avg(xga) FILTER (WHERE result IS NOT NULL AND rn <= 5) AS xga_form,
    coalesce(min(rn) FILTER (WHERE result IS NOT NULL AND result NOT IN ('W', 'D')) - 1,
             count(*) FILTER (WHERE result IS NOT NULL))::INT AS streak,
    try_cast(min(date) FILTER (WHERE result IS NULL) AS DATE) AS next_date,
    arg_min(opponent, date) FILTER (WHERE result IS NULL) AS next_opponent
FROM s GROUP BY league, team
"""
