"""Club name aliasing: the log's long spellings to the short ones used as opponents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.session import stored
from formline.sources.sql_fragments import CURRENT_CLUBS


def normalize_names(df: DataFrame, aliases: DataFrame, col: str = "team", out: str | None = None) -> DataFrame:
    """Map ``col`` through the alias table (exact, case-sensitive); unknown names pass through.

    The alias table has a fixed size, so the planner broadcasts it from its
    file statistics; no hint is forced.
    """
    out = out or col
    a = aliases.select(F.col("name").alias("_alias_name"), F.col("alias").alias("_alias"))
    joined = df.join(a, F.col(col) == F.col("_alias_name"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_alias"), F.col(col))).drop("_alias_name", "_alias")


def unmatched_names(log: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per league, names seen only as (aliased) team or only as opponent."""
    teams = normalize_names(log.select("league", "team"), aliases, "team", "name").select("league", "name").distinct()
    opps = log.select("league", F.col("opponent").alias("name")).distinct()
    team_only = teams.join(opps, ["league", "name"], "left_anti").withColumn("side", F.lit("team_only"))
    opp_only = opps.join(teams, ["league", "name"], "left_anti").withColumn("side", F.lit("opponent_only"))
    return team_only.unionByName(opp_only)

NORMALIZE_TEAM_NAMES_SQL = """
SELECT DISTINCT m.league, m.team, coalesce(a.alias, m.team) AS club
FROM match_log m LEFT JOIN team_aliases a ON m.team = a.name
"""

UNMATCHED_NAMES_SQL = """
WITH t AS (
    SELECT DISTINCT m.league, coalesce(a.alias, m.team) AS name FROM match_log m LEFT JOIN team_aliases a ON m.team = a.name
),
o AS (SELECT DISTINCT league, opponent AS name FROM match_log)
SELECT league, name, 'team_only' AS side FROM (SELECT * FROM t EXCEPT SELECT * FROM o)
UNION ALL
SELECT league, name, 'opponent_only' FROM (SELECT * FROM o EXCEPT SELECT * FROM t)
"""


def propose_aliases(cur: DataFrame) -> DataFrame:
    """(league, name, alias, matches) of clubs that no opponent's row names, with the spelling those rows use.

    ``cur`` holds current rows with aliased ``team``. Where a lost club plays
    somebody, that side's own row of the day shows how the log spells the lost
    club. The spelling seen on most days wins; one that is itself a club of the
    league is no evidence. Without evidence ``alias`` is null and ``matches`` 0.
    """
    day = ["league", "season", "date"]
    clubs = cur.select("league", F.col("team").alias("name")).distinct()
    named = cur.select("league", F.col("opponent").alias("name")).distinct()
    lost = stored(clubs.join(named, ["league", "name"], "left_anti"), "lost_clubs")
    played = cur.select(*day, F.col("team").alias("name"), F.col("opponent").alias("other")).join(lost, ["league", "name"], "left_semi")
    shown = cur.select(*day, F.col("team").alias("other"), F.col("opponent").alias("alias"))
    seen = played.join(shown, [*day, "other"]).select(*day, "name", "alias")
    seen = seen.join(clubs.withColumnRenamed("name", "alias"), ["league", "alias"], "left_anti").distinct()
    counts = seen.groupBy("league", "name", "alias").agg(F.count("*").alias("n"))
    best = counts.groupBy("league", "name").agg(F.min(F.struct((-F.col("n")).alias("fewer"), "alias")).alias("best"))
    return lost.join(best, ["league", "name"], "left").select(
        "league", "name", F.col("best.alias").alias("alias"), F.coalesce(-F.col("best.fewer"), F.lit(0)).cast("long").alias("matches")
    )


PROPOSE_ALIASES_SQL = f"""
WITH {CURRENT_CLUBS},
lost AS (
    SELECT DISTINCT league, team AS name FROM clubs_current c
    WHERE NOT EXISTS (SELECT 1 FROM clubs_current o WHERE o.league = c.league AND o.opponent = c.team)
),
seen AS (
    SELECT l.league, l.name, o.opponent AS alias, count(DISTINCT (c.season, c.date)) AS matches
    FROM lost l
    JOIN clubs_current c ON c.league = l.league AND c.team = l.name
    JOIN clubs_current o ON o.league = c.league AND o.season = c.season AND o.date = c.date AND o.team = c.opponent
    WHERE NOT EXISTS (SELECT 1 FROM clubs_current k WHERE k.league = o.league AND k.team = o.opponent)
    GROUP BY ALL
)
SELECT l.league, l.name, s.alias, coalesce(s.matches, 0) AS matches
FROM lost l LEFT JOIN (
    SELECT * FROM seen QUALIFY row_number() OVER (PARTITION BY league, name ORDER BY matches DESC, alias) = 1
) s USING (league, name)
"""
