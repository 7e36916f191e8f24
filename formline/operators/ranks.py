"""Last season's rank of each club, with supplied ranks for a league's first season."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.operators.windows import season_rank

PROMOTED = -1
"""Rank marker of a club that did not play in the league the season before."""


def earliest_season(log: DataFrame) -> DataFrame:
    """First season of each league: (league, first_season). A small aggregate with a map-side combine."""
    return log.groupBy("league").agg(F.min("season").alias("first_season"))


def previous_season_rank(
    clubs: DataFrame,
    ranks: DataFrame,
    firsts: DataFrame,
    prior_ranks: DataFrame,
    club: str = "team",
    rank: str = "rank",
    require_prior: bool = False,
) -> DataFrame:
    """Add ``last_rank`` to one row per (league, season, club).

    ``ranks`` holds (league, season, club, rank). A club's last rank is its
    rank in the same league one season earlier, else -1 (promoted, or back
    after a gap). In the league's first season (``firsts``), the supplied
    ``prior_ranks`` apply; a club without one gets NULL, or stops the job
    when ``require_prior`` is set.
    """
    prev = ranks.select(
        "league",
        (F.col("season") + 1).alias("season"),
        F.col(club).alias(club),
        F.col(rank).alias("_prev_rank"),
    )
    prior = prior_ranks.select("league", F.col("team").alias(club), F.col("rank").alias("_prior")).dropDuplicates(
        ["league", club]
    )
    out = (
        clubs.join(prev, ["league", "season", club], "left")
        .join(firsts, ["league"], "left")
        .join(prior, ["league", club], "left")
    )
    first = F.col("season") == F.col("first_season")
    if require_prior:
        missing = F.raise_error(
            F.concat(F.lit("no prior rank for club "), F.col(club), F.lit(" of league "), F.col("league").cast("string"))
        )
        seeded = F.when(F.col("_prior").isNull(), missing.cast("int")).otherwise(F.col("_prior"))
    else:
        seeded = F.col("_prior")
    last = F.when(first, seeded).otherwise(F.coalesce(F.col("_prev_rank"), F.lit(PROMOTED)))
    return out.withColumn("last_rank", last.cast("int")).drop("_prev_rank", "_prior", "first_season")


def last_season_ranks(clubs: DataFrame, firsts: DataFrame, prior_ranks: DataFrame, club: str = "team", require_prior: bool = False) -> DataFrame:
    """Alphabetical season ranks of ``clubs`` (one row per league, season, club), then last season's."""
    ranked = season_rank(clubs, club)
    return previous_season_rank(clubs, ranked, firsts, prior_ranks, club, require_prior=require_prior)


def promoted_matchup(own_last, partner_last):
    """+1 when only this club was promoted, -1 when only the partner was, else 0."""
    own = F.col(own_last) == PROMOTED
    other = F.col(partner_last) == PROMOTED
    return (
        F.when(own & ~other, 1).when(other & ~own, -1).otherwise(0).cast("int")
    )

EARLIEST_SEASONS_SQL = "SELECT league, min(season) AS first_season FROM match_log GROUP BY league"

LAST_SEASON_RANKS_SQL = """
WITH c AS (
    SELECT DISTINCT m.league, m.season, coalesce(a.alias, m.team) AS team
    FROM match_log m LEFT JOIN team_aliases a ON m.team = a.name
),
r AS (SELECT *, row_number() OVER (PARTITION BY league, season ORDER BY team) AS rnk FROM c),
f AS (SELECT league, min(season) AS first_season FROM match_log GROUP BY league)
SELECT c.league, c.season, c.team,
    (CASE WHEN c.season = f.first_season THEN pr.rank ELSE coalesce(p.rnk, -1) END)::INT AS last_rank
FROM c JOIN f ON c.league = f.league
LEFT JOIN r p ON p.league = c.league AND p.season = c.season - 1 AND p.team = c.team
LEFT JOIN (SELECT DISTINCT league, team, rank FROM prior_ranks) pr ON pr.league = c.league AND pr.team = c.team
"""
