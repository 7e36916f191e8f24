"""Elo strength of clubs before each match, carried from season to season."""

from __future__ import annotations

import sys
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.functions.labels import other_side

# Executors run the rating below and need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

START = 1500.0
STEP = 20.0
"""Points at stake in one match."""
SCORES = {"W": 1.0, "D": 0.5, "L": 0.0}

RATED = (
    "league long, comp string, season int, date string, team string, opponent string, "
    "home_rating double, away_rating double, expected double"
)


def matches(cur: DataFrame) -> DataFrame:
    """(league, comp, season, date, team, opponent, result): each match once, as the home club sees it.

    ``cur`` holds current rows with aliased ``team``. One side's row suffices;
    the home club's result counts before the away club's. Clubs that no row of
    their league names as an opponent are left out: their spelling is broken, and
    their matches stand in the log under the right one.
    """
    named = cur.select("league", F.col("opponent").alias("team")).distinct()
    home = F.col("venue") == "Home"
    rows = cur.filter(F.col("venue").isin("Home", "Away")).join(named, ["league", "team"], "left_semi")
    result = F.when(home, F.col("result")).otherwise(other_side("result"))
    sides = rows.select(
        "league", "comp", "season", "date",
        F.when(home, F.col("team")).otherwise(F.col("opponent")).alias("team"),
        F.when(home, F.col("opponent")).otherwise(F.col("team")).alias("opponent"),
        F.when(result.isNotNull(), F.struct((~home).alias("guest"), result.alias("result"))).alias("r"),
    )
    once = sides.groupBy("league", "comp", "season", "date", "team", "opponent").agg(F.min("r").alias("r"))
    return once.withColumn("result", F.col("r.result")).drop("r")


def rate(games: pd.DataFrame) -> pd.DataFrame:
    """Ratings before each match of one competition. Matches of one day don't see each other's outcome."""
    games = games.sort_values(["date", "team", "opponent"], ignore_index=True)
    ratings: dict[str, float] = {}
    before = []
    for _, day in groupby(zip(games["date"], games["team"], games["opponent"], games["result"]), key=itemgetter(0)):
        gains = []
        for _, home, away, result in day:
            own, other = ratings.get(home, START), ratings.get(away, START)
            expected = 1 / (1 + 10 ** ((other - own) / 400))
            before.append((own, other, expected))
            if result in SCORES:
                gains.append((home, away, STEP * (SCORES[result] - expected)))
        for home, away, gain in gains:
            ratings[home] = ratings.get(home, START) + gain
            ratings[away] = ratings.get(away, START) - gain
    games[["home_rating", "away_rating", "expected"]] = before
    return games.drop(columns="result")


def team_ratings(cur: DataFrame) -> DataFrame:
    """Both clubs' ratings before each match and the home club's expected score, also for matches to come.

    A rating depends on all earlier matches of the competition, so each
    competition is rated by one task. It holds a few hundred matches a season,
    however large its league is, and competitions are rated side by side.
    """
    return matches(cur).groupBy("league", "comp").applyInPandas(rate, RATED)
