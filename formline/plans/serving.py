"""Answering fixture requests from the stored feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.functions.labels import NOT_FOUND_MESSAGE, outcome_text
from formline.operators.windows import first_per_key
from formline.plans.features import PREDICTORS

LOOKUP_KEY = ["league", "season", "round", "team", "opponent"]


def lookup_features(features: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per request: 'found' with the nine predictors of the exact fixture, or 'not_found'.

    Matching is exact (case, spaces and sides count). Should the feature
    table hold two rows for one fixture key, the earliest is used, so a
    request is never answered twice.
    """
    rows = first_per_key(features.select(*LOOKUP_KEY, "date", *PREDICTORS), LOOKUP_KEY, "date").drop("date")
    found = rows.withColumn("_found", F.lit(True))
    j = requests.select("request_id", *LOOKUP_KEY).join(found, LOOKUP_KEY, "left")
    status = F.when(F.col("_found"), "found").otherwise("not_found")
    return j.select("request_id", status.alias("status"), *PREDICTORS)


def answer_requests(looked_up: DataFrame, prediction: str = "prediction") -> DataFrame:
    """'Win' / 'Non-Win' for found requests, the not-found message otherwise."""
    outcome = F.when(F.col("status") == "found", outcome_text(F.col(prediction).cast("int"))).otherwise(
        F.lit(NOT_FOUND_MESSAGE)
    )
    return looked_up.select("request_id", "status", outcome.alias("outcome"))


def _features_sql() -> str:
    from formline.plans.features import HOME_MATCH_FEATURES_SQL

    return HOME_MATCH_FEATURES_SQL


LOOKUP_FEATURES_SQL = f"""
WITH f AS ({_features_sql()}),
k AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY league, season, round, team, opponent ORDER BY date) AS r FROM f
    ) WHERE r = 1
)
SELECT q.request_id, CASE WHEN k.team IS NULL THEN 'not_found' ELSE 'found' END AS status,
    k.sot_diff, k.poss_diff, k.unbeaten_streak_diff, k.ga_diff, k.gf_diff, k.xg_diff, k.xga_diff,
    k.last_season_rank, k.promoted_matchup
FROM fixture_requests q LEFT JOIN k
  ON q.league = k.league AND q.season = k.season AND q.round = k.round AND q.team = k.team AND q.opponent = k.opponent
"""
