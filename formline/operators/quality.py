"""Row rules of the match log, and the quarantine of rows that break them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.functions.calendar import parse_date

NON_NEGATIVE = ["gf", "ga", "xg", "xga", "sh", "sot", "dist"]


def rule_violation(df: DataFrame) -> DataFrame:
    """Add ``match_date`` (parsed) and ``reason``: the first rule a row breaks, or NULL.

    Rules in order: 'bad_date', 'bad_venue', 'bad_result', 'bad_measure'.
    """
    d = parse_date("date")
    neg = F.lit(False)
    for c in NON_NEGATIVE:
        neg = neg | F.coalesce(F.col(c) < 0, F.lit(False))
    poss_bad = F.coalesce((F.col("poss") < 0) | (F.col("poss") > 100), F.lit(False))
    sot_bad = F.coalesce(F.col("sot") > F.col("sh"), F.lit(False))
    venue_ok = F.coalesce(F.col("venue").isin("Home", "Away"), F.lit(False))
    result_ok = F.col("result").isNull() | F.col("result").isin("W", "D", "L")
    reason = (
        F.when(d.isNull(), "bad_date")
        .when(~venue_ok, "bad_venue")
        .when(~result_ok, "bad_result")
        .when(neg | poss_bad | sot_bad, "bad_measure")
    )
    return df.withColumn("match_date", d).withColumn("reason", reason)

LOAD_MATCH_LOG_SQL = """
WITH m AS (
    SELECT * REPLACE (
        CASE WHEN isnan(gf) THEN NULL ELSE gf END AS gf, CASE WHEN isnan(ga) THEN NULL ELSE ga END AS ga,
        CASE WHEN isnan(xg) THEN NULL ELSE xg END AS xg, CASE WHEN isnan(xga) THEN NULL ELSE xga END AS xga,
        CASE WHEN isnan(poss) THEN NULL ELSE poss END AS poss, CASE WHEN isnan(sh) THEN NULL ELSE sh END AS sh,
        CASE WHEN isnan(sot) THEN NULL ELSE sot END AS sot, CASE WHEN isnan(dist) THEN NULL ELSE dist END AS dist),
        CASE WHEN regexp_matches(date, '^\\d{4}-\\d{2}-\\d{2}$') THEN try_cast(date AS DATE) END AS match_date
    FROM match_log
)
SELECT league, season, team, opponent, match_date, time, comp, round, day, venue, result,
    gf, ga, xg, xga, poss, sh, sot, dist, match_report, scraped_at,
    CASE WHEN match_date IS NULL THEN 'bad_date'
         WHEN venue IS NULL OR venue NOT IN ('Home', 'Away') THEN 'bad_venue'
         WHEN result IS NOT NULL AND result NOT IN ('W', 'D', 'L') THEN 'bad_result'
         WHEN coalesce(gf < 0, false) OR coalesce(ga < 0, false) OR coalesce(xg < 0, false) OR coalesce(xga < 0, false)
           OR coalesce(sh < 0, false) OR coalesce(sot < 0, false) OR coalesce(dist < 0, false)
           OR coalesce(poss < 0 OR poss > 100, false) OR coalesce(sot > sh, false) THEN 'bad_measure'
    END AS reason
FROM m
"""
