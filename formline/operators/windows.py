"""Per club-season window operators: rolling form, unbeaten streaks, season ranks.

A club-season holds at most 38 match dates, so windows partitioned by
(league, season, club) are small and cannot skew. All windows that share a
specification are emitted in one ``select`` so Spark evaluates them in one
Window node over one sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formline.functions.labels import unbeaten_flag
from formline.operators.ranking import exact_rank, prefix_bucket
from formline.sources.schemas import MEASURES
from formline.sources.sql_fragments import CURRENT_CLUBS, CURRENT_ROWS

SEASON_KEY = ("league", "season")


def club_season_window(club: str = "team", order: str = "date"):
    return Window.partitionBy("league", "season", club).orderBy(order)


def rolling_form(df: DataFrame, cols=MEASURES, n: int = 5, club: str = "team", order: str = "date", suffix: str = "_form") -> DataFrame:
    """Mean of the non-null values among the previous ``n`` rows of the club-season.

    The current row is excluded; a NULL takes a slot but is not averaged; the
    mean is NULL when no value in the frame is non-null. Restarts each season.
    """
    w = club_season_window(club, order).rowsBetween(-n, -1)
    return df.select("*", *[F.avg(c).over(w).alias(f"{c}{suffix}") for c in cols])


def unbeaten_streak(
    df: DataFrame,
    result: str = "result",
    club: str = "team",
    order: str = "date",
    counted: str | None = None,
    out: str = "streak",
) -> DataFrame:
    """Length of the unbeaten run (W or D) that ends just before each row.

    A loss or a missing result ends the run; the season's first row has 0.
    With ``counted`` (a boolean column), only rows where it is true take part
    in runs: other rows neither extend nor break them, and still get the run
    that precedes them.
    """
    w = club_season_window(club, order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    part = F.lit(True) if counted is None else F.coalesce(F.col(counted), F.lit(False))
    idx = F.sum(part.cast("int")).over(upto)
    staged = df.withColumn("_part", part).withColumn("_idx", idx)
    last_break = F.max(F.when(F.col("_part") & ~unbeaten_flag(result), F.col("_idx"))).over(before)
    prev_count = F.coalesce(F.sum(F.col("_part").cast("int")).over(before), F.lit(0))
    return staged.withColumn(out, (prev_count - F.coalesce(last_break, F.lit(0))).cast("int")).drop("_part", "_idx")


def previous_value(df: DataFrame, value, out: str, club: str = "team", order: str = "date") -> DataFrame:
    """``value`` of the row just before in the club-season; NULL on the season's first row."""
    return df.withColumn(out, F.lag(value).over(club_season_window(club, order)))


PREVIOUS_VALUE_SQL = f"""
WITH {CURRENT_CLUBS},
u AS (SELECT *, coalesce(result IN ('W', 'D'), false) AS unbeaten FROM clubs_current)
SELECT league, season, team, date, unbeaten,
    lag(unbeaten) OVER (PARTITION BY league, season, team ORDER BY date) AS previous_unbeaten
FROM u
"""


def season_rank(clubs: DataFrame, club: str = "team", out: str = "rank") -> DataFrame:
    """1-based position of each club in its league-season in binary name order.

    ``clubs`` holds one row per (league, season, club). The numbering is
    split by name prefix so one large league-season is not sorted in one task.
    """
    ranked = exact_rank(clubs, SEASON_KEY, [club], prefix_bucket(F.col(club)), out)
    return ranked.withColumn(out, F.col(out).cast("int"))


def first_per_key(df: DataFrame, keys, order: str) -> DataFrame:
    """The row with the smallest ``order`` per key (a partial per-key limit runs before the shuffle)."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")

TEAM_ROLLING_FORM_SQL = f"""
WITH {CURRENT_CLUBS}
SELECT league, season, team, CASE WHEN regexp_matches(date, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN try_cast(date AS DATE) END AS date,
    avg(CASE WHEN isnan(sh) THEN NULL ELSE sh END) OVER w AS sh_form,
    avg(CASE WHEN isnan(sot) THEN NULL ELSE sot END) OVER w AS sot_form,
    avg(CASE WHEN isnan(dist) THEN NULL ELSE dist END) OVER w AS dist_form,
    avg(CASE WHEN isnan(gf) THEN NULL ELSE gf END) OVER w AS gf_form,
    avg(CASE WHEN isnan(ga) THEN NULL ELSE ga END) OVER w AS ga_form,
    avg(CASE WHEN isnan(xg) THEN NULL ELSE xg END) OVER w AS xg_form,
    avg(CASE WHEN isnan(xga) THEN NULL ELSE xga END) OVER w AS xga_form,
    avg(CASE WHEN isnan(poss) THEN NULL ELSE poss END) OVER w AS poss_form
FROM clubs_current
WINDOW w AS (PARTITION BY league, season, team ORDER BY date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""

UNBEATEN_STREAKS_SQL = f"""
WITH {CURRENT_CLUBS},
i AS (SELECT *, row_number() OVER (PARTITION BY league, season, team ORDER BY date) AS idx FROM clubs_current)
SELECT league, season, team, CASE WHEN regexp_matches(date, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN try_cast(date AS DATE) END AS date,
    (idx - 1 - coalesce(max(CASE WHEN NOT coalesce(result IN ('W', 'D'), false) THEN idx END) OVER (
        PARTITION BY league, season, team ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))::INT AS streak
FROM i
"""

SEASON_RANKS_SQL = """
WITH c AS (
    SELECT DISTINCT m.league, m.season, coalesce(a.alias, m.team) AS team
    FROM match_log m LEFT JOIN team_aliases a ON m.team = a.name
)
SELECT league, season, team, row_number() OVER (PARTITION BY league, season ORDER BY team)::INT AS rank FROM c
"""
