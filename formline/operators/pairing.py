"""Pairing each match row with the other side's row of the same match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from formline.sources.sql_fragments import CURRENT_CLUBS, CURRENT_ROWS

PARTNER_KEY = ("league", "season", "date")


def partner_side(df: DataFrame, cols, club: str = "team", prefix: str = "opp_", opponent: str = "opponent") -> DataFrame:
    """The columns a row lends to the row it partners: key, club, its opponent and ``cols`` renamed with ``prefix``."""
    return df.select(
        *[F.col(k).alias(f"_pk_{k}") for k in PARTNER_KEY],
        F.col(club).alias("_partner"),
        F.col(opponent).alias("_partner_opp"),
        *[F.col(c).alias(prefix + c) for c in cols],
    )


def attach_partner(
    df: DataFrame,
    partner: DataFrame,
    how: str = "inner",
    opponent: str = "opponent",
    flag: str | None = None,
    mutual: bool = False,
    club: str = "team",
) -> DataFrame:
    """Join each row to the row of the same league, season and date whose club is its opponent.

    ``partner`` comes from :func:`partner_side`. With ``mutual`` the partner
    must also name this row's club as its opponent, so a club whose two
    spellings never meet pairs with nobody. An inner join drops rows without
    a partner; a left join keeps them, and ``flag`` then names a boolean
    column that tells whether a partner was found.
    """
    cond = [F.col(k) == F.col(f"_pk_{k}") for k in PARTNER_KEY] + [F.col(opponent) == F.col("_partner")]
    if mutual:
        cond.append(F.col(club) == F.col("_partner_opp"))
    joined = df.join(partner, cond, how).drop(*[f"_pk_{k}" for k in PARTNER_KEY])
    if flag:
        joined = joined.withColumn(flag, F.col("_partner").isNotNull())
    return joined.drop("_partner", "_partner_opp")


def mirror_problems(cur: DataFrame) -> DataFrame:
    """Rows whose mirror is missing ('unmirrored') or disagrees on goals or expected goals.

    ``cur`` holds current rows with aliased ``club`` and raw ``team``. The
    mirror is the row of the same league, season and date whose opponent is
    this club and whose club is this opponent.
    """
    mirror = cur.select(
        *[F.col(k).alias(f"_pk_{k}") for k in PARTNER_KEY],
        F.col("club").alias("_m_club"),
        F.col("opponent").alias("_m_opp"),
        F.col("gf").alias("_m_gf"),
        F.col("ga").alias("_m_ga"),
        F.col("xg").alias("_m_xg"),
        F.col("xga").alias("_m_xga"),
        F.lit(True).alias("_m"),
    )
    cond = [F.col(k) == F.col(f"_pk_{k}") for k in PARTNER_KEY] + [
        F.col("club") == F.col("_m_opp"),
        F.col("opponent") == F.col("_m_club"),
    ]
    j = cur.join(mirror, cond, "left")
    score_bad = ~(F.col("gf").eqNullSafe(F.col("_m_ga")) & F.col("ga").eqNullSafe(F.col("_m_gf")))
    xg_bad = ~(F.col("xg").eqNullSafe(F.col("_m_xga")) & F.col("xga").eqNullSafe(F.col("_m_xg")))
    problems = F.filter(
        F.array(
            F.when(F.col("_m").isNull(), F.lit("unmirrored")),
            F.when(F.col("_m").isNotNull() & score_bad, F.lit("score_mismatch")),
            F.when(F.col("_m").isNotNull() & xg_bad, F.lit("xg_mismatch")),
        ),
        lambda p: p.isNotNull(),
    )
    return j.select("league", "season", "team", "date", F.explode(problems).alias("problem")).distinct()

MIRROR_CHECK_SQL = f"""
WITH {CURRENT_CLUBS},
j AS (
    SELECT a.league, a.season, a.raw_team AS team, a.date, b.team IS NOT NULL AS has_mirror,
        NOT (a.gf IS NOT DISTINCT FROM b.ga AND a.ga IS NOT DISTINCT FROM b.gf) AS score_bad,
        NOT (a.xg IS NOT DISTINCT FROM b.xga AND a.xga IS NOT DISTINCT FROM b.xg) AS xg_bad
    FROM clubs_current a LEFT JOIN clubs_current b
      ON a.league = b.league AND a.season = b.season AND a.date = b.date AND b.opponent = a.team AND b.team = a.opponent
)
SELECT DISTINCT league, season, team, date, 'unmirrored' AS problem FROM j WHERE NOT has_mirror
UNION SELECT league, season, team, date, 'score_mismatch' FROM j WHERE has_mirror AND score_bad
UNION SELECT league, season, team, date, 'xg_mismatch' FROM j WHERE has_mirror AND xg_bad
"""
