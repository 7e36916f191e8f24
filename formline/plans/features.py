"""Point-in-time match features: form, streak and last-season rank against the opponent.

Plan shape: the log is aliased (broadcast dictionary join), clustered once
by (league, season, club), and de-duplicated and windowed inside that one
exchange. Rows then meet their partner rows of the same match through one
equi-join; streaks and ranks follow over paired rows, and a narrow second
join brings the partner's streak and rank to the home rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.functions.calendar import parse_date, round_half_even, round_number
from formline.functions.labels import win_label
from formline.operators.current import current_rows
from formline.operators.names import normalize_names
from formline.operators.pairing import attach_partner, partner_side
from formline.operators.ranks import earliest_season, last_season_ranks, promoted_matchup
from formline.operators.windows import rolling_form, unbeaten_streak
from formline.session import checkpointed, stored
from formline.sources.schemas import MEASURES

REQUIRED_DIFFS = ["sh", "sot", "gf", "ga", "xg", "xga", "poss"]
"""Differences a feature row must have; shot distance may be missing."""

ROUNDED_DIFFS = ["sh", "xg", "xga"]
"""Differences rounded half to even to two places."""

PREDICTORS = [
    "sot_diff",
    "poss_diff",
    "unbeaten_streak_diff",
    "ga_diff",
    "gf_diff",
    "xg_diff",
    "xga_diff",
    "last_season_rank",
    "promoted_matchup",
]
"""The nine model inputs, in the fixed order the models are trained on."""

FEATURE_KEY = ["league", "season", "date", "team"]

ROW_COLUMNS = ["league", "season", "team", "opponent", "date", "round", "venue", "result"]
"""What a feature row takes over from its log row."""

LOG_COLUMNS_USED = [*ROW_COLUMNS, *MEASURES, "scraped_at"]
"""What features need of the match log; its other columns are not carried through the joins."""

FEATURE_COLUMNS = [
    "league",
    "round",
    "season",
    "date",
    "team",
    "opponent",
    "venue",
    "result",
    "sh_diff",
    "sot_diff",
    "gf_diff",
    "ga_diff",
    "xg_diff",
    "xga_diff",
    "poss_diff",
    "unbeaten_streak_diff",
    "last_season_rank",
    "promoted_matchup",
    "target",
]


def current_club_rows(log: DataFrame, aliases: DataFrame) -> DataFrame:
    """Latest scrape per (league, season, team, date), with ``team`` replaced by the aliased club.

    The raw spelling stays in ``raw_team``. Rows are clustered by
    (league, season, team) so later club-season windows need no new exchange.
    """
    named = normalize_names(log.withColumn("raw_team", F.col("team")), aliases, "team")
    return current_rows(
        named,
        key=("league", "season", "team", "raw_team", "date"),
        cluster_by=("league", "season", "team"),
    )


def team_form(log: DataFrame, aliases: DataFrame) -> DataFrame:
    """Current club rows with the eight ``<measure>_form`` columns."""
    return rolling_form(current_club_rows(log, aliases), MEASURES)


def form_differences(log: DataFrame, aliases: DataFrame) -> DataFrame:
    """Home rows with own form minus the partner's form, unrounded."""
    form = team_form(log, aliases)
    cols = [f"{m}_form" for m in MEASURES]
    paired = attach_partner(form.filter(F.col("venue") == "Home"), partner_side(form, cols))
    diffs = [(F.col(f"{m}_form") - F.col(f"opp_{m}_form")).alias(f"{m}_diff") for m in MEASURES]
    out = paired.select(
        "league",
        "season",
        parse_date("date").alias("date"),
        "team",
        "opponent",
        *diffs,
        win_label("result").alias("target"),
    ).dropna(subset=[f"{m}_diff" for m in REQUIRED_DIFFS])
    return out.select(
        "league", "season", "date", "team", "opponent",
        *[f"{m}_diff" for m in ["sh", "sot", "dist", "gf", "ga", "xg", "xga", "poss"]],
        "target",
    )


def side_table(log: DataFrame, aliases: DataFrame, prior_ranks: DataFrame, require_prior: bool = True, ranks: DataFrame | None = None) -> DataFrame:
    """Every current club row with its form less its partner's, paired flag, streak and last rank.

    Rows pair only mutually (each names the other's club as its opponent):
    a club whose page spelling never meets the opponents' spelling takes no
    part, so it needs no supplied rank in a league's first season.

    ``ranks`` optionally supplies (league, season, team, rank) positions to
    use instead of alphabetical order among paired clubs.
    """
    cols = [f"{m}_form" for m in REQUIRED_DIFFS]
    # Both sides of the pairing read the same windowed rows: keep them instead of recomputing.
    form = stored(team_form(log.select(*LOG_COLUMNS_USED), aliases).select(*ROW_COLUMNS, *cols), "club_form")
    paired = attach_partner(form, partner_side(form, cols), how="left", flag="paired", mutual=True)
    # What follows moves every row again, so it gets one difference in place of each pair of forms.
    diffs = [(F.col(f"{m}_form") - F.col(f"opp_{m}_form")).alias(f"{m}_diff") for m in REQUIRED_DIFFS]
    paired = paired.select(*ROW_COLUMNS, "paired", *diffs)
    streaked = stored(unbeaten_streak(paired, counted="paired"), "club_streaks")
    clubs = streaked.filter("paired").select("league", "season", "team").distinct()
    firsts = earliest_season(log)
    if ranks is None:
        lasts = last_season_ranks(clubs, firsts, prior_ranks, require_prior=require_prior)
    else:
        from formline.operators.ranks import previous_season_rank

        lasts = previous_season_rank(clubs, ranks, firsts, prior_ranks, require_prior=require_prior)
    return streaked.join(lasts.select("league", "season", "team", "last_rank"), ["league", "season", "team"], "left")


def build_features(log: DataFrame, aliases: DataFrame, prior_ranks: DataFrame, require_prior: bool = True, ranks: DataFrame | None = None) -> DataFrame:
    """One feature row per paired home match whose seven required differences are known."""
    sides = side_table(log, aliases, prior_ranks, require_prior, ranks)
    home = sides.filter("paired AND venue = 'Home'")
    partner = partner_side(sides, ["streak", "last_rank"], prefix="p_")
    j = attach_partner(home, partner, mutual=True)
    diff = {m: F.col(f"{m}_diff") for m in REQUIRED_DIFFS}
    for m in ROUNDED_DIFFS:
        diff[m] = round_half_even(diff[m], 2)
    out = j.select(
        "league",
        round_number("round").alias("round"),
        "season",
        parse_date("date").alias("date"),
        "team",
        "opponent",
        "venue",
        "result",
        *[diff[m].alias(f"{m}_diff") for m in REQUIRED_DIFFS],
        (F.col("streak") - F.col("p_streak")).cast("int").alias("unbeaten_streak_diff"),
        (F.col("last_rank") - F.col("p_last_rank")).cast("int").alias("last_season_rank"),
        promoted_matchup("last_rank", "p_last_rank").alias("promoted_matchup"),
        win_label("result").alias("target"),
    )
    return out.dropna(subset=[f"{m}_diff" for m in REQUIRED_DIFFS]).select(*FEATURE_COLUMNS)


def _sql_text(name: str) -> str:
    from importlib import resources

    return resources.files("formline.plans").joinpath(name).read_text()


HOME_MATCH_FEATURES_SQL = _sql_text("home_match_features.sql")
"""Reference SQL (DuckDB) of :func:`build_features` over the stored tables."""

CLASS_BALANCE_SQL = f"""
WITH f AS ({HOME_MATCH_FEATURES_SQL}),
c AS (SELECT count(*) FILTER (WHERE target = 0) AS n0, count(*) FILTER (WHERE target = 1) AS n1 FROM f)
SELECT 'majority' AS role, CASE WHEN n0 >= n1 THEN 0 ELSE 1 END AS target, greatest(n0, n1) AS n FROM c
UNION ALL
SELECT 'minority', CASE WHEN n0 >= n1 THEN 1 ELSE 0 END, least(n0, n1) FROM c
"""

ASSEMBLE_PREDICTORS_SQL = f"""
WITH f AS ({HOME_MATCH_FEATURES_SQL})
SELECT league, season, date, team,
    [sot_diff, poss_diff, unbeaten_streak_diff::DOUBLE, ga_diff, gf_diff, xg_diff, xga_diff,
     last_season_rank::DOUBLE, promoted_matchup::DOUBLE] AS features,
    target AS label
FROM f
"""

FORM_DIFFERENCES_SQL = """
WITH named AS (
    SELECT m.league, m.season, m.team AS raw_team, coalesce(a.alias, m.team) AS club, m.opponent, m.date, m.venue,
           m.result, m.scraped_at,
           CASE WHEN isnan(m.sh) THEN NULL ELSE m.sh END AS sh, CASE WHEN isnan(m.sot) THEN NULL ELSE m.sot END AS sot,
           CASE WHEN isnan(m.dist) THEN NULL ELSE m.dist END AS dist, CASE WHEN isnan(m.gf) THEN NULL ELSE m.gf END AS gf,
           CASE WHEN isnan(m.ga) THEN NULL ELSE m.ga END AS ga, CASE WHEN isnan(m.xg) THEN NULL ELSE m.xg END AS xg,
           CASE WHEN isnan(m.xga) THEN NULL ELSE m.xga END AS xga, CASE WHEN isnan(m.poss) THEN NULL ELSE m.poss END AS poss
    FROM match_log m LEFT JOIN team_aliases a ON m.team = a.name
),
cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY league, season, raw_team, date ORDER BY scraped_at DESC) AS rn FROM named
    ) WHERE rn = 1
),
form AS (
    SELECT *, avg(sh) OVER w AS sh_f, avg(sot) OVER w AS sot_f, avg(dist) OVER w AS dist_f, avg(gf) OVER w AS gf_f,
        avg(ga) OVER w AS ga_f, avg(xg) OVER w AS xg_f, avg(xga) OVER w AS xga_f, avg(poss) OVER w AS poss_f
    FROM cur
    WINDOW w AS (PARTITION BY league, season, club ORDER BY date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
),
d AS (
    SELECT h.league, h.season,
        CASE WHEN regexp_matches(h.date, '^\\d{4}-\\d{2}-\\d{2}$') THEN try_cast(h.date AS DATE) END AS date,
        h.club AS team, h.opponent,
        h.sh_f - b.sh_f AS sh_diff, h.sot_f - b.sot_f AS sot_diff, h.dist_f - b.dist_f AS dist_diff,
        h.gf_f - b.gf_f AS gf_diff, h.ga_f - b.ga_f AS ga_diff, h.xg_f - b.xg_f AS xg_diff,
        h.xga_f - b.xga_f AS xga_diff, h.poss_f - b.poss_f AS poss_diff,
        CASE WHEN h.result = 'W' THEN 1 ELSE 0 END AS target
    FROM form h JOIN form b ON h.league = b.league AND h.season = b.season AND h.date = b.date AND b.club = h.opponent
    WHERE h.venue = 'Home'
)
SELECT * FROM d
WHERE sh_diff IS NOT NULL AND sot_diff IS NOT NULL AND gf_diff IS NOT NULL AND ga_diff IS NOT NULL
  AND xg_diff IS NOT NULL AND xga_diff IS NOT NULL AND poss_diff IS NOT NULL
"""


def feature_drift(features: DataFrame, log: DataFrame) -> DataFrame:
    """Count, mean and spread of every predictor for each league and season of the log, and for the season before.

    A season whose clubs no longer meet their opponents' spelling has rows with a fallen count.
    """
    values = F.explode(F.array(*[F.struct(F.lit(p).alias("predictor"), F.col(p).cast("double").alias("value")) for p in PREDICTORS]))
    long = features.select("league", "season", values.alias("v")).select("league", "season", "v.*")
    stats = long.groupBy("league", "season", "predictor").agg(F.count("*").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("spread"))
    seasons = log.select("league", "season").distinct().withColumn("predictor", F.explode(F.array(*map(F.lit, PREDICTORS))))
    now = checkpointed(seasons.join(stats, ["league", "season", "predictor"], "left").fillna(0, ["n"]))
    before = now.select("league", (F.col("season") + 1).alias("season"), "predictor", *[F.col(c).alias(f"prev_{c}") for c in ("n", "mean", "spread")])
    return now.join(before, ["league", "season", "predictor"], "left")
