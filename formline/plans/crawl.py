"""Planning the next crawl from the pages that are stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.functions.calendar import parse_date
from formline.operators.ranking import range_rank
from formline.plans.ingest import ParsedPages, label_seasons
from formline.session import stored
from formline.sources.pages import fixtures_table

FETCHES_PER_MINUTE = 10
"""The site's rate limit."""


def stale_clubs(parsed: ParsedPages, today) -> DataFrame:
    """Ids of club pages that still lack the result of a match played before ``today``."""
    open_matches = fixtures_table(parsed.tables).filter(F.col("result").isNull() & (parse_date("date") < today))
    return open_matches.select("page_id").distinct()


def crawl_plan(pages: DataFrame, per_minute: int = FETCHES_PER_MINUTE) -> DataFrame:
    """(url, season, reason, position, minute): club and shooting pages to fetch, newest season first.

    Wanted are the clubs of every labelled standings page and the shooting page
    that each club page links to. ``reason`` is 'missing' without a good fetch,
    'broken' when that fetch lacks its table, and 'outdated' when the club's
    fixtures await the result of a match before the day of the last fetch.
    """
    parsed = ParsedPages(pages)
    latest = parsed.latest
    today = pages.agg(F.max("fetched_at").cast("date")).scalar()
    standings = latest.select("page_id", F.explode("clubs.team_url").alias("url"))
    clubs = standings.join(label_seasons(latest).select("page_id", "season"), ["page_id"]).groupBy("url").agg(F.max("season").alias("season"))
    good = latest.select("url", "page_id", "shooting_url")
    complete = parsed.tables.filter("row_no = 0").select("page_id", F.lit(True).alias("complete"))
    stale = stale_clubs(parsed, today).withColumn("stale", F.lit(True))

    clubs = stored(clubs.join(good, ["url"], "left").join(stale, ["page_id"], "left").join(complete, ["page_id"], "left"), "wanted_clubs")
    shots = clubs.filter("shooting_url IS NOT NULL").groupBy(F.col("shooting_url").alias("url")).agg(
        F.max("season").alias("season"), F.max("stale").alias("stale")
    )
    shots = shots.join(good.select("url", "page_id"), ["url"], "left").join(complete, ["page_id"], "left")
    reason = F.when(F.col("page_id").isNull(), "missing").when(F.col("complete").isNull(), "broken").when(F.col("stale"), "outdated")
    wanted = clubs.select(*shots.columns).unionByName(shots).select("url", "season", reason.alias("reason"))
    placed = range_rank(wanted.filter("reason IS NOT NULL"), [F.desc("season"), F.asc("url")], "position")
    minute = F.floor(F.col("position") / per_minute)
    return placed.select("url", "season", "reason", (F.col("position") + 1).alias("position"), minute.alias("minute"))
