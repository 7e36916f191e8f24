"""Stored page fetches: choosing the fetch to parse, and reading links and tables.

Links are read with Spark's regular-expression functions, so they stay in
the JVM; only the table rows need a real HTML parser (see ``html_tables``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formline.functions.urls import absolute_url, team_from_url
from formline.sources.html_tables import named_cells, parse_first_table

ANCHOR = r"(?is)<a\s[^>]*>"
HREF = r"""(?is)\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))"""
CLASS = r"""(?is)\sclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))"""
ANCHOR_WITH_TEXT = r"(?is)<a\s[^>]*>.*?</a>"
FIRST_STATS_TABLE = r"""(?is)(<table\s[^>]*class\s*=\s*["'][^"']*\bstats_table\b[^"']*["'][^>]*>.*?</table>)"""
STANDINGS_TITLE = r"(?is)<title>\s*\d{4}-\d{4}\s+(.*?)\s+Stats\s*</title>"

FIXTURE_HEADERS = {
    "Date": "date",
    "Time": "time",
    "Comp": "comp",
    "Round": "round",
    "Day": "day",
    "Venue": "venue",
    "Result": "result",
    "GF": "gf",
    "GA": "ga",
    "Opponent": "opponent",
    "xG": "xg",
    "xGA": "xga",
    "Poss": "poss",
    "Match Report": "match_report",
}
"""Header text of the club page's fixtures table -> our column name."""

SHOOTING_HEADERS = {
    "Date": "date",
    "Time": "time",
    "Comp": "comp",
    "Round": "round",
    "Day": "day",
    "Venue": "venue",
    "Result": "result",
    "GF": "gf",
    "GA": "ga",
    "Opponent": "opponent",
    "Sh": "sh",
    "SoT": "sot",
    "Dist": "dist",
    "xG": "xg",
    "Match Report": "match_report",
}
"""Header text (lower header row) of the shooting table -> our column name."""

FIXTURES_MARKER = "Scores & Fixtures"
SHOOTING_MARKER = "Shooting"


def ok_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(F.col("status") == 200)


def latest_fetches(pages: DataFrame) -> DataFrame:
    """The latest status-200 fetch of each url (larger page_id on equal times): the one to parse."""
    w = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    return ok_pages(pages).withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def _attr(tag, pattern):
    vals = [F.regexp_extract(tag, pattern, i) for i in (1, 2, 3)]
    present = tag.rlike(pattern)
    return F.when(present, F.concat_ws("", *vals))


def _tags_with_href(html) -> F.Column:
    return F.filter(F.regexp_extract_all(html, F.lit(ANCHOR), 0), lambda t: t.rlike(HREF))


def is_standings(url="url") -> F.Column:
    return F.col(url).contains("/en/comps/")


def page_facts(pages: DataFrame) -> DataFrame:
    """One narrow row per good fetch: what later steps need of a page besides its table.

    ``shooting_url`` and ``previous_url`` are the first links of their kind, made
    absolute; ``clubs`` are the /squads/ links of a standings page's first table,
    in order. No html is carried on, so nothing that follows shuffles it.
    """
    tags = _tags_with_href(F.col("html"))
    first = lambda test: absolute_url(_attr(F.get(F.filter(tags, test), F.lit(0)), HREF))
    table = F.regexp_extract("html", FIRST_STATS_TABLE, 1)
    anchors = F.filter(F.regexp_extract_all(table, F.lit(ANCHOR_WITH_TEXT), 0), lambda a: _attr(a, HREF).contains("/squads/"))
    club = lambda a: F.struct(absolute_url(_attr(a, HREF)).alias("team_url"), _anchor_text(a).alias("link_text"))
    return ok_pages(pages).select(
        "page_id", "url", "fetched_at", "status",
        F.when(is_club("url"), first(lambda t: _attr(t, HREF).contains("all_comps/shooting/"))).alias("shooting_url"),
        F.when(is_standings(), first(lambda t: _attr(t, CLASS) == "prev")).alias("previous_url"),
        F.when(is_standings(), standings_competition(F.col("html"))).alias("league_comp"),
        F.when(is_standings(), F.transform(anchors, club)).alias("clubs"),
    )


def page_tables(pages: DataFrame) -> DataFrame:
    """Rows of the fixtures table of every good club page and of the table of every good shooting page."""
    marker = F.when(is_club("url"), FIXTURES_MARKER).when(is_shooting("url"), SHOOTING_MARKER)
    return parse_first_table(ok_pages(pages).filter(marker.isNotNull()), marker)


def links(pages: DataFrame) -> DataFrame:
    """(page_id, pos, href, css_class): anchors that have an href, in document order, pos from 1."""
    exploded = pages.select("page_id", F.posexplode(_tags_with_href(F.col("html"))).alias("_p", "_tag"))
    return exploded.select(
        "page_id",
        (F.col("_p") + 1).cast("int").alias("pos"),
        _attr(F.col("_tag"), HREF).alias("href"),
        _attr(F.col("_tag"), CLASS).alias("css_class"),
    )


def first_link(pages: DataFrame) -> DataFrame:
    """(page_id, kind, href, url): first shooting-log link and first previous-season link per page."""
    ls = links(pages)
    kinds = F.array(
        F.when(F.col("href").contains("all_comps/shooting/"), F.lit("shooting")),
        F.when(F.col("css_class") == "prev", F.lit("previous")),
    )
    tagged = ls.select("page_id", "pos", "href", F.explode(F.filter(kinds, lambda k: k.isNotNull())).alias("kind"))
    first = tagged.groupBy("page_id", "kind").agg(F.min_by("href", "pos").alias("href"))
    return first.withColumn("url", absolute_url("href"))


def _anchor_text(anchor) -> F.Column:
    inner = F.regexp_extract(anchor, r"(?is)<a\s[^>]*>(.*?)</a>", 1)
    return F.trim(F.regexp_replace(inner, r"<[^>]*>", ""))


def standings_team_links(pages: DataFrame) -> DataFrame:
    """(page_id, pos, href, team, team_url, link_text): /squads/ links of the first stats table, in order."""
    table = F.regexp_extract(F.col("html"), FIRST_STATS_TABLE, 1)
    anchors = F.regexp_extract_all(table, F.lit(ANCHOR_WITH_TEXT), 0)
    staged = pages.select("page_id", F.posexplode(F.filter(anchors, lambda a: a.rlike(HREF))).alias("_p", "_a"))
    staged = staged.select(
        "page_id",
        "_p",
        _attr(F.col("_a"), HREF).alias("href"),
        _anchor_text(F.col("_a")).alias("link_text"),
    ).filter(F.col("href").contains("/squads/"))
    w = Window.partitionBy("page_id").orderBy("_p")
    return staged.select(
        "page_id",
        F.row_number().over(w).cast("int").alias("pos"),
        "href",
        team_from_url("href").alias("team"),
        absolute_url("href").alias("team_url"),
        "link_text",
    )


def standings_competition(html) -> F.Column:
    """Competition named in a standings page title, between the season and ' Stats'."""
    return F.regexp_extract(html, STANDINGS_TITLE, 1)


def fixtures_rows(pages: DataFrame) -> DataFrame:
    """Parsed fixtures table rows (with the header row 0) of club pages."""
    return parse_first_table(pages, F.lit(FIXTURES_MARKER))


def shooting_rows(pages: DataFrame) -> DataFrame:
    """Parsed shooting table rows (with the header row 0) of shooting pages."""
    return parse_first_table(pages, F.lit(SHOOTING_MARKER))


def is_club(url: str) -> F.Column:
    return F.col(url).contains("/en/squads/") & ~F.col(url).contains("/matchlogs/")


def is_shooting(url: str) -> F.Column:
    return F.col(url).contains("all_comps/shooting/")


def club_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(is_club("url"))


def shooting_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(is_shooting("url"))


def fixtures_table(parsed: DataFrame) -> DataFrame:
    return named_cells(parsed, FIXTURE_HEADERS)


def shooting_table(parsed: DataFrame) -> DataFrame:
    return named_cells(parsed, SHOOTING_HEADERS)
