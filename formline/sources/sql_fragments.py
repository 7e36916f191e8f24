"""Shared SQL fragments for the reference SQL of the match-log queries (DuckDB dialect)."""

CURRENT_ROWS = """
current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY league, season, team, date ORDER BY scraped_at DESC) AS rn
        FROM match_log
    ) WHERE rn = 1
)"""
"""``current``: latest scrape of each (league, season, team, date)."""

CURRENT_CLUBS = CURRENT_ROWS + """,
clubs_current AS (
    SELECT c.* EXCLUDE (team), c.team AS raw_team, coalesce(a.alias, c.team) AS team
    FROM current c LEFT JOIN team_aliases a ON c.team = a.name
)"""
"""``clubs_current``: current rows with ``team`` aliased and the page spelling in ``raw_team``."""
