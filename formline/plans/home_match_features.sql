-- Feature rows of paired home matches, stated directly in SQL over the stored tables.
WITH named AS (
    SELECT m.league, m.season, m.team AS raw_team, coalesce(a.alias, m.team) AS club, m.opponent, m.date,
           m.round, m.venue, m.result, m.scraped_at,
           CASE WHEN isnan(m.sh) THEN NULL ELSE m.sh END AS sh,
           CASE WHEN isnan(m.sot) THEN NULL ELSE m.sot END AS sot,
           CASE WHEN isnan(m.dist) THEN NULL ELSE m.dist END AS dist,
           CASE WHEN isnan(m.gf) THEN NULL ELSE m.gf END AS gf,
           CASE WHEN isnan(m.ga) THEN NULL ELSE m.ga END AS ga,
           CASE WHEN isnan(m.xg) THEN NULL ELSE m.xg END AS xg,
           CASE WHEN isnan(m.xga) THEN NULL ELSE m.xga END AS xga,
           CASE WHEN isnan(m.poss) THEN NULL ELSE m.poss END AS poss
    FROM match_log m LEFT JOIN team_aliases a ON m.team = a.name
),
cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY league, season, raw_team, date ORDER BY scraped_at DESC) AS rn
        FROM named
    ) WHERE rn = 1
),
form AS (
    SELECT *,
        avg(sh) OVER w AS sh_f, avg(sot) OVER w AS sot_f, avg(dist) OVER w AS dist_f, avg(gf) OVER w AS gf_f,
        avg(ga) OVER w AS ga_f, avg(xg) OVER w AS xg_f, avg(xga) OVER w AS xga_f, avg(poss) OVER w AS poss_f
    FROM cur
    WINDOW w AS (PARTITION BY league, season, club ORDER BY date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
),
paired AS (
    SELECT a.*, b.club IS NOT NULL AS p,
        b.sh_f AS o_sh, b.sot_f AS o_sot, b.gf_f AS o_gf, b.ga_f AS o_ga, b.xg_f AS o_xg, b.xga_f AS o_xga, b.poss_f AS o_poss
    FROM form a LEFT JOIN form b
      ON a.league = b.league AND a.season = b.season AND a.date = b.date AND b.club = a.opponent AND b.opponent = a.club
),
indexed AS (
    SELECT *, sum(p::INT) OVER (PARTITION BY league, season, club ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS idx
    FROM paired
),
streaked AS (
    SELECT *,
        coalesce(sum(p::INT) OVER wb, 0)
          - coalesce(max(CASE WHEN p AND NOT coalesce(result IN ('W', 'D'), false) THEN idx END) OVER wb, 0) AS streak
    FROM indexed
    WINDOW wb AS (PARTITION BY league, season, club ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
clubs AS (SELECT DISTINCT league, season, club FROM streaked WHERE p),
ranked AS (SELECT *, row_number() OVER (PARTITION BY league, season ORDER BY club) AS rnk FROM clubs),
firsts AS (SELECT league, min(season) AS first_season FROM match_log GROUP BY league),
lasts AS (
    SELECT c.league, c.season, c.club,
        CASE WHEN c.season = f.first_season THEN pr.rank ELSE coalesce(prev.rnk, -1) END AS last_rank
    FROM clubs c
    JOIN firsts f ON c.league = f.league
    LEFT JOIN ranked prev ON prev.league = c.league AND prev.season = c.season - 1 AND prev.club = c.club
    LEFT JOIN (SELECT DISTINCT league, team, rank FROM prior_ranks) pr ON pr.league = c.league AND pr.team = c.club
),
sides AS (
    SELECT s.*, l.last_rank FROM streaked s
    LEFT JOIN lasts l ON s.league = l.league AND s.season = l.season AND s.club = l.club
)
SELECT h.league,
    try_cast(regexp_extract(h.round, '(\d+)', 1) AS INTEGER) AS round,
    h.season,
    CASE WHEN regexp_matches(h.date, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(h.date AS DATE) END AS date,
    h.club AS team, h.opponent, h.venue, h.result,
    round_even((h.sh_f - h.o_sh) * 100, 0) / 100 + 0.0 AS sh_diff,
    h.sot_f - h.o_sot AS sot_diff,
    h.gf_f - h.o_gf AS gf_diff,
    h.ga_f - h.o_ga AS ga_diff,
    round_even((h.xg_f - h.o_xg) * 100, 0) / 100 + 0.0 AS xg_diff,
    round_even((h.xga_f - h.o_xga) * 100, 0) / 100 + 0.0 AS xga_diff,
    h.poss_f - h.o_poss AS poss_diff,
    (h.streak - b.streak)::INT AS unbeaten_streak_diff,
    (h.last_rank - b.last_rank)::INT AS last_season_rank,
    CASE WHEN h.last_rank = -1 AND b.last_rank <> -1 THEN 1
         WHEN b.last_rank = -1 AND h.last_rank <> -1 THEN -1 ELSE 0 END AS promoted_matchup,
    CASE WHEN h.result = 'W' THEN 1 ELSE 0 END AS target
FROM sides h
JOIN sides b ON h.league = b.league AND h.season = b.season AND h.date = b.date AND b.club = h.opponent AND b.opponent = h.club
WHERE h.p AND h.venue = 'Home'
  AND h.sh_f - h.o_sh IS NOT NULL AND h.sot_f - h.o_sot IS NOT NULL AND h.gf_f - h.o_gf IS NOT NULL
  AND h.ga_f - h.o_ga IS NOT NULL AND h.xg_f - h.o_xg IS NOT NULL AND h.xga_f - h.o_xga IS NOT NULL
  AND h.poss_f - h.o_poss IS NOT NULL
