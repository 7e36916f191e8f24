"""Ingest from made-up stored pages: seasons, links, tables, joins, the match log and rejects."""

import datetime as dt

import pyarrow as pa
import pytest
from formline.sources import pages as P
from formline.sources.schemas import WEB_PAGES

SITE = "https://stats.example"


def standings(league, name, season_seg, prev, clubs, club_seg=""):
    rows = "".join(
        f'<tr><th>{i + 1}</th><td><a href="/en/squads/{code}/{club_seg}{slug}-Stats">{text}</a></td></tr>'
        for i, (code, slug, text) in enumerate(clubs)
    )
    title = f"{season_seg} {name} Stats"
    prev_link = f'<div class="prevnext"><a class="prev" href="{prev}">Previous Season</a></div>' if prev else ""
    return (
        f"<html><head><title>{title}</title></head><body><a href=\"/en/\">Home</a>{prev_link}"
        f'<table class="stats_table" id="results"><caption>League Table</caption><tbody>{rows}</tbody></table>'
        f'<table class="stats_table"><tbody><tr><td><a href="/en/squads/zzz/Other-Stats">Other</a></td></tr></tbody></table>'
        "</body></html>"
    )


FIX_HEAD = ["Date", "Time", "Comp", "Round", "Day", "Venue", "Result", "GF", "GA", "Opponent", "Attendance", "xG", "xGA", "Poss", "Match Report"]
SHOT_HEAD = ["Date", "Time", "Comp", "Round", "Day", "Venue", "Result", "GF", "GA", "Opponent", "SoT%", "Sh", "SoT", "Dist", "xG", "Match Report"]


def table(caption, head, rows, two_headers=False, closed=True):
    upper = '<tr class="over_header"><th colspan="10"></th><th colspan="4">Standard</th></tr>' if two_headers else ""
    hdr = "<tr>" + "".join(f"<th>{h}</th>" for h in head) + "</tr>"
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
    end = "</tbody></table>" if closed else ""
    return f'<table class="stats_table"><caption>{caption}</caption><thead>{upper}{hdr}</thead><tbody>{body}{end}'


def club_page(shoot_href, rows, closed=True):
    link = f'<a href="{shoot_href}">Shooting</a>' if shoot_href else ""
    return f'<html><body><a name="x"></a><a href="/en/">Home</a>{link}{table("Scores &amp; Fixtures", FIX_HEAD, rows, closed=closed)}' + (
        "</body></html>" if closed else ""
    )


def shoot_page(rows):
    return f"<html><body>{table('Shooting 2024-2025', SHOT_HEAD, rows, two_headers=True)}</body></html>"


# Made-up league of three clubs for the test.
COMP = "Testland League"
A_ROWS = [
    ["2024-08-01", "15:00", COMP, "Matchweek 1", "Thu", "Home", "W", "2", "0", "Bee Town", "", "1.5", "0.4", "55", "Match Report"],
    ["2024-08-05", "20:00 (21:00)", "Cup", "Round 1", "Mon", "Away", "W", "1 (4)", "1", "Far Away", "", "", "", "", "Match Report"],
    ["2024-08-08", "15:00", COMP, "Matchweek 2", "Thu", "Away", "", "", "", "Cee City", "", "", "", "", "Head-to-Head"],
]
A_SHOTS = [
    ["2024-08-01", "15:00", COMP, "Matchweek 1", "Thu", "Home", "W", "2", "0", "Bee Town", "50.0", "10", "5", "16.5", "1.5", "Match Report"],
    ["2024-08-05", "20:00 (21:00)", "Cup", "Round 1", "Mon", "Away", "W", "1 (4)", "1", "Far Away", "0", "4", "0", "", "", "Match Report"],
]
B_ROWS = [["2024-08-01", "15:00", COMP, "Matchweek 1", "Thu", "Away", "L", "0", "2", "Ay United", "", "0.4", "1.5", "45", "Match Report"]]

CLUBS = [("aaa", "Ay-United", "Ay United"), ("bbb", "Bee-Town", "Bee Town"), ("ccc", "Cee-City", "Cee City")]
T0 = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def pages(spark):
    a_shoot = "/en/squads/aaa/2024-2025/matchlogs/all_comps/shooting/Ay-United-Match-Logs"
    b_shoot = "/en/squads/bbb/2024-2025/matchlogs/all_comps/shooting/Bee-Town-Match-Logs"
    rows = [
        (1, f"{SITE}/en/comps/7/Testland-League-Stats", T0, 200,
         standings(7, "Testland League", "2024-2025", "/en/comps/7/2023-2024/2023-2024-Testland-League-Stats", CLUBS)),
        (2, f"{SITE}/en/comps/7/2023-2024/2023-2024-Testland-League-Stats", T0, 200,
         standings(7, "Testland League", "2023-2024", "/en/comps/7/2022-2023/2022-2023-Testland-League-Stats", CLUBS[:1], "2023-2024/")),
        (3, f"{SITE}/en/squads/aaa/Ay-United-Stats", T0, 429, "Too Many Requests"),
        (4, f"{SITE}/en/squads/aaa/Ay-United-Stats", T0 + dt.timedelta(minutes=1), 200, club_page(a_shoot, A_ROWS)),
        (5, f"{SITE}{a_shoot}", T0, 200, shoot_page(A_SHOTS)),
        (6, f"{SITE}/en/squads/bbb/Bee-Town-Stats", T0, 200, club_page(b_shoot, B_ROWS)),
        (7, f"{SITE}/en/squads/ccc/Cee-City-Stats", T0, 200, club_page(None, [], closed=False)),
        (8, f"{SITE}/en/squads/aaa/2023-2024/Ay-United-Stats", T0, 200, club_page(None, A_ROWS[:1])),
    ]
    return spark.createDataFrame(rows, WEB_PAGES)


def test_latest_and_links(pages):
    latest = {r["url"]: r["page_id"] for r in P.latest_fetches(pages).collect()}
    assert latest[f"{SITE}/en/squads/aaa/Ay-United-Stats"] == 4
    lk = [(r["pos"], r["href"]) for r in P.links(pages.filter("page_id = 4")).orderBy("pos").collect()]
    assert lk[0] == (1, "/en/") and lk[1][1].endswith("Ay-United-Match-Logs")


def test_tables(pages):
    fx = P.fixtures_table(P.fixtures_rows(pages.filter("page_id = 4"))).orderBy("row_no").collect()
    assert len(fx) == 3 and fx[0]["comp"] == COMP and fx[2]["result"] is None and fx[1]["time"] == "20:00 (21:00)"
    assert P.fixtures_rows(pages.filter("page_id = 7")).count() == 0
    sh = P.shooting_table(P.shooting_rows(pages.filter("page_id = 5"))).orderBy("row_no").collect()
    assert sh[0]["sh"] == "10" and sh[0]["dist"] == "16.5" and sh[1]["dist"] is None
