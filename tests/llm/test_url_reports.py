import datetime as dt
import os

import pytest

from formline.llm.url_reports import URL_BLOCKLIST_SQL, judge_reports, url_blocklist
from tests.oracle import assert_same_rows, duck

REPORT = "report_id long, url string, verdict string, reported_at timestamp_ntz"


def test_spellings_of_one_address_meet(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    rows = [  # made-up reports
        (1, " HTTP://WWW.A.example/B/?utm_x=1&p=2#c", "block", day(1)),
        (2, "https://a.example/B?p=2&utm_source=x", "allow", day(2)),
        (3, "https://a.example/B//?p=2", "block", day(2)),
        (4, "https://www.www.b.example/?utm_a=1", "block", day(1)),
        (5, "http://c.example/b?q=http://d.example/#", "allow", day(3)),
        (6, "ftp://e.example/", "block", day(1)),
        (7, "http:///nowhere", "block", day(1)),
        (8, "", "block", day(1)),
        (9, None, "block", day(1)),
    ]
    got = {tuple(r) for r in judge_reports(spark.createDataFrame(rows, REPORT)).collect()}
    assert got == {
        ("a.example/B?p=2", "block", 3, day(2)),
        ("www.b.example", "block", 1, day(1)),
        ("c.example/b?q=http://d.example/", "allow", 1, day(3)),
    }
    assert judge_reports(spark.createDataFrame([], REPORT)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_list_matches_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    assert_same_rows(url_blocklist(spark, folder), duck(folder), URL_BLOCKLIST_SQL)
