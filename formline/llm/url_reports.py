"""URL lists from raw reports: one verdict for each page or site, whatever the spellings it was reported in.

An address counts if it starts with http:// or https:// and names a host. Its canonical form
has no scheme, ``#`` part, ``utm_`` parameters, closing slashes or leading ``www.``, and a
lower-case host; everything else stays, as it can lead to another page. The latest report of
a canonical address decides. Null and other addresses give no row.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ADDRESS = r"(?is)^https?://([^/?#]+)([^?#]*)(?:\?([^#]*))?"


def canonical_url(url: Column) -> Column:
    """The canonical form of a web address, or null where it isn't one."""
    trimmed = F.trim(url)
    host, path, query = (F.regexp_extract(trimmed, ADDRESS, i) for i in (1, 2, 3))
    host = F.regexp_replace(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), r"^www\.", "")
    asked = F.array_join(F.filter(F.split(query, "&"), lambda p: ~p.startswith("utm_")), "&")
    page = F.concat(host, F.regexp_replace(path, "/+$", ""))
    return F.when(trimmed.rlike(ADDRESS), F.when(asked == "", page).otherwise(F.concat(page, F.lit("?"), asked)))


def judge_reports(reports: DataFrame) -> DataFrame:
    """Rows (url, verdict, reports, last_reported_at), one for each canonical address; equal times go to the larger report id."""
    named = reports.select(canonical_url(F.col("url")).alias("url"), "verdict", "reported_at", "report_id").where("url is not null")
    latest = F.max_by("verdict", F.struct("reported_at", "report_id"))
    return named.groupBy("url").agg(latest.alias("verdict"), F.count("*").alias("reports"), F.max("reported_at").alias("last_reported_at"))


def url_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The list of reported pages and sites with the verdict that holds now."""
    return judge_reports(spark.read.parquet(f"{data_dir}/url_reports.parquet"))


URL_BLOCKLIST_SQL = """
WITH trimmed AS (
    SELECT *, split_part(trim(url, ' '), '#', 1) AS address FROM url_reports WHERE regexp_matches(trim(url, ' '), '^(?i:https?)://[^/?#]')
),
bare AS (SELECT *, substr(address, strpos(address, '://') + 3) AS rest FROM trimmed),
parts AS (
    SELECT *, rtrim(split_part(rest, '?', 1), '/') AS page,
        CASE WHEN contains(rest, '?') THEN substr(rest, strpos(rest, '?') + 1) ELSE '' END AS query
    FROM bare
),
hosts AS (
    SELECT *, split_part(page, '/', 1) AS host,
        array_to_string(list_filter(string_split(query, '&'), lambda p: NOT starts_with(p, 'utm_')), '&') AS asked
    FROM parts
),
canonical AS (
    SELECT regexp_replace(lower(host), '^www\\.', '') || substr(page, length(host) + 1) || CASE WHEN asked = '' THEN '' ELSE '?' || asked END AS url,
        verdict, reported_at, report_id
    FROM hosts
)
SELECT url, arg_max(verdict, (reported_at, report_id)) AS verdict, count(*) AS reports, max(reported_at) AS last_reported_at
FROM canonical GROUP BY url
"""
