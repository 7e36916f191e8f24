"""Explicit schemas of the stored tables.

Reading with a declared schema keeps types stable across files and lets the
Parquet reader prune columns and push filters without an inference pass.
"""

from pyspark.sql import types as T

MATCH_LOG = T.StructType(
    [
        T.StructField("league", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("team", T.StringType()),
        T.StructField("opponent", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("comp", T.StringType()),
        T.StructField("round", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("venue", T.StringType()),
        T.StructField("result", T.StringType()),
        T.StructField("gf", T.DoubleType()),
        T.StructField("ga", T.DoubleType()),
        T.StructField("xg", T.DoubleType()),
        T.StructField("xga", T.DoubleType()),
        T.StructField("poss", T.DoubleType()),
        T.StructField("sh", T.DoubleType()),
        T.StructField("sot", T.DoubleType()),
        T.StructField("dist", T.DoubleType()),
        T.StructField("match_report", T.StringType()),
        T.StructField("scraped_at", T.TimestampNTZType()),
    ]
)

WEB_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

TEAM_ALIASES = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("alias", T.StringType())]
)

PRIOR_RANKS = T.StructType(
    [
        T.StructField("league", T.LongType()),
        T.StructField("team", T.StringType()),
        T.StructField("rank", T.IntegerType()),
    ]
)

FIXTURE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("league", T.LongType()),
        T.StructField("team", T.StringType()),
        T.StructField("opponent", T.StringType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

SEARCH_FOLDS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("family", T.StringType()),
        T.StructField("candidate", T.IntegerType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("n_estimators", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("min_samples_split", T.IntegerType()),
        T.StructField("min_samples_leaf", T.IntegerType()),
        T.StructField("max_features", T.StringType()),
        T.StructField("learning_rate", T.DoubleType()),
        T.StructField("subsample", T.DoubleType()),
        T.StructField("train_score", T.DoubleType()),
        T.StructField("test_score", T.DoubleType()),
    ]
)

MATCH_SCORES = T.StructType(
    [
        T.StructField("model_id", T.StringType()),
        T.StructField("scored_at", T.TimestampNTZType()),
        T.StructField("league", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("team", T.StringType()),
        T.StructField("opponent", T.StringType()),
        T.StructField("actual", T.IntegerType()),
        T.StructField("predicted", T.IntegerType()),
        T.StructField("p_win", T.DoubleType()),
    ]
)

TABLES = {
    "match_log": MATCH_LOG,
    "web_pages": WEB_PAGES,
    "team_aliases": TEAM_ALIASES,
    "prior_ranks": PRIOR_RANKS,
    "fixture_requests": FIXTURE_REQUESTS,
    "search_folds": SEARCH_FOLDS,
    "match_scores": MATCH_SCORES,
}

MEASURES = ["sh", "sot", "dist", "gf", "ga", "xg", "xga", "poss"]
"""The eight per-match measures that rolling form averages."""
