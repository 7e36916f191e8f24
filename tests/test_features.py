from importlib import resources

from formline import jobs
from tests.oracle import assert_same_rows, duck

FEATURES_SQL = resources.files("formline.plans").joinpath("home_match_features.sql").read_text()


def test_build_features_matches_sql(spark, small_dir):
    df = jobs.build_features(spark, small_dir)
    assert_same_rows(df, duck(small_dir), FEATURES_SQL)
