"""Jobs on timestamp_ntz columns give the same answer in any session time zone."""

import pytest

from tabulon.plans import movies, profiles
from tabulon.streaming import ad_streams, rating_streams
from tests.sql_check import assert_matches_sql

CASES = [
    (ad_streams.stream_ad_click_counts, ad_streams.STREAM_AD_CLICK_COUNTS_SQL),
    (rating_streams.stream_movie_daily_counts, rating_streams.STREAM_MOVIE_DAILY_COUNTS_SQL),
    (profiles.click_rate_by_hour, profiles.CLICK_RATE_BY_HOUR_SQL),
    (profiles.ad_view_features, profiles.AD_VIEW_FEATURES_SQL),
    (movies.user_activity, movies.USER_ACTIVITY_SQL),
]


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_answer_away_from_utc(new_york, small_dir, job, sql):
    df = job(new_york, small_dir)
    assert_matches_sql(df, small_dir, sql)
