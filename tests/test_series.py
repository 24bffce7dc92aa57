import pytest

from quarry.plans import ads, ratings, series, text, trips, weblogs
from tests.oracle import assert_same

CASES = [
    (series.pageview_top_pages, series.PAGEVIEW_TOP_PAGES_SQL),
    (series.weather_period_summary, series.WEATHER_PERIOD_SUMMARY_SQL),
    (series.flight_delays, series.FLIGHT_DELAYS_SQL),
    (weblogs.visit_sources, weblogs.VISIT_SOURCES_SQL),
    (ratings.recommender_backtest, ratings.RECOMMENDER_BACKTEST_SQL),
    (ads.ad_daily_report, ads.AD_DAILY_REPORT_SQL),
    (text.compare_tokenizers, text.COMPARE_TOKENIZERS_SQL),
    (weblogs.visit_sessions, weblogs.VISIT_SESSIONS_SQL),
    (weblogs.stream_hourly_traffic, weblogs.STREAM_HOURLY_TRAFFIC_SQL),
    (trips.taxi_training_rows, trips.TAXI_TRAINING_ROWS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, fn, sql, scale, request):
    folder = request.getfixturevalue(scale)
    assert assert_same(fn(spark, folder), sql, folder) > 0


def test_rating_maps_hold_all_current_ratings(spark, odd):
    maps = {(r["user_id"], m): v for r in ratings.user_rating_maps(spark, odd).collect() for m, v in r["ratings"].items()}
    assert maps == {(r["user_id"], r["movie_id"]): r["rating"] for r in ratings.current_ratings(spark, odd).collect()}
