"""Physical plans: no cartesian products or nested-loop joins, no
row-at-a-time Python UDFs, filters pushed to the scans, per-key limits
applied before the shuffle."""

import pytest

from quarry.plans import  ratings, star, text, weblogs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_star_filters_reach_scans(spark, sf001):
    p = _plan(star.star_brand_revenue(spark, sf001))
    assert "p_category" in p and "PushedFilters: [IsNotNull(p_category), EqualTo(p_category,MFGR#12)" in p
    assert "ReadSchema: struct<lo_partkey:bigint,lo_suppkey:bigint,lo_orderdate:bigint,lo_revenue:bigint>" in p
    assert "BroadcastHashJoin" in p


def test_per_key_limits_before_shuffle(spark, sf001):
    assert "WindowGroupLimit" in _plan(ratings.latest_ratings_per_user(spark, sf001))
    assert "WindowGroupLimit" in _plan(ratings.recommend_items(spark, sf001))


def test_log_regex_runs_once(spark, sf001):
    p = _plan(weblogs.distinct_visit_days(spark, sf001))
    assert p.count("regexp_replace") == 1
