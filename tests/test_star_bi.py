import pytest

from quarry.plans import bi as B
from quarry.plans import star as S
from tests.oracle import assert_same

CASES = [
    (S.star_discount_revenue, S.STAR_DISCOUNT_REVENUE_SQL),
    (S.star_brand_revenue, S.STAR_BRAND_REVENUE_SQL),
    (S.star_city_revenue, S.STAR_CITY_REVENUE_SQL),
    (S.max_revenue_lines, S.MAX_REVENUE_LINES_SQL),
    (S.blend_revenue_suppliers, S.BLEND_REVENUE_SUPPLIERS_SQL),
    (S.check_star_constraints, S.CHECK_STAR_CONSTRAINTS_SQL),
    (B.seasonality, B.SEASONALITY_SQL),
    (B.year_over_year, B.YEAR_OVER_YEAR_SQL),
    (B.crosstab, B.CROSSTAB_SQL),
    (B.drill_down, B.DRILL_DOWN_SQL),
    (B.regroup_members, B.REGROUP_MEMBERS_SQL),
    (B.measure_summary, B.MEASURE_SUMMARY_SQL),
    (B.trend_line, B.TREND_LINE_SQL),
    (B.loss_makers, B.LOSS_MAKERS_SQL),
    (B.cross_filter, B.CROSS_FILTER_SQL),
    (B.forecast, B.FORECAST_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, fn, sql, scale, request):
    folder = request.getfixturevalue("sf001" if scale == "sf0.01" else "odd")
    assert_same(fn(spark, folder), sql, folder, rel=1e-6)


def test_ordered_outputs(spark, sf001):
    rows = S.star_city_revenue(spark, sf001).collect()
    keys = [(r.d_year, -r.revenue, r.c_city, r.s_city) for r in rows]
    assert keys == sorted(keys)
    rows = S.star_brand_revenue(spark, sf001).collect()
    assert [(r.d_year, r.p_brand1) for r in rows] == sorted((r.d_year, r.p_brand1) for r in rows)


def test_tuned_layout_keeps_results(spark, sf001):
    from tests.oracle import duck
    got = {r.table_name: r.rows for r in S.star_tuned_layout(spark, sf001).collect()}
    want = {r.table_name: r.rows for r in duck(S.STAR_TUNED_LAYOUT_SQL, sf001).itertuples()}
    assert got == want
    names = S.write_tuned_star(spark, sf001)
    order = ["lineorder", "ssb_dates", "ssb_parts", "ssb_suppliers", "ssb_customers"]
    tuned = S.star_queries_on(*[spark.table(names[t]) for t in order])
    plain = S.star_queries_on(*[spark.read.parquet(f"{sf001}/{t}.parquet") for t in order])
    for q in tuned:
        assert sorted(tuned[q].collect()) == sorted(plain[q].collect()), q


def test_storage_report_matches_files(spark, sf001):
    import os
    rep = {r.table_name: r for r in S.storage_report(spark, sf001).collect()}
    assert set(rep) == {*S.STAR_TABLES, *[f"{t}_tuned" for t in S.STAR_TABLES]}
    size = os.path.getsize(f"{sf001}/lineorder.parquet")
    assert rep["lineorder"].files == 1 and rep["lineorder"].bytes == size
    assert rep["lineorder_tuned"].rows == rep["lineorder"].rows
