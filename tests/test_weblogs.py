import pytest
from pyspark.sql import functions as F

from quarry.plans import weblogs as W
from tests.oracle import assert_same

CASES = [
    (W.parse_access_log, W.PARSE_ACCESS_LOG_SQL),
    (W.parse_access_log_raw, W.PARSE_ACCESS_LOG_RAW_SQL),
    (W.search_terms_report, W.SEARCH_TERMS_REPORT_SQL),
    (W.top_pages, W.TOP_PAGES_SQL),
    (W.distinct_visit_days, W.DISTINCT_VISIT_DAYS_SQL),
    (W.count_matching_lines, W.COUNT_MATCHING_LINES_SQL),
    (W.max_tokens_per_line, W.MAX_TOKENS_PER_LINE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, fn, sql, scale, request):
    folder = request.getfixturevalue("sf001" if scale == "sf0.01" else "odd")
    n = assert_same(fn(spark, folder), sql, folder)
    if scale == "sf0.01":
        assert n > 0


def test_parse_known_lines(spark):
    # Made-up log lines for the test: one combined, one common format, one junk.
    lines = [
        ('f', 1, '10.20.30.40 - kim [05/Mar/2026:08:01:09 +0100] "GET /shop/item?id=12 HTTP/1.1" 200 5 "http://www.bing.com/s?q=a&q=b+c" "probe/7 (test)"'),
        ('f', 2, '10.20.30.40 - kim [05/Mar/2026:08:01:09 +0100] "GET / HTTP/1.0" 304 -'),
        ('f', 3, ''),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    from quarry.operators.weblogs import parse_access_log, parse_access_log_raw, search_terms
    p = parse_access_log(df).orderBy("line_no").collect()
    assert p[0].matched and p[0].status == 200 and p[0].request == "GET /shop/item?id=12 HTTP/1.1"
    assert p[0].referrer == "http://www.bing.com/s?q=a&q=b+c" and p[0].bytes == "5"
    assert not p[1].matched and p[1].remote_addr is None
    assert not p[2].matched
    raw = parse_access_log_raw(df).orderBy("line_no").collect()
    assert raw[1].time == "[05/Mar/2026:08:01:09 +0100]" and raw[1].referer is None and raw[1].size == "-"
    assert raw[0].request.startswith('"GET') and raw[0].agent == '"probe/7 (test)"'
    assert raw[2].host is None
    terms = search_terms(parse_access_log(df)).collect()
    assert [(t.term, t.n) for t in terms] == [("b+c", 1)]


def test_max_tokens_edge_cases(spark):
    from quarry.operators.weblogs import max_tokens_per_line
    for line, want in [("", 1), ("   ", 0), (" a", 2), ("a  ", 1), ("a  b", 3)]:
        df = spark.createDataFrame([(line,)], "line string")
        assert max_tokens_per_line(df, "line").first().max_tokens == want, line
