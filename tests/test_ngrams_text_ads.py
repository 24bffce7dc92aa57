import pytest
from pyspark.sql import functions as F

from quarry.plans import ads as A
from quarry.plans import ngrams as N
from quarry.plans import text as T
from tests.oracle import assert_same

CASES = [
    (N.ngram_decade_ratios, N.NGRAM_DECADE_RATIOS_SQL),
    (N.ngram_trends, N.NGRAM_TRENDS_SQL),
    (N.sequence_file_roundtrip, N.SEQUENCE_FILE_ROUNDTRIP_SQL),
    (T.word_count, T.WORD_COUNT_SQL),
    (T.word_count_user_code, T.WORD_COUNT_USER_CODE_SQL),
    (A.attribute_clicks, A.ATTRIBUTE_CLICKS_SQL),
    (A.feature_click_rates, A.FEATURE_CLICK_RATES_SQL),
    (A.rank_ads, A.RANK_ADS_SQL),
    (A.split_user_agents, A.SPLIT_USER_AGENTS_SQL),
    (A.assign_cookie_ids, A.ASSIGN_COOKIE_IDS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, fn, sql, scale, request):
    folder = request.getfixturevalue("sf001" if scale == "sf0.01" else "odd")
    assert_same(fn(spark, folder), sql, folder)


def test_sort_grams_total_order(spark, sf001):
    df = N.sort_grams_total(spark, sf001, 4).toPandas()
    src = spark.read.parquet(f"{sf001}/unigrams.parquet").count()
    assert len(df) == src
    assert sorted(df.file.unique()) == [0, 1, 2, 3]
    df = df.sort_values(["file", "pos"])
    for f, g in df.groupby("file"):
        assert list(g.pos) == list(range(len(g)))
    keys = [(g.encode("utf-8"), y) for g, y in zip(df.gram, df.year)]
    assert keys == sorted(keys)


def test_attribute_clicks_keeps_other_partitions(spark, sf001, tmp_path):
    path = str(tmp_path / "joined")
    first = A.attribute_clicks(spark, sf001, table_path=path).count()
    day, hour = A.first_hour(spark.read.parquet(f"{sf001}/ad_impressions.parquet"))
    nday, nhour = A._next_hour(day, hour)
    A.attribute_clicks(spark, sf001, day=nday, hour=nhour, table_path=path)
    again = A.attribute_clicks(spark, sf001, table_path=path).count()
    table = spark.read.parquet(path)
    assert again == first
    assert table.select("day", "hour").distinct().count() == 2


def test_word_count_tokenizers(spark):
    # Made-up lines for the test.
    df = spark.createDataFrame([("The cat,\tsat. on-the mat\nthe END",), ("  a  b ",)], "text string")
    from quarry.operators.text import word_count
    got = {r.word: r["count"] for r in word_count(df, "text", "alnum").collect()}
    assert got == {"the": 2, "catsat": 1, "onthe": 1, "mat": 1, "end": 1, "a": 1, "b": 1}
    got = {r.word: r["count"] for r in word_count(df, "text", "punct_lower").collect()}
    assert got["the"] == 3 and got["cat"] == 1
    got = {r.word: r["count"] for r in word_count(df, "text", "space").collect()}
    assert got["cat,\tsat."] == 1 and "" not in got
    got = {r.word: r["count"] for r in word_count(df, "text", "whitespace").collect()}
    assert got["The"] == 1 and got["cat,"] == 1


def test_map_reduce_hot_key(spark):
    from quarry.operators.text import map_reduce
    from quarry.plans.text import alnum_pairs, sum_values
    # A very frequent word spread over many partitions must still sum exactly.
    df = spark.range(0, 20000, numPartitions=16).select(F.lit("hot hot cold").alias("text"))
    got = {r.key: r.value for r in map_reduce(df, "text", alnum_pairs, sum_values).collect()}
    assert got == {"hot": 40000, "cold": 20000}
