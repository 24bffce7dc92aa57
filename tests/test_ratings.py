import pytest
from pyspark.sql import functions as F

from quarry.plans import ratings as R
from tests.oracle import assert_same

CASES = [
    (R.current_ratings, R.CURRENT_RATINGS_SQL),
    (R.item_cooccurrence, R.ITEM_COOCCURRENCE_SQL),
    (R.item_cosine, R.ITEM_COSINE_SQL),
    (R.recommend_items, R.RECOMMEND_ITEMS_SQL),
    (R.recommendation_lists, R.RECOMMENDATION_LISTS_SQL),
    (R.recommendation_report, R.RECOMMENDATION_REPORT_SQL),
    (R.latest_ratings_per_user, R.LATEST_RATINGS_PER_USER_SQL),
    (R.monthly_rating_summary, R.MONTHLY_RATING_SUMMARY_SQL),
    (R.lookup_user_ratings, R.LOOKUP_USER_RATINGS_SQL),
    (R.page_rows, R.PAGE_ROWS_SQL),
    (R.convert_to_avro, R.CONVERT_TO_AVRO_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, fn, sql, scale, request):
    folder = request.getfixturevalue("sf001" if scale == "sf0.01" else "odd")
    assert_same(fn(spark, folder), sql, folder)


def test_cooccurrence_splits_heavy_users(spark):
    from quarry.operators.recommend import item_cooccurrence
    # Made-up ratings: user 1 rates 40 items (split over buckets), user 2 rates 3.
    rows = [(1, i) for i in range(40)] + [(2, 0), (2, 1), (2, 39), (2, 39)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint")
    got = {(r.item_a, r.item_b): r.users for r in item_cooccurrence(df, per_task=7).collect()}
    assert len(got) == 40 * 39 // 2
    assert got[(0, 1)] == 2 and got[(0, 39)] == 2 and got[(1, 2)] == 1


def test_sort_within_partitions(spark, sf001):
    df = R.sort_within_partitions(spark, sf001, 8).toPandas()
    assert len(df) == spark.read.parquet(f"{sf001}/ratings.parquet").count()
    assert df.groupby("user_id").file.nunique().max() == 1
    for f, g in df.sort_values(["file", "pos"]).groupby("file"):
        keys = list(zip(g.user_id, g.rated_at, g.movie_id))
        assert keys == sorted(keys) and list(g.pos) == list(range(len(g)))


def test_lookup_with_repeats_and_unknown(spark, sf001):
    users = spark.createDataFrame([(1,), (1,), (-5,)], "u bigint")
    got = R.lookup_user_ratings(spark, sf001, users).count()
    want = spark.read.parquet(f"{sf001}/ratings.parquet").where(F.col("user_id") == 1).count()
    assert got == want


def test_recommend_blocks_do_not_change_the_result(spark):
    from quarry.operators.recommend import recommend
    # Made-up ratings and similarities: a user without a second neighbour gets nothing.
    current = spark.createDataFrame([(1, 1, 4), (1, 2, 2), (2, 1, 5), (None, 1, 3)], "user_id bigint, movie_id bigint, rating int")
    sims = spark.createDataFrame([(1, 2, 0.9), (1, 3, 0.5), (2, 3, 0.5), (1, 4, 0.3), (2, 4, 0.1), (1, 5, None)],
                                 "item_a bigint, item_b bigint, similarity double")
    for size in (1, 1000):
        got = recommend(current, sims, block_ratings=size, block_sims=size).orderBy("rank").collect()
        assert [(r.user_id, r.movie_id, round(r.score, 6), r["rank"]) for r in got] == [(1, 4, 3.5, 1), (1, 3, 3.0, 2)]


def test_recommend_holds_one_batch_of_ratings():
    import pyarrow as pa
    from quarry.operators.recommend import _best_by_block
    kinds = pa.schema([("block", pa.int32()), ("u", pa.int64()), ("i", pa.int64()), ("j", pa.int64()), ("v", pa.float64())])
    passed = []

    def batches():
        # Made-up similarities of item 9 with items 1 and 2, then two ratings of each user.
        yield pa.RecordBatch.from_arrays([[0, 0], [None, None], [9, 9], [1, 2], [0.5, 0.5]], schema=kinds)
        for user in range(100):
            passed.append(user)
            yield pa.RecordBatch.from_arrays([[0, 0], [user, user], [None, None], [1, 2], [4.0, 2.0]], schema=kinds)

    results = _best_by_block(batches(), 10)
    assert next(results).to_pylist() == [{"u": 0, "i": 9, "score": 3.0}]
    assert len(passed) == 2
    assert sum(r.num_rows for r in results) == 99


def test_recommend_memory_of_a_large_block():
    import tracemalloc

    import numpy as np
    import pyarrow as pa
    from quarry.operators.recommend import _best_by_block
    neighbours, candidates = 5000, 200

    def batches():
        # Made-up similarities of every pair, then one user who rated all neighbours.
        for first in range(0, neighbours, 50):
            j = np.repeat(np.arange(first, first + 50), candidates)
            yield pa.RecordBatch.from_pydict({
                "block": np.zeros(len(j), np.int32), "u": pa.nulls(len(j), pa.int64()),
                "i": np.tile(np.arange(candidates) + neighbours, 50), "j": j, "v": np.full(len(j), 0.5)})
        yield pa.RecordBatch.from_pydict({
            "block": np.zeros(neighbours, np.int32), "u": np.ones(neighbours, int), "i": pa.nulls(neighbours, pa.int64()),
            "j": np.arange(neighbours), "v": np.full(neighbours, 3.0)})

    tracemalloc.start()
    try:
        best = [row for found in _best_by_block(batches(), 10) for row in found.to_pylist()]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert best == [{"u": 1, "i": neighbours + i, "score": 3.0} for i in range(10)]
    assert peak < 40 * neighbours * candidates
