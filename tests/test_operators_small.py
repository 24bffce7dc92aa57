"""Small inputs with known answers for the generic operators."""

from pyspark.sql import functions as F

from quarry.operators import joins, keyed, sets
from quarry.operators.ads import assign_ids


def _kv(spark, keys, tag):
    return spark.createDataFrame([(k, f"{tag}{i}") for i, k in enumerate(keys)], f"key string, v_{tag} string")


def test_multi_joins_known_counts(spark):
    a = _kv(spark, ["p", "p", "q", "s"], "a")
    b = _kv(spark, ["p", "q", "q", "t", "t"], "b")
    c = _kv(spark, ["q", "s", "u"], "c")
    assert joins.multi_join_inner([a, b]).count() == 4
    assert joins.multi_join_outer([a, b]).count() == 7
    assert joins.multi_join_inner([a, b, c]).count() == 2
    assert joins.multi_join_outer([a, b, c]).count() == 8
    frames = [f.withColumnRenamed(f.columns[1], "value") for f in (a, b, c)]
    over = joins.multi_join_override(frames).collect()
    assert len(over) == 6 and {r.key: r.src for r in over} == {"p": 2, "q": 3, "s": 3, "t": 2, "u": 3}


def test_group_max_and_max_rows(spark):
    rows = [("lamp", "north", 12.5), ("lamp", "south", 12.5), ("desk", "north", 80.0), ("chair", "east", 31.0), ("chair", "south", 29.0)]
    df = spark.createDataFrame(rows, "item string, seller string, price double")
    assert [tuple(r) for r in joins.max_rows(df, "price").collect()] == [("desk", "north", 80.0)]
    got = sorted(tuple(r) for r in joins.group_max_rows(df, ["item"], "price").collect())
    assert got == [("chair", "east", 31.0), ("desk", "north", 80.0), ("lamp", "north", 12.5), ("lamp", "south", 12.5)]


def test_subtract_keeps_other_duplicates(spark):
    left = spark.createDataFrame([(1, None), (1, None), (2, "x"), (2, "x"), (3, "y")], "a int, b string")
    right = spark.createDataFrame([(1, None), (3, "y")], "a int, b string")
    assert sorted(tuple(r) for r in sets.subtract_rows(left, right).collect()) == [(2, "x"), (2, "x")]


def test_assign_ids_after_existing(spark):
    keys = spark.createDataFrame([("c",), ("a",), ("b",), (None,), ("c",)], "user_cookie string")
    existing = spark.createDataFrame([("a", 5), ("away", 9)], "cookie string, id bigint")
    got = {r.cookie: r.id for r in assign_ids(keys, "user_cookie", existing, parts=3).collect()}
    assert got == {"a": 5, "away": 9, "b": 10, "c": 11}


def test_keyed_snapshots(spark):
    # A small change log: puts and a delete over two rows.
    ch = spark.createDataFrame(
        [(1, 0, 1, "PUT", 10), (1, 1, 2, "PUT", 11), (2, 0, 3, "PUT", 12), (1, 1, 4, "DELETE", 0)],
        "key int, field int, seq int, op string, amount int")
    cells = sorted(tuple(r) for r in keyed.cell_snapshot(ch).collect())
    assert cells == [(1, 0, 10, 1), (2, 0, 12, 3)]
    counters = spark.createDataFrame(
        [("k", 1, "INCR", 5), ("k", 2, "SET", 10), ("k", 3, "INCR", 2), ("n", 1, "INCR", 1)],
        "key string, seq int, op string, amount int")
    assert {r.key: r.value for r in keyed.counter_values(counters).collect()} == {"k": 12, "n": 1}
    prof = spark.createDataFrame([(1, None, ["a", "view"]), (2, 50, ["view", "b", "view"])],
                                 "user_id int, age int, tags array<string>")
    pulled = {r.user_id: r.tags for r in keyed.pull_values(prof, F.col("age") > 40, "tags", "view").collect()}
    assert pulled == {1: ["a", "view"], 2: ["b"]}
    kept = keyed.delete_rows(prof, F.col("age") >= 40).collect()
    assert [r.user_id for r in kept] == [1]
    pred = keyed.document_predicate([("age", "ne", 30), ("age", "nin", [50])])
    assert [r.user_id for r in prof.where(pred).collect()] == [1]


def test_query_parquet_with_parameters(spark, sf001):
    from quarry.sources.tables import query_parquet
    df = query_parquet(spark, {"lo": f"{sf001}/lineorder.parquet"},
                       "SELECT count(*) AS n FROM lo WHERE lo_quantity < :q", {"q": 24})
    want = spark.read.parquet(f"{sf001}/lineorder.parquet").where("lo_quantity < 24").count()
    assert df.first().n == want
