"""Merging order lines, on rows made up for the test."""

from quarry.operators.star import merge_rows


def test_merge_replaces_adds_and_repeats_without_change(spark):
    schema = "k bigint, n int, v int, w string"
    table = spark.createDataFrame([(1, 1, 10, "a"), (1, 2, 20, None), (2, 1, 30, "c")], schema)
    batch = spark.createDataFrame([(1, 2, 21, "b"), (1, 2, 21, "b"), (3, 1, None, None), (2, 1, 5, "x"), (2, 1, 6, "a")], schema)
    merged = merge_rows(table, batch, ["k", "n"])
    want = {(1, 1, 10, "a", "kept"), (1, 2, 21, "b", "replaced"), (2, 1, 6, "a", "replaced"), (3, 1, None, None, "added")}
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(want, key=str)
    again = merge_rows(merged.drop("change"), batch, ["k", "n"])
    assert {tuple(r)[:4] for r in again.collect()} == {w[:4] for w in want}
    unchanged = merge_rows(table, batch.where("k < 0"), ["k", "n"]).collect()
    assert len(unchanged) == 3 and {r.change for r in unchanged} == {"kept"}
