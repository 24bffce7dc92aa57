"""Counters against a plain replay of their changes, and a load without lines."""

import random

from pyspark.sql.types import IntegerType, StringType, StructType

from quarry.operators.keyed import counter_values
from quarry.sources.bulk import bulk_load


def test_counters_match_a_replay(spark):
    draw = random.Random(4)
    # Made-up changes: one key has most of them, some have no key or amount, and some share a number.
    log = [(draw.choice([None, 1, 1 << 60, *[7] * 9]), draw.randrange(3000), draw.choice(["INCR"] * 40 + ["SET", "DELETE"]),
            draw.choice([None, 1, 5, -3])) for _ in range(4000)]
    sets = {(k, seq) for k, seq, op, _ in log if op == "SET"}
    log = [c for c in log if c[2] != "SET" or (c[0], c[1]) in sets and not sets.discard((c[0], c[1]))]
    want = {}
    for key, _, op, amount in sorted((c for c in log if c[2] != "DELETE"), key=lambda c: (c[1], c[2] == "SET")):
        want[key] = (amount or 0) + (want.get(key, 0) if op == "INCR" else 0)
    changes = spark.createDataFrame(log, "key bigint, seq bigint, op string, amount int")
    assert {r["key"]: r["value"] for r in counter_values(changes).collect()} == want
    assert counter_values(changes.limit(0)).count() == 0


def test_load_of_no_lines(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "part").write_text("")
    loaded, rejected = bulk_load(spark, f"{tmp_path}/in", StructType().add("a", IntegerType()).add("b", StringType()), f"{tmp_path}/out")
    assert loaded.columns == ["a", "b"] and loaded.count() == rejected.count() == 0
