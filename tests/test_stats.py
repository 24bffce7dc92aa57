"""Column statistics on small made-up rows with nulls, ties and constants."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.operators import stats

COLS = ["a", "b", "c", "d"]
ROWS = [(i % 3 and 1_000_000_000 + i % 7, (i * i) % 11 or None, 5.5, 0 if i % 10 else i, None if i % 5 == 0 else i % 2) for i in range(500)]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame([tuple(None if v is None else float(v) for v in r[:4]) + (r[4],) for r in ROWS],
                                 "a double, b double, c double, d double, k bigint").repartition(5)


@pytest.mark.parametrize("method,held", [("pearson", 0), ("spearman", 20_000), ("spearman", 3)])
def test_correlations(table, method, held):
    frame = pd.DataFrame([r[:4] for r in ROWS], columns=COLS, dtype=float)
    got = stats.pearson_pairs(table, COLS) if method == "pearson" else stats.spearman_pairs(table, COLS, held)
    if method == "spearman":
        frame = frame.rank()
    for a, b, r in got.collect():
        both = frame[[a, b]].dropna()
        shared = both[a].cov(both[b])
        want = shared / (frame[a].std() * frame[b].std()) if frame[a].std() and frame[b].std() else None
        assert (r is None) == (want is None) and (r is None or math.isclose(r, want, abs_tol=1e-9)), (a, b)


def test_statistics_by_key(table):
    frame = pd.DataFrame(ROWS, columns=[*COLS, "k"]).astype(dict.fromkeys(COLS, float))
    got = {(r["k"], r["column_name"]): r for r in stats.column_stats_by(table, "k", COLS).collect()}
    assert len(got) == 12
    for (key, column), r in got.items():
        x = frame.loc[frame["k"].isna() if key is None else frame["k"] == key, column].dropna()
        assert (r["n"], r["min"], r["max"], r["nonzeros"]) == (len(x), x.min(), x.max(), (x != 0).sum())
        assert math.isclose(r["mean"], x.mean()) and math.isclose(r["variance"], x.var(), rel_tol=1e-9)


def test_no_rows(table):
    none = table.where(F.lit(False))
    assert [tuple(r)[1:] for r in stats.column_stats(none, COLS).collect()] == [(0, None, None, None, None, None, 0)] * 4
    assert {r["r"] for r in stats.spearman_pairs(none, COLS).collect()} == {None}
