"""Column statistics and correlations.

Each task adds up its own rows with numpy and returns one small result for all
columns, so neither a statement's size nor its memory grows with the pairs of columns.
Values are taken relative to a typical one, which keeps sums of squares exact enough.
NaN counts as null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import shuffle_parts

_KEYS_HELD = 10_000


def _numbers(df: DataFrame, cols: list[str], *more) -> DataFrame:
    """Columns ``0``, ``1``, ... with the values of ``cols`` as doubles."""
    return df.select(*(F.col(c).cast("double").alias(str(i)) for i, c in enumerate(cols)), *more)


def _typical(df: DataFrame, cols: list[str]) -> np.ndarray:
    """A value of each column from the middle of the first thousand rows."""
    seen = _numbers(df, cols).limit(1000).toPandas()
    return seen.quantile(0.5, interpolation="nearest").fillna(0.0).to_numpy(float) if len(seen) else np.zeros(len(cols))


def column_stats_by(df: DataFrame, key: str | None, cols: list[str]) -> DataFrame:
    """Count, mean, sample variance and deviation, minimum, maximum and non-zeros of
    every column, for each value of ``key`` (for all rows without one)."""
    origin, fields = _typical(df, cols), "column_name string, origin double, n bigint, s double, ss double, low double, high double, nonzeros bigint"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict = {}

        def rows() -> pd.DataFrame:
            out = pd.DataFrame([(k, c, o, *v) for k, t in held.items() for c, o, v in zip(cols, origin, t.T)],
                               columns=["key", "column_name", "origin", "n", "s", "ss", "low", "high", "nonzeros"])
            held.clear()
            return out.replace({"low": np.inf, "high": -np.inf}, None).astype({"n": int, "nonzeros": int})

        for batch in batches:
            values = batch.drop(columns="key").to_numpy(float)
            for code, at in batch.groupby(batch["key"].fillna("").str.cat(batch["key"].isna().astype(str))).indices.items():
                x = values[at]
                there = ~np.isnan(x)
                shifted = np.where(there, x - origin, 0.0)
                new = np.stack([there.sum(0), shifted.sum(0), (shifted ** 2).sum(0), np.where(there, x, np.inf).min(0),
                                np.where(there, x, -np.inf).max(0), (there & (x != 0)).sum(0)])
                name = batch["key"].iloc[at[0]]
                old = held.get(name)
                if old is not None:
                    new = np.concatenate([old[:3] + new[:3], [np.minimum(old[3], new[3]), np.maximum(old[4], new[4])], old[5:] + new[5:]])
                held[name] = new
            if len(held) > _KEYS_HELD:
                yield rows()
        yield rows()

    # Keys travel as text, so that those of any type come back unchanged.
    name = F.lit("") if key is None else F.col(key).cast("string")
    parts = _numbers(df, cols, name.alias("key")).mapInPandas(run, f"key string, {fields}")
    if key is None:
        none = df.sparkSession.createDataFrame([("", c, float(o), 0, 0.0, 0.0, None, None, 0) for c, o in zip(cols, origin)], f"key string, {fields}")
        parts = parts.union(none)
    sums = parts.groupBy("key", "column_name").agg(
        F.min("origin").alias("origin"), *(F.sum(c).alias(c) for c in ("n", "s", "ss", "nonzeros")), F.min("low").alias("min"), F.max("high").alias("max"))
    variance = F.when(F.col("n") > 1, F.greatest(F.lit(0.0), F.col("ss") - F.col("s") * F.col("s") / F.col("n")) / (F.col("n") - 1))
    back = [] if key is None else [F.col("key").cast(df.schema[key].dataType).alias(key)]
    return sums.select(*back, "column_name", "n", F.when(F.col("n") > 0, F.col("origin") + F.col("s") / F.col("n")).alias("mean"),
                       variance.alias("variance"), F.sqrt(variance).alias("stddev"), "min", "max", "nonzeros")


def column_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """The same statistics over all rows."""
    return column_stats_by(df, None, cols)


def _correlations(df: DataFrame, cols: list[str], ranks: dict[int, tuple[np.ndarray, np.ndarray]] | None = None) -> DataFrame:
    """Pearson r of every column pair (a before b), null where a column is constant.

    A pair uses the rows that have both values. ``ranks`` replaces the values of some
    columns by ranks, given both in the order of the values. Every task returns three
    square matrices of sums, which are added up in two steps.
    """
    size = len(cols)
    origin = _typical(df, cols)
    for i, (_, rank) in (ranks or {}).items():
        origin[i] = rank[len(rank) // 2] if len(rank) else 0.0

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((3, size, size))
        for batch in batches:
            x = batch.to_numpy(float)
            for i, (values, rank) in (ranks or {}).items():
                there = ~np.isnan(x[:, i])
                x[there, i] = rank[np.searchsorted(values, x[there, i])]
            there = ~np.isnan(x)
            x, there = np.where(there, x - origin, 0.0), there.astype(float)
            total += np.stack([there.T @ there, x.T @ there, x.T @ x])
        yield pd.DataFrame({"sums": [total.tobytes()]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(3 * size * size)
        for batch in batches:
            for sums in batch["sums"]:
                total += np.frombuffer(sums)
        yield pd.DataFrame({"sums": [total.tobytes()]})

    parts = _numbers(df, cols).mapInPandas(multiply, "sums binary").repartition(shuffle_parts(df.sparkSession)).mapInPandas(add, "sums binary")
    n, s, p = np.frombuffer(parts.repartition(1).mapInPandas(add, "sums binary").first()[0]).reshape(3, size, size)
    with np.errstate(all="ignore"):
        shared = (p - s * s.T / n) / (n - 1)
        deviation = np.sqrt(np.diag(shared))
        r = shared / np.outer(deviation, deviation)
    rows = [(cols[i], cols[j], float(r[i, j]) if np.isfinite(r[i, j]) else None) for i in range(size) for j in range(i + 1, size)]
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, r double")


def pearson_pairs(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r of every column pair (a before b); null when either is constant."""
    return _correlations(df, cols)


def average_ranks(df: DataFrame, cols: list[str]) -> DataFrame:
    """``at`` (place in ``cols``), ``value`` and its ``rank`` among all rows: from 1,
    equal values share the average of their ranks.

    Ranks come from the number of rows per value, which is counted in each task
    first, so a value that most rows have costs no more than a rare one. Values are
    range-partitioned, and the rows in earlier ranges are added.
    """
    entries = F.array(*(F.struct(F.lit(i).alias("at"), F.col(c).cast("double").alias("value")) for i, c in enumerate(cols)))
    counts = (df.select(F.inline(entries)).where("value is not null and not isnan(value)").groupBy("at", "value").agg(F.count("*").alias("n")))
    ranged = (counts.repartitionByRange(shuffle_parts(df.sparkSession), "at", "value")
              .withColumn("range", F.spark_partition_id()).checkpoint())
    earlier = F.sum("total").over(Window.partitionBy("at").orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = ranged.groupBy("at", "range").agg(F.sum("n").alias("total")).select("at", "range", F.coalesce(earlier, F.lit(0)).alias("start"))
    here = F.sum("n").over(Window.partitionBy("at", "range").orderBy("value"))
    return (ranged.withColumn("stop", here).join(F.broadcast(starts), ["at", "range"])
            .select("at", "value", (F.col("start") + F.col("stop") - (F.col("n") - 1) / 2).alias("rank")))


def spearman_pairs(df: DataFrame, cols: list[str], held_values: int = 20_000) -> DataFrame:
    """Spearman rank correlation of every column pair; null when either is constant.

    Tasks hold the ranks of columns with up to ``held_values`` distinct values.
    Other columns get theirs by a join on the value.
    """
    ranks = average_ranks(df, cols).checkpoint()
    distinct = {r["at"]: r["count"] for r in ranks.groupBy("at").count().collect()}
    small = [i for i in range(len(cols)) if distinct.get(i, 0) <= held_values]
    found = ranks.where(F.col("at").isin(small)).toPandas().sort_values(["at", "value"])
    held = {i: tuple(found.loc[found["at"] == i, c].to_numpy(float) for c in ("value", "rank")) for i in small}
    ranked = _numbers(df, cols)
    for i in sorted(set(range(len(cols))) - set(small)):
        own = ranks.where(F.col("at") == i).select(F.col("value").alias(str(i)), F.col("rank").alias("rank"))
        ranked = ranked.join(own, str(i), "left").drop(str(i)).withColumnRenamed("rank", str(i))
    return _correlations(ranked.toDF(*(cols[int(c)] for c in ranked.columns)), cols, held)


def strong_pairs(corr: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs with |r| > threshold and r < 1 (compared at 12 decimals): an exact
    +1 pair is a duplicate column and is dropped, an exact -1 is kept."""
    r = F.round("r", 12)
    return corr.where(r.isNotNull() & (F.abs(r) > threshold) & (r < 1))


def index_values(df: DataFrame, col: str) -> DataFrame:
    """Category value -> index, most frequent first, ties by value (the
    StringIndexer order). Positions come from range partitions with offsets,
    so even a column with very many distinct values is never ranked in one
    task."""
    from quarry.operators.ordering import positions

    counts = df.groupBy(F.col(col).alias("value")).agg(F.count("*").alias("count")).withColumn(
        "__neg", -F.col("count"))
    ranked = positions(counts, ["__neg", "value"], name="idx")
    return ranked.select("value", "count", F.col("idx").cast("int"))


def categorical_features(df: DataFrame, cols: list[str], max_categories: int = 4) -> DataFrame:
    """Distinct values per feature and whether it counts as categorical."""
    wide = df.agg(*[F.count_distinct(F.col(c)).alias(f"d_{i}") for i, c in enumerate(cols)])
    entries = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.col(f"d_{i}").alias("distinct"))
        for i, c in enumerate(cols)
    ])
    out = wide.select(F.inline(entries))
    return out.select("position", "column_name", "distinct", (F.col("distinct") <= max_categories).alias("categorical"))
