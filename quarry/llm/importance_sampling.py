"""Draws documents that read like a target collection.

Every feature of a text falls into a hashed bucket. A bucket's gain says how much
more often the target has it than the corpus, and a document weighs the sum of its
gains. Weights plus random noise are ranked, so that heavy documents are drawn more
often but not always. The lowest score drawn is found by a distributed quickselect:
each step counts the rows before, at and after a few random pivots and goes on
between two of them. Only the documents drawn are then sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordering import positions
from quarry.session import read_table, run_dir

_LETTERS = {*range(48, 58), *range(97, 123), *range(128, 256)}
# Folds A to Z and turns all bytes that belong to no word into spaces.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b in _LETTERS else 32 for b in range(256))


class Buckets(dict):
    """Bucket of each feature, remembered up to ``limit`` features."""

    def __init__(self, size: int, limit: int = 500_000):
        super().__init__()
        self.size, self.limit = size, limit

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        self[feature] = found = zlib.crc32(feature) % self.size
        return found

    def of(self, text: str | None, longest: int) -> tuple[int, np.ndarray]:
        """Number of words, and the buckets of all runs of up to ``longest`` words."""
        words = (text or "").encode().translate(_FOLD).split()
        found = words + [b" ".join(words[i:i + n]) for n in range(2, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), np.fromiter(map(self.__getitem__, found), np.min_scalar_type(self.size - 1), len(found))


def features(docs: DataFrame, size: int, longest: int) -> DataFrame:
    """``id``, ``n_words``, ``n_features`` and ``buckets`` (an array's bytes) of each text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets = Buckets(size)
        for batch in batches:
            rows = [(n, len(found), found.tobytes()) for n, found in (buckets.of(t, longest) for t in batch["text"])]
            out = pd.DataFrame(rows, columns=["n_words", "n_features", "buckets"])
            out.insert(0, "id", batch["id"])
            yield out

    # Ids travel as text, because pandas would round large ones next to a null.
    return docs.select(F.col("id").cast("string").alias("id"), "text").mapInPandas(
        run, "id string, n_words bigint, n_features bigint, buckets binary").withColumn("id", F.col("id").cast("bigint"))


def bucket_counts(found: DataFrame, size: int) -> np.ndarray:
    """Features per bucket over all rows, counted in each task first."""
    kind = np.min_scalar_type(size - 1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["buckets"]), kind), minlength=size)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    counts = np.zeros(size, np.int64)
    for bucket, n in found.select("buckets").mapInPandas(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier the target is, in whole numbers."""
    size, s_all, t_all = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (s_all + size) / ((s + 1.0) * (t_all + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weighed(found: DataFrame, gains: np.ndarray) -> DataFrame:
    kind = np.min_scalar_type(len(gains) - 1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["weight"] = [int(gains[np.frombuffer(b, kind)].sum()) for b in batch["buckets"]]
            yield batch.drop(columns="buckets")

    return found.withColumn("id", F.col("id").cast("string")).mapInPandas(
        run, "id string, n_words bigint, n_features bigint, weight bigint").withColumn("id", F.col("id").cast("bigint"))


def noise(key: Column, seed: int) -> Column:
    """A thousandfold Gumbel value drawn by the digest of ``seed`` and ``key``, rounded down."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / float(1 << 32))))


def _after(columns: list[str], values: tuple) -> Column:
    """Whether a row's ``columns``, none of them null, come after ``values``."""
    after = F.lit(False)
    for column, value in reversed(list(zip(columns, values))):
        after = (F.col(column) > value) | ((F.col(column) == value) & after)
    return after


def _at(columns: list[str], values: tuple) -> Column:
    return reduce(Column.__and__, (F.col(c) == v for c, v in zip(columns, values)))


def kth_key(rows: DataFrame, columns: list[str], k: int, pivots: int = 12) -> tuple | None:
    """Values of ``columns`` in the row that is ``k``-th in their ascending order.

    ``rows`` should be stored, as each step reads them, and has no nulls there. A
    step takes up to ``pivots`` random keys of the range left, and one aggregate
    counts the rows between and at them. Equal keys are counted together, so
    repeated rows cost no further steps. Returns None where there are fewer than
    ``k`` rows.
    """
    rows, low, high, step = rows.select(*columns), None, None, 0
    while True:
        left, step = rows, step + 1
        if low is not None:
            left = left.where(_after(columns, low))
        if high is not None:
            left = left.where(~_after(columns, high) & ~_at(columns, high))
        picked = sorted({tuple(r) for r in left.orderBy(F.xxhash64(F.lit(step), *columns)).limit(pivots).collect()})
        # Even places lie between pivots, odd ones on a pivot.
        place = sum((_after(columns, p).cast("int") * 2 + _at(columns, p).cast("int") for p in picked), F.lit(0))
        counts = dict(left.groupBy(place.alias("place")).count().collect())
        at = 0
        while at <= 2 * len(picked) and k > counts.get(at, 0):
            k -= counts.get(at, 0)
            at += 1
        if not picked or at > 2 * len(picked):
            return None
        if at % 2:
            return picked[at // 2]
        low, high = (picked[at // 2 - 1] if at else low), (picked[at // 2] if at < 2 * len(picked) else high)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, size: int = 10_000, longest: int = 1,
             seed: int = 2024, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ``n_features``, ``weight``, ``score`` and
    ``rank`` (from 1; null where the document isn't drawn).

    Drawn are ``percent`` percent of the documents with at least ``min_words``
    words, those with the highest scores; ties go to the smaller id, and rows
    without an id come last. Words are runs of digits, letters A to Z in any case,
    and characters beyond ASCII. Null and empty texts weigh 0. Repeated rows are
    counted and drawn each; ids are integers; other columns are left out.
    """
    folder = run_dir(docs.sparkSession, "importance_sampling")
    read = docs.sparkSession.read.parquet
    features(docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")), size, longest).write.parquet(f"{folder}/features")
    found = read(f"{folder}/features")
    wanted = features(target.select(F.lit(0).alias("id"), F.col(target_col).alias("text")), size, longest)
    gains = bucket_gains(bucket_counts(found, size), bucket_counts(wanted, size))
    score = F.col("weight") + noise(F.col("id"), seed)
    (_weighed(found, gains).withColumn("score", score).withColumn("down", -F.col("score"))
     .withColumn("key", F.coalesce("id", F.lit((1 << 63) - 1))).write.parquet(f"{folder}/scores"))
    scored = read(f"{folder}/scores")

    order, able = ["down", "key"], F.col("n_words") >= min_words
    k = percent * scored.where(able).count() // 100
    last = kth_key(scored.where(able), order, k) if k else None
    out = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    if last is None:
        return scored.select(*out, F.lit(None).cast("bigint").alias("rank"))
    drawn = able & ~_after(order, last)
    ranked = positions(scored.where(drawn), order).withColumn("rank", F.col("position") + 1)
    return (ranked.select(*out, F.when(F.col("rank") <= k, F.col("rank")).alias("rank"))
            .union(scored.where(~drawn).select(*out, F.lit(None).cast("bigint"))))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents, by likeness to the benchmark texts."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
