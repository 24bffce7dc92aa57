"""Word counts: the built-in form and the user map/reduce form."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import TOKENIZERS, tokens


def word_count(df: DataFrame, col: str = "text", tokenizer: str = "alnum") -> DataFrame:
    """Occurrences of each token over all texts: ``Generate`` -> partial
    ``HashAggregate`` -> exchange -> final aggregate, all JVM-side. Hot words
    are combined map-side, so they never pile up in one task."""
    return (
        df.select(F.explode(tokens(F.col(col), tokenizer)).alias("word"))
        .groupBy("word").agg(F.count("*").alias("count"))
    )


def compare_tokenizers(df: DataFrame, col: str = "text") -> DataFrame:
    """Occurrences of each token under every tokenizer, one column per rule.

    Texts are cut into lines first, so a long text never holds all its tokens
    seven times in one row. The counts are combined before the shuffle."""
    lines = df.select(F.explode(F.split(F.col(col), "\n")).alias("line"))
    ruled = lines.select(F.posexplode(F.array(*[tokens(F.col("line"), t) for t in TOKENIZERS])).alias("rule", "words"))
    return ruled.select("rule", F.explode("words").alias("word")).groupBy("word").agg(
        *[F.count_if(F.col("rule") == i).alias(t) for i, t in enumerate(TOKENIZERS)])


def map_reduce(df: DataFrame, col: str,
               mapper: Callable[[str], Iterable[tuple[str, int]]],
               reducer: Callable[[str, list[int]], int],
               key_type: str = "string", value_type: str = "bigint") -> DataFrame:
    """Run user map and reduce functions the MapReduce way, on Spark.

    * map: ``mapper(value)`` emits (key, value) pairs; every Arrow batch is
      folded per key with ``reducer`` right away (the combiner), so what is
      shuffled is at most one pair per key and batch.
    * shuffle: hash partition on the key, sort within partitions.
    * reduce: a streaming fold over the sorted run of each key, carried across
      batch boundaries, so a very frequent key needs no more memory than any
      other. ``reducer`` must be associative for the combiner to be valid.
    """
    schema = f"key {key_type}, value {value_type}"

    def map_side(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            acc: dict = {}
            for v in pdf[col]:
                if v is None:
                    continue
                for k, x in mapper(v):
                    acc.setdefault(k, []).append(x)
            keys = list(acc)
            yield pd.DataFrame({"key": keys, "value": [reducer(k, acc[k]) for k in keys]})

    def reduce_side(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cur_key, cur_vals = None, []
        for pdf in batches:
            out_k, out_v = [], []
            for k, x in zip(pdf["key"], pdf["value"]):
                if cur_vals and k != cur_key:
                    out_k.append(cur_key)
                    out_v.append(reducer(cur_key, cur_vals))
                    cur_vals = []
                cur_key = k
                cur_vals.append(x)
                if len(cur_vals) > 1024:
                    cur_vals = [reducer(cur_key, cur_vals)]
            if out_k:
                yield pd.DataFrame({"key": out_k, "value": out_v})
        if cur_vals:
            yield pd.DataFrame({"key": [cur_key], "value": [reducer(cur_key, cur_vals)]})

    mapped = df.select(col).mapInPandas(map_side, schema)
    return mapped.repartition("key").sortWithinPartitions("key").mapInPandas(reduce_side, schema)
