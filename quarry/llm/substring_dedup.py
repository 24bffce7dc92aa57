"""Long passages that an earlier document already has, removed word by word.

A window is 50 consecutive words. Every window is filed under its anchor, the
smallest hash among its runs of eight words, so equal windows meet under one
anchor wherever they stand. Neighbouring windows with one anchor form a stretch.
Stretches with equal words are settled together. Only where one anchor has several
different stretches are their single windows compared, once per distinct stretch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import hashed_words, run_hashes, shingles
from quarry.session import read_table, run_dir

_ANCHOR = 8


def _anchors(words: np.ndarray, window: int) -> np.ndarray:
    """For each window, the smallest hash of its runs of ``_ANCHOR`` words."""
    low, covered = shingles(words, min(_ANCHOR, window)), 1
    span = window - min(_ANCHOR, window) + 1
    while covered < span:
        step = min(covered, span - covered)
        low = np.minimum(low[:-step], low[step:])
        covered += step
    return low


def _stretches(docs: DataFrame, window: int) -> DataFrame:
    """``anchor``, ``content`` (hash of the words), ``id``, and the stretch's first
    window and the one after its last."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [np.zeros((5, 0), np.int64)]
            for i, (words, _) in zip(batch["id"], hashed_words(batch["text"])):
                if len(words) < window:
                    continue
                anchor = _anchors(words, window)
                start = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
                stop = np.append(start[1:], len(anchor))
                content = run_hashes(words, start, stop + window - 1)
                out.append(np.stack([anchor[start].view(np.int64), content.view(np.int64), np.full(len(start), i), start, stop]))
            yield pd.DataFrame(np.concatenate(out, axis=1).T, columns=["anchor", "content", "id", "start", "stop"])

    return docs.where("id is not null").mapInPandas(run, "anchor bigint, content bigint, id bigint, start int, stop int")


def _windows(docs: DataFrame, stretches: DataFrame, window: int) -> DataFrame:
    """``anchor``, ``words`` (hash), ``id`` and ``start`` of each window in the given stretches."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, spans, (words, _) in zip(batch["id"], batch["spans"], hashed_words(batch["text"])):
                start = np.unique(np.concatenate([np.arange(s["start"], s["stop"]) for s in spans]))
                start = start[start + window <= len(words)]
                yield pd.DataFrame({"anchor": _anchors(words, window)[start].view(np.int64),
                                    "words": run_hashes(words, start, start + window).view(np.int64), "id": i, "start": start})

    spans = stretches.groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return docs.join(spans.hint("shuffle_hash"), "id").mapInPandas(run, "anchor bigint, words bigint, id bigint, start int")


def repeated_ranges(docs: DataFrame, window: int = 50) -> DataFrame:
    """``id``, ``start`` and ``stop`` of word ranges covered by windows that also
    start in a document with a smaller id. ``docs`` has ``id`` and ``text``."""
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "repeated_ranges")
    _stretches(docs, window).write.parquet(f"{folder}/stretches")
    every = spark.read.parquet(f"{folder}/stretches")

    firsts = every.groupBy("anchor", "content").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    several = firsts.groupBy("anchor").agg(F.count("*").alias("contents"), F.min("first").alias("lowest"), F.max("last").alias("highest"))
    shared = several.where("lowest < highest").select("anchor", "contents")
    firsts.drop("last").join(shared, "anchor").write.parquet(f"{folder}/shared")
    placed = every.join(spark.read.parquet(f"{folder}/shared"), ["anchor", "content"])
    whole = placed.where("first < id").select("id", "start", (F.col("stop") + window - 1).alias("stop"))

    _windows(docs, placed.where("first = id and contents > 1").select("id", "start", "stop"), window).write.parquet(f"{folder}/windows")
    single = spark.read.parquet(f"{folder}/windows")
    seen = single.groupBy("anchor", "words").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    again = single.join(seen, ["anchor", "words"]).where("first < id").select("id", "start", (F.col("start") + window).alias("stop"))
    return whole.union(again)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """One row per input row: ``id_col``, ``n_words``, ``n_removed`` and ``kept``,
    the remaining words joined by one space.

    Words are runs of characters other than white space, unchanged. All windows
    are judged on the input. A null text has no words; a row without an id is
    compared with nothing. Ids are integers; other columns are left out.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch["spans"]):
                words = (text or "").encode().split()
                kept = words
                if spans is not None and len(spans):
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, [s["start"] for s in spans], 1)
                    np.add.at(edges, [s["stop"] for s in spans], -1)
                    kept = [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            out = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])
            out.insert(0, id_col, batch["id"])
            yield out

    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    spans = repeated_ranges(docs, window).groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    # Ids travel as text, because pandas would round large ones next to a null.
    placed = docs.join(spans.hint("shuffle_hash"), "id", "left").withColumn("id", F.col("id").cast("string"))
    return placed.mapInPandas(run, f"`{id_col}` string, n_words bigint, n_removed bigint, kept string").withColumn(
        id_col, F.col(id_col).cast("bigint"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages from all documents; texts are returned as digests."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
