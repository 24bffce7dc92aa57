"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors are turned onto the data's principal axes and sorted by the grid cell
of the leading ones, with cells as wide as the distance limit. Runs of the sorted
order form blocks. Two blocks are compared only where the boxes around them come
within the limit; a pair of blocks is split in halves and tested again before any
vectors are multiplied.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.session import read_table, run_dir

AXES, BLOCK, LEAF = 8, 2048, 256


def unit(values) -> np.ndarray | None:
    """Vector of length one, or None where no direction exists."""
    if values is None or not len(values):
        return None
    vector = np.array([np.nan if v is None else v for v in values], np.float64)
    if not np.isfinite(vector).all() or not vector.any():
        return None
    vector /= np.abs(vector).max()  # keeps squares of very large and small values in range
    return vector / np.sqrt(vector @ vector)


def principal_axes(vectors: DataFrame, sample: int = 5_000) -> np.ndarray:
    """Leading axes of at most ``sample`` vectors, taken by the hash of their id.
    They only decide how well blocks can be told apart, never a result."""
    rows = vectors.where("vector is not null").orderBy(F.xxhash64("id"), "id").select("vector").limit(sample).collect()
    units = [u for r in rows if (u := unit(r["vector"])) is not None]
    size = max(map(len, units), default=1)
    data = np.array([u for u in units if len(u) == size]).reshape(-1, size)
    return np.linalg.svd(data - data.mean(axis=0), full_matrices=False)[2][:AXES] if len(data) > 1 else np.eye(1, size)


def near_pairs(left: np.ndarray, right: np.ndarray, axes: np.ndarray, limit: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs with a cosine of ``limit`` or more.

    Both runs are halved for as long as they are long, and a pair of halves is
    skipped when its boxes on the leading axes are too far apart.
    """
    reach = np.sqrt(2 - 2 * limit) + 1e-9
    on_left, on_right = left @ axes.T, right @ axes.T
    open_pairs = [(0, len(left), 0, len(right))]
    while open_pairs:
        a, b, c, d = open_pairs.pop()
        if a == b or c == d:  # half of a run of one
            continue
        gap = np.maximum(0, np.maximum(on_left[a:b].min(0) - on_right[c:d].max(0), on_right[c:d].min(0) - on_left[a:b].max(0)))
        if gap @ gap > reach * reach:
            continue
        if max(b - a, d - c) > LEAF:
            m, n = (a + b) // 2, (c + d) // 2
            open_pairs += [(a, m, c, n), (a, m, n, d), (m, b, c, n), (m, b, n, d)]
            continue
        i, j = np.nonzero(left[a:b] @ right[c:d].T >= limit)
        yield i + a, j + c


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links with the same components: each node and its smallest reachable."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j, root = at[:len(a)], at[len(a):], np.arange(len(nodes))
    while True:
        low = root.copy()
        np.minimum.at(low, i, root[j])
        np.minimum.at(low, j, root[i])
        low = low[low]
        if (low == root).all():
            return nodes[root != np.arange(len(nodes))], nodes[root[root != np.arange(len(nodes))]]
        root = low


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                           cosine: float = 0.93) -> DataFrame:
    """One row per input row: ``id_col``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable) and ``kept``.

    Vectors are linked when their labels are equal and not null and their cosine
    in double precision is at least ``cosine``. Vectors that are null, empty,
    zero, or hold null or non-finite components link with nothing, and so do
    vectors of different lengths. Ids are integers and unique. Equal vectors are
    compared once and counted as often as they occur.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "near_duplicate_vectors")
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).cast("string").alias("label"))
    axes = principal_axes(rows)
    width = np.sqrt(2 - 2 * cosine)
    kind = "id bigint, label string, key binary, size int, cell array<int>, unit binary"

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for i, vector, label in zip(batch["id"], batch["vector"], batch["label"]):
                u = unit(vector) if label is not None else None
                if u is None:
                    out.append((i, label, None, None, None, None))
                    continue
                spot = axes @ u if len(u) == axes.shape[1] else np.zeros(1)
                out.append((i, label, hashlib.blake2b(u.tobytes(), digest_size=16).digest(), len(u), np.floor(spot / width).astype(int), u.tobytes()))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in kind.split(", ")])

    rows.mapInPandas(place, kind).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    nodes = (rows.where("key is not null").groupBy("label", "size", "key", "cell", "unit")
             .agg(F.min("id").alias("node"), F.count("*").alias("copies")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            for (label, size), run in batch.groupby(["label", "size"], sort=False):
                if held is not None and (held[0], held[1]) == (label, size):
                    run = pd.concat([held[2], run])
                elif held is not None:
                    yield block(*held)
                while len(run) > BLOCK:
                    yield block(label, size, run[:BLOCK])
                    run = run[BLOCK:]
                held = label, size, run
        if held is not None:
            yield block(*held)

    def block(label: str, size: int, run: pd.DataFrame) -> pd.DataFrame:
        data = np.frombuffer(b"".join(run["unit"]), np.float64).reshape(-1, size)
        spots = data @ axes.T if size == axes.shape[1] else np.zeros((len(data), 1))
        return pd.DataFrame({"block": [int(run["node"].min())], "label": [label], "size": [size], "low": [spots.min(0)], "high": [spots.max(0)],
                             "ids": [run["node"].to_numpy(np.int64).tobytes()], "copies": [run["copies"].to_numpy(np.int64).tobytes()], "units": [data.tobytes()]})

    shape = "block bigint, label string, size int, low array<double>, high array<double>, ids binary, copies binary, units binary"
    order = ["label", "size", "cell", "node"]
    nodes.repartitionByRange(*order).sortWithinPartitions(*order).select("label", "size", "node", "copies", "unit").mapInPandas(
        cut, shape).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")

    boxes = blocks.select("block", "label", "size", "low", "high")
    gap = F.zip_with(F.zip_with("a.low", "b.high", lambda x, y: x - y), F.zip_with("b.low", "a.high", lambda x, y: x - y), lambda x, y: F.greatest(x, y))
    apart = F.aggregate(gap, F.lit(0.0), lambda s, g: s + F.when(g > 0, g * g).otherwise(0.0))
    near = (boxes.alias("a").join(boxes.alias("b"), (F.col("a.label") == F.col("b.label")) & (F.col("a.size") == F.col("b.size"))
                                  & (F.col("a.block") <= F.col("b.block")))
            .where(apart <= (width + 1e-9) ** 2).select(F.col("a.block").alias("left"), F.col("b.block").alias("right")))
    for side in ("left", "right"):
        near = near.join(blocks.select(F.col("block").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in ("ids", "copies", "units"))), side)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, copies = ([np.frombuffer(getattr(row, f"{s}_{c}"), np.int64) for s in ("left", "right")] for c in ("ids", "copies"))
                data = [np.frombuffer(getattr(row, f"{s}_units"), np.float64).reshape(len(i), -1) for s, i in zip(("left", "right"), ids)]
                turned = axes if data[0].shape[1] == axes.shape[1] else np.zeros((1, data[0].shape[1]))
                found = list(near_pairs(*data, turned, cosine))
                i, j = (np.concatenate([f[k] for f in found] or [np.zeros(0, int)]) for k in (0, 1))
                if row.left == row.right:
                    i, j = i[i < j], j[i < j]
                counts = [np.bincount(i, copies[1][j], len(ids[0])), np.bincount(j, copies[0][i], len(ids[1]))]
                used = [np.flatnonzero(c) for c in counts]
                high, low = _forest(ids[0][i], ids[1][j])
                yield pd.DataFrame({"node": np.concatenate([ids[0][used[0]], ids[1][used[1]], high]),
                                    "links": np.concatenate([counts[0][used[0]], counts[1][used[1]], np.zeros(len(high))]).astype(np.int64),
                                    "low": pd.array([None] * (len(used[0]) + len(used[1])) + low.tolist(), "Int64")})

    near.mapInPandas(compare, "node bigint, links bigint, low bigint").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    roots = components(links.where("low is not null").select(F.col("node").alias("a"), F.col("low").alias("b"))).withColumnRenamed("id", "node")
    facts = (nodes.select("label", "key", "node", "copies").join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(roots, "node", "left"))
    return (rows.select("id", "label", "key").join(facts, ["label", "key"], "left")
            .select(F.col("id").alias(id_col), F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
                    F.coalesce("component", "node", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings over the whole table."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
