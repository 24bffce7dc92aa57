"""Clustering over embeddings and documents: nearest-centroid assignment,
centroid updates, k-means with restarts, silhouette, agreement with true
classes, heaviest centroid terms and latent semantic reduction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def valid_vectors(df: DataFrame, col: str, dim: int) -> Column:
    """True for a non-NULL vector of length ``dim`` without NULL entries."""
    v = F.col(col)
    return v.isNotNull() & (F.size(v) == dim) & F.forall(v, lambda x: x.isNotNull())


def nearest(df: DataFrame, col: str, centroids: list[list[float]]) -> DataFrame:
    """Add ``cluster`` (index of the nearest centroid by squared Euclidean
    distance in double precision, lowest index on ties) and ``distance``.
    Centroids are k literal vectors inlined into the expression: a model-sized
    constant, no join and no Python per row. Invalid rows get NULL."""
    dim = len(centroids[0])
    x = F.transform(F.col(col), lambda v: v.cast("double"))
    cents = F.array(*[F.array(*[F.lit(float(a)) for a in c]) for c in centroids])
    d = F.transform(cents, lambda c: F.aggregate(F.zip_with(x, c, lambda a, b: (a - b) * (a - b)),
                                                 F.lit(0.0), lambda acc, t: acc + t))
    ok = valid_vectors(df, col, dim)
    return df.withColumn("__d", F.when(ok, d)).select(
        "*", (F.array_position(F.col("__d"), F.array_min("__d")) - 1).cast("int").alias("cluster"),
        F.array_min("__d").alias("distance")).drop("__d")


def centroids_of(assigned: DataFrame, col: str, cluster: str = "cluster") -> DataFrame:
    """Member count and element-wise mean vector per cluster."""
    exploded = assigned.where(F.col(cluster).isNotNull()).select(
        cluster, F.posexplode(F.col(col)).alias("i", "x"))
    means = exploded.groupBy(cluster, "i").agg(F.avg(F.col("x").cast("double")).alias("m"))
    members = assigned.where(F.col(cluster).isNotNull()).groupBy(cluster).agg(F.count("*").alias("members"))
    vec = means.groupBy(cluster).agg(F.array_sort(F.collect_list(F.struct("i", "m"))).alias("s")).select(
        cluster, F.transform("s", lambda t: t["m"]).alias("centroid"))
    return members.join(vec, cluster).select(cluster, "members", "centroid")


def _sums_per_cluster(points: DataFrame, cents: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Member count and vector sum of each cluster of nearest points (one array column, ``v``),
    and the squared distance of all points to their centroids.

    A task returns one row per cluster. They are added in the order of the partitions,
    so equal memberships give equal sums to the last bit."""
    k, dim = cents.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, sums, cost = np.zeros(k, np.int64), np.zeros((k, dim)), np.zeros(k)
        for batch in batches:
            v = batch["v"].flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dim)
            distance = np.stack([((v - c) ** 2).sum(1) for c in cents])
            cluster = distance.argmin(0)
            cost += np.bincount(cluster, distance.min(0), k)
            members += np.bincount(cluster, minlength=k)
            for c in np.unique(cluster):
                sums[c] += v[cluster == c].sum(0)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(range(k), pa.int32()), "members": members, "total": sums.tolist(), "cost": cost})

    members, sums, cost = np.zeros(k, np.int64), np.zeros((k, dim)), 0.0
    for r in points.mapInArrow(add, "cluster int, members bigint, total array<double>, cost double").collect():
        members[r["cluster"]] += r["members"]
        sums[r["cluster"]] += r["total"]
        cost += r["cost"]
    return members, sums, cost


def lloyd(df: DataFrame, col: str, seeds: list[list[float]], max_iter: int = 100) -> tuple[list, float, int]:
    """Lloyd iterations from given seeds, one pass over the rows each; only sums per
    cluster travel to the driver. A cluster without members moves to the row
    farthest from its centroid, so none stays empty while rows differ enough.
    Returns (centroids, cost, iterations)."""
    cents = np.array(seeds, float)
    points = df.where(valid_vectors(df, col, cents.shape[1])).select(F.col(col).alias("v"))
    it = 0
    for it in range(1, max_iter + 1):
        members, sums, _ = _sums_per_cluster(points, cents)
        new = np.where(members[:, None] > 0, sums / np.maximum(members, 1)[:, None], cents)
        empty = np.flatnonzero(members == 0)
        if len(empty):
            far = nearest(df, col, cents.tolist()).where(F.col("distance") > 0).groupBy(col).agg(
                F.max("distance").alias("far")).orderBy(F.col("far").desc(), col).limit(len(empty))
            for c, r in zip(empty, far.collect()):
                new[c] = r[col]
        settled = np.array_equal(cents, new)
        cents = new
        if settled:
            break
    return cents.tolist(), _sums_per_cluster(points, cents)[2], it


def ml_kmeans(df: DataFrame, col: str, k: int, seed: int, max_iter: int) -> tuple[list, float]:
    """Spark ML k-means (k-means|| seeding) on the valid rows."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    v = df.select(array_to_vector(F.transform(F.col(col), lambda x: x.cast("double"))).alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0).fit(v)
    return [c.tolist() for c in model.clusterCenters()], float(model.summary.trainingCost)


def cluster_vectors(vectors: DataFrame, k: int, fit_fraction: float = 1.0, seed: int = 42) -> DataFrame:
    """Assign every row of (doc_id, features) to one of k clusters, fitted on a share of the rows."""
    from pyspark.ml.clustering import KMeans

    fit_on = vectors.sample(fraction=fit_fraction, seed=seed) if fit_fraction < 1 else vectors
    model = KMeans(k=k, seed=seed, maxIter=100).fit(fit_on)
    return model.transform(vectors).select("doc_id", F.col("prediction").cast("int").alias("cluster"))


def _by_cluster(block: pd.DataFrame) -> tuple[np.ndarray, ...]:
    """A block's ids, vectors and clusters in the order of the clusters, each distinct cluster and its first row."""
    block = block.sort_values("c", kind="stable")
    clusters, first = np.unique(block["c"].to_numpy(), return_index=True)
    return block["id"].to_numpy(), np.stack(block["v"].to_numpy()).astype(float), block["c"].to_numpy(), clusters, first


def _distance_sums(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """Sum ``s`` and number ``m`` of the distances from every row of two blocks to each cluster of the other block.

    Distances are made for a few rows at a time. A block that meets itself counts once, without a row's distance to itself."""
    if left.empty or right.empty:
        return pd.DataFrame({"id": [], "oc": [], "s": [], "m": []})
    (ids, a, own, clusters, first), (other_ids, b, _, other_clusters, other_first) = _by_cluster(left), _by_cluster(right)
    there, back = np.zeros((len(a), len(other_clusters))), np.zeros((len(clusters), len(b)))
    itself = np.zeros(there.shape, np.int64)
    squares, step = (b * b).sum(1), max(1, 4_000_000 // len(b))
    for rows in (slice(at, at + step) for at in range(0, len(a), step)):
        d = (-2 * a[rows]) @ b.T
        d += (a[rows] * a[rows]).sum(1)[:, None]
        d += squares
        np.sqrt(np.maximum(d, 0.0, out=d), out=d)
        if key[0] == key[1]:
            same = ids[rows, None] == other_ids
            d[same] = 0.0
            itself[rows] = np.add.reduceat(same, other_first, axis=1, dtype=np.int64)
        else:
            here, start = np.unique(own[rows], return_index=True)
            back[np.searchsorted(clusters, here)] += np.add.reduceat(d, start, axis=0)
        there[rows] = np.add.reduceat(d, other_first, axis=1)

    def long(ids: np.ndarray, clusters: np.ndarray, sums: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"id": np.repeat(ids, len(clusters)), "oc": np.tile(clusters, len(ids)), "s": sums.ravel(), "m": counts.ravel()})

    out = long(ids, other_clusters, there, np.diff(np.append(other_first, len(b))) - itself)
    if key[0] == key[1]:
        return out
    sizes = np.diff(np.append(first, len(a)))
    return pd.concat([out, long(other_ids, clusters, back.T, np.tile(sizes, (len(b), 1)))])


def block_count(rows: int, clusters: int, block_rows: int) -> int:
    """Blocks for ``silhouette``: at most twelve until one would be too large for a task."""
    largest = max(1, min(block_rows, 5_000_000 // max(clusters, 1)))
    return max(1, min(12, -(-rows // 1000)), -(-rows // largest))


def silhouette(df: DataFrame, col: str, cluster: str, block_rows: int = 100_000) -> DataFrame:
    """Exact mean silhouette with Euclidean distance over all rows.

    Every two blocks of rows meet once, in one task that folds their distances
    straight into sums per row and cluster. There are at most twelve blocks until one would
    have more than ``block_rows`` rows (fewer with many clusters), so a row is copied
    equally often in a larger table; beyond that, the block size bounds a task's memory."""
    rows = df.select(F.col("vec_id").alias("id"), F.col(cluster).alias("c"), F.col(col).alias("v")).checkpoint()
    n, n_clusters = rows.count(), rows.select("c").distinct().count()
    blocks = block_count(n, n_clusters, block_rows)
    own = rows.withColumn("own", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    left = own.select(F.col("own").alias("p"), F.explode(F.sequence("own", F.lit(blocks - 1))).alias("q"), "id", "c", "v")
    right = own.select(F.explode(F.sequence(F.lit(0), "own")).alias("p"), F.col("own").alias("q"), "id", "c", "v")
    sums = left.groupBy("p", "q").cogroup(right.groupBy("p", "q")).applyInPandas(
        _distance_sums, "id bigint, oc int, s double, m bigint")
    per = sums.groupBy("id", "oc").agg(F.sum("s").alias("s"), F.sum("m").alias("m"))
    mine = rows.select("id", "c")
    j = per.join(mine, "id")
    a = j.where(F.col("oc") == F.col("c")).select("id", F.when(F.col("m") > 0, F.col("s") / F.col("m")).alias("a"),
                                                  (F.col("m") == 0).alias("alone"))
    b = j.where((F.col("oc") != F.col("c")) & (F.col("m") > 0)).groupBy("id").agg(
        F.min(F.col("s") / F.col("m")).alias("b"))
    s = a.join(b, "id", "left").select(
        F.when(F.col("alone") | F.col("b").isNull(), 0.0).otherwise(
            (F.col("b") - F.col("a")) / F.greatest("a", "b")).alias("s"))
    res = s.agg(F.count("*").alias("rows"), F.avg("s").alias("silhouette"))
    if n_clusters < 2:
        res = res.select("rows", F.lit(None).cast("double").alias("silhouette"))
    return res.select(F.col("rows").cast("bigint"), "silhouette")


def agreement(df: DataFrame, truth: str, cluster: str) -> DataFrame:
    """Homogeneity, completeness, V-measure (Rosenberg and Hirschberg 2007) and
    adjusted Rand index (Hubert and Arabie 1985) from contingency counts."""
    d = df.where(F.col(truth).isNotNull() & F.col(cluster).isNotNull())
    cont = d.groupBy(F.col(truth).alias("t"), F.col(cluster).alias("k")).agg(F.count("*").cast("double").alias("nij"))
    a = cont.groupBy("t").agg(F.sum("nij").alias("ai"))
    b = cont.groupBy("k").agg(F.sum("nij").alias("bj"))
    n = F.col("n")
    def c2(x):
        return x * (x - 1) / 2

    tot = cont.agg(F.sum("nij").alias("n"), F.sum(c2(F.col("nij"))).alias("sij"))
    ha = a.agg(F.sum(c2(F.col("ai"))).alias("sa"), F.sum(-F.col("ai") * F.ln("ai")).alias("xa"))
    hb = b.agg(F.sum(c2(F.col("bj"))).alias("sb"), F.sum(-F.col("bj") * F.ln("bj")).alias("xb"))
    hj = cont.join(a, "t").join(b, "k").agg(
        F.sum(-F.col("nij") * F.ln(F.col("nij") / F.col("bj"))).alias("x_t_given_k"),
        F.sum(-F.col("nij") * F.ln(F.col("nij") / F.col("ai"))).alias("x_k_given_t"))
    row = tot.first(), ha.first(), hb.first(), hj.first()
    spark = df.sparkSession
    vals = {**row[0].asDict(), **row[1].asDict(), **row[2].asDict(), **row[3].asDict()}
    N = vals["n"] or 0.0
    if not N:
        return spark.createDataFrame([(0, None, None, None, None)],
                                     "rows bigint, homogeneity double, completeness double, v_measure double, ari double")
    import math

    h_t = vals["xa"] / N + math.log(N)
    h_k = vals["xb"] / N + math.log(N)
    h_t_k = vals["x_t_given_k"] / N
    h_k_t = vals["x_k_given_t"] / N
    hom = 1.0 if h_t <= 1e-15 else 1 - h_t_k / h_t
    com = 1.0 if h_k <= 1e-15 else 1 - h_k_t / h_k
    v = 0.0 if hom + com == 0 else 2 * hom * com / (hom + com)
    expected = vals["sa"] * vals["sb"] / (N * (N - 1) / 2) if N > 1 else 0.0
    mx = (vals["sa"] + vals["sb"]) / 2
    ari = 1.0 if mx == expected else (vals["sij"] - expected) / (mx - expected)
    return spark.createDataFrame([(int(N), hom, com, v, ari)],
                                 "rows bigint, homogeneity double, completeness double, v_measure double, ari double")


def top_terms(weights: DataFrame, clusters: DataFrame, n: int = 10) -> DataFrame:
    """Heaviest centroid terms per cluster: summed weight / cluster size
    (documents without terms count), top n by weight then term."""
    sizes = clusters.where(F.col("cluster").isNotNull()).groupBy("cluster").agg(F.count("*").alias("size"))
    w = weights.join(clusters.where(F.col("cluster").isNotNull()), "doc_id").groupBy("cluster", "term").agg(
        F.sum("weight").alias("sw"))
    c = w.join(sizes, "cluster").select("cluster", "term", (F.col("sw") / F.col("size")).alias("weight"))
    win = Window.partitionBy("cluster").orderBy(F.col("weight").desc(), F.col("term"))
    return c.withColumn("rank", F.row_number().over(win).cast("int")).where(F.col("rank") <= n).select(
        "cluster", "rank", "term", "weight")


def latent_semantics(vectors: DataFrame, k: int) -> DataFrame:
    """Truncated SVD of the document-term matrix (``doc_id`` and sparse ``features``):
    each document's k latent coordinates U * S. A document without terms gets zeros;
    when the matrix has a rank below k, there are fewer coordinates."""
    from pyspark.mllib.linalg.distributed import RowMatrix
    from pyspark.mllib.util import MLUtils

    # the decomposition passes over the rows many times
    rows = MLUtils.convertVectorColumnsFromML(vectors.select("features"), "features").persist()
    axes = RowMatrix(rows).computeSVD(k).V.toArray()
    rows.unpersist()

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            latent = [np.asarray(w) @ axes[np.asarray(i, dtype=int)] for i, w in zip(docs["indices"], docs["values"])]
            yield pd.DataFrame({"doc_id": docs["doc_id"], "latent": latent})

    return vectors.select("doc_id", F.unwrap_udt("features").alias("f")).select("doc_id", "f.indices", "f.values").mapInPandas(
        project, "doc_id bigint, latent array<double>")
