"""Clustering jobs over ``embeddings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import clustering
from quarry.session import read_table, run_dir


def _emb(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "embeddings")


def seed_centroids(emb: DataFrame, k: int) -> list[list[float]]:
    """The embeddings of the k rows with the lowest vec_id (a top-k read)."""
    rows = emb.orderBy("vec_id").limit(k).select("embedding").collect()
    return [[float(x) for x in r["embedding"]] for r in rows]


def assign_nearest(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    emb = _emb(spark, data_dir)
    return clustering.nearest(emb, "embedding", seed_centroids(emb, k)).select("vec_id", "cluster", "distance")


def update_centroids(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    emb = _emb(spark, data_dir)
    assigned = clustering.nearest(emb, "embedding", seed_centroids(emb, k))
    return clustering.centroids_of(assigned, "embedding")


def kmeans_embeddings(spark: SparkSession, data_dir: str, k: int = 10, restarts: int = 3, max_iter: int = 100,
                      ks: tuple[int, ...] = (5, 10, 15)) -> DataFrame:
    """k-means from several seedings, lowest cost kept; the cost of every k
    tried is written beside the result. One restart starts from the k
    lowest-vec_id rows, the others use Spark ML's k-means|| seeding."""
    emb = _emb(spark, data_dir)
    dim = len(seed_centroids(emb, 1)[0])
    valid = emb.where(clustering.valid_vectors(emb, "embedding", dim)).select("vec_id", "embedding").checkpoint()
    out = run_dir(spark, "kmeans")
    costs, best = [], {}
    for kk in sorted(set(ks) | {k}):
        cands = [clustering.lloyd(valid, "embedding", seed_centroids(valid, kk), max_iter)[:2]]
        for r in range(restarts - 1):
            cands.append(clustering.ml_kmeans(valid, "embedding", kk, 7 + r, max_iter))
        cents, cost = min(cands, key=lambda c: c[1])
        # a final assignment step so every row sits at its nearest centre
        cents, cost, _ = clustering.lloyd(valid, "embedding", cents, max_iter)
        costs.append((kk, cost))
        best[kk] = (cents, cost)
    spark.createDataFrame(costs, "k int, cost double").write.parquet(f"{out}/costs")
    cents, cost = best[k]
    res = clustering.nearest(emb, "embedding", cents)
    return res.where(F.col("cluster").isNotNull()).select("vec_id", "cluster", F.lit(cost).alias("cost"))


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean silhouette of the ``label`` clustering (Euclidean)."""
    emb = _emb(spark, data_dir).where(F.col("label").isNotNull() & F.col("embedding").isNotNull())
    return clustering.silhouette(emb, "embedding", "label")


_VALID_SQL = """
WITH s AS (SELECT embedding AS c, row_number() OVER (ORDER BY vec_id) - 1 AS ci FROM embeddings
           QUALIFY row_number() OVER (ORDER BY vec_id) <= 10),
dim AS (SELECT len(c) AS d FROM s LIMIT 1),
e AS (SELECT vec_id, embedding FROM embeddings, dim
      WHERE embedding IS NOT NULL AND len(embedding) = d AND list_count(embedding) = d),
dd AS (SELECT vec_id, ci, list_sum(list_transform(list_zip(embedding, c),
          lambda p: (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)) * (CAST(p[1] AS DOUBLE) - CAST(p[2] AS DOUBLE)))) AS d
       FROM e, s),
best AS (SELECT vec_id, CAST(arg_min(ci, (d, ci)) AS INTEGER) AS cluster, min(d) AS distance FROM dd GROUP BY 1)
"""

ASSIGN_NEAREST_SQL = _VALID_SQL + """
SELECT x.vec_id, best.cluster, best.distance FROM embeddings x LEFT JOIN best ON x.vec_id = best.vec_id
"""

UPDATE_CENTROIDS_SQL = _VALID_SQL + """,
u AS (SELECT cluster, unnest(range(1, len(embedding) + 1)) AS i, embedding FROM best JOIN embeddings USING (vec_id)),
m AS (SELECT cluster, i, avg(CAST(embedding[i] AS DOUBLE)) AS mean, count(*) AS n FROM u GROUP BY 1, 2)
SELECT cluster, CAST(max(n) AS BIGINT) AS members, list(mean ORDER BY i) AS centroid FROM m GROUP BY cluster
"""
