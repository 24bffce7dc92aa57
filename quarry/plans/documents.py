"""Document vectors, clustering and search over ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import clustering, search, search_index
from quarry.session import read_table, run_dir, spread

DEFAULT_QUERY = "the river"
DEFAULT_PHRASE = "of the"


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed TF-IDF over the 10,000-term vocabulary, English stop words removed."""
    return search.tfidf_vocabulary(_docs(spark, data_dir), search.english_stop_words())


def hashed_features(spark: SparkSession, data_dir: str, n_features: int = 1 << 18, use_idf: bool = True) -> DataFrame:
    """Hashed, IDF-weighted, unit-length term vectors (long form)."""
    return search.hashed_features(_docs(spark, data_dir), n_features, use_idf, search.english_stop_words())


def latent_semantics(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """k latent coordinates per document from a truncated SVD of its TF-IDF vector."""
    vectors = search.document_vectors(_docs(spark, data_dir), search.english_stop_words())
    return clustering.latent_semantics(vectors.checkpoint(), k)


def cluster_documents(spark: SparkSession, data_dir: str, fit_fraction: float = 1.0, seed: int = 42) -> DataFrame:
    """Cluster documents into as many groups as there are languages: k-means on
    TF-IDF vectors; with ``fit_fraction`` < 1 the model is fitted on a sample
    (the mini-batch variant) and every document is assigned."""
    docs = _docs(spark, data_dir)
    k = docs.where(F.col("lang").isNotNull()).select("lang").distinct().count()
    vectors = search.document_vectors(docs, search.english_stop_words()).checkpoint()
    return clustering.cluster_vectors(vectors, max(k, 2), fit_fraction, seed)


def cluster_agreement(spark: SparkSession, data_dir: str, truth: str = "lang", cluster: str = "source") -> DataFrame:
    """Homogeneity, completeness, V-measure and ARI of ``cluster`` against ``truth``."""
    return clustering.agreement(_docs(spark, data_dir), truth, cluster)


def cluster_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten heaviest TF-IDF terms of each language's centroid."""
    docs = _docs(spark, data_dir)
    weights = search.tfidf_vocabulary(docs, search.english_stop_words())
    return clustering.top_terms(weights, docs.select("doc_id", F.col("lang").alias("cluster")))


def search_match(spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY, k: int = 10) -> DataFrame:
    """The ``k`` best documents with any word of ``query``; the index is built at the first search."""
    return search_index.rank_documents(search_index.stored_index(read_table(spark, data_dir, "documents")), query, k)


def build_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored index that searches read: each term's documents, positions and weights."""
    return search_index.stored_index(read_table(spark, data_dir, "documents")).select("term", "doc_id", "positions", F.col("nw").alias("weight"))


def search_filtered(spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY, k: int = 10) -> DataFrame:
    """As :func:`search_match`, among documents of more than 1,000 characters."""
    docs = read_table(spark, data_dir, "documents")
    return search_index.rank_documents(search_index.stored_index(docs), query, k, docs.where("n_chars > 1000"))


def search_phrase(spark: SparkSession, data_dir: str, phrase: str = DEFAULT_PHRASE) -> DataFrame:
    return search.search_phrase(_docs(spark, data_dir), phrase)


def search_highlight(spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY, fragments: int = 3) -> DataFrame:
    return search.search_highlight(_docs(spark, data_dir), query, fragments)


CLUSTER_AGREEMENT_SQL = """
WITH d AS (SELECT lang AS t, source AS k FROM documents WHERE lang IS NOT NULL AND source IS NOT NULL),
c AS (SELECT t, k, CAST(count(*) AS DOUBLE) AS nij FROM d GROUP BY 1, 2),
a AS (SELECT t, sum(nij) AS ai FROM c GROUP BY 1), b AS (SELECT k, sum(nij) AS bj FROM c GROUP BY 1),
s AS (SELECT (SELECT sum(nij) FROM c) AS n,
  (SELECT sum(nij * (nij - 1) / 2) FROM c) AS sij,
  (SELECT sum(ai * (ai - 1) / 2) FROM a) AS sa, (SELECT sum(bj * (bj - 1) / 2) FROM b) AS sb,
  (SELECT -sum(ai / n2 * ln(ai / n2)) FROM a, (SELECT sum(nij) AS n2 FROM c)) AS ht,
  (SELECT -sum(bj / n2 * ln(bj / n2)) FROM b, (SELECT sum(nij) AS n2 FROM c)) AS hk,
  (SELECT -sum(nij / n2 * ln(nij / bj)) FROM c JOIN b USING (k), (SELECT sum(nij) AS n2 FROM c)) AS htk,
  (SELECT -sum(nij / n2 * ln(nij / ai)) FROM c JOIN a USING (t), (SELECT sum(nij) AS n2 FROM c)) AS hkt),
m AS (SELECT *, CASE WHEN ht <= 1e-15 THEN 1.0 ELSE 1 - htk / ht END AS h,
  CASE WHEN hk <= 1e-15 THEN 1.0 ELSE 1 - hkt / hk END AS cc,
  sa * sb / (n * (n - 1) / 2) AS ex, (sa + sb) / 2 AS mx FROM s)
SELECT CAST(n AS BIGINT) AS rows, h AS homogeneity, cc AS completeness,
  CASE WHEN h + cc = 0 THEN 0.0 ELSE 2 * h * cc / (h + cc) END AS v_measure,
  CASE WHEN mx = ex THEN 1.0 ELSE (sij - ex) / (mx - ex) END AS ari FROM m
"""

_SEARCH_WEIGHTS_SQL = """
WITH t AS (SELECT doc_id, unnest(string_split_regex(lower(text), '[^\\p{L}\\p{Nd}]+')) AS term FROM documents),
tf AS (SELECT doc_id, term, count(*) AS tf FROM t WHERE term <> '' GROUP BY 1, 2),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY 1),
n AS (SELECT count(*) AS n FROM documents),
w AS (SELECT doc_id, tf.term, tf * ln(1 + CAST(n AS DOUBLE) / df) AS w FROM tf JOIN df USING (term), n)
SELECT doc_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY doc_id)) AS nw FROM w
"""

SEARCH_INDEX_SQL = """
WITH t AS (SELECT doc_id, list_filter(string_split_regex(lower(text), '[^\\p{L}\\p{Nd}]+'), lambda x: x <> '') AS toks FROM documents),
p AS (SELECT doc_id, unnest(toks) AS term, generate_subscripts(toks, 1) - 1 AS place FROM t),
tf AS (SELECT doc_id, term, CAST(list(place ORDER BY place) AS INTEGER[]) AS positions FROM p GROUP BY 1, 2),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY 1),
w AS (SELECT tf.*, len(positions) * ln(1 + (SELECT CAST(count(*) AS DOUBLE) FROM documents) / df) AS w FROM tf JOIN df USING (term))
SELECT term, doc_id, positions, w / sqrt(sum(w * w) OVER (PARTITION BY doc_id)) AS weight FROM w
"""

SEARCH_MATCH_SQL = f"""
SELECT doc_id, sum(nw) AS score FROM ({_SEARCH_WEIGHTS_SQL}) x WHERE term IN ('the', 'river')
GROUP BY doc_id ORDER BY score DESC, doc_id LIMIT 10
"""

SEARCH_FILTERED_SQL = f"""
SELECT doc_id, sum(nw) AS score FROM ({_SEARCH_WEIGHTS_SQL}) x
WHERE term IN ('the', 'river') AND doc_id IN (SELECT doc_id FROM documents WHERE n_chars > 1000)
GROUP BY doc_id ORDER BY score DESC, doc_id LIMIT 10
"""

SEARCH_PHRASE_SQL = """
WITH t AS (SELECT doc_id, list_filter(string_split_regex(lower(text), '[^\\p{L}\\p{Nd}]+'), lambda x: x <> '') AS toks
           FROM documents),
h AS (SELECT doc_id, CAST(len(list_filter(range(1, len(toks)), lambda i: toks[i] = 'of' AND toks[i + 1] = 'the'))
                     AS BIGINT) AS hits FROM t)
SELECT doc_id, hits FROM h WHERE hits > 0
"""
