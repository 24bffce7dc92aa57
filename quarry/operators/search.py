"""Document vectors and text search over a document table.

Term statistics are long-form DataFrames (doc, term, tf): document
frequencies and document lengths are grouped aggregates, the vocabulary is a
top-k with a fixed size bound, and query terms are broadcast as a small
table. Nothing is collected per document or per term to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import search_terms
from quarry.session import shuffle_parts

# Runs of two or more word characters: Unicode letters, decimal digits, underscore.
WORD_RUN_PATTERN = r"[\p{L}\p{Nd}_]{2,}"


def english_stop_words() -> list[str]:
    """Spark's bundled English stop-word list."""
    from pyspark.ml.feature import StopWordsRemover

    return StopWordsRemover.loadDefaultStopWords("english")


def text_parts(docs: DataFrame, text: str = "text", part_bytes: int = 16 << 20) -> int:
    """Partitions that hold about ``part_bytes`` of text each, at least the session's
    number, so that counting terms takes no more memory a task in a larger corpus."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(shuffle_parts(docs.sparkSession), -(-size // part_bytes))


def term_counts(docs: DataFrame, tokens: Column, parts: int, doc: str = "doc_id") -> DataFrame:
    """(doc, term, tf) for every term of every document.

    Documents are hash-distributed on their id over ``parts`` partitions first; the term counts, the
    per-document norms and windows downstream then all reuse that one
    distribution instead of shuffling the counts again per step."""
    by_doc = docs.repartition(parts, F.col(doc))
    return by_doc.select(F.col(doc).alias("doc_id"), F.explode(tokens).alias("term")).groupBy("doc_id", "term").agg(
        F.count("*").alias("tf"))


def tfidf_vocabulary(docs: DataFrame, stop_words: list[str], min_df: int = 2, max_df: float = 0.5,
                     max_features: int = 10000, text: str = "text") -> DataFrame:
    """Smoothed TF-IDF over a bounded vocabulary, unit length per document.

    idf = ln((1 + N) / (1 + df)) + 1; vocabulary = terms with min_df <= df <=
    max_df * N, then the max_features most frequent (ties by term)."""
    spark = docs.sparkSession
    toks = F.regexp_extract_all(F.lower(F.col(text)), F.lit(WORD_RUN_PATTERN), 0)
    stops = spark.createDataFrame([(w,) for w in stop_words] or [("",)], "term string")
    tf = term_counts(docs, toks, text_parts(docs, text)).join(F.broadcast(stops), "term", "left_anti")
    n_docs = docs.count()
    stats = tf.groupBy("term").agg(F.count("*").alias("df"), F.sum("tf").alias("total"))
    vocab = stats.where((F.col("df") >= min_df) & (F.col("df") <= max_df * n_docs)).orderBy(
        F.col("total").desc(), F.col("term")).limit(max_features)
    idf = F.ln(F.lit(1.0 + n_docs) / (F.col("df") + 1)) + 1
    w = tf.join(F.broadcast(vocab.select("term", idf.alias("idf"))), "term").withColumn(
        "w", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("doc_id")))
    return w.select("doc_id", "term", (F.col("w") / norm).alias("weight")).where(F.col("weight") != 0)


def hashed_features(docs: DataFrame, n_features: int = 1 << 18, use_idf: bool = True,
                    stop_words: list[str] | None = None, text: str = "text") -> DataFrame:
    """Hashed term counts per document (long form: doc_id, index, weight),
    optionally IDF-weighted (ln((N + 1) / (df + 1))), scaled to unit length.
    The bucket is Spark SQL's ``hash`` of the term modulo n_features. Spark ML's
    HashingTF puts most terms into other buckets, so don't mix the two."""
    toks = F.regexp_extract_all(F.lower(F.col(text)), F.lit(WORD_RUN_PATTERN), 0)
    terms = docs.repartition(text_parts(docs, text), "doc_id").select("doc_id", F.explode(toks).alias("term"))
    if stop_words:
        terms = terms.where(~F.col("term").isin(stop_words))
    tf = terms.select(
        "doc_id", F.pmod(F.hash("term"), F.lit(n_features)).alias("index")).groupBy("doc_id", "index").agg(
        F.count("*").cast("double").alias("w"))
    if use_idf:
        n_docs = docs.count()
        dfs = tf.groupBy("index").agg(F.count("*").alias("df"))
        dfs = F.broadcast(dfs) if n_features <= 1 << 20 else dfs.hint("shuffle_hash")
        tf = tf.join(dfs, "index").withColumn("w", F.col("w") * F.ln(F.lit(n_docs + 1.0) / (F.col("df") + 1)))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("doc_id")))
    return tf.select("doc_id", "index", F.when(norm > 0, F.col("w") / norm).otherwise(0.0).alias("weight"))


def document_vectors(docs: DataFrame, stop_words: list[str], max_features: int = 10000, text: str = "text") -> DataFrame:
    """(doc_id, features): sparse TF-IDF vectors of unit length over the
    ``max_features`` most frequent terms. Every document gets one; without
    terms it is all zeros."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import IDF, CountVectorizer, Normalizer, StopWordsRemover

    words = docs.select("doc_id", F.coalesce(F.regexp_extract_all(F.lower(F.col(text)), F.lit(WORD_RUN_PATTERN), 0),
                                             F.array().cast("array<string>")).alias("words"))
    steps = Pipeline(stages=[
        StopWordsRemover(inputCol="words", outputCol="terms", stopWords=stop_words),
        CountVectorizer(inputCol="terms", outputCol="counts", vocabSize=max_features),
        IDF(inputCol="counts", outputCol="weights"),
        Normalizer(inputCol="weights", outputCol="features")])
    return steps.fit(words).transform(words).select("doc_id", "features")


def term_weights(docs: DataFrame, text: str = "text") -> DataFrame:
    """(term, idf): ln(1 + N / df) of every term of the documents."""
    by_doc = docs.repartition(text_parts(docs, text), "doc_id")
    terms = by_doc.select("doc_id", F.explode(F.array_distinct(search_terms(F.col(text)))).alias("term")).distinct()
    return terms.groupBy("term").agg(F.ln(1 + F.lit(float(docs.count())) / F.count("*")).alias("idf"))


def postings(docs: DataFrame, weights: DataFrame, text: str = "text") -> DataFrame:
    """(doc_id, term, positions, share): the term's places among the document's tokens,
    from 0, and their number divided by the length of the document's weight vector
    over all its terms. A share times the term's idf is its normalised weight.

    Only the counts of terms travel to their ``weights``; the positions stay with their document."""
    parts = text_parts(docs, text)
    by_doc = docs.repartition(parts, "doc_id")
    counts = by_doc.select("doc_id", F.explode(search_terms(F.col(text))).alias("term")).groupBy("doc_id", "term").agg(F.count("*").alias("tf"))
    w = F.col("tf") * F.col("idf")
    norms = counts.join(weights.hint("shuffle_hash"), "term").groupBy("doc_id").agg(F.sqrt(F.sum(w * w)).alias("norm"))
    placed = by_doc.select("doc_id", F.posexplode(search_terms(F.col(text))).alias("place", "term")).groupBy("doc_id", "term").agg(
        F.array_sort(F.collect_list("place")).alias("positions"))
    return placed.join(norms.repartition(parts, "doc_id").hint("shuffle_hash"), "doc_id").select(
        "doc_id", "term", "positions", (F.size("positions") / F.col("norm")).alias("share"))


def query_terms(spark, query: str) -> DataFrame:
    """Distinct analysed query terms as a small table."""
    q = spark.createDataFrame([(query,)], "q string")
    return q.select(F.explode(F.array_distinct(search_terms(F.col("q")))).alias("term"))


def search_phrase(docs: DataFrame, phrase: str, text: str = "text") -> DataFrame:
    """Documents containing the phrase's terms adjacent and in order, with
    the number of start positions. Documents missing any phrase term are
    skipped before the positional scan."""
    q = docs.sparkSession.createDataFrame([(phrase,)], "q string")
    terms = q.select(search_terms(F.col("q"))).first()[0]
    if not terms:
        return docs.sparkSession.createDataFrame([], "doc_id bigint, hits bigint")
    p = F.array(*[F.lit(t) for t in terms])
    m = len(terms)
    toks = search_terms(F.col(text))
    has_all = F.forall(p, lambda t: F.array_contains(F.col("toks"), t))
    starts = F.sequence(F.lit(1), F.greatest(F.size("toks") - m + 1, F.lit(1)))
    hits = F.size(F.filter(starts, lambda i: F.slice(F.col("toks"), i, m) == p)).cast("bigint")
    # behind explode, the text is split once instead of once per position
    d = docs.select("doc_id", F.explode(F.array(toks)).alias("toks")).where(has_all)
    return d.select("doc_id", hits.alias("hits")).where(F.col("hits") > 0)


def search_highlight(docs: DataFrame, query: str, fragments: int = 3, text: str = "text",
                     fields: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Matching documents with up to ``fragments`` snippets: the first lines
    holding a query term as a whole token, every occurrence wrapped in <em>.
    All per-document work is array functions inside one row; no shuffle."""
    import re

    terms = sorted((r[0] for r in query_terms(docs.sparkSession, query).collect()), key=lambda t: (-len(t), t))
    q = F.array(*[F.lit(t) for t in terms])
    lines = F.split(F.col(text), "\n", -1)
    matching = F.filter(lines, lambda ln: F.arrays_overlap(search_terms(ln), q))
    snippets = F.slice(matching, 1, fragments)
    alt = "|".join(re.escape(t) for t in terms)
    rx = rf"(?iu)(?<![\p{{L}}\p{{Nd}}])({alt})(?![\p{{L}}\p{{Nd}}])"
    marked = F.transform(snippets, lambda s: F.regexp_replace(s, rx, "<em>$1</em>"))
    d = docs.select("doc_id", *fields, marked.alias("snips")).where(F.size("snips") > 0)
    return d.select("doc_id", F.posexplode("snips").alias("n", "snippet"), *fields).select(
        "doc_id", (F.col("n") + 1).cast("int").alias("n"), *fields, "snippet")
