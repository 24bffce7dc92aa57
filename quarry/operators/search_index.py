"""A stored inverted index for ranked text search.

The index holds one row per document and term with the term's positions and its
share of the document's length, and one row per term with its weight, so a score is a sum of
products of a few stored numbers. Rows are sorted by
term over many files: Parquet's own statistics let a search skip all row groups that
have none of its terms, and a term that most documents have spans several files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.search import postings, query_terms, term_weights, text_parts
from quarry.session import run_dir, scratch_root


def write_index(docs: DataFrame, folder: str, text: str = "text") -> None:
    """Write the index of ``docs`` to a new ``folder``."""
    term_weights(docs, text).write.parquet(f"{folder}/terms")
    weights = docs.sparkSession.read.parquet(f"{folder}/terms")
    (postings(docs, weights, text).repartitionByRange(text_parts(docs, text), "term", "doc_id")
     .sortWithinPartitions("term", "doc_id").write.option("parquet.block.size", 16 << 20).parquet(f"{folder}/postings"))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, term, positions, nw) of a written index, ``nw`` being the normalised weight."""
    return spark.read.parquet(f"{folder}/postings").join(spark.read.parquet(f"{folder}/terms"), "term").select(
        "doc_id", "term", "positions", (F.col("share") * F.col("idf")).alias("nw"))


def stored_index(docs: DataFrame, text: str = "text") -> DataFrame:
    """The index of a document table, built once for each state of its files.

    ``docs`` is read from files. Their paths, sizes and times name the entry that
    tells where the index is, and the entry is written after the index, so an
    interrupted build is never read.
    """
    spark = docs.sparkSession
    file = F.col("_metadata")
    state = docs.select(file["file_path"].alias("path"), file["file_size"].alias("size"), file["file_modification_time"].alias("time")).distinct()
    state = state.agg(F.sha2(F.to_json(F.array_sort(F.collect_list(F.struct("path", "size", "time")))), 256)).first()[0]
    entry = f"{scratch_root(spark)}/search-index/{text}-postings-{state}"
    try:
        folder = spark.read.schema("folder string").parquet(entry).agg(F.min("folder")).first()[0]
    except AnalysisException:
        folder = None
    if folder is None:
        folder = run_dir(spark, "search_index")
        write_index(docs, folder, text)
        spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("append").parquet(entry)
    return read_index(spark, folder)


def rank_documents(index: DataFrame, query: str, k: int = 10, among: DataFrame | None = None) -> DataFrame:
    """``doc_id`` and ``score`` of the ``k`` best documents with any term of ``query``.

    ``among`` has the ``doc_id`` of the documents that may be returned. It changes no
    score, as weights come from all documents.
    """
    terms = [r["term"] for r in query_terms(index.sparkSession, query).collect()]
    found = index.where(F.col("term").isin(terms)).groupBy("doc_id").agg(F.sum("nw").alias("score"))
    if among is not None:
        found = found.join(among.select("doc_id"), "doc_id", "left_semi")
    return found.orderBy(F.col("score").desc(), "doc_id").limit(k)
