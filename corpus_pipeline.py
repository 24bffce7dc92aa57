"""Cleans a document table for training and packs what is left.

Each stage works on all that the one before it kept, and its result is written
before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.exact_dedup import exact_duplicates
from quarry.llm.near_dedup import near_duplicates
from quarry.llm.packing import pack_documents, tokenizer_definition
from quarry.llm.secret_scan import find_secrets, redacted
from quarry.llm.toxicity import score_documents, train
from quarry.session import read_table, run_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``row`` in the order of their ids.

    It is the id where every row has its own. Otherwise the rows are numbered,
    those without an id last, and stored, so that a number stays with its row.
    """
    shared = docs.groupBy("doc_id").count().where("doc_id is null or count > 1")
    if shared.isEmpty():
        return docs.select(*COLUMNS, F.col("doc_id").alias("row"))
    folder = run_dir(docs.sparkSession, "numbered_documents")
    order = (F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    (docs.select(*COLUMNS).repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(folder))
    return docs.sparkSession.read.parquet(folder)


def _keep(rows: DataFrame, decisions: DataFrame) -> DataFrame:
    """Documents whose ``row`` is in ``decisions`` as kept."""
    return rows.join(decisions.where("kept").select("row").hint("shuffle_hash"), "row", "left_semi").select(*COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that score 0.7 or more."""
    rows, labels = _rows(docs), read_table(spark, sf_dir, "labels")
    scored = score_documents(rows, train(docs, labels), id_col="row")
    return _keep(rows, scored.select("row", (F.col("score") < 0.7).alias("kept")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    rows = _rows(docs)
    return _keep(rows, exact_duplicates(rows, id_col="row"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    rows = _rows(docs)
    return _keep(rows, near_duplicates(rows, id_col="row"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in texts by a mark; every document stays."""
    rows = _rows(docs)
    found = find_secrets(rows, id_col="row").where(F.size("found") > 0)
    joined = rows.join(found.hint("shuffle_hash"), "row", "left")
    text = F.when(F.col("found").isNotNull(), redacted(F.col("text"), F.col("found"))).otherwise(F.col("text"))
    return joined.withColumn("text", text).withColumn(
        "n_chars", F.when(F.col("found").isNotNull(), F.length("text").cast("bigint")).otherwise(F.col("n_chars"))).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 1,024 tokens."""
    return pack_documents(docs, tokenizer_definition())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; returns the packed pieces."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
