"""Exact duplicates found by a stream that remembers every text it has seen.

Arrivals come in as digests. The stream keeps one entry per digest in a disk-backed
state store and never expires it: the smallest id with that text, the file that
holds it, and how many rows had it. Counts are combined before the shuffle, so a
text that makes up a third of all rows costs its task one row per batch and input
split. Texts behind a digest seen twice are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import read_table, run_dir

# State on disk, without space set aside ahead of need: there is one store per partition.
_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """Text with every run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def remember(spark: SparkSession, arrivals: str, state: str, batch_bytes: int = 1 << 30) -> DataFrame:
    """Take in the files that are new in folder ``arrivals`` and return all the
    store in folder ``state`` knows: ``digest``, ``keep_id``, ``file``, ``group_size``.

    Arrivals are Parquet with ``digest``, ``id`` and ``file``. A run that was
    interrupted goes on from its last complete batch.
    """
    before = {k: spark.conf.get(k, None) for k in _SETTINGS}
    for key, value in _SETTINGS.items():
        spark.conf.set(key, value)
    try:
        seen = (spark.readStream.schema("digest string, id bigint, file string").option("maxBytesPerTrigger", batch_bytes)
                .parquet(arrivals).groupBy("digest").agg(F.min(F.struct("id", "file")).alias("first"), F.count("*").alias("size")))
        query = (seen.writeStream.format("noop").outputMode("update").option("checkpointLocation", state)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    value = spark.read.format("statestore").load(state)
    first, size = value.schema["value"].dataType.names
    return value.select("key.digest", F.col(f"value.`{first}`.id").alias("keep_id"), F.col(f"value.`{first}`.file").alias("file"),
                        F.col(f"value.`{size}`").alias("group_size"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest=lambda text: F.sha2(text, 256)) -> DataFrame:
    """One row per input row: ``id_col``, ``keep_id`` (smallest id with an equal
    text), ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    Texts are equal when they match after :func:`normalised`; null counts as
    empty. ``digest`` only finds candidates: a text that differs from the one
    kept under its digest is grouped by its full content. Ids are integers. Rows
    without an id stay, in no group. Other columns are left out.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "exact_duplicates")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), normalised(F.col(text_col)).alias("text"))
    rows = texts.select("id", digest(F.col("text")).alias("digest"), F.sha2("text", 256).alias("text_sha256"))
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    rows.where("id is not null").select("digest", "id", F.input_file_name().alias("file")).write.parquet(f"{folder}/arrivals")
    groups = remember(spark, f"{folder}/arrivals", f"{folder}/state")
    groups.write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")

    hits = rows.join(groups.where("group_size > 1"), "digest").where("id is not null").select("id", "digest", "keep_id")
    texts.join(hits.distinct().hint("shuffle_hash"), "id").write.parquet(f"{folder}/hits")
    hit_texts = spark.read.parquet(f"{folder}/hits")
    first = hit_texts.where("id = keep_id").select("digest", F.col("text").alias("kept_text")).dropDuplicates(["digest"])
    differ = hit_texts.join(first, "digest").where("text <> kept_text").select("id", "digest", "text")
    apart = (differ.join(differ.groupBy("digest", "text").agg(F.min("id").alias("own_id"), F.count("*").alias("own_size")),
                         ["digest", "text"]).select("id", "digest", "own_id", "own_size").distinct().checkpoint())
    moved = apart.groupBy("digest").agg(F.count("*").alias("moved"))

    joined = rows.join(groups.drop("file"), "digest", "left")
    if not apart.isEmpty():
        joined = (joined.join(apart, ["id", "digest"], "left").join(moved, "digest", "left")
                  .withColumn("keep_id", F.coalesce("own_id", "keep_id"))
                  .withColumn("group_size", F.coalesce("own_size", F.col("group_size") - F.coalesce("moved", F.lit(0)))))
    alone = F.col("id").isNull()
    return joined.select(F.col("id").alias(id_col), F.when(~alone, F.col("keep_id")).alias("keep_id"),
                         F.when(alone, 1).otherwise(F.col("group_size")).cast("bigint").alias("group_size"),
                         (alone | (F.col("id") == F.col("keep_id"))).alias("kept"), "text_sha256")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal documents over the whole table."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
