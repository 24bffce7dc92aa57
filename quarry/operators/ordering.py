"""Orderings: total order over n files, per-partition sorts, pages and
newest-n per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import shuffle_parts

_ROW_BITS = (1 << 33) - 1


def with_file_positions(df: DataFrame) -> DataFrame:
    """Tag each row with its partition (``file``) and its 0-based position in
    that partition (``pos``), in the partition's current iteration order. The
    row index is the low 33 bits of ``monotonically_increasing_id``."""
    return df.withColumn("file", F.spark_partition_id()).withColumn(
        "pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS)))


def sort_total(df: DataFrame, keys: list[str], n: int) -> DataFrame:
    """Range-partition into n parts by sampled key bounds and sort each part,
    so the parts concatenate in global order (a total-order sort without one
    reducer). Adds ``file`` and ``pos``."""
    return with_file_positions(df.repartitionByRange(n, *keys).sortWithinPartitions(*keys))


def sort_within_partitions(df: DataFrame, by: list[str], order: list[str], n: int) -> DataFrame:
    """Hash-distribute on ``by`` into n parts and sort each part on ``order``:
    every key lands in one part, and there is no global order. Adds ``file``
    and ``pos``."""
    return with_file_positions(df.repartition(n, *by).sortWithinPartitions(*order))


def page_rows(df: DataFrame, order: list[Column], offset: int = 0, limit: int = 20) -> DataFrame:
    """Rows ``offset`` .. ``offset + limit - 1`` of a total order, with ``pos``.
    A top-(offset + limit) per partition, then one small merge."""
    page = df.orderBy(*order).offset(offset).limit(limit) if offset else df.orderBy(*order).limit(limit)
    w = Window.orderBy(*order)
    return page.withColumn("pos", (F.row_number().over(w) - 1 + offset).cast("bigint"))


def latest_per_key(df: DataFrame, key: str, order: list[Column], start: int = 0, stop: int = 9) -> DataFrame:
    """Positions ``start``..``stop`` (0-based, inclusive) of each key's rows in
    the given order. The ``pos <= stop`` bound lets Spark cut each key to its
    first ``stop + 1`` rows in every map task before the shuffle, so a key
    holding a large share of all rows ships only a few rows."""
    w = Window.partitionBy(key).orderBy(*order)
    ranked = df.withColumn("__rn", F.row_number().over(w))
    kept = ranked.where((F.col("__rn") <= stop + 1) & (F.col("__rn") >= start + 1))
    return kept.withColumn("pos", (F.col("__rn") - 1).cast("int")).drop("__rn")


def running_sum_before(df: DataFrame, order: str, value: str, parts: int | None = None) -> DataFrame:
    """Add ``before``: the sum of ``value`` over all rows with a smaller
    ``order`` key (keys must be distinct), without a single-task window.

    Rows are range-partitioned on the key; each range's total (one number per
    range) gives its starting offset, and a window inside each range adds
    the local running sum. The ranged frame is checkpointed so the totals and
    the sums see the same ranges."""
    ranged = df.repartitionByRange(parts or shuffle_parts(df.sparkSession), order).withColumn("__pid", F.spark_partition_id()).checkpoint()
    totals = sorted(ranged.groupBy("__pid").agg(F.sum(value).alias("t")).collect(), key=lambda r: r["__pid"])
    offsets, run = [], 0
    for r in totals:
        offsets.append((r["__pid"], float(run)))
        run += r["t"] or 0
    spark = df.sparkSession
    off = spark.createDataFrame(offsets or [(0, 0.0)], "__pid int, __off double")
    w = Window.partitionBy("__pid").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("__loc", F.coalesce(F.sum(value).over(w), F.lit(0)))
    return local.join(F.broadcast(off), "__pid").withColumn(
        "before", F.col("__off") + F.col("__loc")).drop("__pid", "__off", "__loc")


def positions(df: DataFrame, order: list[str], parts: int | None = None, name: str = "position") -> DataFrame:
    """0-based position of every row in a total order, without a window over
    one partition: rows are range-partitioned on the order, each range is
    sorted, and each range's row count (one number per range) gives its
    offset. The ranged frame is checkpointed so counts and numbering see the
    same ranges. The order must be total (add a tie-breaker)."""
    ranged = df.repartitionByRange(parts or shuffle_parts(df.sparkSession), *order).sortWithinPartitions(*order).withColumn(
        "__pid", F.spark_partition_id()).withColumn(
        "__idx", F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS))).checkpoint()
    counts = sorted(ranged.groupBy("__pid").count().collect(), key=lambda r: r["__pid"])
    offsets, run = [], 0
    for r in counts:
        offsets.append((r["__pid"], run))
        run += r["count"]
    off = df.sparkSession.createDataFrame(offsets or [(0, 0)], "__pid int, __off bigint")
    return ranged.join(F.broadcast(off), "__pid").withColumn(
        name, F.col("__off") + F.col("__idx")).drop("__pid", "__off", "__idx")
