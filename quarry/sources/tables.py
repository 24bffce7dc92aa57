"""Catalog tables: replace, partition overwrite, external partitioned tables,
appends with defaults, tuned (bucketed and sorted) layouts, storage sizes."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import shuffle_parts


def _safe(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"bad table name {name!r}")
    return name


def overwrite_table(df: DataFrame, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Create or replace catalog table ``name`` stored at ``path`` from a query."""
    df.write.mode("overwrite").format(fmt).option("path", path).saveAsTable(_safe(name))
    return df.sparkSession.table(name)


def overwrite_partition(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace only the partitions present in ``df`` under ``path`` and leave
    the others untouched (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols).parquet(path))


def replace_partition(df: DataFrame, path: str, partition: dict[str, str]) -> None:
    """Replace one named partition under ``path``, also when ``df`` has no rows.
    Other partitions are left untouched."""
    folder = "/".join(f"{k}={v}" for k, v in partition.items())
    df.drop(*partition).write.mode("overwrite").parquet(f"{path}/{folder}")


def attach_partitioned(spark: SparkSession, name: str, path: str, schema: str,
                       partition_cols: list[str], fmt: str = "json") -> DataFrame:
    """Register an external table over existing ``col=value`` folders under a
    declared schema and discover its partitions. Call
    ``spark.catalog.recoverPartitions(name)`` again after folders are added."""
    cols = ", ".join(f"`{c}` STRING" for c in partition_cols)
    spark.sql(f"DROP TABLE IF EXISTS {_safe(name)}")
    spark.sql(f"CREATE TABLE {name} ({schema}, {cols}) USING {fmt} "
              f"PARTITIONED BY ({', '.join(partition_cols)}) LOCATION '{path}'")
    spark.catalog.recoverPartitions(name)
    return spark.table(name)


def append_with_defaults(existing_path: str, batch: DataFrame, defaults: dict[str, object],
                         column_order: list[str]) -> None:
    """Append rows that omit some columns; omitted columns take their declared
    defaults, typed as the existing table's columns. The batch is completed
    JVM-side and appended as new files, so existing files are never rewritten."""
    types = {f.name: f.dataType for f in batch.sparkSession.read.parquet(existing_path).schema.fields}
    cols = [F.col(c).cast(types[c]) if c in batch.columns else F.lit(defaults.get(c)).cast(types[c]).alias(c)
            for c in column_order]
    batch.select(*cols).write.mode("append").parquet(existing_path)


def write_tuned(df: DataFrame, name: str, path: str, dist_key: str | None, sort_key: list[str] | None,
                codec: str = "zstd", buckets: int | None = None) -> DataFrame:
    """Rewrite a table bucketed on its join key and sorted on its filter key, so
    joins on the key need no exchange and Parquet min/max statistics skip
    row groups for range filters on the sort key. There are as many buckets as
    shuffle partitions unless ``buckets`` says otherwise."""
    w = df.write.mode("overwrite").format("parquet").option("compression", codec).option("path", path)
    if dist_key:
        w = w.bucketBy(buckets or shuffle_parts(df.sparkSession), dist_key)
        if sort_key:
            w = w.sortBy(*sort_key)
    elif sort_key:
        df = df.sortWithinPartitions(*sort_key)
        w = df.write.mode("overwrite").format("parquet").option("compression", codec).option("path", path)
    w.saveAsTable(_safe(name))
    return df.sparkSession.table(name)


def storage_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Data files, their total bytes and the row count per table. Files without
    rows count too; sizes are taken from the file listing, without reading content."""
    report = []
    for name, df in tables.items():
        paths = df.inputFiles()
        stored = spark.read.format("binaryFile").load(paths).agg(F.count("*"), F.sum("length")).first() if paths else (0, 0)
        report.append((name, *stored, df.count()))
    return spark.createDataFrame(report, "table_name string, files bigint, bytes bigint, rows bigint")


def query_parquet(spark: SparkSession, tables: dict[str, str], sql: str, params: dict | None = None) -> DataFrame:
    """Register Parquet folders as temporary views and run parameterised SQL
    (named ``:markers`` bound through ``args``, never by text substitution)."""
    for name, path in tables.items():
        spark.read.parquet(path).createOrReplaceTempView(_safe(name))
    return spark.sql(sql, args=params or {})
