"""Bulk loads of delimited text under a declared NOT NULL schema, keeping
rejected lines with their reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def parse_lines(lines: DataFrame, schema: StructType, sep: str = "|", col: str = "value") -> DataFrame:
    """Split each line on ``sep`` and type every field; add ``reason``:
    'field_count', 'empty_field' or 'bad_value' for a line that does not
    load, NULL for one that does. All checks are row-local expressions."""
    parts = F.split(F.col(col), "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep, -1)
    n = len(schema.fields)
    typed = [F.get(parts, i).try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    empty = F.exists(parts, lambda p: p == "")
    bad = F.lit(False)
    for t in typed:
        bad = bad | t.isNull()
    reason = (F.when(F.size(parts) != n, "field_count").when(empty, "empty_field").when(bad, "bad_value"))
    return lines.select(F.col(col).alias("line"), *typed, reason.alias("reason"))


def bulk_load(spark: SparkSession, path: str, schema: StructType, out: str, sep: str = "|") -> tuple[DataFrame, DataFrame]:
    """Load gzip or plain delimited files under ``path``: typed rows go to
    ``out/loaded``, rejected lines with their text and reason to
    ``out/rejected``, both in one pass over the input. Returns both tables."""
    parsed = parse_lines(spark.read.text(path), schema, sep)
    flagged = parsed.withColumn("ok", F.col("reason").isNull())
    flagged.write.partitionBy("ok").parquet(f"{out}/all")
    stored = spark.read.schema(flagged.schema).parquet(f"{out}/all")  # no rows leave no file to take a schema from
    loaded = stored.where(F.col("ok")).select(*schema.fieldNames())
    rejected = stored.where(~F.col("ok")).select("line", "reason")
    return loaded, rejected
