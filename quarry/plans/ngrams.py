"""Book 1-gram jobs over table ``unigrams``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from quarry.operators import ngrams as ops
from quarry.operators.ordering import sort_total
from quarry.session import read_table, run_dir
from quarry.sources.files import read_sequence_table, write_sequence_table
from quarry.sources.tables import overwrite_table

UNIGRAM_SCHEMA = StructType([
    StructField("gram", StringType()), StructField("year", IntegerType()),
    StructField("occurrences", LongType()), StructField("pages", LongType()), StructField("books", LongType()),
])


def ngram_decade_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the normalised grams, then replace the decade-ratio table from them."""
    norm = ops.normalise_grams(read_table(spark, data_dir, "unigrams"))
    norm_path = run_dir(spark, "ngram_normalised")
    norm.write.parquet(norm_path)
    ratios = ops.decade_ratios(spark.read.parquet(norm_path))
    return overwrite_table(ratios, "ngram_decade_ratios", run_dir(spark, "ngram_ratios"))


def ngram_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 200 (gram, decade) rises over the previous decade."""
    ratios = ops.decade_ratios(ops.normalise_grams(read_table(spark, data_dir, "unigrams")))
    return ops.decade_trends(ratios)


def sort_grams_total(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Sort the 1-grams by (gram, year) into n files that concatenate in order."""
    out = run_dir(spark, "grams_sorted")
    sort_total(read_table(spark, data_dir, "unigrams"), ["gram", "year"], n).write.parquet(out)
    return spark.read.parquet(out).select(
        "gram", "year", "occurrences", "pages", "books", F.col("file").cast("int"), F.col("pos").cast("bigint"))


def sequence_file_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the 1-grams as a sequence file of tab-separated rows and read them back."""
    out = run_dir(spark, "grams_seq")
    write_sequence_table(read_table(spark, data_dir, "unigrams").select(*UNIGRAM_SCHEMA.fieldNames()), out, "\t")
    return read_sequence_table(spark, out, "\t", UNIGRAM_SCHEMA)


_RATIOS_SQL = """
WITH n AS (
  SELECT lower(gram) AS gram, CAST(substr(CAST(year AS VARCHAR), 1, 3) AS INTEGER) AS decade, occurrences
  FROM unigrams WHERE year >= 1890 AND regexp_full_match(gram, '[A-Za-z+''\\-]+')),
g AS (SELECT gram, decade, sum(occurrences) AS occ FROM n GROUP BY 1, 2),
t AS (SELECT decade, sum(occ) AS total FROM g GROUP BY 1)
SELECT gram, g.decade, CAST(occ AS DOUBLE) / CAST(total AS DOUBLE) AS ratio FROM g JOIN t ON g.decade = t.decade
"""

NGRAM_DECADE_RATIOS_SQL = _RATIOS_SQL

NGRAM_TRENDS_SQL = f"""
WITH r AS ({_RATIOS_SQL})
SELECT a.gram, a.decade, a.ratio, a.ratio / b.ratio AS increase
FROM r a JOIN r b ON a.gram = b.gram AND b.decade = a.decade - 1
WHERE a.ratio > 0.001 AND a.decade >= 190
ORDER BY a.decade, increase DESC, a.gram LIMIT 200
"""

SEQUENCE_FILE_ROUNDTRIP_SQL = "SELECT gram, year, occurrences, pages, books FROM unigrams"
