"""Word counts over the ``documents`` corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import text as ops
from quarry.session import read_table, run_dir, spread
from quarry.sources.files import read_delimited, write_delimited


def word_count(spark: SparkSession, data_dir: str, tokenizer: str = "alnum") -> DataFrame:
    """Token counts over all lines of all documents, stored as tab-separated text."""
    counts = ops.word_count(spread(read_table(spark, data_dir, "documents").select("text")), "text", tokenizer)
    out = run_dir(spark, "word_count")
    write_delimited(counts, out, "\t")
    return read_delimited(spark, out, "\t", "word string, count bigint")


def compare_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every word of the corpus under each tokenizer, to show where counts disagree."""
    return ops.compare_tokenizers(spread(read_table(spark, data_dir, "documents").select("text")))


def alnum_pairs(line: str):
    """User map function: emit (word, 1) per token under the alnum rule."""
    import re

    for w in re.sub(r"[^a-z0-9 ]", "", line.replace("\n", " ").lower()).split(" "):
        if w:
            yield w, 1


def sum_values(_key: str, values: list[int]) -> int:
    """User reduce function: fold a key's values into their sum."""
    return int(sum(values))


def word_count_user_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count through user map and reduce functions."""
    docs = spread(read_table(spark, data_dir, "documents").select("text"))
    out = ops.map_reduce(docs, "text", alnum_pairs, sum_values)
    return out.select(F.col("key").alias("word"), F.col("value").alias("count"))


WORD_COUNT_SQL = """
SELECT word, CAST(count(*) AS BIGINT) AS count FROM (
  SELECT unnest(string_split_regex(
    regexp_replace(lower(replace(text, chr(10), ' ')), '[^a-z0-9 ]', '', 'g'), ' +')) AS word
  FROM documents) WHERE word <> '' GROUP BY word
"""

WORD_COUNT_USER_CODE_SQL = WORD_COUNT_SQL

COMPARE_TOKENIZERS_SQL = """
WITH l AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents),
t AS (
  SELECT 'alnum' AS rule, unnest(list_filter(string_split_regex(regexp_replace(lower(line), '[^a-z0-9 ]', '', 'g'), ' +'), lambda x: x <> '')) AS word FROM l
  UNION ALL SELECT 'whitespace', unnest(list_filter(string_split_regex(line, '[ \\t\\r\\f\\x0B]+'), lambda x: x <> '')) FROM l
  UNION ALL SELECT 'blank_tab', unnest(string_split_regex(line, '[ \\t]+')) FROM l
  UNION ALL SELECT 'delimiters', unnest(list_filter(string_split_regex(line, '[ ",()*]+'), lambda x: x <> '')) FROM l
  UNION ALL SELECT 'punct_lower', unnest(list_filter(string_split_regex(lower(translate(line, ',.-', '   ')), '[ \\t\\r\\f\\x0B]+'), lambda x: x <> '')) FROM l
  UNION ALL SELECT 'space', unnest(list_filter(string_split(line, ' '), lambda x: x <> '')) FROM l
  UNION ALL SELECT 'space_raw', unnest(string_split(rtrim(line, ' '), ' ')) FROM l WHERE line = '' OR rtrim(line, ' ') <> '')
SELECT word, count(*) FILTER (rule = 'alnum') AS alnum, count(*) FILTER (rule = 'whitespace') AS whitespace,
  count(*) FILTER (rule = 'blank_tab') AS blank_tab, count(*) FILTER (rule = 'delimiters') AS delimiters,
  count(*) FILTER (rule = 'punct_lower') AS punct_lower, count(*) FILTER (rule = 'space') AS space,
  count(*) FILTER (rule = 'space_raw') AS space_raw
FROM t GROUP BY word
"""

