"""Jobs over raw web server access logs (table ``access_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.logs import COMBINED_LOG_FIELDS, COMBINED_LOG_PATTERN, LENIENT_LOG_PATTERN, logged_seconds
from quarry.operators import weblogs as ops
from quarry.session import read_table, run_dir, spread
from quarry.sources.files import read_delimited, write_delimited
from quarry.streaming.jobs import hourly_traffic, read_hourly_traffic, run_available


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "access_lines"))


def parsed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strictly parsed log, lazily (shared by the log reports)."""
    return ops.parse_access_log(_lines(spark, data_dir), "line", keep=["file_name", "line_no"])


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every raw line into the typed log table and store it.

    One write, partitioned by ``matched``: the unmatched lines land apart
    (``matched=false``) with their file and line number, in the same pass.
    The counts of matched and unmatched lines are stored beside it.
    Returns the stored table.
    """
    out = run_dir(spark, "parsed_access_log")
    parsed = parsed_log(spark, data_dir)
    parsed.write.partitionBy("matched").parquet(out)
    stored = spark.read.schema(parsed.schema).parquet(out)
    parse_report(stored).write.parquet(run_dir(spark, "parsed_access_log_counts"))
    cols = ["file_name", "line_no", *COMBINED_LOG_FIELDS]
    return stored.select(*cols, F.col("matched").cast("boolean").alias("matched"))


def parse_report(parsed: DataFrame) -> DataFrame:
    """Matched and unmatched line counts of a parsed log."""
    return parsed.agg(
        F.count_if(F.col("matched")).alias("matched"),
        F.count_if(~F.col("matched")).alias("unmatched"),
    )


def visit_sessions(spark: SparkSession, data_dir: str, gap: int = 1800) -> DataFrame:
    """Visits of each client and agent, parted by more than ``gap`` seconds of silence."""
    return ops.visits(_timed_requests(spark, data_dir), ["client", "agent"], "seconds", gap)


def _timed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    timed = parsed_log(spark, data_dir).where("matched").withColumnRenamed("remote_addr", "client")
    return timed.withColumn("seconds", logged_seconds(F.col("time"))).where(F.col("seconds").isNotNull())


def visit_sources(spark: SparkSession, data_dir: str, gap: int = 1800) -> DataFrame:
    """Which sites send visitors to which landing pages, and how many leave after one request."""
    first = ["file_name", "line_no", "request", "referrer"]
    return ops.visit_sources(ops.visits(_timed_requests(spark, data_dir), ["client", "agent"], "seconds", gap, first))


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and server errors per hour of the logged time, from a stream of log lines."""
    # Given as a pattern: a stream's plain path must be a folder, and the table may be one file.
    lines = spark.readStream.schema(read_table(spark, data_dir, "access_lines").schema).parquet(
        f"{data_dir.rstrip('/')}/{{access_lines}}.parquet")
    out = run_dir(spark, "hourly_traffic")
    run_available(hourly_traffic(ops.parse_access_log(lines, "line"), f"{out}/hours", f"{out}/state"))
    return read_hourly_traffic(spark, f"{out}/hours")


def parse_access_log_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient nine-field split of every line, brackets and quotes kept."""
    return ops.parse_access_log_raw(_lines(spark, data_dir), "line", keep=["file_name", "line_no"])


def search_terms_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked search terms from engine referrers, written as tab-separated text."""
    ranked = ops.search_terms(parsed_log(spark, data_dir))
    out = run_dir(spark, "search_terms")
    write_delimited(ranked, out, "\t")
    back = read_delimited(spark, out, "\t", "term string, n bigint")
    return back.orderBy(F.col("n").desc(), F.col("term"))


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten pages with the most status-200 requests."""
    return ops.top_pages(parsed_log(spark, data_dir), k=10)


def distinct_visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visit days per client and month of the logged time."""
    return ops.distinct_visit_days(parsed_log(spark, data_dir))


def count_matching_lines(spark: SparkSession, data_dir: str, needles: list[str] | None = None) -> DataFrame:
    """Lines containing each needle, one pass over the raw lines."""
    return ops.count_matching(_lines(spark, data_dir).select("line"), "line", needles or ["a", "b"])


def max_tokens_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest single-space token count of any raw line."""
    return ops.max_tokens_per_line(_lines(spark, data_dir).select("line"), "line")


def _sql_fields(pattern: str, names: list[str], casts: dict[str, str]) -> str:
    out = []
    for i, n in enumerate(names, start=1):
        e = f"regexp_extract(line, '{pattern}', {i})"
        if n in casts:
            e = f"TRY_CAST({e} AS {casts[n]})"
        out.append(f"CASE WHEN m THEN {e} END AS {n}")
    return ",\n  ".join(out)


_DUCK_STRICT = COMBINED_LOG_PATTERN.replace("'", "''")
_DUCK_LENIENT = LENIENT_LOG_PATTERN.replace("'", "''")

PARSED_LOG_SQL = f"""
SELECT file_name, line_no,
  {_sql_fields(_DUCK_STRICT, COMBINED_LOG_FIELDS, {"status": "INTEGER"})},
  m AS matched
FROM (SELECT *, regexp_matches(line, '{_DUCK_STRICT}') AS m FROM access_lines)
"""

PARSE_ACCESS_LOG_SQL = PARSED_LOG_SQL

_DUCK_PAIR = r'^ ([^ "]*|"[^"]*") ([^ "]*|"[^"]*")$'.replace("'", "''")

PARSE_ACCESS_LOG_RAW_SQL = f"""
SELECT file_name, line_no,
  CASE WHEN m THEN regexp_extract(line, '{_DUCK_LENIENT}', 1) END AS host,
  CASE WHEN m THEN regexp_extract(line, '{_DUCK_LENIENT}', 2) END AS identity,
  CASE WHEN m THEN regexp_extract(line, '{_DUCK_LENIENT}', 3) END AS "user",
  CASE WHEN m THEN regexp_extract(line, '{_DUCK_LENIENT}', 4) END AS time,
  CASE WHEN m THEN regexp_extract(line, '{_DUCK_LENIENT}', 5) END AS request,
  CASE WHEN m THEN regexp_extract(line, '{_DUCK_LENIENT}', 6) END AS status,
  CASE WHEN m THEN regexp_extract(line, '{_DUCK_LENIENT}', 7) END AS size,
  CASE WHEN m AND pair <> '' THEN regexp_extract(pair, '{_DUCK_PAIR}', 1) END AS referer,
  CASE WHEN m AND pair <> '' THEN regexp_extract(pair, '{_DUCK_PAIR}', 2) END AS agent
FROM (SELECT *, regexp_matches(line, '{_DUCK_LENIENT}') AS m,
             regexp_extract(line, '{_DUCK_LENIENT}', 8) AS pair FROM access_lines)
"""

SEARCH_TERMS_REPORT_SQL = f"""
WITH p AS ({PARSED_LOG_SQL}),
t AS (
  SELECT regexp_extract(referrer, '.*[&?]q=([^&]+)', 1) AS term
  FROM p WHERE matched AND (strpos(referrer, 'bing') > 0 OR strpos(referrer, 'google') > 0)
)
SELECT term, CAST(count(*) AS BIGINT) AS n FROM t WHERE term <> '' GROUP BY term ORDER BY n DESC, term
"""

TOP_PAGES_SQL = f"""
WITH p AS ({PARSED_LOG_SQL})
SELECT split_part(request, ' ', 2) AS page, CAST(count(*) AS BIGINT) AS requests
FROM p WHERE matched AND status = 200
GROUP BY 1 ORDER BY requests DESC, page LIMIT 10
"""

DISTINCT_VISIT_DAYS_SQL = f"""
WITH p AS ({PARSED_LOG_SQL}),
d AS (
  SELECT remote_addr AS client,
    TRY_CAST(regexp_extract(time, '^(\\d{{1,2}})/([A-Za-z]{{3}})/(\\d{{4}}):', 3) AS INTEGER) AS year,
    list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'],
                  regexp_extract(time, '^(\\d{{1,2}})/([A-Za-z]{{3}})/(\\d{{4}}):', 2)) AS month,
    TRY_CAST(regexp_extract(time, '^(\\d{{1,2}})/([A-Za-z]{{3}})/(\\d{{4}}):', 1) AS INTEGER) AS day
  FROM p WHERE matched
)
SELECT client, year, CAST(month AS INTEGER) AS month, CAST(count(DISTINCT day) AS INTEGER) AS days
FROM d WHERE year IS NOT NULL AND month IS NOT NULL AND day BETWEEN 1 AND 31
GROUP BY client, year, month
"""

COUNT_MATCHING_LINES_SQL = """
SELECT needle, CAST(count(*) FILTER (WHERE strpos(line, needle) > 0) AS BIGINT) AS lines
FROM access_lines, (VALUES ('a'), ('b')) AS n(needle)
GROUP BY needle
"""

MAX_TOKENS_PER_LINE_SQL = """
SELECT CAST(max(CASE WHEN line = '' THEN 1
                     WHEN rtrim(line, ' ') = '' THEN 0
                     ELSE length(rtrim(line, ' ')) - length(replace(rtrim(line, ' '), ' ', '')) + 1 END)
            AS INTEGER) AS max_tokens
FROM access_lines
"""

_TIMED_SQL = f"""
WITH p AS ({PARSED_LOG_SQL}),
t AS (SELECT *, CAST(epoch(try_strptime(time, '%d/%b/%Y:%H:%M:%S %z')) AS BIGINT) AS s FROM p WHERE matched)
"""

_VISITS_SQL = _TIMED_SQL + """,
o AS (SELECT *, s - lag(s) OVER (PARTITION BY remote_addr, agent ORDER BY s) > 1800 AS opens FROM t WHERE s IS NOT NULL),
v AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY remote_addr, agent ORDER BY s) AS visit FROM o)
"""

VISIT_SESSIONS_SQL = _VISITS_SQL + """
SELECT remote_addr AS client, agent, min(s) AS started, max(s) AS ended, count(*) AS requests
FROM v GROUP BY remote_addr, agent, visit
"""

VISIT_SOURCES_SQL = _VISITS_SQL + """,
f AS (SELECT *, row_number() OVER (PARTITION BY remote_addr, agent, visit ORDER BY s, file_name, line_no) AS place,
        count(*) OVER (PARTITION BY remote_addr, agent, visit) AS requests FROM v)
SELECT lower(regexp_extract(referrer, '://([^/:?#]*)', 1)) AS source, split_part(split_part(request, ' ', 2), '?', 1) AS landing,
  count(*) AS visits, count(*) FILTER (requests = 1) AS bounces, CAST(sum(requests) AS BIGINT) AS requests
FROM f WHERE place = 1 GROUP BY 1, 2
"""

STREAM_HOURLY_TRAFFIC_SQL = _TIMED_SQL + """
SELECT s // 3600 * 3600 AS hour_start, count(*) AS requests, count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors
FROM t WHERE s IS NOT NULL GROUP BY 1
"""
