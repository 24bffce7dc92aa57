"""Reports over long-running public records: page views, weather readings and flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import read_table, run_dir
from quarry.sources.files import read_delimited, write_delimited


def pageview_top_pages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` pages with the most views over all projects and hours, stored as
    tab-separated text. Names are compared exactly as stored."""
    sums = read_table(spark, data_dir, "pageviews").groupBy("page").agg(F.sum("views").alias("views"))
    out = run_dir(spark, "pageview_top_pages")
    write_delimited(sums.orderBy(F.col("views").desc(), "page").limit(k), out, "\t")
    return read_delimited(spark, out, "\t", "page string, views bigint")


def weather_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average, lowest and highest temperature per year and month over all
    stations. Missing readings are skipped in their own column only."""
    reading = lambda c: F.nanvl(F.col(c), F.lit(None).cast("double"))
    return read_table(spark, data_dir, "weather").groupBy("year", "month").agg(
        F.avg(reading("mean_temp")).alias("avg_temp"), F.min(reading("min_temperature")).alias("min_temp"),
        F.max(reading("max_temperature")).alias("max_temp"))


def flight_delays(spark: SparkSession, data_dir: str, late: int = 15) -> DataFrame:
    """Punctuality of each airline per year. Departures at least ``late`` minutes
    after schedule are late; cancelled flights have no delay.

    Flights are first counted per minute of delay, so the exact percentiles are
    taken from a few hundred rows an airline, however many flights it has."""
    once = read_table(spark, data_dir, "flights").dropDuplicates(["flight_id"])
    off = F.coalesce("cancelled", F.lit(False))
    airline = ["year", "carrier"]
    minutes = once.groupBy(*airline, F.when(~off, F.col("dep_delay")).alias("delay")).agg(
        F.count("*").alias("flights"), F.count_if(off).alias("cancelled"))
    n = F.when(F.col("delay").isNotNull(), F.col("flights")).otherwise(0)
    whole = Window.partitionBy(*airline)
    placed = minutes.select("*", n.alias("n"), F.sum(n).over(whole).alias("all"), F.sum(n).over(whole.orderBy("delay")).alias("so_far"))
    reaches = lambda percent: F.min(F.when(F.col("so_far") * 100 >= F.col("all") * percent, F.col("delay")))
    return placed.groupBy(*airline).agg(
        F.sum("flights").alias("flights"), F.sum("cancelled").alias("cancelled"),
        F.try_divide(F.sum(F.when(F.col("delay") >= late, F.col("n")).otherwise(0)), F.sum("n")).alias("late_share"),
        reaches(50).alias("median_delay"), reaches(90).alias("p90_delay"))


PAGEVIEW_TOP_PAGES_SQL = """
SELECT page, CAST(sum(views) AS BIGINT) AS views FROM pageviews GROUP BY page ORDER BY views DESC, page LIMIT 10
"""

WEATHER_PERIOD_SUMMARY_SQL = """
SELECT year, month, avg(mean_temp) FILTER (NOT isnan(mean_temp)) AS avg_temp,
  min(min_temperature) FILTER (NOT isnan(min_temperature)) AS min_temp,
  max(max_temperature) FILTER (NOT isnan(max_temperature)) AS max_temp
FROM weather GROUP BY year, month
"""

FLIGHT_DELAYS_SQL = """
WITH f AS (SELECT DISTINCT ON (flight_id) year, carrier, coalesce(cancelled, false) AS off, dep_delay FROM flights),
d AS (SELECT year, carrier, off, CASE WHEN NOT off THEN dep_delay END AS delay FROM f),
r AS (SELECT *, row_number() OVER (PARTITION BY year, carrier ORDER BY delay NULLS LAST) AS place,
        count(delay) OVER (PARTITION BY year, carrier) AS n FROM d)
SELECT year, carrier, count(*) AS flights, count(*) FILTER (off) AS cancelled,
  count(*) FILTER (delay >= 15) / nullif(count(delay), 0) AS late_share,
  min(delay) FILTER (place * 2 >= n) AS median_delay, min(delay) FILTER (place * 10 >= n * 9) AS p90_delay
FROM r GROUP BY year, carrier
"""
