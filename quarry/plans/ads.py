"""Ad impression and click jobs over ``ad_impressions`` and ``ad_clicks``."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import ads as ops
from quarry.session import read_table, run_dir
from quarry.sources.tables import replace_partition

DEFAULT_FEATURES = ["ua:safari", "ua:chrome"]


def _next_hour(day: str, hour: str) -> tuple[str, str]:
    t = _dt.datetime.strptime(f"{day} {hour}", "%Y-%m-%d %H") + _dt.timedelta(hours=1)
    return t.strftime("%Y-%m-%d"), t.strftime("%H")


def first_hour(impressions: DataFrame) -> tuple[str, str]:
    """(day, hour) of the earliest impression partition (one tiny aggregate)."""
    dt = impressions.select(F.min("dt")).first()[0]
    return dt[:10], dt[11:13]


def attribute_clicks(spark: SparkSession, data_dir: str, day: str | None = None, hour: str | None = None,
                     table_path: str | None = None) -> DataFrame:
    """Flag one hour of impressions with clicks up to 20 minutes into the next
    hour and overwrite that (day, hour) partition of the joined table.

    The hour's impressions and clicks are staged first; the joined table at
    ``table_path`` (a new folder when not given) keeps its other partitions.
    The default hour is the earliest one in the data."""
    imps, clicks = read_table(spark, data_dir, "ad_impressions"), read_table(spark, data_dir, "ad_clicks")
    if day is None or hour is None:
        day, hour = first_hour(imps)
    nday, nhour = _next_hour(day, hour)
    stage = run_dir(spark, "ad_stage")
    imps.where((F.col("dt") >= f"{day}-{hour}-00") & (F.col("dt") < f"{nday}-{nhour}-00")).write.parquet(
        f"{stage}/impressions")
    clicks.where((F.col("dt") >= f"{day}-{hour}-00") & (F.col("dt") < f"{nday}-{nhour}-20")).write.parquet(
        f"{stage}/clicks")
    joined = ops.attribute_hour(spark.read.parquet(f"{stage}/impressions"), spark.read.parquet(f"{stage}/clicks"),
                                day, hour, nday, nhour)
    table_path = table_path or run_dir(spark, "ad_joined")
    replace_partition(joined, table_path, {"day": day, "hour": hour})
    # the declared schema keeps partition values such as hour '00' as text
    return spark.read.schema(joined.schema).parquet(table_path).where((F.col("day") == day) & (F.col("hour") == hour)).select(
        *ops.JOINED_COLUMNS, F.col("day").cast("string"), F.col("hour").cast("string"))


def joined_all_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hour's joined impressions in one pass (repeats kept)."""
    return ops.attribute_all_hours(read_table(spark, data_dir, "ad_impressions"),
                                   read_table(spark, data_dir, "ad_clicks"))


def feature_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the feature index: click rate per (feature, ad)."""
    index = ops.feature_click_rates(joined_all_hours(spark, data_dir))
    out = run_dir(spark, "feature_index")
    index.write.parquet(out)
    return spark.read.parquet(out)


def rank_ads(spark: SparkSession, data_dir: str, features: list[str] | None = None) -> DataFrame:
    """Top 100 ads for a visitor's features (default Safari and Chrome agents)."""
    index = ops.feature_click_rates(joined_all_hours(spark, data_dir))
    return ops.rank_ads(index, features or DEFAULT_FEATURES)


def agent_words(rec: dict):
    """User transform: one (word, ad_id, clicked) row per distinct letter run
    of the lower-cased agent; nothing for a missing agent."""
    import re

    ua = rec["user_agent"]
    if ua is None:
        return
    seen = set()
    for w in re.findall(r"[a-z]+", ua.lower()):
        if w not in seen:
            seen.add(w)
            yield w, rec["ad_id"], bool(rec["clicked"])


def split_user_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the agent-word user transform over every joined impression."""
    return ops.transform_rows(joined_all_hours(spark, data_dir), agent_words,
                              "feature string, ad_id string, clicked boolean",
                              ["user_agent", "ad_id", "clicked"])


def assign_cookie_ids(spark: SparkSession, data_dir: str, existing: DataFrame | None = None) -> DataFrame:
    """Dense ids for visitor cookies; writes the impressions with their cookie
    id and the extended id table, and returns the ids of this batch's cookies."""
    imps = read_table(spark, data_dir, "ad_impressions")
    ids = ops.assign_ids(imps, "user_cookie", existing)
    out = run_dir(spark, "cookie_ids")
    ids.write.parquet(f"{out}/ids")
    table = spark.read.parquet(f"{out}/ids")
    imps.join(table.withColumnRenamed("cookie", "user_cookie").withColumnRenamed("id", "cookie_id"),
              "user_cookie", "left").write.parquet(f"{out}/impressions")
    return table.join(imps.select(F.col("user_cookie").alias("cookie")).distinct(), "cookie", "left_semi")


def ad_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, visitors, clicked impressions and click rate per day and ad.
    Repeated deliveries and further clicks on one impression count once."""
    shown = read_table(spark, data_dir, "ad_impressions").select(
        "impression_id", F.substring("dt", 1, 10).alias("day"), "ad_id", "user_cookie").dropDuplicates(["impression_id"])
    clicked = read_table(spark, data_dir, "ad_clicks").select("impression_id", F.lit(True).alias("hit")).where(
        "impression_id is not null").distinct()
    report = shown.join(clicked, "impression_id", "left").groupBy("day", "ad_id").agg(
        F.count("*").alias("impressions"), F.count_distinct("user_cookie").alias("visitors"), F.count("hit").alias("clicked"))
    return report.withColumn("click_rate", F.col("clicked") / F.col("impressions"))


AD_DAILY_REPORT_SQL = """
SELECT day, ad_id, count(*) AS impressions, count(DISTINCT user_cookie) AS visitors, count(*) FILTER (hit) AS clicked,
  count(*) FILTER (hit) / count(*) AS click_rate
FROM (SELECT DISTINCT impression_id, substr(dt, 1, 10) AS day, ad_id, user_cookie,
        impression_id IN (SELECT impression_id FROM ad_clicks WHERE impression_id IS NOT NULL) AS hit FROM ad_impressions)
GROUP BY day, ad_id
"""

_STAGED_SQL = """
SELECT CASE WHEN TRY_CAST(request_begin_time AS BIGINT) IS NOT NULL THEN
         strftime(make_timestamp((TRY_CAST(request_begin_time AS BIGINT) // 1000) * 1000000), '%Y-%m-%d %H:%M:%S')
       END AS request_begin_time,
  ad_id, impression_id, referrer AS page, user_agent, user_cookie, ip AS ip_address, dt,
  substr(dt, 1, 13) || '-00' AS hour_start,
  CASE WHEN TRY_CAST(substr(dt, 12, 2) AS INTEGER) < 23
       THEN substr(dt, 1, 11) || lpad(CAST(TRY_CAST(substr(dt, 12, 2) AS INTEGER) + 1 AS VARCHAR), 2, '0')
       WHEN TRY_CAST(substr(dt, 12, 2) AS INTEGER) = 23
       THEN strftime(TRY_CAST(substr(dt, 1, 10) AS DATE) + INTERVAL 1 DAY, '%Y-%m-%d') || '-00' END AS nxt
FROM ad_impressions
"""

JOINED_ALL_HOURS_SQL = f"""
WITH i AS ({_STAGED_SQL}),
c AS (SELECT impression_id AS c_id, dt AS c_dt FROM ad_clicks WHERE impression_id IS NOT NULL)
SELECT request_begin_time, ad_id, impression_id, page, user_agent, user_cookie, ip_address,
  c.c_id IS NOT NULL AS clicked, substr(hour_start, 1, 10) AS day, substr(hour_start, 12, 2) AS hour
FROM i LEFT JOIN c ON i.impression_id = c.c_id AND c.c_dt >= i.hour_start AND c.c_dt < i.nxt || '-20'
WHERE i.nxt IS NOT NULL
"""

ATTRIBUTE_CLICKS_SQL = f"""
WITH h AS (SELECT substr(min(dt), 1, 13) AS first FROM ad_impressions),
j AS ({JOINED_ALL_HOURS_SQL})
SELECT j.* FROM j, h WHERE day || '-' || hour = h.first
"""

FEATURE_INDEX_SQL = f"""
WITH j AS ({JOINED_ALL_HOURS_SQL}),
f AS (
  SELECT 'ua:' || unnest(list_distinct(regexp_extract_all(lower(user_agent), '[a-z]+'))) AS feature, ad_id, clicked
  FROM j WHERE user_agent IS NOT NULL
  UNION ALL
  SELECT 'ip:' || regexp_extract(ip_address, '^([0-9]+\\.[0-9]+)(\\.|$)', 1), ad_id, clicked FROM j
  UNION ALL
  SELECT 'page:' || lower(page), ad_id, clicked FROM j WHERE page IS NOT NULL)
SELECT feature, ad_id, CAST(count(*) FILTER (WHERE clicked) AS DOUBLE) / count(*) AS clicked_percent
FROM f GROUP BY feature, ad_id
"""

FEATURE_CLICK_RATES_SQL = FEATURE_INDEX_SQL

RANK_ADS_SQL = f"""
SELECT ad_id, -sum(ln(greatest(0.0001, clicked_percent))) AS value
FROM ({FEATURE_INDEX_SQL}) x WHERE feature IN ('ua:safari', 'ua:chrome')
GROUP BY ad_id ORDER BY value, ad_id LIMIT 100
"""

SPLIT_USER_AGENTS_SQL = f"""
SELECT unnest(list_distinct(regexp_extract_all(lower(user_agent), '[a-z]+'))) AS feature, ad_id, clicked
FROM ({JOINED_ALL_HOURS_SQL}) j WHERE user_agent IS NOT NULL
"""

ASSIGN_COOKIE_IDS_SQL = """
SELECT user_cookie AS cookie, CAST(row_number() OVER (ORDER BY user_cookie) AS BIGINT) AS id
FROM (SELECT DISTINCT user_cookie FROM ad_impressions WHERE user_cookie IS NOT NULL)
"""

