"""Ad click attribution, the feature click-rate index and ad ranking."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.dates import utc_text_from_seconds
from quarry.functions.text import letter_runs

JOINED_COLUMNS = ["request_begin_time", "ad_id", "impression_id", "page", "user_agent",
                  "user_cookie", "ip_address", "clicked"]


def stage_impressions(impressions: DataFrame) -> DataFrame:
    """Impressions under the joined table's names: request time as UTC text of
    its integer value div 1000 (NULL when not an integer), referrer as
    ``page``, ip as ``ip_address``."""
    ms = F.col("request_begin_time").try_cast("bigint")
    secs = F.expr("try_cast(request_begin_time AS bigint) div 1000")
    return impressions.select(
        F.when(ms.isNotNull(), utc_text_from_seconds(secs)).alias("request_begin_time"),
        "ad_id", "impression_id", F.col("referrer").alias("page"), "user_agent", "user_cookie",
        F.col("ip").alias("ip_address"), "dt",
    )


def _flag_clicks(imps: DataFrame, clicks: DataFrame, window_end: Column) -> DataFrame:
    """Left join impressions to clicks on impression_id with the click's dt
    before ``window_end`` (a column of the impression side); each matching
    click row repeats the impression, none gives one row with clicked false."""
    c = clicks.where(F.col("impression_id").isNotNull()).select(
        F.col("impression_id").alias("c_id"), F.col("dt").alias("c_dt"))
    cond = (F.col("impression_id") == F.col("c_id")) & (F.col("c_dt") >= F.col("hour_start")) & (
        F.col("c_dt") < window_end)
    j = imps.join(c, cond, "left")
    return j.withColumn("clicked", F.col("c_id").isNotNull())


def attribute_hour(impressions: DataFrame, clicks: DataFrame, day: str, hour: str,
                   next_day: str, next_hour: str, grace_minutes: int = 20) -> DataFrame:
    """One hour of impressions flagged by clicks arriving before the next hour
    plus the grace period; dt values compare as text."""
    start, end = f"{day}-{hour}-00", f"{next_day}-{next_hour}-00"
    click_end = f"{next_day}-{next_hour}-{grace_minutes:02d}"
    imps = stage_impressions(impressions.where((F.col("dt") >= start) & (F.col("dt") < end)))
    imps = imps.withColumn("hour_start", F.lit(start))
    cl = clicks.where((F.col("dt") >= start) & (F.col("dt") < click_end))
    j = _flag_clicks(imps, cl, F.lit(click_end))
    return j.select(*JOINED_COLUMNS, F.lit(day).alias("day"), F.lit(hour).alias("hour"))


def attribute_all_hours(impressions: DataFrame, clicks: DataFrame, grace_minutes: int = 20) -> DataFrame:
    """The union of ``attribute_hour`` over every hour, in one join: each
    impression's own hour gives its click window [hour:00, next hour:grace).
    An equi-join on impression_id with a range condition on dt, instead of
    one job per hour."""
    hour_text = F.substring("dt", 1, 13)
    h = F.substring("dt", 12, 2).try_cast("int")
    day = F.substring("dt", 1, 10).try_cast("date")
    nxt = F.when(h < 23, F.concat(F.substring("dt", 1, 11), F.lpad((h + 1).cast("string"), 2, "0"))).when(
        h == 23, F.concat(F.date_add(day, 1).cast("string"), F.lit("-00")))
    imps = stage_impressions(impressions).withColumn("hour_start", F.concat(hour_text, F.lit("-00"))).withColumn(
        "window_end", F.concat(nxt, F.lit(f"-{grace_minutes:02d}")))
    imps = imps.where(F.col("window_end").isNotNull())
    j = _flag_clicks(imps, clicks, F.col("window_end"))
    return j.select(*JOINED_COLUMNS, F.substring("hour_start", 1, 10).alias("day"),
                    F.substring("hour_start", 12, 2).alias("hour"))


def impression_features(joined: DataFrame) -> DataFrame:
    """One row per (joined row, feature): 'ua:' + each distinct letter run of
    the lower-cased agent, 'ip:' + the first two numbers of the address (or
    'ip:' alone), 'page:' + the lower-cased page."""
    ua = F.transform(letter_runs(F.col("user_agent")), lambda w: F.concat(F.lit("ua:"), w))
    ip = F.array(F.concat(F.lit("ip:"), F.regexp_extract("ip_address", r"^([0-9]+\.[0-9]+)(\.|$)", 1)))
    page = F.when(F.col("page").isNotNull(), F.array(F.concat(F.lit("page:"), F.lower("page")))).otherwise(
        F.array().cast("array<string>"))
    return joined.select(F.explode(F.concat(ua, ip, page)).alias("feature"), "ad_id", "clicked")


def feature_click_rates(joined: DataFrame) -> DataFrame:
    """Click rate per (feature, ad): clicked rows / rows, as a double."""
    return impression_features(joined).groupBy("feature", "ad_id").agg(
        (F.count_if("clicked") / F.count("*")).cast("double").alias("clicked_percent"))


def rank_ads(index: DataFrame, features: list[str], floor: float = 1e-4, k: int = 100) -> DataFrame:
    """Score ``-sum(ln(max(floor, rate)))`` over the listed features an ad has;
    lowest first, ties by ad_id, top k."""
    return (
        index.where(F.col("feature").isin(*features))
        .groupBy("ad_id").agg((-F.sum(F.ln(F.greatest(F.lit(floor), F.col("clicked_percent"))))).alias("value"))
        .orderBy("value", "ad_id").limit(k)
    )


def transform_rows(df: DataFrame, fn: Callable[[dict], Iterable[tuple]], schema: str,
                   columns: list[str]) -> DataFrame:
    """Run a user transform that maps one input row to any number of typed
    output rows, over Arrow batches (``mapInPandas``)."""
    names = [f.strip().split(" ")[0] for f in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = [t for rec in pdf.to_dict("records") for t in fn(rec)]
            yield pd.DataFrame(out, columns=names)

    return df.select(*columns).mapInPandas(run, schema)


def assign_ids(keys: DataFrame, key: str, existing: DataFrame | None = None, parts: int | None = None) -> DataFrame:
    """Dense ids for new keys after the current maximum, in ascending key order.

    The position of each new key in key order comes from range partitions
    with per-range offsets (``ordering.positions``), so no single task sees
    all keys. Returns the extended table: existing keys keep their ids, also those
    that ``keys`` does not hold.
    """
    from quarry.operators.ordering import positions

    spark = keys.sparkSession
    distinct = keys.select(F.col(key).alias("cookie")).where(F.col("cookie").isNotNull()).distinct()
    if existing is None:
        existing = spark.createDataFrame([], "cookie string, id bigint")
    top = existing.select(F.max("id")).first()[0] or 0
    new = distinct.join(existing.select("cookie"), "cookie", "left_anti")
    numbered = positions(new, ["cookie"], parts).select("cookie", (F.lit(top) + F.col("position") + 1).alias("id"))
    return existing.select("cookie", "id").unionByName(numbered)
