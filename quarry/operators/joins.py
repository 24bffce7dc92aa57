"""Join building blocks: size-checked broadcast, multi-way key joins,
override-by-source, flagged outer joins, blends and group maxima."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated plan size we hint for broadcast (bytes). Above it the join
# stays a shuffle join; AQE may still broadcast it once runtime sizes are known.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of the optimized plan, without running it."""
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return 1 << 62


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint a broadcast only when the side is provably small by plan statistics;
    otherwise return it unchanged so the planner keeps a shuffle join."""
    return F.broadcast(df) if estimated_bytes(df) <= limit else df


def multi_join_inner(frames: list[DataFrame], key: str = "key") -> DataFrame:
    """Keys present in every input; repeated keys multiply (a*b*c rows)."""
    return reduce(lambda a, b: a.join(b, key, "inner"), frames)


def multi_join_outer(frames: list[DataFrame], key: str = "key") -> DataFrame:
    """Keys present in any input; an input without the key contributes one NULL.
    ``join(key, "full")`` coalesces the key column across the fold."""
    return reduce(lambda a, b: a.join(b, key, "full"), frames)


def multi_join_override(frames: list[DataFrame], key: str = "key", value: str = "value") -> DataFrame:
    """Per key, every row of the right-most input holding the key, tagged ``src``
    (1-based). The max source per key is a fixed-size aggregate, then a join
    back picks that source's rows; no key's rows are gathered in one task."""
    tagged = reduce(
        lambda a, b: a.unionByName(b),
        [f.select(F.col(key), F.col(value), F.lit(i + 1).alias("src")) for i, f in enumerate(frames)],
    )
    top = tagged.groupBy(key).agg(F.max("src").alias("src"))
    return tagged.join(top, [key, "src"], "left_semi").select(key, value, "src")


def join_flag(left: DataFrame, right: DataFrame, on: str, flag: str = "matched", dedupe: bool = False) -> DataFrame:
    """Left outer join plus a matched flag; repeated right keys repeat the left row
    unless ``dedupe`` keeps one match per key."""
    r = right.select(F.col(on).alias("__k")).where(F.col("__k").isNotNull())
    if dedupe:
        r = r.distinct()
    r = r.withColumn("__hit", F.lit(True))
    j = left.join(r, left[on] == r["__k"], "left")
    return j.withColumn(flag, F.coalesce(F.col("__hit"), F.lit(False))).drop("__k", "__hit")


def group_max_rows(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals their group's maximum, ties kept.

    The maxima are a partial/final aggregate (skew-safe); a semi join on
    (keys, value) keeps the winners. Same result as the anti join "no row of
    the group beats it" and as the correlated subquery.
    """
    top = df.groupBy(*keys).agg(F.max(value).alias(value))
    return df.join(top, [*keys, value], "left_semi").select(*df.columns)


def max_rows(df: DataFrame, value: str) -> DataFrame:
    """Rows equal to the global maximum of ``value``, ties and repeats kept:
    an uncorrelated scalar subquery, one tiny extra aggregate."""
    return df.where(F.col(value) == df.select(F.max(value)).scalar())


def blend(primary: DataFrame, secondary: DataFrame, link: list[str]) -> DataFrame:
    """Left join of two sources already aggregated to the link fields."""
    return primary.join(broadcast_if_small(secondary), link, "left")
