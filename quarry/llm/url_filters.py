"""URL lists applied as they stood when each page was fetched.

Lists change: an entry is added on one day and removed on another. Dated changes
become validity intervals, and each capture is judged by the entries whose
interval holds its fetch time, whatever the lists say today.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def intervals(changes: DataFrame) -> DataFrame:
    """``list``, ``pattern``, ``since`` and ``until`` (null: still valid) of entries.

    ``changes`` has ``list``, ``pattern``, ``action`` (``add`` or ``remove``) and
    ``at``. A pattern is a domain, which covers its subdomains, or a host with the
    start of a path in whole segments. Repeated changes count once; of several at
    one time a removal wins. Changes without a pattern, list or time are left out.
    """
    known = (changes.where("list is not null and pattern is not null and at is not null")
             .groupBy("list", F.rtrim(F.lower("pattern"), F.lit("/")).alias("pattern"), F.col("at").alias("since"))
             .agg(F.max(F.col("action") == "remove").alias("gone")))
    later = Window.partitionBy("list", "pattern").orderBy("since")
    return known.withColumn("until", F.lead("since").over(later)).where(~F.col("gone")).drop("gone")


def patterns_of(url: Column) -> Column:
    """All patterns that would cover a URL: its host's parent domains and the
    starts of its path. Empty where the URL has no host."""
    host = F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    path = F.lower(F.regexp_extract(url, r"^[^:]*://[^/?#]*/([^?#]*)", 1))
    labels, steps = F.split(host, r"\."), F.filter(F.split(path, "/"), lambda s: s != "")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    paths = F.transform(steps, lambda _, i: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, 1, i + 1), "/")))
    return F.when(F.coalesce(host, F.lit("")) != "", F.array_distinct(F.concat(domains, paths))).otherwise(F.array().cast("array<string>"))


def judge_captures(captures: DataFrame, changes: DataFrame, id_col: str = "page_id") -> DataFrame:
    """One row per capture: ``id_col``, ``url``, ``fetched_at``, ``lists`` (that
    covered it when it was fetched, sorted) and ``blocked``.

    A capture without a URL, host or fetch time is on no list. Repeated captures
    are kept; other columns are left out. Captures of a frequent host are joined
    on single patterns, which adaptive execution splits over tasks.
    """
    rows = captures.select(F.col(id_col).alias("id"), "url", "fetched_at")
    keyed = rows.distinct().withColumn("pattern", F.explode(patterns_of(F.col("url"))))
    valid = intervals(changes)
    hits = (keyed.join(valid, "pattern").where("fetched_at >= since and (until is null or fetched_at < until)")
            .groupBy("id", "url", "fetched_at").agg(F.array_sort(F.collect_set("list")).alias("lists")))
    joined = rows.alias("r").join(hits.alias("h"), F.expr("r.id <=> h.id and r.url <=> h.url and r.fetched_at <=> h.fetched_at"), "left")
    lists = F.coalesce("h.lists", F.array().cast("array<string>"))
    return joined.select(F.col("r.id").alias(id_col), "r.url", "r.fetched_at", lists.alias("lists"), (F.size(lists) > 0).alias("blocked"))
