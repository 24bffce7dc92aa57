"""Web server access-log mining: parsing, search terms, page ranking, visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.logs import (
    COMBINED_LOG_FIELDS,
    COMBINED_LOG_PATTERN,
    LENIENT_LOG_FIELDS,
    LENIENT_LOG_PATTERN,
    logged_date_parts,
    with_groups,
)


def parse_access_log(df: DataFrame, col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Strict combined-format parse: nine fields plus ``matched``.

    Brackets and quotes are stripped, ``status`` becomes an int (NULL when
    not an integer), ``bytes`` stays text. Lines that do not match keep their
    row with NULL fields and ``matched = false``. Narrow: no shuffle.
    """
    keep = keep if keep is not None else [c for c in df.columns if c != col]
    df = with_groups(df.select(*keep, col), col, COMBINED_LOG_PATTERN, len(COMBINED_LOG_FIELDS))
    g = F.col("__g")
    fields = []
    for i, name in enumerate(COMBINED_LOG_FIELDS):
        v = g.getItem(i)
        fields.append((v.try_cast("int") if name == "status" else v).alias(name))
    return df.select(*keep, *fields, g.isNotNull().alias("matched"))


def parse_access_log_raw(df: DataFrame, col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Lenient parse into nine text fields; brackets and quotes kept.

    Referrer and agent are optional as a pair: NULL when the pair is absent.
    An unmatched line gives NULL in all nine fields.
    """
    keep = keep if keep is not None else [c for c in df.columns if c != col]
    df = with_groups(df.select(*keep, col), col, LENIENT_LOG_PATTERN, 10)
    g = F.col("__g")
    pair_present = g.getItem(7) != ""
    out = []
    for i, name in enumerate(LENIENT_LOG_FIELDS):
        if name in ("referer", "agent"):
            v = F.when(pair_present, g.getItem(i + 1))
        else:
            v = g.getItem(i)
        out.append(v.alias(name))
    return df.select(*keep, *out)


def search_terms(parsed: DataFrame, engines: tuple[str, ...] = ("bing", "google"),
                 referrer: str = "referrer") -> DataFrame:
    """Count search terms in referrers naming one of ``engines`` anywhere.

    The term is the last non-empty ``q=`` value (after ``?`` or ``&``), neither
    decoded nor case-folded. Result: ``term, n`` ranked by n desc, term asc.
    The aggregation is partial-then-final, so hot terms do not skew a task.
    """
    ref = F.col(referrer)
    hit = None
    for e in engines:
        c = F.instr(ref, e) > 0
        hit = c if hit is None else (hit | c)
    term = F.regexp_extract(ref, r".*[&?]q=([^&]+)", 1)
    return (
        parsed.where(F.col("matched") & hit)
        .select(term.alias("term"))
        .where(F.col("term") != "")
        .groupBy("term").agg(F.count("*").alias("n"))
        .orderBy(F.col("n").desc(), F.col("term"))
    )


def top_pages(parsed: DataFrame, k: int = 10, status: int = 200) -> DataFrame:
    """Pages (second token of the request) by successful requests; top k."""
    return (
        parsed.where(F.col("matched") & (F.col("status") == status))
        .select(F.split_part(F.col("request"), F.lit(" "), F.lit(2)).alias("page"))
        .groupBy("page").agg(F.count("*").alias("requests"))
        .orderBy(F.col("requests").desc(), F.col("page"))
        .limit(k)
    )


def distinct_visit_days(parsed: DataFrame, client: str = "remote_addr", time: str = "time") -> DataFrame:
    """Distinct request days per client and calendar month of the logged time.

    Days are kept as a 32-bit set in one long (``bit_or`` of ``1L << day``),
    so the aggregation state is fixed-size and combines map-side: a client
    with a huge share of the lines costs no more than any other.
    """
    year, month, day = logged_date_parts(F.col(time))
    return (
        parsed.where(F.col("matched"))
        .select(F.col(client).alias("client"), year.alias("year"), month.alias("month"), day.alias("day"))
        .where(F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").between(1, 31))
        .groupBy("client", "year", "month")
        .agg(F.bit_count(F.bit_or(F.expr("shiftleft(1L, day)"))).cast("int").alias("days"))
    )


def count_matching(df: DataFrame, col: str, needles: list[str]) -> DataFrame:
    """Rows containing each needle (case-sensitive), all needles in one pass."""
    aggs = [F.count_if(F.instr(F.col(col), n) > 0).alias(f"n{i}") for i, n in enumerate(needles)]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"{_sql_str(n)}, n{i}" for i, n in enumerate(needles))
    return wide.selectExpr(f"stack({len(needles)}, {pairs}) as (needle, lines)")


def max_tokens_per_line(df: DataFrame, col: str) -> DataFrame:
    """Largest token count when lines split on single spaces, JVM-split style:
    inner and leading empty tokens count, trailing ones do not."""
    line = F.col(col)
    stripped = F.expr(f"trim(TRAILING ' ' FROM `{col}`)")
    n = (
        F.when(line == "", F.lit(1))
        .when(stripped == "", F.lit(0))
        .otherwise(F.length(stripped) - F.length(F.replace(stripped, F.lit(" "), F.lit(""))) + 1)
    )
    return df.agg(F.max(n).cast("int").alias("max_tokens"))


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def visits(requests: DataFrame, visitor: list[str], seconds: str, gap: int = 1800,
           entry: list[str] | None = None) -> DataFrame:
    """Each visitor's requests grouped into visits: a request more than ``gap``
    seconds after the previous one starts a new visit. With ``entry``, these
    columns of a visit's first request are added as one struct; of several
    requests in that second, the smallest struct counts.

    Requests are counted per visitor and second, joined into visits within each
    day, and the days' visits are joined at their edges. A visitor with a large
    share of all requests is thus spread over its days, and what meets in one
    task is at most one row per gap of silence."""
    first = [F.min(F.struct(*entry)).alias("entry")] if entry else []
    kept = ["requests", "entry"] if entry else ["requests"]
    parts = requests.groupBy(*visitor, F.col(seconds).alias("started")).agg(F.count("*").alias("requests"), *first).select(
        *visitor, F.floor(F.col("started") / 86400).alias("day"), "started", F.col("started").alias("ended"), *kept)
    return _join_near(_join_near(parts, [*visitor, "day"], gap), visitor, gap).select(
        *visitor, "started", "ended", *kept)


def _join_near(parts: DataFrame, key: list[str], gap: int) -> DataFrame:
    """Join a key's spans of time that are at most ``gap`` seconds apart."""
    order = Window.partitionBy(*key).orderBy("started")
    opens = parts.withColumn("opens", F.col("started") - F.lag("ended").over(order) > gap)
    first = [F.min_by("entry", "started").alias("entry")] if "entry" in parts.columns else []
    return opens.withColumn("visit", F.count_if("opens").over(order)).groupBy(*key, "visit").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("requests").alias("requests"), *first)


def visit_sources(visits: DataFrame) -> DataFrame:
    """Visits, visits of a single request (``bounces``) and requests per referring
    host and landing page. ``visits`` has an ``entry`` with ``request`` and
    ``referrer``. The host is '' without a full referrer address, the page is cut
    before its query."""
    page = F.split_part(F.split_part("entry.request", F.lit(" "), F.lit(2)), F.lit("?"), F.lit(1))
    host = F.lower(F.regexp_extract(F.col("entry.referrer"), "://([^/:?#]*)", 1))
    return visits.groupBy(host.alias("source"), page.alias("landing")).agg(
        F.count("*").alias("visits"), F.count_if(F.col("requests") == 1).alias("bounces"), F.sum("requests").alias("requests"))
