"""Patterns and expressions for web server access logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Combined log format, strict form: host, logname, user, [time], "request",
# status, bytes, "referrer", "agent"; the whole line must match.
COMBINED_LOG_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[([A-Za-z0-9:/]+\s[+\-]\d{4})\] "(.+?)" (\S+) (\S+) "([^"]*)" "([^"]*)"\z'
)
COMBINED_LOG_FIELDS = [
    "remote_addr", "remote_logname", "remote_user", "time", "request",
    "status", "bytes", "referrer", "agent",
]

# Lenient form: quotes and brackets kept, referrer and agent optional. Group 8
# holds the optional pair with its leading space, so it is '' only when absent.
LENIENT_LOG_PATTERN = (
    r'^([^ ]*) ([^ ]*) ([^ ]*) (-|\[[^\]]*\]) ([^ "]*|"[^"]*") (-|[0-9]*) (-|[0-9]*)'
    r'( ([^ "]*|"[^"]*") ([^ "]*|"[^"]*"))?\z'
)
LENIENT_LOG_FIELDS = ["host", "identity", "user", "time", "request", "status", "size", "referer", "agent"]

# Month abbreviations of the logged time, in calendar order.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

_SEP = "\u0000"


def rendered_groups(line: Column, pattern: str, n_groups: int) -> Column:
    """One regex pass: a whole-line match rendered as its groups joined by NUL;
    an unmatched line comes back unchanged (so it holds no NUL). Lines that
    themselves hold a NUL give NULL here and take ``slow_groups``."""
    joined = F.regexp_replace(line, pattern, _SEP.join(f"${i}" for i in range(1, n_groups + 1)))
    return F.when(F.instr(line, _SEP) == 0, joined)


def groups_from_rendered(line: Column, rendered: Column, pattern: str, n_groups: int) -> Column:
    """The capture groups as an array from ``rendered_groups``; NULL when the
    line does not match. Only NUL-holding lines run one extraction per group."""
    fast = F.when(F.instr(rendered, _SEP) > 0, F.split(rendered, _SEP, -1))
    slow = F.when(line.rlike(pattern),
                  F.array(*[F.regexp_extract(line, pattern, i) for i in range(1, n_groups + 1)]))
    return F.when(rendered.isNotNull(), fast).otherwise(slow)


def with_groups(df, line: str, pattern: str, n_groups: int, name: str = "__g"):
    """Add the capture-group array of a whole-line match as column ``name``.

    The regex runs exactly once per line: its rendered result leaves through
    a generator (``inline`` of a one-element array), which Catalyst does not
    see through, so filters and fields downstream work on the computed text
    (cheap ``instr``/``split``) instead of having the regex inlined into
    each of them."""
    one = F.array(F.struct(*[F.col(c).alias(c) for c in df.columns],
                           rendered_groups(F.col(line), pattern, n_groups).alias("__r")))
    staged = df.select(F.inline(one))
    return staged.withColumn(name, groups_from_rendered(F.col(line), F.col("__r"), pattern, n_groups)).drop("__r")


# Leading "dd/MMM/yyyy:" of a logged time.
LOGGED_DATE_PATTERN = r"^\d{1,2}/[A-Za-z]{3}/\d{4}:"


def logged_date_parts(time_text: Column) -> tuple[Column, Column, Column]:
    """(year, month, day) read from ``dd/MMM/yyyy:...`` as written, no zone
    shift; NULLs when the text does not start that way, and a NULL month when
    its name is unknown."""
    ok = time_text.rlike(LOGGED_DATE_PATTERN)
    parts = F.split(time_text, "[/:]", 4)
    months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return (
        F.when(ok, F.get(parts, 2).cast("int")),
        F.when(ok, F.nullif(F.array_position(months, F.get(parts, 1)), F.lit(0)).cast("int")),
        F.when(ok, F.get(parts, 0).cast("int")),
    )


def logged_seconds(time_text: Column) -> Column:
    """Epoch seconds of ``dd/MMM/yyyy:HH:mm:ss +zzzz``, its offset applied; NULL
    when the text is not a valid time written that way."""
    known = logged_date_parts(time_text)[1].isNotNull()
    return F.when(known, F.unix_seconds(F.try_to_timestamp(time_text, F.lit("dd/MMM/yyyy:HH:mm:ss Z"))))
