"""Time-zone independent date and time text from epoch numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest epoch second that still formats as a four-digit year (9999-12-31 23:59:59).
MAX_EPOCH_SECOND = 253402300799


def utc_text_from_seconds(seconds: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' of epoch seconds in UTC, whatever the session zone."""
    s = seconds.cast("bigint")
    days = F.floor(s / 86400)
    rem = F.pmod(s, F.lit(86400))
    ok = s.between(-62135596800, MAX_EPOCH_SECOND)
    day = F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))
    clock = F.format_string("%02d:%02d:%02d", (rem / 3600).cast("int"), (rem % 3600 / 60).cast("int"), rem % 60)
    return F.when(ok, F.concat(day.cast("string"), F.lit(" "), clock))


def utc_date_from_seconds(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds, whatever the session zone."""
    s = seconds.cast("bigint")
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(s / 86400).cast("int"))
