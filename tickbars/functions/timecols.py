"""Zone-free time arithmetic. Bars are UTC minutes whatever the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
DAY_US = 86_400_000_000
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def minute_start_ms(t_ms: Column) -> Column:
    """Start of the UTC minute holding ``t_ms``: buckets are [start, start + 60 s)."""
    return t_ms - F.pmod(t_ms, F.lit(MINUTE_MS))


def instant_from_ms(ms: Column) -> Column:
    """Epoch milliseconds to a TIMESTAMP instant."""
    return F.timestamp_millis(ms)


def ntz_from_ms(ms: Column) -> Column:
    """Epoch milliseconds to a TIMESTAMP_NTZ holding the UTC wall time."""
    return F.timestamp_add("MILLISECOND", ms, F.expr(_EPOCH_NTZ))


def ms_from_ntz(ts: Column) -> Column:
    """Milliseconds from 1970-01-01 00:00 to a TIMESTAMP_NTZ read as UTC (floor)."""
    us = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), ts)
    return (us - F.pmod(us, F.lit(1000))) / F.lit(1000)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a TIMESTAMP instant, independent of the session zone."""
    us = F.unix_micros(ts)
    days = (us - F.pmod(us, F.lit(DAY_US))) / F.lit(DAY_US)
    return F.date_from_unix_date(days.cast("int"))
