"""Date and time helpers; zones and dates are always parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_local(c: Column | str, tz: str = "Asia/Seoul") -> Column:
    """Epoch seconds as the wall-clock time of ``tz`` (timestamp without zone).

    Independent of the session time zone.
    """
    utc = F.timestamp_add("MICROSECOND", F.round(_col(c) * F.lit(1_000_000)).cast("bigint"),
                          F.expr(EPOCH_NTZ))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def months_before(as_of: str | dt.date, months: int) -> dt.date:
    """The calendar date ``months`` months before ``as_of`` (end-of-month clamped)."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    total = as_of.year * 12 + as_of.month - 1 - months
    year, month = divmod(total, 12)
    month += 1
    last = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(as_of.day, last))


def chart_date_for_run(c: Column | str) -> Column:
    """The chart a run fetches: the run date minus two days."""
    return F.date_sub(_col(c), 2)


def run_date_labels(ts: Column | str, tz: str = "Asia/Seoul") -> tuple[Column, Column]:
    """Folder labels of an instant in ``tz``: ``yyyy-MM-dd`` and ``yyyy-MM-dd_HH:mm:ss``."""
    local = F.from_utc_timestamp(_col(ts), tz)
    return (F.date_format(local, "yyyy-MM-dd"), F.date_format(local, "yyyy-MM-dd_HH:mm:ss"))
