"""Cleaning of chart CSV fields and parsing of chart file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Chart file names: regional-{region}-{weekly|daily}-{yyyy-mm-dd}.csv
CHART_FILE = r"^regional-([^-/]+)-(weekly|daily)-([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uri_to_id(c: Column | str) -> Column:
    """Track id: the text after the last colon, or the whole text without one."""
    return F.substring_index(_col(c), ":", -1)


def strip_quotes(c: Column | str) -> Column:
    """Trim leading and trailing apostrophes, then delete every double quote."""
    return F.translate(F.btrim(_col(c), F.lit("'")), '"', "")


def parse_count(c: Column | str) -> Column:
    """ASCII digits, optionally followed by a point and zeros, as bigint; else null."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+(?:\.0*)?\z"),
                  F.regexp_extract(c, r"^([0-9]+)", 1).try_cast("bigint"))


def file_region(file_name: Column | str) -> Column:
    """Region code of a chart file name, upper-cased (GLOBAL for the global chart)."""
    return F.upper(F.nullif(F.regexp_extract(_col(file_name), CHART_FILE, 1), F.lit("")))


def file_cadence(file_name: Column | str) -> Column:
    """weekly or daily, from a chart file name; null when the name does not parse."""
    return F.nullif(F.regexp_extract(_col(file_name), CHART_FILE, 2), F.lit(""))


def file_date(file_name: Column | str) -> Column:
    """Chart date of a chart file name; null when absent or not a calendar date."""
    text = F.nullif(F.regexp_extract(_col(file_name), CHART_FILE, 3), F.lit(""))
    return F.try_to_date(text, "yyyy-MM-dd")
