"""Chart loads: landed chart CSV lines to the three typed chart tables.

A chart file can be landed more than once (corrections, late arrivals,
duplicate deliveries). Each chart keeps only the lines of its latest landing,
and lines delivered twice in one landing count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.functions.chart import file_cadence, file_date, file_region, parse_count, strip_quotes, uri_to_id
from chartlake.schemas import CHART_FIELDS, columns
from chartlake.sources.landed import read_landed

LINE_KEY = ["file_name", "landed_at", "line_number"]
GLOBAL_WEEKLY_FILE = r"^regional-global-weekly-([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$"
GLOBAL_DAILY_FILE = r"^regional-global-daily-([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$"
COUNTRY_WEEKLY_FILE = r"^regional-([^-/]+)-weekly-([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$"


def _date_of(file_name: Column, pattern: str, group: int = 1) -> Column:
    text = F.nullif(F.regexp_extract(file_name, pattern, group), F.lit(""))
    return F.try_to_date(text, "yyyy-MM-dd")


def latest_landing(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Lines of the latest landing per chart ``keys``, each landed line once.

    The latest landing per chart is a small aggregate (one row per chart) that
    the planner may broadcast; the lines themselves are shuffled once, by
    their line key, to drop copies.
    """
    latest = lines.groupBy(*keys).agg(F.max("landed_at").alias("landed_at"))
    return lines.join(latest, keys + ["landed_at"], "left_semi").dropDuplicates(LINE_KEY)


def cleaned_fields(days_as_weeks: bool = True) -> list[Column]:
    """The typed chart columns of a landed line, in table order."""
    weeks = parse_count("weeks_on_chart") if days_as_weeks else F.lit(None).cast("bigint")
    return [
        parse_count("rank").alias("rank"),
        uri_to_id("uri").alias("track_id"),
        strip_quotes("artist_names").alias("artist_names"),
        strip_quotes("track_name").alias("track_name"),
        parse_count("peak_rank").alias("peak_rank"),
        parse_count("previous_rank").alias("previous_rank"),
        weeks.alias("weeks_on_chart"),
        parse_count("streams").alias("streams"),
    ]


def dated_from(rows: DataFrame, prefix: str, since) -> DataFrame:
    """Lines of files ``{prefix}{date}.csv`` dated ``since`` or later, as a pushable string range.

    The date follows a fixed prefix in ``yyyy-mm-dd`` form, so string order is
    date order and the bound can skip Parquet row groups by their statistics.
    """
    if since is None:
        return rows
    return rows.filter(F.col("file_name") >= F.lit(f"{prefix}{since}"))


def global_weekly_lines(spark: SparkSession, root: str, since=None) -> DataFrame:
    """Kept landed lines of the global weekly chart, with ``chart_date`` (from ``since`` on)."""
    rows = dated_from(read_landed(spark, root, "chart_rows"), "regional-global-weekly-", since)
    return global_weekly_kept(rows)


def global_weekly_kept(rows: DataFrame) -> DataFrame:
    lines = (rows.filter(F.col("file_name").startswith("regional-global-weekly-"))
             .withColumn("chart_date", _date_of(F.col("file_name"), GLOBAL_WEEKLY_FILE))
             .filter(F.col("chart_date").isNotNull()))
    return latest_landing(lines, ["chart_date"])


def global_weekly_chart(lines: DataFrame) -> DataFrame:
    return lines.select(*cleaned_fields(), "chart_date")


def global_weekly_chart_load(spark: SparkSession, root: str, since=None) -> DataFrame:
    """The global weekly chart table: every chart date from its latest landing."""
    return global_weekly_chart(global_weekly_lines(spark, root, since))


def market_codes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct upper-cased codes of the market allow-list."""
    return (read_landed(spark, root, "chart_markets")
            .select(F.upper("code").alias("country_code")).distinct())


def country_weekly_lines(spark: SparkSession, root: str, since=None) -> DataFrame:
    return country_weekly_kept(read_landed(spark, root, "chart_rows"), market_codes(spark, root), since)


def country_weekly_kept(rows: DataFrame, markets: DataFrame, since=None) -> DataFrame:
    """Kept lines of allow-listed country charts (from ``since`` on); ``markets`` has ``country_code``."""
    lines = (rows.filter(F.col("file_name").startswith("regional-"))
             .withColumn("country_code", F.upper(F.nullif(
                 F.regexp_extract("file_name", COUNTRY_WEEKLY_FILE, 1), F.lit(""))))
             .withColumn("chart_date", _date_of(F.col("file_name"), COUNTRY_WEEKLY_FILE, 2))
             .filter(F.col("country_code").isNotNull() & F.col("chart_date").isNotNull())
             .join(markets, "country_code", "left_semi"))
    if since is not None:  # older charts are dropped before their landings are compared
        lines = lines.filter(F.col("chart_date") >= F.lit(since))
    return latest_landing(lines, ["country_code", "chart_date"])


def country_weekly_chart(lines: DataFrame) -> DataFrame:
    return lines.select(*cleaned_fields(), "country_code", "chart_date")


def country_weekly_chart_load(spark: SparkSession, root: str, since=None) -> DataFrame:
    """The country weekly chart table for allow-listed markets."""
    return country_weekly_chart(country_weekly_lines(spark, root, since))


def global_daily_lines(spark: SparkSession, root: str, since=None) -> DataFrame:
    rows = dated_from(read_landed(spark, root, "chart_rows"), "regional-global-daily-", since)
    return global_daily_kept(rows)


def global_daily_kept(rows: DataFrame) -> DataFrame:
    lines = (rows.filter(F.col("file_name").startswith("regional-global-daily-"))
             .withColumn("chart_day", _date_of(F.col("file_name"), GLOBAL_DAILY_FILE))
             .filter(F.col("chart_day").isNotNull()))
    return latest_landing(lines, ["chart_day"])


def global_yearly_chart_load(spark: SparkSession, root: str, since=None) -> DataFrame:
    """The long-history global chart: monthly samples of the daily chart.

    The daily file's days-on-chart count becomes ``days_on_chart``;
    ``chart_date`` is a timestamp without zone at midnight.
    """
    return global_yearly_chart(global_daily_lines(spark, root, since))


def global_yearly_chart(lines: DataFrame) -> DataFrame:
    return lines.select(
        *cleaned_fields(days_as_weeks=False),
        F.col("chart_day").cast("timestamp_ntz").alias("chart_date"),
        parse_count("weeks_on_chart").alias("days_on_chart"))


def all_chart_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line with its parsed chart file name (region, cadence, date)."""
    return (read_landed(spark, root, "chart_rows")
            .withColumn("region", file_region("file_name"))
            .withColumn("cadence", file_cadence("file_name"))
            .withColumn("chart_date", file_date("file_name")))


CHART_COLUMNS = columns(CHART_FIELDS)

# DuckDB statements computing the same tables from the landed lines.
_CLEAN_SQL = """
  CASE WHEN regexp_full_match(rank, '[0-9]+(\\.0*)?') THEN try_cast(regexp_extract(rank, '^[0-9]+') AS BIGINT) END AS rank,
  regexp_extract(uri, '([^:]*)$', 1) AS track_id,
  replace(trim(artist_names, ''''), '"', '') AS artist_names,
  replace(trim(track_name, ''''), '"', '') AS track_name,
  CASE WHEN regexp_full_match(peak_rank, '[0-9]+(\\.0*)?') THEN try_cast(regexp_extract(peak_rank, '^[0-9]+') AS BIGINT) END AS peak_rank,
  CASE WHEN regexp_full_match(previous_rank, '[0-9]+(\\.0*)?') THEN try_cast(regexp_extract(previous_rank, '^[0-9]+') AS BIGINT) END AS previous_rank,
  {weeks} AS weeks_on_chart,
  CASE WHEN regexp_full_match(streams, '[0-9]+(\\.0*)?') THEN try_cast(regexp_extract(streams, '^[0-9]+') AS BIGINT) END AS streams"""
_WEEKS = "CASE WHEN regexp_full_match(weeks_on_chart, '[0-9]+(\\.0*)?') THEN try_cast(regexp_extract(weeks_on_chart, '^[0-9]+') AS BIGINT) END"

GLOBAL_WEEKLY_CHART_SQL = f"""
WITH l AS (
  SELECT DISTINCT ON (file_name, landed_at, line_number) *,
    try_cast(nullif(regexp_extract(file_name, '^regional-global-weekly-([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\\.csv$', 1), '') AS DATE) AS chart_date
  FROM chart_rows),
k AS (SELECT * FROM l WHERE chart_date IS NOT NULL),
m AS (SELECT chart_date, max(landed_at) AS landed_at FROM k GROUP BY chart_date)
SELECT {_CLEAN_SQL.format(weeks=_WEEKS)}, chart_date
FROM k JOIN m USING (chart_date, landed_at)
"""

COUNTRY_WEEKLY_CHART_SQL = f"""
WITH l AS (
  SELECT DISTINCT ON (file_name, landed_at, line_number) *,
    upper(nullif(regexp_extract(file_name, '^regional-([^-/]+)-weekly-([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\\.csv$', 1), '')) AS country_code,
    try_cast(nullif(regexp_extract(file_name, '^regional-([^-/]+)-weekly-([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\\.csv$', 2), '') AS DATE) AS chart_date
  FROM chart_rows),
k AS (SELECT * FROM l WHERE chart_date IS NOT NULL
        AND country_code IN (SELECT upper(code) FROM chart_markets)),
m AS (SELECT country_code, chart_date, max(landed_at) AS landed_at FROM k GROUP BY ALL)
SELECT {_CLEAN_SQL.format(weeks=_WEEKS)}, country_code, chart_date
FROM k JOIN m USING (country_code, chart_date, landed_at)
"""

GLOBAL_YEARLY_CHART_SQL = f"""
WITH l AS (
  SELECT DISTINCT ON (file_name, landed_at, line_number) *,
    try_cast(nullif(regexp_extract(file_name, '^regional-global-daily-([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\\.csv$', 1), '') AS DATE) AS chart_day
  FROM chart_rows),
k AS (SELECT * FROM l WHERE chart_day IS NOT NULL),
m AS (SELECT chart_day, max(landed_at) AS landed_at FROM k GROUP BY chart_day)
SELECT {_CLEAN_SQL.format(weeks="CAST(NULL AS BIGINT)")}, CAST(chart_day AS TIMESTAMP) AS chart_date,
  {_WEEKS} AS days_on_chart
FROM k JOIN m USING (chart_day, landed_at)
"""
