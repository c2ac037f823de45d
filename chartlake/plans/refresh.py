"""One validated load of all landed chart files into the three chart tables."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.operators.checks import require_rows
from chartlake.plans.chart_analytics import CHART_ROW_QUARANTINE_SQL, check_chart_rows
from chartlake.plans.charts import (country_weekly_chart, country_weekly_kept, global_daily_kept, global_weekly_chart,
                                    global_weekly_kept, global_yearly_chart, market_codes)
from chartlake.schemas import TABLES, typed_columns
from chartlake.session import run_dir
from chartlake.sinks.files import land_csv_by
from chartlake.sinks.tables import load_replace, replace_partitions
from chartlake.sources.files import scan_dated_csv
from chartlake.sources.landed import read_landed


def refresh_charts(spark: SparkSession, lines: DataFrame, markets: DataFrame, landing: str, warehouse: str) -> DataFrame:
    """Load every chart in ``lines`` and return its counts.

    Of each chart only the latest landing counts. Lines that fail a check go to the table ``quarantine`` with the
    reason. The others are cleaned, written as headed CSV with a folder for each chart date, read back, and put in
    place of exactly the charts that were landed: a chart without a good line ends empty, and charts that were not
    landed stay. Loading the same files again changes nothing. Fails if there is no chart at all.
    """
    landing = f"{landing}/{uuid.uuid4().hex}"  # each load keeps its own files
    checked = f"{landing}/checked"
    load_replace(check_chart_rows(lines), checked)
    lines = spark.read.parquet(checked)
    kinds = {
        "global_weekly": ("global_weekly_chart", global_weekly_kept(lines), global_weekly_chart, "chart_date"),
        "country_weekly": ("country_weekly_chart", country_weekly_kept(lines, markets), country_weekly_chart, "chart_date"),
        "global_daily": ("global_yearly_chart", global_daily_kept(lines), global_yearly_chart, "chart_day"),
    }
    reports = []
    for chart, (_, kept, _, date) in kinds.items():
        country = F.col("country_code") if chart == "country_weekly" else F.lit(None).cast("string")
        reports.append(kept.groupBy(country.alias("country_code"), F.col(date).alias("chart_date"), "landed_at").agg(
            F.count("*").alias("lines"), F.count("reason").alias("quarantined")).select(F.lit(chart).alias("chart"), "*"))
    report = f"{landing}/report"
    load_replace(reduce(DataFrame.unionByName, reports), report)
    found = require_rows(spark.read.parquet(report), "landed charts")

    load_replace(lines.filter("reason is not null").select("file_name", "landed_at", "line_number", "reason"),
                 f"{warehouse}/quarantine")
    for chart, (table, kept, clean, _) in kinds.items():
        keys = ["chart_date", "country_code"] if chart == "country_weekly" else ["chart_date"]
        charts = found.filter(F.col("chart") == chart).select(*keys)
        fields = [(n, "date" if n == "chart_date" else t) for n, t in typed_columns(TABLES[table])]
        cleaned = clean(kept.filter("reason is null")).withColumn("chart_date", F.to_date("chart_date"))
        folder = land_csv_by(cleaned.select(*[n for n, _ in fields]), landing, f"transformed/{chart}", "chart_date")
        batch = scan_dated_csv(spark, folder, [f for f in fields if f[0] != "chart_date"] + [("chart_date", "date")])
        replace_partitions(batch, charts, f"{warehouse}/{table}")
    return found.withColumn("loaded", F.col("lines") - F.col("quarantined"))


def chart_refresh(spark: SparkSession, root: str) -> DataFrame:
    """A load of all landed charts into new folders below the session's shared folder."""
    work = run_dir(spark, "chart-refresh")
    return refresh_charts(spark, read_landed(spark, root, "chart_rows"), market_codes(spark, root),
                          f"{work}/landing", f"{work}/warehouse")


# DuckDB statement of the counts.
_KINDS = {
    "global_weekly": ("CAST(NULL AS VARCHAR)", "^regional-global-weekly-([0-9]{4}-[0-9]{2}-[0-9]{2})\\.csv$", 1),
    "country_weekly": ("market", "^regional-([^-/]+)-weekly-([0-9]{4}-[0-9]{2}-[0-9]{2})\\.csv$", 2),
    "global_daily": ("CAST(NULL AS VARCHAR)", "^regional-global-daily-([0-9]{4}-[0-9]{2}-[0-9]{2})\\.csv$", 1),
}
CHART_REFRESH_SQL = f"""
WITH bad AS ({CHART_ROW_QUARANTINE_SQL}),
l AS (SELECT DISTINCT file_name, landed_at, line_number FROM chart_rows)
""" + " UNION ALL ".join(f"""
SELECT '{chart}' AS chart, {country} AS country_code, chart_date, landed_at, count(*) AS lines, count(reason) AS quarantined,
  count(*) - count(reason) AS loaded
FROM (SELECT *, max(landed_at) OVER (PARTITION BY {country}, chart_date) AS latest
      FROM (SELECT *, upper(regexp_extract(file_name, '^regional-([^-/]+)-', 1)) AS market,
              try_cast(nullif(regexp_extract(file_name, '{pattern}', {group}), '') AS DATE) AS chart_date
            FROM l LEFT JOIN bad USING (file_name, landed_at, line_number))
      WHERE chart_date IS NOT NULL {"AND market IN (SELECT upper(code) FROM chart_markets)" if group == 2 else ""})
WHERE landed_at = latest GROUP BY ALL
""" for chart, (country, pattern, group) in _KINDS.items())
