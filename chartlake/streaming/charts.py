"""Chart files ingested as they land.

Every micro-batch first stores its landed lines under its own batch id (a
replayed batch overwrites its own files, so storage is idempotent), then
recomputes only the chart partitions it touched from all lines stored so
far. A late re-landing therefore replaces the earlier landing, and files of
one date that arrive in different micro-batches are all kept: each
(chart_date, country_code) partition is rebuilt from its own lines.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from chartlake.functions.chart import file_date, parse_count
from chartlake.plans.charts import (country_weekly_chart,
                                    country_weekly_kept, global_daily_kept, global_weekly_chart,
                                    global_weekly_kept, global_yearly_chart, market_codes)
from chartlake.schemas import LANDED
from chartlake.session import exists
from chartlake.sinks.tables import read_version, write_version

DYNAMIC = {"partitionOverwriteMode": "dynamic"}
# Chart dates whose files one task writes. Charts are many and small, so tasks by size would be too few.
DAYS_PER_TASK = 16


def landed_stream(spark: SparkSession, landing_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LANDED[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_dir)


def _write_dynamic(df: DataFrame, path: str, partitions: list[str], tasks: int) -> None:
    df.repartition(tasks, *partitions).write.mode("overwrite").options(**DYNAMIC).partitionBy(*partitions).parquet(path)


def apply_chart_batch(batch: DataFrame, batch_id: int, warehouse: str, markets: DataFrame) -> None:
    """Store one micro-batch of landed lines and rebuild the chart partitions it touches."""
    spark = batch.sparkSession
    store = f"{warehouse}/_landed_lines"
    keyed = batch.withColumn("chart_day", file_date("file_name"))
    # A folder per month: one per day would be most of the work of a batch that brings many charts.
    (keyed.withColumn("month", F.date_format("chart_day", "yyyy-MM")).write.mode("overwrite").partitionBy("month")
     .parquet(f"{store}/batch={batch_id}"))
    days = [r["chart_day"] for r in keyed.select("chart_day").distinct().collect() if r["chart_day"] is not None]
    if not days:
        return
    months = sorted({f"{day:%Y-%m}" for day in days})
    lines = (spark.read.schema(f"{LANDED['chart_rows']}, chart_day date, batch bigint, month string").parquet(store)
             .filter(F.col("month").isin(months) & F.col("chart_day").isin(days)).drop("batch", "month", "chart_day"))
    tasks = -(-len(days) // DAYS_PER_TASK)
    _write_dynamic(global_weekly_chart(global_weekly_kept(lines)), f"{warehouse}/global_weekly_chart", ["chart_date"], tasks)
    _write_dynamic(country_weekly_chart(country_weekly_kept(lines, markets)),
                   f"{warehouse}/country_weekly_chart", ["chart_date", "country_code"], tasks)
    yearly = global_yearly_chart(global_daily_kept(lines)).withColumn("chart_day", F.to_date("chart_date"))
    _write_dynamic(yearly, f"{warehouse}/global_yearly_chart", ["chart_day"], tasks)


def ingest_chart_files(spark: SparkSession, landing_dir: str, markets_root: str, warehouse: str,
                       checkpoint: str, max_files: int | None = None) -> StreamingQuery:
    """Process every chart-line file landed so far, then stop (restartable)."""
    markets = market_codes(spark, markets_root)
    return (landed_stream(spark, landing_dir, "chart_rows", max_files).writeStream
            .foreachBatch(lambda df, i: apply_chart_batch(df, i, warehouse, markets))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


CHART_TABLE_COLUMNS = ["chart", "country_code", "chart_date", "rank", "track_id", "artist_names", "track_name",
                       "peak_rank", "previous_rank", "weeks_on_chart", "streams"]


def chart_tables_union(global_weekly: DataFrame, country_weekly: DataFrame, global_yearly: DataFrame) -> DataFrame:
    """The three chart tables in one shape, tagged by chart."""
    g = global_weekly.withColumn("chart", F.lit("global_weekly")).withColumn("country_code", F.lit(None).cast("string"))
    c = country_weekly.withColumn("chart", F.lit("country_weekly"))
    y = (global_yearly.withColumn("chart", F.lit("global_daily")).withColumn("country_code", F.lit(None).cast("string"))
         .withColumn("chart_date", F.to_date("chart_date")).withColumn("weeks_on_chart", F.col("days_on_chart")))
    return g.select(CHART_TABLE_COLUMNS).unionByName(c.select(CHART_TABLE_COLUMNS)).unionByName(y.select(CHART_TABLE_COLUMNS))


def read_chart_tables(spark: SparkSession, warehouse: str) -> DataFrame:
    """The three chart tables written by :func:`ingest_chart_files`, in one shape."""
    from chartlake.schemas import TABLES

    def table(name: str, ddl: str) -> DataFrame:
        path = f"{warehouse}/{name}"
        if exists(spark, path):
            return spark.read.schema(ddl).parquet(path)  # also of a table to which nothing has been written yet
        return spark.createDataFrame([], ddl)

    yearly = table("global_yearly_chart", f"{TABLES['global_yearly_chart']}, chart_day date").drop("chart_day")
    return chart_tables_union(table("global_weekly_chart", TABLES["global_weekly_chart"]),
                              table("country_weekly_chart", TABLES["country_weekly_chart"]), yearly)


TOTALS_SCHEMA = "chart string, region string, chart_date date, landings bigint, rows bigint, total_streams bigint"
TOTALS_STATE = "landings array<bigint>, latest bigint, lines array<bigint>, total bigint, counted bigint"
TOTALS_CHART_FILE = r"^regional-(?:([^-/]+)-weekly|(global)-daily)-([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$"


def _update_totals(key, batches, state):
    """Per chart file: distinct landings, and lines and streams of the latest landing."""
    if state.exists:
        landings, latest, lines, total, counted = state.get
        landings, lines = set(landings), set(lines)
    else:
        landings, latest, lines, total, counted = set(), None, set(), 0, 0
    for pdf in batches:
        landings.update(int(x) for x in pdf["landed_us"])
        top = int(pdf["landed_us"].max())
        if latest is None or top > latest:
            latest, lines, total, counted = top, set(), 0, 0
        newest = pdf[pdf["landed_us"] == latest].drop_duplicates("line_number")
        for line, streams in zip(newest["line_number"], newest["streams"]):
            if int(line) not in lines:
                lines.add(int(line))
                if not pd.isna(streams):
                    total += int(streams)
                    counted += 1
    state.update((sorted(landings), latest, sorted(lines), total, counted))
    chart, region, chart_date = key
    yield pd.DataFrame({"chart": [chart], "region": [region], "chart_date": [chart_date],
                        "landings": [len(landings)], "rows": [len(lines)],
                        "total_streams": [total if counted else None]})


def chart_total_lines(stream: DataFrame) -> DataFrame:
    """Landed lines that count towards chart totals, keyed by chart, region and date."""
    region = F.upper(F.coalesce(F.nullif(F.regexp_extract("file_name", TOTALS_CHART_FILE, 1), F.lit("")),
                                F.nullif(F.regexp_extract("file_name", TOTALS_CHART_FILE, 2), F.lit(""))))
    chart = F.when(F.regexp_extract("file_name", TOTALS_CHART_FILE, 1) != "", F.lit("weekly")).when(
        F.regexp_extract("file_name", TOTALS_CHART_FILE, 2) != "", F.lit("daily"))
    day = F.try_to_date(F.nullif(F.regexp_extract("file_name", TOTALS_CHART_FILE, 3), F.lit("")), "yyyy-MM-dd")
    return (stream.select(chart.alias("chart"), region.alias("region"), day.alias("chart_date"),
                          F.unix_micros("landed_at").alias("landed_us"), "line_number",
                          parse_count("streams").alias("streams"))
            .filter(F.col("chart").isNotNull() & F.col("chart_date").isNotNull()))


def merge_totals(batch: DataFrame, out: str) -> None:
    """Replace the updated keys in the totals table by writing a new version."""
    spark = batch.sparkSession
    keys = ["chart", "region", "chart_date"]
    if exists(spark, f"{out}/_current"):
        current = read_version(spark, out)
        batch = current.join(batch.select(keys), keys, "left_anti").unionByName(batch)
    write_version(batch, out)


def stream_chart_totals(spark: SparkSession, landing_dir: str, out: str, checkpoint: str,
                        max_files: int | None = None) -> StreamingQuery:
    """Maintain per-chart totals as files land; state lives in the checkpoint."""
    totals = (chart_total_lines(landed_stream(spark, landing_dir, "chart_rows", max_files))
              .groupBy("chart", "region", "chart_date")
              .applyInPandasWithState(_update_totals, TOTALS_SCHEMA, TOTALS_STATE, "update",
                                      GroupStateTimeout.NoTimeout))
    return (totals.writeStream.outputMode("update").foreachBatch(lambda df, i: merge_totals(df, out))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def chart_totals_batch(lines: DataFrame) -> DataFrame:
    """The same totals computed in one batch over all landed lines."""
    keyed = chart_total_lines(lines)
    keys = ["chart", "region", "chart_date"]
    latest = keyed.groupBy(*keys).agg(F.max("landed_us").alias("latest"), F.count_distinct("landed_us").alias("landings"))
    newest = (keyed.join(latest, keys).filter(F.col("landed_us") == F.col("latest"))
              .dropDuplicates(keys + ["line_number"]))
    return (newest.groupBy(*keys).agg(F.first("landings").alias("landings"), F.count("*").alias("rows"),
                                      F.sum("streams").alias("total_streams")))

