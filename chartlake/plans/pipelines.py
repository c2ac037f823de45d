"""Scheduled load runs: one chart date, or one forum listing batch, at a time.

These are the operational counterparts of the table functions in
:mod:`chartlake.plans.charts` and :mod:`chartlake.plans.forum`: they read
landed files, land the cleaned batch as headed CSV in a dated folder, read it
back and load it with the table's load mode.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.functions.chart import parse_count
from chartlake.plans.charts import (COUNTRY_WEEKLY_FILE, GLOBAL_DAILY_FILE, GLOBAL_WEEKLY_FILE, cleaned_fields,
                                    market_codes)
from chartlake.plans.forum import LISTINGS, LISTING_CAP, comment_rows, drop_tombstones, post_rows
from chartlake.schemas import TABLES, columns, typed_columns
from chartlake.session import exists
from chartlake.sinks.files import NULL_TOKEN, land_csv
from chartlake.sinks.tables import read_version, replace_partitions, write_version
from chartlake.operators.upsert import upsert_repeated_keys
from chartlake.sources.files import scan_chart_csv, scan_csv_by_name

CHART_KINDS = {"global_weekly": GLOBAL_WEEKLY_FILE, "country_weekly": COUNTRY_WEEKLY_FILE,
               "global_daily": GLOBAL_DAILY_FILE}
CHART_TABLE = {"global_weekly": "global_weekly_chart", "country_weekly": "country_weekly_chart",
               "global_daily": "global_yearly_chart"}


def landed_charts(spark: SparkSession, csv_paths: str | list[str], pattern: str, date_group: int,
                 markets_root: str | None = None) -> DataFrame:
    """The chart dates (and allowed countries, with ``markets_root``) of landed files by their names, empty files included."""
    names = spark.read.format("binaryFile").load(csv_paths).select(F.substring_index("path", "/", -1).alias("file_name"))
    date = F.try_to_date(F.regexp_extract("file_name", pattern, date_group), "yyyy-MM-dd").alias("chart_date")
    if markets_root is None:
        return names.select(date).distinct()
    country = F.upper(F.regexp_extract("file_name", pattern, 1)).alias("country_code")
    return names.select(date, country).distinct().join(market_codes(spark, markets_root), "country_code", "left_semi").select(
        "chart_date", "country_code")


def load_chart_date(spark: SparkSession, csv_paths: str | list[str], kind: str, chart_date: str,
                    landing_root: str, warehouse: str, markets_root: str | None = None) -> DataFrame:
    """Load the landed chart file(s) of one date into the chart table of ``kind``.

    Date (and country) come from the file names; country files outside the
    market allow-list are dropped. The cleaned chart is landed as headed CSV
    in ``{landing_root}/transformed/{kind}/{chart_date}``, read back and
    written over exactly the partition of that date (per country for country
    charts), emptied first even when the batch is empty. Returns the batch.
    """
    pattern = CHART_KINDS[kind]
    day = dt.date.fromisoformat(chart_date)
    raw = scan_chart_csv(spark, csv_paths)
    date_group = 2 if kind == "country_weekly" else 1
    lines = (raw.withColumn("_day", F.try_to_date(F.regexp_extract("file_name", pattern, date_group), "yyyy-MM-dd"))
             .filter(F.col("_day") == F.lit(day)))
    if kind == "country_weekly":
        lines = (lines.withColumn("country_code", F.upper(F.regexp_extract("file_name", pattern, 1)))
                 .join(market_codes(spark, markets_root), "country_code", "left_semi"))
        cleaned = lines.select(*cleaned_fields(), "country_code")
    elif kind == "global_daily":
        cleaned = lines.select(*cleaned_fields(days_as_weeks=False), parse_count("weeks_on_chart").alias("days_on_chart"))
    else:
        cleaned = lines.select(*cleaned_fields())
    folder = land_csv(cleaned, landing_root, f"transformed/{kind}", chart_date)
    ddl = TABLES[CHART_TABLE[kind]]
    wanted = [(n, t) for n, t in typed_columns(ddl) if n != "chart_date"]
    batch = scan_csv_by_name(spark, folder, wanted, null_value=NULL_TOKEN)
    table = f"{warehouse.rstrip('/')}/{CHART_TABLE[kind]}"
    batch = batch.withColumn("chart_date", F.lit(day))
    # The charts to replace are those that were landed, so one without any row is emptied.
    landed = landed_charts(spark, csv_paths, pattern, date_group, markets_root if kind == "country_weekly" else None)
    replace_partitions(batch, landed.filter(F.col("chart_date") == F.lit(day)), table)
    return batch


POST_KEY, COMMENT_KEY = "id", "post_id"


def load_forum_batch(spark: SparkSession, rows: DataFrame, kind: str, listing: str, land_date: str,
                     landing_root: str, table: str, mode: str = "repeated") -> DataFrame:
    """Load one landed listing batch (posts or comments) into its table.

    Listings other than hot, new and top are rejected. The cleaned batch is
    landed as headed CSV under a Seoul-dated folder, read back positionally
    (header lines read as data are dropped), and applied as delete-then-insert
    by key; the new table state is written as one new version, so a batch is
    applied entirely or not at all. Returns the new table state.
    """
    if listing not in LISTINGS:
        raise ValueError(f"listing {listing!r} is not one of {LISTINGS}")
    batch = rows.filter((F.col("listing") == listing) & (F.col("land_date") == F.lit(dt.date.fromisoformat(land_date))))
    if kind == "posts":
        from chartlake.operators.topk import top_k_per_group
        batch = top_k_per_group(batch, ["land_date", "listing"], [F.col("position"), F.col("id")], LISTING_CAP,
                                position=None)
        cleaned, ddl, key = post_rows(batch), TABLES["reddit_posts_data"], POST_KEY
    elif kind == "comments":
        cleaned, ddl, key = comment_rows(drop_tombstones(batch)), TABLES["reddit_comments_data"], COMMENT_KEY
    else:
        raise ValueError(f"unknown forum batch kind {kind!r}")
    folder = land_csv(cleaned, landing_root, f"reddit/{kind}/{listing}", land_date)
    names = columns(ddl)
    positional = (spark.read.schema(", ".join(f"_{i} string" for i in range(len(names))))
                  .option("header", False).option("multiLine", True).option("escape", '"')
                  .option("nullValue", NULL_TOKEN).csv(folder)
                  .toDF(*names))
    typed = (positional.filter(~F.col("type").eqNullSafe(F.lit("type")))
             .select([F.col(n).try_cast(t).alias(n) for n, t in typed_columns(ddl)]))
    if exists(spark, f"{table}/_current"):
        target = read_version(spark, table)
    else:
        target = spark.createDataFrame([], ddl)
    state = upsert_repeated_keys(target, typed, key, mode)
    write_version(state, table)
    return read_version(spark, table)


def run_hit_audio(spark: SparkSession, root: str, table: str, run_date: str) -> DataFrame:
    """One weekly hit run: select up to 100 top-10 tracks as of ``run_date``, fail when
    none qualify, and load their landed features as the rows of that ``recorded_at``."""
    from chartlake.operators.checks import require_rows
    from chartlake.plans.catalog import AUDIO_COLUMNS, feature_entries
    from chartlake.plans.charts import global_weekly_chart_load
    from chartlake.plans.hits import top_track_ids
    from chartlake.sinks.tables import load_stamped
    from chartlake.sources.landed import read_landed

    day = dt.date.fromisoformat(run_date)
    chart = global_weekly_chart_load(spark, root).filter(F.col("chart_date") <= F.lit(day))
    selected = require_rows(top_track_ids(chart), f"hit selection for {run_date}").select(F.col("track_id").alias("id"))
    lookups = read_landed(spark, root, "feature_lookups").filter(
        (F.col("lookup") == "hits") & (F.col("land_date") == F.lit(day)))
    entries = feature_entries(lookups).withColumn("id", F.col("f.id")).join(selected, "id", "left_semi")
    rows = (entries.groupBy("id").agg(F.max_by(F.col("f"), F.struct("fetched_at", "pos")).alias("f"))
            .select(*[F.col(f"f.{c}").alias(c) for c in AUDIO_COLUMNS]))
    load_stamped(rows, table, "recorded_at", day)
    return rows
