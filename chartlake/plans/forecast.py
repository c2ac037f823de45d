"""Forecasts of next week's streams for every track on a weekly chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.plans.charts import (country_weekly_chart, country_weekly_kept, global_weekly_chart, global_weekly_kept,
                                    market_codes)
from chartlake.sources.landed import read_landed

#: Weight of a week beside the week after it. Streams scatter around a slowly moving level, so a forecast that follows
#: the last week alone repeats its noise, and one that weighs all weeks alike comes too late.
FADING = 0.55


def forecast_streams(charts: DataFrame) -> DataFrame:
    """(region, chart_date, track_id, forecast_streams) for the latest chart of each region and for the next one.

    ``charts`` has region, chart_date, track_id and streams. The forecast for a date uses charts before it only: the
    mean of the logarithms of a track's streams, in which each week counts less than the next. Tracks of the last
    chart before the date get one. Those that never had positive streams get the region's least number, or 1.
    """
    dates = charts.select("region", "chart_date").distinct()
    # Two rows for each region.
    targets = dates.groupBy("region").agg(F.max("chart_date").alias("last")).select(
        "region", F.explode(F.array("last", F.date_add("last", 7))).alias("target"))
    targets = (dates.join(F.broadcast(targets), "region").filter("chart_date < target")
               .groupBy("region", "target").agg(F.max("chart_date").alias("before")))
    least = F.coalesce(F.min(F.when(F.col("streams") > 0, F.col("streams"))), F.lit(1))
    past = charts.join(F.broadcast(targets), "region").filter("chart_date < target")
    lowest = past.groupBy("region", "target").agg(least.alias("least"))
    weight = F.when(F.col("streams") > 0, F.pow(F.lit(FADING), F.date_diff("target", "chart_date") / 7))
    level = F.exp(F.try_divide(F.sum(weight * F.ln("streams")), F.sum(weight)))
    return (past.filter("track_id is not null").groupBy("region", "target", "before", "track_id")
            .agg(F.max("chart_date").alias("seen"), level.alias("level")).filter("seen = before")
            .join(F.broadcast(lowest), ["region", "target"])
            .select("region", F.col("target").alias("chart_date"), "track_id",
                    F.coalesce("level", F.col("least").cast("double")).alias("forecast_streams")))


def recent_weekly_charts(spark: SparkSession, root: str) -> DataFrame:
    """The later weekly charts, global (region GLOBAL) and of allow-listed countries."""
    lines = read_landed(spark, root, "recent_chart_rows")
    columns = ["region", "chart_date", "track_id", "streams"]
    country = country_weekly_chart(country_weekly_kept(lines, market_codes(spark, root)))
    return (global_weekly_chart(global_weekly_kept(lines)).withColumn("region", F.lit("GLOBAL")).select(*columns)
            .unionByName(country.withColumnRenamed("country_code", "region").select(*columns)))


def weekly_stream_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts from the later weekly charts: for the latest known chart of each region, to compare, and for the next."""
    return forecast_streams(recent_weekly_charts(spark, root))
