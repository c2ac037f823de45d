"""Approximate chart statistics from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.plans.charts import country_weekly_chart_load

# Theta sketch size: exact below 2**14 distinct values, about 0.8% error above.
THETA_LG_ENTRIES = 14
# Rank accuracy of the quantile summary (relative rank error 1 / accuracy).
QUANTILE_ACCURACY = 100000


def approx_distinct_tracks_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct charting tracks per country from a Theta sketch."""
    sketch = F.theta_sketch_agg(F.col("track_id"), THETA_LG_ENTRIES)
    return (country_weekly_chart_load(spark, root).filter(F.col("track_id").isNotNull())
            .groupBy("country_code").agg(F.theta_sketch_estimate(sketch).cast("double").alias("approx_tracks")))


def approx_stream_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of chart streams per country."""
    q = F.percentile_approx("streams", [0.5, 0.9], QUANTILE_ACCURACY)
    return (country_weekly_chart_load(spark, root).filter(F.col("streams").isNotNull())
            .groupBy("country_code").agg(F.count("*").alias("rows"), q.alias("q"))
            .select("country_code", "rows", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90")))
