"""Stream forecasts: their error on known charts, and small charts made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chartlake.plans.forecast import FADING, forecast_streams, recent_weekly_charts, weekly_stream_forecast

COLUMNS = "region string, chart_date date, track_id string, streams long"


def test_forecasts_beat_repeating_the_last_week(spark, sf):
    charts = recent_weekly_charts(spark, sf).groupBy("region", "chart_date", "track_id").agg(F.max("streams").alias("streams"))
    last = charts.groupBy("region").agg(F.max("chart_date").alias("chart_date"))
    actual = charts.join(last, ["region", "chart_date"])
    earlier = charts.join(last.withColumnRenamed("chart_date", "last"), "region").filter("chart_date < last")
    before = earlier.groupBy("region").agg(F.max("chart_date").alias("chart_date"))
    repeated = earlier.join(before, ["region", "chart_date"]).select("region", "track_id", F.col("streams").alias("repeated"))
    both = (weekly_stream_forecast(spark, sf).join(actual, ["region", "chart_date", "track_id"])
            .join(repeated, ["region", "track_id"]).filter("streams > 0 and repeated > 0"))
    error = lambda c: F.avg(F.abs(F.ln(c) - F.ln("streams")))
    n, own, plain = both.select(F.count("*"), error("forecast_streams"), error("repeated")).first()
    assert n >= 100 and own <= 0.95 * plain


def test_each_track_of_the_last_chart_gets_a_forecast_from_earlier_charts_only(spark):
    day = [dt.date(2025, 1, 2) + dt.timedelta(7 * i) for i in range(4)]
    rows = [("X", day[0], "a", 100), ("X", day[1], "a", 400), ("X", day[1], "b", None), ("X", day[1], None, 7), ("X", day[0], "gone", 5),
            ("X", day[2], "a", 800), ("X", day[2], "new", 50), ("Y", day[0], "a", 0)]
    found = {tuple(r)[:3]: r.forecast_streams for r in forecast_streams(spark.createDataFrame(rows, COLUMNS)).collect()}
    level = (100 ** FADING * 400) ** (1 / (1 + FADING))
    assert found.keys() == {("X", day[2], "a"), ("X", day[2], "b"), ("X", day[3], "a"), ("X", day[3], "new"), ("Y", day[1], "a")}
    assert found["X", day[2], "a"] == pytest.approx(level) and found["X", day[3], "new"] == pytest.approx(50)
    assert found["X", day[2], "b"] == 5 and found["Y", day[1], "a"] == 1
    changed = [(*r[:3], 9) if r[1] == day[2] else r for r in rows]
    again = {tuple(r)[:3]: r.forecast_streams for r in forecast_streams(spark.createDataFrame(changed, COLUMNS)).collect()}
    assert all(again[k] == found[k] for k in found if k[:2] == ("X", day[2]))


def test_odd_charts(spark, odd):
    found = weekly_stream_forecast(spark, odd)
    assert found.filter("forecast_streams is null or forecast_streams <= 0").isEmpty()
    assert found.count() == found.dropDuplicates(["region", "chart_date", "track_id"]).count()
