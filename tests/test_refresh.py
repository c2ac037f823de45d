"""The validated chart load: its counts, its tables, and what a second load does."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chartlake.operators.checks import EmptyInputError
from chartlake.plans import charts, refresh
from chartlake.schemas import LANDED
from tests.builders import LANDED_AT, chart_line, markets, write_landed
from tests.conftest import assert_same_rows

WEEK, US, DE = ("regional-global-weekly-2024-01-04.csv", "regional-us-weekly-2024-01-04.csv", "regional-de-weekly-2024-01-04.csv")


def load(spark, folder, rows, work):
    write_landed(spark, folder, "chart_rows", rows)
    write_landed(spark, folder, "chart_markets", markets(["us", "de"]))
    lines = spark.read.schema(LANDED["chart_rows"]).parquet(f"{folder}/chart_rows.parquet")
    report = refresh.refresh_charts(spark, lines, charts.market_codes(spark, folder), f"{work}/landing", f"{work}/warehouse")
    return {(r["chart"], r["country_code"]): (r["lines"], r["quarantined"], r["loaded"]) for r in report.collect()}


def country_rows(spark, work):
    table = spark.read.parquet(f"{work}/warehouse/country_weekly_chart")
    return sorted((r["country_code"], r["rank"], r["track_id"]) for r in table.collect())


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_counts_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(refresh.chart_refresh(spark, folder), refresh.CHART_REFRESH_SQL, folder)


def test_tables_hold_the_good_lines_of_every_chart(spark, odd, tmp_path):
    lines = spark.read.schema(LANDED["chart_rows"]).parquet(f"{odd}/chart_rows.parquet")
    report = refresh.refresh_charts(spark, lines, charts.market_codes(spark, odd), f"{tmp_path}/l", f"{tmp_path}/w")
    table = spark.read.parquet(f"{tmp_path}/w/global_weekly_chart")
    want = charts.global_weekly_chart_load(spark, odd).filter("rank > 0 and track_id <> '' and streams is not null")
    assert Counter(map(tuple, table.select(want.columns).collect())) == Counter(map(tuple, want.collect()))
    assert table.count() == report.filter("chart = 'global_weekly'").agg(F.sum("loaded")).first()[0] > 0


def test_only_landed_charts_are_replaced_and_bad_ones_end_empty(spark, tmp_path):
    folder, work = str(tmp_path / "in"), str(tmp_path / "work")
    first = [chart_line(WEEK, 1, 1, "spotify:track:a"), chart_line(US, 1, 1, "x:b", artist_names='A "B", C\\'),
             chart_line(US, 2, 2, "x:c", streams="N/A"), chart_line(DE, 1, 1, "x:d")]
    assert load(spark, folder, first, work) == {("global_weekly", None): (1, 0, 1), ("country_weekly", "US"): (2, 1, 1),
                                                ("country_weekly", "DE"): (1, 0, 1)}
    assert country_rows(spark, work) == [("DE", 1, "d"), ("US", 1, "b")]
    later = LANDED_AT + dt.timedelta(days=1)
    again = [chart_line(US, 1, "x", "x:b", landed_at=later), chart_line(US, 1, "x", "x:b", landed_at=later)]
    for _ in range(2):
        assert load(spark, folder, again, work) == {("country_weekly", "US"): (1, 1, 0)}
        assert country_rows(spark, work) == [("DE", 1, "d")]
    assert spark.read.parquet(f"{work}/warehouse/quarantine").select("reason").collect() == [("rank",)]
    with pytest.raises(EmptyInputError):
        load(spark, folder, [chart_line("other.csv", 1, 1, "x:a")], work)
