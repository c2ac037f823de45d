"""Credits, buzz and market order against DuckDB statements and small made-up tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chartlake.plans import linking
from tests.builders import chart_line, markets, write_landed
from tests.conftest import assert_same_rows

DAY = dt.date(2024, 1, 1)
AT = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("job,sql", [(linking.chart_credit_resolution, linking.CHART_CREDIT_RESOLUTION_SQL),
                                     (linking.market_lead_lag, linking.MARKET_LEAD_LAG_SQL),
                                     (linking.market_release_reach, linking.MARKET_RELEASE_REACH_SQL)], ids=lambda j: getattr(j, "__name__", "sql"))
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_links_match_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), sql, folder)


@pytest.fixture
def small(spark, tmp_path):
    """Two artists of one name, a third one, and a track of the first with the third."""
    folder = str(tmp_path)
    write_landed(spark, folder, "artist_docs", [
        dict(id=i, name=n, genres=["k-pop"], query_genre="k-pop", land_date=DAY, fetched_at=AT)
        for i, n in (("a1", "Nova"), ("a2", "NOVA"), ("a3", "Blue  Sky"))])
    write_landed(spark, folder, "album_docs", [dict(id="al", name="x", listed_for="a1", release_date="2020", land_date=DAY, fetched_at=AT)])
    track = dict(id="t1", artists=[("a1", "Nova"), ("a3", "Blue Sky")])
    write_landed(spark, folder, "album_lookups", [dict(
        request_id=1, land_date=DAY, fetched_at=AT,
        albums=[dict(id="al", name="x", tracks=dict(total=1, items=[track]))])])
    charts = [chart_line("regional-global-weekly-2024-01-04.csv", 1, 1, "t1", artist_names='nova, "BLUE" sky', streams="70"),
              chart_line("regional-global-weekly-2024-01-04.csv", 2, 2, "t2", artist_names="Nova, Blue Sky, Who", streams="5")]
    charts += [chart_line(f"regional-{c}-weekly-2024-01-{d}.csv", 1, 1, "t1")
               for c, d in (("us", "11"), ("de", "04"), ("us", "18"), ("fr", "11"))]
    write_landed(spark, folder, "chart_rows", charts)
    write_landed(spark, folder, "chart_markets", markets(["us", "de", "fr"]))
    comment = lambda i, body, day, fetched: dict(comment_id=i, post_id="p", listing="hot", body=body, land_date=DAY,
                                                 created=dt.datetime(2024, 1, day, 3, tzinfo=dt.timezone.utc).timestamp(), fetched_at=fetched)
    write_landed(spark, folder, "forum_comments", [  # all invented
        comment("c1", "I like BLUE, sky!", 4, AT), comment("c1", "I like blue sky", 4, AT + dt.timedelta(1)),
        comment("c2", "blue skyline", 4, AT), comment("c3", "[deleted]", 4, AT), comment("c4", "nova and blue sky", 5, AT),
        comment("c4", "[removed]", 5, AT + dt.timedelta(1)), comment("c5", None, 5, AT)])
    return folder


def test_credits_prefer_the_track_and_keep_ambiguous_names_open(spark, small):
    got = {tuple(r) for r in linking.chart_credit_resolution(spark, small).collect() if r["credit"] != "a"}
    assert got == {("t1", "nova", "a1", 1, "track"), ("t1", "blue sky", "a3", 1, "track"), ("t2", "nova", None, 2, "catalog"),
                   ("t2", "blue sky", "a3", 1, "catalog"), ("t2", "who", None, 0, None)}


def test_buzz_counts_each_comment_once_beside_streams(spark, small):
    first, second = dt.date(2024, 1, 4), dt.date(2024, 1, 11)
    got = set(map(tuple, linking.artist_buzz_by_week(spark, small).collect()))
    assert got == {("a1", first, 0, 70), ("a3", first, 1, 0), ("a1", second, 1, 0), ("a2", second, 1, 0), ("a3", second, 1, 0)}


def test_lead_and_lag_of_markets(spark, small):
    got = set(map(tuple, linking.market_lead_lag(spark, small).collect()))
    assert got == {("DE", "US", 1, 1, 0, 0, 7.0), ("DE", "FR", 1, 1, 0, 0, 7.0), ("FR", "US", 1, 0, 0, 1, 0.0)}


def test_buzz_holds_every_chart_week_of_the_tables(spark, sf):
    got = linking.artist_buzz_by_week(spark, sf)
    assert got.count() == got.select("artist_id", "week_end").distinct().count() > 0
    assert got.filter((F.dayofweek("week_end") != 5) | ((F.col("comments") == 0) & (F.col("streams") < 0))).isEmpty()


def test_a_release_is_set_beside_earlier_songs_and_talk(spark, small):
    album = lambda i, date, precision, artist="a3": dict(
        id=i, name=i, listed_for="a1", release_date=date, release_date_precision=precision, artists=[(artist, "x")],
        land_date=DAY, fetched_at=AT)
    track = lambda i: dict(id=i, artists=[("a3", "Blue Sky"), ("a1", "Nova")])
    write_landed(spark, small, "album_docs", [
        album("old", "2019", "year"), album("new", "2024-01-05", "day"), album("twin", "2024-01-05", "day"),
        album("far", "2030-01-01", "day"), album("other", "2024-01-05", "day", "unknown")])
    write_landed(spark, small, "album_lookups", [dict(request_id=1, land_date=DAY, fetched_at=AT, albums=[
        dict(id=i, name=i, tracks=dict(total=1, items=[track(t)])) for i, t in (("old", "t1"), ("new", "t2"))])])
    name = "regional-global-weekly-2024-01-{}.csv"
    write_landed(spark, small, "chart_rows", [
        chart_line(name.format("04"), 1, 1, "t1", streams="70"), chart_line(name.format("11"), 1, 1, "t1", streams="100"),
        chart_line(name.format("11"), 2, 2, "t2", streams="900"), chart_line(name.format("18"), 1, 1, "t2", streams="900")])
    # The fixture's comments name a3 on the 4th and on the 5th, each once.
    assert set(map(tuple, linking.comeback_impact(spark, small).collect())) == {
        ("a3", dt.date(2024, 1, 5), 70.0, 50.0, 1, 1), ("a3", dt.date(2030, 1, 1), None, None, 0, 0)}
