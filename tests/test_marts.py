import pytest

from chartlake.plans import dashboard, marts
from tests.conftest import assert_same_rows, normalize

CASES = [
    (marts.country_weekly_chart_summary, marts.COUNTRY_WEEKLY_CHART_SUMMARY_SQL),
    (marts.global_weekly_chart_summary, marts.GLOBAL_WEEKLY_CHART_SUMMARY_SQL),
    (marts.global_yearly_chart_summary, marts.GLOBAL_YEARLY_CHART_SUMMARY_SQL),
    (marts.kpop_artist_summary, marts.KPOP_ARTIST_SUMMARY_SQL),
    (marts.kpop_artist_track_chart_summary, marts.KPOP_ARTIST_TRACK_CHART_SUMMARY_SQL),
    (marts.kpop_audio_summary, marts.KPOP_AUDIO_SUMMARY_SQL),
    (marts.popular_audio_summary, marts.POPULAR_AUDIO_SUMMARY_SQL),
    (marts.popular_kpop_audio_summary, marts.POPULAR_KPOP_AUDIO_SUMMARY_SQL),
    (dashboard.streams_by_week, dashboard.STREAMS_BY_WEEK_SQL),
    (dashboard.streams_by_country, dashboard.STREAMS_BY_COUNTRY_SQL),
    (dashboard.streams_by_track, dashboard.STREAMS_BY_TRACK_SQL),
    (dashboard.country_top_artists, dashboard.COUNTRY_TOP_ARTISTS_SQL),
    (dashboard.country_top_tracks, dashboard.COUNTRY_TOP_TRACKS_SQL),
    (dashboard.country_audio_profile, dashboard.COUNTRY_AUDIO_PROFILE_SQL),
    (dashboard.artist_best_rank, dashboard.ARTIST_BEST_RANK_SQL),
    (dashboard.artist_rank_trend, dashboard.ARTIST_RANK_TREND_SQL),
    (dashboard.cohort_audio_comparison, dashboard.COHORT_AUDIO_COMPARISON_SQL),
    (dashboard.artist_audio_profile, dashboard.ARTIST_AUDIO_PROFILE_SQL),
    (dashboard.artist_chart_share, dashboard.ARTIST_CHART_SHARE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda c: getattr(c, "__name__", "sql"))
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_mart_matches_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), sql, folder)


LAST_YEAR = [
    (marts.country_weekly_chart_summary, marts.COUNTRY_WEEKLY_CHART_SUMMARY_SQL, 12),
    (marts.global_weekly_chart_summary, marts.GLOBAL_WEEKLY_CHART_SUMMARY_SQL, 12),
    (dashboard.streams_by_week, dashboard.STREAMS_BY_WEEK_SQL, 12),
    (dashboard.streams_by_country, dashboard.STREAMS_BY_COUNTRY_SQL, 12),
    (dashboard.streams_by_track, dashboard.STREAMS_BY_TRACK_SQL, 12),
]


@pytest.mark.parametrize("job,sql,months", LAST_YEAR, ids=lambda c: getattr(c, "__name__", "x"))
def test_trailing_window_keeps_dates_from_cutoff(spark, sf, job, sql, months):
    # A cutoff inside the charted weeks, so that the filter keeps some rows and drops others.
    as_of = "2022-02-25"
    sql = sql.replace("DATE '2023-12-31'", "DATE '2021-02-25'")
    assert assert_same_rows(job(spark, sf, as_of), sql, sf) > 0


def test_build_marts_counts_each_mart(spark, odd):
    report = {r["mart"]: r["rows"] for r in marts.build_marts(spark, odd, as_of="2022-02-25").collect()}
    assert set(report) == set(marts.MARTS)
    landed = marts.LandedTables(spark, odd)
    for name, build in marts.MARTS.items():
        assert report[name] == build(landed, "2022-02-25").count(), name


def test_marts_from_stored_tables_equal_landed(spark, odd, tmp_path):
    from collections import Counter
    stored = marts.store_raw_tables(spark, odd, str(tmp_path / "raw"))
    landed = marts.LandedTables(spark, odd)
    for name in ["kpop_artist_track_chart_summary", "global_yearly_chart_summary", "kpop_audio_summary"]:
        build = marts.MARTS[name]
        a = Counter(tuple(normalize(v) for v in r) for r in build(stored, "2022-02-25").collect())
        b = Counter(tuple(normalize(v) for v in r) for r in build(landed, "2022-02-25").collect())
        assert a == b and sum(a.values()) > 0, name


def test_marts_without_any_daily_chart(spark, tmp_path, odd):
    """Made-up landing in which one kind of chart has not arrived."""
    import shutil

    from tests.conftest import TABLES

    for name in TABLES:
        if name != "chart_rows":
            shutil.copy(f"{odd}/{name}.parquet", tmp_path / f"{name}.parquet")
    rows = spark.read.parquet(f"{odd}/chart_rows.parquet")
    rows.filter("file_name not like '%daily%'").write.parquet(str(tmp_path / "chart_rows.parquet"))
    stored = marts.store_raw_tables(spark, str(tmp_path), str(tmp_path / "raw"))
    assert marts.global_yearly_chart_summary_of(stored, "2024-12-31").isEmpty()
