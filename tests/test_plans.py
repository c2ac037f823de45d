"""Plan shape: no cartesian products and no row-at-a-time Python in the jobs' plans."""

import pytest

from chartlake.plans import (approx, catalog, catalog_analytics, chart_analytics, charts, dashboard, forum, hits,
                             marts, network, words)

JOBS = [charts.global_weekly_chart_load, charts.country_weekly_chart_load, charts.global_yearly_chart_load,
        catalog.artist_data_load, catalog.track_data_load, catalog.audio_data_load, hits.hit_audio_snapshot,
        forum.forum_posts_load, forum.forum_comments_load, marts.kpop_artist_track_chart_summary,
        marts.kpop_audio_summary, dashboard.country_top_tracks, dashboard.cohort_audio_comparison,
        chart_analytics.chart_movers, chart_analytics.country_chart_similarity, chart_analytics.missing_chart_dates,
        chart_analytics.chart_corrections, catalog_analytics.catalog_integrity_report, network.collaboration_edges,
        words.comment_word_frequencies, approx.approx_distinct_tracks_by_country, approx.approx_stream_quantiles]
# The weekly hit selection joins each run date to the tracks eligible by then: a range join
# whose broadcast side is the calendar of weekly runs.
RANGE_JOIN_OK = {"hit_audio_snapshot", "cohort_audio_comparison"}


def plan_text(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_cartesian_or_python_rows(spark, sf, capsys, job):
    text = plan_text(job(spark, sf), capsys)
    assert "CartesianProduct" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    if job.__name__ not in RANGE_JOIN_OK:
        assert "BroadcastNestedLoopJoin" not in text


def test_chart_scan_prunes_columns_and_pushes_file_filter(spark, sf, capsys):
    text = plan_text(dashboard.streams_by_week(spark, sf), capsys)
    assert "StringStartsWith(file_name,regional-global-weekly-)" in text
    assert "source:string" not in text


def test_trailing_window_reaches_the_scan(spark, sf, capsys):
    text = plan_text(marts.global_weekly_chart_summary(spark, sf), capsys)
    assert "GreaterThanOrEqual(file_name,regional-global-weekly-2023-12-31)" in text
