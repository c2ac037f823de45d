import pytest

from chartlake.plans import chart_analytics as ca
from tests.builders import chart_line, markets, write_landed
from tests.conftest import assert_same_rows

CASES = [
    (ca.chart_debuts, ca.CHART_DEBUTS_SQL),
    (ca.chart_movers, ca.CHART_MOVERS_SQL),
    (ca.chart_runs, ca.CHART_RUNS_SQL),
    (ca.chart_precomputed_check, ca.CHART_PRECOMPUTED_CHECK_SQL),
    (ca.kpop_stream_share, ca.KPOP_STREAM_SHARE_SQL),
    (ca.country_chart_similarity, ca.COUNTRY_CHART_SIMILARITY_SQL),
    (ca.track_country_reach, ca.TRACK_COUNTRY_REACH_SQL),
    (ca.label_share, ca.LABEL_SHARE_SQL),
    (ca.release_to_chart_lag, ca.RELEASE_TO_CHART_LAG_SQL),
    (ca.missing_chart_dates, ca.MISSING_CHART_DATES_SQL),
    (ca.chart_row_quarantine, ca.CHART_ROW_QUARANTINE_SQL),
    (ca.chart_corrections, ca.CHART_CORRECTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda c: getattr(c, "__name__", "sql"))
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_chart_analysis_matches_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), sql, folder)


def test_similarity_pairs_and_jaccard(spark, tmp_path):
    folder = str(tmp_path)
    f = "regional-{}-weekly-2021-01-07.csv"
    lines = ([chart_line(f.format("kr"), i, i, f"spotify:track:t{i}") for i in (1, 2, 3)]
             + [chart_line(f.format("us"), i, i, f"spotify:track:t{i + 1}") for i in (1, 2, 3)]
             + [chart_line(f.format("PH"), 1, 1, "x9")])
    write_landed(spark, folder, "chart_rows", lines)
    write_landed(spark, folder, "chart_markets", markets(["kr", "us", "PH", "kr"]))
    got = {(r["country_a"], r["country_b"]): (r["shared"], r["jaccard"])
           for r in ca.country_chart_similarity(spark, folder).collect()}
    assert got == {("KR", "US"): (2, 0.5), ("KR", "PH"): (0, 0.0), ("PH", "US"): (0, 0.0)}
    assert all(0.0 <= j <= 1.0 for _, j in got.values())


def test_runs_break_at_missing_week(spark, tmp_path):
    folder = str(tmp_path)
    dates = ["2021-01-07", "2021-01-14", "2021-01-21", "2021-02-04", "2021-02-11"]
    lines = [chart_line(f"regional-global-weekly-{d}.csv", 1, rank, "spotify:track:a")
             for d, rank in zip(dates, [5, 3, 4, 9, 8])]
    write_landed(spark, folder, "chart_rows", lines)
    write_landed(spark, folder, "chart_markets", markets(["kr"]))
    runs = sorted((str(r["run_start"]), str(r["run_end"]), r["weeks"], r["best_rank"])
                  for r in ca.chart_runs(spark, folder).collect())
    assert runs == [("2021-01-07", "2021-01-21", 3, 3), ("2021-02-04", "2021-02-11", 2, 8)]
