import pytest

from chartlake.plans import charts
from tests.conftest import assert_same_rows

CASES = [
    (charts.global_weekly_chart_load, charts.GLOBAL_WEEKLY_CHART_SQL),
    (charts.country_weekly_chart_load, charts.COUNTRY_WEEKLY_CHART_SQL),
    (charts.global_yearly_chart_load, charts.GLOBAL_YEARLY_CHART_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda c: getattr(c, "__name__", "sql"))
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_chart_load_matches_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    n = assert_same_rows(job(spark, folder), sql, folder)
    assert n > 0
