import pytest

from chartlake.plans import catalog_analytics as cat
from tests.conftest import assert_same_rows

CASES = [
    (cat.artist_latest, cat.ARTIST_LATEST_SQL),
    (cat.artist_follower_growth, cat.ARTIST_FOLLOWER_GROWTH_SQL),
    (cat.album_release_calendar, cat.ALBUM_RELEASE_CALENDAR_SQL),
    (cat.market_availability, cat.MARKET_AVAILABILITY_SQL),
    (cat.catalog_integrity_report, cat.CATALOG_INTEGRITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda c: getattr(c, "__name__", "sql"))
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_catalog_analysis_matches_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, folder), sql, folder) > 0
