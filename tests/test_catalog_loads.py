import pytest

from chartlake.plans import catalog, hits
from tests.conftest import assert_same_rows

CASES = [
    (catalog.artist_data_load, catalog.ARTIST_DATA_SQL),
    (catalog.album_data_load, catalog.ALBUM_DATA_SQL),
    (catalog.track_data_load, catalog.TRACK_DATA_SQL),
    (catalog.audio_data_load, catalog.AUDIO_DATA_SQL),
    (hits.hit_track_ids, hits.HIT_TRACK_IDS_SQL),
    (hits.hit_audio_snapshot, hits.HIT_AUDIO_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda c: getattr(c, "__name__", "sql"))
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_catalog_load_matches_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, folder), sql, folder) > 0
