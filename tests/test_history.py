"""The replayed catalog against loading it crawl by crawl."""

import pytest
from pyspark.sql import functions as F

from chartlake.plans import catalog, history

INPUTS = ["artist_docs", "album_docs", "album_lookups", "feature_lookups"]


def upto(spark, root, date, folder):
    """The landed catalog as it was on one day."""
    for name in INPUTS:
        spark.read.parquet(f"{root}/{name}.parquet").filter(F.col("land_date") <= F.lit(date)).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_changes_and_versions_against_single_loads(spark, request, tmp_path, which):
    root = request.getfixturevalue(which)
    dates = sorted({r[0] for n in INPUTS for r in spark.read.parquet(f"{root}/{n}.parquet")
                    .filter("lookup = 'catalog'" if n == "feature_lookups" else "true").select("land_date").distinct().collect()})
    crawls = sorted(r[0] for r in spark.read.parquet(f"{root}/album_docs.parquet").select("land_date").distinct().collect())
    before, want, states = {}, set(), {}
    for date in dates:
        then = upto(spark, root, date, str(tmp_path / str(date)))
        for name in ("artist_data", "album_data", "track_data", "audio_data"):
            rows = getattr(catalog, f"{name}_load")(spark, then).collect()
            ids = {r["id"] for r in rows} - {None}
            old = before.get(name, set())
            want.add((date, name, len(rows), len(ids - old), len(old - ids)))
            before[name] = ids
            if name == "album_data" and date in crawls:
                states[date] = {r["id"]: (r["name"], r["album_type"], r["release_date"], r["total_tracks"],
                                          sorted(set(r["available_markets"]) - {None})) for r in rows}
    got = set(map(tuple, history.catalog_changes(spark, root).collect()))
    assert got == want
    versions = history.album_history(spark, root).collect()
    assert len({(v["album_id"], v["valid_from"]) for v in versions}) == len(versions) > 0
    for date, albums in states.items():
        held = {v["album_id"]: tuple(v)[3:] for v in versions if v["valid_from"] <= date and (v["valid_to"] is None or date < v["valid_to"])}
        assert held == albums


def test_a_version_ends_with_a_change_or_a_gap(spark, tmp_path):
    import datetime as dt
    from tests.builders import write_landed
    days = [dt.date(2024, 1, d) for d in (1, 8, 15, 22)]
    at = lambda d: dt.datetime(d.year, d.month, d.day)
    write_landed(spark, str(tmp_path), "artist_docs", [
        dict(id="a", name="A", genres=["k-pop"], query_genre="k-pop", land_date=d, fetched_at=at(d)) for d in days])
    album = lambda i, d, markets: dict(id=i, name=i, album_type="album", release_date="2020", total_tracks=3, listed_for="a",
                                       available_markets=markets, land_date=d, fetched_at=at(d))
    write_landed(spark, str(tmp_path), "album_docs",
                 [album("x", days[0], ["US", "DE"]), album("x", days[1], ["DE", "US", "US"]), album("x", days[2], ["DE"]),
                  album("y", days[0], []), album("y", days[2], []), album("y", days[3], [])])
    got = sorted((r["album_id"], r["valid_from"], r["valid_to"]) for r in history.album_history(spark, str(tmp_path)).collect())
    assert got == [("x", days[0], days[2]), ("x", days[2], days[3]), ("y", days[0], days[1]), ("y", days[2], None)]
