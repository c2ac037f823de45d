import os
from collections import Counter

from pyspark.sql import functions as F

from chartlake.plans import charts, forum
from chartlake.plans.pipelines import load_chart_date, load_forum_batch
from chartlake.schemas import CHART_CSV, columns

CSV_FIELDS = columns(CHART_CSV)


def land_files(lines, folder):
    """Write kept landed lines back as the provider's CSV files, one per file name."""
    pdf = lines.select("file_name", "line_number", *CSV_FIELDS).toPandas().sort_values(["file_name", "line_number"])
    os.makedirs(folder, exist_ok=True)
    for name, part in pdf.groupby("file_name"):
        part[CSV_FIELDS].to_csv(os.path.join(folder, name), index=False)
    return folder


def bag(rows, cols):
    return Counter(tuple(r[c] for c in cols) for r in rows)


def test_chart_date_run_equals_table_and_is_idempotent(spark, sf, tmp_path):
    lines = charts.global_weekly_lines(spark, sf)
    day = str(lines.select(F.min("chart_date")).first()[0])
    landing = land_files(lines.filter(F.col("chart_date") == day), str(tmp_path / "landing"))
    warehouse = str(tmp_path / "warehouse")
    for _ in range(2):
        load_chart_date(spark, landing, "global_weekly", day, str(tmp_path / "zones"), warehouse)
    got = spark.read.parquet(f"{warehouse}/global_weekly_chart").collect()
    want = charts.global_weekly_chart_load(spark, sf).filter(F.col("chart_date") == day).collect()
    cols = ["rank", "track_id", "artist_names", "track_name", "peak_rank", "previous_rank", "weeks_on_chart", "streams"]
    assert bag(got, cols) == bag(want, cols) and len(want) > 0


def test_country_chart_run_keeps_other_countries(spark, sf, tmp_path):
    lines = charts.country_weekly_lines(spark, sf)
    first = lines.select("country_code", "chart_date").distinct().orderBy("chart_date").first()
    day = str(first["chart_date"])
    landing = land_files(lines.filter(F.col("chart_date") == day), str(tmp_path / "landing"))
    warehouse = str(tmp_path / "warehouse")
    load_chart_date(spark, landing, "country_weekly", day, str(tmp_path / "zones"), warehouse, markets_root=sf)
    got = spark.read.parquet(f"{warehouse}/country_weekly_chart").collect()
    want = charts.country_weekly_chart_load(spark, sf).filter(F.col("chart_date") == day).collect()
    cols = ["rank", "track_id", "streams", "country_code"]
    assert bag(got, cols) == bag(want, cols) and len(want) > 0


def test_forum_batches_equal_replayed_table(spark, odd, tmp_path):
    posts = spark.read.parquet(f"{odd}/forum_posts.parquet")
    batches = (posts.filter(F.col("listing").isin(forum.LISTINGS)).select("land_date", "listing").distinct()
               .withColumn("o", forum.listing_rank()).orderBy("land_date", "o").limit(4).collect())
    subset = posts.join(spark.createDataFrame([(b["land_date"], b["listing"]) for b in batches],
                                              "land_date date, listing string"), ["land_date", "listing"], "left_semi")
    folder = str(tmp_path / "landed")
    subset.write.parquet(f"{folder}/forum_posts.parquet")
    table = str(tmp_path / "reddit_posts_data")
    for b in batches:
        state = load_forum_batch(spark, subset, "posts", b["listing"], str(b["land_date"]), str(tmp_path / "zones"), table)
    want = forum.forum_posts_load(spark, folder)
    assert bag(state.collect(), want.columns) == bag(want.collect(), want.columns)


def test_forum_batch_rejects_unknown_listing(spark, odd, tmp_path):
    import pytest
    with pytest.raises(ValueError):
        load_forum_batch(spark, spark.read.parquet(f"{odd}/forum_posts.parquet"), "posts", "rising", "2024-01-01",
                         str(tmp_path), str(tmp_path / "t"))


def test_catalog_crawl_appends_once_and_matches_tables(spark, odd, tmp_path):
    from chartlake.plans import catalog
    from chartlake.plans.history import refresh_catalog
    warehouse = str(tmp_path / "warehouse")
    for _ in range(2):
        refresh_catalog(spark, odd, str(tmp_path / "landing"), warehouse)
    got = spark.read.parquet(f"{warehouse}/artist_data").drop("land_date")
    want = catalog.artist_data_load(spark, odd)
    cols = ["id", "name", "popularity", "followers_total", "followers_href"]
    assert bag(got.collect(), cols) == bag(want.collect(), cols)
    assert spark.read.parquet(f"{warehouse}/track_data").count() == catalog.track_data_load(spark, odd).count()


def test_hit_run_stamps_and_fails_when_empty(spark, sf, tmp_path):
    import pytest
    from chartlake.operators.checks import EmptyInputError
    from chartlake.plans import hits
    from chartlake.plans.pipelines import run_hit_audio
    snap = hits.hit_audio_snapshot(spark, sf)
    day = str(snap.select(F.min("recorded_at")).first()[0])
    table = str(tmp_path / "hits")
    for _ in range(2):
        run_hit_audio(spark, sf, table, day)
    got = spark.read.parquet(table).collect()
    want = snap.filter(F.col("recorded_at") == day).collect()
    assert bag(got, ["id", "energy", "recorded_at"]) == bag(want, ["id", "energy", "recorded_at"])
    with pytest.raises(EmptyInputError):
        run_hit_audio(spark, sf, table, "1999-01-01")
