import datetime as dt

from pyspark.sql import functions as F

from chartlake.operators.upsert import replay_loads, upsert_repeated_keys
from chartlake.sinks.files import land_csv, land_json
from chartlake.sinks.tables import load_append, read_version, replace_partition, write_version
from chartlake.sources.files import scan_chart_csv, scan_csv_by_name
from chartlake.plans.charts import cleaned_fields


def test_upsert_repeated_keys_and_replace(spark):
    target = spark.createDataFrame([("a", 0), ("b", 0), ("c", 0)], "k string, v int")
    batch = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1)], "k string, v int")
    got = sorted(r["k"] for r in upsert_repeated_keys(target, batch, "k").collect())
    assert got == ["a", "a", "b", "b", "c"]
    got = sorted(r["k"] for r in upsert_repeated_keys(target, batch, "k", mode="replace").collect())
    assert got == ["a", "a", "b", "c"]


def test_replay_equals_sequential_loads(spark):
    rows = [("a", 1), ("b", 1), ("a", 2), ("a", 2), ("b", 3), ("c", 3), ("c", 3), (None, 3), (None, 3), ("b", 4)]
    df = spark.createDataFrame(rows, "k string, batch int")
    for mode in ("repeated", "replace"):
        target = spark.createDataFrame([], "k string, batch int")
        for b in sorted({r[1] for r in rows}):
            target = upsert_repeated_keys(target, df.filter(F.col("batch") == b), "k", mode=mode)
        want = sorted((r["k"] or "", r["batch"]) for r in target.collect())
        got = sorted((r["k"] or "", r["batch"]) for r in replay_loads(df, "k", F.col("batch"), mode).collect())
        assert got == want, mode


def test_replace_partition_is_idempotent_and_empties(spark, tmp_path):
    path = str(tmp_path / "chart")
    day1, day2 = dt.date(2021, 1, 7), dt.date(2021, 1, 14)
    a = spark.createDataFrame([(1, day1), (2, day1)], "rank bigint, chart_date date")
    b = spark.createDataFrame([(3, day2)], "rank bigint, chart_date date")
    replace_partition(a, path, {"chart_date": day1})
    replace_partition(b, path, {"chart_date": day2})
    replace_partition(a, path, {"chart_date": day1})
    assert sorted(r["rank"] for r in spark.read.parquet(path).collect()) == [1, 2, 3]
    replace_partition(a.limit(0), path, {"chart_date": day1})
    assert [r["rank"] for r in spark.read.parquet(path).collect()] == [3]


def test_load_append_skips_loaded_batches(spark, tmp_path):
    path = str(tmp_path / "artists")
    batch = spark.createDataFrame([("x", dt.date(2024, 1, 1))], "id string, land_date date")
    load_append(batch, path, "land_date")
    load_append(batch, path, "land_date")
    assert spark.read.parquet(path).count() == 1


def test_versions_keep_previous_on_failure(spark, tmp_path):
    path = str(tmp_path / "mart")
    write_version(spark.createDataFrame([(1,)], "x int"), path)
    bad = spark.createDataFrame([(0,)], "x int").select((F.lit(1) / F.col("x")).cast("int").alias("x"))
    try:
        write_version(bad.select(F.raise_error(F.lit("boom")).cast("int").alias("x")), path)
    except Exception:
        pass
    assert [r["x"] for r in read_version(spark, path).collect()] == [1]


def test_land_json_last_write_wins(spark, tmp_path):
    at = dt.datetime(2024, 1, 1, 0, 0)
    docs = spark.createDataFrame([("a", "old", dt.date(2024, 1, 1), at), ("a", "new", dt.date(2024, 1, 1), at + dt.timedelta(1)),
                                  ("b", "b", dt.date(2024, 1, 1), at)], "id string, name string, land_date date, fetched_at timestamp")
    path = land_json(docs, str(tmp_path), "artist", order=["fetched_at"])
    back = spark.read.schema("id string, name string, fetched_at timestamp").json(path).collect()
    assert sorted((r["id"], r["name"]) for r in back) == [("a", "new"), ("b", "b")]


def test_chart_csv_round_trip(spark, tmp_path):
    # Made-up chart lines with quotes, commas and blanks inside fields.
    lines = spark.createDataFrame([("1", "spotify:track:x", 'A "B", C', "'T'", None, "1", "", "1", "10.0")],
                                  "rank string, uri string, artist_names string, track_name string, source string, "
                                  "peak_rank string, previous_rank string, weeks_on_chart string, streams string")
    folder = land_csv(lines, str(tmp_path), "raw", "2021-01-07")
    back = scan_chart_csv(spark, folder).select(*cleaned_fields()).first()
    assert back["artist_names"] == "A B, C" and back["track_name"] == "T" and back["streams"] == 10
    named = scan_csv_by_name(spark, folder, [("streams", "string"), ("rank", "bigint"), ("days", "bigint"),
                                             ("source", "string"), ("previous_rank", "string")], null_value="\\N").first()
    assert named["source"] is None and named["previous_rank"] == ""
    assert named["streams"] == "10.0" and named["rank"] == 1 and named["days"] is None


def test_the_rows_of_one_key_are_replayed_by_several_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = spark.range(2000).select(F.when(F.col("id") >= 0, "k").alias("k"), (F.col("id") % 2).alias("batch"), "id")
        kept = replay_loads(rows, "k", F.col("batch")).select("id", F.spark_partition_id().alias("task")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(r["id"] for r in kept) == list(range(1, 2000, 2))
    assert len({r["task"] for r in kept}) > 1
