"""Chart analyses over the typed chart tables and the landed lines:
debuts, movers, runs, consistency of provider columns, K-pop share,
country similarity, reach, label share, backfill gaps, quarantine and
corrections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake.functions.chart import file_cadence, file_date, file_region, parse_count
from chartlake.operators.topk import top_k_per_group
from chartlake.plans.catalog import album_data_load, track_data_load
from chartlake.plans.charts import (LINE_KEY, country_weekly_chart_load, global_weekly_chart_load,
                                    global_weekly_lines, global_yearly_chart_load, market_codes)
from chartlake.sources.landed import read_landed

MOVERS = 5


def weekly_charts(spark: SparkSession, root: str) -> DataFrame:
    """Global (region GLOBAL) and country weekly chart rows with a ``region`` column."""
    glob = global_weekly_chart_load(spark, root).withColumn("region", F.lit("GLOBAL"))
    country = (country_weekly_chart_load(spark, root)
               .withColumnRenamed("country_code", "region"))
    return glob.unionByName(country)


def chart_debuts(spark: SparkSession, root: str) -> DataFrame:
    """Entries, debuts (first week on chart) and debut streams per region and week."""
    debut = F.col("weeks_on_chart") == 1
    return weekly_charts(spark, root).groupBy("region", "chart_date").agg(
        F.count("*").alias("entries"), F.count(F.when(debut, 1)).alias("debuts"),
        F.coalesce(F.sum(F.when(debut, F.col("streams"))), F.lit(0)).cast("bigint").alias("debut_streams"))


def chart_movers(spark: SparkSession, root: str) -> DataFrame:
    """The five biggest climbers of every weekly chart."""
    rows = (weekly_charts(spark, root)
            .filter(F.col("rank").isNotNull() & F.col("previous_rank").isNotNull())
            .select("region", "chart_date", "track_id", "rank", "previous_rank",
                    (F.col("previous_rank") - F.col("rank")).alias("gain")))
    ranked = top_k_per_group(rows, ["region", "chart_date"],
                             [F.col("gain").desc(), F.col("track_id").asc(), F.col("rank").asc()], MOVERS)
    return ranked.select("region", "chart_date", F.col("position").cast("int").alias("position"),
                         "track_id", "rank", "previous_rank", "gain")


def chart_runs(spark: SparkSession, root: str) -> DataFrame:
    """Maximal stretches of consecutive weeks a track stays on a region's chart."""
    weeks = (weekly_charts(spark, root).filter(F.col("track_id").isNotNull())
             .groupBy("region", "track_id", "chart_date").agg(F.min("rank").alias("rank")))
    by_date = Window.partitionBy("region", "track_id").orderBy("chart_date")
    prev = F.lag("chart_date").over(by_date)
    starts = weeks.withColumn("_new", F.when(prev.isNull() | (F.datediff("chart_date", prev) != 7), 1)
                              .otherwise(0))
    runs = starts.withColumn("_run", F.sum("_new").over(by_date))
    return runs.groupBy("region", "track_id", "_run").agg(
        F.min("chart_date").alias("run_start"), F.max("chart_date").alias("run_end"),
        F.count("*").alias("weeks"), F.min("rank").alias("best_rank")).drop("_run")


def chart_precomputed_check(spark: SparkSession, root: str) -> DataFrame:
    """Chart rows whose provider peak rank differs from the best rank loaded so far."""
    rows = weekly_charts(spark, root).filter(F.col("track_id").isNotNull() & F.col("rank").isNotNull())
    so_far = (Window.partitionBy("region", "track_id").orderBy("chart_date")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    checked = (rows.withColumn("observed_peak", F.min("rank").over(so_far))
               .withColumn("consistent", F.col("peak_rank") == F.col("observed_peak")))
    return (checked.filter(F.col("consistent").isNull() | ~F.col("consistent"))
            .select("region", "chart_date", "track_id", "rank", "peak_rank", "observed_peak", "consistent"))


def kpop_stream_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each country chart's streams that goes to catalog tracks."""
    ids = track_data_load(spark, root).select(F.col("id").alias("track_id"), F.lit(True).alias("_kpop"))
    rows = country_weekly_chart_load(spark, root).join(ids, "track_id", "left")
    totals = rows.groupBy("country_code", "chart_date").agg(
        F.sum("streams").alias("total_streams"),
        F.coalesce(F.sum(F.when(F.col("_kpop"), F.col("streams"))), F.lit(0)).cast("bigint").alias("kpop_streams"))
    return totals.withColumn("share", F.when(F.col("total_streams") != 0,
                                             F.col("kpop_streams") / F.col("total_streams")))


def country_chart_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Shared tracks and Jaccard index of every pair of countries charting the same week.

    Countries come from the fixed market allow-list, so the pairs per week
    (and the pairs per shared track) are bounded by its size squared.
    """
    tracks = (country_weekly_chart_load(spark, root).filter(F.col("track_id").isNotNull())
              .select("chart_date", "country_code", "track_id").distinct())
    sizes = tracks.groupBy("chart_date", "country_code").agg(F.count("*").alias("n"))
    a, b = sizes.alias("a"), sizes.alias("b")
    pairs = a.join(b, (F.col("a.chart_date") == F.col("b.chart_date"))
                   & (F.col("a.country_code") < F.col("b.country_code"))).select(
        F.col("a.chart_date").alias("chart_date"), F.col("a.country_code").alias("country_a"),
        F.col("b.country_code").alias("country_b"), F.col("a.n").alias("n_a"), F.col("b.n").alias("n_b"))
    ta, tb = tracks.alias("ta"), tracks.alias("tb")
    shared = (ta.join(tb, (F.col("ta.chart_date") == F.col("tb.chart_date"))
                      & (F.col("ta.track_id") == F.col("tb.track_id"))
                      & (F.col("ta.country_code") < F.col("tb.country_code")))
              .groupBy(F.col("ta.chart_date").alias("chart_date"), F.col("ta.country_code").alias("country_a"),
                       F.col("tb.country_code").alias("country_b"))
              .agg(F.count("*").alias("shared")))
    out = pairs.join(shared, ["chart_date", "country_a", "country_b"], "left").withColumn(
        "shared", F.coalesce("shared", F.lit(0)).cast("bigint"))
    return out.select("chart_date", "country_a", "country_b", "shared",
                      (F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))).alias("jaccard"))


def track_country_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per track: countries, country-weeks, first chart date and best country rank."""
    rows = country_weekly_chart_load(spark, root).filter(F.col("track_id").isNotNull())
    return rows.groupBy("track_id").agg(
        F.count_distinct("country_code").alias("countries"),
        F.count_distinct("country_code", "chart_date").alias("country_weeks"),
        F.min("chart_date").alias("first_chart_date"), F.min("rank").alias("best_rank"))


def label_share(spark: SparkSession, root: str) -> DataFrame:
    """Per global weekly chart, each label's streams and share of the chart's streams."""
    lines = global_weekly_lines(spark, root).withColumn("streams", parse_count("streams"))
    per_label = lines.groupBy("chart_date", "source").agg(
        F.count("*").alias("entries"), F.coalesce(F.sum("streams"), F.lit(0)).cast("bigint").alias("streams"))
    total = F.sum("streams").over(Window.partitionBy("chart_date"))
    return per_label.withColumn("share", F.when(total != 0, F.col("streams") / total))


def release_to_chart_lag(spark: SparkSession, root: str) -> DataFrame:
    """Days from a catalog track's album release to its first chart appearance."""
    appearances = (global_weekly_chart_load(spark, root).select("track_id", "chart_date")
                   .unionByName(country_weekly_chart_load(spark, root).select("track_id", "chart_date"))
                   .unionByName(global_yearly_chart_load(spark, root)
                                .select("track_id", F.to_date("chart_date").alias("chart_date"))))
    first = (appearances.filter(F.col("track_id").isNotNull())
             .groupBy("track_id").agg(F.min("chart_date").alias("first_chart_date")))
    tracks = track_data_load(spark, root).select(F.col("id").alias("track_id"), "album_id")
    albums = album_data_load(spark, root).select(F.col("id").alias("album_id"), "release_date")
    return (tracks.join(first, "track_id").join(albums, "album_id", "left")
            .select("track_id", "release_date", "first_chart_date",
                    F.datediff("first_chart_date", "release_date").alias("lag_days")))


BACKFILL_START = dt.date(2021, 1, 7)
BACKFILL_END = dt.date(2024, 12, 26)


def missing_chart_dates(spark: SparkSession, root: str, start: dt.date = BACKFILL_START,
                        end: dt.date = BACKFILL_END) -> DataFrame:
    """Expected chart files (weekly per market and global, monthly daily samples) not landed."""
    thursdays = F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 7 DAYS"))).alias("chart_date")
    weeks = spark.range(1).select(thursdays)
    first_run = dt.date(start.year + (start.month == 12), start.month % 12 + 1, 1)
    last_run = dt.date(end.year + (end.month == 12), end.month % 12 + 1, 1)
    months = spark.range(1).select(F.explode(F.sequence(F.lit(first_run), F.lit(last_run), F.expr("INTERVAL 1 MONTH")))
                                   .alias("run_date"))
    expected = (weeks.select(F.lit("global_weekly").alias("chart"), F.lit(None).cast("string").alias("country_code"),
                             "chart_date")
                .unionByName(market_codes(spark, root)
                             .select(F.lit("country_weekly").alias("chart"), "country_code", thursdays))
                .unionByName(months.select(F.lit("global_daily").alias("chart"),
                                           F.lit(None).cast("string").alias("country_code"),
                                           F.date_sub("run_date", 2).alias("chart_date"))))
    names = read_landed(spark, root, "chart_rows").select("file_name").distinct()
    region, cadence = file_region("file_name"), file_cadence("file_name")
    present = names.select(
        F.when((region == "GLOBAL") & (cadence == "weekly"), F.lit("global_weekly"))
         .when((region == "GLOBAL") & (cadence == "daily"), F.lit("global_daily"))
         .when(cadence == "weekly", F.lit("country_weekly")).alias("chart"),
        F.when(region != "GLOBAL", region).alias("country_code"),
        file_date("file_name").alias("chart_date")).filter(F.col("chart").isNotNull())
    return expected.join(present, [expected["chart"] == present["chart"],
                                   expected["country_code"].eqNullSafe(present["country_code"]),
                                   expected["chart_date"] == present["chart_date"]], "left_anti")


LOADABLE_FILE = (r"^regional-(?:[^-/]+-weekly|global-daily)-[0-9]{4}-[0-9]{2}-[0-9]{2}\.csv$")


def chart_row_checks(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line once, with the first failed check in ``reason`` (null when loadable)."""
    return check_chart_rows(read_landed(spark, root, "chart_rows"))


def check_chart_rows(lines: DataFrame) -> DataFrame:
    lines = lines.dropDuplicates(LINE_KEY)
    name_ok = F.col("file_name").rlike(LOADABLE_FILE) & file_date("file_name").isNotNull()
    rank_ok = F.coalesce(F.col("rank").rlike(r"^[0-9]+\z") & F.col("rank").rlike("[1-9]"), F.lit(False))
    uri_ok = F.coalesce(F.substring_index("uri", ":", -1) != "", F.lit(False))
    streams_ok = parse_count("streams").isNotNull()
    reason = (F.when(~name_ok, F.lit("file_name")).when(~rank_ok, F.lit("rank"))
              .when(~uri_ok, F.lit("uri")).when(~streams_ok, F.lit("streams")))
    return lines.withColumn("reason", reason)


def chart_row_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Landed chart lines that cannot be loaded, with the first failed check."""
    return (chart_row_checks(spark, root).filter(F.col("reason").isNotNull())
            .select("file_name", "landed_at", "line_number", "reason"))


CSV_FIELDS = ["rank", "uri", "artist_names", "track_name", "source", "peak_rank", "previous_rank",
              "weeks_on_chart", "streams"]


def chart_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Files landed more than once: landings, first and last landing, lines changed."""
    lines = read_landed(spark, root, "chart_rows").dropDuplicates(LINE_KEY)
    files = (lines.groupBy("file_name").agg(
                F.count_distinct("landed_at").alias("landings"),
                F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"))
             .filter(F.col("landings") >= 2))

    def landing(which: str, tag: str) -> DataFrame:
        keys = files.select("file_name", F.col(which).alias("landed_at"))
        return (lines.join(keys, ["file_name", "landed_at"], "left_semi")
                .select("file_name", "line_number", *[F.col(c).alias(f"{tag}_{c}") for c in CSV_FIELDS],
                        F.lit(True).alias(f"{tag}_present")))
    first, last = landing("first_landed_at", "f"), landing("last_landed_at", "l")
    both = first.join(last, ["file_name", "line_number"], "full_outer")
    same = F.col("f_present").isNotNull() & F.col("l_present").isNotNull()
    for c in CSV_FIELDS:
        same = same & F.col(f"f_{c}").eqNullSafe(F.col(f"l_{c}"))
    changed = both.groupBy("file_name").agg(F.count(F.when(~same, 1)).alias("changed_lines"))
    return (files.join(changed, "file_name", "left")
            .select("file_name", "landings", "first_landed_at", "last_landed_at",
                    F.coalesce("changed_lines", F.lit(0)).cast("bigint").alias("changed_lines")))


# DuckDB statements computing the same analyses.
def _sql_parts():
    from chartlake.plans import catalog, charts
    return catalog, charts


_catalog, _charts = _sql_parts()
WEEKLY_CHARTS_SQL = f"""
SELECT 'GLOBAL' AS region, * FROM ({_charts.GLOBAL_WEEKLY_CHART_SQL})
UNION ALL SELECT country_code AS region, * EXCLUDE (country_code) FROM ({_charts.COUNTRY_WEEKLY_CHART_SQL})
"""
CHART_DEBUTS_SQL = f"""
SELECT region, chart_date, count(*), count(*) FILTER (WHERE weeks_on_chart = 1),
  coalesce(sum(streams) FILTER (WHERE weeks_on_chart = 1), 0)
FROM ({WEEKLY_CHARTS_SQL}) GROUP BY ALL
"""
CHART_MOVERS_SQL = f"""
SELECT region, chart_date, CAST(row_number() OVER (PARTITION BY region, chart_date
    ORDER BY previous_rank - rank DESC, track_id, rank) AS INT) AS p, track_id, rank, previous_rank, previous_rank - rank
FROM ({WEEKLY_CHARTS_SQL}) WHERE rank IS NOT NULL AND previous_rank IS NOT NULL QUALIFY p <= 5
"""
CHART_RUNS_SQL = f"""
WITH w AS (SELECT region, track_id, chart_date, min(rank) AS rank FROM ({WEEKLY_CHARTS_SQL})
           WHERE track_id IS NOT NULL GROUP BY ALL),
s AS (SELECT *, CASE WHEN lag(chart_date) OVER o IS NULL OR chart_date - lag(chart_date) OVER o <> 7 THEN 1 ELSE 0 END AS n
      FROM w WINDOW o AS (PARTITION BY region, track_id ORDER BY chart_date)),
r AS (SELECT *, sum(n) OVER (PARTITION BY region, track_id ORDER BY chart_date) AS run FROM s)
SELECT region, track_id, min(chart_date), max(chart_date), count(*), min(rank) FROM r GROUP BY region, track_id, run
"""
CHART_PRECOMPUTED_CHECK_SQL = f"""
WITH w AS (SELECT *, min(rank) OVER (PARTITION BY region, track_id ORDER BY chart_date
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS observed_peak
           FROM ({WEEKLY_CHARTS_SQL}) WHERE track_id IS NOT NULL AND rank IS NOT NULL)
SELECT region, chart_date, track_id, rank, peak_rank, observed_peak, peak_rank = observed_peak
FROM w WHERE (peak_rank = observed_peak) IS NOT TRUE
"""
KPOP_STREAM_SHARE_SQL = f"""
WITH c AS (SELECT c.*, t.id IS NOT NULL AS kpop FROM ({_charts.COUNTRY_WEEKLY_CHART_SQL}) c
           LEFT JOIN (SELECT id FROM ({_catalog.TRACK_DATA_SQL})) t ON t.id = c.track_id)
SELECT country_code, chart_date, sum(streams), coalesce(sum(streams) FILTER (WHERE kpop), 0),
  CASE WHEN sum(streams) <> 0 THEN coalesce(sum(streams) FILTER (WHERE kpop), 0) / sum(streams) END
FROM c GROUP BY ALL
"""
COUNTRY_CHART_SIMILARITY_SQL = f"""
WITH t AS (SELECT DISTINCT chart_date, country_code, track_id FROM ({_charts.COUNTRY_WEEKLY_CHART_SQL})
           WHERE track_id IS NOT NULL),
n AS (SELECT chart_date, country_code, count(*) AS n FROM t GROUP BY ALL),
s AS (SELECT a.chart_date, a.country_code AS ca, b.country_code AS cb, count(*) AS shared
      FROM t a JOIN t b ON a.chart_date = b.chart_date AND a.track_id = b.track_id AND a.country_code < b.country_code
      GROUP BY ALL)
SELECT a.chart_date, a.country_code, b.country_code, coalesce(s.shared, 0),
  coalesce(s.shared, 0) / (a.n + b.n - coalesce(s.shared, 0))
FROM n a JOIN n b ON a.chart_date = b.chart_date AND a.country_code < b.country_code
LEFT JOIN s ON s.chart_date = a.chart_date AND s.ca = a.country_code AND s.cb = b.country_code
"""
TRACK_COUNTRY_REACH_SQL = f"""
SELECT track_id, count(DISTINCT country_code), count(DISTINCT (country_code, chart_date)), min(chart_date), min(rank)
FROM ({_charts.COUNTRY_WEEKLY_CHART_SQL}) WHERE track_id IS NOT NULL GROUP BY track_id
"""
LABEL_SHARE_SQL = f"""
WITH l AS (
  SELECT DISTINCT ON (file_name, landed_at, line_number) *,
    try_cast(nullif(regexp_extract(file_name, '^regional-global-weekly-([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\\.csv$', 1), '') AS DATE) AS chart_date
  FROM chart_rows),
k AS (SELECT * FROM l WHERE chart_date IS NOT NULL),
m AS (SELECT chart_date, max(landed_at) AS landed_at FROM k GROUP BY chart_date),
g AS (SELECT chart_date, source, count(*) AS entries,
        coalesce(sum(CASE WHEN regexp_full_match(streams, '[0-9]+(\\.0*)?') THEN try_cast(regexp_extract(streams, '^[0-9]+') AS BIGINT) END), 0) AS streams
      FROM k JOIN m USING (chart_date, landed_at) GROUP BY ALL)
SELECT chart_date, source, entries, streams,
  CASE WHEN sum(streams) OVER (PARTITION BY chart_date) <> 0 THEN streams / sum(streams) OVER (PARTITION BY chart_date) END
FROM g
"""
RELEASE_TO_CHART_LAG_SQL = f"""
WITH a AS (SELECT track_id, chart_date FROM ({_charts.GLOBAL_WEEKLY_CHART_SQL})
           UNION ALL SELECT track_id, chart_date FROM ({_charts.COUNTRY_WEEKLY_CHART_SQL})
           UNION ALL SELECT track_id, CAST(chart_date AS DATE) FROM ({_charts.GLOBAL_YEARLY_CHART_SQL})),
f AS (SELECT track_id, min(chart_date) AS first_chart_date FROM a WHERE track_id IS NOT NULL GROUP BY ALL)
SELECT t.id, al.release_date, f.first_chart_date, CAST(f.first_chart_date - al.release_date AS INT)
FROM ({_catalog.TRACK_DATA_SQL}) t JOIN f ON f.track_id = t.id
LEFT JOIN ({_catalog.ALBUM_DATA_SQL}) al ON al.id = t.album_id
"""
MISSING_CHART_DATES_SQL = r"""
WITH w AS (SELECT CAST(d AS DATE) AS chart_date FROM generate_series(DATE '2021-01-07', DATE '2024-12-26', INTERVAL 7 DAY) g(d)),
r AS (SELECT CAST(d AS DATE) - 2 AS chart_date FROM generate_series(DATE '2021-02-01', DATE '2025-01-01', INTERVAL 1 MONTH) g(d)),
e AS (SELECT 'global_weekly' AS chart, NULL AS country_code, chart_date FROM w
      UNION ALL SELECT 'country_weekly', c, chart_date FROM (SELECT DISTINCT upper(code) AS c FROM chart_markets), w
      UNION ALL SELECT 'global_daily', NULL, chart_date FROM r),
p AS (SELECT DISTINCT
        CASE WHEN upper(m[1]) = 'GLOBAL' AND m[2] = 'weekly' THEN 'global_weekly'
             WHEN upper(m[1]) = 'GLOBAL' AND m[2] = 'daily' THEN 'global_daily'
             WHEN m[2] = 'weekly' THEN 'country_weekly' END AS chart,
        CASE WHEN upper(m[1]) <> 'GLOBAL' THEN upper(m[1]) END AS country_code,
        try_cast(m[3] AS DATE) AS chart_date
      FROM (SELECT regexp_extract(file_name, '^regional-([^-/]+)-(weekly|daily)-([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$',
                                  ['a', 'b', 'c']) AS s FROM chart_rows) x,
           LATERAL (SELECT [nullif(s.a, ''), nullif(s.b, ''), nullif(s.c, '')] AS m))
SELECT * FROM e WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.chart = e.chart
  AND p.country_code IS NOT DISTINCT FROM e.country_code AND p.chart_date = e.chart_date)
"""
CHART_ROW_QUARANTINE_SQL = r"""
WITH l AS (SELECT DISTINCT ON (file_name, landed_at, line_number) * FROM chart_rows),
c AS (SELECT *, CASE
    WHEN NOT (regexp_full_match(file_name, 'regional-(?:[^-/]+-weekly|global-daily)-[0-9]{4}-[0-9]{2}-[0-9]{2}\.csv')
              AND try_strptime(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$', 1), '%Y-%m-%d') IS NOT NULL)
      THEN 'file_name'
    WHEN NOT coalesce(regexp_full_match(rank, '[0-9]+') AND regexp_matches(rank, '[1-9]'), false) THEN 'rank'
    WHEN NOT coalesce(regexp_extract(uri, '([^:]*)$', 1) <> '', false) THEN 'uri'
    WHEN NOT coalesce(regexp_full_match(streams, '[0-9]+(\.0*)?') AND try_cast(regexp_extract(streams, '^[0-9]+') AS BIGINT) IS NOT NULL, false)
      THEN 'streams' END AS reason FROM l)
SELECT file_name, landed_at, line_number, reason FROM c WHERE reason IS NOT NULL
"""
_F = ["rank", "uri", "artist_names", "track_name", "source", "peak_rank", "previous_rank", "weeks_on_chart", "streams"]
CHART_CORRECTIONS_SQL = f"""
WITH l AS (SELECT DISTINCT ON (file_name, landed_at, line_number) * FROM chart_rows),
f AS (SELECT file_name, count(DISTINCT landed_at) AS n, min(landed_at) AS lo, max(landed_at) AS hi FROM l
      GROUP BY file_name HAVING count(DISTINCT landed_at) >= 2),
a AS (SELECT l.* FROM l JOIN f ON l.file_name = f.file_name AND l.landed_at = f.lo),
b AS (SELECT l.* FROM l JOIN f ON l.file_name = f.file_name AND l.landed_at = f.hi),
d AS (SELECT coalesce(a.file_name, b.file_name) AS file_name,
        count(*) FILTER (WHERE a.file_name IS NULL OR b.file_name IS NULL OR NOT ({' AND '.join(f'a.{c} IS NOT DISTINCT FROM b.{c}' for c in _F)})) AS changed
      FROM a FULL JOIN b ON a.file_name = b.file_name AND a.line_number = b.line_number GROUP BY 1)
SELECT f.file_name, f.n, f.lo, f.hi, coalesce(d.changed, 0) FROM f LEFT JOIN d USING (file_name)
"""
