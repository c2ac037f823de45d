"""Hit tracks: which tracks reached the global weekly top 10 and their audio
features, snapshotted once per weekly run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake.operators.checks import require_rows
from chartlake.plans.catalog import AUDIO_COLUMNS, feature_entries
from chartlake.plans.charts import global_weekly_chart_load
from chartlake.sources.landed import read_landed

TOP_RANK = 10
MAX_HITS = 100


def top_track_ids(chart: DataFrame, max_rank: int = TOP_RANK, limit: int = MAX_HITS) -> DataFrame:
    """Up to ``limit`` distinct tracks that reached ``max_rank``, smallest ids first."""
    return (chart.filter((F.col("rank") <= max_rank) & F.col("track_id").isNotNull())
            .select("track_id").distinct().orderBy("track_id").limit(limit))


def hit_track_ids(spark: SparkSession, root: str) -> DataFrame:
    """The tracks whose features the weekly hit job fetches; fails when there are none."""
    return require_rows(top_track_ids(global_weekly_chart_load(spark, root)), "hit track selection")


def hit_selection_by_run(spark: SparkSession, root: str) -> DataFrame:
    """(recorded_at, id) selected for every weekly hit run date, as of that date.

    A track is eligible from the first week it reached the top 10. The run
    dates are one per weekly run, so that side of the range join is bounded by
    the calendar and is broadcast; each run keeps its 100 smallest ids.
    """
    first_hit = (global_weekly_chart_load(spark, root)
                 .filter((F.col("rank") <= TOP_RANK) & F.col("track_id").isNotNull())
                 .groupBy("track_id").agg(F.min("chart_date").alias("first_hit")))
    runs = (read_landed(spark, root, "feature_lookups").filter(F.col("lookup") == "hits")
            .select(F.col("land_date").alias("recorded_at")).distinct())
    eligible = first_hit.join(F.broadcast(runs), F.col("first_hit") <= F.col("recorded_at"))
    order = Window.partitionBy("recorded_at").orderBy("track_id")
    return (eligible.withColumn("n", F.row_number().over(order))
            .filter(F.col("n") <= MAX_HITS)
            .select("recorded_at", F.col("track_id").alias("id")))


def hit_audio_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """All weekly hit snapshots: landed features of the selected tracks per run date."""
    lookups = read_landed(spark, root, "feature_lookups").filter(F.col("lookup") == "hits")
    entries = (feature_entries(lookups)
               .select(F.col("land_date").alias("recorded_at"), "fetched_at", "pos", "f",
                       F.col("f.id").alias("id"))
               .join(hit_selection_by_run(spark, root), ["recorded_at", "id"], "left_semi"))
    return (entries.groupBy("recorded_at", "id")
            .agg(F.max_by(F.col("f"), F.struct("fetched_at", "pos")).alias("f"))
            .select(*[F.col(f"f.{c}").alias(c) for c in AUDIO_COLUMNS], "recorded_at"))


def _weekly_sql() -> str:
    from chartlake.plans.charts import GLOBAL_WEEKLY_CHART_SQL

    return GLOBAL_WEEKLY_CHART_SQL


HIT_TRACK_IDS_SQL = f"""
SELECT DISTINCT track_id FROM ({_weekly_sql()}) WHERE rank <= 10 AND track_id IS NOT NULL
ORDER BY track_id LIMIT 100
"""
_AUDIO_SELECT = ", ".join(f"f.{c} AS {c}" for c in AUDIO_COLUMNS)
HIT_AUDIO_SNAPSHOT_SQL = f"""
WITH w AS ({_weekly_sql()}),
runs AS (SELECT DISTINCT land_date AS d FROM feature_lookups WHERE lookup = 'hits'),
sel AS (SELECT d, track_id FROM (
          SELECT DISTINCT runs.d, w.track_id FROM runs JOIN w ON w.chart_date <= runs.d
          WHERE w.rank <= 10 AND w.track_id IS NOT NULL)
        QUALIFY row_number() OVER (PARTITION BY d ORDER BY track_id) <= 100),
e AS (SELECT land_date AS d, fetched_at, unnest(audio_features) AS f, unnest(range(len(audio_features))) AS pos
      FROM feature_lookups WHERE lookup = 'hits'),
k AS (SELECT e.* FROM e JOIN sel ON e.d = sel.d AND e.f.id = sel.track_id WHERE e.f IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY e.d, e.f.id ORDER BY fetched_at DESC, pos DESC) = 1)
SELECT {_AUDIO_SELECT}, d AS recorded_at FROM k
"""
