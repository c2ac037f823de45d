"""One load of all landed forum batches into the post and comment tables, with a report of what each batch did.

The batches are replayed as one plan instead of one table rewrite for each, and every table becomes current in one
step: either all batches have been applied or none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake.operators.upsert import replay_loads
from chartlake.plans.forum import (LISTING_CAP, LISTINGS, accepted, capped, comment_rows, drop_tombstones, listing_rank,
                                   post_rows)
from chartlake.schemas import TABLES, columns, typed_columns
from chartlake.session import run_dir
from chartlake.sinks.files import NULL_TOKEN, land_csv_by
from chartlake.sinks.tables import write_version
from chartlake.sources.landed import read_landed


def land_batches(cleaned: DataFrame, landing: str, name: str) -> None:
    """Write cleaned rows as headed CSV, in a folder for each listing and date."""
    for listing in LISTINGS:
        land_csv_by(cleaned.filter(F.col("type") == listing), landing, f"{name}/{listing}", "land_date")


def read_batches(spark: SparkSession, landing: str, name: str, ddl: str) -> DataFrame:
    """The rows that ``land_batches`` wrote, with ``land_date``; header lines read as data are dropped."""
    fields = ", ".join(f"{c} string" for c in columns(ddl))
    reader = (spark.read.schema(f"{fields}, land_date date").option("header", False).option("multiLine", True)
              .option("escape", '"').option("nullValue", NULL_TOKEN))
    lines = reduce(DataFrame.unionByName, [reader.csv(f"{landing}/{name}/{listing}") for listing in LISTINGS])
    return lines.filter("type is distinct from 'type'").select(
        *[F.col(c).try_cast(t).alias(c) for c, t in typed_columns(ddl)], "land_date")


def batch_report(landed: DataFrame, appended: DataFrame, key: str) -> DataFrame:
    """(land_date, listing, landed, skipped, replaced, rows) of each batch of ``landed``.

    ``appended`` holds the rows of the accepted batches that go into the table (land_date, type, key). A batch deletes
    the earlier rows of every key that it has more than once; null keys are never deleted.
    """
    order = F.struct("land_date", listing_rank("type").alias("listing"))
    sizes = appended.groupBy(key, "land_date", "type").agg(F.count("*").alias("n")).withColumn("batch", order)
    by_key = Window.partitionBy(key).orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    deletes = F.col(key).isNotNull() & (F.col("n") > 1)
    # Of the rows before a deleting batch, those before the last such batch are already gone.
    replaced = (sizes.withColumn("before", F.coalesce(F.sum("n").over(by_key), F.lit(0)))
                .withColumn("gone", F.coalesce(F.max(F.when(deletes, F.col("before"))).over(by_key), F.lit(0)))
                .groupBy("land_date", F.col("type").alias("listing"))
                .agg(F.sum("n").alias("appended"), F.sum(F.when(deletes, F.col("before") - F.col("gone")).otherwise(0)).alias("replaced")))
    zero = lambda c: F.coalesce(c, F.lit(0))
    batches = (landed.groupBy("land_date", "listing").agg(F.count("*").alias("landed"))
               .join(replaced, ["land_date", "listing"], "left")
               .withColumn("applied", zero("appended")).withColumn("replaced", zero("replaced")))
    # One row for each batch, rejected ones last on their day.
    so_far = Window.orderBy("land_date", F.coalesce(listing_rank(), F.lit(len(LISTINGS))), "listing")
    return batches.select("land_date", "listing", "landed", (F.col("landed") - F.col("applied")).alias("skipped"), "replaced",
                          F.sum(F.col("applied") - F.col("replaced")).over(so_far).alias("rows"))


def refresh_forum(spark: SparkSession, posts: DataFrame, comments: DataFrame, landing: str, warehouse: str,
                  cap: int = LISTING_CAP) -> DataFrame:
    """Land and load all batches of ``posts`` and ``comments``, and report what each of them changed.

    Batches of other listings than hot, new and top are rejected: they are reported and change nothing. Each load
    writes new versions of the tables ``posts`` and ``comments``, so loading the same batches again changes nothing.
    """
    date = F.col("land_date")
    jobs = {
        "posts": (posts, post_rows(capped(posts, cap), (date,)), TABLES["reddit_posts_data"], "id"),
        "comments": (comments, comment_rows(drop_tombstones(accepted(comments)), (date,)), TABLES["reddit_comments_data"], "post_id"),
    }
    reports = []
    for name, (landed, cleaned, ddl, key) in jobs.items():
        land_batches(cleaned, landing, name)
        batches = read_batches(spark, landing, name, ddl)
        state = replay_loads(batches, key, F.struct("land_date", listing_rank("type")))
        write_version(state.select(*columns(ddl)), f"{warehouse}/{name}")
        reports.append(batch_report(landed, batches, key).select(F.lit(name).alias("table_name"), "*"))
    return reports[0].unionByName(reports[1])


def forum_refresh(spark: SparkSession, root: str) -> DataFrame:
    """A load of all landed forum batches into new folders below the session's shared folder."""
    work = run_dir(spark, "forum-refresh")
    return refresh_forum(spark, read_landed(spark, root, "forum_posts"), read_landed(spark, root, "forum_comments"),
                         f"{work}/landing", f"{work}/warehouse")


# DuckDB statement of the report, batch by batch: a row is replaced by the first later batch that repeats its key.
def _report_sql(name: str, table: str, key: str, kept: str) -> str:
    rank = "CASE listing WHEN 'hot' THEN 0 WHEN 'new' THEN 1 WHEN 'top' THEN 2 ELSE 3 END"
    return f"""
SELECT '{name}' AS table_name, land_date, listing, landed, landed - applied AS skipped, replaced,
  CAST(sum(applied - replaced) OVER (ORDER BY land_date, {rank}, listing) AS BIGINT) AS rows
FROM (
  WITH k AS (SELECT {key} AS key, land_date, listing, epoch(land_date) * 4 + {rank} AS batch FROM {table}
             WHERE listing IN ('hot', 'new', 'top') {kept}),
  d AS (SELECT key, batch FROM k GROUP BY ALL HAVING count(*) > 1),
  gone AS (SELECT batch, count(*) AS replaced FROM (
             SELECT (SELECT min(batch) FROM d WHERE d.key = k.key AND d.batch > k.batch) AS batch FROM k) GROUP BY batch)
  SELECT l.land_date, l.listing, count(*) AS landed,
    (SELECT count(*) FROM k WHERE k.land_date = l.land_date AND k.listing = l.listing) AS applied,
    coalesce((SELECT replaced FROM gone WHERE batch = epoch(l.land_date) * 4 + {rank.replace("listing", "l.listing")}
              AND l.listing IN ('hot', 'new', 'top')), 0) AS replaced
  FROM {table} l GROUP BY ALL)
"""


FORUM_REFRESH_SQL = f"""
{_report_sql("posts", "forum_posts", "id",
             f"QUALIFY row_number() OVER (PARTITION BY land_date, listing ORDER BY position, id) <= {LISTING_CAP}")}
UNION ALL {_report_sql("comments", "forum_comments", "post_id", "AND (body IS NULL OR body NOT IN ('[removed]', '[deleted]'))")}
"""
