"""Forum comments ingested as they land.

The repeated-key upsert decides each row's fate from the batches holding the
same post id only. Micro-batches are stored under their batch id and hashed
into post-id buckets; each micro-batch rebuilds just the buckets it touched
from every row stored so far, so late land dates re-apply correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartlake.functions.text import clean_text, tokens
from chartlake.plans.forum import TOMBSTONES, comment_rows, kept_comments
from chartlake.schemas import LANDED
from chartlake.session import exists
from chartlake.sinks.tables import read_version, write_version
from chartlake.streaming.charts import landed_stream

BUCKETS = 32


def apply_comment_batch(batch: DataFrame, batch_id: int, warehouse: str, buckets: int = BUCKETS) -> None:
    spark = batch.sparkSession
    store = f"{warehouse}/_landed_comments"
    keyed = batch.withColumn("bucket", F.pmod(F.xxhash64("post_id"), F.lit(buckets)).cast("int"))
    keyed.write.mode("overwrite").partitionBy("bucket").parquet(f"{store}/batch={batch_id}")
    touched = [r["bucket"] for r in keyed.select("bucket").distinct().collect()]
    if not touched:
        return
    rows = (spark.read.schema(f"{LANDED['forum_comments']}, batch bigint, bucket int").parquet(store)
            .filter(F.col("bucket").isin(touched)))
    table = comment_rows(kept_comments(rows), extra=("bucket",))
    (table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket")
     .parquet(f"{warehouse}/reddit_comments_data"))


def ingest_comments(spark: SparkSession, landing_dir: str, warehouse: str, checkpoint: str,
                    max_files: int | None = None) -> StreamingQuery:
    """Process every comment file landed so far, then stop (restartable)."""
    return (landed_stream(spark, landing_dir, "forum_comments", max_files).writeStream
            .foreachBatch(lambda df, i: apply_comment_batch(df, i, warehouse))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_comment_table(spark: SparkSession, warehouse: str) -> DataFrame:
    path = f"{warehouse}/reddit_comments_data"
    if not exists(spark, path):
        return spark.createDataFrame([], "type string, post_id string, body string, created timestamp_ntz")
    return spark.read.parquet(path).drop("bucket")


def comment_words(comments: DataFrame) -> DataFrame:
    """Tokens of comment bodies for the live word cloud (no stop words removed)."""
    kept = comments.filter(F.col("body").isNotNull() & ~F.col("body").isin(TOMBSTONES))
    return kept.select(F.explode(tokens(clean_text("body"))).alias("word"))


def stream_comment_word_counts(spark: SparkSession, landing_dir: str, out: str, checkpoint: str,
                               max_files: int | None = None) -> StreamingQuery:
    """Running word counts; counts live in the checkpoint's state store."""
    counts = comment_words(landed_stream(spark, landing_dir, "forum_comments", max_files)).groupBy("word").count()
    return (counts.writeStream.outputMode("complete").foreachBatch(lambda df, i: write_version(df, out))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_word_counts(spark: SparkSession, out: str) -> DataFrame:
    if not exists(spark, f"{out}/_current"):
        return spark.createDataFrame([], "word string, count bigint")
    return read_version(spark, out)
