"""Forum loads and thread analyses.

A load batch is one listing (hot, new or top) fetched on one day. Batches are
applied in date order, then hot, new, top; each deletes target rows by key
and appends itself. The replay of all batches is one plan (see
:mod:`chartlake.operators.upsert`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.functions.dates import epoch_to_local
from chartlake.functions.text import clean_text
from chartlake.operators.topk import top_k_per_group
from chartlake.operators.upsert import replay_loads
from chartlake.sources.landed import read_landed

LISTINGS = ["hot", "new", "top"]
LISTING_CAP = 1000
FORUM_TZ = "Asia/Seoul"
TOMBSTONES = ["[removed]", "[deleted]"]


def listing_rank(c: Column | str = "listing") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    expr = F.when(col == LISTINGS[0], F.lit(0))
    for i, name in enumerate(LISTINGS[1:], start=1):
        expr = expr.when(col == name, F.lit(i))
    return expr


def batch_order() -> Column:
    """Sortable identity of a load batch: land date, then hot, new, top."""
    return F.struct(F.col("land_date"), listing_rank())


def accepted(df: DataFrame) -> DataFrame:
    """Rows of accepted listings; batches of other listings are rejected whole."""
    return df.filter(F.col("listing").isin(LISTINGS))


def capped(posts: DataFrame, cap: int = LISTING_CAP) -> DataFrame:
    """Each accepted batch's ``cap`` posts of lowest position (ties by id)."""
    return top_k_per_group(accepted(posts), ["land_date", "listing"], [F.col("position"), F.col("id")],
                           cap, position=None)


def capped_posts(spark: SparkSession, root: str, cap: int = LISTING_CAP) -> DataFrame:
    return capped(read_landed(spark, root, "forum_posts"), cap)


def post_rows(posts: DataFrame, extra: tuple[Column | str, ...] = ()) -> DataFrame:
    """Landed posts as rows of the post table."""
    return posts.select(
        F.col("listing").alias("type"), clean_text("title").alias("title"), "score", "id",
        "subreddit", "url", "num_comments", clean_text("selftext").alias("body"),
        epoch_to_local("created", FORUM_TZ).alias("created"), *extra)


def forum_posts_load(spark: SparkSession, root: str) -> DataFrame:
    """The post table after every batch was loaded with the repeated-key upsert."""
    kept = replay_loads(capped_posts(spark, root), "id", batch_order(), mode="repeated")
    return post_rows(kept)


def forum_posts_true_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The post table when every landed id replaces all its earlier rows."""
    kept = replay_loads(capped_posts(spark, root), "id", batch_order(), mode="replace")
    return post_rows(kept)


def drop_tombstones(comments: DataFrame) -> DataFrame:
    """Drop bodies that are exactly a tombstone; null bodies stay."""
    return comments.filter(F.col("body").isNull() | ~F.col("body").isin(TOMBSTONES))


def comment_rows(comments: DataFrame, extra: tuple[Column | str, ...] = ()) -> DataFrame:
    return comments.select(
        F.col("listing").alias("type"), "post_id", clean_text("body").alias("body"),
        epoch_to_local("created", FORUM_TZ).alias("created"), *extra)


def kept_comments(comments: DataFrame) -> DataFrame:
    """Landed comment rows that survive the replay of all comment batches."""
    return replay_loads(drop_tombstones(accepted(comments)), "post_id", batch_order(), mode="repeated")


def forum_comments_load(spark: SparkSession, root: str) -> DataFrame:
    """The comment table after every batch was loaded with the repeated-key upsert on post id."""
    return comment_rows(kept_comments(read_landed(spark, root, "forum_comments")))


def comment_count_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reported comment count of each listed post against the comments fetched with it."""
    posts = (read_landed(spark, root, "forum_posts")
             .groupBy("id", "listing", "land_date").agg(F.max("num_comments").alias("num_comments")))
    fetched = (read_landed(spark, root, "forum_comments")
               .groupBy(F.col("post_id").alias("id"), "listing", "land_date")
               .agg(F.count_distinct("comment_id").alias("fetched")))
    return (posts.join(fetched, ["id", "listing", "land_date"], "left")
            .select("id", "listing", "land_date", "num_comments",
                    F.coalesce("fetched", F.lit(0)).alias("fetched"),
                    (F.col("num_comments") - F.coalesce("fetched", F.lit(0))).alias("gap")))


def post_score_trajectory(spark: SparkSession, root: str) -> DataFrame:
    """Each post's score on its first and last landing day."""
    daily = (read_landed(spark, root, "forum_posts")
             .groupBy("id", "land_date").agg(F.max("score").alias("score")))
    return (daily.groupBy("id").agg(
                F.count("*").alias("loads"),
                F.min("land_date").alias("first_land_date"),
                F.max("land_date").alias("last_land_date"),
                F.min_by("score", "land_date").alias("first_score"),
                F.max_by("score", "land_date").alias("last_score"))
            .withColumn("score_gain", F.col("last_score") - F.col("first_score")))


def forum_activity_by_day(spark: SparkSession, root: str) -> DataFrame:
    """New posts and comments per Seoul calendar day of their creation."""
    def first_seen(name: str, key: str, label: str) -> DataFrame:
        created = read_landed(spark, root, name).groupBy(key).agg(F.min("created").alias("created"))
        return created.select(F.to_date(epoch_to_local("created", FORUM_TZ)).alias("day"),
                              F.lit(label).alias("kind"))
    both = first_seen("forum_posts", "id", "post").unionByName(
        first_seen("forum_comments", "comment_id", "comment"))
    return (both.groupBy("day").agg(
                F.count(F.when(F.col("kind") == "post", 1)).alias("posts"),
                F.count(F.when(F.col("kind") == "comment", 1)).alias("comments"))
            .filter(F.col("day").isNotNull()))


# DuckDB statements computing the same tables from the landed forum rows.
CLEAN_SQL = ("replace(regexp_replace(regexp_replace({c}, 'https?://[!\\x24-\\x5Fa-z]+', '', 'g'), "
             "'[^\\p{{L}}\\p{{N}}\\p{{Z}}_\\x09-\\x0D\\x1C-\\x1F\\x{{85}}]', '', 'g'), chr(10), ' ')")
SEOUL_SQL = "(make_timestamp(CAST(round({c} * 1000000) AS BIGINT))::TIMESTAMPTZ AT TIME ZONE 'Asia/Seoul')"
_BATCH_SQL = ("date_diff('day', DATE '1970-01-01', land_date) * 3 + "
              "CASE listing WHEN 'hot' THEN 0 WHEN 'new' THEN 1 ELSE 2 END")


def _posts_sql(mode: str) -> str:
    having = "HAVING count(*) > 1" if mode == "repeated" else ""
    return f"""
WITH p AS (SELECT *, {_BATCH_SQL} AS batch FROM forum_posts WHERE listing IN ('hot', 'new', 'top')
           QUALIFY row_number() OVER (PARTITION BY land_date, listing ORDER BY position, id) <= 1000),
d AS (SELECT id, max(batch) AS last_delete FROM (SELECT id, batch FROM p GROUP BY id, batch {having}) GROUP BY id),
k AS (SELECT p.* FROM p LEFT JOIN d USING (id) WHERE d.last_delete IS NULL OR p.batch >= d.last_delete)
SELECT listing AS type, {CLEAN_SQL.format(c='title')} AS title, score, id, subreddit, url, num_comments,
  {CLEAN_SQL.format(c='selftext')} AS body, {SEOUL_SQL.format(c='created')} AS created
FROM k
"""


FORUM_POSTS_SQL = _posts_sql("repeated")
FORUM_POSTS_TRUE_UPSERT_SQL = _posts_sql("replace")

KEPT_COMMENTS_SQL = f"""
WITH c AS (SELECT *, {_BATCH_SQL} AS batch FROM forum_comments
           WHERE listing IN ('hot', 'new', 'top') AND (body IS NULL OR body NOT IN ('[removed]', '[deleted]'))),
d AS (SELECT post_id, max(batch) AS last_delete FROM
        (SELECT post_id, batch FROM c GROUP BY post_id, batch HAVING count(*) > 1) GROUP BY post_id)
SELECT c.* FROM c LEFT JOIN d USING (post_id)
WHERE d.last_delete IS NULL OR c.post_id IS NULL OR c.batch >= d.last_delete
"""
FORUM_COMMENTS_SQL = f"""
SELECT listing AS type, post_id, {CLEAN_SQL.format(c='body')} AS body, {SEOUL_SQL.format(c='created')} AS created
FROM ({KEPT_COMMENTS_SQL})
"""

COMMENT_COUNT_RECONCILIATION_SQL = """
WITH p AS (SELECT id, listing, land_date, max(num_comments) AS num_comments FROM forum_posts GROUP BY ALL),
f AS (SELECT post_id AS id, listing, land_date, count(DISTINCT comment_id) AS fetched FROM forum_comments GROUP BY ALL)
SELECT id, listing, land_date, num_comments, coalesce(fetched, 0), num_comments - coalesce(fetched, 0)
FROM p LEFT JOIN f USING (id, listing, land_date)
"""
POST_SCORE_TRAJECTORY_SQL = """
WITH d AS (SELECT id, land_date, max(score) AS score FROM forum_posts GROUP BY ALL)
SELECT id, count(*), min(land_date), max(land_date), arg_min(score, land_date), arg_max(score, land_date),
  arg_max(score, land_date) - arg_min(score, land_date)
FROM d GROUP BY id
"""
FORUM_ACTIVITY_BY_DAY_SQL = f"""
WITH p AS (SELECT id, min(created) AS created FROM forum_posts GROUP BY id),
c AS (SELECT comment_id, min(created) AS created FROM forum_comments GROUP BY comment_id),
u AS (SELECT CAST({SEOUL_SQL.format(c='created')} AS DATE) AS day, 'post' AS kind FROM p
      UNION ALL SELECT CAST({SEOUL_SQL.format(c='created')} AS DATE), 'comment' FROM c)
SELECT day, count(*) FILTER (WHERE kind = 'post'), count(*) FILTER (WHERE kind = 'comment')
FROM u WHERE day IS NOT NULL GROUP BY day
"""


def parent_links(spark: SparkSession, root: str) -> DataFrame:
    """One parent link per distinct comment: its latest fetched row, ties to the smallest parent."""
    comments = read_landed(spark, root, "forum_comments")
    pick = F.min_by(F.struct("post_id", "parent_id"),
                    F.struct((-F.unix_micros("fetched_at")).alias("k"), F.col("parent_id")))
    return comments.groupBy("comment_id").agg(pick.alias("l")).select("comment_id", "l.post_id", "l.parent_id")


def comment_thread_depth(spark: SparkSession, root: str) -> DataFrame:
    """Depth of every comment below its post (null for broken or cyclic chains)."""
    from chartlake.operators.trees import resolve_chains

    links = parent_links(spark, root)
    depth = resolve_chains(links.select("comment_id", "parent_id")).select("comment_id", "depth")
    return links.join(depth, "comment_id").select("comment_id", "post_id", "depth")


def thread_reply_counts(spark: SparkSession, root: str) -> DataFrame:
    """Direct replies and all replies below every comment; a comment that is its own parent is no reply."""
    from chartlake.operators.trees import resolve_chains

    links = parent_links(spark, root)
    chains = resolve_chains(links.select("comment_id", "parent_id"))
    below = (chains.select(F.explode("ancestors").alias("comment_id"))
             .groupBy("comment_id").agg(F.count("*").alias("descendants")))
    own = F.concat(F.lit("t1_"), F.col("comment_id"))
    direct = (links.filter(F.col("parent_id").startswith("t1_") & (F.col("parent_id") != own))
              .groupBy(F.expr("substring(parent_id, 4)").alias("comment_id")).agg(F.count("*").alias("direct_replies")))
    return (links.select("comment_id").join(direct, "comment_id", "left").join(below, "comment_id", "left")
            .select("comment_id", F.coalesce("direct_replies", F.lit(0)).cast("bigint").alias("direct_replies"),
                    F.coalesce("descendants", F.lit(0)).cast("bigint").alias("descendants")))
