"""Word clouds and artist mentions over the loaded forum text."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake.functions.text import STOP_WORDS, clean_text, materialized, ngrams, tokens
from chartlake.plans.catalog_analytics import artist_latest
from chartlake.plans.forum import forum_comments_load, forum_posts_load
from chartlake.session import shared_dir

TOP_WORDS = 100


def words_of(texts: DataFrame, col: str = "text", stop_words: list[str] | None = STOP_WORDS) -> DataFrame:
    """One row per token of the (already cleaned) texts, stop words removed."""
    words = texts.filter(F.col(col).isNotNull()).select(F.explode(tokens(col)).alias("word"))
    if stop_words:
        words = words.filter(~F.col("word").isin(stop_words))
    return words


def top_words(words: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """The k most frequent words, ties by word; numbered by position.

    Counting is a partial-then-final aggregation; the top k is taken per
    partition before the final merge, so only k rows per partition move.
    """
    counts = words.groupBy("word").agg(F.count("*").alias("count"))
    best = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    pos = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return best.select(pos.cast("int").alias("position"), "word", "count")


def post_texts(spark: SparkSession, root: str) -> DataFrame:
    posts = forum_posts_load(spark, root)
    return posts.select(F.col("title").alias("text")).unionByName(posts.select(F.col("body").alias("text")))


def post_word_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """The 100 most frequent words of loaded post titles and bodies."""
    return top_words(words_of(post_texts(spark, root)))


def comment_word_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """The 100 most frequent words of loaded comment bodies."""
    return top_words(words_of(forum_comments_load(spark, root).select(F.col("body").alias("text"))))


def _ngrams(toks: Column, k: int) -> Column:
    return ngrams(toks, k)


def artist_mentions(spark: SparkSession, root: str) -> DataFrame:
    """How often each artist's name occurs, as a run of whole words, in loaded comments.

    Names and bodies are cleaned and tokenised alike; tokens hold no white
    space, so a run of k tokens is keyed by its space-joined text. Bodies are
    expanded only to the k-grams for name lengths that occur.
    """
    artists = (artist_latest(spark, root)
               .select(F.col("id").alias("artist_id"), "name", tokens(clean_text("name")).alias("t"))
               .filter(F.size("t") > 0)
               .select("artist_id", "name", F.size("t").alias("k"), F.array_join("t", " ").alias("gram")))
    lengths = sorted(r["k"] for r in artists.select("k").distinct().collect())
    if not lengths:
        return spark.createDataFrame([], "artist_id string, name string, comments bigint, mentions bigint")
    loaded = forum_comments_load(spark, root).filter(F.col("body").isNotNull()).select("body")
    bodies = materialized(loaded, tokens("body"), "t").select("t")
    grams = F.concat(*[_ngrams(F.col("t"), k) for k in lengths])
    grammed = materialized(bodies, grams, "g").select("g")
    occurrences = (grammed.select(F.explode("g").alias("gram"), F.lit(False).alias("first"))
                   .unionByName(grammed.select(F.explode(F.array_distinct("g")).alias("gram"), F.lit(True).alias("first"))))
    return (occurrences.join(artists, "gram")
            .groupBy("artist_id", "name")
            .agg(F.count(F.when(F.col("first"), 1)).alias("comments"),
                 F.count(F.when(~F.col("first"), 1)).alias("mentions")))


SUMMARY_CAPACITY = 20000


def _frequent_items(batches: Iterator[pd.DataFrame], capacity: int) -> Iterator[pd.DataFrame]:
    """Misra-Gries summary of one partition's words, at most ``capacity`` counters.

    A last row without a word says by how much a count can be too low.
    """
    counts, missed = pd.Series(dtype="int64"), 0
    for batch in batches:
        counts = counts.add(batch["word"].value_counts(), fill_value=0).astype("int64")
        if len(counts) > capacity:
            cut = int(counts.nlargest(capacity + 1).iloc[-1])
            counts = counts[counts > cut] - cut
            missed += cut
    yield pd.DataFrame({"word": counts.index.astype(str), "count": counts.values.astype("int64")})
    yield pd.DataFrame({"word": [None], "count": [missed]})


def approx_top_words(spark: SparkSession, root: str, k: int = TOP_WORDS,
                     capacity: int = SUMMARY_CAPACITY) -> DataFrame:
    """Top comment words, found with mergeable frequent-item summaries.

    Each partition keeps at most ``capacity`` counters (Misra-Gries) and the sum
    of what it cut from them. If nothing was cut, the merged counts are exact.
    Otherwise the words that can be among the top ``k`` in spite of the cuts are
    counted again in all comments; if the summaries cannot tell them, all words are.
    """
    shared_dir(spark)
    words = words_of(forum_comments_load(spark, root).select(F.col("body").alias("text")))
    summaries = words.mapInPandas(lambda it: _frequent_items(it, capacity), "word string, count bigint")
    merged = summaries.groupBy("word").agg(F.sum("count").alias("count")).checkpoint(eager=True)
    counts = merged.filter("word is not null")
    missed = merged.filter("word is null").agg(F.sum("count").alias("n")).first()["n"]
    if missed:
        last = counts.orderBy(F.col("count").desc()).limit(k).agg(F.count("*").alias("n"), F.min("count").alias("least")).first()
        if last["n"] == k and last["least"] > missed:
            possible = counts.filter(F.col("count") >= last["least"] - missed).select("word")
            if possible.count() <= capacity:
                words = words.join(F.broadcast(possible), "word", "left_semi")
        counts = words.groupBy("word").agg(F.count("*").alias("count"))
    merged = counts.select("word", F.col("count").cast("double").alias("est_count"))
    best = merged.orderBy(F.col("est_count").desc(), F.col("word").asc()).limit(k)
    pos = F.row_number().over(Window.orderBy(F.col("est_count").desc(), F.col("word").asc()))
    return best.select(pos.cast("int").alias("position"), "word", "est_count")
