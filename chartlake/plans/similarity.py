"""Similarity searches: reposted forum bodies and sound-alike tracks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.functions.audio import AUDIO_8, scaled_audio
from chartlake.functions.text import clean_text, materialized, ngrams, tokens
from chartlake.operators.neighbours import nearest_rows
from chartlake.plans.catalog import audio_data_load
from chartlake.session import shared_dir
from chartlake.sources.landed import read_landed

MIN_TOKENS = 20
SHINGLE = 3
THRESHOLD = 0.8
# Banded MinHash: 20 bands of 5 hashes. A pair with Jaccard 0.8 shares a
# band with probability 1 - (1 - 0.8**5)**20 > 0.999.
BANDS, ROWS = 20, 5


def shingle_sets(texts: DataFrame, text: str = "text") -> DataFrame:
    """Distinct runs of three consecutive tokens of cleaned, lower-cased text."""
    t = tokens(clean_text(text))
    with_tokens = materialized(texts, t, "_t").filter(F.size("_t") >= MIN_TOKENS)
    shingles = F.array_distinct(ngrams(F.col("_t"), SHINGLE))
    return with_tokens.select("id", shingles.alias("shingles"))


def _seeded_hash(seed: int):
    return lambda s: F.xxhash64(F.lit(seed), s)


def _shifted(name: str):
    return lambda o: F.col(name) + o


def minhash_bands(sets: DataFrame) -> DataFrame:
    """(id, band, key): one bucket key per band of the MinHash signature."""
    sig = [F.array_min(F.transform("shingles", _seeded_hash(i))) for i in range(BANDS * ROWS)]
    keys = [F.struct(F.lit(b).alias("band"), F.xxhash64(*sig[b * ROWS:(b + 1) * ROWS]).alias("key"))
            for b in range(BANDS)]
    return sets.select("id", F.explode(F.array(*keys)).alias("k")).select("id", "k.band", "k.key")


def jaccard(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def near_duplicate_posts(spark: SparkSession, root: str, threshold: float = THRESHOLD) -> DataFrame:
    """Pairs of posts whose bodies have shingle Jaccard similarity of at least ``threshold``.

    Candidates are pairs sharing a MinHash band bucket; every candidate's
    Jaccard is then computed exactly on the shingle sets, so no pair below the
    threshold is reported.
    """
    posts = read_landed(spark, root, "forum_posts")
    latest = (posts.groupBy("id")
              .agg(F.max_by("selftext", F.struct("fetched_at", F.length("selftext"))).alias("text")))
    shared_dir(spark)
    sets = shingle_sets(latest).checkpoint(eager=True)
    bands = minhash_bands(sets)
    a, b = bands.alias("a"), bands.alias("b")
    candidates = (a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.key") == F.col("b.key"))
                         & (F.col("a.id") < F.col("b.id")))
                  .select(F.col("a.id").alias("post_a"), F.col("b.id").alias("post_b")).distinct())
    sa = sets.select(F.col("id").alias("post_a"), F.col("shingles").alias("sa"))
    sb = sets.select(F.col("id").alias("post_b"), F.col("shingles").alias("sb"))
    scored = candidates.join(sa, "post_a").join(sb, "post_b").select(
        "post_a", "post_b", jaccard(F.col("sa"), F.col("sb")).alias("jaccard"))
    return scored.filter(F.col("jaccard") >= threshold)


NEIGHBOURS = 5


def audio_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Scaled eight-feature vectors of catalog tracks with all eight values present."""
    audio = audio_data_load(spark, root).select(F.col("id").alias("track_id"), *scaled_audio())
    return audio.filter(F.greatest(*[F.col(c).isNull() for c in AUDIO_8]) == F.lit(False))


def similar_tracks_by_audio(spark: SparkSession, root: str, k: int = NEIGHBOURS) -> DataFrame:
    """Exact k nearest tracks of every track by Euclidean distance of scaled features, ties by id."""
    near = nearest_rows(audio_vectors(spark, root), "track_id", AUDIO_8, k)
    return near.select("track_id", F.col("position").cast("int").alias("position"), "neighbor_id", "distance")
