"""Near-duplicate documents by joining the coordinates of their MinHash signatures.

Each set of shingles gets a signature of ``COORDINATES`` minima. Two sets agree in a coordinate with a probability
that equals their similarity, so sets that are similar enough agree in at least ``MATCHES`` of them (at the limit of
85 percent, all but 6 in 10 million pairs do). Each coordinate and value has a list of the sets that hold it. Sets are
entered in their rarest lists only, leaving out as many as a pair with enough matches must share beyond these, and a
pair that meets in several lists is counted in the first. Pairs with enough matches are then confirmed on the whole sets.

Groups are found without comparing all their members: each set is compared with a few heads of the lists where it
stands, in turns that go on while they settle half of the pairs that are still open. Of what is left then, sets that
have enough shingles in common with any others are compared pair by pair, first by bitmaps that tell how many shingles
at least only one of the two has.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from chartlake.llm.jaccard_join import bitmap, shingles
from chartlake.llm.tables import read_table, save
from chartlake.llm.tokens import slices
from chartlake.operators.graph import connected_components

#: Least intersection in percent of the union.
SIMILARITY = 85
COORDINATES = 32
#: Least number of coordinates in which linked sets agree.
MATCHES = 16
#: Heads with which a set is compared in one turn.
HEADS = 3
#: 64-bit words of a set's bitmap.
BITMAP_WORDS = 16
#: Shingles hashed at once, so that long texts take little memory.
AT_ONCE = 4096
MULTIPLIERS = np.array([xxh3_64_intdigest(str(i)) | 1 for i in range(COORDINATES)], np.uint64)


def signature(own: np.ndarray) -> np.ndarray:
    """Coordinate (upper 32 bits) and minimum (lower ones) for each coordinate of a set of 64-bit hashes."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for start in range(0, len(own), AT_ONCE):
        np.minimum(least, (own[start:start + AT_ONCE, None] * MULTIPLIERS).min(0), out=least)
    return (np.arange(COORDINATES) << 32) | (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest, size and signature of each document's set."""
    for batch in slices(batches):
        own = [shingles(text) for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([xxh3_128_digest(s.tobytes()) for s in own]), pa.array([len(s) for s in own]),
             pa.array([signature(s) if len(s) else None for s in own], pa.list_(pa.int64()))],
            ["doc_id", "own_set", "n", "signature"])


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest, shingles and bitmap of each text."""
    for batch in slices(batches):
        own = [shingles(text) for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array([xxh3_128_digest(s.tobytes()) for s in own]),
                                          pa.array([s.view(np.int64) for s in own], pa.list_(pa.int64())),
                                          pa.array([bitmap(s, BITMAP_WORDS) for s in own], pa.list_(pa.int64()))], ["own_set", "own", "bitmap"])


def _whole_sets(docs: DataFrame, sets: DataFrame, postings: DataFrame) -> DataFrame:
    """(node, own, bitmap): the shingles of each set that is entered in a list, made anew from one text of each."""
    wanted = save(sets.join(postings.select("node").distinct(), "node").select("node", "own_set", F.col("doc_id").alias("id")),
                  "wanted")
    texts = docs.join(wanted.select("id").distinct(), F.col("doc_id").eqNullSafe(F.col("id")), "left_semi").select("text")
    return save(texts.mapInArrow(_whole, "own_set binary, own array<bigint>, bitmap array<bigint>").join(wanted, "own_set")
                .dropDuplicates(["node"]).select("node", "own", "bitmap"), "whole-sets")


def _confirmed(pairs: DataFrame, whole: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets whose intersection is large enough."""
    both = (pairs.join(whole.select(F.col("node").alias("a"), F.col("own").alias("own_a")), "a")
            .join(whole.select(F.col("node").alias("b"), F.col("own").alias("own_b")), "b"))
    common = F.size(F.array_intersect("own_a", "own_b"))
    return both.filter((100 + SIMILARITY) * common >= SIMILARITY * (F.size("own_a") + F.size("own_b"))).select("a", "b")


def _similar_sizes(a: str, b: str) -> Column:
    return 100 * F.least(a, b) >= SIMILARITY * F.greatest(a, b)


def _matching(a: str, b: str) -> Column:
    """Whether two signatures agree often enough."""
    return F.size(F.array_intersect(a, b)) >= MATCHES


def _not_too_different(a: str, b: str, sizes: Column) -> Column:
    """Whether two sets can be similar by their bitmaps; ``sizes`` is the sum of their sizes."""
    apart = sum(F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(BITMAP_WORDS))
    return (100 + SIMILARITY) * apart <= (100 - SIMILARITY) * sizes


def _postings(sets: DataFrame) -> DataFrame:
    """(key, node, n, common, keys): the lists in which each set is entered (``keys``, its rarest first), a row for each.

    ``common`` is how many sets its whole signature meets, which is most for the text that others were copied from.

    Lists with one set only come first in that order but join nothing, so they are counted and left out.
    """
    entries = sets.select("node", "n", F.explode("signature").alias("key"))
    seen = entries.groupBy("key").count().filter("count > 1")
    ordered = F.sort_array(F.collect_list(F.struct("count", "key")))["key"]
    kept = (save(entries.join(seen, "key"), "shared-coordinates").groupBy("node", "n")
            .agg(ordered.alias("all"), F.sum("count").alias("common"))
            .select("node", "n", "common", F.slice("all", 1, F.greatest(F.size("all") - (MATCHES - 1), F.lit(0))).alias("keys")))
    return save(kept.select(F.explode("keys").alias("key"), "node", "n", "common", "keys"), "postings")


def _shared_sizes(whole: DataFrame, postings: DataFrame) -> DataFrame:
    """(node, shared): how many shingles of each set in ``postings`` occur in others of them too.

    No pair can have more in common. So texts that share a long passage and little else are told apart one by one
    instead of pair by pair.
    """
    entries = whole.join(postings.select("node").distinct(), "node").select("node", F.explode("own").alias("shingle"))
    several = entries.groupBy("shingle").agg(F.count("*").alias("sets")).filter("sets > 1").select("shingle")
    return entries.join(several, "shingle").groupBy("node").agg(F.count("*").alias("shared"))


def _with_heads(postings: DataFrame, signatures: DataFrame, turn: int) -> DataFrame:
    """Pairs (a, b) to confirm: each set with the heads of its lists that it meets most often.

    Only heads that are not yet connected to it count. At first the head of a list is the set that has most in
    common with all others, later any.
    """
    by = F.struct("common", "node") if turn == 0 else F.xxhash64("node", F.lit(turn))
    heads = postings.groupBy("key").agg(F.max_by(F.struct("node", "n", "label"), by).alias("head"))
    met = (postings.join(heads, "key")
           .filter((F.col("label") != F.col("head.label")) & _similar_sizes("n", "head.n"))
           .groupBy(F.col("node").alias("a"), F.col("head.node").alias("b")).count()
           .join(signatures.select(F.col("node").alias("a"), F.col("signature").alias("of_a")), "a")
           .join(signatures.select(F.col("node").alias("b"), F.col("signature").alias("of_b")), "b")
           .filter(_matching("of_a", "of_b")))
    best = F.slice(F.sort_array(F.collect_list(F.struct("count", "b")), asc=False), 1, HEADS)["b"]
    return met.groupBy("a").agg(best.alias("heads")).select("a", F.explode("heads").alias("b"))


def _labels(links: DataFrame) -> DataFrame:
    """(node, label) of all linked sets."""
    edges = links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    nodes = edges.select(F.col("src").alias("id")).union(edges.select("dst")).distinct()
    return save(connected_components(nodes, edges).select(F.col("id").alias("node"), F.col("component").alias("label")), "labels")


def similar_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of each document.

    Documents are linked if their sets of five-word shingles have at least ``SIMILARITY`` percent of their union in
    common; ``component_id`` is the smallest doc_id that can be reached by links, and ``kept`` marks its document.
    Texts without words, null ones included, are linked with nothing. Rows that repeat a doc_id, or have none, are
    compared by their own texts. Other columns are not read, and an empty table gives an empty one.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = save(docs.mapInArrow(_signed, f"doc_id {kind}, own_set binary, n bigint, signature array<bigint>"), "signatures")
    sets = save(signed.filter("n > 0").groupBy("own_set")
                .agg(F.first("n").alias("n"), F.first("signature").alias("signature"), F.min("doc_id").alias("doc_id"))
                .withColumn("node", F.monotonically_increasing_id()), "sets")
    postings = _postings(sets)
    signatures, whole = sets.select("node", "signature"), _whole_sets(docs, sets, postings)
    links = tried = docs.sparkSession.createDataFrame([], "a bigint, b bigint")
    left = None
    for turn in count():
        labels = _labels(links)
        placed = postings.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
        members = placed.groupBy("key", "label").count().groupBy("key").agg(
            F.sum("count").alias("all"), F.sum(F.col("count") * F.col("count")).alias("joined"))
        mixed = save(members.filter("all * all > joined"), "mixed-lists")
        open_ = save(placed.join(mixed.select("key"), "key"), "open-postings")
        before, left = left, mixed.agg(F.coalesce(F.sum((F.col("all") * F.col("all") - F.col("joined")) / 2), F.lit(0))).first()[0]
        if before is not None and left > before / 2:
            break  # heads settle little of what is left
        new = save(_with_heads(open_, signatures, turn).join(tried, ["a", "b"], "left_anti"), "pairs")
        tried = tried.unionByName(new)
        links = links.unionByName(save(_confirmed(new, whole), "links"))
        if not left:
            break

    open_ = save(open_.join(_shared_sizes(whole, open_), "node").filter(100 * F.col("shared") >= SIMILARITY * F.col("n"))
                 .join(signatures, "node").join(whole.select("node", "bitmap"), "node"), "open-signatures")
    carried = ("node", "n", "shared", "label", "keys", "signature", "bitmap")
    one, other = (open_.select("key", *[F.col(c).alias(f"{side}_{c}") for c in carried])
                  for side in "ab")
    enough = (100 + SIMILARITY) * F.least("a_shared", "b_shared") >= SIMILARITY * (F.col("a_n") + F.col("b_n"))
    first_list = F.get(F.array_intersect("a_keys", "b_keys"), F.lit(0)) == F.col("key")
    rest = (one.join(other, "key")
            .filter((F.col("a_label") < F.col("b_label")) & enough & _similar_sizes("a_n", "b_n"))
            .filter(_not_too_different("a_bitmap", "b_bitmap", F.col("a_n") + F.col("b_n")))
            .filter(first_list & _matching("a_signature", "b_signature"))
            .select(F.col("a_node").alias("a"), F.col("b_node").alias("b")))
    tried = tried.unionByName(tried.select(F.col("b").alias("a"), F.col("a").alias("b")))
    more = save(_confirmed(save(rest.join(tried, ["a", "b"], "left_anti"), "other-pairs"), whole), "links")
    labels = _labels(links.unionByName(more))

    worded = save(signed.filter("n > 0").join(sets.select("own_set", "node"), "own_set").join(labels, "node", "left")
                  .select("doc_id", "n", F.coalesce("label", "node").alias("label")), "labelled")
    component = worded.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    found = (worded.join(component, "label").select("doc_id", "n", "component_id")
             .unionByName(signed.filter("n = 0").select("doc_id", "n", F.col("doc_id").alias("component_id"))))
    return found.select("doc_id", F.col("n").alias("n_shingles"), "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def group_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of similar documents among all documents."""
    return similar_documents(read_table(spark, root, "documents"))
