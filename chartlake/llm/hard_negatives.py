"""Hard negatives for contrastive training, by the threshold algorithm on blocks of vectors.

Every dimension of a block has its rows in order. A search reads these lists from their ends, scores each row it
meets, and stops once no unread row can reach what has been found: an unread row scores at most the sum of the
anchor's entries times the last values read on the side that their signs prefer. The anchors of a block share
what they read, so the scores of a round are one matrix product.

Scores are inner products of whole numbers, so they are exact and ties are real ties.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake.llm.tables import read_table, save
from chartlake.llm.tokens import slices

#: Rows of a searched block and anchors of a block of searches.
BLOCK_ROWS, BLOCK_ANCHORS = 4096, 1024
#: Anchors whose findings a task keeps before it hands them on.
HELD_ANCHORS = 65_536
#: How many rows each end of a list gives in the first round; each round reads four times as far.
FIRST_DEPTH = 1
#: Stands for no score; scores are far from it, and its negative is a whole number of 64 bits too.
LOWEST = -2 ** 62
PACKED = "at bigint, vec_id binary, label binary, low binary, high binary, entries binary"


def _packed(vectors: DataFrame, rows: int, windows: int) -> DataFrame:
    """Blocks of at most ``rows`` vectors, each a row of plain bytes; ``low`` and ``high`` are arrays of ``windows`` bounds."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, rows):
            columns = [batch[c] for c in ("vec_id", "label")] + [
                batch[c].flatten() for c in ("low", "high", "vector")]
            yield pa.RecordBatch.from_arrays(
                [batch["row"][:1]] + [pa.array([c.to_numpy(zero_copy_only=False).astype("<i8").tobytes()]) for c in columns],
                ["at", "vec_id", "label", "low", "high", "entries"])

    none = F.array().cast("array<bigint>")
    bounds = [F.col(c) if windows else none.alias(c) for c in ("low", "high")]
    return vectors.select("row", "vec_id", "label", *bounds, "vector").mapInArrow(pack, PACKED)


class _Block:
    """The vectors of a packed block as arrays."""

    def __init__(self, packed: dict):
        self.at = packed["at"]
        self.ids, self.labels, low, high, entries = (
            np.frombuffer(packed[c], "<i8") for c in ("vec_id", "label", "low", "high", "entries"))
        self.low, self.high = low.reshape(len(self.ids), -1), high.reshape(len(self.ids), -1)
        self.entries = entries.reshape(len(self.ids), -1)
        self.largest = int(np.abs(self.entries).max(initial=0))


class _Lists(_Block):
    """A searched block with the order of its rows in each dimension."""

    def __init__(self, packed: dict):
        super().__init__(packed)
        self.order = np.argsort(self.entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.entries, self.order, 0)


class _Found:
    """The best rows in each window of each anchor of a block: scores and ids, best first."""

    def __init__(self, anchors: _Block, wanted: int):
        shape = (*anchors.low.shape, wanted)
        self.anchors = anchors
        self.scores, self.ids = np.full(shape, LOWEST), np.full(shape, -1)

    def least(self) -> np.ndarray:
        """What a row must score at least to matter to each window; ties go to the smaller id."""
        return np.maximum(self.scores[..., -1], self.anchors.low)

    def add(self, window: int, anchor: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge new rows into one window of each ``anchor`` that they belong to."""
        wanted = self.scores.shape[-1]
        # Among many rows alike, most only tie with the last one found and have a larger id.
        better = (scores > self.scores[anchor, window, -1]) | (ids < self.ids[anchor, window, -1])
        anchor, scores, ids = anchor[better], scores[better], ids[better]
        touched = np.unique(anchor)
        anchor = np.concatenate([anchor, np.repeat(touched, wanted)])
        scores = np.concatenate([scores, self.scores[touched, window].ravel()])
        ids = np.concatenate([ids, self.ids[touched, window].ravel()])
        best = np.lexsort((ids, -scores, anchor))
        anchor = anchor[best]
        place = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
        kept = place < wanted
        self.scores[anchor[kept], window, place[kept]] = scores[best][kept]
        self.ids[anchor[kept], window, place[kept]] = ids[best][kept]

    def batch(self) -> pa.RecordBatch:
        anchor, window, place = np.nonzero(self.scores > LOWEST)
        return pa.RecordBatch.from_arrays(
            [pa.array(self.anchors.ids[anchor]), pa.array(window, pa.int32()), pa.array(self.ids[anchor, window, place]),
             pa.array(self.scores[anchor, window, place])], ["anchor_id", "window", "found_id", "score"])


def _search(found: _Found, lists: _Lists, same_label: bool) -> None:
    """Add what the rows of ``lists`` hold for the anchors of ``found``; anchors never find themselves."""
    anchors, rows = found.anchors, len(lists.ids)
    # Every sum stays a whole number that the chosen type holds exactly, and floating products are the fast ones.
    most = max(1, lists.entries.shape[1] * lists.largest * anchors.largest)
    kind = np.float32 if most < 2 ** 24 else np.float64 if most < 2 ** 53 else np.int64
    searches, entries = anchors.entries.astype(kind), lists.entries.astype(kind)
    up, down = np.maximum(searches, 0), np.minimum(searches, 0)
    unread, start, depth = np.ones(rows, bool), 0, FIRST_DEPTH
    open_ = np.arange(len(anchors.ids))
    while len(open_) and unread.any():
        end = min(depth, rows)
        ends = np.concatenate([lists.order[start:end], lists.order[rows - end:rows - start]])
        fresh = np.unique(ends[unread[ends]])
        unread[fresh] = False
        scores = (searches[open_] @ entries[fresh].T)
        fits = ((anchors.labels[open_, None] == lists.labels[fresh]) == same_label) & (anchors.ids[open_, None] != lists.ids[fresh])
        least = found.least()
        for window in range(anchors.low.shape[1]):
            anchor, row = np.nonzero(fits & (scores >= least[open_, None, window]) & (scores <= anchors.high[open_, None, window]))
            if len(anchor):
                found.add(window, open_[anchor], scores[anchor, row].astype(np.int64), lists.ids[fresh[row]])
        threshold = up[open_] @ lists.sorted[rows - end].astype(kind) + down[open_] @ lists.sorted[end - 1].astype(kind)
        open_ = open_[(threshold[:, None] >= found.least()[open_]).any(1)]
        start, depth = end, 4 * depth


def _best(blocks: DataFrame, anchors: DataFrame, wanted: int, same_label: bool) -> DataFrame:
    """(anchor_id, window, found_id, score, rank) of the ``wanted`` best rows in each window of each anchor."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists, held = None, {}
        for batch in batches:
            for pair in (row for part in slices([batch], 1) for row in part.to_pylist()):
                if lists is None or lists.at != pair["block"]["at"]:
                    lists = _Lists(pair["block"])
                at = pair["anchors"]["at"]
                if at not in held:
                    if len(held) * BLOCK_ANCHORS >= HELD_ANCHORS:
                        yield from (found.batch() for found in held.values())
                        held.clear()
                    held[at] = _Found(_Block(pair["anchors"]), wanted)
                _search(held[at], lists, same_label)
        yield from (found.batch() for found in held.values())

    # Every block of anchors meets every block of rows: the work of an exact search, without a row for each pair.
    pairs = blocks.select(F.struct("*").alias("block")).crossJoin(anchors.select(F.struct("*").alias("anchors")))
    found = pairs.mapInArrow(search, "anchor_id bigint, window int, found_id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= wanted)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        least: int = 50, most: int = 95) -> DataFrame:
    """For each anchor and each of its positives, the closest rows of other labels that are clearly less similar.

    ``vectors`` holds ``vec_id, label, vector`` with whole numbers (see ``quantized``) and ``is_anchor`` picks the
    anchors. Positives are the ``positives`` rows of the anchor's label that score highest; negatives score from
    ``least`` to ``most`` percent of a positive's score. Ties go to the smaller id. Returns ``anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score``.

    Rows without an id, a label or a vector, and those whose vector is not of the most common length, take no
    part; of rows that repeat an id the one with the smallest label and vector does. Other columns are not read.
    """
    spark = vectors.sparkSession
    usable = vectors.withColumn("is_anchor", F.coalesce(is_anchor, F.lit(False))).select(
        F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), "vector", "is_anchor").dropna()
    length = F.size("vector")
    common = usable.filter(length > 0).groupBy(length.alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
                                         "positive_score bigint, negative_score bigint")
    rows = save(usable.filter(length == common["width"]).groupBy("vec_id")
                .agg(F.min(F.struct("label", "vector", "is_anchor")).alias("first")).select("vec_id", "first.*")
                .withColumn("row", F.monotonically_increasing_id()), "vectors")
    blocks = _packed(rows, BLOCK_ROWS, 0)
    anchors = rows.filter("is_anchor")
    anything = [F.array(F.lit(bound)).alias(name) for name, bound in (("low", LOWEST), ("high", -LOWEST))]
    first = save(_best(blocks, _packed(anchors.select("*", *anything), BLOCK_ANCHORS, 1), positives, True)
                 .select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"), "rank"),
                 "positives")
    # Each positive opens a window of scores, from ``least`` to ``most`` percent of its own, in whole numbers.
    score = F.col("positive_score").cast("decimal(38,0)")
    windows = (first.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct(
                   "rank", F.ceil(score * least / 100).cast("bigint").alias("low"),
                   F.floor(score * most / 100).cast("bigint").alias("high")))).alias("w")))
    # Anchors with fewer positives get windows that nothing fits.
    padded = F.concat("w", F.array_repeat(F.struct(F.lit(0).alias("rank"), F.lit(-LOWEST).alias("low"),
                                                   F.lit(LOWEST).alias("high")), F.lit(positives) - F.size("w")))
    searching = save(anchors.join(windows.select("vec_id", padded.alias("w")), "vec_id")
                     .select("row", "vec_id", "label", F.col("w.low").alias("low"), F.col("w.high").alias("high"), "vector"),
                     "windows")
    found = _best(blocks, _packed(searching, BLOCK_ANCHORS, positives), negatives, False)
    return (found.select("anchor_id", (F.col("window") + 1).alias("_place"), F.col("rank").alias("_rank"),
                         F.col("found_id").alias("negative_id"), F.col("score").alias("negative_score"))
            .join(first.withColumnRenamed("rank", "_place"), ["anchor_id", "_place"])
            .select("anchor_id", "positive_id", F.col("_rank").alias("rank"), "negative_id", "positive_score", "negative_score"))


def quantized(vector: Column | str, scale: int = 256) -> Column:
    """``floor(scale * entry)`` of each entry; null if an entry is null or not finite, or too large for exact scores."""
    vector = (F.col(vector) if isinstance(vector, str) else vector).cast("array<double>")
    fine = F.forall(vector, lambda c: F.coalesce(F.abs(c) < 2.0 ** 16, F.lit(False)))
    return F.when(fine, F.transform(vector, lambda c: F.floor(scale * c)))


def mine_embedding_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding; every seventh has its label moved on by one of ten."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, root, "embeddings").select("vec_id", label.alias("label"), quantized("embedding").alias("vector"))
    return mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0)
