"""Exact duplicate texts by deterministic block naming.

Texts are cut into blocks of a fixed size; the distinct blocks are sorted and
numbered, so that equal blocks, and no others, share an integer name. Adjacent
names are then paired and the distinct pairs named in the same way, level by
level, until every text has one name. Two texts of the same level share their
name if and only if they are equal: no hash decides it.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake.llm.tables import read_table, save

#: Bytes of a block. Longer texts need one more level of names for each doubling.
BLOCK_BYTES = 16_384
#: Characters that do not count when texts are compared.
BLANKS = "[ \t-\r]+"


def _hash(block: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), block)


def _name_blocks(blocks: DataFrame, block_hash: Callable[[Column, int], Column]) -> tuple[DataFrame, int]:
    """(key, name) of every distinct block, and the number of hashes in a key.

    The key only carries names back to the texts without moving the blocks again.
    It is checked to differ between all distinct blocks, and widened by another
    hash until it does.
    """
    for width in count(1):
        keyed = blocks.select(_key(F.col("block"), width, block_hash).alias("key"), "block")
        names = save(keyed.distinct().sortWithinPartitions("key", "block")
                     .select("key", F.monotonically_increasing_id().alias("name")), "block-names")
        if names.groupBy("key").count().filter("count > 1").isEmpty():
            return names, width


def _key(block: Column, width: int, block_hash: Callable[[Column, int], Column]) -> Column:
    return F.array(*[block_hash(block, seed) for seed in range(width)])


def name_texts(df: DataFrame, text: Column, carried: list[str], block_bytes: int = BLOCK_BYTES,
               block_hash: Callable[[Column, int], Column] = _hash) -> DataFrame:
    """(*carried, copies, level, name): one row per distinct row of ``carried`` and text.

    Equal texts, and no others, agree in ``level`` and ``name``; ``copies`` counts
    the rows that are alike in ``carried`` and text. ``carried`` has to tell texts
    of the same id apart, for example by a digest. Null texts count as empty.
    """
    data = F.coalesce(text, F.lit("")).cast("binary")
    cut = df.select(*carried, data.alias("_data")).withColumn(
        "n", F.greatest(F.lit(1), F.ceil(F.octet_length("_data") / block_bytes)).cast("int"))
    blocks = (cut.select(*carried, "n", "_data", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("pos"))
              .withColumn("block", F.substring("_data", F.col("pos") * block_bytes + 1, F.lit(block_bytes)))
              .drop("_data"))
    names, width = _name_blocks(blocks, block_hash)
    keyed = blocks.select(*carried, "n", "pos", F.lit(1).cast("bigint").alias("copies"),
                          _key(F.col("block"), width, block_hash).alias("key"))
    state = save(keyed.join(names, "key").drop("key"), "named-blocks")
    whole = ["n", *carried]
    done = []
    for level in count():
        ended = state.filter("n = 1").groupBy(*carried, "name").agg(F.sum("copies").alias("copies"))
        done.append(ended.select(*carried, "copies", F.lit(level).alias("level"), "name"))
        running = state.filter("n > 1")
        if running.isEmpty():
            break
        even = F.col("pos") % 2 == 0
        pairs = save(running.groupBy(*whole, F.floor(F.col("pos") / 2).cast("int").alias("half")).agg(
            F.max(F.when(even, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("right"),
            F.sum(F.when(even, F.col("copies"))).alias("copies")), "name-pairs")
        names = save(pairs.select("left", "right").distinct().sortWithinPartitions("left", "right")
                     .select("left", "right", F.monotonically_increasing_id().alias("name")), "pair-names")
        state = save(pairs.join(names, ["left", "right"]).select(
            *carried, F.ceil(F.col("n") / 2).cast("int").alias("n"), F.col("half").alias("pos"), "copies", "name"),
            "named-pairs")
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: the row that stays of its equal texts, and whether it is this one.

    Texts are equal if they are after all of ``[ \\t-\\r]`` is deleted; null counts
    as empty. The row with the most code points in its original text stays, then
    the one with the smallest doc_id (rows without one come last). Of rows alike in
    doc_id and text, one stays. Other columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    cleaned = docs.select("doc_id", F.length(text).alias("n_chars"), F.regexp_replace(text, BLANKS, "").alias("_text"))
    cleaned = cleaned.withColumn("text_sha256", F.sha2(F.col("_text").cast("binary"), 256))
    named = save(name_texts(cleaned, F.col("_text"), ["doc_id", "n_chars", "text_sha256"]), "text-names")
    first = F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"))
    groups = named.groupBy("level", "name").agg(F.min(first).alias("_keep"), F.sum("copies").alias("group_size"))
    is_kept = (F.col("doc_id").eqNullSafe(F.col("_keep.id")) & (F.col("n_chars") == -F.col("_keep.n"))
               & (F.col("_copy") == 1))
    return (named.join(groups, ["level", "name"])
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies"))))
            .select("doc_id", F.col("_keep.id").alias("keep_id"), "group_size", is_kept.alias("kept"),
                    "text_sha256", "n_chars"))


def keep_first_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when every group of equal texts is cut to one row, with all their columns."""
    kept = (exact_duplicates(docs).filter("kept")
            .select(F.col("doc_id").alias("_id"), F.col("n_chars").alias("_n"), F.col("text_sha256").alias("_sha")))
    text = F.coalesce(docs["text"], F.lit(""))
    digest = F.sha2(F.regexp_replace(text, BLANKS, "").cast("binary"), 256)
    same = docs["doc_id"].eqNullSafe(kept["_id"]) & (F.length(text) == kept["_n"]) & (digest == kept["_sha"])
    # Rows alike in id, length and cleaned text are one document that repeats, wherever their blanks stand.
    alike = Window.partitionBy("doc_id", F.length(text), digest).orderBy(F.lit(1))
    number = "_" + max(docs.columns, key=len)  # longer than any name that the rows have
    return docs.join(kept, same, "left_semi").withColumn(number, F.row_number().over(alike)).filter(F.col(number) == 1).drop(number)


#: The same result as a SQL statement, for checks on small tables.
EXACT_DUPLICATES_SQL = r"""
WITH cleaned AS (
  SELECT doc_id, length(coalesce(text, '')) AS n_chars,
         sha256(regexp_replace(coalesce(text, ''), '[ \t-\r]', '', 'g')) AS text_sha256
  FROM documents),
ranked AS (
  SELECT *, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id) AS keep_id,
         count(*) OVER (PARTITION BY text_sha256) AS group_size
  FROM cleaned)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM ranked
"""


def find_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read_table(spark, root, "documents")).drop("n_chars")
