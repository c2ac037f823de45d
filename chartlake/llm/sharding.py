"""Placement of documents in shards by a hierarchical weighted hash tree.

A row descends from region to rack to shard. At every level each child draws a
hash of (row key, child), divides its exponential by the child's weight, and the
smallest draw wins, so children receive rows in proportion to their weights. When
a weight changes, rows move only into or out of the subtree where it changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.tables import numbered, read_table, save

#: region name -> rack name -> {shard number: weight}
Tree = dict[str, dict[str, dict[int, float]]]

REGIONS, RACKS = 4, 2
#: Shards that are dealt over regions and racks; each later one is a region of its own.
FIRST_SHARDS = 32


def balanced_tree(shards: int) -> Tree:
    """Equal shards dealt over ``REGIONS`` regions of ``RACKS`` racks each; empty branches are left out."""
    tree: Tree = {}
    for shard in range(shards):
        region = f"region{shard * REGIONS // shards}"
        rack = f"{region}/rack{shard * REGIONS * RACKS // shards % RACKS}"
        tree.setdefault(region, {}).setdefault(rack, {})[shard] = 1.0
    return tree


def with_new_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own, so that rows move only into the new shard.

    A shard added to a standing rack would also draw rows into its neighbours,
    because its region and rack would gain weight as a whole.
    """
    shard = 1 + max((s for racks in tree.values() for shards in racks.values() for s in shards), default=-1)
    return tree | {f"added{shard}": {f"added{shard}/rack": {shard: weight}}}


def tree_of(shards: int) -> Tree:
    """The tree that a number of shards stands for, whatever number there was before.

    From ``FIRST_SHARDS`` on, one more shard takes rows only into itself.
    """
    tree = balanced_tree(min(shards, FIRST_SHARDS))
    for _ in range(FIRST_SHARDS, shards):
        tree = with_new_shard(tree)
    return tree


def _winner(key: Column, children: dict) -> Column:
    """The child with the smallest weighted draw; ``children`` maps names to weights."""
    if len(children) == 1:
        return F.lit(f"{next(iter(children))}")
    # One expression for all children, so that the generated code stays short however many there are.
    known = F.array(*[F.struct(F.lit(f"{child}").alias("child"), F.lit(float(w)).alias("weight")) for child, w in children.items()])

    def draw(child: Column) -> Column:
        uniform = (F.pmod(F.xxhash64(key, child["child"]), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child["child"].alias("child"))

    return F.array_min(F.transform(known, draw))["child"]


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else node


def _positive(node: dict) -> dict[str, float]:
    return {name: weight for name, child in node.items() if (weight := _weight(child)) > 0}


def place(df: DataFrame, key: str, tree: Tree, name: str = "shard") -> DataFrame:
    """Add ``name``: the shard of each row, decided by ``key`` and the tree alone.

    Rows with equal keys share a shard; all rows without a key share one too.
    Branches of no weight receive nothing. Raises ValueError for a tree without weight.
    """
    regions = _positive(tree)
    if not regions:
        raise ValueError("the tree has no shard with a weight above 0")
    placed = df.withColumn("_region", _winner(F.col(key), regions))
    rack, shard = F.lit(None), F.lit(None)
    for region in regions:
        racks = _positive(tree[region])
        rack = F.when(F.col("_region") == region, _winner(F.col(key), racks)).otherwise(rack)
        for r in racks:
            shard = F.when(F.col("_rack") == r, _winner(F.col(key), _positive(tree[region][r]))).otherwise(shard)
    return placed.withColumn("_rack", rack).withColumn(name, shard.cast("int")).drop("_region", "_rack")


def write_shards(df: DataFrame, path: str) -> None:
    """Write placed rows to one folder per shard (``shard=N``); large shards get several files."""
    df.write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """Every document's shard, its place within the shard, and its shard after one more is added.

    Null texts count as empty. Rows that repeat a doc_id share its shard and get slots of their own.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = place(place(docs, "doc_id", tree_of(shards)), "doc_id", tree_of(shards + 1), "grown_shard")
    slotted = numbered(save(placed, "shards"), ["shard"], ["doc_id", "text_crc32", "size"], "slot")
    return slotted.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
