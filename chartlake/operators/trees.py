"""Reply trees from parent links, by pointer jumping.

Every comment starts pointing at its parent comment. Each round it jumps to
its target's target, adding the target's hop count and ancestor set, so a
chain of length d is resolved in about log2(d) rounds. Chains ending at the
post give a depth; chains reaching a missing comment or an unknown prefix are
marked broken; chains caught in a cycle stop growing and keep depth null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.session import shared_dir

OPEN, DONE, BROKEN = "open", "done", "broken"


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve parent chains of ``links(comment_id, parent_id)`` (one row per comment).

    Returns ``comment_id, depth, ancestors``: depth below the post (null when
    the chain is broken or cyclic) and the distinct existing ancestor comments.
    """
    spark = links.sparkSession
    shared_dir(spark)
    ids = links.select(F.col("comment_id").alias("target"), F.lit(True).alias("exists"))
    parent = F.when(F.col("parent_id").startswith("t1_"), F.expr("substring(parent_id, 4)"))
    nodes = (links.withColumn("target", parent).join(ids, "target", "left")
             .select(
                 F.col("comment_id").alias("id"),
                 F.when(F.col("exists"), F.col("target")).alias("nxt"),
                 F.lit(1).alias("dist"),
                 F.when(F.col("parent_id").startswith("t3_"), F.lit(DONE))
                  .when(F.col("exists"), F.lit(OPEN)).otherwise(F.lit(BROKEN)).alias("state"),
                 F.when(F.col("exists"), F.array(F.col("target"))).otherwise(F.array().cast("array<string>"))
                  .alias("seg")))
    nodes = nodes.checkpoint(eager=True)
    while True:
        moving = nodes.filter(F.col("nxt").isNotNull())
        still = nodes.filter(F.col("nxt").isNull())
        t = nodes.select(F.col("id").alias("nxt"), F.col("nxt").alias("t_nxt"), F.col("dist").alias("t_dist"),
                         F.col("state").alias("t_state"), F.col("seg").alias("t_seg"))
        stepped = moving.join(t, "nxt").select(
            "id", F.col("t_nxt").alias("nxt"), (F.col("dist") + F.col("t_dist")).alias("dist"),
            F.col("t_state").alias("state"), F.array_distinct(F.concat("seg", "t_seg")).alias("seg"),
            (F.col("t_state") != F.col("state")).alias("_moved_state"),
            (F.size(F.array_distinct(F.concat("seg", "t_seg"))) > F.size("seg")).alias("_grew"))
        stepped = stepped.checkpoint(eager=True)
        changed = stepped.filter(F.col("_moved_state") | F.col("_grew")).limit(1).count()
        nodes = still.unionByName(stepped.drop("_moved_state", "_grew")).checkpoint(eager=True)
        if changed == 0:
            break
    return nodes.select(F.col("id").alias("comment_id"),
                        F.when(F.col("state") == DONE, F.col("dist")).cast("int").alias("depth"),
                        F.array_remove("seg", F.col("id")).alias("ancestors"))
