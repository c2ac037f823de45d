"""Iterative graph algorithms on edge DataFrames.

Each round is a join plus an aggregation; state is checkpointed every round
to the session's checkpoint folder so lineage stays short and a lost
executor only recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.session import shared_dir


def _persist_round(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def both_directions(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    return (edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
            .unionByName(edges.select(F.col(dst).alias("u"), F.col(src).alias("v"))))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(vertex, component) where component is the smallest vertex id of its component.

    Alternates the large-star and small-star steps (Kiveris et al., 2014),
    which converge in a logarithmic number of rounds; each vertex ends up
    pointing to the minimum of its component. ``vertices`` has column ``id``;
    ``edges`` has ``src`` and ``dst``.
    """
    e = both_directions(edges).filter(F.col("u") != F.col("v")).distinct()
    e = _persist_round(e)
    while True:
        # Large star: connect every larger neighbour of u to u's smallest neighbour (or u).
        m = e.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (e.join(m, "u").filter(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        large = both_directions(large.withColumnRenamed("u", "src").withColumnRenamed("v", "dst"))
        large = large.filter(F.col("u") != F.col("v")).distinct()
        # Small star: connect u and its smaller neighbours to the smallest of them.
        small_side = large.filter(F.col("v") < F.col("u"))
        m2 = small_side.groupBy("u").agg(F.min("v").alias("m"))
        small = (small_side.join(m2, "u").select(F.col("v").alias("src"), F.col("m").alias("dst"))
                 .unionByName(m2.select(F.col("u").alias("src"), F.col("m").alias("dst"))))
        nxt = both_directions(small).filter(F.col("u") != F.col("v")).distinct()
        nxt = _persist_round(nxt)
        changed = (nxt.exceptAll(e).limit(1).count() + e.exceptAll(nxt).limit(1).count())
        e = nxt
        if changed == 0:
            break
    star = e.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component"))
    return (vertices.select("id").join(star.withColumnRenamed("u", "id"), "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def weighted_pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85,
                      tol: float = 5e-8, max_rounds: int = 500) -> DataFrame:
    """Weighted PageRank with dangling mass spread uniformly; columns ``id, score``.

    ``edges`` holds each undirected edge once as ``src, dst, w``; it is used
    in both directions. Iterates until the largest relative change of a score
    is below ``tol``; raises RuntimeError if ``max_rounds`` are not enough.

    Joins are merged: broadcasts would send the scores through the driver in every round.
    """
    spark = vertices.sparkSession
    n = vertices.count()
    if n == 0:
        return spark.createDataFrame([], "id string, score double")
    directed = (edges.select(F.col("src").alias("u"), F.col("dst").alias("v"), "w")
                .unionByName(edges.select(F.col("dst").alias("u"), F.col("src").alias("v"), "w")))
    out_w = directed.groupBy("u").agg(F.sum("w").alias("wsum"))
    nodes = (vertices.select("id").join(out_w.withColumnRenamed("u", "id").hint("merge"), "id", "left")
             .select("id", F.coalesce("wsum", F.lit(0)).cast("double").alias("W")))
    nodes = _persist_round(nodes)
    directed = _persist_round(directed.join(out_w.hint("merge"), "u").select("u", "v", (F.col("w") / F.col("wsum")).alias("p")))
    ranks = _persist_round(nodes.select("id", "W", F.lit(1.0 / n).alias("r")))
    dangling = ranks.filter(F.col("W") == 0).select(F.coalesce(F.sum("r"), F.lit(0.0))).first()[0]
    for _ in range(max_rounds):
        contrib = (directed.join(ranks.select(F.col("id").alias("u"), "r").hint("merge"), "u")
                   .groupBy("v").agg(F.sum(F.col("r") * F.col("p")).alias("c")))
        new = (ranks.join(contrib.withColumnRenamed("v", "id").hint("merge"), "id", "left")
               .select("id", "W", (F.lit((1 - damping) / n)
                       + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling / n))).alias("nr"), "r"))
        # Each round references the previous one twice, so the plan is cut every round.
        new = _persist_round(new)
        stats = new.agg(F.max(F.abs(F.col("nr") - F.col("r")) / F.col("nr")).alias("delta"),
                        F.coalesce(F.sum(F.when(F.col("W") == 0, F.col("nr"))), F.lit(0.0)).alias("dangling")).first()
        ranks = new.select("id", "W", F.col("nr").alias("r"))
        dangling = stats["dangling"]
        if stats["delta"] is None or stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"PageRank has not settled to {tol} in {max_rounds} rounds")
    return ranks.select("id", F.col("r").alias("score"))


def triangle_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Triangles each vertex belongs to; ``edges`` holds each edge once with src < dst.

    Edges are oriented from lower to higher degree (ties by id), so every
    vertex's out-list is at most about the square root of twice the edge
    count; wedges are formed only within out-lists and closed by a join
    with the edge set.
    """
    e = edges.select("src", "dst").distinct()
    deg = both_directions(e).groupBy("u").agg(F.count("*").alias("d"))
    ranked = (e.join(deg.select(F.col("u").alias("src"), F.col("d").alias("ds")), "src")
              .join(deg.select(F.col("u").alias("dst"), F.col("d").alias("dd")), "dst"))
    src_first = (F.col("ds") < F.col("dd")) | ((F.col("ds") == F.col("dd")) & (F.col("src") < F.col("dst")))
    oriented = ranked.select(F.when(src_first, F.col("src")).otherwise(F.col("dst")).alias("a"),
                             F.when(src_first, F.col("dst")).otherwise(F.col("src")).alias("b"))
    o1, o2 = oriented.alias("o1"), oriented.alias("o2")
    wedges = (o1.join(o2, (F.col("o1.a") == F.col("o2.a")) & (F.col("o1.b") < F.col("o2.b")))
              .select(F.col("o1.a").alias("x"), F.col("o1.b").alias("y"), F.col("o2.b").alias("z")))
    closing = e.select(F.col("src").alias("lo"), F.col("dst").alias("hi"))
    tri = wedges.join(closing, (F.least("y", "z") == F.col("lo")) & (F.greatest("y", "z") == F.col("hi")),
                      "left_semi")
    per_vertex = (tri.select(F.explode(F.array("x", "y", "z")).alias("id"))
                  .groupBy("id").agg(F.count("*").alias("triangles")))
    return (vertices.select("id").join(per_vertex, "id", "left")
            .select("id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")))
