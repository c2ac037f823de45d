"""Artist collaboration network built from the credits of catalog tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.operators.graph import connected_components, triangle_counts, weighted_pagerank
from chartlake.plans.catalog import track_data_load


def credit_sets(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog track, the distinct non-null ids among all its credits."""
    ids = F.array_distinct(F.filter(F.transform("artists", lambda a: a["id"]), lambda x: x.isNotNull()))
    return track_data_load(spark, root).select("id", F.coalesce(ids, F.array().cast("array<string>")).alias("credits"))


def collaboration_edges(spark: SparkSession, root: str) -> DataFrame:
    """Undirected co-credit edges (artist_a < artist_b) weighted by shared tracks."""
    sorted_ids = F.array_sort("credits")
    pairs = F.flatten(F.transform(sorted_ids, lambda x, i: F.transform(
        F.slice(sorted_ids, i + 2, F.greatest(F.size(sorted_ids) - i - 1, F.lit(1))),
        lambda y: F.struct(x.alias("artist_a"), y.alias("artist_b")))))
    return (credit_sets(spark, root).filter(F.size("credits") >= 2)
            .select(F.explode(pairs).alias("p")).select("p.*")
            .filter(F.col("artist_a") < F.col("artist_b"))
            .groupBy("artist_a", "artist_b").agg(F.count("*").alias("shared_tracks")))


def credited_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Every credited artist and the number of tracks crediting it."""
    return (credit_sets(spark, root).select(F.explode("credits").alias("artist_id"))
            .groupBy("artist_id").agg(F.count("*").alias("tracks")))


def collaboration_degree(spark: SparkSession, root: str) -> DataFrame:
    """Tracks, distinct collaborators and total shared tracks per credited artist."""
    edges = collaboration_edges(spark, root)
    incident = (edges.select(F.col("artist_a").alias("artist_id"), "shared_tracks")
                .unionByName(edges.select(F.col("artist_b").alias("artist_id"), "shared_tracks"))
                .groupBy("artist_id").agg(F.count("*").alias("degree"), F.sum("shared_tracks").alias("weighted_degree")))
    return (credited_vertices(spark, root).join(incident, "artist_id", "left")
            .select("artist_id", "tracks", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"),
                    F.coalesce("weighted_degree", F.lit(0)).cast("bigint").alias("weighted_degree")))


def _graph(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    vertices = credited_vertices(spark, root).select(F.col("artist_id").alias("id"))
    edges = collaboration_edges(spark, root).select(
        F.col("artist_a").alias("src"), F.col("artist_b").alias("dst"), F.col("shared_tracks").alias("w"))
    return vertices, edges


def collaboration_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of artists, named by their smallest id, with their size."""
    vertices, edges = _graph(spark, root)
    comp = connected_components(vertices, edges)
    sizes = comp.groupBy("component").agg(F.count("*").alias("size"))
    return comp.join(sizes, "component").select(F.col("id").alias("artist_id"), "component", "size")


def artist_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """Weighted PageRank influence score of every credited artist."""
    vertices, edges = _graph(spark, root)
    return weighted_pagerank(vertices, edges).select(F.col("id").alias("artist_id"), "score")


def collaboration_triangles(spark: SparkSession, root: str) -> DataFrame:
    """Collaboration triangles each credited artist belongs to."""
    vertices, edges = _graph(spark, root)
    return triangle_counts(vertices, edges).select(F.col("id").alias("artist_id"), "triangles")


# DuckDB statements for the parts a single statement can state.
def _track_sql() -> str:
    from chartlake.plans.catalog import TRACK_DATA_SQL
    return TRACK_DATA_SQL


_CREDITS_SQL = f"""
SELECT id, list_distinct(list_filter(list_transform(artists, lambda a: a.id), lambda x: x IS NOT NULL)) AS credits
FROM ({_track_sql()})
"""
COLLABORATION_EDGES_SQL = f"""
WITH c AS (SELECT id, unnest(credits) AS artist FROM ({_CREDITS_SQL}))
SELECT a.artist, b.artist, count(*) FROM c a JOIN c b ON a.id = b.id AND a.artist < b.artist GROUP BY ALL
"""
COLLABORATION_DEGREE_SQL = f"""
WITH c AS (SELECT id, unnest(credits) AS artist FROM ({_CREDITS_SQL})),
e AS ({COLLABORATION_EDGES_SQL.replace('SELECT a.artist, b.artist, count(*)', 'SELECT a.artist AS x, b.artist AS y, count(*) AS w')}),
i AS (SELECT x AS artist, w FROM e UNION ALL SELECT y, w FROM e)
SELECT v.artist, v.tracks, coalesce(d.degree, 0), coalesce(d.wd, 0)
FROM (SELECT artist, count(*) AS tracks FROM c GROUP BY artist) v
LEFT JOIN (SELECT artist, count(*) AS degree, sum(w) AS wd FROM i GROUP BY artist) d USING (artist)
"""
