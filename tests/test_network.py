import itertools
from collections import defaultdict

import pytest

from chartlake.operators import graph
from chartlake.plans import network
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_edges_and_degree_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert assert_same_rows(network.collaboration_edges(spark, folder), network.COLLABORATION_EDGES_SQL, folder) > 0
    assert assert_same_rows(network.collaboration_degree(spark, folder), network.COLLABORATION_DEGREE_SQL, folder) > 0


def _graph(spark, folder):
    vertices = [r["artist_id"] for r in network.credited_vertices(spark, folder).collect()]
    edges = [(r["artist_a"], r["artist_b"], r["shared_tracks"])
             for r in network.collaboration_edges(spark, folder).collect()]
    return vertices, edges


def test_components_match_union_find(spark, odd):
    vertices, edges = _graph(spark, odd)
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b, _ in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in vertices:
        members[find(v)].append(v)
    want = {v: (min(ms), len(ms)) for ms in members.values() for v in ms}
    got = {r["artist_id"]: (r["component"], r["size"])
           for r in network.collaboration_components(spark, odd).collect()}
    assert got == want


def test_pagerank_is_the_fixed_point(spark, odd):
    vertices, edges = _graph(spark, odd)
    n = len(vertices)
    nbrs = defaultdict(list)
    for a, b, w in edges:
        nbrs[a].append((b, w))
        nbrs[b].append((a, w))
    wsum = {v: sum(w for _, w in nbrs[v]) for v in vertices}
    r = {v: 1.0 / n for v in vertices}
    for _ in range(1000):
        dangling = sum(r[z] for z in vertices if wsum[z] == 0)
        nxt = {v: 0.15 / n + 0.85 * dangling / n for v in vertices}
        for u in vertices:
            for v, w in nbrs[u]:
                nxt[v] += 0.85 * r[u] * w / wsum[u]
        r = nxt
    got = {row["artist_id"]: row["score"] for row in network.artist_pagerank(spark, odd).collect()}
    assert set(got) == set(r)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert all(abs(got[v] - r[v]) <= 1e-6 * r[v] for v in r)


def test_triangles_match_brute_force(spark, odd):
    vertices, edges = _graph(spark, odd)
    adj = defaultdict(set)
    for a, b, _ in edges:
        adj[a].add(b)
        adj[b].add(a)
    want = {v: sum(1 for x, y in itertools.combinations(sorted(adj[v]), 2) if y in adj[x]) for v in vertices}
    got = {r["artist_id"]: r["triangles"] for r in network.collaboration_triangles(spark, odd).collect()}
    assert got == want


def test_triangle_on_built_graph(spark):
    from chartlake.operators.graph import triangle_counts
    v = spark.createDataFrame([("a",), ("b",), ("c",), ("d",), ("e",)], "id string")
    e = spark.createDataFrame([("a", "b"), ("a", "c"), ("b", "c"), ("c", "d"), ("b", "d")], "src string, dst string")
    got = {r["id"]: r["triangles"] for r in triangle_counts(v, e).collect()}
    assert got == {"a": 1, "b": 2, "c": 2, "d": 1, "e": 0}


def test_pagerank_sends_no_scores_through_broadcasts(spark, monkeypatch):
    plans, persist = [], graph._persist_round

    def watched(df):
        out = persist(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return out

    monkeypatch.setattr(graph, "_persist_round", watched)
    vertices = spark.createDataFrame([("a",), ("b",), ("c",)], "id string")
    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 2)], "src string, dst string, w long")
    assert graph.weighted_pagerank(vertices, edges, tol=1e-2).count() == 3
    assert len(plans) > 3 and not any("Broadcast" in plan for plan in plans)
