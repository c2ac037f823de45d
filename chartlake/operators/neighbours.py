"""The nearest rows of every row by Euclidean distance, exactly and without comparing all pairs.

Planes that halve a sample of the rows divide the space into cells of about
``CELL`` rows; the sample only decides where cells end, every row lies in one.
A row is first compared with its own cell. The k-th distance found there
bounds the search: only cells whose bounding box is no farther can hold a
nearer row, and only those are searched as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.operators.topk import top_k_per_group
from chartlake.session import shared_dir

CELL = 1000
SAMPLED_PER_CELL = 32
# Distances computed at once in a task.
BLOCK = 1_000_000


def halving_planes(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The feature and the value at which each inner node of a full binary tree parts the sample.

    The children of node i are 2i + 1 (up to the value) and 2i + 2.
    """
    axis, cut = np.zeros(2 ** depth - 1, int), np.full(2 ** depth - 1, np.inf)
    parts = [sample]
    for node in range(len(axis)):
        x, parts[node] = parts[node], None
        if len(x):
            axis[node] = x.std(axis=0).argmax()
            values = x[:, axis[node]]
            below = values[values < values.max()]
            if len(below):
                cut[node] = min(np.median(values), below.max())
        right = x[:, axis[node]] > cut[node]
        parts += [x[~right], x[right]]
    return axis, cut


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances along the last axis, added up in feature order so that equal ones are equal to the last bit."""
    total = 0.0
    for i in range(a.shape[-1]):
        total = total + np.square(a[..., i] - b[..., i])
    return np.sqrt(total)


def _box_distance(x: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return _distance(x, np.clip(x, low, high))


def nearest_rows(rows: DataFrame, key: str, features: list[str], k: int, cell_rows: int = CELL) -> DataFrame:
    """(key, position, neighbor_id, distance): the ``k`` other rows nearest to each row, ties by ``key``.

    ``key`` is unique, ``features`` are doubles without nulls. Of rows with equal features
    only the first k + 1 can be anyone's neighbours, and all of them share one search.
    """
    shared_dir(rows.sparkSession)
    found = k + 1  # a row finds itself too
    points = (top_k_per_group(rows.select(key, *features), features, [F.col(key)], found, position="copy")
              .checkpoint(eager=True))
    n = points.count()
    depth = max(0, int(np.ceil(np.log2(max(n, 1) / cell_rows))))
    cells = 2 ** depth
    share = min(1.0, SAMPLED_PER_CELL * cells / max(n, 1))
    sample = points.select(*features).sample(share, seed=1).toPandas().to_numpy(float) if depth else np.empty((0, len(features)))
    axis, cut = halving_planes(sample, depth)

    @F.pandas_udf("int")
    def cell_of(vectors: pd.DataFrame) -> pd.Series:
        x = vectors.to_numpy(float)
        node = np.zeros(len(x), int)
        for _ in range(depth):
            node = 2 * node + 1 + (x[np.arange(len(x)), axis[node]] > cut[node])
        return pd.Series(node)

    def search(queries: DataFrame) -> DataFrame:
        """(query, neighbor_id, distance): up to ``found`` rows of the query's ``cell`` that are within its ``reach``."""
        held = placed.select("cell", F.lit(False).alias("asks"), key, *features, F.lit(0.0).alias("reach"))
        both = held.unionByName(queries.select("cell", F.lit(True).alias("asks"), key, *features, "reach"))
        # A number of partitions by cells: the work grows with the rows compared, not with their bytes.
        dealt = both.repartition(max(1, cells // 2), "cell").sortWithinPartitions("cell", "asks", key)
        return dealt.mapInPandas(compare, "query string, neighbor_id string, distance double")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, ids, points = None, np.empty(0, object), np.empty((0, len(features)))
        for batch in batches:
            for (cell, asks), part in batch.groupby(["cell", "asks"]):
                x = part[features].to_numpy(float)
                if cell != held:
                    held, ids, points = cell, np.empty(0, object), np.empty((0, len(features)))
                if not asks:
                    ids, points = np.append(ids, part[key].to_numpy(object)), np.append(points, x, axis=0)
                    continue
                names, reach = part[key].to_numpy(object), part["reach"].to_numpy(float)
                step = max(1, BLOCK // max(1, len(points)))
                for i in range(0, len(x), step):
                    row, col, distance = _first_within(x[i:i + step], reach[i:i + step], points, found)
                    yield pd.DataFrame({"query": names[i + row], "neighbor_id": ids[col], "distance": distance})

    placed = points.withColumn("cell", cell_of(F.struct(*features)))
    queries = placed.filter("copy = 1")
    near = search(queries.withColumn("reach", F.lit(float("inf")))).checkpoint(eager=True)
    if depth:
        low, high = _node_boxes(placed, features, depth)

        @F.pandas_udf("array<int>")
        def other_cells(vectors: pd.DataFrame, reach: pd.Series, own: pd.Series) -> pd.Series:
            x, reach, own = vectors.to_numpy(float), reach.to_numpy(float), own.to_numpy()
            open_nodes, reached = [(0, np.arange(len(x)))], [[] for _ in range(len(x))]
            while open_nodes:
                node, at = open_nodes.pop()
                at = at[_box_distance(x[at], low[node], high[node]) <= reach[at]]
                if node >= cells - 1:
                    for i in at[own[at] != node]:
                        reached[i].append(node)
                elif len(at):
                    open_nodes += [(2 * node + 1, at), (2 * node + 2, at)]
            return pd.Series(reached)

        reach = near.groupBy(F.col("query").alias(key)).agg(
            F.when(F.count("*") == found, F.max("distance")).otherwise(F.lit(float("inf"))).alias("reach"))
        asking = queries.join(reach, key).withColumn("cells", other_cells(F.struct(*features), "reach", "cell"))
        near = near.unionByName(search(asking.withColumn("cell", F.explode("cells"))))
    hits = F.array_sort(F.collect_list(F.struct("distance", "neighbor_id")))
    lists = near.groupBy(F.col("query").alias(key)).agg(F.slice(hits, 1, found).alias("hits"))
    by_vector = points.filter("copy = 1").join(lists, key).select(*features, "hits")
    others = F.slice(F.filter("hits", lambda h: h["neighbor_id"] != F.col(key)), 1, k)
    return (rows.select(key, *features).join(by_vector, features).select(key, F.posexplode(others).alias("place", "hit"))
            .select(key, (F.col("place") + 1).alias("position"), "hit.neighbor_id", "hit.distance"))


def _first_within(x: np.ndarray, reach: np.ndarray, points: np.ndarray, found: int):
    """Row, point and distance of the first ``found`` points within reach of each row of ``x``, ties by place."""
    distance = _distance(x[:, None], points[None])
    if len(points) > found and np.isinf(reach).any():
        reach = np.minimum(reach, np.partition(distance, found - 1, axis=1)[:, found - 1])
    row, col = np.nonzero(distance <= reach[:, None])
    distance = distance[row, col]
    order = np.lexsort((col, distance, row))
    first = np.arange(len(row)) - np.searchsorted(row, row) < found
    return row[order][first], col[order][first], distance[order][first]


def _node_boxes(placed: DataFrame, features: list[str], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest features of the rows below each node of the tree of cells."""
    cells = 2 ** depth
    low, high = np.full((2 * cells - 1, len(features)), np.inf), np.full((2 * cells - 1, len(features)), -np.inf)
    boxes = (placed.groupBy("cell").agg(*[F.min(c).alias(f"low_{c}") for c in features],
                                        *[F.max(c).alias(f"high_{c}") for c in features]).toPandas())
    low[boxes["cell"]] = boxes[[f"low_{c}" for c in features]]
    high[boxes["cell"]] = boxes[[f"high_{c}" for c in features]]
    for node in range(cells - 2, -1, -1):
        low[node] = np.minimum(low[2 * node + 1], low[2 * node + 2])
        high[node] = np.maximum(high[2 * node + 1], high[2 * node + 2])
    return low, high
