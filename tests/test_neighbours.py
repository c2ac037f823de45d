import math
import random

from chartlake.operators.neighbours import nearest_rows


def test_nearest_rows_are_exact_across_cells_and_among_copies(spark):
    rnd = random.Random(5)
    # Made-up points: equal in the first feature, in tight and loose groups, some of them copies and ties.
    points = [(0.5, rnd.gauss(g, 0.05 * g), round(rnd.random(), 1)) for g in range(4) for _ in range(60)]
    points += [points[0]] * 20 + [(0.5, float(i), 9.0) for i in range(10)]
    rows = [(f"p{i:03d}", *p) for i, p in enumerate(points)]
    df = spark.createDataFrame(rows, "id string, a double, b double, c double")
    got = {}
    for r in nearest_rows(df, "id", ["a", "b", "c"], 3, cell_rows=20).collect():
        got.setdefault(r["id"], {})[r["position"]] = (r["distance"], r["neighbor_id"])
    for name, *p in rows:
        distance = lambda q: math.sqrt(sum((x - y) * (x - y) for x, y in zip(p, q)))
        want = sorted((distance(q), other) for other, *q in rows if other != name)[:3]
        assert got[name] == dict(enumerate(want, 1))


def test_nearest_rows_of_few(spark):
    schema = "id string, a double"
    assert nearest_rows(spark.createDataFrame([], schema), "id", ["a"], 2).count() == 0
    two = spark.createDataFrame([("x", 1.0), ("y", 4.0)], schema)
    assert sorted(map(tuple, nearest_rows(two, "id", ["a"], 2).collect())) == [("x", 1, "y", 3.0), ("y", 1, "x", 3.0)]
