"""Hard negatives against a comparison with every row, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartlake.llm import hard_negatives
from chartlake.llm.hard_negatives import mine_hard_negatives, quantized

SCHEMA = "vec_id bigint, label int, vector array<bigint>, row string"


def expected(rows, every):
    rows = sorted((i, label, np.array(v)) for i, label, v in rows)
    found = set()
    for i, label, v in rows[:]:
        if i % every:
            continue
        scored = sorted((-int(v @ w), j, other == label) for j, other, w in rows if j != i)
        for positive, p, _ in [s for s in scored if s[2]][:5]:
            fit = [(s, j) for s, j, same in scored if not same and 50 * -positive <= 100 * -s <= 95 * -positive]
            found |= {(i, p, place, j, -positive, -s) for place, (s, j) in enumerate(fit[:3], 1)}
    return found


@pytest.mark.parametrize(("seed", "scale", "block"), [(1, 40, 4096), (2, 40, 64), (3, 3_000_000, 50), (4, 2, 4096)])
def test_against_all_rows(spark, monkeypatch, seed, scale, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", max(2, block // 8))
    monkeypatch.setattr(hard_negatives, "HELD_ANCHORS", 20)
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, 5))
    vectors = (scale * (centres[rng.integers(0, 4, 500)] + rng.normal(size=(500, 5)))).astype(int)
    vectors[50:200] = vectors[0]  # many rows tie
    rows = [(i, int(rng.integers(0, 4)), v.tolist()) for i, v in enumerate(vectors)]
    odd = [(None, 1, [1] * 5), (1000, None, [1] * 5), (1010, 1, None), (1020, 1, [9] * 4), rows[20], rows[20]]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA).repartition(3)
    got = mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(set(map(tuple, got))) > 0
    assert set(map(tuple, got)) == expected(rows, 10)


def test_few_rows_and_empty_table(spark):
    rows = [(0, 1, [10, 0], ""), (1, 1, [10, 0], ""), (2, 2, [8, 3], ""), (3, 3, [-5, 0], "")]
    df = spark.createDataFrame(rows, SCHEMA)
    assert set(map(tuple, mine_hard_negatives(df, F.col("vec_id") == 0).collect())) == {(0, 1, 1, 2, 100, 80)}
    assert mine_hard_negatives(df, F.col("vec_id") == 3).collect() == []
    assert mine_hard_negatives(df.limit(0), F.col("vec_id") == 0).collect() == []


def test_quantized_rounds_down(spark):
    rows = [([0.5, -0.001],), ([float("nan")],), ([None],), (None,)]
    got = spark.createDataFrame(rows, "e array<float>").select(quantized("e").alias("v")).collect()
    assert [r["v"] for r in got] == [[128, -1], None, None, None]
