"""Whitening against numpy on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartlake.llm import whitening
from chartlake.llm.whitening import fixed_point, whiten


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>, component string")


@pytest.mark.parametrize("entries", [whitening.BLOCK_ENTRIES, 200])
def test_against_numpy(spark, monkeypatch, entries):
    monkeypatch.setattr(whitening, "BLOCK_ENTRIES", entries)
    rng = np.random.default_rng(3)
    data = (rng.normal(size=(700, 6)) @ rng.normal(size=(6, 6)) * 40).astype(int) + 1_000_000
    data[100:400] = data[0]  # a third and more of all rows repeat one vector
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)] + [(5, data[7].tolist(), "x"), (None, data[8].tolist(), "x"),
                                                                (900, None, "x"), (901, [1, 2], "x")]
    got = whiten(table(spark, rows), 4).toPandas()
    assert len(got) == 702 * 4 and not got.vec_id.isin([900, 901]).any()
    fit = np.unique(data, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = (n * fit - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    want = (n * data - sums) / n @ vectors[:, :4] / np.sqrt(values[:4])
    once = got[got.vec_id.notna() & (got.vec_id != 5)].sort_values(["vec_id", "component"])
    found = once.whitened.to_numpy().reshape(-1, 4)
    want = np.delete(want, 5, 0)
    assert np.allclose(found * np.sign((found * want).sum(0)), want, atol=1e-9)
    assert (once.deviation.to_numpy()[::4] == np.delete(((n * data - sums) ** 2).sum(1), 5)).all()
    assert (got.n == n).all() and got.identity_error.iloc[0] < 1e-9
    assert np.allclose(once.explained.to_numpy()[:4], values[:4] / values.sum())


def test_flat_components_and_empty_tables(spark):
    flat = whiten(table(spark, [(1, [3, 5], ""), (2, [4, 5], ""), (3, [4, 5], "")])).orderBy("vec_id", "component").collect()
    assert [r["whitened"] is None for r in flat] == [False, True] * 3
    assert [r["deviation"] for r in flat] == [1] * 6
    alone = whiten(table(spark, [(1, [7, 7], "")])).collect()
    assert [(r["whitened"], r["explained"], r["deviation"]) for r in alone] == [(None, 0.0, 0)] * 2
    for rows in ([], [(1, None, ""), (2, [], "")]):
        assert whiten(table(spark, rows)).collect() == []


def test_fixed_point_leaves_out_what_is_not_finite(spark):
    rows = [([0.5, -0.01],), ([float("nan"), 1.0],), ([float("inf"), 1.0],), ([None, 1.0],), ([1e300, 0.0],), (None,)]
    got = spark.createDataFrame(rows, "e array<float>").select(fixed_point(F.col("e")).alias("v")).collect()
    assert [r["v"] for r in got] == [[1_000_032, 999_999]] + [None] * 5
