"""Open crawl requests against their DuckDB statement, and the numbering they rest on."""

import pytest

from chartlake.operators.batches import id_batches, numbered_in_order
from chartlake.plans.backlog import CRAWL_BACKLOG_SQL, crawl_backlog
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_backlog_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same_rows(crawl_backlog(spark, root), CRAWL_BACKLOG_SQL, root)


def test_rows_are_numbered_across_ranges(spark):
    rows = spark.range(1000).selectExpr("(id * 7919) % 1000 as key", "'x' as more").repartition(5)
    assert all(r.key == r.place for r in numbered_in_order(rows, ["key"], "place").collect())
    assert numbered_in_order(rows.limit(0), ["key"], "place").isEmpty()


def test_only_the_last_batch_is_partly_filled(spark):
    ids = spark.createDataFrame([("b",), ("a",), ("a",), (None,), ("B",), ("c",), ("d",)], "id string")
    assert sorted(map(tuple, id_batches(ids, 2).collect())) == [(1, ["B", "a"]), (2, ["b", "c"]), (3, ["d"])]
