"""The load of all forum batches against the table functions and a DuckDB statement of its report."""

import datetime as dt

import pytest

from chartlake.plans import forum
from chartlake.plans.forum_refresh import FORUM_REFRESH_SQL, refresh_forum
from chartlake.schemas import LANDED
from chartlake.sinks.tables import read_version
from chartlake.sources.landed import read_landed
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_report_and_tables(spark, tmp_path, request, which):
    root = request.getfixturevalue(which)
    landed = [read_landed(spark, root, t) for t in ("forum_posts", "forum_comments")]
    report = refresh_forum(spark, *landed, f"{tmp_path}/landing", f"{tmp_path}/tables")
    assert assert_same_rows(report, FORUM_REFRESH_SQL, root) > 0
    for name, load in (("posts", forum.forum_posts_load), ("comments", forum.forum_comments_load)):
        table, expected = read_version(spark, f"{tmp_path}/tables/{name}"), load(spark, root)
        assert table.columns == expected.columns
        assert table.exceptAll(expected).isEmpty() and expected.exceptAll(table).isEmpty()


def test_only_accepted_batches_change_the_table(spark, tmp_path):
    day, at = dt.date(2024, 1, 1), dt.datetime(2024, 1, 1)

    def comment(listing, day_, body="made up"):
        return ("c", "p", "t3_p", listing, body, 1, 0.0, day + dt.timedelta(day_), at)

    rows = [comment("hot", 0), comment("new", 0), comment("new", 0), comment("rising", 0), comment("rising", 0),
            comment("top", 0, "[deleted]"), comment("hot", 1), comment("hot", 1)]
    comments = spark.createDataFrame(rows, LANDED["forum_comments"])
    posts = spark.createDataFrame([], LANDED["forum_posts"])
    report = refresh_forum(spark, posts, comments, f"{tmp_path}/landing", f"{tmp_path}/tables")
    assert {(r.land_date.day, r.listing): tuple(r)[3:] for r in report.collect()} == {
        (1, "hot"): (1, 0, 0, 1), (1, "new"): (2, 0, 1, 2), (1, "top"): (1, 1, 0, 2), (1, "rising"): (2, 2, 0, 2),
        (2, "hot"): (2, 0, 2, 2)}
