import pytest

from chartlake.plans import forum
from tests.conftest import assert_same_rows

CASES = [
    (forum.forum_posts_load, forum.FORUM_POSTS_SQL),
    (forum.forum_posts_true_upsert, forum.FORUM_POSTS_TRUE_UPSERT_SQL),
    (forum.forum_comments_load, forum.FORUM_COMMENTS_SQL),
    (forum.comment_count_reconciliation, forum.COMMENT_COUNT_RECONCILIATION_SQL),
    (forum.post_score_trajectory, forum.POST_SCORE_TRAJECTORY_SQL),
    (forum.forum_activity_by_day, forum.FORUM_ACTIVITY_BY_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda c: getattr(c, "__name__", "sql"))
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_forum_job_matches_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, folder), sql, folder) > 0
