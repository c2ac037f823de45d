import math
import re
from collections import Counter

import pytest

from chartlake.functions.text import STOP_WORDS
from chartlake.plans import approx, forum, words

SPACE = re.compile(r"[\s\x1c-\x1f\x85   -     　]+")


def python_tokens(text):
    return [t for t in SPACE.split(text.lower()) if t]


def true_counts(spark, folder, texts):
    c = Counter()
    for t in texts:
        if t is not None:
            c.update(w for w in python_tokens(t) if w not in STOP_WORDS)
    return c


def expected_top(counter, k=100):
    return sorted(counter.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:k]


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_comment_words_match_python(spark, request, which):
    folder = request.getfixturevalue(which)
    bodies = [r["body"] for r in forum.forum_comments_load(spark, folder).collect()]
    want = expected_top(true_counts(spark, folder, bodies))
    got = [(r["word"], r["count"]) for r in words.comment_word_frequencies(spark, folder).orderBy("position").collect()]
    assert got == want


def test_post_words_match_python(spark, sf):
    rows = forum.forum_posts_load(spark, sf).collect()
    want = expected_top(true_counts(spark, sf, [r["title"] for r in rows] + [r["body"] for r in rows]))
    got = [(r["word"], r["count"]) for r in words.post_word_frequencies(spark, sf).orderBy("position").collect()]
    assert got == want


def test_approx_top_words_within_bounds(spark, sf):
    bodies = [r["body"] for r in forum.forum_comments_load(spark, sf).collect()]
    truth = true_counts(spark, sf, bodies)
    got = {r["word"]: r["est_count"] for r in words.approx_top_words(spark, sf).collect()}
    assert len(got) == min(100, len(truth))
    assert all(abs(est - truth[w]) <= 0.02 * truth[w] for w, est in got.items())
    hundredth = sorted(truth.values(), reverse=True)[min(99, len(truth) - 1)]
    assert all(w in got for w, c in truth.items() if c >= 1.05 * hundredth)


@pytest.mark.parametrize("capacity", [120, 1000])
def test_top_words_are_right_for_more_words_than_a_summary_holds(spark, tmp_path, capacity):
    import datetime as dt

    from tests.builders import write_landed
    day, at = dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 1)
    # Made-up comments: a hundred and fifty words of falling frequency among thousands that occur once.
    bodies = [" ".join([f"top{j}" for j in range(150) if i % (j + 2) == 0] + [f"rare{i}x{j}" for j in range(10)]) for i in range(3000)]
    write_landed(spark, str(tmp_path), "forum_comments", [
        dict(comment_id=f"c{i}", post_id="p", parent_id="t3_p", listing="hot", body=b, score=1, created=1.0, land_date=day,
             fetched_at=at) for i, b in enumerate(bodies)])
    got = [(r["word"], r["est_count"]) for r in words.approx_top_words(spark, str(tmp_path), capacity=capacity).orderBy("position").collect()]
    assert got == expected_top(true_counts(spark, None, bodies))


def test_misra_gries_summary_bounds_error():
    import pandas as pd
    # A made-up stream with one frequent word and many rare ones.
    stream = ["hot"] * 500 + [f"w{i}" for i in range(300)] + ["warm"] * 120
    batches = [pd.DataFrame({"word": stream[i:i + 97]}) for i in range(0, len(stream), 97)]
    out = next(words._frequent_items(iter(batches), capacity=50))
    est = dict(zip(out["word"], out["count"]))
    n = len(stream)
    assert 500 - n / 51 <= est["hot"] <= 500
    assert 120 - n / 51 <= est.get("warm", 0) <= 120


def test_artist_mentions_on_built_rows(spark, tmp_path):
    from tests.builders import write_landed
    import datetime as dt
    folder = str(tmp_path)
    day, at = dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 1)
    artist = dict(id="a1", name="Big  Bang!", genres=["k-pop"], popularity=1, followers={"href": None, "total": 1},
                  images=[], href="h", type="artist", uri="u", external_urls={"spotify": "s"}, query_genre="k-pop",
                  land_date=day, fetched_at=at)
    # Made-up comments for the test.
    bodies = ["big bang big bang bang", "BIG-BANG? no: big bangs", "nothing here", None]
    comments = [dict(comment_id=f"c{i}", post_id="p", parent_id="t3_p", listing="hot", body=b, score=1,
                     created=1.0, land_date=day, fetched_at=at) for i, b in enumerate(bodies)]
    write_landed(spark, folder, "artist_docs", [artist])
    write_landed(spark, folder, "forum_comments", comments)
    got = [(r["artist_id"], r["name"], r["comments"], r["mentions"]) for r in words.artist_mentions(spark, folder).collect()]
    assert got == [("a1", "Big  Bang!", 1, 2)]


def test_approx_distinct_and_quantiles(spark, sf):
    from chartlake.plans.charts import country_weekly_chart_load
    rows = country_weekly_chart_load(spark, sf).collect()
    by_country = {}
    for r in rows:
        by_country.setdefault(r["country_code"], []).append(r)
    distinct = {r["country_code"]: r["approx_tracks"] for r in approx.approx_distinct_tracks_by_country(spark, sf).collect()}
    for c, rs in by_country.items():
        exact = len({r["track_id"] for r in rs if r["track_id"] is not None})
        assert (distinct[c] == exact) if exact < 100 else abs(distinct[c] - exact) <= 0.05 * exact
    quant = {r["country_code"]: r for r in approx.approx_stream_quantiles(spark, sf).collect()}
    for c, rs in by_country.items():
        vals = sorted(r["streams"] for r in rs if r["streams"] is not None)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            exact = vals[math.ceil(q * len(vals)) - 1]
            assert quant[c]["rows"] == len(vals)
            assert abs(quant[c][col] - exact) <= 0.02 * exact
