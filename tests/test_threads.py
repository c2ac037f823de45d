from collections import defaultdict

import pytest

from chartlake.plans import forum
from tests.conftest import duck_rows

LINKS_SQL = """
SELECT comment_id, arg_min(post_id, (-epoch_us(fetched_at), parent_id)), arg_min(parent_id, (-epoch_us(fetched_at), parent_id))
FROM forum_comments GROUP BY comment_id
"""


def brute_force(links):
    parent = {c: p for c, _, p in links}
    post = {c: p for c, p, _ in links}
    depth, desc = {}, defaultdict(set)
    for c in parent:
        seen, cur, d, ok = set(), c, 0, None
        while True:
            p = parent.get(cur)
            d += 1
            if p is None or not (p.startswith("t1_") or p.startswith("t3_")):
                ok = False
                break
            if p.startswith("t3_"):
                ok = True
                break
            nxt = p[3:]
            if nxt not in parent or nxt in seen or nxt == c:
                if nxt in parent:
                    if nxt != c:
                        desc[nxt].add(c)
                    # walk the rest of the cycle once
                    cur2 = nxt
                    while True:
                        p2 = parent.get(cur2)
                        if not p2 or not p2.startswith("t1_") or p2[3:] not in parent:
                            break
                        cur2 = p2[3:]
                        if cur2 in seen or cur2 == nxt:
                            break
                        if cur2 != c:
                            desc[cur2].add(c)
                ok = False
                break
            seen.add(nxt)
            desc[nxt].add(c)
            cur = nxt
        depth[c] = d if ok else None
    return post, depth, desc


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_depth_and_replies_match_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    links = duck_rows(LINKS_SQL, folder)
    post, depth, desc = brute_force(links)
    got = {r["comment_id"]: (r["post_id"], r["depth"]) for r in forum.comment_thread_depth(spark, folder).collect()}
    assert got == {c: (post[c], depth[c]) for c in post}
    direct = defaultdict(int)
    for c, _, p in links:
        if p and p.startswith("t1_") and p[3:] != c:
            direct[p[3:]] += 1
    counts = {r["comment_id"]: (r["direct_replies"], r["descendants"])
              for r in forum.thread_reply_counts(spark, folder).collect()}
    assert counts == {c: (direct[c], len(desc[c] - {c})) for c in post}


def test_cycles_and_missing_parents(spark):
    from chartlake.operators.trees import resolve_chains
    rows = [("a", "t3_p"), ("b", "t1_a"), ("c", "t1_b"), ("x", "t1_y"), ("y", "t1_x"), ("z", "t1_x"),
            ("m", "t1_gone"), ("n", "t1_m"), ("q", None), ("r", "t2_a")]
    links = spark.createDataFrame(rows, "comment_id string, parent_id string")
    got = {r["comment_id"]: (r["depth"], sorted(r["ancestors"])) for r in resolve_chains(links).collect()}
    assert got == {"a": (1, []), "b": (2, ["a"]), "c": (3, ["a", "b"]), "x": (None, ["y"]), "y": (None, ["x"]),
                   "z": (None, ["x", "y"]), "m": (None, []), "n": (None, ["m"]), "q": (None, []), "r": (None, [])}
