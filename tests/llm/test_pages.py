"""Page rendering and the url filter on pages made up for the tests."""

import numpy as np
import pytest

from chartlake.llm.html_text import extract_text, render
from chartlake.llm.url_filter import DAMPING, RULES, judge_urls, parent_steps, spread


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"),
    ("<p>one<p>two<br>three", "one\n\ntwo\nthree"),
    ("<div>a</div><div>b <b>c</b>d</div>", "a\nb cd"),
    ("<ul><li>x<li>y</ul><ol><li>1st</li><li>2nd</ol>after", "- x\n- y\n\n1. 1st\n2. 2nd\n\nafter"),
    ("<head><title>t</title><style>p{}</style></head><body>seen<script>var a='</p>'</script>"
     "<p style='display: none'>no</p><p hidden>no</p><noscript>no</noscript>", "seen"),
    ("<table><tr><th>name<th>n<tr><td>long name<td>1<tr><td>b<td>22</table>end", "name       n\nlong name  1\nb          22\n\nend"),
    ("<pre>a  b\n  c</pre>", "a  b\n  c"), ("x</b></p>y", "xy"), ("<div>" * 5000 + "deep", "deep"),
    ("<head><title>T</title><p>Hello", "Hello"), ("<head><meta charset=utf-8><title>T</title>\nHello <b>you</b>", "Hello you"),
    ("<table><tr><form><td>x<td>y</form><tr><td>z</table>", "x  y\nz"), ("<table><form><tr><td>a<td>b</form></table>", "a  b"),
    ("<table><tr>loose<td>a</table>", "loose\na"), ("<table><td>a<td>b<tr><td>c</table>", "a  b\nc"),
    ("<p>a<svg/>b<svg viewBox='0 0 1 1'/> c <svg><path/><text>no</text></svg>d", "ab c d"),
    ("Note<textarea>my text</textarea>end", "Note my text end"),
    ("Size<select><option>S<option selected>M<option>L</select>end", "Size M end"),
    ("<select><option disabled>choose<optgroup label=g><option>first<option>second</select>", "first"),
    ("<select multiple><option>one<option>two</select>", "one two"),
])
def test_visible_text(html, text):
    assert render(html) == text


def test_pages_keep_their_columns(spark):
    pages = spark.createDataFrame([(1, "<p>a", "x"), (2, None, "y")], "page_id long, html string, text string")
    assert sorted(map(tuple, extract_text(pages).collect())) == [(1, "<p>a", "a"), (2, None, "")]


def test_rules_come_before_links(spark):
    link = '<a class="x" href="https://{}/p">l</a>'
    rows = [(1, "http://WWW.Example.org/es/a?q", None), (2, "https://example.org/en/12#x", ""), (3, "http://a.org/x", link.format("good.net")),
            (4, "http://b.com/de/x", None), (5, "http://b.com/fr/x", None), (6, "http://good.net/a", link.format("next.net")),
            (7, "http://next.net", None), (8, "http://bad.net/", link.format("c.com")), (9, "http://c.com/de/", None),
            (10, "http://alone.net/", None), (11, None, None), (12, "no scheme/org", None), (13, "http://org?x", None),
            (14, "http://worse.net/", link.format("bad.net"))]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), RULES).collect()}
    assert {i: (r.rule, r.verdict) for i, r in found.items()} == {
        1: ("example.org/es/", "block"), 2: ("example.org/en/1", "block"), 3: ("org/", "allow"), 4: ("com/de/", "block"),
        5: ("com/fr/", "allow"), 6: (None, "allow"), 7: (None, "allow"), 8: (None, "block"), 9: ("com/de/", "block"),
        10: (None, "allow"), 11: (None, "allow"), 12: (None, "allow"), 13: (None, "allow"), 14: (None, "block")}
    assert (found[1].host, found[1].path) == ("www.example.org", "/es/a") and (found[13].host, found[13].path) == ("org", "")
    assert found[7].trust > 0 and found[8].distrust > 0 and (found[11].host, found[12].host) == ("", "")


def test_scores_travel_through_domains_without_pages(spark):
    rules = [("bad.net", "/b", "block"), ("good.org", "/", "allow"), ("10.9.0.1", "/b", "block")]
    rows = [(1, "http://bad.net/b", None), (2, "http://www.x.bad.net/a", None), (3, "http://a.b.c.bad.net/a", None),
            (4, "http://good.org/", '<a href="http://www.y.linked.net/">l</a>'), (5, "http://linked.net/", None),
            (6, "http://10.9.0.1/b", None), (7, "http://10.8.0.1/a", None)]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert {i: r.verdict for i, r in found.items()} == {
        1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "block", 7: "allow"}
    assert found[5].trust > 0 and found[7].distrust == 0


def test_each_step_to_a_parent_domain_is_made_once(spark):
    hosts = spark.createDataFrame([("www.x.example.com",), ("x.example.com",), ("example.com",), ("com",), ("",)], "host string")
    assert sorted(map(tuple, parent_steps(hosts).collect())) == [("www.x.example.com", "x.example.com"), ("x.example.com", "example.com")]


def test_a_blocked_page_leaves_strangers_below_the_same_suffix_alone(spark):
    rules = [("bad.co.uk", "/", "block"), ("bad.blogs.net", "/", "block")]
    rows = [(1, "http://bad.co.uk/", None), (2, "http://www.bad.co.uk/", None), (3, "http://lib.ac.co.uk/", None),
            (4, "http://shop.co.uk/", None), (5, "http://bad.blogs.net/", None)]
    rows += [(10 + i, f"http://b{i}.blogs.net/", None) for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id for r in judge_urls(pages, rules).collect() if r.verdict == "block"} == {1, 2, 5}
    assert judge_urls(pages.limit(0), rules).isEmpty()


def test_scores_are_those_of_a_dense_pagerank(spark):
    rng = np.random.default_rng(5)
    weights = rng.integers(0, 4, (12, 12)) * (rng.random((12, 12)) < 0.3)
    weights[3] = 0
    share = np.where(np.arange(12) < 3, [0.5, 1.0, 0.25] * 4, 0)
    parts = weights / np.maximum(weights.sum(1, keepdims=True), 1)
    expected = np.linalg.solve(np.eye(12) - DAMPING * parts.T, (1 - DAMPING) * share)
    edges = [(f"h{i}", f"h{j}", float(weights[i, j])) for i, j in zip(*weights.nonzero(), strict=True)]
    seeds = spark.createDataFrame([(f"h{i}", float(share[i])) for i in range(3)], "host string, share double")
    found = {r.host: r.score for r in spread(seeds, spark.createDataFrame(edges, "src string, dst string, weight double")).collect()}
    assert [found.get(f"h{i}", 0.0) for i in range(12)] == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize(("html", "text"), [
    ("a<![>b", "ab"), ("a<![foo[a]]>b", "ab"), ("a<![if !IE]>b<![endif]>c", "abc"), ("x<![CDATA[y]]>z", "xz"), ("a<![", "a<!["),
    ("<ul><li><p>a</p><li><div>b</div><li></li><li>c</ul>", "- a\n\n- b\n-\n- c"),
    ("<table><tr><td>" * 5000 + "deep", "deep"), ("<table><tr><td>a<table><tr><td>b<td>c</table><td>d</table>", "a b c  d"),
])
def test_malformed_and_nested_pages(html, text):
    assert render(html) == text


def test_one_long_cell_does_not_widen_the_others():
    rows = "".join(f"<tr><td>{i}<td>x" for i in range(10_000))
    text = render(f"<table>{rows}<tr><td>{'y' * 1_000_000}<td>z</table>")
    assert len(text) < 1_200_000 and text.startswith("0     x\n1     x\n") and text.endswith("y  z")
