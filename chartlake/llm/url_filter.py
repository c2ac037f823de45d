"""URL filter by rules and, where no rule fits, by trust that travels along links.

Hosts are nodes; links between pages are edges between their hosts, and a host and
its parent domain vouch for each other. Trust starts at hosts with allowed pages and
follows links; distrust starts at hosts with blocked pages and goes against links,
to those who link there. A host is blocked when its distrust is more than its trust and
no mere trace of what a host with only blocked pages starts with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.tables import read_table, save

#: (host, path, verdict): a rule fits the host and its subdomains if the url's path starts with the rule's.
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]
#: Share of a host's score that it passes on in a round.
DAMPING = 0.85
#: Scores have settled when their sum grows by no more than this part of it.
SETTLED = 1e-4
#: Rounds between two written tables, which keep the plans short.
WRITTEN = 8
#: Times its trust that a host's distrust has to exceed for a block.
LIMIT = 1.0
#: Least distrust for a block, as a part of what a host with only blocked pages starts with.
LEAST = 0.1
#: Second labels below which anyone can register a domain, as in co.uk, when a country's two letters follow.
PUBLIC_SECOND = ["ac", "co", "com", "edu", "go", "gob", "gov", "gv", "ltd", "ne", "net", "nom", "or", "org", "plc", "sch"]
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?([a-z][a-z0-9+.-]*://[^"'\s>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty for null and for urls without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(_lower(host), F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as a struct of its text and verdict, or null."""
    fits = [F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for h, p, v in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string, verdict:string>"))


def parent_steps(hosts: DataFrame) -> DataFrame:
    """(src, dst) once for each step from a ``host`` up to the domain that its owner registered.

    Public suffixes vouch for nobody, and numeric addresses have no parents.
    """
    labels = F.split("host", r"\.")
    public = (F.length(F.element_at("labels", -1)) == 2) & F.element_at("labels", -2).isin(PUBLIC_SECOND)
    own = F.when(public, 3).otherwise(2)
    above = lambda n: F.array_join(F.slice("labels", F.col("up") + n, F.size("labels")), ".")
    return (hosts.filter(~F.col("host").rlike(r"^[0-9.]+(:[0-9]*)?$")).select(labels.alias("labels")).filter("size(labels) > 1")
            .withColumn("steps", F.size("labels") - own).filter("steps > 0")
            .select("labels", F.explode(F.sequence(F.lit(1), F.col("steps"))).alias("up"))
            .select(above(0).alias("src"), above(1).alias("dst")).filter(F.col("dst").rlike(r".\..")).distinct())


def host_edges(pages: DataFrame) -> DataFrame:
    """(src, dst, weight) of links between different hosts and of the steps between all hosts and their parent domains.

    ``pages`` has host and html.
    """
    links = pages.select("host", F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))).alias("url"))
    linked = save(links.select(F.col("host").alias("src"), host_and_path(F.col("url"))[0].alias("dst"))
                  .groupBy("src", "dst").agg(F.count("*").cast("double").alias("weight")), "host-links")
    parent = save(parent_steps(pages.select("host").union(linked.select("dst")).distinct()), "parent-domains")
    both = parent.union(parent.select("dst", "src")).withColumn("weight", F.lit(1.0))
    return linked.union(both).filter("src != dst and src != '' and dst != ''").groupBy("src", "dst").agg(
        F.sum("weight").alias("weight"))


def spread(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Personalised PageRank (host, score): ``seeds`` (host, share) send scores along ``edges`` (src, dst, weight).

    Every seed starts with its share times ``1 - DAMPING``, however many there are. Scores only grow from round to
    round, so their sum tells when they have settled. What reaches a host without edges ends there.
    """
    total = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    steps = save(edges.join(total, "src").select(F.col("src").alias("host"), "dst", (F.col("weight") / F.col("total")).alias("part")), "steps")
    start = save(seeds.select("host", (F.col("share") * (1 - DAMPING)).alias("score")), "seeds")
    if steps.isEmpty() or start.isEmpty():
        return start
    score, before = start, 0.0
    while True:
        for _ in range(WRITTEN):
            passed = score.join(steps, "host").select(F.col("dst").alias("host"), (F.col("score") * F.col("part") * DAMPING).alias("score"))
            score = start.union(passed).groupBy("host").agg(F.sum("score").alias("score"))
        score = save(score, "scores")
        now = score.agg(F.sum("score")).first()[0]
        if now - before <= SETTLED * now:
            return score
        before = now


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust) of each row of ``pages`` (page_id, url, html).

    Hosts that neither trust nor distrust reaches are allowed, as are urls without a host. Null html has no links,
    rows that repeat a page_id are judged one by one, and an empty table gives an empty one.
    """
    host, path = host_and_path(F.col("url"))
    placed = pages.select("page_id", "html", host.alias("host"), path.alias("path"))
    ruled = placed.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    edges = save(host_edges(placed), "host-edges")
    counts = save(ruled.filter("host != ''").groupBy("host").agg(
        F.count("*").alias("n"), *[F.count_if(F.col("fit.verdict") == v).alias(v) for v in ("allow", "block")]), "host-rules")
    share = lambda verdict: counts.filter(F.col(verdict) > 0).select("host", (F.col(verdict) / F.col("n")).alias("share"))
    trust = spread(share("allow"), edges).withColumnRenamed("score", "trust")
    against = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    distrust = spread(share("block"), against).withColumnRenamed("score", "distrust")
    scores = save(trust.join(distrust, "host", "full"), "host-scores")
    known = [F.coalesce(c, F.lit(0.0)).alias(c) for c in ("trust", "distrust")]
    distrusted = F.col("distrust") > F.greatest(LIMIT * F.coalesce("trust", F.lit(0.0)), F.lit(LEAST * (1 - DAMPING)))
    by_host = F.when(distrusted, "block").otherwise("allow")
    return ruled.drop("html").join(scores, "host", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", by_host).alias("verdict"), *known)


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on the url of every page."""
    return judge_urls(read_table(spark, root, "pages"), RULES)
