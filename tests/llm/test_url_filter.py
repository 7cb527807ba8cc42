"""Address rules, aliases and components on a small made-up web."""

import random
from urllib.parse import urljoin, urlsplit

from pyspark.sql import functions as F

from retail_spark.llm.components import connected_components
from retail_spark.llm.url_filter import judge_pages, resolved_path

RULES = [("allow", "org", "/"), ("block", "bad.org", "/x/"), ("block", "spam.net", "/"), ("allow", "good.net", "/keep")]


def link(url):
    return f'<html><LINK href="{url}" rel="canonical"></html>'


def test_verdicts(spark):
    pages = [
        (1, "http://a.org/x", None, "allow", "org/"),
        (2, "http://www.Bad.org/x/1?q", "", "block", "bad.org/x/"),
        (3, "http://notbad.org/x/1", "", "allow", "org/"),
        (4, "https://m.shop.com/p.html#t", link("http://shop.com/q"), "block", None),
        (5, "http://shop.com/q/", '<meta http-equiv="refresh" content="0; url=http://spam.net/z">', "block", None),
        (6, "http://good.net/keep/1", link("http://spam.net/y"), "allow", "good.net/keep"),
        (7, "http://shop.com/other", link("/else"), "allow", None),
        (8, None, None, "allow", None),
        (9, "no address", link("http://spam.net/y"), "allow", None),
        (10, "http://spam.net", "", "allow", None),
        (11, "http://shop.com/moved", "", "block", None),
        (11, "http://shop.com/moved", "", "block", None),
        (12, "http://shop.com/a/copy", link("../q?from=copy"), "block", None),
    ]
    redirects = spark.createDataFrame([("http://shop.com/moved", "http://www.shop.com/p/")], "source string, target string")
    frame = spark.createDataFrame([(a, b, c, "extra") for a, b, c, *_ in pages], "page_id long, url string, html string, host string")
    rows = judge_pages(frame, RULES, redirects).collect()
    assert sorted((r.page_id, r.verdict, r.rule or "") for r in rows) == sorted((p[0], p[3], p[4] or "") for p in pages)
    parts = {r.page_id: (r.host, r.path) for r in rows}
    assert parts[2] == ("www.bad.org", "/x/1") and parts[8] == parts[9] == ("", "") and parts[10] == ("spam.net", "")
    assert judge_pages(frame.limit(0), RULES).count() == 0


def test_relative_links(spark):
    links = ["q", "./q", "../q", "../../../q", "/x/../q", "a/b/", "a/..", "?n=1", "#top", "q?next=/z/../y"]
    pairs = [(page, x) for page in ("http://a.com/b/c/d?e=/f", "http://a.com/b/", "http://a.com/p") for x in links]
    found = spark.createDataFrame(pairs, "page string, link string").select("page", "link", resolved_path(F.col("link"), F.col("page")).alias("path"))
    assert {(r.page, r.link): r.path for r in found.collect()} == {(p, x): urlsplit(urljoin(p, x)).path for p, x in pairs}


def test_components_equal_a_search(spark):
    rng = random.Random(2)
    edges = [(rng.randint(0, 150), rng.randint(0, 150)) for _ in range(90)] + [(i, i + 1) for i in range(200, 260)] + [(300, i) for i in range(301, 340)] + [(7, None)]
    parent = {x: x for e in edges if None not in e for x in e}
    for _ in parent:
        for a, b in edges[:-1]:
            parent[a] = parent[b] = min(parent[a], parent[b])
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == parent and len(found) == len(parent)
