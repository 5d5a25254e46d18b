"""Addresses and aliases of web pages. All pages are made up for these tests."""

from __future__ import annotations

import random
from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from slotsync.llm.url_rules import address, judge_pages, resolve

RULES = [("allow", "com/"), ("block", "net/es/")]


@pytest.mark.parametrize("first, second, link", [
    ("http://o.org/", "http://q.org/", "http://o.org"), ("http://o.org/b", "http://o.org/a/c/d", "../../b"),
    ("http://o.org/a?p=1", "http://o.org/a", "?p=1"), ("http://r.org:80/x", "http://q.org/y", "http://R.org/./x#top")])
def test_addresses_of_one_page_share_a_block(spark, first, second, link):
    html = '<link rel="canonical" href="{}">'
    pages = spark.createDataFrame([(1, first, html.format("http://bad.net/es/")), (2, second, html.format(link))], "id int, url string, html string")
    assert {r["id"]: r["verdict"] for r in judge_pages(pages, "id", "url", "html", RULES).collect()} == {1: "block", 2: "block"}


def test_links_resolve_like_the_standard_library(spark):
    bases = ["http://a.org/b/c/d?q", "http://a.org/", "http://a.org/x/"]
    links = ["g", "./g", "g/", "/g", "//h.org/g", "?y", "g?y", "#s", "../g", "../..", "../../../g", "/./g", "/../g", "g.", "..g", "./g/.", "g/../h", ".", "..", "g?y/../x"]
    rows = [(b, link) for b in bases for link in links]
    got = spark.createDataFrame(rows, "b string, l string").select("b", "l", address(resolve(F.col("b"), F.col("l")))).collect()
    for b, link, found in got:
        whole = urljoin(b, link).split("#")[0]
        assert found == (whole + "/" if whole.count("/") == 2 else whole), (b, link)


def test_random_link_graphs_match_a_search(spark):
    draw = random.Random(8)
    hosts = ["a.com", "b.net", "c.org"]
    urls = [f"http://{draw.choice(hosts)}/{draw.choice(['es/', 'en/', ''])}{i}" for i in range(60)]
    links = {i: draw.randrange(60) for i in range(60) if draw.random() < 0.6}
    pages = spark.createDataFrame([(i, u, f'<link rel="canonical" href="{urls[links[i]]}">' if i in links else None) for i, u in enumerate(urls)],
                                  "id int, url string, html string")
    near = {i: {i} for i in range(60)}
    for _ in range(60):
        for a, b in links.items():
            near[a] = near[b] = near[a] | near[b]
            for i in near[a]:
                near[i] = near[a]
    own = lambda u: "allow" if ".com/" in u else "block" if ".net/es/" in u else None
    want = {i: own(u) or min([v for j in near[i] if (v := own(urls[j]))], default="allow") for i, u in enumerate(urls)}
    assert {r["id"]: r["verdict"] for r in judge_pages(pages, "id", "url", "html", RULES).collect()} == want
