"""Verdicts of url rules against a plain search through all rules."""

from __future__ import annotations

import random
import re

from kpiforge.llm.url_rules import judge_urls

RULES = "host string, path string, verdict string"


def _plain(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fitting = [
        (len(h) + len(p), len(h), h + p, verdict) for h, p, verdict in rules
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    best = max(fitting, default=(0, 0, None, "allow"))
    return host, path, *best[2:]


def test_verdicts_equal_a_search_through_all_rules(spark):
    rng = random.Random(5)
    labels, steps = ["a", "b", "ab", "é", "net", "b-a"], ["", "/", "/a", "/a/", "/a/b", "/ab/b/a", "/é/x"]
    hosts = [".".join(rng.choices(labels, k=rng.randint(1, 4))) for _ in range(60)]
    urls = [f"{rng.choice(['http', 'x'])}://{rng.choice(hosts)}{rng.choice(steps)}{rng.choice(['', '?q=/a', '#a/b'])}" for _ in range(1500)]
    # One busy host, and odd urls made up for the test.
    urls += [f"http://www.net/a/{i % 300}" for i in range(900)]
    urls += [None, "", "a/b", "://", "http://", "HTTP://A.NET/A", "http://a.net.", "http://a.net\0/a", "http://net/a\0b", "http://x.a://b/a", "http://a/" + "x" * 50_000]
    rules = list({(h, p): (h, p, rng.choice(["allow", "block"])) for h, p in
                  [("net", "/"), ("", ""), ("net", "/a\0"), *((rng.choice(hosts), rng.choice(steps)) for _ in range(80))]}.values())
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, rule string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, spark.createDataFrame(rules, RULES)).collect()}
    assert got == {i: _plain(u, rules) for i, u in enumerate(urls)}


def test_repeated_rows_rules_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.b/c"), (1, "http://a.b/c"), (None, None)], "page_id long, url string")
    rules = spark.createDataFrame([("b", None, "allow"), ("B", "", "block"), (None, "/x", "allow")], RULES)
    rows = sorted(map(tuple, judge_urls(pages, rules).collect()), key=str)
    assert rows == [(1, "a.b", "/c", "b", "block"), (1, "a.b", "/c", "b", "block"), (None, "", "", None, "allow")]
    assert judge_urls(pages, rules.limit(0), default="block").where("verdict = 'block' and rule is null").count() == 3
    assert judge_urls(pages.limit(0), rules).count() == 0
