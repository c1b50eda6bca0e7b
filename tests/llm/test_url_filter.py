from __future__ import annotations

import random
import re

from wellspring.llm.url_filter import judge_urls

RULES = ["allow org/", "block bad.org/x/", "block com/ads/", "allow com/", "block bad.org/x/y/z", "allow bad.org/x/y"]


def _expected(url):
    """(host, path, rule, verdict) by trying all rules."""
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fitting = []
    for rule in RULES:
        verdict, place = rule.split(" ")
        h, _, p = place.partition("/")
        if (host == h or host.endswith("." + h)) and path.startswith("/" + p):
            fitting.append((len(place), place, verdict))
    return (host, path, *(max(fitting)[1:] if fitting else (None, None)))


def test_rules(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://Bad.ORG/x/1", "http://a.bad.org/x/y/zz?q", "http://bad.org/x/y#t", "http://bad.org"]
    urls += ["http://verybad.org/x/", "a://b://c.org/", "http://x.COM/ads/é\n1", "http://x.com?/ads/", "http://É.com/ads", "http://org/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls * 2)], "page_id long, url string, verdict string")
    for r in judge_urls(pages, RULES).collect():
        host, path, rule, verdict = _expected(urls[r["page_id"] % len(urls)])
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == verdict if rule else r["verdict"] in ("allow", "block")
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_templates_carry_verdicts_to_other_pages(spark):
    rng = random.Random(2)
    rows = []
    for host in ("a.com", "b.com", "c.net"):
        for section in ("ads", "news", "blog"):
            rows += [f"http://{host}/{section}/{rng.randrange(10**6)}/p" for _ in range(60)]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    for r in judge_urls(pages, RULES).collect():
        assert r["verdict"] == ("block" if r["path"].startswith("/ads/") else "allow"), r
        assert r["template"].endswith("/*/*") or r["template"].endswith("/*/p"), r


def test_templates_reach_to_any_depth(spark):
    top = "/".join("abcdefghijkl")
    rules = [f"block one.com/{top}/ads/", f"allow one.com/{top}/news/"]
    urls = [f"http://{host}/{top}/{part}/{n}" for host in ("one.com", "two.com") for part in ("ads", "news") for n in range(20)]
    urls += ["http://three.com/" + "/".join(map(str, range(300)))]
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert len(got) == len(urls)
    for r in (r for r in got if r["page_id"] < 80):
        part = "ads" if "/ads/" in r["path"] else "news"
        assert (r["verdict"], r["template"]) == ("block" if part == "ads" else "allow", f"/{top}/{part}/*"), r
