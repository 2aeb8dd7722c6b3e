"""Web address filters: rules against a plain reading, templates on small made-up sites."""

import itertools

import pytest

from shelfprice.llm import url_filter

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
         ("org", "/fr/", "allow"), ("shop.org", "", "block"), ("b.org", "/fr/", "block")]
SCHEMA = "page_id long, url string, host long, template string, bad int"


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(RULES, "host string, path string, verdict string")


def judge(spark, rules, urls):
    pages = spark.createDataFrame([(i, u, 1, "x", 2) for i, u in enumerate(urls)], SCHEMA)
    return {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}


def plain_parts(url):
    """Host and path of an address, found step by step."""
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    rest = rest[:min((rest.find(c) for c in "?#" if c in rest), default=len(rest))]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if c.isascii() else c for c in host), slash + path


def test_longest_rule_wins(spark, rules):
    hosts = ["example.net", "A.EXAMPLE.net", "example.com", "badexample.com", "x.b.org", "org", "shop.org", "É.net"]
    paths = ["", "/", "/en/1", "/de/?q=/en/", "/de#x", "/fr/a b", "?u=http://example.com/de/", "#/en/", "/en", "/a\nb"]
    urls = [None, "", "no address", "://", "a://", *(f"https://{h}{p}" for h, p in itertools.product(hosts, paths))]
    got = judge(spark, rules, urls)
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        host, path = plain_parts(url)
        fits = [(len(h + p), h + p, v) for h, p, v in RULES
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, None))
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if rule else got[i].verdict in ("allow", "block")


def test_templates_spread_what_is_known(spark):
    # made-up site: casino articles are bad wherever a rule knows them, news articles are good
    rules = spark.createDataFrame([("a.example", "/casino/1", "block"), ("a.example", "/promo/1", "block"),
                                   ("a.example", "/news/1", "allow")], "host string, path string, verdict string")
    sections = ["casino", "promo", "news", "about"]
    urls = [f"http://a.example/{s}/{i}/view" for s in sections for i in range(100, 300)]
    urls += [f"http://b.example/casino/{i}/view" for i in range(20)]
    got = judge(spark, rules, urls)
    seen = {(r.host, r.path.split("/")[1]): (r.template, r.verdict) for r in got.values() if not r.rule}
    assert seen == {("a.example", "casino"): ("/casino|promo/*/view", "block"),
                    ("a.example", "promo"): ("/casino|promo/*/view", "block"),
                    ("a.example", "news"): ("/news/*/view", "allow"),
                    ("a.example", "about"): ("/about/*/view", "allow"),
                    ("b.example", "casino"): ("/casino/*/view", "allow")}


def test_long_paths_and_empty_tables(spark, rules):
    got = judge(spark, rules, ["http://a.example/" + "x/" * 5_000] * 6)
    assert got[0].template.count("/x") > url_filter.LEVELS and got[0].verdict == "allow"
    assert judge(spark, rules, []) == {}
    assert judge(spark, rules.limit(0), ["http://example.net/en/1"])[0].verdict == "allow"
