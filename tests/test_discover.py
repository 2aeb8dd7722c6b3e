"""Sitemap parsing, URL selection and page pairing."""

import os

from pyspark.sql import functions as F

from shelfprice.operators import discover as D

BASE = "https://shop.example"


def stored(spark, name):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet"))


def rules_df(spark):
    return stored(spark, "category_rules")


def terms_df(spark):
    return stored(spark, "blocked_terms")


def test_repeated_patterns_give_the_same_answer_at_every_table_size(spark):
    urls = spark.createDataFrame([(1, "https://shop.example/sal_fino/p"), (2, "https://shop.example/cha/p")],
                                 "doc_id long, url string")
    rules = spark.createDataFrame([(5, "sal", "E"), (1, "sal", "A"), (3, "sal", "C"), (2, "fino", "B")],
                                  "priority int, pattern string, category string")
    small, large = (sorted(D.classify_urls(urls, rules, max_inline=n).collect()) for n in (256, 0))
    assert small == large and [(r.doc_id, r.category, r.priority) for r in small] == [(1, "A", 1)]
    terms = spark.createDataFrame([("cha",), ("cha",)], "term string")
    assert [r.doc_id for r in D.exclude_blocked_urls(urls, terms, max_inline=0).collect()] == [1]


def docs_df(spark, xmls):
    return spark.createDataFrame([(i + 1, "s1", f"{BASE}/d{i + 1}.xml", x) for i, x in enumerate(xmls)],
                                 "doc_id long, store string, url string, xml string")


def urlset(paths, ns='xmlns="http://www.sitemaps.org/schemas/sitemap/0.9"'):
    return f"<urlset {ns}>" + "".join(f"<url><loc>{BASE}{p}</loc></url>" for p in paths) + "</urlset>"


def test_ampersands_and_ends_of_sitemaps(spark):
    # made-up documents, some damaged on purpose
    def one(loc, after=""):
        return f"<urlset><url><loc>{loc}</loc></url></urlset>{after}"

    want = {one("u?a=1&sku=7"): "u?a=1&sku=7", one("u?a=1&sku;x=2&nbsp;"): "u?a=1&sku;x=2&nbsp;",
            one("u?a&amp;b&#65;&#x42;&lt;"): "u?a&bAB<", one("<![CDATA[u?a=1&b=2&amp;c]]>"): "u?a=1&b=2&amp;c",
            one("<![CDATA[u?a&b]]>&amp;c&d"): "u?a&b&c&d", one("u", "\n<!-- end --> <?x y?>\n"): "u",
            one("u", "<x/>"): None, one("u", " text"): None, one("u")[:-9]: None, one("u") + one("u"): None}
    got = {r.doc_id: r.url for r in D.sitemap_urls(docs_df(spark, list(want))).collect()}
    assert got == {i: u for i, u in enumerate(want.values(), 1) if u}


# Paths and the category they get; None means the URL is not selected.
SELECTION = [
    ("/arroz_branco_5kg/p", "Arroz"), ("/FEIJAO_PRETO_1KG/p", "Feijão"), ("/promo/sal_refinado_1kg", "Sal"),
    ("/sal_refinado_e_arroz_integral/p", "Arroz"), ("/arroz_branco_5kg", None),
    ("/oleo_de_soja_pet_900ml/p", None), ("/macarrao_de_semola_rigatoni_500g/p", None),
    ("/cafe_moido_embalagem_500g/p", None), ("/arroz-branco-5kg/p", None),
]


def test_url_selection(spark):
    docs = docs_df(spark, [urlset([p for p, _ in SELECTION])])
    sel = D.selected_urls(docs, rules_df(spark), terms_df(spark))
    got = {r.url: r.category for r in sel.collect()}
    assert got == {BASE + p: c for p, c in SELECTION if c}


def test_large_rule_tables_use_the_shuffled_join_with_equal_results(spark):
    docs = docs_df(spark, [urlset([p for p, _ in SELECTION] + ["/sal_iodado/p?x=1&amp;y=2"])])
    urls = D.filter_product_urls(D.sitemap_urls(docs))
    inline = D.exclude_blocked_urls(urls, terms_df(spark))
    joined = D.exclude_blocked_urls(urls, terms_df(spark), max_inline=0)
    assert sorted(inline.collect()) == sorted(joined.collect())
    a = D.classify_urls(inline, rules_df(spark)).collect()
    b = D.classify_urls(inline, rules_df(spark), max_inline=0).collect()
    assert sorted(a) == sorted(b) and len(a) == 5


def test_sitemap_forms(spark):
    docs = docs_df(spark, [
        # prefixed namespace, padded locations, an unescaped query string
        '<?xml version="1.0"?><s:urlset xmlns:s="http://x"><s:url><s:loc>\n  https://a/1/p </s:loc></s:url>'
        '<s:url><s:loc>https://a/2/p?sc=1&sku=2</s:loc></s:url></s:urlset>',
        # truncated body
        '<urlset xmlns="http://x"><url><loc>https://a/3/p</loc></url><url><loc>https://a/4',
        None,
        '<sm:sitemapindex xmlns:sm="http://x"><sm:sitemap><sm:loc>https://a/p-product-0.xml</sm:loc></sm:sitemap>'
        '<sm:sitemap><sm:loc>https://a/p-Product-1.xml</sm:loc></sm:sitemap>'
        '<sm:sitemap><sm:loc>https://a/p-brand-0.xml</sm:loc></sm:sitemap></sm:sitemapindex>',
        urlset(["/x/p", "/x/p"], ns=""),
    ])
    urls = sorted((r.doc_id, r.position, r.url) for r in D.sitemap_urls(docs).collect())
    assert urls == [(1, 1, "https://a/1/p"), (1, 2, "https://a/2/p?sc=1&sku=2"),
                    (5, 1, BASE + "/x/p"), (5, 2, BASE + "/x/p")]
    links = [(r.doc_id, r.position, r.child_url) for r in D.sitemap_index_links(docs).collect()]
    assert links == [(4, 1, "https://a/p-product-0.xml")]


def test_latest_page_and_coverage(spark):
    pages = spark.createDataFrame([
        (1, "s1", "u1", "2024-01-01 00:00:00", 200, "<a>"),
        (2, "s1", "u1", "2024-02-01 00:00:00", 200, "<b>"),
        (3, "s1", "u1", "2024-02-01 00:00:00", 200, "<c>"),
        (4, "s1", "u1", "2024-03-01 00:00:00", 404, None),
        (5, "s1", "u2", "2024-01-01 00:00:00", 503, "err"),
    ], "page_id long, store string, url string, fetched_at string, status int, html string") \
        .withColumn("fetched_at", F.to_timestamp("fetched_at"))
    latest = D.latest_page_per_url(pages).collect()
    assert [(r.url, r.page_id, r.n_fetches) for r in latest] == [("u1", 3, 4)]
    sel = spark.createDataFrame([("s1", "u1", "Sal"), ("s1", "u2", "Sal"), ("s1", "u3", "Sal")],
                                "store string, url string, category string")
    cov = sorted((r.url, r.n_failed) for r in D.sitemap_coverage(sel, pages).collect())
    assert cov == [("u2", 1), ("u3", 0)]
    att = D.attach_pages(sel, pages).collect()
    assert [(r.url, r.page_id) for r in att] == [("u1", 3)]


def test_approx_distinct_listed_urls(spark, data_dir):
    import os

    root = os.path.join(data_dir, "sf0.1")
    docs = spark.read.parquet(f"{root}/sitemap_docs.parquet")
    exact = {r.store: r.n for r in D.sitemap_urls(docs).groupBy("store")
             .agg(F.countDistinct("url").alias("n")).collect()}
    approx = {r.store: r.approx_urls for r in D.approx_distinct_listed_urls(docs).collect()}
    assert set(exact) == set(approx)
    for store, n in exact.items():
        if n < 100:
            assert approx[store] == n
        assert abs(approx[store] - n) <= 0.05 * n


def test_distinct_urls_are_exact_for_small_stores_and_close_for_large(spark):
    rows = [(1, "big", f"{BASE}/big.xml", urlset([f"/p{i % 5000}/p" for i in range(8000)])),
            (2, "small", f"{BASE}/small.xml", urlset(["/a/p", "/b/p", "/a/p", "/A/p"]))]
    docs = spark.createDataFrame(rows, "doc_id long, store string, url string, xml string")
    got = {r.store: r.approx_urls for r in D.approx_distinct_listed_urls(docs).collect()}
    assert got["small"] == 3
    assert abs(got["big"] - 5000) <= 0.05 * 5000


def test_rule_hits_agree_for_inline_and_joined_rules(spark, data_dir):
    import os

    root = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{root}/sitemap_docs.parquet")
    rules = spark.read.parquet(f"{root}/category_rules.parquet")
    urls = D.filter_product_urls(D.sitemap_urls(docs))
    a = sorted(D.rule_hit_counts(urls, rules).collect())
    b = sorted(D.rule_hit_counts(urls, rules, max_inline=0).collect())
    assert a == b and sum(r.n_won for r in a) > 0


def test_crawl_plan_queues_each_store(spark):
    import datetime as dt

    now = dt.datetime(2024, 5, 2, 12)
    ages = {"new": [], "failed": [(1, 503)], "old": [(90_000, 200)], "older": [(100_000, 200), (5, 404)],
            "edge": [(86_400, 200)], "fresh": [(10, 200)], "a": [(90_000, 200)]}
    pages = [(s, u, now - dt.timedelta(seconds=age), status) for s in ("s1", "s2") for u, fetches in ages.items()
             for age, status in fetches]
    pages.append(("s1", "old", now + dt.timedelta(seconds=9), 200))  # after now: doesn't count
    selected = spark.createDataFrame([(s, u, "Sal") for s in ("s1", "s2") for u in ages], "store string, url string, category string")
    pages = spark.createDataFrame(pages, "store string, url string, fetched_at timestamp, status int")
    got = D.crawl_plan(selected, pages, now).orderBy("store", "position").collect()
    want = ["failed", "new", "older", "a", "old"]
    assert [(r.store, r.url, r.position, r.start_s) for r in got] == [
        (s, u, i + 1, 2 * i) for s in ("s1", "s2") for i, u in enumerate(want)]
    assert D.crawl_plan(selected, pages.limit(0)).count() == 14
