"""Catalogue jobs: from stored sitemaps and pages to product records and the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.operators import discover as D
from shelfprice.operators import extract as X
from shelfprice.sources.tables import Tables


def sitemap_index_links(spark: SparkSession, root: str) -> DataFrame:
    """Child sitemaps named as product lists by each index document."""
    return D.sitemap_index_links(Tables(spark, root).sitemap_docs)


def sitemap_urls(spark: SparkSession, root: str) -> DataFrame:
    """Every page location listed by the stored sitemap documents."""
    return D.sitemap_urls(Tables(spark, root).sitemap_docs)


def filter_product_urls(spark: SparkSession, root: str) -> DataFrame:
    """Listed locations that look like product pages."""
    return D.filter_product_urls(D.sitemap_urls(Tables(spark, root).sitemap_docs))


def exclude_blocked_urls(spark: SparkSession, root: str) -> DataFrame:
    """Listed locations without any blocked term."""
    t = Tables(spark, root)
    return D.exclude_blocked_urls(D.sitemap_urls(t.sitemap_docs), t.blocked_terms)


def classify_urls(spark: SparkSession, root: str) -> DataFrame:
    """Listed locations with the category of their first matching rule."""
    t = Tables(spark, root)
    return D.classify_urls(D.sitemap_urls(t.sitemap_docs), t.category_rules)


def attach_pages(spark: SparkSession, root: str) -> DataFrame:
    """Each selected product URL with its latest successful page."""
    t = Tables(spark, root)
    sel = D.selected_urls(t.sitemap_docs, t.category_rules, t.blocked_terms)
    return D.attach_pages(sel, t.shop_pages)


def sitemap_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Selected product URLs that still have no successful page."""
    t = Tables(spark, root)
    sel = D.selected_urls(t.sitemap_docs, t.category_rules, t.blocked_terms)
    return D.sitemap_coverage(sel, t.shop_pages)


def crawl_plan(spark: SparkSession, root: str) -> DataFrame:
    """The next crawl: selected pages that are due, in order, with their start times."""
    t = Tables(spark, root)
    return D.crawl_plan(D.selected_urls(t.sitemap_docs, t.category_rules, t.blocked_terms), t.shop_pages)


def unclassified_product_urls(spark: SparkSession, root: str) -> DataFrame:
    """Product URLs that no category rule matches."""
    t = Tables(spark, root)
    return D.unclassified_product_urls(t.sitemap_docs, t.category_rules, t.blocked_terms)


def rule_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per category rule, listed product URLs it matches and wins."""
    t = Tables(spark, root)
    urls = D.exclude_blocked_urls(D.filter_product_urls(D.sitemap_urls(t.sitemap_docs)), t.blocked_terms)
    return D.rule_hit_counts(urls, t.category_rules)


def approx_distinct_listed_urls(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct listed URLs per store."""
    return D.approx_distinct_listed_urls(Tables(spark, root).sitemap_docs)


def latest_page_per_url(spark: SparkSession, root: str) -> DataFrame:
    """Latest successful fetch per page URL."""
    return D.latest_page_per_url(Tables(spark, root).shop_pages)


def extract_jsonld(spark: SparkSession, root: str) -> DataFrame:
    """First JSON-LD object of each successful page."""
    return X.extract_jsonld(Tables(spark, root).shop_pages)


def product_fields(spark: SparkSession, root: str) -> DataFrame:
    """Name, brand and offer price from each page's JSON-LD."""
    return X.product_fields(Tables(spark, root).shop_pages)


def brand_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Brand of each JSON-LD page, falling back to the markup."""
    return X.brand_fallback(Tables(spark, root).shop_pages)


def extract_pack_size(spark: SparkSession, root: str) -> DataFrame:
    """Pack size of each JSON-LD page's product name."""
    return X.extract_pack_size(Tables(spark, root).shop_pages)


def valid_offers(spark: SparkSession, root: str) -> DataFrame:
    """Pages with a named, positively priced, sized offer."""
    return X.valid_offers(Tables(spark, root).shop_pages)


def fetch_health(spark: SparkSession, root: str) -> DataFrame:
    """Per store fetch outcome counts and product yield."""
    return X.fetch_health(Tables(spark, root).shop_pages)


def page_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """First and last offer price of pages fetched more than once."""
    return X.page_price_changes(Tables(spark, root).shop_pages)


def product_records(spark: SparkSession, root: str) -> DataFrame:
    """Feed records of every attached page with a valid offer."""
    t = Tables(spark, root)
    sel = D.selected_urls(t.sitemap_docs, t.category_rules, t.blocked_terms)
    return X.records_of_latest_pages(sel, t.shop_pages)


def store_basket_by_fetch_month(spark: SparkSession, root: str) -> DataFrame:
    """Cheapest basket per store and month of fetch, costed from the crawled pages."""
    t = Tables(spark, root)
    sel = D.selected_urls(t.sitemap_docs, t.category_rules, t.blocked_terms)
    return X.basket_by_fetch_month(sel, t.shop_pages, t.basket_categories)


def category_price_trend(spark: SparkSession, root: str) -> DataFrame:
    """Median unit price per basket category and month of fetch, over all stores."""
    t = Tables(spark, root)
    sel = D.selected_urls(t.sitemap_docs, t.category_rules, t.blocked_terms)
    return X.category_price_trend(sel, t.shop_pages, t.basket_categories)


def promo_effect(spark: SparkSession, root: str) -> DataFrame:
    """Promotion against regular offers per store and category."""
    t = Tables(spark, root)
    sel = D.selected_urls(t.sitemap_docs, t.category_rules, t.blocked_terms)
    return X.promo_effect(sel, t.shop_pages)


def extract_records(docs: DataFrame, pages: DataFrame, rules: DataFrame, terms: DataFrame) -> DataFrame:
    """Crawl-order extraction: only child sitemaps linked from a store's index
    are read, then URLs are filtered, classified, paired with their latest
    page and turned into feed records."""
    urls = D.linked_child_urls(docs)
    urls = D.exclude_blocked_urls(D.filter_product_urls(urls), terms)
    sel = D.classify_urls(urls, rules).select("store", "url", "category").distinct()
    return X.records_of_latest_pages(sel, pages)


FEED_COLUMNS = ["store", "url", "categoria", "nome", "marca", "preco", "volume", "preco_por_kg"]


def catalogue_extract_job(docs: DataFrame, pages: DataFrame, rules: DataFrame, terms: DataFrame,
                          feed_path: str) -> DataFrame:
    """Extract the product feed and write it to ``feed_path``, a new folder.

    ``seq`` (arrival order) ascends with the URL: a distributed range sort,
    then ids that grow across and within the sorted partitions. Pages with
    bad JSON simply yield nothing. Returns the feed read back.
    """
    from shelfprice.sources.tables import write_product_feed

    records = extract_records(docs, pages, rules, terms)
    numbered = (records.orderBy("url", "store")
                       .withColumn("seq", F.monotonically_increasing_id() + 1))
    return write_product_feed(numbered, feed_path)


def catalogue_extract(spark: SparkSession, root: str) -> DataFrame:
    """The product feed extracted from the stored sitemaps and pages."""
    from shelfprice.sources.storage import new_run_dir

    t = Tables(spark, root)
    feed = catalogue_extract_job(t.sitemap_docs, t.shop_pages, t.category_rules, t.blocked_terms,
                                 new_run_dir(spark, "catalogue_extract") + "/feed")
    return feed.select(*FEED_COLUMNS)


# ----- reference SQL (DuckDB): a regex reading of the documents, independent of the XML parser -----

_NAME = "[A-Za-z_][A-Za-z0-9_.-]*"

_DOCS = rf"""docs AS (
  SELECT doc_id, store, url AS doc_url, xml,
         regexp_extract(xml, '^(?:\s|<\?[^>]*\?>)*<(?:{_NAME}:)?({_NAME})', 1) AS root
  FROM sitemap_docs WHERE xml IS NOT NULL),
entries AS (
  SELECT doc_id, store, doc_url, root,
         regexp_extract_all(xml, '<(?:{_NAME}:)?loc>([^<]*)</(?:{_NAME}:)?loc>', 1) AS locs
  FROM docs WHERE regexp_matches(xml, '</(?:{_NAME}:)?' || root || '>\s*$')),
locs AS (
  SELECT doc_id, store, doc_url, root, CAST(generate_subscripts(locs, 1) AS INTEGER) AS position,
         regexp_replace(replace(unnest(locs), '&amp;', '&'), '^\s+|\s+$', '', 'g') AS url
  FROM entries)"""

SITEMAP_URLS_SQL = f"WITH {_DOCS} SELECT doc_id, store, position, url FROM locs WHERE root = 'urlset'"

SITEMAP_INDEX_LINKS_SQL = f"""WITH {_DOCS}
SELECT doc_id, store, position, url AS child_url FROM locs WHERE root = 'sitemapindex' AND contains(url, 'product')"""

FILTER_PRODUCT_URLS_SQL = f"""WITH {_DOCS}
SELECT doc_id, store, position, url FROM locs WHERE root = 'urlset' AND contains(lower(url), '/p')"""

EXCLUDE_BLOCKED_URLS_SQL = f"""WITH {_DOCS}
SELECT doc_id, store, position, url FROM locs l WHERE root = 'urlset'
  AND NOT EXISTS (SELECT 1 FROM blocked_terms b WHERE contains(lower(l.url), b.term))"""

_CLASSIFIED = f"""{_DOCS},
classified AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT l.doc_id, l.store, l.position, l.url, r.category, CAST(r.priority AS INTEGER) AS priority,
           row_number() OVER (PARTITION BY l.doc_id, l.position ORDER BY r.priority) AS rn
    FROM locs l JOIN category_rules r ON contains(lower(l.url), r.pattern) WHERE l.root = 'urlset')
  WHERE rn = 1),
passing AS (
  SELECT * FROM locs l WHERE root = 'urlset' AND contains(lower(url), '/p')
    AND NOT EXISTS (SELECT 1 FROM blocked_terms b WHERE contains(lower(l.url), b.term))),
selected AS (
  SELECT DISTINCT p.store, p.url, c.category FROM passing p JOIN classified c USING (doc_id, position)),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY store, url ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM shop_pages WHERE status = 200) WHERE rn = 1)"""

CLASSIFY_URLS_SQL = f"WITH {_CLASSIFIED} SELECT doc_id, store, position, url, category, priority FROM classified"

ATTACH_PAGES_SQL = f"""WITH {_CLASSIFIED}
SELECT s.store, s.url, s.category, l.page_id, l.fetched_at FROM selected s JOIN latest l USING (store, url)"""

SITEMAP_COVERAGE_SQL = f"""WITH {_CLASSIFIED}
SELECT s.store, s.url, s.category,
       (SELECT count(*) FROM shop_pages p WHERE p.store = s.store AND p.url = s.url AND p.status <> 200) AS n_failed
FROM selected s
WHERE NOT EXISTS (SELECT 1 FROM shop_pages p WHERE p.store = s.store AND p.url = s.url AND p.status = 200)"""

UNCLASSIFIED_PRODUCT_URLS_SQL = f"""WITH {_CLASSIFIED}
SELECT store, url, count(*) AS n_listed FROM passing p
WHERE NOT EXISTS (SELECT 1 FROM classified c WHERE c.doc_id = p.doc_id AND c.position = p.position)
GROUP BY store, url"""

LATEST_PAGE_PER_URL_SQL = """SELECT store, url, page_id, fetched_at, n_fetches FROM (
  SELECT *, row_number() OVER (PARTITION BY store, url ORDER BY (status = 200 AND html IS NOT NULL) DESC,
                                fetched_at DESC, page_id DESC) AS rn,
         count(*) OVER (PARTITION BY store, url) AS n_fetches,
         count(*) FILTER (WHERE status = 200 AND html IS NOT NULL) OVER (PARTITION BY store, url) AS n_ok
  FROM shop_pages) WHERE rn = 1 AND n_ok > 0"""

RULE_HIT_COUNTS_SQL = f"""WITH {_CLASSIFIED},
pairs AS (SELECT p.doc_id, p.position, r.priority FROM passing p JOIN category_rules r ON contains(lower(p.url), r.pattern)),
wins AS (SELECT doc_id, position, min(priority) AS win FROM pairs GROUP BY ALL),
counted AS (SELECT priority, count(*) AS n_matched, count(*) FILTER (WHERE priority = win) AS n_won
            FROM pairs JOIN wins USING (doc_id, position) GROUP BY priority)
SELECT CAST(r.priority AS INTEGER) AS priority, r.pattern, r.category,
       coalesce(n_matched, 0) AS n_matched, coalesce(n_won, 0) AS n_won
FROM category_rules r LEFT JOIN counted c USING (priority)"""

ORACLE_SQL = {
    "rule_hit_counts": RULE_HIT_COUNTS_SQL,
    "sitemap_urls": SITEMAP_URLS_SQL,
    "sitemap_index_links": SITEMAP_INDEX_LINKS_SQL,
    "filter_product_urls": FILTER_PRODUCT_URLS_SQL,
    "exclude_blocked_urls": EXCLUDE_BLOCKED_URLS_SQL,
    "classify_urls": CLASSIFY_URLS_SQL,
    "attach_pages": ATTACH_PAGES_SQL,
    "sitemap_coverage": SITEMAP_COVERAGE_SQL,
    "unclassified_product_urls": UNCLASSIFIED_PRODUCT_URLS_SQL,
    "latest_page_per_url": LATEST_PAGE_PER_URL_SQL,
}
