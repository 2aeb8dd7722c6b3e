"""From stored sitemap documents to classified product URLs and their pages.

Sitemaps are parsed with ``from_xml`` after namespace prefixes are dropped
and stray ampersands (as in unescaped query strings) are escaped; a null or
truncated body parses to null and yields no rows. The rule and block tables
are small and fixed, so after a size check they are inlined into compiled
expressions and each URL is matched without a join.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.config import MAX_INLINE_ROWS
from shelfprice.functions.matching import small_rows, substring_pairs
from shelfprice.functions.ordering import with_position
from shelfprice.functions.text import computed, spread_for_parsing, unicode_trim

# Namespace prefix of an opening or closing tag, e.g. '<sm:' or '</s:'.
_TAG_PREFIX = r"<(/?)[A-Za-z_][\w.\-]*:"
# An '&' that starts none of XML's five named references and no character reference.
_STRAY_AMP = r"&(?!(?:amp|lt|gt|quot|apos|#[0-9]+|#x[0-9A-Fa-f]+);)"
# Text in a CDATA section is read as it is, so an '&' with ']]>' ahead of the next section stays.
_NOT_IN_CDATA = r"(?!(?:(?!<!\[CDATA\[)[\s\S])*?\]\]>)"
# An end tag of the root, and what may follow the last one: comments and instructions.
_ROOT_END = r"</(?:[A-Za-z_][\w.\-]*:)?{}\s*>"
_AFTER_ROOT = r"(?s)(?:\s|<!--.*?-->|<\?.*?\?>)*$"
# Local name of the root element, after any declaration, comment or doctype.
_ROOT = (r"^(?:\s|<\?(?s:.*?)\?>|<!--(?s:.*?)-->|<!DOCTYPE[^>]*>)*"
         r"<(?:[A-Za-z_][\w.\-]*:)?([A-Za-z_][\w.\-]*)")

PRODUCT_MARKER = "/p"
INDEX_NEEDLE = "product"


def _clean_xml(col):
    plain = F.regexp_replace(col, _TAG_PREFIX, "<$1")
    return (F.when(plain.contains("<![CDATA["), F.regexp_replace(plain, _STRAY_AMP + _NOT_IN_CDATA, "&amp;"))
             .otherwise(F.regexp_replace(plain, _STRAY_AMP, "&amp;")))


def _loc_entries(docs: DataFrame, root: str, child: str, out_col: str) -> DataFrame:
    """One row per ``<child><loc>`` of documents whose root is ``root`` and ends the document."""
    parsed = F.from_xml(_clean_xml(F.col("xml")), f"`{child}` array<struct<loc:string>>")
    locs = F.filter(parsed[child], lambda e: e["loc"].isNotNull())
    end = _ROOT_END.format(root)
    whole = ((F.regexp_extract("xml", _ROOT, 1) == root) & (F.regexp_count("xml", F.lit(end)) == 1)
             & F.col("xml").rlike(end + _AFTER_ROOT))
    entries = (docs.where(whole)
                   .select("doc_id", "store", F.posexplode(locs).alias("_pos", "_e"))
                   .select("doc_id", "store", (F.col("_pos") + 1).cast("int").alias("position"),
                           unicode_trim(F.col("_e.loc")).alias(out_col)))
    # keep the trimmed location computed once, below any filter on it
    return computed(entries)


def sitemap_urls(docs: DataFrame, spread: bool = True) -> DataFrame:
    """One row per ``url/loc`` of each ``urlset`` document, in document order.

    A scan of few partitions is spread before parsing; ``spread=False`` is for derived frames.

    Namespaces and prefixes are ignored; the location is trimmed, case kept.
    Index documents, null bodies and ill-formed bodies give no rows.
    """
    return _loc_entries(spread_for_parsing(docs) if spread else docs, "urlset", "url", "url")


def sitemap_index_links(docs: DataFrame, needle: str = INDEX_NEEDLE) -> DataFrame:
    """Child sitemaps of ``sitemapindex`` documents whose location contains ``needle``.

    The match is case-sensitive ('Product' does not match 'product');
    ``position`` counts all loc entries of the document from 1.
    """
    links = _loc_entries(spread_for_parsing(docs), "sitemapindex", "sitemap", "child_url")
    return links.where(F.col("child_url").contains(needle))


def filter_product_urls(urls: DataFrame, marker: str = PRODUCT_MARKER) -> DataFrame:
    """Keep locations whose lower-cased text contains ``marker`` anywhere."""
    return urls.where(F.lower("url").contains(marker))


def exclude_blocked_urls(urls: DataFrame, terms: DataFrame,
                         max_inline: int = MAX_INLINE_ROWS) -> DataFrame:
    """Drop locations whose lower-cased text contains any blocked term.

    A checked-small term table becomes one OR of ``instr`` tests, compiled
    with the rest of the stage; a large one goes through the shuffled
    substring join.
    """
    rows = small_rows(terms.select("term").where(F.col("term").isNotNull()), max_inline)
    if rows is not None:
        if not rows:
            return urls
        low = F.lower("url")
        hit = reduce(lambda a, b: a | b, [F.instr(low, F.lit(r["term"])) > 0 for r in rows])
        return urls.where(~hit)
    hits = substring_pairs(urls.select("url").distinct(), ["url"], F.lower("url"), terms, "term").select("url")
    return urls.join(hits, "url", "left_anti").select(*urls.columns)


def classify_urls(urls: DataFrame, rules: DataFrame,
                  max_inline: int = MAX_INLINE_ROWS) -> DataFrame:
    """Give each location the category of its lowest-priority matching rule.

    A rule matches when its pattern is a substring of the lower-cased URL,
    wherever it occurs. Locations matching no rule are dropped.
    """
    rule_cols = ["priority", "pattern", "category"]
    rows = small_rows(rules.select(*rule_cols), max_inline)
    if rows is not None:
        if not rows:
            return urls.withColumn("category", F.lit(None).cast("string")) \
                       .withColumn("priority", F.lit(None).cast("int")).limit(0)
        # one CASE over the rules in priority order: the first true branch wins
        low = F.lower("url")
        ordered = sorted(rows, key=lambda r: r["priority"])
        rule = None
        for r in ordered:
            cond = F.instr(low, F.lit(r["pattern"])) > 0
            value = F.struct(F.lit(r["priority"]).cast("int").alias("priority"),
                             F.lit(r["category"]).alias("category"))
            rule = F.when(cond, value) if rule is None else rule.when(cond, value)
        return (urls.select("*", rule.alias("_rule"))
                    .where(F.col("_rule").isNotNull())
                    .select(*urls.columns, F.col("_rule.category").alias("category"),
                            F.col("_rule.priority").alias("priority")))
    hits = substring_pairs(urls.select("url").distinct(), ["url"], F.lower("url"), rules.select(*rule_cols), "pattern")
    best = hits.groupBy("url").agg(F.min(F.struct("priority", "category")).alias("_rule"))
    return urls.join(best, "url").select(*urls.columns, F.col("_rule.category").alias("category"),
                                         F.col("_rule.priority").cast("int").alias("priority"))


def selected_urls(docs: DataFrame, rules: DataFrame, terms: DataFrame) -> DataFrame:
    """Distinct (store, url) product locations that pass both filters and get a category."""
    urls = exclude_blocked_urls(filter_product_urls(sitemap_urls(docs)), terms)
    # the category depends on the URL alone, so (store, url, category) is distinct per (store, url)
    return classify_urls(urls, rules).select("store", "url", "category").distinct()


def latest_per_url(rows: DataFrame) -> DataFrame:
    """The row with the latest fetched_at of each (store, url), ties to the larger page_id.

    ``row_number() == 1`` directly above the window lets Spark cut each
    partition to one row per key before the shuffle, so a hot store or a
    much-refetched URL does not reach one task whole.
    """
    w = Window.partitionBy("store", "url").orderBy(F.desc("fetched_at"), F.desc("page_id"))
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def latest_ok_pages(pages: DataFrame, require_html: bool = False) -> DataFrame:
    """The latest status-200 fetch of each (store, url)."""
    ok = pages.where(F.col("status") == 200)
    if require_html:
        ok = ok.where(F.col("html").isNotNull())
    return latest_per_url(ok)


def attach_pages(selected: DataFrame, pages: DataFrame, keep_html: bool = False) -> DataFrame:
    """Pair each selected (store, url) once with its latest status-200 page.

    URLs without such a page give no row. Both sides are partitioned on
    (store, url), so the join adds no shuffle beyond the page selection.
    """
    cols = ["store", "url", "page_id", "fetched_at"] + (["html"] if keep_html else [])
    latest = latest_ok_pages(pages.select(*cols, "status")).drop("status")
    out = selected.join(latest, ["store", "url"])
    return out.select("store", "url", "category", "page_id", "fetched_at",
                      *(["html"] if keep_html else []))


def latest_page_per_url(pages: DataFrame) -> DataFrame:
    """Latest successful fetch per (store, url) and the count of all its fetches."""
    ok = (F.col("status") == 200) & F.col("html").isNotNull()
    agg = (pages.groupBy("store", "url")
                .agg(F.count(F.lit(1)).alias("n_fetches"),
                     F.max_by(F.struct("page_id", "fetched_at"),
                              F.when(ok, F.struct("fetched_at", "page_id"))).alias("_best")))
    return (agg.where(F.col("_best").isNotNull())
               .select("store", "url", F.col("_best.page_id").alias("page_id"),
                       F.col("_best.fetched_at").alias("fetched_at"), "n_fetches"))


def crawl_plan(selected: DataFrame, pages: DataFrame, now: datetime | None = None, max_age_s: int = 86_400,
               every_s: int = 2) -> DataFrame:
    """Which selected pages must be fetched, and when, with one request to a store every ``every_s`` seconds.

    A fetch that failed (404, 500, 502, 503) doesn't count, nor one after ``now``, by default the
    latest fetch. Pages never fetched come first, then those fetched longest ago. All stores are
    numbered in one distributed sort, so a large store isn't queued by a single task.
    """
    now = now or pages.agg(F.max("fetched_at")).first()[0]
    kept = (pages.where(~F.col("status").isin(404, 500, 502, 503) & (F.col("fetched_at") <= F.lit(now)))
                 .groupBy("store", "url").agg(F.max("fetched_at").alias("last_kept")))
    age = F.unix_micros(F.lit(now)) - F.unix_micros("last_kept")
    due = (selected.join(kept, ["store", "url"], "left")
                   .where(F.col("last_kept").isNull() | (age > max_age_s * 1_000_000)))
    order = F.coalesce(F.unix_micros("last_kept"), F.lit(-(1 << 62)))
    placed = with_position(due.withColumn("_order", order), ["store", "_order", "url"], "_place")
    firsts = placed.groupBy("store").agg(F.min("_place").alias("_first"))
    return (placed.join(firsts, "store").withColumn("position", F.col("_place") - F.col("_first") + 1)
                  .select("store", "url", "category", "last_kept", "position",
                          ((F.col("position") - 1) * every_s).alias("start_s")))


def sitemap_coverage(selected: DataFrame, pages: DataFrame) -> DataFrame:
    """Selected URLs with no status-200 page, with the count of failed fetches."""
    stats = (pages.groupBy("store", "url")
                  .agg(F.count_if(F.col("status") == 200).alias("_n_ok"),
                       F.count_if(F.col("status") != 200).alias("n_failed")))
    joined = selected.join(stats, ["store", "url"], "left")
    return (joined.where(F.coalesce(F.col("_n_ok"), F.lit(0)) == 0)
                  .select("store", "url", "category",
                          F.coalesce(F.col("n_failed"), F.lit(0)).cast("long").alias("n_failed")))


def unclassified_product_urls(docs: DataFrame, rules: DataFrame, terms: DataFrame) -> DataFrame:
    """Product URLs past both filters that no rule classifies, with times listed."""
    urls = exclude_blocked_urls(filter_product_urls(sitemap_urls(docs)), terms)
    classified = classify_urls(urls, rules).select("doc_id", "position")
    missing = urls.join(classified, ["doc_id", "position"], "left_anti")
    return missing.groupBy("store", "url").agg(F.count(F.lit(1)).alias("n_listed"))


def approx_distinct_listed_urls(docs: DataFrame, lg_k: int = 14, exact_below: int = 1000) -> DataFrame:
    """Approximate distinct listed URLs per store, from mergeable HLL sketches.

    Sketches are built per partition and merged, so no store's URLs are
    gathered in one place. Stores whose estimate is below ``exact_below`` are
    counted exactly instead (their distinct URLs are few by construction),
    so small counts are always exact.
    """
    urls = sitemap_urls(docs)
    est = (urls.groupBy("store")
               .agg(F.hll_sketch_estimate(F.hll_sketch_agg("url", lg_k)).alias("_est")))
    small = est.where(F.col("_est") < exact_below).select("store")
    exact = (urls.join(small, "store", "left_semi").groupBy("store")
                 .agg(F.countDistinct("url").alias("_exact")))
    return (est.join(exact, "store", "left")
               .select("store", F.coalesce("_exact", "_est").cast("long").alias("approx_urls")))


def linked_child_urls(docs: DataFrame, needle: str = INDEX_NEEDLE) -> DataFrame:
    """Locations listed in the child sitemaps that a store's index links to."""
    links = sitemap_index_links(docs, needle).select("store", F.col("child_url").alias("url")).distinct()
    children = spread_for_parsing(docs).join(links, ["store", "url"], "left_semi")
    return sitemap_urls(children, spread=False)


def rule_hit_counts(urls: DataFrame, rules: DataFrame, max_inline: int = MAX_INLINE_ROWS) -> DataFrame:
    """Per rule: how many listed URLs it matches and how many it wins.

    A rule that matches many URLs but wins few is shadowed by rules before
    it. A checked-small rule table is inlined, so each URL carries at most
    one row per rule; a large one goes through the shuffled substring join.
    Counts are aggregated partially before the shuffle.
    """
    rule_cols = ["priority", "pattern", "category"]
    rows = small_rows(rules.select(*rule_cols), max_inline)
    if rows is not None:
        low = F.lower("url")
        table = F.array(*[F.struct(F.lit(r["priority"]).cast("int").alias("priority"),
                                   F.lit(r["pattern"]).alias("pattern")) for r in rows])
        hits = urls.select(F.filter(table, lambda r: F.instr(low, r["pattern"]) > 0).alias("_hits"))
        pairs = hits.select(F.array_min(F.transform("_hits", lambda r: r["priority"])).alias("_win"),
                            F.explode("_hits").alias("_r")).select(F.col("_r.priority").alias("priority"), "_win")
    else:
        place = ["doc_id", "position"]
        matched = substring_pairs(urls, place, F.lower("url"), rules.select(*rule_cols), "pattern")
        wins = matched.groupBy(*place).agg(F.min("priority").alias("_win"))
        pairs = matched.join(wins, place).select(F.col("priority").cast("int").alias("priority"), "_win")
    counted = pairs.groupBy("priority").agg(
        F.count(F.lit(1)).alias("n_matched"),
        F.count_if(F.col("priority") == F.col("_win")).alias("n_won"))
    all_rules = rules.select(F.col("priority").cast("int").alias("priority"), "pattern", "category")
    return (all_rules.join(counted, "priority", "left")
                     .select("priority", "pattern", "category",
                             F.coalesce("n_matched", F.lit(0)).alias("n_matched"),
                             F.coalesce("n_won", F.lit(0)).alias("n_won")))
