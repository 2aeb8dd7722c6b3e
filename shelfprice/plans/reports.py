"""Basket and inflation report jobs over the stored catalogue and rate series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.config import DEFAULT_MIN_YEAR
from shelfprice.operators import basket as B
from shelfprice.operators import inflation as I
from shelfprice.sources.tables import Tables

HOT_STORE = "s000-0001"


def _lines(spark: SparkSession, root: str, tier: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return B.basket_lines(t.stored_products, t.basket_categories, tier)


def priced_products(spark: SparkSession, root: str) -> DataFrame:
    """Stored products with a positive pack price and unit price."""
    return B.priced_products(Tables(spark, root).stored_products)


def cheapest_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Per store and category id, the lowest unit price (ties: lowest id)."""
    return B.cheapest_per_category(Tables(spark, root).stored_products)


def priciest_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Per store and category id, the highest unit price (ties: lowest id)."""
    return B.priciest_per_category(Tables(spark, root).stored_products)


def basket_lines(spark: SparkSession, root: str, tier: str | None = None) -> DataFrame:
    """Winning product of each basket category per store and pick."""
    return _lines(spark, root, tier).drop("category_id")


def packs_needed(spark: SparkSession, root: str, rounding: str = "nearest") -> DataFrame:
    """Packs of each winner needed for the category's required quantity."""
    return B.packs_needed(_lines(spark, root), rounding)


def line_cost(spark: SparkSession, root: str) -> DataFrame:
    """Pro-rata cost of each basket line, exact and to 2 places."""
    return B.line_cost(_lines(spark, root))


def basket_total(spark: SparkSession, root: str) -> DataFrame:
    """Per store, pick and tier: the basket total."""
    return B.basket_total(_lines(spark, root))


def basket_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per store and pick: base, extra and full totals."""
    return B.basket_summary(_lines(spark, root))


def basket_reports(spark: SparkSession, root: str, rounding: str = "nearest") -> DataFrame:
    """Reports 1 to 4 for every store: lines, packs, costs and totals."""
    return B.basket_reports(_lines(spark, root), rounding)


def report_columns(spark: SparkSession, root: str) -> DataFrame:
    """Export-ready text columns of the basket reports."""
    return B.report_columns(B.basket_reports(_lines(spark, root)))


def basket_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per store, the basket categories with no priced product."""
    t = Tables(spark, root)
    return B.basket_coverage(t.stored_products, t.basket_categories)


def store_basket_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Stores with a complete cheapest basket, ranked by its full total."""
    t = Tables(spark, root)
    return B.store_basket_ranking(B.basket_summary(_lines(spark, root)), t.basket_categories)


def market_basket(spark: SparkSession, root: str) -> DataFrame:
    """Cheapest and priciest basket over all stores as one market."""
    t = Tables(spark, root)
    return B.market_basket(t.stored_products, t.basket_categories)


def cheapest_store_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Per basket category, the store with the lowest unit price."""
    t = Tables(spark, root)
    return B.cheapest_store_per_category(t.stored_products, t.basket_categories)


def category_price_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per store and category, count and spread of unit prices."""
    t = Tables(spark, root)
    return B.category_price_stats(t.stored_products, t.basket_categories)


def approx_unit_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate unit-price quartiles per basket category, all stores."""
    t = Tables(spark, root)
    return B.approx_unit_price_quantiles(t.stored_products, t.basket_categories)


def store_price_level(spark: SparkSession, root: str) -> DataFrame:
    """Per store, the median ratio of its cheapest unit prices to the market's."""
    t = Tables(spark, root)
    return B.store_price_level(t.stored_products, t.basket_categories)


def brand_price_premium(spark: SparkSession, root: str) -> DataFrame:
    """Per category and brand, the brand's median unit price against the category's."""
    t = Tables(spark, root)
    return B.brand_price_premium(t.stored_products, t.basket_categories)


def product_price_dispersion(spark: SparkSession, root: str) -> DataFrame:
    """Names sold by several stores, with their price spread."""
    return B.product_price_dispersion(Tables(spark, root).stored_products)


def unit_mismatch_products(spark: SparkSession, root: str) -> DataFrame:
    """Products whose pack unit disagrees with the category's unit."""
    t = Tables(spark, root)
    return B.unit_mismatch_products(t.stored_products, t.basket_categories)


# ----- inflation -----

def annual_inflation(spark: SparkSession, root: str) -> DataFrame:
    """Compounded inflation per stored series and calendar year."""
    return I.annual_inflation(Tables(spark, root).stored_rates)


def base_year(spark: SparkSession, root: str) -> DataFrame:
    """Latest stored year per series."""
    return I.base_year(Tables(spark, root).stored_rates)


def rate_series(spark: SparkSession, root: str) -> DataFrame:
    """Stored monthly series in date order with the year."""
    return I.rate_series(Tables(spark, root).stored_rates)


def rolling_12m_inflation(spark: SparkSession, root: str) -> DataFrame:
    """Inflation over the twelve months ending at each stored month."""
    return I.rolling_12m_inflation(Tables(spark, root).stored_rates)


def price_index_levels(spark: SparkSession, root: str) -> DataFrame:
    """Index level per stored month, 100 at the first month of each series."""
    return I.price_index_levels(Tables(spark, root).stored_rates)


def series_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Months missing inside each stored series."""
    return I.series_gaps(Tables(spark, root).stored_rates)


def deflate(spark: SparkSession, root: str, value: float = 100.0, min_year: int = DEFAULT_MIN_YEAR,
            conventions=I.CONVENTIONS) -> DataFrame:
    """A value of ``value`` in each series' base year, taken back year by year."""
    rates = Tables(spark, root).stored_rates
    values = rates.select("series").distinct().withColumn("value", F.lit(value))
    out = I.deflate(values, I.annual_inflation(rates), ["value"], min_year, conventions)
    return out.select("series", "year", "convention", F.col("value").cast("double"))


def _default_series(rates: DataFrame) -> DataFrame:
    return rates.agg(F.min("series").alias("series"))


def basket_history_report(spark: SparkSession, root: str, series: str | None = None,
                          min_year: int = DEFAULT_MIN_YEAR) -> DataFrame:
    """Report 5 per store: base and full totals of both picks deflated with one series.

    The series defaults to the smallest series code; its years before ``min_year`` are left
    out, even its last one. Stores without a base basket have no rows; a missing pick or tier
    counts 0.
    """
    t = Tables(spark, root)
    return history_of_baskets(t.stored_products, t.basket_categories, t.stored_rates, series, min_year)


def history_of_baskets(products: DataFrame, categories: DataFrame, rates: DataFrame, series: str | None = None,
                       min_year: int = DEFAULT_MIN_YEAR) -> DataFrame:
    """:func:`basket_history_report` over any catalogue and series."""
    spark = products.sparkSession
    chosen = _default_series(rates) if series is None else spark.createDataFrame([(series,)], "series string")
    rates = rates.join(F.broadcast(chosen), "series")
    summary = B.basket_summary(B.basket_lines(products, categories))
    zero = F.lit(0).cast("decimal(18,2)")
    per_store = summary.groupBy("store").agg(
        F.coalesce(F.max(F.when(F.col("pick") == "cheapest", F.col("base"))), zero).alias("cheapest_base"),
        F.coalesce(F.max(F.when(F.col("pick") == "cheapest", F.col("full"))), zero).alias("cheapest_full"),
        F.coalesce(F.max(F.when(F.col("pick") == "priciest", F.col("base"))), zero).alias("priciest_base"),
        F.coalesce(F.max(F.when(F.col("pick") == "priciest", F.col("full"))), zero).alias("priciest_full"),
        F.max(F.when(F.col("pick") == "cheapest", F.col("n_base"))).alias("_n_base"))
    per_store = per_store.where(F.col("_n_base") > 0).drop("_n_base")
    values = per_store.join(F.broadcast(chosen), how="inner")
    cols = ["cheapest_base", "cheapest_full", "priciest_base", "priciest_full"]
    out = I.deflate(values, I.annual_inflation(rates), cols, min_year, ("start_of_year",)).where(F.col("year") >= min_year)
    return out.select("store", "year", "annual_pct",
                      *[F.col(c).cast("decimal(18,2)").alias(c) for c in cols])


def basket_history_all_series(spark: SparkSession, root: str, store: str = HOT_STORE,
                              min_year: int = DEFAULT_MIN_YEAR) -> DataFrame:
    """One store's cheapest full basket deflated with every stored series."""
    t = Tables(spark, root)
    summary = B.basket_summary(_lines(spark, root))
    v = (summary.where((F.col("store") == store) & (F.col("pick") == "cheapest"))
                .select(F.col("full").alias("value")))
    series = t.stored_rates.select("series").distinct()
    values = series.join(F.broadcast(v), how="inner")
    out = I.deflate(values, I.annual_inflation(t.stored_rates), ["value"], min_year, ("start_of_year",))
    return out.select("series", "year", F.col("value").cast("decimal(18,2)"))


# ----- reference SQL (DuckDB), one statement per job, over views named like the tables -----

_PRICED = "SELECT * FROM stored_products WHERE price > 0 AND unit_price > 0"

_WINNERS = f"""
priced AS ({_PRICED}),
winners AS (
  SELECT 'cheapest' AS pick, * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY store, category_id ORDER BY unit_price, product_id) AS rn
    FROM priced) WHERE rn = 1
  UNION ALL
  SELECT 'priciest' AS pick, * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY store, category_id ORDER BY unit_price DESC, product_id) AS rn
    FROM priced) WHERE rn = 1),
lines AS (
  SELECT w.*, c.category, c.tier, c.required_qty, c.unit,
         CAST(c.required_qty * coalesce(nullif(w.unit_price, 0), w.price, 0) AS DECIMAL(30,5)) AS cost_exact
  FROM winners w JOIN basket_categories c USING (category_id))
"""

PRICED_PRODUCTS_SQL = _PRICED

CHEAPEST_PER_CATEGORY_SQL = f"""WITH {_WINNERS}
SELECT store, category_id, product_id, unit_price FROM winners WHERE pick = 'cheapest'"""

PRICIEST_PER_CATEGORY_SQL = f"""WITH {_WINNERS}
SELECT store, category_id, product_id, unit_price FROM winners WHERE pick = 'priciest'"""

BASKET_LINES_SQL = f"""WITH {_WINNERS}
SELECT store, pick, category, tier, required_qty, unit, product_id, name, brand, price, pack_label,
       unit_price, url FROM lines"""

# Packs to the nearest integer, half-up, in exact integer arithmetic:
# required/q = (required*10^3) * 10^9 / (q*10^12).
_PACKS = """CASE WHEN q IS NULL OR q = 0 THEN NULL ELSE CAST(
  (2 * CAST(required_qty * 1000 AS HUGEINT) * 1000000000 + CAST(q * 1000000000000 AS HUGEINT))
  // (2 * CAST(q * 1000000000000 AS HUGEINT)) AS BIGINT) END"""

_LINES_Q = f"""WITH {_WINNERS},
lq AS (SELECT *, CAST(nullif(regexp_extract(pack_label, '^([0-9]+(\\.[0-9]+)?)', 1), '') AS DECIMAL(38,12)) AS q
       FROM lines)"""

PACKS_NEEDED_SQL = f"""{_LINES_Q}
SELECT store, pick, category_id, product_id, {_PACKS} AS packs FROM lq"""

LINE_COST_SQL = f"""WITH {_WINNERS}
SELECT store, pick, category_id, product_id, cost_exact AS cost, CAST(round(cost_exact, 2) AS DECIMAL(18,2)) AS cost_2dp
FROM lines"""

BASKET_TOTAL_SQL = f"""WITH {_WINNERS}
SELECT store, pick, tier, CAST(round(sum(cost_exact), 2) AS DECIMAL(18,2)) AS total, count(*) AS n_items
FROM lines GROUP BY store, pick, tier"""

_SUMMARY = f"""{_WINNERS},
summary AS (
  SELECT store, pick,
         CAST(round(coalesce(sum(cost_exact) FILTER (WHERE tier = 'base'), 0), 2) AS DECIMAL(18,2)) AS base,
         CAST(round(coalesce(sum(cost_exact) FILTER (WHERE tier = 'extra'), 0), 2) AS DECIMAL(18,2)) AS extra,
         count(*) FILTER (WHERE tier = 'base') AS n_base,
         count(*) FILTER (WHERE tier = 'extra') AS n_extra
  FROM lines GROUP BY store, pick)"""

BASKET_SUMMARY_SQL = f"""WITH {_SUMMARY}
SELECT store, pick, base, extra, CAST(base + extra AS DECIMAL(18,2)) AS "full", n_base, n_extra FROM summary"""

BASKET_REPORTS_SQL = f"""{_LINES_Q},
tiers AS (SELECT store, pick, tier, CAST(round(sum(cost_exact), 2) AS DECIMAL(18,2)) AS tier_total,
                 count(*) AS n_items FROM lines GROUP BY ALL),
fulls AS (SELECT store, pick, CAST(sum(tier_total) AS DECIMAL(18,2)) AS full_total FROM tiers GROUP BY ALL)
SELECT store, pick, tier, category, product_id, name, brand, price, pack_label, unit_price, required_qty,
       {_PACKS} AS packs, CAST(round(cost_exact, 2) AS DECIMAL(18,2)) AS cost, n_items, tier_total, full_total
FROM lq JOIN tiers USING (store, pick, tier) JOIN fulls USING (store, pick)"""

REPORT_COLUMNS_SQL = f"""{_LINES_Q}
SELECT store, pick, category, substring(name, 1, 44) AS name_text, coalesce(pack_label, '—') AS label_text,
       CAST(price AS VARCHAR) AS price_text, CAST(unit_price AS VARCHAR) AS unit_price_text,
       coalesce(CAST({_PACKS} AS VARCHAR), '—') AS packs_text,
       CAST(CAST(round(cost_exact, 2) AS DECIMAL(18,2)) AS VARCHAR) AS cost_text
FROM lq"""

BASKET_COVERAGE_SQL = f"""WITH priced AS ({_PRICED}),
stores AS (SELECT DISTINCT store FROM stored_products)
SELECT s.store, c.category, c.tier FROM stores s, basket_categories c
WHERE NOT EXISTS (SELECT 1 FROM priced p WHERE p.store = s.store AND p.category_id = c.category_id)"""

STORE_BASKET_RANKING_SQL = f"""WITH {_SUMMARY},
need AS (SELECT count(*) FILTER (WHERE tier = 'base') AS nb, count(*) FILTER (WHERE tier = 'extra') AS ne
         FROM basket_categories),
complete AS (SELECT store, CAST(base + extra AS DECIMAL(18,2)) AS "full" FROM summary, need
             WHERE pick = 'cheapest' AND n_base = nb AND n_extra = ne)
SELECT store, "full", CAST(rank() OVER (ORDER BY "full") AS INTEGER) AS rank FROM complete"""

MARKET_BASKET_SQL = f"""WITH priced AS ({_PRICED}),
winners AS (
  SELECT 'cheapest' AS pick, * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY unit_price, product_id) AS rn FROM priced)
  WHERE rn = 1
  UNION ALL
  SELECT 'priciest' AS pick, * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY unit_price DESC, product_id) AS rn FROM priced)
  WHERE rn = 1),
lines AS (SELECT w.*, c.category, c.tier, CAST(c.required_qty * w.unit_price AS DECIMAL(30,5)) AS cost_exact
          FROM winners w JOIN basket_categories c USING (category_id)),
tiers AS (SELECT pick, tier, round(sum(cost_exact), 2) AS t FROM lines GROUP BY ALL),
fulls AS (SELECT pick, CAST(sum(t) AS DECIMAL(18,2)) AS full_total FROM tiers GROUP BY ALL)
SELECT pick, category, store, product_id, unit_price, CAST(round(cost_exact, 2) AS DECIMAL(18,2)) AS cost, full_total
FROM lines JOIN fulls USING (pick)"""

_IN_BASKET = f"""priced AS ({_PRICED}),
rows AS (SELECT p.*, c.category FROM priced p JOIN basket_categories c USING (category_id))"""

CHEAPEST_STORE_PER_CATEGORY_SQL = f"""WITH {_IN_BASKET},
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY unit_price, product_id) AS rn
                        FROM rows) WHERE rn = 1),
n AS (SELECT category_id, count(DISTINCT store) AS n_stores FROM rows GROUP BY 1)
SELECT category, unit_price, store, product_id, n_stores FROM best JOIN n USING (category_id)"""

CATEGORY_PRICE_STATS_SQL = f"""WITH {_IN_BASKET}
SELECT store, category_id, count(*) AS n, min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price,
       avg(CAST(unit_price AS DOUBLE)) AS mean_unit_price, median(CAST(unit_price AS DOUBLE)) AS median_unit_price
FROM rows GROUP BY store, category_id"""

PRODUCT_PRICE_DISPERSION_SQL = """WITH r AS (
  SELECT lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS name_key, store, price
  FROM stored_products WHERE price > 0)
SELECT name_key, count(DISTINCT store) AS n_stores, min(price) AS min_price, max(price) AS max_price,
       (CAST(max(price) AS DOUBLE) / CAST(min(price) AS DOUBLE) - 1) * 100 AS spread_pct
FROM r GROUP BY name_key HAVING count(DISTINCT store) >= 2"""

UNIT_MISMATCH_PRODUCTS_SQL = """WITH r AS (
  SELECT p.product_id, p.store, p.category_id, p.pack_label,
         CASE WHEN lower(p.pack_label) LIKE '%kg' THEN 'kg' WHEN lower(p.pack_label) LIKE '%l' THEN 'L' END AS label_unit,
         c.unit AS category_unit
  FROM stored_products p JOIN basket_categories c USING (category_id) WHERE p.pack_label IS NOT NULL)
SELECT * FROM r WHERE label_unit IS NOT NULL AND lower(label_unit) <> lower(category_unit)"""

_ANNUAL = """annual AS (
  SELECT series, CAST(year(month) AS INTEGER) AS year,
         round((product(1 + rate_pct / 100) - 1) * 100, 4) AS annual_pct, count(*) AS n_months
  FROM stored_rates WHERE rate_pct IS NOT NULL GROUP BY 1, 2)"""

ANNUAL_INFLATION_SQL = f"WITH {_ANNUAL} SELECT * FROM annual"

BASE_YEAR_SQL = "SELECT series, CAST(max(year(month)) AS INTEGER) AS base_year FROM stored_rates GROUP BY series"

RATE_SERIES_SQL = "SELECT series, month, CAST(year(month) AS INTEGER) AS year, rate_pct FROM stored_rates"

ROLLING_12M_INFLATION_SQL = """WITH r AS (
  SELECT series, month, rate_pct, year(month) * 12 + month(month) AS idx FROM stored_rates),
w AS (SELECT series, month,
        count(*) OVER (PARTITION BY series ORDER BY idx RANGE BETWEEN 11 PRECEDING AND CURRENT ROW) AS n,
        product(1 + rate_pct / 100) OVER (PARTITION BY series ORDER BY idx RANGE BETWEEN 11 PRECEDING AND CURRENT ROW) AS p
      FROM r)
SELECT series, month, (p - 1) * 100 AS pct_12m FROM w WHERE n = 12"""

PRICE_INDEX_LEVELS_SQL = """SELECT series, month,
  100.0 * product(CASE WHEN rn = 1 THEN 1.0 ELSE 1 + rate_pct / 100 END)
          OVER (PARTITION BY series ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS level
FROM (SELECT *, row_number() OVER (PARTITION BY series ORDER BY month) AS rn FROM stored_rates)"""

SERIES_GAPS_SQL = """WITH span AS (SELECT series, min(month) AS lo, max(month) AS hi FROM stored_rates GROUP BY 1),
months AS (SELECT series, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM span)
SELECT m.series, m.month FROM months m
WHERE NOT EXISTS (SELECT 1 FROM stored_rates r WHERE r.series = m.series AND r.month = m.month)"""

_FACTORS = f"""{_ANNUAL},
b AS (SELECT series, max(year) AS b FROM annual GROUP BY 1),
f AS (SELECT a.series, a.year, a.annual_pct, b.b,
        product(CASE WHEN a.year < b.b THEN 1 + a.annual_pct / 100 ELSE 1 END)
          OVER (PARTITION BY a.series ORDER BY a.year DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS d_start,
        coalesce(product(1 + a.annual_pct / 100)
          OVER (PARTITION BY a.series ORDER BY a.year DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS d_end
      FROM annual a JOIN b USING (series)),
fk AS (SELECT * FROM f WHERE year >= 2016 OR year = b)"""

DEFLATE_SQL = f"""WITH {_FACTORS}
SELECT series, year, 'start_of_year' AS convention, round(100.0 / d_start, 2) AS value FROM fk
UNION ALL
SELECT series, year, 'end_of_year' AS convention, round(100.0 / d_end, 2) AS value FROM fk"""

BASKET_HISTORY_REPORT_SQL = f"""WITH {_SUMMARY},
s AS (SELECT min(series) AS series FROM stored_rates),
{_FACTORS.replace("FROM stored_rates WHERE", "FROM stored_rates WHERE series = (SELECT series FROM s) AND")},
per_store AS (
  SELECT store,
    coalesce(max(base) FILTER (WHERE pick = 'cheapest'), 0) AS cb,
    coalesce(max(base + extra) FILTER (WHERE pick = 'cheapest'), 0) AS cf,
    coalesce(max(base) FILTER (WHERE pick = 'priciest'), 0) AS pb,
    coalesce(max(base + extra) FILTER (WHERE pick = 'priciest'), 0) AS pf
  FROM summary GROUP BY store HAVING max(n_base) FILTER (WHERE pick = 'cheapest') > 0)
SELECT store, year, annual_pct,
       CAST(round(CAST(cb AS DOUBLE) / d_start, 2) AS DECIMAL(18,2)) AS cheapest_base,
       CAST(round(CAST(cf AS DOUBLE) / d_start, 2) AS DECIMAL(18,2)) AS cheapest_full,
       CAST(round(CAST(pb AS DOUBLE) / d_start, 2) AS DECIMAL(18,2)) AS priciest_base,
       CAST(round(CAST(pf AS DOUBLE) / d_start, 2) AS DECIMAL(18,2)) AS priciest_full
FROM per_store, fk WHERE year >= 2016"""

BASKET_HISTORY_ALL_SERIES_SQL = f"""WITH {_SUMMARY},
{_FACTORS},
v AS (SELECT base + extra AS v FROM summary WHERE store = 's000-0001' AND pick = 'cheapest')
SELECT series, year, CAST(round(CAST(v AS DOUBLE) / d_start, 2) AS DECIMAL(18,2)) AS value FROM fk, v"""

STORE_PRICE_LEVEL_SQL = f"""WITH {_IN_BASKET},
best AS (SELECT store, category_id, min(unit_price) AS u FROM rows GROUP BY ALL),
market AS (SELECT category_id, min(unit_price) AS m FROM rows GROUP BY ALL)
SELECT store, count(*) AS n_categories, median(CAST(u AS DOUBLE) / CAST(m AS DOUBLE)) AS price_level
FROM best JOIN market USING (category_id) GROUP BY store"""

BRAND_PRICE_PREMIUM_SQL = f"""WITH {_IN_BASKET},
c AS (SELECT category_id, category, median(CAST(unit_price AS DOUBLE)) AS category_median FROM rows GROUP BY ALL),
b AS (SELECT category_id, brand, count(*) AS n_products, count(DISTINCT store) AS n_stores,
             median(CAST(unit_price AS DOUBLE)) AS brand_median
      FROM rows WHERE brand IS NOT NULL AND brand <> '' GROUP BY ALL)
SELECT category, brand, n_products, n_stores, brand_median, category_median,
       (brand_median / category_median - 1) * 100 AS premium_pct
FROM b JOIN c USING (category_id)"""

ORACLE_SQL = {
    "brand_price_premium": BRAND_PRICE_PREMIUM_SQL,
    "store_price_level": STORE_PRICE_LEVEL_SQL,
    "priced_products": PRICED_PRODUCTS_SQL,
    "cheapest_per_category": CHEAPEST_PER_CATEGORY_SQL,
    "priciest_per_category": PRICIEST_PER_CATEGORY_SQL,
    "basket_lines": BASKET_LINES_SQL,
    "packs_needed": PACKS_NEEDED_SQL,
    "line_cost": LINE_COST_SQL,
    "basket_total": BASKET_TOTAL_SQL,
    "basket_summary": BASKET_SUMMARY_SQL,
    "basket_reports": BASKET_REPORTS_SQL,
    "report_columns": REPORT_COLUMNS_SQL,
    "basket_coverage": BASKET_COVERAGE_SQL,
    "store_basket_ranking": STORE_BASKET_RANKING_SQL,
    "market_basket": MARKET_BASKET_SQL,
    "cheapest_store_per_category": CHEAPEST_STORE_PER_CATEGORY_SQL,
    "category_price_stats": CATEGORY_PRICE_STATS_SQL,
    "product_price_dispersion": PRODUCT_PRICE_DISPERSION_SQL,
    "unit_mismatch_products": UNIT_MISMATCH_PRODUCTS_SQL,
    "annual_inflation": ANNUAL_INFLATION_SQL,
    "base_year": BASE_YEAR_SQL,
    "rate_series": RATE_SERIES_SQL,
    "rolling_12m_inflation": ROLLING_12M_INFLATION_SQL,
    "price_index_levels": PRICE_INDEX_LEVELS_SQL,
    "series_gaps": SERIES_GAPS_SQL,
    "deflate": DEFLATE_SQL,
    "basket_history_report": BASKET_HISTORY_REPORT_SQL,
    "basket_history_all_series": BASKET_HISTORY_ALL_SERIES_SQL,
}


def history_report_columns(spark: SparkSession, root: str, series: str | None = None,
                           min_year: int = DEFAULT_MIN_YEAR) -> DataFrame:
    """The basket history report as text for export: inflation in percent, money with two decimals.

    A year without a rate shows '—'; a rate that rounds to zero has no sign.
    """
    rate = F.col("annual_pct").cast("decimal(20,4)").cast("decimal(18,2)")
    columns = ["cheapest_base", "cheapest_full", "priciest_base", "priciest_full"]
    return basket_history_report(spark, root, series, min_year).select(
        "store", "year", F.coalesce(F.concat(rate.cast("string"), F.lit("%")), F.lit("—")).alias("rate_text"),
        *(F.col(c).cast("decimal(18,2)").cast("string").alias(f"{c}_text") for c in columns))
