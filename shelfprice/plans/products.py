"""Jobs that compare products and stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfprice.operators import products as P
from shelfprice.operators.basket import basket_lines
from shelfprice.plans.catalogue import extract_records
from shelfprice.sources.tables import Tables


def product_identities(spark: SparkSession, root: str) -> DataFrame:
    """One identity for the same product in all stores, however they write its name."""
    return P.product_identities(Tables(spark, root).stored_products)


def store_assortment_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per pair of stores, the share of product names that both carry."""
    return P.store_assortment_overlap(Tables(spark, root).stored_products)


def suspect_unit_prices(spark: SparkSession, root: str) -> DataFrame:
    """Extracted products whose unit price is far off their category's median."""
    t = Tables(spark, root)
    return P.suspect_unit_prices(extract_records(t.sitemap_docs, t.shop_pages, t.category_rules, t.blocked_terms))


def whole_pack_basket(spark: SparkSession, root: str) -> DataFrame:
    """What the basket costs at the till, where only whole packs are sold."""
    t = Tables(spark, root)
    return P.whole_pack_basket(t.stored_products, t.basket_categories)


def missing_brands(spark: SparkSession, root: str) -> DataFrame:
    """Brands found in the names of stored products that lack one."""
    return P.missing_brands(Tables(spark, root).stored_products)


def two_store_basket(spark: SparkSession, root: str) -> DataFrame:
    """Per store, the second store that makes the full basket cheapest."""
    t = Tables(spark, root)
    return P.two_store_basket(basket_lines(t.stored_products, t.basket_categories), t.basket_categories)


# ----- reference SQL (DuckDB), one statement per job, over views named like the tables -----

PRODUCT_IDENTITIES_SQL = r"""WITH sized AS (
  SELECT *, regexp_extract(name, '(\d+[.,]?\d*)[\s\x{00A0}]*(kg|g|ml|l|litro|litros)\b', ['number', 'unit'], 'i') AS s,
         regexp_replace(name, '(\d+[.,]?\d*)[\s\x{00A0}]*(kg|g|ml|l|litro|litros)\b', ' ', 'i') AS rest
  FROM stored_products),
keys AS (
  SELECT product_id, store, category_id,
         CASE WHEN s.unit = '' THEN NULL
              ELSE (lower(s.unit) IN ('kg', 'g'),
                    CAST(replace(s.number, ',', '.') AS DECIMAL(38,9)) * CASE WHEN lower(s.unit) IN ('g', 'ml') THEN 1 ELSE 1000 END)
         END AS size,
         list_sort(list_distinct(regexp_extract_all(lower(strip_accents(rest || ' ' || coalesce(brand, ''))), '[\p{L}\p{N}]+'))) AS words
  FROM sized),
same AS (SELECT category_id, size, words, min(product_id) AS identity, count(DISTINCT store) AS n_stores FROM keys GROUP BY ALL)
SELECT k.product_id, k.store, s.identity, s.n_stores
FROM keys k JOIN same s ON k.category_id = s.category_id AND k.words = s.words AND k.size IS NOT DISTINCT FROM s.size"""

STORE_ASSORTMENT_OVERLAP_SQL = r"""WITH names AS (
  SELECT DISTINCT store, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS name FROM stored_products),
filled AS (SELECT * FROM names WHERE name <> ''),
sizes AS (SELECT store, count(*) AS n FROM filled GROUP BY store),
pairs AS (SELECT a.store AS store_a, b.store AS store_b, count(*) AS n_common
          FROM filled a JOIN filled b ON a.name = b.name AND a.store < b.store GROUP BY ALL)
SELECT store_a, store_b, a.n AS n_a, b.n AS n_b, n_common, n_common / (a.n + b.n - n_common) AS share
FROM pairs JOIN sizes a ON a.store = store_a JOIN sizes b ON b.store = store_b"""

WHOLE_PACK_BASKET_SQL = r"""WITH sized AS (
  SELECT p.*, c.category, c.tier, c.required_qty,
         CAST(nullif(regexp_extract(pack_label, '^([0-9]+([.][0-9]+)?)', 1), '') AS DECIMAL(18,6)) AS size
  FROM stored_products p JOIN basket_categories c USING (category_id) WHERE price > 0),
filled AS (
  SELECT *, (CAST(required_qty * 1000000 AS HUGEINT) + CAST(size * 1000000 AS HUGEINT) - 1) // CAST(size * 1000000 AS HUGEINT) AS packs
  FROM sized WHERE size > 0),
best AS (SELECT *, packs * price AS cost FROM filled
         QUALIFY row_number() OVER (PARTITION BY store, category_id ORDER BY packs * price, product_id) = 1)
SELECT store, category, tier, product_id, packs, packs * size - required_qty AS surplus, cost,
       sum(cost) OVER (PARTITION BY store, tier) AS tier_total, sum(cost) OVER (PARTITION BY store) AS full_total
FROM best"""

TWO_STORE_BASKET_SQL = """WITH costs AS (
  SELECT p.store, c.category_id, c.required_qty * min(p.unit_price) AS cost
  FROM stored_products p JOIN basket_categories c USING (category_id) WHERE price > 0 AND unit_price > 0
  GROUP BY p.store, c.category_id, c.required_qty),
stores AS (SELECT DISTINCT store FROM costs),
alone AS (SELECT store, sum(cost) AS alone FROM costs GROUP BY store HAVING count(*) = (SELECT count(*) FROM basket_categories)),
pairs AS (SELECT a.store, b.store AS partner, sum(least(x.cost, y.cost)) AS total,
                 count(*) FILTER (WHERE y.cost IS NOT NULL AND (x.cost IS NULL OR y.cost < x.cost)) AS n_at_partner
          FROM stores a JOIN stores b ON a.store <> b.store CROSS JOIN basket_categories c
          LEFT JOIN costs x ON x.store = a.store AND x.category_id = c.category_id
          LEFT JOIN costs y ON y.store = b.store AND y.category_id = c.category_id
          GROUP BY a.store, b.store HAVING bool_and(x.cost IS NOT NULL OR y.cost IS NOT NULL)),
best AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY store ORDER BY total, partner) = 1)
SELECT store, partner, CAST(round(total, 2) AS DECIMAL(18,2)) AS total, CAST(round(alone, 2) AS DECIMAL(18,2)) AS alone, n_at_partner
FROM best LEFT JOIN alone USING (store) WHERE alone IS NULL OR alone > total"""

ORACLE_SQL = {
    "two_store_basket": TWO_STORE_BASKET_SQL,
    "product_identities": PRODUCT_IDENTITIES_SQL,
    "store_assortment_overlap": STORE_ASSORTMENT_OVERLAP_SQL,
    "whole_pack_basket": WHOLE_PACK_BASKET_SQL,
}
