"""Price history jobs: baskets of earlier dates, shelf price inflation and real price changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfprice.operators import history as H
from shelfprice.sources.tables import Tables


def basket_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each store's cheapest and priciest basket at every month start, from the prices last read by then."""
    t = Tables(spark, root)
    return H.basket_as_of(t.stored_products, t.price_history, t.basket_categories)


def deflation_check(spark: SparkSession, root: str) -> DataFrame:
    """How well deflating a basket with each inflation series estimates what it cost in earlier years."""
    t = Tables(spark, root)
    return H.deflation_check(t.stored_products, t.price_history, t.basket_categories, t.stored_rates)


def basket_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Which categories, prices and product switches changed each store's cheapest basket within a year."""
    t = Tables(spark, root)
    return H.basket_change_drivers(t.stored_products, t.price_history, t.basket_categories)


def discount_check(spark: SparkSession, root: str) -> DataFrame:
    """Price cuts against what the product really cost shortly before."""
    return H.discount_check(H.price_periods(Tables(spark, root).price_history))


def shelf_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Inflation per basket category and month, measured on the shelf prices themselves."""
    t = Tables(spark, root)
    return H.shelf_price_index(t.price_history, t.stored_products, t.basket_categories)


def real_price_change(spark: SparkSession, root: str, series: str | None = None) -> DataFrame:
    """Per product, its last price against its first one raised by inflation."""
    t = Tables(spark, root)
    return H.real_price_change(t.price_history, t.stored_products, t.stored_rates, series)


# ----- reference SQL (DuckDB), one statement per job, over views named like the tables -----

_BASKETS = """starts AS (SELECT CAST(unnest(generate_series(DATE '2016-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS as_of),
readings AS (SELECT product_id, observed_at, max(obs_id) AS obs_id FROM price_history
             WHERE price > 0 AND unit_price > 0 GROUP BY ALL),
wanted AS (SELECT p.product_id, p.store, p.category_id, s.as_of, CAST(s.as_of AS TIMESTAMP) AT TIME ZONE 'UTC' AS at
           FROM stored_products p, starts s),
offers AS (SELECT w.*, h.unit_price
           FROM wanted w ASOF JOIN readings r ON w.product_id = r.product_id AND w.at >= r.observed_at
           JOIN price_history h ON h.obs_id = r.obs_id),
costs AS (SELECT o.as_of, o.store, c.tier, c.required_qty * min(o.unit_price) AS low, c.required_qty * max(o.unit_price) AS high
          FROM offers o JOIN basket_categories c USING (category_id) GROUP BY o.as_of, o.store, c.category_id, c.tier, c.required_qty),
lines AS (SELECT as_of, store, tier, 'cheapest' AS pick, low AS cost FROM costs
          UNION ALL SELECT as_of, store, tier, 'priciest', high FROM costs),
baskets AS (SELECT as_of, store, pick,
                   CAST(round(coalesce(sum(cost) FILTER (WHERE tier = 'base'), 0), 2) AS DECIMAL(18,2)) AS base,
                   CAST(round(coalesce(sum(cost) FILTER (WHERE tier = 'extra'), 0), 2) AS DECIMAL(18,2)) AS extra,
                   count(*) FILTER (WHERE tier = 'base') AS n_base, count(*) FILTER (WHERE tier = 'extra') AS n_extra
            FROM lines GROUP BY ALL)"""

BASKET_AS_OF_SQL = f"""WITH {_BASKETS}
SELECT as_of, store, pick, base, extra, CAST(base + extra AS DECIMAL(18,2)) AS "full", n_base, n_extra FROM baskets"""

DEFLATION_CHECK_SQL = f"""WITH {_BASKETS},
observed AS (SELECT store, year(as_of) AS year, CAST(base + extra AS DOUBLE) AS v FROM baskets
             WHERE pick = 'cheapest' AND month(as_of) = 1 AND base + extra > 0
               AND n_base + n_extra = (SELECT count(*) FROM basket_categories)),
annual AS (SELECT series, year(month) AS year, round((product(1 + rate_pct / 100) - 1) * 100, 4) AS pct
           FROM stored_rates GROUP BY ALL),
bases AS (SELECT series, max(year) AS b FROM annual GROUP BY ALL),
divisors AS (SELECT a.series, a.year, b.b, product(1 + k.pct / 100) AS d
             FROM annual a JOIN bases b USING (series) JOIN annual k ON k.series = a.series AND k.year >= a.year AND k.year < b.b
             WHERE a.year >= 2016 GROUP BY ALL),
errors AS (SELECT d.series, d.year, (now.v / d.d / past.v - 1) * 100 AS e
           FROM divisors d JOIN observed now ON now.year = d.b JOIN observed past ON past.year = d.year AND past.store = now.store
           WHERE d.d > 0)
SELECT series, year, count(*) AS n_stores, avg(e) AS mean_error_pct, avg(abs(e)) AS mean_abs_error_pct
FROM errors GROUP BY ALL"""

SHELF_PRICE_INDEX_SQL = """WITH monthly AS (
  SELECT product_id, CAST(date_trunc('month', observed_at) AS DATE) AS month,
         arg_max(price, (observed_at, obs_id)) AS price
  FROM price_history WHERE price > 0 GROUP BY ALL),
ratios AS (
  SELECT c.category, now.month, count(*) AS n_products,
         exp(avg(ln(CAST(now.price AS DOUBLE)) - ln(CAST(past.price AS DOUBLE)))) AS ratio
  FROM monthly now JOIN monthly past ON past.product_id = now.product_id AND now.month = past.month + INTERVAL 1 MONTH
  JOIN stored_products p ON p.product_id = now.product_id JOIN basket_categories c USING (category_id) GROUP BY ALL)
SELECT *, 100 * product(ratio) OVER (PARTITION BY category ORDER BY month) AS level FROM ratios"""

REAL_PRICE_CHANGE_SQL = """WITH s AS (SELECT * FROM stored_rates WHERE series = (SELECT min(series) FROM stored_rates)),
covered AS (SELECT *, CAST(date_trunc('month', observed_at) AS DATE) AS month FROM price_history
            WHERE price > 0 AND date_trunc('month', observed_at) BETWEEN (SELECT min(month) FROM s) AND (SELECT max(month) FROM s)),
ends AS (SELECT product_id, arg_min(price, (observed_at, -obs_id)) AS first_price, min(month) AS a,
                arg_max(price, (observed_at, obs_id)) AS last_price, max(month) AS b
         FROM covered GROUP BY product_id HAVING min(month) < max(month)),
expected AS (SELECT *, first_price * coalesce((SELECT product(1 + rate_pct / 100) FROM s WHERE month > a AND month <= b), 1)
                       AS expected_price FROM ends)
SELECT product_id, store, name, first_price, last_price, expected_price,
       (last_price / nullif(expected_price, 0) - 1) * 100 AS real_change_pct
FROM expected JOIN stored_products USING (product_id)"""

BASKET_CHANGE_DRIVERS_SQL = f"""WITH {_BASKETS},
january AS (SELECT o.product_id, o.store, year(o.as_of) AS year, c.category, o.unit_price, c.required_qty * o.unit_price AS cost
            FROM offers o JOIN basket_categories c USING (category_id) WHERE month(o.as_of) = 1),
best AS (SELECT * FROM january QUALIFY row_number() OVER (PARTITION BY store, year, category ORDER BY unit_price, product_id) = 1)
SELECT a.store, a.year, a.category, b.product_id AS product_before, a.product_id AS product_after, b.cost AS cost_before,
       a.cost AS cost_after, k.cost - b.cost AS price_effect, a.cost - k.cost AS switch_effect
FROM best a JOIN best b ON b.store = a.store AND b.category = a.category AND b.year = a.year - 1
JOIN january k ON k.product_id = b.product_id AND k.year = a.year"""

DISCOUNT_CHECK_SQL = """WITH kept AS (
  SELECT product_id, observed_at AS t, arg_max(price, obs_id) AS price FROM price_history WHERE price > 0 GROUP BY ALL),
begins AS (SELECT * FROM kept QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY t)),
periods AS (SELECT product_id, t AS valid_from, price, lead(t) OVER w AS valid_to, lag(price) OVER w AS price_before,
                   lead(price) OVER w AS price_after FROM begins WINDOW w AS (PARTITION BY product_id ORDER BY t)),
cuts AS (SELECT * FROM periods WHERE price * 100 <= price_before * 90 AND price * 100 <= price_after * 90),
lowest AS (SELECT c.product_id, c.valid_from, min(p.price) AS lowest_before
           FROM cuts c JOIN periods p ON p.product_id = c.product_id AND p.valid_from < c.valid_from
                                     AND p.valid_to > c.valid_from - INTERVAL 2160 HOUR GROUP BY ALL)
SELECT product_id, valid_from, valid_to, price, price_before, lowest_before,
       (1 - CAST(price AS DOUBLE) / price_before) * 100 AS claimed_pct, (1 - CAST(price AS DOUBLE) / lowest_before) * 100 AS real_pct
FROM cuts JOIN lowest USING (product_id, valid_from)"""

ORACLE_SQL = {
    "basket_change_drivers": BASKET_CHANGE_DRIVERS_SQL,
    "discount_check": DISCOUNT_CHECK_SQL,
    "basket_as_of": BASKET_AS_OF_SQL,
    "deflation_check": DEFLATION_CHECK_SQL,
    "shelf_price_index": SHELF_PRICE_INDEX_SQL,
    "real_price_change": REAL_PRICE_CHANGE_SQL,
}
