"""Load jobs: the product feed into the catalogue and landed rates into the series.

Both loads are insert-only and idempotent: new rows are decided against the
table as it is now, so a rerun after a stop finds the rows already written
and inserts nothing twice. The tagged batch is materialized (a reliable
checkpoint in the shared folder) before the append, so the rows counted are
the rows written, and a lost executor re-reads the checkpoint rather than
re-deciding against a table that has already grown.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice import schemas
from shelfprice.functions.parse import parse_feed_date
from shelfprice.operators import inflation as I
from shelfprice.operators import load as L
from shelfprice.sources.storage import materialize, new_run_dir
from shelfprice.sources.tables import Tables, append_table, read_rate_feed as _read_rate_feed, table_path

CATALOGUE_COLUMNS = schemas.STORED_PRODUCTS.fieldNames()
RATE_COLUMNS = schemas.STORED_RATES.fieldNames()


@dataclass
class LoadResult:
    table: DataFrame
    tagged: DataFrame
    counts: dict


def stage_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as a Parquet table at ``path`` (a new folder) and return the path."""
    df.write.mode("errorifexists").parquet(path)
    return path


def product_load_job(feed: DataFrame, catalogue_path: str, categories: DataFrame,
                     report_path: str | None = None, key: tuple[str, ...] = L.FEED_KEY) -> LoadResult:
    """Load feed rows into the catalogue at ``catalogue_path``.

    ``key`` says what identifies a product: ``FEED_KEY`` or ``BRAND_KEY``.

    Rows are tagged inserted, unnamed, unknown_category or duplicate; the
    inserted ones get consecutive product ids in seq order above the current
    maximum and are appended. With ``report_path`` the tagged rows are
    appended there for review, marked with this run's ``run_id``.
    """
    spark = feed.sparkSession
    stored = spark.read.parquet(catalogue_path)
    tagged = materialize(L.tag_feed_rows(feed, stored, categories, key, keepers=False))
    new = L.assign_ids(L.products_to_insert(tagged), stored)
    table = append_table(new.select(*CATALOGUE_COLUMNS), catalogue_path)
    run_id = uuid.uuid4().hex
    if report_path:
        tagged.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(report_path)
    counts = {r["outcome"]: r["n"] for r in L.load_audit(tagged, "products").collect()}
    counts["received"] = sum(counts.values())
    return LoadResult(table, tagged, counts)


def rate_ingest_job(feed: DataFrame, table_path: str, quarantine_path: str | None = None) -> LoadResult:
    """Load landed rate rows into the stored series at ``table_path``.

    Every row is parsed and validated; rejected rows are appended to
    ``quarantine_path`` with a reason and this run's ``run_id``; the first good row of each new (series, month) in arrival
    order is appended with a consecutive rate_id above the current maximum.
    """
    spark = feed.sparkSession
    stored = spark.read.parquet(table_path)
    tagged = materialize(I.tag_rate_rows(I.parse_rate_rows(feed), stored))
    new = (tagged.where(F.col("outcome") == "inserted")
                 .select("series", "month", "rate_pct", "landed_at", "batch_id", "seq"))
    numbered = L.assign_ids(new, stored, "rate_id", ("landed_at", "batch_id", "seq", "series", "month"))
    table = append_table(numbered.select(*RATE_COLUMNS), table_path)
    if quarantine_path:
        (I.rate_quarantine(tagged.where(F.col("outcome") == "rejected"))
          .withColumn("run_id", F.lit(uuid.uuid4().hex))
          .write.mode("append").parquet(quarantine_path))
    counts = {r["outcome"]: r["n"] for r in L.load_audit(tagged, "rates").collect()}
    counts["received"] = sum(counts.values())
    return LoadResult(table, tagged, counts)


def catalogue_merge_job(feed: DataFrame, catalogue_path: str, categories: DataFrame, merged_path: str) -> LoadResult:
    """Refresh the prices of known products from the feed, add new ones, and write the new catalogue.

    The catalogue at ``catalogue_path`` stays as it is; the merged one is written to
    ``merged_path``, a new folder, which is then the stored table. A run that stops half-way
    leaves the old table in use, and merging the same feed again changes nothing. Counts are
    of feed rows: inserted, refreshed and skipped.
    """
    spark = feed.sparkSession
    stored = spark.read.parquet(catalogue_path)
    merged = materialize(L.merge_products(feed, stored, categories))
    new = L.assign_ids(merged.where("product_id IS NULL").drop("product_id"), stored)
    old = merged.where("product_id IS NOT NULL")
    old.select(*CATALOGUE_COLUMNS).unionByName(new.select(*CATALOGUE_COLUMNS)).write.mode("errorifexists").parquet(merged_path)
    inserted, refreshed = merged.agg(F.count_if(F.col("product_id").isNull()),
                                     F.count_distinct(F.when(F.col("product_id").isNotNull(), F.col("seq")))).first()
    received = feed.count()
    counts = {"inserted": inserted, "refreshed": refreshed, "skipped": received - inserted - refreshed,
              "received": received}
    return LoadResult(spark.read.parquet(merged_path), merged, counts)


def strict_rate_load_job(feed: DataFrame, table_path: str, report_path: str | None = None) -> LoadResult:
    """Load landed rate payloads into the series at ``table_path``, each whole or not at all.

    One bad row rejects its payload before anything of it is stored; later payloads go on. With
    ``report_path``, the outcome of every payload and its bad rows are appended to the tables
    ``payloads`` and ``bad_rows`` there, marked with this run's ``run_id``.
    """
    spark = feed.sparkSession
    stored = spark.read.parquet(table_path)
    rows = materialize(I.payload_rows(I.parse_rate_rows(feed)))
    fresh = materialize(I.first_of_good_payloads(rows).join(stored.select("series", "month"), ["series", "month"], "left_anti"))
    numbered = L.assign_ids(fresh, stored, "rate_id", ("payload_landed_at", "batch_id", "seq"))
    table = append_table(numbered.select(*RATE_COLUMNS), table_path)
    payloads = materialize(I.payload_outcomes(rows))
    if report_path:
        run_id = F.lit(uuid.uuid4().hex).alias("run_id")
        payloads.select("*", run_id).write.mode("append").parquet(f"{report_path}/payloads")
        I.rate_quarantine(rows).select("*", run_id).write.mode("append").parquet(f"{report_path}/bad_rows")
    counts = {r["outcome"]: r["n"] for r in payloads.groupBy("outcome").agg(F.count("*").alias("n")).collect()}
    return LoadResult(table, payloads, counts | {"inserted": fresh.count()})


# ----- jobs over the stored tables -----

def clean_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Named feed rows with default brand and prices."""
    return L.clean_feed_rows(Tables(spark, root).product_feed)


def resolve_category(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows with an exactly matching category, with its id."""
    t = Tables(spark, root)
    return L.resolve_category(t.product_feed, t.basket_categories).select(
        "seq", "store", "categoria", "category_id")


def new_products(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows that add a (store, name) not yet stored; first arrival wins."""
    t = Tables(spark, root)
    return L.new_products(t.product_feed, t.stored_products, t.basket_categories)


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """New products numbered consecutively in seq order above the stored maximum."""
    t = Tables(spark, root)
    fresh = L.new_products(t.product_feed, t.stored_products, t.basket_categories)
    return L.assign_ids(fresh.select("seq"), t.stored_products).select("seq", "product_id")


def _tagged_feed(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.tag_feed_rows(t.product_feed, t.stored_products, t.basket_categories)


def unknown_feed_categories(spark: SparkSession, root: str) -> DataFrame:
    """Feed category values the load cannot resolve, with a suggested category."""
    t = Tables(spark, root)
    return L.unknown_feed_categories(t.product_feed, t.basket_categories)


def feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows the product load skips, with the reason."""
    return L.feed_quarantine(_tagged_feed(spark, root))


def lost_brand_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Skipped duplicates whose brand differs from the product kept."""
    return L.lost_brand_duplicates(_tagged_feed(spark, root))


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows per outcome of the product load and of the rate load."""
    t = Tables(spark, root)
    products = L.load_audit(L.tag_feed_rows(t.product_feed, t.stored_products, t.basket_categories,
                                            keepers=False), "products")
    rates = L.load_audit(I.tag_rate_rows(I.parse_rate_rows(t.rate_feed), t.stored_rates), "rates")
    return products.unionByName(rates)


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Constraint violations of the stored catalogue, series and categories."""
    t = Tables(spark, root)
    return L.check_constraints(t.stored_products, t.stored_rates, t.basket_categories)


def parse_rate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every landed rate element parsed and flagged."""
    return I.parse_rate_rows(Tables(spark, root).rate_feed).select(
        "batch_id", "seq", "series", "landed_at", "month", "rate_pct", "ok")


def rate_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Landed rate rows that cannot be loaded, with the reason."""
    return I.rate_quarantine(I.parse_rate_rows(Tables(spark, root).rate_feed))


def new_rates(spark: SparkSession, root: str) -> DataFrame:
    """Feed months the stored series lacks, first arrival winning."""
    t = Tables(spark, root)
    return I.new_rates(I.parse_rate_rows(t.rate_feed), t.stored_rates).drop("landed_at")


def rate_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Feed values that differ from the stored value of the month."""
    t = Tables(spark, root)
    return I.rate_revisions(I.parse_rate_rows(t.rate_feed), t.stored_rates)


def annual_inflation_from_feed(spark: SparkSession, root: str) -> DataFrame:
    """Annual inflation computed from the landed feed before any load."""
    return I.annual_inflation_from_feed(I.parse_rate_rows(Tables(spark, root).rate_feed))


def read_rate_feed(spark: SparkSession, root: str, start: str = "2015-01-01",
                   end: str = "2024-12-31") -> DataFrame:
    """Landed rate elements whose month falls in the inclusive range."""
    return _read_rate_feed(Tables(spark, root).rate_feed, start, end)


def product_load(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue after loading the product feed into a working copy of it."""
    t = Tables(spark, root)
    run = new_run_dir(spark, "product_load")
    path = stage_table(t.stored_products, run + "/stored_products")
    res = product_load_job(t.product_feed, path, t.basket_categories, run + "/feed_outcomes")
    return res.table


def product_load_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """As `product_load`, but another brand under a stored name is a product of its own."""
    t = Tables(spark, root)
    run = new_run_dir(spark, "product_load_by_brand")
    path = stage_table(t.stored_products, run + "/stored_products")
    return product_load_job(t.product_feed, path, t.basket_categories, run + "/feed_outcomes", L.BRAND_KEY).table


def catalogue_merge(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue with its prices refreshed from the feed and new products added."""
    t = Tables(spark, root)
    return catalogue_merge_job(t.product_feed, table_path(root, "stored_products"), t.basket_categories,
                               new_run_dir(spark, "catalogue_merge") + "/stored_products").table


def strict_rate_load(spark: SparkSession, root: str) -> DataFrame:
    """The stored series after loading the landed payloads into a copy of it, each whole or not at all."""
    t = Tables(spark, root)
    run = new_run_dir(spark, "strict_rate_load")
    path = stage_table(t.stored_rates, run + "/stored_rates")
    return strict_rate_load_job(t.rate_feed, path, run + "/report").table


def rate_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The stored series after ingesting the landed feed into a working copy of it."""
    t = Tables(spark, root)
    run = new_run_dir(spark, "rate_ingest")
    path = stage_table(t.stored_rates, run + "/stored_rates")
    return rate_ingest_job(t.rate_feed, path, run + "/rate_quarantine").table


def catalogue_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Extract the feed from sitemaps and pages, then load it into a copy of the catalogue."""
    from shelfprice.plans.catalogue import catalogue_extract_job

    t = Tables(spark, root)
    run = new_run_dir(spark, "catalogue_refresh")
    feed = catalogue_extract_job(t.sitemap_docs, t.shop_pages, t.category_rules, t.blocked_terms,
                                 run + "/feed")
    path = stage_table(t.stored_products, run + "/stored_products")
    res = product_load_job(feed, path, t.basket_categories, run + "/feed_outcomes")
    return res.table


def refresh_reports_job(docs: DataFrame, pages: DataFrame, rules: DataFrame, terms: DataFrame, rate_feed: DataFrame,
                        catalogue_path: str, rates_path: str, categories: DataFrame, out: str,
                        start: str = "2015-01-01", end: str = "2024-12-31") -> DataFrame:
    """The whole job: extract and load products, load inflation, and report on both.

    New products and months are appended to the tables at ``catalogue_path`` and ``rates_path``;
    rates outside ``start`` to ``end`` aren't loaded. ``out``, a new folder, gets the product feed, the
    outcome of every feed row, the rejected rates, the row counts of both loads and the basket
    reports. Both loads insert only what is missing, so another run after a stop adds nothing
    twice. Returns the basket history over the loaded tables.
    """
    from shelfprice.operators import basket as B
    from shelfprice.plans.catalogue import catalogue_extract_job
    from shelfprice.plans.reports import history_of_baskets

    spark = docs.sparkSession
    feed = catalogue_extract_job(docs, pages, rules, terms, f"{out}/feed")
    products = product_load_job(feed, catalogue_path, categories, f"{out}/feed_outcomes")
    month = parse_feed_date(F.col("data"))
    wanted = rate_feed.where(month.isNull() | month.between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    rates = rate_ingest_job(wanted, rates_path, f"{out}/rejected_rates")
    counts = [(load, outcome, n) for load, result in (("products", products), ("rates", rates))
              for outcome, n in result.counts.items()]
    spark.createDataFrame(counts, "load string, outcome string, n long").write.parquet(f"{out}/counts")
    B.basket_reports(B.basket_lines(products.table, categories)).write.parquet(f"{out}/basket_reports")
    return history_of_baskets(products.table, categories, rates.table)


def raw_to_reports(spark: SparkSession, root: str) -> DataFrame:
    """From landed sitemaps, pages and inflation payloads to the basket history, on copies of the stored tables."""
    t, run = Tables(spark, root), new_run_dir(spark, "raw_to_reports")
    return refresh_reports_job(
        t.sitemap_docs, t.shop_pages, t.category_rules, t.blocked_terms, t.rate_feed,
        stage_table(t.stored_products, run + "/stored_products"), stage_table(t.stored_rates, run + "/stored_rates"),
        t.basket_categories, run + "/out")


# ----- reference SQL (DuckDB), one statement per job, over views named like the tables -----

_PARSED = r"""parsed AS (
  SELECT batch_id, seq, series, landed_at, data, valor,
         CAST(date_trunc('month', coalesce(try_strptime(data, '%d/%m/%Y'), try_strptime(data, '%Y-%m-%d'))) AS DATE) AS month,
         CASE WHEN regexp_full_match(replace(valor, ',', '.'), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN CAST(replace(valor, ',', '.') AS DOUBLE) END AS rate_pct
  FROM rate_feed),
p AS (SELECT *, month IS NOT NULL AND rate_pct IS NOT NULL AS ok FROM parsed)"""

_RATE_TAGS = f"""{_PARSED},
ranked AS (SELECT *, row_number() OVER (PARTITION BY series, month ORDER BY landed_at, batch_id, seq) AS rn
           FROM p WHERE ok AND series IS NOT NULL),
tagged AS (
  SELECT r.*, CASE WHEN EXISTS (SELECT 1 FROM stored_rates s WHERE s.series = r.series AND s.month = r.month)
                   THEN 'duplicate' WHEN rn = 1 THEN 'inserted' ELSE 'duplicate' END AS outcome FROM ranked r
  UNION ALL
  SELECT *, NULL AS rn, 'rejected' AS outcome FROM p WHERE NOT (ok AND series IS NOT NULL))"""

PARSE_RATE_ROWS_SQL = f"WITH {_PARSED} SELECT batch_id, seq, series, landed_at, month, rate_pct, ok FROM p"

RATE_QUARANTINE_SQL = f"""WITH {_PARSED}
SELECT batch_id, seq, series, data, valor, CASE WHEN month IS NULL THEN 'bad_date' ELSE 'bad_value' END AS reason
FROM p WHERE NOT ok"""

READ_RATE_FEED_SQL = f"""WITH {_PARSED}
SELECT batch_id, seq, series, data, valor, month_day AS month FROM (
  SELECT *, CAST(coalesce(try_strptime(data, '%d/%m/%Y'), try_strptime(data, '%Y-%m-%d')) AS DATE) AS month_day FROM p)
WHERE month_day BETWEEN DATE '2015-01-01' AND DATE '2024-12-31'"""

NEW_RATES_SQL = f"""WITH {_RATE_TAGS}
SELECT series, month, rate_pct, batch_id, seq FROM tagged WHERE outcome = 'inserted'"""

RATE_REVISIONS_SQL = f"""WITH {_PARSED},
g AS (SELECT DISTINCT series, month, batch_id, seq, landed_at, rate_pct FROM p WHERE ok)
SELECT g.series, g.month, g.batch_id, g.seq, g.landed_at, s.rate_pct AS stored_pct, g.rate_pct AS feed_pct
FROM g JOIN stored_rates s USING (series, month) WHERE abs(g.rate_pct - s.rate_pct) > 0.000001"""

ANNUAL_INFLATION_FROM_FEED_SQL = f"""WITH {_PARSED},
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY series, month ORDER BY landed_at, batch_id, seq) AS rn
                         FROM p WHERE ok) WHERE rn = 1)
SELECT series, CAST(year(month) AS INTEGER) AS year, round((product(1 + rate_pct / 100) - 1) * 100, 4) AS annual_pct,
       count(*) AS n_months FROM first GROUP BY 1, 2"""

RATE_INGEST_SQL = f"""WITH {_RATE_TAGS},
top AS (SELECT coalesce(max(rate_id), 0) AS m FROM stored_rates)
SELECT rate_id, series, month, rate_pct FROM stored_rates
UNION ALL
SELECT m + row_number() OVER (ORDER BY landed_at, batch_id, seq, series, month), series, month, rate_pct
FROM tagged, top WHERE outcome = 'inserted'"""

_FEED_TAGS = """f AS (
  SELECT pf.*, c.category_id, (pf.nome IS NOT NULL AND pf.nome <> '') AS named
  FROM product_feed pf LEFT JOIN (SELECT category AS categoria, category_id FROM basket_categories) c
       ON pf.categoria = c.categoria),
firsts AS (SELECT store, nome, min(seq) AS first_seq, arg_min(coalesce(marca, ''), seq) AS first_brand
           FROM f WHERE named AND category_id IS NOT NULL GROUP BY 1, 2),
st AS (SELECT store, name AS nome, arg_min(coalesce(brand, ''), product_id) AS stored_brand
       FROM stored_products GROUP BY 1, 2),
tagged AS (
  SELECT f.*, fi.first_seq, fi.first_brand, st.stored_brand, st.nome IS NOT NULL AS is_stored,
         CASE WHEN NOT f.named THEN 'unnamed' WHEN f.category_id IS NULL THEN 'unknown_category'
              WHEN st.nome IS NOT NULL THEN 'duplicate' WHEN f.seq = fi.first_seq THEN 'inserted'
              ELSE 'duplicate' END AS outcome
  FROM f LEFT JOIN firsts fi ON f.store = fi.store AND f.nome = fi.nome
         LEFT JOIN st ON f.store = st.store AND f.nome = st.nome)"""

CLEAN_FEED_ROWS_SQL = """SELECT seq, store, categoria, nome, coalesce(marca, '') AS marca,
  coalesce(preco, CAST(0 AS DECIMAL(18,2))) AS preco, volume, coalesce(preco_por_kg, CAST(0 AS DECIMAL(18,2))) AS preco_por_kg, url
FROM product_feed WHERE nome IS NOT NULL AND nome <> ''"""

RESOLVE_CATEGORY_SQL = """SELECT f.seq, f.store, f.categoria, c.category_id
FROM product_feed f JOIN basket_categories c ON f.categoria = c.category"""

NEW_PRODUCTS_SQL = f"""WITH {_FEED_TAGS}
SELECT seq, store, category_id, nome, coalesce(marca, '') AS marca, coalesce(preco, CAST(0 AS DECIMAL(18,2))) AS preco,
       volume, coalesce(preco_por_kg, CAST(0 AS DECIMAL(18,2))) AS preco_por_kg, url
FROM tagged WHERE outcome = 'inserted'"""

ASSIGN_IDS_SQL = f"""WITH {_FEED_TAGS},
top AS (SELECT coalesce(max(product_id), 0) AS m FROM stored_products)
SELECT seq, m + row_number() OVER (ORDER BY seq) AS product_id FROM tagged, top WHERE outcome = 'inserted'"""

FEED_QUARANTINE_SQL = f"""WITH {_FEED_TAGS}
SELECT seq, store, categoria, nome, outcome AS reason,
       CASE WHEN outcome = 'duplicate' AND NOT is_stored THEN first_seq END AS kept_by
FROM tagged WHERE outcome <> 'inserted'"""

LOST_BRAND_DUPLICATES_SQL = f"""WITH {_FEED_TAGS},
d AS (SELECT seq, store, nome, coalesce(marca, '') AS marca,
             CASE WHEN is_stored THEN stored_brand ELSE first_brand END AS kept_brand
      FROM tagged WHERE outcome = 'duplicate')
SELECT * FROM d WHERE marca <> kept_brand"""

LOAD_AUDIT_SQL = f"""WITH {_FEED_TAGS.replace('tagged AS', 'ptagged AS')},
{_RATE_TAGS[:_RATE_TAGS.index('tagged AS')]}rtagged AS {_RATE_TAGS[_RATE_TAGS.index('tagged AS') + len('tagged AS'):]}
SELECT 'products' AS load, outcome, count(*) AS n FROM ptagged GROUP BY outcome
UNION ALL
SELECT 'rates' AS load, outcome, count(*) AS n FROM rtagged GROUP BY outcome"""

PRODUCT_LOAD_SQL = f"""WITH {_FEED_TAGS},
top AS (SELECT coalesce(max(product_id), 0) AS m FROM stored_products)
SELECT * FROM stored_products
UNION ALL
SELECT m + row_number() OVER (ORDER BY seq) AS product_id, store, category_id, nome AS name,
       coalesce(marca, '') AS brand, coalesce(preco, CAST(0 AS DECIMAL(18,2))) AS price, volume AS pack_label,
       coalesce(preco_por_kg, CAST(0 AS DECIMAL(18,2))) AS unit_price, url
FROM tagged, top WHERE outcome = 'inserted'"""

PRODUCT_LOAD_BY_BRAND_SQL = """WITH accepted AS (
  SELECT f.seq, f.store, c.category_id, f.nome AS name, coalesce(f.marca, '') AS brand, coalesce(f.preco, 0) AS price,
         f.volume AS pack_label, coalesce(f.preco_por_kg, 0) AS unit_price, f.url
  FROM product_feed f JOIN basket_categories c ON f.categoria = c.category WHERE f.nome <> ''),
fresh AS (
  SELECT * FROM accepted a
  WHERE NOT EXISTS (SELECT 1 FROM stored_products p
                    WHERE p.store = a.store AND p.name = a.name AND coalesce(p.brand, '') = a.brand)
  QUALIFY row_number() OVER (PARTITION BY store, name, brand ORDER BY seq) = 1)
SELECT * FROM stored_products
UNION ALL
SELECT (SELECT coalesce(max(product_id), 0) FROM stored_products) + row_number() OVER (ORDER BY seq), * EXCLUDE (seq)
FROM fresh"""

CATALOGUE_MERGE_SQL = """WITH latest AS (
  SELECT f.seq, f.store, c.category_id, f.nome AS name, coalesce(f.marca, '') AS brand, f.preco AS price,
         f.volume AS pack_label, coalesce(f.preco_por_kg, 0) AS unit_price, f.url
  FROM product_feed f JOIN basket_categories c ON f.categoria = c.category WHERE f.nome <> '' AND f.preco > 0
  QUALIFY row_number() OVER (PARTITION BY f.store, f.nome, coalesce(f.marca, '') ORDER BY f.seq DESC) = 1)
SELECT p.product_id, p.store, p.category_id, p.name, p.brand,
       CASE WHEN l.seq IS NULL THEN p.price ELSE l.price END AS price,
       CASE WHEN l.seq IS NULL THEN p.pack_label ELSE l.pack_label END AS pack_label,
       CASE WHEN l.seq IS NULL THEN p.unit_price ELSE l.unit_price END AS unit_price,
       CASE WHEN l.seq IS NULL THEN p.url ELSE l.url END AS url
FROM stored_products p LEFT JOIN latest l ON l.store = p.store AND l.name = p.name AND l.brand = coalesce(p.brand, '')
UNION ALL
SELECT (SELECT coalesce(max(product_id), 0) FROM stored_products) + row_number() OVER (ORDER BY seq), * EXCLUDE (seq)
FROM latest l WHERE NOT EXISTS (SELECT 1 FROM stored_products p
                                WHERE p.store = l.store AND p.name = l.name AND coalesce(p.brand, '') = l.brand)"""

STRICT_RATE_LOAD_SQL = f"""WITH {_PARSED},
payloads AS (SELECT batch_id, min(landed_at) AS landed FROM p GROUP BY batch_id HAVING bool_and(ok)),
fresh AS (SELECT p.series, p.month, p.rate_pct, landed, p.batch_id, p.seq FROM p JOIN payloads USING (batch_id)
          WHERE NOT EXISTS (SELECT 1 FROM stored_rates s WHERE s.series = p.series AND s.month = p.month)
          QUALIFY row_number() OVER (PARTITION BY p.series, p.month ORDER BY landed, p.batch_id, p.seq) = 1)
SELECT rate_id, series, month, rate_pct FROM stored_rates
UNION ALL
SELECT (SELECT coalesce(max(rate_id), 0) FROM stored_rates) + row_number() OVER (ORDER BY landed, batch_id, seq),
       series, month, rate_pct FROM fresh"""

CHECK_CONSTRAINTS_SQL = """
SELECT 'stored_products' AS table_name, 'not_null:category_id' AS check_name, count(*) FILTER (WHERE category_id IS NULL) AS violations FROM stored_products
UNION ALL SELECT 'stored_products', 'not_null:name', count(*) FILTER (WHERE name IS NULL) FROM stored_products
UNION ALL SELECT 'stored_products', 'not_null:price', count(*) FILTER (WHERE price IS NULL) FROM stored_products
UNION ALL SELECT 'stored_products', 'unique:product_id', coalesce(sum(n), 0) FROM (
  SELECT count(*) AS n FROM stored_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)
UNION ALL SELECT 'stored_products', 'unique:store,name', coalesce(sum(n), 0) FROM (
  SELECT count(*) AS n FROM stored_products WHERE store IS NOT NULL AND name IS NOT NULL GROUP BY store, name HAVING count(*) > 1)
UNION ALL SELECT 'stored_products', 'fk:category_id', count(*) FROM stored_products p
  WHERE category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM basket_categories c WHERE c.category_id = p.category_id)
UNION ALL SELECT 'stored_rates', 'not_null:month', count(*) FILTER (WHERE month IS NULL) FROM stored_rates
UNION ALL SELECT 'stored_rates', 'not_null:rate_pct', count(*) FILTER (WHERE rate_pct IS NULL) FROM stored_rates
UNION ALL SELECT 'stored_rates', 'unique:rate_id', coalesce(sum(n), 0) FROM (
  SELECT count(*) AS n FROM stored_rates WHERE rate_id IS NOT NULL GROUP BY rate_id HAVING count(*) > 1)
UNION ALL SELECT 'stored_rates', 'unique:series,month', coalesce(sum(n), 0) FROM (
  SELECT count(*) AS n FROM stored_rates WHERE series IS NOT NULL AND month IS NOT NULL GROUP BY series, month HAVING count(*) > 1)
UNION ALL SELECT 'basket_categories', 'unique:category', coalesce(sum(n), 0) FROM (
  SELECT count(*) AS n FROM basket_categories WHERE category IS NOT NULL GROUP BY category HAVING count(*) > 1)"""

UNKNOWN_FEED_CATEGORIES_SQL = """WITH counts AS (
  SELECT categoria, count(*) AS n_rows FROM product_feed WHERE categoria IS NOT NULL GROUP BY categoria),
unknown AS (SELECT * FROM counts WHERE categoria NOT IN (SELECT category FROM basket_categories))
SELECT u.categoria, u.n_rows, c.category AS suggested_category
FROM unknown u LEFT JOIN basket_categories c
  ON lower(strip_accents(trim(u.categoria))) = lower(strip_accents(trim(c.category)))"""

ORACLE_SQL = {
    "product_load_by_brand": PRODUCT_LOAD_BY_BRAND_SQL,
    "catalogue_merge": CATALOGUE_MERGE_SQL,
    "strict_rate_load": STRICT_RATE_LOAD_SQL,
    "unknown_feed_categories": UNKNOWN_FEED_CATEGORIES_SQL,
    "parse_rate_rows": PARSE_RATE_ROWS_SQL,
    "rate_quarantine": RATE_QUARANTINE_SQL,
    "read_rate_feed": READ_RATE_FEED_SQL,
    "new_rates": NEW_RATES_SQL,
    "rate_revisions": RATE_REVISIONS_SQL,
    "annual_inflation_from_feed": ANNUAL_INFLATION_FROM_FEED_SQL,
    "rate_ingest": RATE_INGEST_SQL,
    "clean_feed_rows": CLEAN_FEED_ROWS_SQL,
    "resolve_category": RESOLVE_CATEGORY_SQL,
    "new_products": NEW_PRODUCTS_SQL,
    "assign_ids": ASSIGN_IDS_SQL,
    "feed_quarantine": FEED_QUARANTINE_SQL,
    "lost_brand_duplicates": LOST_BRAND_DUPLICATES_SQL,
    "load_audit": LOAD_AUDIT_SQL,
    "product_load": PRODUCT_LOAD_SQL,
    "check_constraints": CHECK_CONSTRAINTS_SQL,
}
