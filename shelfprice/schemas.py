"""Explicit schemas of the stored tables and the wire feeds."""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
QTY = T.DecimalType(12, 3)

BASKET_CATEGORIES = T.StructType([
    T.StructField("category_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("required_qty", QTY),
    T.StructField("unit", T.StringType()),
    T.StructField("tier", T.StringType()),
])

STORED_PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("store", T.StringType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("pack_label", T.StringType()),
    T.StructField("unit_price", MONEY),
    T.StructField("url", T.StringType()),
])

PRODUCT_FEED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("store", T.StringType()),
    T.StructField("categoria", T.StringType()),
    T.StructField("nome", T.StringType()),
    T.StructField("marca", T.StringType()),
    T.StructField("preco", MONEY),
    T.StructField("volume", T.StringType()),
    T.StructField("preco_por_kg", MONEY),
    T.StructField("url", T.StringType()),
])

RATE_FEED = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("series", T.StringType()),
    T.StructField("data", T.StringType()),
    T.StructField("valor", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

STORED_RATES = T.StructType([
    T.StructField("rate_id", T.LongType()),
    T.StructField("series", T.StringType()),
    T.StructField("month", T.DateType()),
    T.StructField("rate_pct", T.DoubleType()),
])

PRICE_HISTORY = T.StructType([
    T.StructField("obs_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("price", MONEY),
    T.StructField("unit_price", MONEY),
])

SITEMAP_DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("store", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("xml", T.StringType()),
])

SHOP_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("store", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

CATEGORY_RULES = T.StructType([
    T.StructField("priority", T.IntegerType()),
    T.StructField("pattern", T.StringType()),
    T.StructField("category", T.StringType()),
])

BLOCKED_TERMS = T.StructType([T.StructField("term", T.StringType())])

TABLE_SCHEMAS = {
    "category_rules": CATEGORY_RULES,
    "blocked_terms": BLOCKED_TERMS,
    "basket_categories": BASKET_CATEGORIES,
    "stored_products": STORED_PRODUCTS,
    "product_feed": PRODUCT_FEED,
    "rate_feed": RATE_FEED,
    "stored_rates": STORED_RATES,
    "price_history": PRICE_HISTORY,
    "sitemap_docs": SITEMAP_DOCS,
    "shop_pages": SHOP_PAGES,
}
