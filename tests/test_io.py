"""Feed round trips, appends and category seeding."""

import os
import uuid
from decimal import Decimal

from shelfprice import schemas
from shelfprice.plans import io
from shelfprice.sources import tables
from shelfprice.sources.storage import shared_dir


def fresh_path(spark, name):
    return f"{shared_dir(spark)}/tests/{uuid.uuid4().hex}/{name}"


def test_feed_round_trip_holds_the_new_records_alone(spark, data_dir):
    feed = spark.read.parquet(os.path.join(data_dir, "odd", "product_feed.parquet"))
    tables.write_product_feed(feed.limit(3), fresh_path(spark, "feed"))
    path = fresh_path(spark, "feed")
    back = tables.write_product_feed(feed, path)
    assert sorted(back.collect()) == sorted(feed.select(*schemas.PRODUCT_FEED.fieldNames()).collect())
    assert tables.read_product_feed(spark, path, "json").count() == feed.count()


def test_unicode_text_survives(spark):
    # made-up records with accents and symbols
    rows = [(1, "s", "Açúcar", "Café Moído 500g ☕", "Marca & Cia", Decimal("7.50"), "0.5kg", Decimal("15.00"), None)]
    df = spark.createDataFrame(rows, schemas.PRODUCT_FEED)
    back = tables.write_product_feed(df, fresh_path(spark, "feed")).collect()
    assert back[0].nome == "Café Moído 500g ☕" and back[0].preco == Decimal("7.50")


def test_unreadable_feed_gives_no_rows(spark):
    assert tables.read_product_feed(spark, fresh_path(spark, "missing")).count() == 0


def test_append_keeps_earlier_rows(spark, data_dir):
    stored = spark.read.parquet(os.path.join(data_dir, "sf0.001", "stored_products.parquet"))
    batch = stored.limit(2).selectExpr("product_id + 1000000 AS product_id", *stored.columns[1:])
    out = io.append_batch(spark, stored, batch)
    assert out.count() == stored.count() + 2
    assert stored.subtract(out).count() == 0


def test_seed_only_when_empty(spark):
    existing = spark.createDataFrame([(9, "Sal", Decimal("1"), "kg", "extra")], schemas.BASKET_CATEGORIES)
    assert io.seed_category_table(existing, fresh_path(spark, "cats")).count() == 1
    empty = spark.createDataFrame([], schemas.BASKET_CATEGORIES)
    seeded = io.seed_category_table(empty, fresh_path(spark, "cats")).collect()
    assert sorted(r.category_id for r in seeded) == list(range(1, 9))
    assert {r.category: r.tier for r in seeded}["Farinha"] == "extra"


def test_rate_feed_range(spark, data_dir):
    feed = spark.read.parquet(os.path.join(data_dir, "odd", "rate_feed.parquet"))
    rows = tables.read_rate_feed(feed, "2015-01-01", "2024-12-31").collect()
    assert rows and all(r.month.year in range(2015, 2025) for r in rows)


def test_damaged_feed_is_never_read_in_part(spark, data_dir):
    # made-up feed files: one good, one with a broken line
    path = fresh_path(spark, "feed_json")
    os.makedirs(path)
    with open(f"{path}/part-0.json", "w", encoding="utf-8") as f:
        f.write('{"seq": 1, "store": "s", "nome": "Sal 1kg", "preco": 2.5}\n')
    assert tables.read_product_feed(spark, path, fmt="json").count() == 1
    with open(f"{path}/part-1.json", "w", encoding="utf-8") as f:
        f.write('{"seq": 2, "store": "s", "nome": \n')
    assert tables.read_product_feed(spark, path, fmt="json").count() == 0
    feed = spark.read.parquet(os.path.join(data_dir, "odd", "product_feed.parquet"))
    stored = fresh_path(spark, "feed_parquet")
    feed.repartition(4).write.parquet(stored)
    with open(f"{stored}/part-00009.snappy.parquet", "wb") as f:
        f.write(b"PAR1 made up, not a table PAR1")
    assert tables.read_product_feed(spark, stored).count() == 0


def test_seeding_a_filled_table_returns_it_unchanged(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    given = spark.read.parquet(os.path.join(root, "basket_categories.parquet"))
    out = io.seed_categories(spark, root)
    assert sorted(out.collect()) == sorted(given.select(*schemas.BASKET_CATEGORIES.fieldNames()).collect())


def test_extracted_feed_arrives_in_url_order(spark, data_dir):
    from shelfprice.plans.catalogue import catalogue_extract_job

    root = os.path.join(data_dir, "sf0.01")
    t = {n: spark.read.parquet(os.path.join(root, f"{n}.parquet"))
         for n in ("sitemap_docs", "shop_pages", "category_rules", "blocked_terms")}
    feed = catalogue_extract_job(t["sitemap_docs"], t["shop_pages"], t["category_rules"], t["blocked_terms"],
                                 fresh_path(spark, "feed")).collect()
    seqs = [r.seq for r in feed]
    assert len(set(seqs)) == len(seqs) > 0
    assert [(r.url, r.store) for r in feed] == sorted((r.url, r.store) for r in feed)
