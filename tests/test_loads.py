"""Product and rate loads: outcomes, ids, reruns and audits."""

import datetime as dt
import os
import uuid
from decimal import Decimal

from shelfprice import schemas
from shelfprice.config import DEFAULT_CATEGORIES
from shelfprice.operators import load as L
from shelfprice.plans import loads
from shelfprice.sources.storage import shared_dir

# Feed rows: (seq, categoria, nome, marca, preco) and the outcome each should get.
FEED = [
    (0, "Sal", "", "M1", "1.00", "unnamed"),
    (1, "Chá", "Blend X", "M1", "9.00", "unknown_category"),
    (2, "Café", "Blend X", "M1", "9.00", "inserted"),
    (3, "Arroz", "Arroz A", "M1", "1.00", "duplicate"),
    (4, "Sal", "Sal Z", "M1", "2.00", "inserted"),
    (5, "Sal", "Sal Z", "M2", "3.00", "duplicate"),
    (6, "Sal", "Sal Y", None, None, "inserted"),
    (7, "sal", "Sal W", "M1", "1.00", "unknown_category"),
    (8, None, None, None, None, "unnamed"),
    (9, "Sal", " ", "M1", "1.00", "inserted"),
]


def feed_df(spark):
    rows = [(s, "s1", c, n, m, Decimal(p) if p else None, "1.0kg", Decimal(p) if p else None, None)
            for s, c, n, m, p, _ in FEED]
    return spark.createDataFrame(rows, schemas.PRODUCT_FEED)


def stored_df(spark):
    return spark.createDataFrame([(1, "s1", 1, "Arroz A", "M0", Decimal("5.00"), "5.0kg", Decimal("1.00"), None)],
                                 schemas.STORED_PRODUCTS)


def categories_df(spark):
    return spark.createDataFrame(DEFAULT_CATEGORIES, schemas.BASKET_CATEGORIES)


def fresh_path(spark, name):
    return f"{shared_dir(spark)}/tests/{uuid.uuid4().hex}/{name}"


def test_outcomes_and_quarantine(spark):
    tagged = L.tag_feed_rows(feed_df(spark), stored_df(spark), categories_df(spark))
    got = {r.seq: r.outcome for r in tagged.collect()}
    assert got == {s: o for s, _, _, _, _, o in FEED}
    q = {r.seq: (r.reason, r.kept_by) for r in L.feed_quarantine(tagged).collect()}
    assert q[3] == ("duplicate", None) and q[5] == ("duplicate", 4)
    lost = {r.seq: (r.marca, r.kept_brand) for r in L.lost_brand_duplicates(tagged).collect()}
    assert lost == {3: ("M1", "M0"), 5: ("M2", "M1")}


def test_load_inserts_once_and_counts_add_up(spark):
    path = loads.stage_table(stored_df(spark), fresh_path(spark, "stored_products"))
    first = loads.product_load_job(feed_df(spark), path, categories_df(spark))
    rows = {r.name: r for r in first.table.collect()}
    assert sorted((r.product_id, r.name) for r in rows.values()) == [
        (1, "Arroz A"), (2, "Blend X"), (3, "Sal Z"), (4, "Sal Y"), (5, " ")]
    assert rows["Sal Y"].brand == "" and rows["Sal Y"].price == Decimal("0.00")
    assert first.counts["inserted"] == 4
    assert sum(v for k, v in first.counts.items() if k != "received") == first.counts["received"] == len(FEED)
    second = loads.product_load_job(feed_df(spark), path, categories_df(spark))
    assert second.counts.get("inserted", 0) == 0
    assert second.table.count() == 5


def test_empty_feed_loads_nothing(spark):
    path = loads.stage_table(stored_df(spark), fresh_path(spark, "stored_products"))
    empty = spark.createDataFrame([], schemas.PRODUCT_FEED)
    res = loads.product_load_job(empty, path, categories_df(spark))
    assert res.table.count() == 1 and res.counts == {"received": 0}


def test_rate_ingest_is_idempotent(spark):
    landed = dt.datetime(2024, 3, 1)
    feed = spark.createDataFrame([
        (1, 0, "cpi", "01/01/2020", "0,5", landed), (1, 1, "cpi", "01/02/2020", "0,6", landed),
        (1, 2, "cpi", "01/02/2020", "0,9", landed), (1, 3, "cpi", "xx", "0,9", landed),
        (2, 0, "cpi", "01/01/2020", "0,8", dt.datetime(2024, 4, 1))], schemas.RATE_FEED)
    stored = spark.createDataFrame([(7, "cpi", dt.date(2019, 12, 1), 0.1)], schemas.STORED_RATES)
    path = loads.stage_table(stored, fresh_path(spark, "stored_rates"))
    q = fresh_path(spark, "quarantine")
    res = loads.rate_ingest_job(feed, path, q)
    got = sorted((r.rate_id, r.month, r.rate_pct) for r in res.table.collect())
    assert got == [(7, dt.date(2019, 12, 1), 0.1), (8, dt.date(2020, 1, 1), 0.5), (9, dt.date(2020, 2, 1), 0.6)]
    assert res.counts == {"inserted": 2, "duplicate": 2, "rejected": 1, "received": 5}
    assert [r.reason for r in spark.read.parquet(q).collect()] == ["bad_date"]
    again = loads.rate_ingest_job(feed, path, q)
    assert again.table.count() == 3 and again.counts.get("inserted", 0) == 0


def test_check_constraints_counts(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    got = {(r.table_name, r.check_name): r.violations for r in loads.check_constraints(spark, root).collect()}
    assert len(got) == 11 and all(v >= 0 for v in got.values())


def test_catalogue_refresh_twice_equals_once(spark, data_dir):
    from shelfprice.plans.catalogue import catalogue_extract_job

    root = os.path.join(data_dir, "sf0.01")
    t = {n: spark.read.parquet(f"{root}/{n}.parquet") for n in
         ("sitemap_docs", "shop_pages", "category_rules", "blocked_terms", "stored_products", "basket_categories")}
    run = fresh_path(spark, "refresh")
    path = loads.stage_table(t["stored_products"], run + "/catalogue")
    for attempt in range(2):
        feed = catalogue_extract_job(t["sitemap_docs"], t["shop_pages"], t["category_rules"], t["blocked_terms"],
                                     f"{run}/feed{attempt}")
        res = loads.product_load_job(feed, path, t["basket_categories"])
        if attempt == 0:
            after_one = sorted(res.table.collect())
            assert res.counts.get("inserted", 0) > 0
    assert sorted(spark.read.parquet(path).collect()) == after_one
    ids = [r.product_id for r in after_one]
    assert len(ids) == len(set(ids))


def test_constraint_violations_are_counted(spark):
    products = spark.createDataFrame([
        (1, "s1", 1, "A", None, Decimal("1.00"), None, None, None),
        (1, "s1", 2, "B", None, Decimal("1.00"), None, None, None),   # repeated id
        (2, "s1", 9, "A", None, Decimal("1.00"), None, None, None),   # repeated (store, name), orphan category
        (3, "s2", None, None, None, None, None, None, None),           # nulls do not count as repeats
        (4, "s2", None, None, None, None, None, None, None),
    ], schemas.STORED_PRODUCTS)
    rates = spark.createDataFrame([(1, "x", dt.date(2020, 1, 1), 1.0), (1, "x", dt.date(2020, 1, 1), None)],
                                  schemas.STORED_RATES)
    got = {(r.table_name, r.check_name): r.violations
           for r in L.check_constraints(products, rates, categories_df(spark)).collect()}
    assert got == {
        ("stored_products", "not_null:category_id"): 2, ("stored_products", "not_null:name"): 2,
        ("stored_products", "not_null:price"): 2, ("stored_products", "unique:product_id"): 2,
        ("stored_products", "unique:store,name"): 2, ("stored_products", "fk:category_id"): 1,
        ("stored_rates", "not_null:month"): 0, ("stored_rates", "not_null:rate_pct"): 1,
        ("stored_rates", "unique:rate_id"): 2, ("stored_rates", "unique:series,month"): 2,
        ("basket_categories", "unique:category"): 0,
    }


def test_another_brand_is_another_product(spark):
    path = loads.stage_table(stored_df(spark), fresh_path(spark, "stored_products"))
    fresh = L.new_products(feed_df(spark), stored_df(spark), categories_df(spark), L.BRAND_KEY).collect()
    assert sorted((r.seq, r.marca) for r in fresh) == [(2, "M1"), (3, "M1"), (4, "M1"), (5, "M2"), (6, ""), (9, "M1")]
    first = loads.product_load_job(feed_df(spark), path, categories_df(spark), key=L.BRAND_KEY)
    assert {(r.name, r.brand): r.product_id for r in first.table.collect()} == {
        ("Arroz A", "M0"): 1, ("Blend X", "M1"): 2, ("Arroz A", "M1"): 3, ("Sal Z", "M1"): 4, ("Sal Z", "M2"): 5,
        ("Sal Y", ""): 6, (" ", "M1"): 7}
    second = loads.product_load_job(feed_df(spark), path, categories_df(spark), key=L.BRAND_KEY)
    assert second.counts.get("inserted", 0) == 0


def test_merge_refreshes_prices_and_changes_nothing_twice(spark):
    # made-up feed: (seq, categoria, nome, marca, preco, volume, preco_por_kg)
    feed = [(1, "Arroz", "Arroz A", "M0", "6.00", "5.0kg", "1.20"), (2, "Sal", "Arroz A", "M0", "7.00", None, None),
            (3, "Arroz", "Arroz A", "M0", "0.00", "5.0kg", "0.00"), (4, "Arroz", "Arroz A", "M0", None, "1.0kg", None),
            (5, "Sal", "Sal Z", None, "2.00", "1.0kg", "2.00"), (6, "Sal", "Sal Z", "", "3.00", "1.0kg", "3.00"),
            (7, "Sal", "Sal Y", "M1", "4.00", "1.0kg", "4.00"), (8, "Chá", "Chá", "M1", "4.00", "1.0kg", "4.00"),
            (9, "Sal", None, "M1", "4.00", "1.0kg", "4.00")]

    def money(x):
        return Decimal(x) if x else None

    feed = spark.createDataFrame([(s, "s1", c, n, m, money(p), v, money(u), f"u{s}") for s, c, n, m, p, v, u in feed],
                                 schemas.PRODUCT_FEED)
    stored = stored_df(spark).union(spark.createDataFrame(
        [(i, "s1", 8, "Sal Z", b, Decimal("9"), "2.0kg", Decimal("4.5"), "old") for i, b in ((5, None), (6, ""), (7, "M9"))],
        schemas.STORED_PRODUCTS))
    path = loads.stage_table(stored, fresh_path(spark, "stored_products"))
    once = fresh_path(spark, "merged")
    result = loads.catalogue_merge_job(feed, path, categories_df(spark), once)
    rows = {r.product_id: (r.category_id, r.name, r.brand, r.price, r.pack_label, r.unit_price, r.url)
            for r in result.table.collect()}
    assert rows == {1: (1, "Arroz A", "M0", Decimal("7"), None, Decimal("0"), "u2"),
                    5: (8, "Sal Z", None, Decimal("3"), "1.0kg", Decimal("3"), "u6"),
                    6: (8, "Sal Z", "", Decimal("3"), "1.0kg", Decimal("3"), "u6"),
                    7: (8, "Sal Z", "M9", Decimal("9"), "2.0kg", Decimal("4.5"), "old"),
                    8: (8, "Sal Y", "M1", Decimal("4"), "1.0kg", Decimal("4"), "u7")}
    assert result.counts == {"inserted": 1, "refreshed": 2, "skipped": 6, "received": 9}
    again = loads.catalogue_merge_job(feed, once, categories_df(spark), fresh_path(spark, "merged"))
    assert sorted(again.table.collect()) == sorted(result.table.collect()) and again.counts["inserted"] == 0


def test_one_bad_row_rejects_its_payload(spark):
    def day(d):
        return dt.datetime(2024, 3, d)

    # made-up payloads: 3 landed first, 1 has a bad row and landed twice, 2 revises 3 and adds two months
    rows = [(1, 0, "cpi", "01/01/2024", "9", day(2)), (1, 1, "cpi", "01/05/2024", "n/d", day(2))] * 2
    rows += [(2, 1, "cpi", "01/02/2024", "2", day(3)), (2, 0, "cpi", "01/03/2024", "3", day(3)),
             (2, 2, "cpi", "01/01/2024", "7", day(3)), (3, 0, "cpi", "01/01/2024", "1,5", day(1)),
             (4, 0, "cpi", "01/12/2023", "8", day(4))]
    feed = spark.createDataFrame(rows, schemas.RATE_FEED)
    stored = spark.createDataFrame([(40, "cpi", dt.date(2023, 12, 1), 0.1)], schemas.STORED_RATES)
    path, report = (loads.stage_table(stored, fresh_path(spark, "rates")), fresh_path(spark, "report"))
    result = loads.strict_rate_load_job(feed, path, report)
    assert sorted((r.rate_id, r.month.month, r.rate_pct) for r in result.table.collect()) == [
        (40, 12, 0.1), (41, 1, 1.5), (42, 3, 3.0), (43, 2, 2.0)]
    assert result.counts == {"loaded": 3, "rejected": 1, "inserted": 3}
    assert [(r.batch_id, r.seq) for r in spark.read.parquet(f"{report}/bad_rows").collect()] == [(1, 1)]
    assert loads.strict_rate_load_job(feed, path).counts["inserted"] == 0


def test_whole_job_runs_again_without_adding_anything(spark, data_dir):
    t = {n: spark.read.parquet(f"{data_dir}/sf0.001/{n}.parquet") for n in
         ("sitemap_docs", "shop_pages", "category_rules", "blocked_terms", "rate_feed", "stored_products", "stored_rates",
          "basket_categories")}
    catalogue, rates = (loads.stage_table(t[n], fresh_path(spark, n)) for n in ("stored_products", "stored_rates"))

    def run():
        out = fresh_path(spark, "out")
        report = loads.refresh_reports_job(t["sitemap_docs"], t["shop_pages"], t["category_rules"], t["blocked_terms"],
                                           t["rate_feed"], catalogue, rates, t["basket_categories"], out)
        counts = {(r.load, r.outcome): r.n for r in spark.read.parquet(f"{out}/counts").collect()}
        return sorted(report.collect()), counts, spark.read.parquet(f"{out}/basket_reports").count()

    first, counts, lines = run()
    assert first and lines and counts["products", "inserted"] and counts["rates", "inserted"]
    again, counts, _ = run()
    assert again == first and ("products", "inserted") not in counts and ("rates", "inserted") not in counts
    months = spark.read.parquet(rates).selectExpr("min(month)", "max(month)").first()
    assert dt.date(2015, 1, 1) <= months[0] and months[1] <= dt.date(2024, 12, 1)
