"""Hot keys, missing categories and unit mismatches on hand-built rows."""

import random
from decimal import Decimal

from shelfprice import schemas
from shelfprice.config import DEFAULT_CATEGORIES
from shelfprice.operators import basket as B
from shelfprice.operators import load as L


def categories_df(spark):
    return spark.createDataFrame(DEFAULT_CATEGORIES, schemas.BASKET_CATEGORIES)


def plain_tags(feed_rows, stored_keys, category_names):
    """Outcome of each feed row, decided one row at a time in seq order."""
    taken, out = set(stored_keys), {}
    for seq, store, categoria, nome in sorted(feed_rows):
        if not nome:
            out[seq] = "unnamed"
        elif categoria not in category_names:
            out[seq] = "unknown_category"
        elif (store, nome) in taken:
            out[seq] = "duplicate"
        else:
            taken.add((store, nome))
            out[seq] = "inserted"
    return out


def test_hot_product_key_is_tagged_like_a_row_by_row_load(spark):
    rng = random.Random(7)
    names = [f"Produto {i}" for i in range(300)]
    cats = ["Arroz", "Sal", "Chá", "Café"]
    rows = []
    for seq in range(6000):
        if seq % 3 == 0:  # a third of all rows: one store, one name
            rows.append((seq, "s000-0001", "Arroz", "Arroz Hot 5kg"))
        else:
            rows.append((seq, rng.choice(["s000-0001", "s1", "s2"]), rng.choice(cats),
                         rng.choice(names + ["", None])))
    rng.shuffle(rows)
    feed = spark.createDataFrame(
        [(s, st, c, n, "m", Decimal("1.00"), "1.0kg", Decimal("1.00"), None) for s, st, c, n in rows],
        schemas.PRODUCT_FEED).repartition(9)
    stored = spark.createDataFrame([(1, "s1", 1, "Produto 3", "m", Decimal("1.00"), None, None, None)],
                                   schemas.STORED_PRODUCTS)
    conf = spark.conf
    saved = {k: conf.get(k) for k in ("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
                                      "spark.sql.adaptive.skewJoin.skewedPartitionFactor",
                                      "spark.sql.autoBroadcastJoinThreshold")}
    try:
        conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
        conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1.5")
        conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        got = {r.seq: r.outcome for r in L.tag_feed_rows(feed, stored, categories_df(spark)).collect()}
        lean = {r.seq: r.outcome for r in L.tag_feed_rows(feed, stored, categories_df(spark), keepers=False).collect()}
    finally:
        for k, v in saved.items():
            conf.set(k, v)
    want = plain_tags(rows, {("s1", "Produto 3")}, {c[1] for c in DEFAULT_CATEGORIES})
    assert got == want and lean == want


def products(spark, rows):
    return spark.createDataFrame(
        [(pid, store, cat, f"p{pid}", "b", Decimal(price), label, Decimal(unit) if unit else None, None)
         for pid, store, cat, price, label, unit in rows], schemas.STORED_PRODUCTS)


def test_coverage_and_ranking_with_missing_categories(spark):
    full = [(i, "s1", i, "2.00", "1.0kg", "2.00") for i in range(1, 9)]
    full2 = [(10 + i, "s3", i, "2.00", "1.0kg", "2.00") for i in range(1, 9)]
    partial = [(100 + i, "s2", i, "1.00", "1.0kg", "1.00") for i in range(1, 8)]  # no Sal
    unpriced = [(200, "s2", 8, "0.00", "1.0kg", "0.00"), (201, "s4", 99, "1.00", "1.0kg", "1.00")]
    df = products(spark, full + full2 + partial + unpriced)
    cov = sorted((r.store, r.category, r.tier) for r in B.basket_coverage(df, categories_df(spark)).collect())
    assert ("s2", "Sal", "extra") in cov and not [c for c in cov if c[0] in ("s1", "s3")]
    assert len([c for c in cov if c[0] == "s4"]) == 8
    summary = B.basket_summary(B.basket_lines(df, categories_df(spark)))
    ranking = {r.store: r.rank for r in B.store_basket_ranking(summary, categories_df(spark)).collect()}
    assert ranking == {"s1": 1, "s3": 1}


def test_unit_mismatches(spark):
    df = products(spark, [(1, "s1", 3, "5.00", "1.0kg", "5.00"), (2, "s1", 3, "5.00", "0.9L", "5.00"),
                          (3, "s1", 1, "5.00", "1.0l", "5.00"), (4, "s1", 1, "5.00", None, None),
                          (5, "s1", 1, "5.00", "1.0KG", "5.00"), (6, "s1", 42, "5.00", "1.0l", "5.00")])
    got = sorted((r.product_id, r.label_unit, r.category_unit)
                 for r in B.unit_mismatch_products(df, categories_df(spark)).collect())
    assert got == [(1, "kg", "L"), (3, "L", "kg")]
