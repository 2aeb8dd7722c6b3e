"""Basket winners, packs, costs and totals."""

from decimal import Decimal

from pyspark.sql import functions as F

from shelfprice import schemas
from shelfprice.config import DEFAULT_CATEGORIES
from shelfprice.operators import basket as B

# (product_id, category_id, price, pack_label, unit_price)
PRODUCTS = [
    (1, 1, "20.00", "5.0kg", "4.00"), (2, 1, "9.00", "1.0kg", "9.00"),
    (3, 2, "7.50", "1.0kg", "7.50"), (4, 2, "6.00", "0.5kg", "12.00"),
    (5, 3, "7.00", "0.9L", "7.78"), (6, 3, "10.00", "1.0l", "10.00"),
    (7, 4, "18.00", "5.0kg", "3.60"), (8, 4, "6.00", "1.0kg", "6.00"),
    (9, 5, "15.00", "0.5kg", "30.00"), (10, 5, "12.00", "0.25kg", "48.00"),
    (11, 6, "3.00", "0.5kg", "6.00"), (12, 6, "5.00", "0.5kg", "10.00"),
    (13, 7, "5.00", "1.0kg", "5.00"), (14, 8, "2.00", "1.0kg", "2.00"),
    (15, 8, "0.00", "1.0kg", "0.00"), (16, 5, "30.00", "1.0kg", "30.00"),
]


def products_df(spark, store="s1"):
    rows = [(pid, store, cat, f"p{pid}", "b", Decimal(p), label, Decimal(u), None)
            for pid, cat, p, label, u in PRODUCTS]
    return spark.createDataFrame(rows, schemas.STORED_PRODUCTS)


def categories_df(spark):
    return spark.createDataFrame(DEFAULT_CATEGORIES, schemas.BASKET_CATEGORIES)


def test_reports_follow_the_worked_basket(spark):
    lines = B.basket_lines(products_df(spark), categories_df(spark))
    rep = B.basket_reports(lines).collect()
    cheapest = sorted([r for r in rep if r.pick == "cheapest"], key=lambda r: (r.tier, r.category.encode()))
    priciest = sorted([r for r in rep if r.pick == "priciest"], key=lambda r: (r.tier, r.category.encode()))
    assert [r.product_id for r in cheapest] == [1, 7, 9, 3, 5, 13, 11, 14]
    assert [r.packs for r in cheapest] == [1, 0, 1, 2, 1, 1, 2, 1]
    assert [r.product_id for r in priciest] == [2, 8, 10, 4, 6, 13, 12, 14]
    assert [r.packs for r in priciest] == [5, 1, 2, 4, 1, 1, 2, 1]
    summary = {r.pick: (str(r.base), str(r.extra), str(r.full)) for r in B.basket_summary(lines).collect()}
    assert summary == {"cheapest": ("60.60", "10.50", "71.10"), "priciest": ("108.00", "14.50", "122.50")}


def test_packs_round_up_option(spark):
    df = spark.createDataFrame([(Decimal("2.1"), "0.3kg"), (Decimal("1"), "0.3kg"), (Decimal("1"), None),
                                (Decimal("1"), "0.0kg"), (Decimal("1"), "kg")], "q decimal(12,3), l string")
    up = [r.p for r in df.select(B.packs_needed_col(F.col("q"), F.col("l"), "up").alias("p")).collect()]
    near = [r.p for r in df.select(B.packs_needed_col(F.col("q"), F.col("l")).alias("p")).collect()]
    assert up == [7, 4, None, None, None]
    assert near == [7, 3, None, None, None]


def test_cheapest_never_exceeds_priciest_and_partitioning_does_not_matter(spark):
    many = products_df(spark, "s1").unionByName(products_df(spark, "s2").withColumn(
        "product_id", F.col("product_id") + 100))
    base = B.basket_summary(B.basket_lines(many, categories_df(spark))).collect()
    spread = B.basket_summary(B.basket_lines(many.repartition(7), categories_df(spark))).collect()
    assert sorted(base) == sorted(spread)
    by_store = {}
    for r in base:
        by_store.setdefault(r.store, {})[r.pick] = r
    for picks in by_store.values():
        for col in ("base", "extra", "full"):
            assert picks["cheapest"][col] <= picks["priciest"][col]


def test_ranking_shares_ranks_on_ties(spark):
    from shelfprice.functions.ordering import with_rank

    df = spark.createDataFrame([("a", Decimal("3")), ("b", Decimal("1")), ("c", Decimal("1")), ("d", Decimal("2"))],
                               "store string, full decimal(18,2)")
    got = {r.store: r.rank for r in with_rank(df, "full", num_partitions=3).collect()}
    assert got == {"b": 1, "c": 1, "d": 3, "a": 4}


def test_consecutive_positions(spark):
    from shelfprice.functions.ordering import with_position

    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("seq"))
    got = sorted((r.seq, r.pos) for r in with_position(df, ["seq"], "pos", start=11, num_partitions=5).collect())
    assert got == [(i, i + 11) for i in range(1000)]


def test_single_reports_in_report_order(spark):
    lines = B.basket_lines(products_df(spark), categories_df(spark))
    reports = B.basket_reports(lines)
    first = [r.product_id for r in B.basket_report(reports, "cheapest").collect()]
    assert first == [1, 7, 9, 3, 5]
    fourth = B.basket_report(reports, "priciest", with_extra=True).collect()
    assert [r.product_id for r in fourth] == [2, 8, 10, 4, 6, 13, 12, 14]
    assert {str(r.full_total) for r in fourth} == {"122.50"}


def test_approx_quartiles_lie_near_the_exact_rank(spark, data_dir):
    import math
    import os
    from bisect import bisect_left, bisect_right

    root = os.path.join(data_dir, "sf0.1")
    products = spark.read.parquet(f"{root}/stored_products.parquet")
    cats = spark.read.parquet(f"{root}/basket_categories.parquet")
    got = {r.category_id: r for r in B.approx_unit_price_quantiles(products, cats).collect()}
    values = {}
    for r in B.priced_products(products).join(cats.select("category_id"), "category_id").collect():
        values.setdefault(r.category_id, []).append(float(r.unit_price))
    assert set(got) == set(values)
    for cid, v in values.items():
        v.sort()
        n = len(v)
        assert got[cid].n == n
        for p, q in ((0.25, got[cid].p25), (0.5, got[cid].p50), (0.75, got[cid].p75)):
            assert q in v
            exact = math.ceil(p * n)
            lo, hi = bisect_left(v, q) + 1, bisect_right(v, q)
            assert lo - 0.01 * n <= exact <= hi + 0.01 * n


def test_report_text_columns(spark):
    long_name = "Café Torrado e Moído Extraforte Família Econômica 500g"
    rows = [(1, "s1", 5, long_name, "b", Decimal("7.5"), None, Decimal("15"), None),
            (2, "s1", 1, "Arroz", "b", Decimal("20"), "kg", Decimal("4"), None)]
    df = spark.createDataFrame(rows, schemas.STORED_PRODUCTS)
    reports = B.basket_reports(B.basket_lines(df, categories_df(spark)))
    got = {(r.pick, r.category): r for r in B.report_columns(reports).collect()}
    cafe = got[("cheapest", "Café")]
    assert cafe.name_text == long_name[:44] and len(cafe.name_text) == 44
    assert (cafe.label_text, cafe.price_text, cafe.unit_price_text, cafe.packs_text, cafe.cost_text) == \
        ("—", "7.50", "15.00", "—", "7.50")
    arroz = got[("priciest", "Arroz")]
    assert (arroz.label_text, arroz.packs_text, arroz.cost_text) == ("kg", "—", "20.00")


def test_line_cost_falls_back_to_pack_price_then_zero(spark):
    df = spark.createDataFrame([(Decimal("0.9"), Decimal("7.78"), Decimal("7.00")),
                                (Decimal("0.9"), Decimal("0.00"), Decimal("7.00")),
                                (Decimal("0.9"), None, Decimal("7.00")),
                                (Decimal("0.9"), None, None)],
                               "q decimal(12,3), u decimal(18,2), p decimal(18,2)")
    got = [r.c for r in df.select(B.line_cost_col(F.col("q"), F.col("u"), F.col("p")).alias("c")).collect()]
    assert got == [Decimal("7.00200"), Decimal("6.30000"), Decimal("6.30000"), Decimal("0.00000")]
