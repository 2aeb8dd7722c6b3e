"""Products and stores compared: worked examples, and names that many stores carry."""

import itertools
from decimal import Decimal

from shelfprice import schemas
from shelfprice.functions.ordering import exact_median
from shelfprice.operators import products as P


def products_df(spark, rows):
    """Rows of (store, category_id, name, brand, price, pack_label)."""
    return spark.createDataFrame([(i, s, c, n, b, Decimal(p), label, None, None)
                                  for i, (s, c, n, b, p, label) in enumerate(rows, 1)], schemas.STORED_PRODUCTS)


def test_one_identity_however_the_name_is_written(spark):
    same = [("Café Sul 500g", "Sul"), ("CAFE 0,5 Kg sul", None), ("Sul Café, 0.500kg", ""), ("Café 500 G", "SUL")]
    other = [("Café Sul 2x500g", "Sul"), ("Café Sul", "Sul"), ("Café Sul 500ml", "Sul"), ("Café Norte 500g", None),
             ("Café Sul 500g 250g", None), ("Óleo 1L", "X"), ("oleo x 1000ml", None), ("Óleo X 1 litro", None)]
    rows = [(f"s{i % 3}", 5, n, b, "1", None) for i, (n, b) in enumerate(same + other)]
    rows.append(("s9", 6, "Café Sul 500g", "Sul", "1", None))
    got = {r.product_id: (r.identity, r.n_stores) for r in P.product_identities(products_df(spark, rows)).collect()}
    assert [got[i] for i in range(1, 5)] == [(1, 3)] * 4
    assert [got[i][0] for i in range(5, 14)] == [5, 6, 7, 8, 9, 10, 10, 10, 13]


def test_overlap_counts_every_common_name(spark):
    stores = {f"s{i:02}": {"arroz", f"p{i % 5}", f"q{i}"} for i in range(30)} | {"zz": {"only"}, "yy": {"ARROZ "}}
    rows = [(s, 1, n, None, "1", None) for s, names in stores.items() for n in names]
    rows += [("s00", 1, " Arroz", None, "1", None), ("zz", 1, "  ", None, "1", None), ("yy", 1, "", None, "1", None)]
    sets = {s: {n.strip().lower() for n in names} for s, names in stores.items()}
    want = {(a, b): (len(sets[a]), len(sets[b]), len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
            for a, b in itertools.combinations(sorted(sets), 2) if sets[a] & sets[b]}
    for block in (4, 1_000):
        got = P.store_assortment_overlap(products_df(spark, rows), block).collect()
        assert {(r.store_a, r.store_b): (r.n_a, r.n_b, r.n_common, r.share) for r in got} == want and len(got) == len(want)


def test_suspects_are_beyond_ten_times_the_median(spark):
    prices = {"A": ["1.00", "2.00", "3.00", "25.00", "25.01", "0.25", "0.24", "2.00", "3.00", "3.00"], "B": ["0.00"] * 3 + ["9.00"]}
    rows = [(f"u{c}{i}", "s", c, "n", None, Decimal(p)) for c, ps in prices.items() for i, p in enumerate(ps)]
    records = spark.createDataFrame(rows, "url string, store string, categoria string, nome string, volume string, "
                                          "preco_por_kg decimal(18,2)")
    got = {r.url: (r.median_price, r.ratio) for r in P.suspect_unit_prices(records).collect()}
    assert got == {"uA4": (2.5, 25.01 / 2.5), "uA6": (2.5, 0.24 / 2.5)}
    assert exact_median(records.limit(0), ["categoria"], "preco_por_kg").count() == 0


def test_whole_packs_reach_the_quantity(spark):
    from shelfprice.config import DEFAULT_CATEGORIES

    categories = spark.createDataFrame(DEFAULT_CATEGORIES, schemas.BASKET_CATEGORIES)
    rows = [("a", 3, "oil", None, "1.00", "0.3l"), ("a", 3, "oil", None, "2.00", "0.5l"), ("a", 3, "oil", None, "3.00", "0.9L"),
            ("a", 8, "salt", None, "5.00", "0.4kg"), ("a", 8, "salt", None, "0.00", "1.0kg"), ("a", 1, "rice", None, "1.00", "0.0kg"),
            ("a", 1, "rice", None, "1.00", None), ("b", 12, "?", None, "1.00", "1kg")]
    got = P.whole_pack_basket(products_df(spark, rows), categories).orderBy("category").collect()
    assert [(r.category, r.product_id, r.packs, float(r.surplus), float(r.cost), float(r.tier_total), float(r.full_total))
            for r in got] == [("Sal", 4, 3, 0.2, 15, 15, 18), ("Óleo de Soja", 1, 3, 0, 3, 3, 18)]


def test_brands_are_found_as_whole_words(spark):
    rows = [("a", 1, "x", b, "1", None) for b in ["Sul", "SUL ", "Sul", "Café do Sul", "Zé", "zé", "!", "", None]]
    names = {"Arroz Sulino 1kg": None, "Arroz SÚL": "Sul", "cafe do sul Ze": "Café do Sul", "Ze Sul": "Zé", "": None, "café sul do": "Sul"}
    rows += [("a", 1, n, b, "1", None) for n, b in zip(names, [None, "", " ", None, None, None])]
    got = {r.name: r.found_brand for r in P.missing_brands(products_df(spark, rows)).collect()}
    assert got == {n: b for n, b in names.items() if b}
    assert P.missing_brands(products_df(spark, rows[-2:])).count() == 0
