"""Price histories worked out by hand: late and tied readings, months without prices, rates of -100 %."""

import datetime as dt
import math
from decimal import Decimal

import pytest

from shelfprice import schemas
from shelfprice.config import DEFAULT_CATEGORIES
from shelfprice.operators import history as H


def at(text):
    return dt.datetime.fromisoformat(text)


def readings(spark, rows):
    """Rows of (obs_id, product_id, time, price, unit price)."""
    return spark.createDataFrame([(i, p, at(t), *(None if x is None else Decimal(str(x)) for x in (a, b)))
                                  for i, p, t, a, b in rows], schemas.PRICE_HISTORY)


@pytest.fixture(scope="module")
def products(spark):
    # prices in the catalogue are not those of the readings
    rows = [(i, store, category, f"P{i}", None, Decimal("99"), None, Decimal("99"), None)
            for i, store, category in [(1, "a", 1), (2, "a", 1), (3, "a", 6), (4, "b", 1), (5, "b", 12), (6, "c", 1)]]
    return spark.createDataFrame(rows, schemas.STORED_PRODUCTS)


@pytest.fixture(scope="module")
def categories(spark):
    return spark.createDataFrame(DEFAULT_CATEGORIES, schemas.BASKET_CATEGORIES)


def test_baskets_take_the_price_last_read_by_then(spark, products, categories):
    rows = [(1, 1, "2020-01-15", 10, 2), (2, 1, "2020-03-01", 20, 4),  # read at midnight of the first: counts that day
            (9, 2, "2020-02-01", 9, 3), (8, 2, "2020-02-01", 9, 7),  # the same instant: the later obs_id counts
            (7, 2, "2020-01-20", 9, 1),  # arrived late
            (10, 3, "2020-02-02", 5, 5), (11, 3, "2020-02-20", 5, 0), (12, 3, "2020-02-21", None, 1),
            (13, 5, "2020-01-01", 1, 1), (14, 77, "2020-01-01", 1, 1)]  # no such category, no such product
    got = H.basket_as_of(products, readings(spark, rows), categories, dt.date(2020, 1, 1), dt.date(2020, 4, 1))
    found = {(r.as_of.month, r.pick): (float(r.base), float(r.extra), float(r.full), r.n_base, r.n_extra)
             for r in got.collect()}
    assert found == {(2, "cheapest"): (10, 0, 10, 1, 0), (2, "priciest"): (15, 0, 15, 1, 0),
                     (3, "cheapest"): (15, 5, 20, 1, 1), (3, "priciest"): (20, 5, 25, 1, 1),
                     (4, "cheapest"): (15, 5, 20, 1, 1), (4, "priciest"): (20, 5, 25, 1, 1)}


def test_deflated_baskets_against_observed_ones(spark, products, categories):
    one = categories.where("category_id = 1")
    prices = readings(spark, [(1, 1, "2019-12-01", 1, 10), (2, 1, "2021-01-01", 1, 22), (3, 4, "2019-12-01", 1, 40),
                              (4, 4, "2020-12-01", 1, 40), (5, 6, "2020-12-31", 1, 5)])
    rates = spark.createDataFrame([(1, "s", dt.date(2020, 6, 1), 10.0), (2, "s", dt.date(2021, 6, 1), 50.0),
                                   (3, "t", dt.date(2021, 6, 1), 1.0)], schemas.STORED_RATES)
    (row,) = H.deflation_check(products, prices, one, rates).collect()
    # store a: 22 / 1.1 against 10 is 100 % too much; b: 40 / 1.1 against 40; c had no basket in 2020
    errors = [100.0, (1 / 1.1 - 1) * 100]
    assert (row.series, row.year, row.n_stores) == ("s", 2020, 2)
    assert math.isclose(row.mean_error_pct, sum(errors) / 2)
    assert math.isclose(row.mean_abs_error_pct, (errors[0] - errors[1]) / 2)
    assert H.deflation_check(products, prices, one, rates.limit(0)).count() == 0


def test_shelf_index_chains_matched_products(spark, products, categories):
    rows = [(1, 1, "2020-01-02", 10, None), (2, 1, "2020-01-30", 20, None), (3, 1, "2020-02-05", 40, None),
            (4, 2, "2020-01-05", 10, None), (5, 2, "2020-02-28", 5, None), (6, 4, "2020-02-01", 8, None),
            (7, 4, "2020-03-01", 4, None), (8, 1, "2020-04-01", 1, None), (9, 1, "2020-05-01", 3, None)]
    got = H.shelf_price_index(readings(spark, rows), products, categories).orderBy("month").collect()
    assert [(r.month.month, r.n_products) for r in got] == [(2, 2), (3, 1), (5, 1)]
    for r, ratio, level in zip(got, [1, 0.5, 3], [100, 50, 150]):
        assert r.category == "Arroz" and math.isclose(r.ratio, ratio) and math.isclose(r.level, level)


def test_real_change_against_inflation(spark, products):
    rates = spark.createDataFrame([(1, "a", dt.date(2020, 1, 1), 50.0), (2, "a", dt.date(2020, 2, 1), 10.0),
                                   (3, "a", dt.date(2020, 4, 1), 20.0), (4, "a", dt.date(2020, 5, 1), -100.0),
                                   (5, "b", dt.date(2019, 1, 1), 1.0)], schemas.STORED_RATES)
    rows = [(1, 1, "2019-12-31", 1, 1), (2, 1, "2020-01-10", 100, 1), (3, 1, "2020-03-31", 110, 1),  # March has no rate
            (4, 2, "2020-03-01", 10, 1), (6, 2, "2020-03-01", 20, 1), (5, 2, "2020-04-01", 36, 1),
            (7, 3, "2020-01-01", 5, 1), (8, 3, "2020-01-31", 9, 1),  # one month only
            (9, 4, "2020-04-01", 5, 1), (10, 4, "2020-05-31", 6, 1), (11, 4, "2020-06-01", 7, 1)]
    got = {r.product_id: r for r in H.real_price_change(readings(spark, rows), products, rates).collect()}
    assert set(got) == {1, 2, 4}
    assert math.isclose(got[1].expected_price, 110) and abs(got[1].real_change_pct) < 1e-9
    assert math.isclose(got[2].expected_price, 24) and math.isclose(got[2].real_change_pct, 50)
    assert (got[4].last_price, got[4].expected_price, got[4].real_change_pct) == (6, 0, None)


def test_periods_of_unchanged_price(spark):
    rows = [(1, 1, "2020-01-01", 5, None), (3, 1, "2020-01-03", 6, None), (4, 1, "2020-01-04", 5, None),
            (5, 1, "2020-01-02", 5, None), (6, 1, "2020-01-03", 7, None), (7, 1, "2020-01-05", 0, None),
            (8, 1, "2020-01-06", None, None), (9, 1, "2020-01-07", 5, None)]
    got = H.price_periods(readings(spark, rows)).orderBy("valid_from").collect()
    assert [(r.valid_from.day, r.valid_to and r.valid_to.day, int(r.price), r.n_readings) for r in got] == [
        (1, 3, 5, 2), (3, 4, 7, 1), (4, None, 5, 2)]


def test_discounts_against_the_days_before(spark):
    rows = [("2020-01-01", "6"), ("2020-01-10", "10"), ("2020-02-01", "8"), ("2020-02-05", "10"), ("2020-02-10", "9.5"),
            ("2020-02-11", "10"), ("2020-04-09", "9"), ("2020-05-01", "11"), ("2020-05-02", "5")]
    starts = [at(t) for t, _ in rows] + [None]
    periods = spark.createDataFrame([(1, a, b, Decimal(p), 1) for a, b, (_, p) in zip(starts, starts[1:], rows)],
                                    "product_id long, valid_from timestamp, valid_to timestamp, price decimal(18,2), n_readings long")
    got = H.discount_check(periods).orderBy("valid_from").collect()
    # on 9 April, the 6.00 that ended 90 days earlier no longer counts, but the 8.00 does
    assert [(r.valid_from.month, float(r.price), float(r.price_before), float(r.lowest_before)) for r in got] == [
        (2, 8, 10, 6), (4, 9, 10, 8)]
    assert math.isclose(got[0].claimed_pct, 20) and math.isclose(got[0].real_pct, (1 - 8 / 6) * 100)


def test_drivers_split_price_and_switch(spark, products, categories):
    prices = readings(spark, [(1, 1, "2019-12-01", 1, 10), (2, 2, "2019-12-01", 1, 11), (3, 1, "2020-06-01", 1, 15)])
    got = H.basket_change_drivers(products, prices, categories, dt.date(2020, 1, 1), dt.date(2021, 1, 1)).collect()
    assert [tuple(map(str, r)) for r in got] == [
        ("a", "2021", "Arroz", "1", "2", "50.00000", "55.00000", "25.00000", "-20.00000")]
