"""What products cost over time, from single readings of their prices.

A reading holds from its instant until the product's next one. Readings are few per product
(a weekly reading over ten years makes 500), so windows partitioned by product stay small,
and a hot store or category is spread over its products.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.operators import basket as B
from shelfprice.operators import inflation as I
from shelfprice.sources.storage import materialize

FIRST_MONTH, LAST_MONTH = date(2016, 1, 1), date(2024, 12, 1)


def _month_start(instant: Column) -> Column:
    return F.trunc(instant.cast("date"), "month")


def _first_start_from(instant: Column) -> Column:
    """The first month start at or after an instant."""
    start = _month_start(instant)
    return F.when(start.cast("timestamp") == instant, start).otherwise(F.add_months(start, 1))


def prices_as_of(products: DataFrame, readings: DataFrame, start: date = FIRST_MONTH, end: date = LAST_MONTH,
                 yearly: bool = False) -> DataFrame:
    """Each stored product at the prices last read by every month start from `start` to `end`.

    Only readings with a price and a unit price above 0 count; of several at one instant, the
    one with the largest obs_id. A product without a reading by then has no row. Returns the
    columns of `products`, with as_of, and price and unit_price as they were then. With
    `yearly`, only the starts of years are returned.
    """
    after = Window.partitionBy("product_id").orderBy("observed_at", "obs_id")
    rows = (products.drop("price", "unit_price")
            .join(B.priced_products(readings).select("product_id", "obs_id", "observed_at", "price", "unit_price"),
                  "product_id")
            .withColumn("_next", F.lead("observed_at").over(after)))
    first = F.greatest(_first_start_from(F.col("observed_at")), F.lit(start))
    last = F.least(F.coalesce(F.add_months(_first_start_from(F.col("_next")), -1), F.lit(end)), F.lit(end))
    starts = F.when(first <= last, F.sequence(first, last, F.expr("interval 1 month")))
    if yearly:
        starts = F.filter(starts, lambda day: F.month(day) == 1)
    return rows.withColumn("as_of", F.explode(starts)).drop("_next", "observed_at", "obs_id")


def basket_as_of(products: DataFrame, readings: DataFrame, categories: DataFrame,
                 start: date = FIRST_MONTH, end: date = LAST_MONTH, yearly: bool = False) -> DataFrame:
    """Base, extra and full totals of each store's cheapest and priciest basket at every month start."""
    known = B.small_dimension(categories.select("category_id"))
    priced = prices_as_of(products.join(known, "category_id", "left_semi"), readings, start, end, yearly)
    by = ["as_of", "store"]
    return B.basket_summary(B.basket_lines(priced, categories, by=by), by=by)


def basket_change_drivers(products: DataFrame, readings: DataFrame, categories: DataFrame,
                          start: date = FIRST_MONTH, end: date = LAST_MONTH) -> DataFrame:
    """Why each store's cheapest basket got dearer or cheaper from one 1 January to the next.

    `price_effect` is the change had the buyer stayed with the product of the year before;
    `switch_effect`, never above 0, is what buying the now cheapest one saves. Both add up to the
    change of the line's cost exactly.
    """
    known = B.small_dimension(categories.select("category_id", "category", "required_qty"))
    priced = prices_as_of(products.select("product_id", "store", "category_id").join(known, "category_id"),
                          readings, start, end, yearly=True)
    priced = materialize(priced.select("product_id", "store", "category_id", "category", F.year("as_of").alias("year"),
                                       "price", "unit_price",
                                       (F.col("required_qty") * F.col("unit_price")).cast("decimal(32,5)").alias("cost")))
    keys = ["store", "category", "year"]
    best = (B.cheapest_per_category(priced, ["store", "category", "year"]).select(*keys, "product_id")
            .join(priced.select("product_id", "year", "cost"), ["product_id", "year"]))
    after = best.select(*keys, F.col("product_id").alias("product_after"), F.col("cost").alias("cost_after"))
    before = best.select("store", "category", (F.col("year") + 1).alias("year"),
                         F.col("product_id").alias("product_before"), F.col("cost").alias("cost_before"))
    kept = priced.select(F.col("product_id").alias("product_before"), "year", F.col("cost").alias("_kept"))
    return (after.join(before, keys).join(kept, ["product_before", "year"])
            .select("store", "year", "category", "product_before", "product_after", "cost_before", "cost_after",
                    (F.col("_kept") - F.col("cost_before")).cast("decimal(32,5)").alias("price_effect"),
                    (F.col("cost_after") - F.col("_kept")).cast("decimal(32,5)").alias("switch_effect")))


def deflation_check(products: DataFrame, readings: DataFrame, categories: DataFrame, rates: DataFrame,
                    min_year: int = FIRST_MONTH.year) -> DataFrame:
    """How far deflated basket prices are from those really observed, per series and year.

    The cheapest full basket at the start of a series' base year is taken back to each earlier
    year and compared with the basket observed at that year's start, for every store that had all
    categories at both. Returns series, year, n_stores, and the mean of the errors in percent
    with and without their signs.
    """
    factors = (I.deflation_factors(I.annual_inflation(rates), min_year, ("start_of_year",))
               .join(B.small_dimension(I.base_year(rates)), "series")
               .where((F.col("year") < F.col("base_year")) & (F.col("divisor") > 0))
               .select("series", "year", "base_year", "divisor"))
    last = rates.agg(F.max(F.year("month"))).first()[0]
    if last is None:
        last = min_year
    n_categories = categories.count()
    baskets = basket_as_of(products, readings, categories, date(min_year, 1, 1), date(max(last, min_year), 1, 1), yearly=True)
    full = (baskets.where((F.col("pick") == "cheapest") & (F.col("n_base") + F.col("n_extra") == n_categories)
                          & (F.col("full") > 0))
            .select("store", F.year("as_of").alias("year"), F.col("full").cast("double").alias("observed")))
    # A store has one basket a year, so its pairs of years are few; series meet them in the tasks that hold them.
    years = F.sort_array(F.collect_list(F.struct("year", "observed")))
    pairs = (full.groupBy("store").agg(years.alias("_then")).withColumn("_now", F.explode("_then"))
             .select("_now", F.explode(F.filter("_then", lambda t: t["year"] < F.col("_now.year"))).alias("_then"))
             .select(F.col("_now.year").alias("base_year"), F.col("_then.year").alias("year"),
                     (F.col("_now.observed") / F.col("_then.observed")).alias("ratio")))
    error = (F.col("ratio") / F.col("divisor") - 1) * 100
    return (pairs.join(B.small_dimension(factors), ["base_year", "year"]).groupBy("series", "year")
            .agg(F.count(F.lit(1)).alias("n_stores"), F.avg(error).alias("mean_error_pct"),
                 F.avg(F.abs(error)).alias("mean_abs_error_pct")))


def shelf_price_index(readings: DataFrame, products: DataFrame, categories: DataFrame,
                      base: float = 100.0) -> DataFrame:
    """Inflation of each basket category and month, from products priced in that month and the one before.

    A product's price of a month is the last one read in it. `ratio` is the geometric mean of the
    products' price ratios; `level` chains the ratios of the months that have one, from `base`.
    """
    monthly = (readings.where(F.col("price") > 0)
               .groupBy("product_id", F.trunc(F.col("observed_at").cast("date"), "month").alias("month"))
               .agg(F.max_by("price", F.struct("observed_at", "obs_id")).alias("price")))
    before = Window.partitionBy("product_id").orderBy("month")
    follows = F.lag("month").over(before) == F.add_months("month", -1)
    growth = F.log(F.col("price").cast("double")) - F.log(F.lag("price").over(before).cast("double"))
    known = B.small_dimension(categories.select("category_id", "category"))
    matched = (monthly.select("product_id", "month", F.when(follows, growth).alias("_growth"))
               .where(F.col("_growth").isNotNull())
               .join(products.select("product_id", "category_id"), "product_id").join(known, "category_id"))
    ratios = matched.groupBy("category", "month").agg(F.count(F.lit(1)).alias("n_products"),
                                                      F.exp(F.avg("_growth")).alias("ratio"))
    chain = Window.partitionBy("category").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ratios.withColumn("level", F.lit(base) * F.product("ratio").over(chain))


def cumulative_inflation(rates: DataFrame, series: str | None = None) -> DataFrame:
    """One series (by default the first) as an index: dividing two months' levels gives the inflation between them.

    Every calendar month between the first and the last stored one has a row; a month that the
    series lacks keeps the level before it. Returns month, level (without months of -100 %) and
    n_zero, the number of such months so far.
    """
    name = series if series is not None else rates.agg(F.min("series")).first()[0]
    line = Window.orderBy("month")  # one series: some hundred rows
    factor = 1 + F.col("rate_pct") / 100
    so_far = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    index = (rates.where((F.col("series") == name) & F.col("rate_pct").isNotNull())
             .select("month", F.product(F.when(factor != 0, factor).otherwise(1.0)).over(so_far).alias("level"),
                     F.count_if(factor == 0).over(so_far).alias("n_zero"), F.lead("month").over(line).alias("_next")))
    until = F.coalesce(F.add_months("_next", -1), F.col("month"))
    return index.select(F.explode(F.sequence("month", until, F.expr("interval 1 month"))).alias("month"),
                        "level", "n_zero")


def real_price_change(readings: DataFrame, products: DataFrame, rates: DataFrame,
                      series: str | None = None) -> DataFrame:
    """Each product's first known price raised by inflation alone, against its last known price.

    Only readings in the months that the series covers count; a product needs them in two
    different months. `real_change_pct` is above 0 if the product rose faster than inflation.
    """
    index = F.broadcast(cumulative_inflation(rates, series))  # one row a month

    def at(month: str) -> DataFrame:
        return index.select(F.col("month").alias(month), F.col("level").alias(f"{month}_level"),
                            F.col("n_zero").alias(f"{month}_zeros"))

    reading = F.struct("price", _month_start(F.col("observed_at")).alias("month"))
    covered = (readings.where(F.col("price") > 0).withColumn("month", _month_start(F.col("observed_at")))
               .join(index.select("month"), "month", "left_semi"))
    ends = covered.groupBy("product_id").agg(
        F.min_by(reading, F.struct("observed_at", -F.col("obs_id"))).alias("_first"),
        F.max_by(reading, F.struct("observed_at", "obs_id")).alias("_last"))
    ends = (ends.where("_first.month <> _last.month")
            .select("product_id", F.col("_first.price").alias("first_price"), F.col("_first.month").alias("first"),
                    F.col("_last.price").alias("last_price"), F.col("_last.month").alias("last"))
            .join(at("first"), "first").join(at("last"), "last"))
    inflation = F.when(F.col("last_zeros") > F.col("first_zeros"), 0.0).otherwise(
        F.col("last_level") / F.col("first_level"))
    expected = F.col("first_price").cast("double") * inflation
    change = (F.try_divide(F.col("last_price").cast("double"), F.col("expected_price")) - 1) * 100
    return (products.select("product_id", "store", "name").join(ends, "product_id")
            .withColumn("expected_price", expected)
            .select("product_id", "store", "name", "first_price", "last_price", "expected_price",
                    change.alias("real_change_pct")))


def price_periods(readings: DataFrame) -> DataFrame:
    """Each product's readings as periods of unchanged price.

    Only prices above 0 count, and of several readings at one instant the one with the largest
    obs_id. A period ends where the next one begins; the last has no end.
    """
    line = Window.partitionBy("product_id").orderBy("observed_at")
    kept = (readings.where(F.col("price") > 0).groupBy("product_id", "observed_at")
            .agg(F.max_by("price", "obs_id").alias("price")))
    begins = F.coalesce(F.lag("price").over(line) != F.col("price"), F.lit(True))
    runs = kept.withColumn("_begins", begins).withColumn("_run", F.count_if("_begins").over(line))
    periods = runs.groupBy("product_id", "_run").agg(F.min("observed_at").alias("valid_from"), F.min("price").alias("price"),
                                                     F.count(F.lit(1)).alias("n_readings"))
    following = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    return periods.select("product_id", "valid_from", following.alias("valid_to"), "price", "n_readings")


def discount_check(periods: DataFrame, at_most_percent: int = 90, days: int = 90) -> DataFrame:
    """Every temporary price cut, against the price before it and the lowest price of the days before.

    A period is a discount if its price is at most `at_most_percent` of the prices both just before
    and just after it. `real_pct` compares it with the lowest price that was valid at any moment
    of the last `days`; it is 0 or less if the product was as cheap shortly before.
    """
    line = Window.partitionBy("product_id").orderBy("valid_from")
    # The price before a period ends where the period begins: it counts for `days` from there.
    recent = Window.partitionBy("product_id").orderBy("_micros").rangeBetween(1 - days * 86_400_000_000, 0)
    around = (periods.withColumns({"price_before": F.lag("price").over(line), "_after": F.lead("price").over(line),
                                   "_micros": F.unix_micros("valid_from")})
              .withColumn("lowest_before", F.min("price_before").over(recent)))

    def cut(other: str) -> Column:
        return (1 - F.try_divide(F.col("price").cast("double"), F.col(other).cast("double"))) * 100

    deep = [F.col("price") * 100 <= F.col(c) * at_most_percent for c in ("price_before", "_after")]
    return around.where(deep[0] & deep[1]).select(
        "product_id", "valid_from", "valid_to", "price", "price_before", "lowest_before",
        cut("price_before").alias("claimed_pct"), cut("lowest_before").alias("real_pct"))
