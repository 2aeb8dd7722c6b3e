"""Basket operators: winners per category, lines, costs, totals and reports.

Products are ranked once for both picks: each priced product is emitted
twice (cheapest, priciest) with a sort key, and one window keyed by
(store, category, pick) keeps row 1. Because ``row_number() == 1`` sits
directly above the window, Spark limits every map partition to one row per
key before the shuffle, so a store holding a third of all products costs no
more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.config import MAX_BROADCAST_ROWS
from shelfprice.functions.ordering import exact_median

PICKS = ("cheapest", "priciest")
TIERS = ("base", "extra")


def small_dimension(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when the table is checked to be small."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def priced_products(products: DataFrame) -> DataFrame:
    """Stored products with both a positive pack price and a positive unit price."""
    return products.where((F.col("price") > 0) & (F.col("unit_price") > 0))


def _winners(products: DataFrame, by: list[str], picks=PICKS) -> DataFrame:
    picked = priced_products(products).withColumn(
        "pick", F.explode(F.array(*[F.lit(p) for p in picks])))
    key = F.when(F.col("pick") == "cheapest", F.col("unit_price")).otherwise(-F.col("unit_price"))
    w = Window.partitionBy(*by, "category_id", "pick").orderBy(key, F.col("product_id"))
    return picked.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def top_per_category(products: DataFrame, pick: str, by: list[str] = ("store",)) -> DataFrame:
    """Per key and category, the product with the lowest (cheapest) or highest
    (priciest) unit price; ties go to the lowest product_id."""
    return (_winners(products, list(by), (pick,))
            .select(*by, "category_id", "product_id", "unit_price"))


def cheapest_per_category(products: DataFrame, by: list[str] = ("store",)) -> DataFrame:
    return top_per_category(products, "cheapest", by)


def priciest_per_category(products: DataFrame, by: list[str] = ("store",)) -> DataFrame:
    return top_per_category(products, "priciest", by)


def basket_lines(products: DataFrame, categories: DataFrame, tier: str | None = None,
                 by: list[str] = ("store",)) -> DataFrame:
    """Winners of both picks joined to their basket category, one tier or both.

    Orphan category ids vanish in the inner join.
    """
    by = list(by)
    cats = categories.select("category_id", "category", "tier", "required_qty", "unit")
    if tier:
        cats = cats.where(F.col("tier") == tier)
    lines = _winners(products, by).join(small_dimension(cats), "category_id")
    carried = [c for c in ("store",) if c not in by]
    return lines.select(*by, *carried, "pick", "category", "tier", "required_qty", "unit", "product_id",
                        "name", "brand", "price", "pack_label", "unit_price", "url", "category_id")


def leading_number(label: Column) -> Column:
    """The leading number of a pack label (digits with an optional '.' fraction)."""
    return F.nullif(F.regexp_extract(label, r"^(\d+(?:\.\d+)?)", 1), F.lit("")).try_cast("decimal(24,12)")


def packs_needed_col(required_qty: Column, label: Column, rounding: str = "nearest") -> Column:
    """Packs to reach the required quantity, in exact decimal arithmetic.

    Null when the label is null, has no leading number or it is zero;
    'nearest' rounds half-up and can give 0, 'up' rounds up.
    """
    q = leading_number(label)
    ratio = F.try_divide(required_qty, F.nullif(q, F.lit(0)))
    rounded = F.ceil(ratio) if rounding == "up" else F.round(ratio, 0)
    return rounded.cast("long")


def line_cost_col(required_qty: Column, unit_price: Column, price: Column) -> Column:
    """Required quantity times unit price, falling back to pack price, then 0."""
    ref = F.coalesce(F.nullif(unit_price, F.lit(0)), price, F.lit(0))
    return (required_qty * ref).cast("decimal(30,5)")


def with_costs(lines: DataFrame, rounding: str = "nearest") -> DataFrame:
    return (lines.withColumn("packs", packs_needed_col(F.col("required_qty"), F.col("pack_label"), rounding))
                 .withColumn("cost_exact", line_cost_col(F.col("required_qty"), F.col("unit_price"), F.col("price")))
                 .withColumn("cost", F.round("cost_exact", 2).cast("decimal(18,2)")))


def packs_needed(lines: DataFrame, rounding: str = "nearest", by: list[str] = ("store",)) -> DataFrame:
    return lines.select(*by, "pick", "category_id", "product_id",
                        packs_needed_col(F.col("required_qty"), F.col("pack_label"), rounding).alias("packs"))


def line_cost(lines: DataFrame, by: list[str] = ("store",)) -> DataFrame:
    cost = line_cost_col(F.col("required_qty"), F.col("unit_price"), F.col("price"))
    return lines.select(*by, "pick", "category_id", "product_id", cost.alias("cost"),
                        F.round(cost, 2).cast("decimal(18,2)").alias("cost_2dp"))


def _round2(c: Column) -> Column:
    return F.round(c, 2).cast("decimal(18,2)")


def basket_total(lines: DataFrame, by: list[str] = ("store",)) -> DataFrame:
    """Per key, pick and tier: unrounded line costs summed, then rounded once."""
    costed = with_costs(lines)
    return (costed.groupBy(*by, "pick", "tier")
                  .agg(_round2(F.sum("cost_exact")).alias("total"),
                       F.count(F.lit(1)).alias("n_items")))


def basket_summary(lines: DataFrame, by: list[str] = ("store",)) -> DataFrame:
    """Per key and pick: base, extra and full totals and line counts.

    Each tier is rounded once from its unrounded sum; full is the sum of the
    two rounded totals (0 for a tier without lines).
    """
    costed = with_costs(lines)
    agg = costed.groupBy(*by, "pick").agg(
        _round2(F.coalesce(F.sum(F.when(F.col("tier") == "base", F.col("cost_exact"))), F.lit(0))).alias("base"),
        _round2(F.coalesce(F.sum(F.when(F.col("tier") == "extra", F.col("cost_exact"))), F.lit(0))).alias("extra"),
        F.count_if(F.col("tier") == "base").alias("n_base"),
        F.count_if(F.col("tier") == "extra").alias("n_extra"))
    return agg.select(*by, "pick", "base", "extra", _round2(F.col("base") + F.col("extra")).alias("full"),
                      "n_base", "n_extra")


def basket_reports(lines: DataFrame, rounding: str = "nearest", by: list[str] = ("store",)) -> DataFrame:
    """Reports 1 to 4 as one table: every line of both picks with packs, cost,
    its tier's total and count, and the pick's full total.

    Totals are window sums over the lines, of which a basket has one per category.
    """
    by = list(by)
    basket, tier = Window.partitionBy(*by, "pick"), Window.partitionBy(*by, "pick", "tier")
    first = F.row_number().over(tier.orderBy("category")) == 1
    out = (with_costs(lines, rounding)
           .withColumns({"tier_total": _round2(F.sum("cost_exact").over(tier)),
                         "n_items": F.count(F.lit(1)).over(tier), "_first": first})
           .withColumn("full_total", _round2(F.sum(F.when(F.col("_first"), F.col("tier_total"))).over(basket))))
    return out.select(*by, "pick", "tier", "category", "product_id", "name", "brand", "price",
                      "pack_label", "unit_price", "required_qty", "packs", "cost", "n_items",
                      "tier_total", "full_total")


def report_columns(reports: DataFrame, by: list[str] = ("store",)) -> DataFrame:
    """Export-ready text: 44-character names, '—' placeholders, two-place money."""
    dash = F.lit("—")

    def money(c):
        return F.col(c).cast("decimal(18,2)").cast("string")

    return reports.select(
        *by, "pick", "category",
        F.substring("name", 1, 44).alias("name_text"),
        F.coalesce(F.col("pack_label"), dash).alias("label_text"),
        money("price").alias("price_text"),
        money("unit_price").alias("unit_price_text"),
        F.coalesce(F.col("packs").cast("string"), dash).alias("packs_text"),
        money("cost").alias("cost_text"))


def category_sets(categories: DataFrame) -> DataFrame:
    """One row: every basket category as an array, and the count per tier."""
    return categories.agg(
        F.collect_list(F.struct("category_id", "category", "tier")).alias("_all"),
        F.count_if(F.col("tier") == "base").alias("_n_base"),
        F.count_if(F.col("tier") == "extra").alias("_n_extra"))


def _with_category_sets(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Attach the one-row category summary to every row."""
    return df.join(category_sets(categories), how="inner")


def basket_coverage(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Per store, the basket categories that have no priced product there."""
    stores = products.select("store").distinct()
    present = (priced_products(products).groupBy("store")
               .agg(F.collect_set("category_id").alias("_have")))
    per_store = stores.join(present, "store", "left")
    with_sets = _with_category_sets(per_store, categories)
    missing = F.filter("_all", lambda c: ~F.coalesce(F.array_contains(F.col("_have"), c["category_id"]),
                                                      F.lit(False)))
    return (with_sets.select("store", F.explode(missing).alias("_c"))
                     .select("store", F.col("_c.category").alias("category"), F.col("_c.tier").alias("tier")))


def store_basket_ranking(summary: DataFrame, categories: DataFrame) -> DataFrame:
    """Stores whose cheapest basket has every base and extra category, ranked by
    full total (ties share a rank, the next rank skips)."""
    from shelfprice.functions.ordering import with_rank

    cheapest = summary.where(F.col("pick") == "cheapest")
    # one row of per-tier counts, whatever the size of the category table
    need = categories.agg(F.count_if(F.col("tier") == "base").alias("_n_base"),
                          F.count_if(F.col("tier") == "extra").alias("_n_extra"))
    complete = (cheapest.join(F.broadcast(need), how="inner")
                .where((F.col("n_base") == F.col("_n_base")) & (F.col("n_extra") == F.col("_n_extra")))
                .select("store", "full"))
    return with_rank(complete, "full", "rank").select("store", "full", "rank")


def market_basket(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Both picks over all stores as one market: the best product per category."""
    lines = basket_lines(products, categories, by=[])
    costed = with_costs(lines)
    totals = (costed.groupBy("pick", "tier").agg(_round2(F.sum("cost_exact")).alias("_t"))
                    .groupBy("pick").agg(_round2(F.sum("_t")).alias("full_total")))
    return (costed.join(totals, "pick")
                  .select("pick", "category", "store", "product_id", "unit_price", "cost", "full_total"))


def _in_basket(products: DataFrame, categories: DataFrame) -> DataFrame:
    return priced_products(products).join(
        small_dimension(categories.select("category_id", "category")), "category_id")


def cheapest_store_per_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Per basket category: the lowest unit price anywhere, who holds it, and
    how many stores carry the category."""
    rows = _in_basket(products, categories)
    best = (_winners(rows.drop("category"), [], ("cheapest",))
            .select("category_id", "unit_price", "store", "product_id"))
    n_stores = rows.groupBy("category_id").agg(F.countDistinct("store").alias("n_stores"))
    names = categories.select("category_id", "category")
    return (best.join(n_stores, "category_id").join(small_dimension(names), "category_id")
                .select("category", "unit_price", "store", "product_id", "n_stores"))


def category_price_stats(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Per store and basket category: count, min, max, mean and exact median unit price.

    The median comes from ``percentile``, whose per-group state is a map of
    distinct values with counts, built partially on each partition.
    """
    rows = _in_basket(products, categories)
    return rows.groupBy("store", "category_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
        F.avg("unit_price").cast("double").alias("mean_unit_price"),
        F.percentile(F.col("unit_price").cast("double"), F.lit(0.5)).alias("median_unit_price"))


def approx_unit_price_quantiles(products: DataFrame, categories: DataFrame,
                                accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quartiles of unit price per basket category."""
    rows = _in_basket(products, categories)
    q = F.percentile_approx("unit_price", [0.25, 0.5, 0.75], accuracy)
    agg = rows.groupBy("category_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("category_id", "n", *[F.col("_q")[i].cast("double").alias(n)
                                             for i, n in enumerate(["p25", "p50", "p75"])])


def product_price_dispersion(products: DataFrame) -> DataFrame:
    """Names sold by at least two stores, with their lowest and highest pack price."""
    from shelfprice.functions.text import unicode_trim

    rows = (products.where(F.col("price") > 0)
                    .withColumn("name_key", F.lower(unicode_trim(F.col("name")))))
    agg = rows.groupBy("name_key").agg(
        F.countDistinct("store").alias("n_stores"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    return (agg.where(F.col("n_stores") >= 2)
               .withColumn("spread_pct", ((F.col("max_price") / F.col("min_price")) - 1).cast("double") * 100))


def unit_mismatch_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products whose pack label unit disagrees with their category's unit."""
    label = F.col("pack_label")
    label_unit = (F.when(F.lower(label).endswith("kg"), F.lit("kg"))
                   .when(F.lower(label).endswith("l"), F.lit("L")))
    cats = small_dimension(categories.select("category_id", F.col("unit").alias("category_unit")))
    rows = (products.where(label.isNotNull()).withColumn("label_unit", label_unit)
                    .where(F.col("label_unit").isNotNull()).join(cats, "category_id"))
    return (rows.where(F.lower("label_unit") != F.lower("category_unit"))
                .select("product_id", "store", "category_id", "pack_label", "label_unit", "category_unit"))


def store_price_level(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Per store, how its cheapest unit prices compare with the market's.

    For each basket category the store carries, the ratio of its lowest unit
    price to the lowest over all stores; the store's level is the median of
    those ratios (1.0 = as cheap as the cheapest shop in every category).
    """
    rows = _in_basket(products, categories).drop("category")
    best = _winners(rows, ["store"], ("cheapest",)).select("store", "category_id", "unit_price")
    market = rows.groupBy("category_id").agg(F.min("unit_price").alias("_market"))
    ratios = best.join(market, "category_id").withColumn(
        "_ratio", (F.col("unit_price") / F.col("_market")).cast("double"))
    return ratios.groupBy("store").agg(
        F.count(F.lit(1)).alias("n_categories"),
        F.percentile("_ratio", F.lit(0.5)).alias("price_level"))


def basket_report(reports: DataFrame, pick: str = "cheapest", with_extra: bool = False) -> DataFrame:
    """One of reports 1 to 4: a pick's base lines, optionally followed by its
    extra lines, in report order (store, tier, category name)."""
    out = reports.where(F.col("pick") == pick)
    if not with_extra:
        out = out.where(F.col("tier") == "base")
    return out.orderBy("store", "tier", "category")


def brand_price_premium(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Per basket category and brand: the brand's median unit price over all
    stores against the category's median, as a premium in percent.

    Products without a brand (null or '') form no brand row.
    """
    rows = _in_basket(products, categories)
    by_cat = exact_median(rows, ["category_id", "category"], "unit_price", "category_median")
    branded = rows.where(F.col("brand").isNotNull() & (F.col("brand") != ""))
    medians = exact_median(branded, ["category_id", "brand"], "unit_price", "brand_median")
    by_brand = branded.groupBy("category_id", "brand").agg(
        F.count(F.lit(1)).alias("n_products"), F.countDistinct("store").alias("n_stores"))
    return (by_brand.join(medians, ["category_id", "brand"]).join(by_cat, "category_id")
                    .withColumns({c: F.col(c).cast("double") for c in ("brand_median", "category_median")})
                    .select("category", "brand", "n_products", "n_stores", "brand_median", "category_median",
                            ((F.col("brand_median") / F.col("category_median") - 1) * 100).alias("premium_pct")))
