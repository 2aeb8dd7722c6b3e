"""Comparing products and assortments between stores."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.functions.ordering import exact_median
from shelfprice.functions.text import folded, unicode_trim, words_of
from shelfprice.operators import basket as B
from shelfprice.operators.extract import PACK_SIZE
from shelfprice.sources.storage import materialize

#: Stores of one name that a task pairs with all others; names in more stores are split over tasks.
NAME_BLOCK = 1_000


def _canonical(products: DataFrame) -> DataFrame:
    """Add `size` (unit and exact amount, null without a size) and `words`, the sorted set of words
    of the name, without its first size, and of the brand."""
    found = products.withColumns({"_number": F.regexp_extract("name", PACK_SIZE, 1),
                                  "_unit": F.lower(F.regexp_extract("name", PACK_SIZE, 2))})
    unit = F.col("_unit")
    small = unit.isin("g", "ml")  # in thousandths, so that no amount is rounded
    amount = F.translate("_number", ",", ".").try_cast("decimal(38,9)") * F.when(small, 1).otherwise(1000)
    size = F.when(unit != "", F.concat(F.when(unit.isin("g", "kg"), "kg").otherwise("L"), F.lit(" "),
                                       F.coalesce(amount.cast("string"), F.concat("_number", "_unit"))))
    rest = F.regexp_replace("name", f"(?s)^(.*?){PACK_SIZE}", "$1 ")
    words = words_of(folded(F.concat_ws(" ", rest, "brand")))
    return found.select(*products.columns, size.alias("size"), F.array_sort(F.array_distinct(words)).alias("words"))


def product_identities(products: DataFrame) -> DataFrame:
    """One identity for the same product in all stores: same category, pack size and words.

    Case, accents, the order of words and how the size is written don't matter, nor whether the
    brand stands in the name, in its own column or in both. `identity` is the smallest product_id
    of the same products, `n_stores` counts their stores. Products are grouped by their canonical
    form, so no two are compared; a product that most stores carry is counted on every partition
    first, and its rows are split when they take the result.
    """
    key = F.struct("category_id", "size", "words")
    keyed = _canonical(products).select("product_id", "store", F.sha2(F.to_json(key, {"ignoreNullFields": "false"}), 256)
                                        .alias("_key"))
    same = (keyed.groupBy("_key", "store").agg(F.min("product_id").alias("_first")).groupBy("_key")
            .agg(F.min("_first").alias("identity"), F.count(F.lit(1)).alias("n_stores")))
    return keyed.join(same, "_key").select("product_id", "store", "identity", "n_stores")


def store_assortment_overlap(products: DataFrame, block: int = NAME_BLOCK) -> DataFrame:
    """For each two stores with a product name in common, how many names they share.

    Names are compared without outer white space and case. An index from names to stores gives the
    pairs, so stores without a common name never meet. The stores of a name are dealt into blocks
    of about `block`, and each block meets all of them: a name that every store carries is spread
    over many tasks. Pairs are counted before they are shuffled. `share` is the Jaccard index.
    """
    names = (products.select("store", F.lower(unicode_trim(F.col("name"))).alias("name"))
             .where("name <> ''").distinct())
    sizes = names.groupBy("store").agg(F.count(F.lit(1)).alias("n"))
    blocks = (names.groupBy("name").agg(F.count(F.lit(1)).alias("_stores")).where("_stores > 1")
              .select("name", F.ceil(F.col("_stores") / block).cast("int").alias("_blocks")))
    shared = names.join(blocks, "name")
    left = shared.select("name", F.col("store").alias("store_a"), F.pmod(F.hash("store"), "_blocks").alias("_block"))
    right = shared.select("name", F.col("store").alias("store_b"),
                          F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_block"))
    common = (left.join(right, ["name", "_block"]).where("store_a < store_b")
              .groupBy("store_a", "store_b").agg(F.count(F.lit(1)).alias("n_common")))
    return (common.join(sizes.toDF("store_a", "n_a"), "store_a").join(sizes.toDF("store_b", "n_b"), "store_b")
            .select("store_a", "store_b", "n_a", "n_b", "n_common",
                    (F.col("n_common") / (F.col("n_a") + F.col("n_b") - F.col("n_common"))).alias("share")))


def suspect_unit_prices(records: DataFrame, factor: int = 10) -> DataFrame:
    """Feed records whose unit price is more than `factor` times their category's median, or below that part of it.

    Such records mostly have a misread pack size. The median is exact, and taken over all stores.
    """
    medians = exact_median(records, ["categoria"], "preco_por_kg", "_median").where("_median > 0")
    price, median = F.col("preco_por_kg"), F.col("_median")
    far = records.join(B.small_dimension(medians), "categoria").where((price > median * factor) | (price * factor < median))
    return far.select("url", "store", "categoria", "nome", "volume", "preco_por_kg",
                      median.cast("double").alias("median_price"),
                      (price.cast("double") / median.cast("double")).alias("ratio"))


def whole_pack_basket(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Per store and category, the product that reaches the required quantity with whole packs at the lowest cost.

    Ties go to the lowest product_id. `surplus` is what the packs hold beyond the quantity. A
    store's totals count the categories that it has a product for.
    """
    size = B.leading_number(F.col("pack_label"))
    cats = B.small_dimension(categories.select("category_id", "category", "tier", "required_qty"))
    sized = (products.where(F.col("price") > 0).withColumn("_size", size).where("_size > 0").join(cats, "category_id")
             .withColumn("packs", B.packs_needed_col(F.col("required_qty"), F.col("pack_label"), "up")))
    costed = sized.withColumn("cost", (F.col("packs") * F.col("price")).cast("decimal(18,2)"))
    first = Window.partitionBy("store", "category_id").orderBy("cost", "product_id")
    best = costed.withColumn("_rank", F.row_number().over(first)).where("_rank = 1")

    def total(*by: str):
        return F.sum("cost").over(Window.partitionBy("store", *by)).cast("decimal(18,2)")

    return best.select("store", "category", "tier", "product_id", "packs",
                       (F.col("packs") * F.col("_size") - F.col("required_qty")).cast("decimal(18,6)").alias("surplus"),
                       "cost", total("tier").alias("tier_total"), total().alias("full_total"))


def missing_brands(products: DataFrame) -> DataFrame:
    """Brands of products that lack one, found in their names among all brands of the catalogue.

    A name holds a brand if the brand's words stand in it side by side, case and accents aside.
    The brand with the most words counts, then the one that begins first. It is written as most
    products write it (ties: the first in code point order). Every run of words in a name that is
    no longer than the longest brand is looked up once, so names don't meet all brands.
    """
    spelled = unicode_trim(F.col("brand"))
    known = (products.where("brand IS NOT NULL").groupBy(spelled.alias("found_brand")).agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_words", words_of(folded(F.col("found_brand")))).where(F.size("_words") > 0))
    brands = materialize(known.groupBy(F.array_join("_words", " ").alias("_key"), F.size("_words").alias("_size"))
                         .agg(F.min(F.struct((-F.col("_n")).alias("less"), "found_brand")).alias("_first"))
                         .select("_key", "_size", "_first.found_brand"))
    longest = brands.agg(F.max("_size")).first()[0] or 0
    words = F.col("_words")
    lengths = F.sequence(F.lit(1), F.least(F.size(words), F.lit(longest)))
    nameless = (products.where(F.coalesce(spelled, F.lit("")) == "").select("product_id", "name")
                .withColumn("_words", words_of(folded(F.col("name")))).where(F.size(words) > 0))
    runs = (nameless.where(F.lit(longest > 0)).select("product_id", "_words", F.explode(lengths).alias("_size"))
            .select("product_id", "_words", "_size", F.explode(F.sequence(F.lit(1), F.size(words) - F.col("_size") + 1)).alias("_at"))
            .select("product_id", "_at", F.array_join(F.slice(words, F.col("_at"), F.col("_size")), " ").alias("_key")))
    found = (runs.join(B.small_dimension(brands), "_key").groupBy("product_id")
             .agg(F.min(F.struct((-F.col("_size")).alias("less"), "_at", "found_brand")).alias("_best")))
    return (products.select("product_id", "store", "name").join(found, "product_id")
            .select("product_id", "store", "name", "_best.found_brand"))


#: Most basket categories for which stores can be paired: each set of categories is one case.
MOST_CATEGORIES = 12


def two_store_basket(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """For each store, the second one that makes the full basket cheapest, each category bought where it costs less.

    No two stores are compared. For each set of categories, the two stores that sell it cheapest
    are known; the best partner is among them for some set, the store itself selling the rest.
    `lines` are basket lines. Stores have a row if they lack a category or save with a partner.
    Ties go to the smaller store code. Baskets of more than MOST_CATEGORIES categories are refused.
    """
    ids = sorted(r.category_id for r in categories.select("category_id").distinct().limit(MOST_CATEGORIES + 1).collect())
    if len(ids) > MOST_CATEGORIES:
        raise ValueError(f"a basket of more than {MOST_CATEGORIES} categories")
    cost = (F.col("required_qty") * F.col("unit_price")).cast("decimal(32,5)")
    own = materialize(lines.where("pick = 'cheapest'").groupBy("store").agg(
        F.array(*[F.min(F.when(F.col("category_id") == i, cost)) for i in ids]).alias("costs")))

    def total(costs: str, chosen: Column) -> Column:
        """The cost of the chosen categories; null if the store lacks one."""
        parts = [F.when(chosen.bitwiseAND(1 << i) == 0, F.lit(0).cast("decimal(32,5)")).otherwise(F.col(costs)[i])
                 for i in range(len(ids))]
        return reduce(lambda a, b: a + b, parts).cast("decimal(38,5)")

    every = (1 << len(ids)) - 1
    bought = own.withColumn("there", F.explode(F.sequence(F.lit(0), F.lit(every))))
    rank = Window.partitionBy("there").orderBy("part", "store")
    sellers = (bought.select("there", "store", total("costs", F.col("there")).alias("part")).where("part IS NOT NULL")
               .withColumn("_rank", F.row_number().over(rank)).where("_rank <= 2")
               .select("there", F.col("store").alias("partner"), "part"))  # two rows a set
    here = total("costs", F.lit(every) - F.col("there"))
    best = (bought.select("store", "there", here.alias("here")).where("here IS NOT NULL")
            .join(F.broadcast(sellers), "there").where("store <> partner").groupBy("store")
            .agg(F.min(F.struct((F.col("here") + F.col("part")).alias("total"), "partner")).alias("_best")))
    both = (own.withColumn("alone", total("costs", F.lit(every))).join(best, "store").select("*", "_best.*")
            .where("alone IS NULL OR alone > total")
            .join(own.select(F.col("store").alias("partner"), F.col("costs").alias("theirs")), "partner"))
    cheaper = F.filter(F.arrays_zip("costs", "theirs"), lambda c: c["theirs"].isNotNull() & (
        c["costs"].isNull() | (c["theirs"] < c["costs"])))
    return both.select("store", "partner", F.round("total", 2).cast("decimal(18,2)").alias("total"),
                       F.round("alone", 2).cast("decimal(18,2)").alias("alone"),
                       F.size(cheaper).cast("long").alias("n_at_partner"))
