"""Loading the product feed into the stored catalogue, and checking tables.

The load is insert-if-absent on (store, name): the first acceptable feed
row in ``seq`` order wins and stored rows are never changed. Feed rows are
tagged one by one (inserted, unnamed, unknown_category, duplicate) so the
audit counts add up to the rows received. The same product can arrive a
great many times; its first arrival is found with a pre-aggregated
``min(seq)`` per key, so a hot key is reduced on every partition before it
is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.text import folded, unicode_trim
from shelfprice.operators.basket import small_dimension
from shelfprice.sources.storage import materialize

#: What identifies a product: its store and name, or also its brand.
FEED_KEY = ("store", "nome")
BRAND_KEY = ("store", "nome", "marca")


def clean_feed_rows(feed: DataFrame) -> DataFrame:
    """Named feed rows with brand defaulting to '' and prices to 0.00.

    A name of spaces only counts as a name; text is not trimmed or re-cased.
    """
    zero = F.lit(0).cast("decimal(18,2)")
    return (feed.where(F.col("nome").isNotNull() & (F.col("nome") != ""))
                .select("seq", "store", "categoria", "nome",
                        F.coalesce("marca", F.lit("")).alias("marca"),
                        F.coalesce("preco", zero).alias("preco"), "volume",
                        F.coalesce("preco_por_kg", zero).alias("preco_por_kg"), "url"))


def resolve_category(feed: DataFrame, categories: DataFrame) -> DataFrame:
    """Feed rows whose ``categoria`` equals a category name exactly, with its id."""
    cats = small_dimension(categories.select(F.col("category").alias("categoria"), "category_id"))
    return feed.join(cats, "categoria")


def _accepted(feed: DataFrame, categories: DataFrame) -> DataFrame:
    return resolve_category(clean_feed_rows(feed), categories)


def _stored_keys(stored: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """One row per stored product identity, under the feed's column names, with the brand of
    its first product. A null brand counts as an empty one."""
    brand = F.coalesce("brand", F.lit(""))
    named = stored.select("store", F.col("name").alias("nome"), brand.alias("marca"), brand.alias("_brand"),
                          "product_id")
    return (named.groupBy(*key).agg(F.min_by("_brand", "product_id").alias("_stored_brand"))
                 .withColumn("_stored", F.lit(True)))


def new_products(feed: DataFrame, stored: DataFrame, categories: DataFrame,
                 key: tuple[str, ...] = FEED_KEY) -> DataFrame:
    """One row per product identity not yet stored: its lowest-seq acceptable feed row."""
    from pyspark.sql import Window

    ok = _accepted(feed, categories)
    w = Window.partitionBy(*key).orderBy("seq")
    first = ok.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    fresh = first.join(_stored_keys(stored, key), list(key), "left_anti")
    return fresh.select("seq", "store", "category_id", "nome", "marca", "preco", "volume",
                        "preco_por_kg", "url")


def tag_feed_rows(feed: DataFrame, stored: DataFrame, categories: DataFrame,
                  key: tuple[str, ...] = FEED_KEY, keepers: bool = True) -> DataFrame:
    """Every feed row with its outcome, category_id and defaults applied.

    Reasons are decided in order: unnamed, unknown_category, duplicate. The
    first row of each key comes from a partial-then-final ``min(seq)``
    aggregation; the first rows of keys not yet stored are the inserted
    ones, and they are matched back to the feed on ``seq``, which is unique,
    so no key however frequent concentrates the load in one task.

    With ``keepers``, duplicates also get ``kept_by`` (the seq that took the
    key; null if it was stored) and ``kept_brand``; that needs a join on the
    key, where one very frequent product lands in one partition and
    adaptive execution splits it.
    """
    key = list(key)
    named = F.col("nome").isNotNull() & (F.col("nome") != "")
    cats = small_dimension(categories.select(F.col("category").alias("categoria"), "category_id"))
    with_cat = (feed.withColumn("marca_raw", F.col("marca")).withColumn("marca", F.coalesce("marca", F.lit("")))
                    .join(cats, "categoria", "left"))
    firsts = (with_cat.where(named & F.col("category_id").isNotNull())
                      .groupBy(*key).agg(F.min("seq").alias("_first"), F.min_by("marca", "seq").alias("_first_brand"),
                                         F.count(F.lit(1)).alias("_rows")))
    stored_keys = _stored_keys(stored, tuple(key))
    inserted = (firsts.join(stored_keys, key, "left_anti")
                      .select(F.col("_first").alias("seq"), F.lit(True).alias("_inserted")))
    tagged = with_cat.join(inserted, "seq", "left")
    outcome = (F.when(~named, F.lit("unnamed"))
                .when(F.col("category_id").isNull(), F.lit("unknown_category"))
                .when(F.col("_inserted"), F.lit("inserted"))
                .otherwise(F.lit("duplicate")))
    tagged = tagged.withColumn("outcome", outcome)
    extra = []
    if keepers:  # both tables are read several times below
        tagged = _attach_keepers(materialize(tagged), materialize(firsts.join(stored_keys, key, "left")), key)
        kept_by = F.when((F.col("outcome") == "duplicate") & F.col("_stored").isNull(), F.col("_first"))
        kept_brand = F.when(F.col("outcome") == "duplicate",
                            F.when(F.col("_stored").isNotNull(), F.coalesce("_stored_brand", F.lit("")))
                             .otherwise(F.col("_first_brand")))
        extra = [kept_by.alias("kept_by"), kept_brand.alias("kept_brand")]
    zero = F.lit(0).cast("decimal(18,2)")
    return tagged.select("seq", "store", "categoria", "category_id", "nome", "marca_raw", "marca",
                         F.coalesce("preco", zero).alias("preco"), "volume",
                         F.coalesce("preco_por_kg", zero).alias("preco_por_kg"), "url",
                         "outcome", *extra)


HOT_KEY_SHARE = 1000


def _attach_keepers(tagged: DataFrame, info: DataFrame, key: list[str]) -> DataFrame:
    """Join per-key keeper details to the duplicate rows, splitting hot keys.

    A key holding more than 1/HOT_KEY_SHARE of the accepted rows is hot;
    there are at most HOT_KEY_SHARE such keys, so their details are
    broadcast and their rows never shuffle on the key. All other keys use an
    ordinary shuffled join. Rows that are not duplicates carry no details.
    """
    info = info.select(*key, "_first", "_first_brand", "_stored", "_stored_brand", "_rows")
    total = info.agg(F.sum("_rows")).first()[0] or 0
    limit = max(total // HOT_KEY_SHARE, 1)
    hot = info.where(F.col("_rows") > limit).drop("_rows")
    cold = info.where(F.col("_rows") <= limit).drop("_rows")
    hot_keys = hot.select(*key).withColumn("_hot", F.lit(True))
    dups = tagged.where(F.col("outcome") == "duplicate").join(F.broadcast(hot_keys), key, "left")
    on_hot = dups.where(F.col("_hot").isNotNull()).drop("_hot").join(F.broadcast(hot), key, "left")
    on_cold = dups.where(F.col("_hot").isNull()).drop("_hot").join(cold, key, "left")
    others = tagged.where(F.col("outcome") != "duplicate")
    for c, t in [("_first", "bigint"), ("_first_brand", "string"), ("_stored", "boolean"),
                 ("_stored_brand", "string")]:
        others = others.withColumn(c, F.lit(None).cast(t))
    return on_hot.unionByName(on_cold).unionByName(others)


def feed_quarantine(tagged: DataFrame) -> DataFrame:
    """Feed rows the load skips, with the reason and the row that kept the key."""
    return (tagged.where(F.col("outcome") != "inserted")
                  .select("seq", "store", "categoria", "nome", F.col("outcome").alias("reason"), "kept_by"))


def lost_brand_duplicates(tagged: DataFrame) -> DataFrame:
    """Duplicates whose brand differs from the brand of the product kept."""
    return (tagged.where((F.col("outcome") == "duplicate") & (F.col("marca") != F.col("kept_brand")))
                  .select("seq", "store", "nome", "marca", "kept_brand"))


def products_to_insert(tagged: DataFrame) -> DataFrame:
    """Inserted feed rows shaped as catalogue rows (without product_id)."""
    return (tagged.where(F.col("outcome") == "inserted")
                  .select("seq", "store", "category_id", F.col("nome").alias("name"),
                          F.col("marca").alias("brand"), F.col("preco").alias("price"),
                          F.col("volume").alias("pack_label"), F.col("preco_por_kg").alias("unit_price"),
                          "url"))


def merge_products(feed: DataFrame, stored: DataFrame, categories: DataFrame) -> DataFrame:
    """The catalogue's products beside the latest feed row of their identity, and new identities.

    A feed row is usable if it has a name, an exact category and a price above 0; of those with
    one store, name and brand only the last counts, found by an aggregation that reduces frequent
    products on every partition. Returns the catalogue's columns, with a null product_id for new
    products, and `seq`: the feed row that a product was taken or refreshed from, if any.
    """
    key = list(BRAND_KEY)
    usable = _accepted(feed, categories).where(F.col("preco") > 0)
    latest = usable.groupBy(*key).agg(F.max_by(F.struct("seq", F.col("category_id").alias("category"), "preco", "volume",
                                                        "preco_por_kg", F.col("url").alias("link")), "seq").alias("_new"))
    known = stored.withColumns({"nome": F.col("name"), "marca": F.coalesce("brand", F.lit(""))})
    both = known.join(latest, key, "full")
    fresh, hit = F.col("product_id").isNull(), F.col("_new").isNotNull()

    def newest(field: str, old: str):
        return F.when(hit, F.col(f"_new.{field}")).otherwise(F.col(old)).alias(old)

    return both.select("product_id", "store", F.when(fresh, F.col("_new.category")).otherwise(F.col("category_id")).alias("category_id"),
                       F.col("nome").alias("name"),
                       F.when(fresh, F.col("marca")).otherwise(F.col("brand")).alias("brand"),
                       newest("preco", "price"), newest("volume", "pack_label"),
                       newest("preco_por_kg", "unit_price"), newest("link", "url"), F.col("_new.seq").alias("seq"))


def assign_ids(rows: DataFrame, stored: DataFrame, id_col: str = "product_id",
               order_cols: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Give new rows consecutive ids in ``order_cols`` order above the largest stored id."""
    from shelfprice.functions.ordering import with_position

    top = stored.agg(F.max(id_col)).first()[0] or 0
    return with_position(rows, list(order_cols), id_col, start=int(top) + 1)


def load_audit(tagged: DataFrame, load: str) -> DataFrame:
    """Rows per outcome for one load ('products' or 'rates')."""
    return tagged.groupBy("outcome").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(load).alias("load"), "outcome", "n")


def check_constraints(products: DataFrame, rates: DataFrame, categories: DataFrame) -> DataFrame:
    """Not-null, unique and foreign-key violations per check, zeros included.

    Unique checks count the rows whose key occurs more than once, ignoring
    keys with a null part; the foreign key counts rows whose non-null key
    has no category.
    """
    def not_null(df, table, cols):
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        return agg.select(F.explode(F.array(*[F.struct(F.lit(table).alias("table_name"),
                                                       F.lit(f"not_null:{c}").alias("check_name"),
                                                       F.col(c).alias("violations")) for c in cols])).alias("r")
                          ).select("r.*")

    def unique(df, table, cols):
        keyed = df.where(F.lit(True) if not cols else
                         F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in cols)))
        dup = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        return dup.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations")).select(
            F.lit(table).alias("table_name"), F.lit(f"unique:{','.join(cols)}").alias("check_name"), "violations")

    cat_ids = small_dimension(categories.select("category_id").distinct())
    orphans = (products.where(F.col("category_id").isNotNull()).join(cat_ids, "category_id", "left_anti")
                       .agg(F.count(F.lit(1)).cast("long").alias("violations"))
                       .select(F.lit("stored_products").alias("table_name"),
                               F.lit("fk:category_id").alias("check_name"), "violations"))
    parts = [
        not_null(products, "stored_products", ["category_id", "name", "price"]),
        unique(products, "stored_products", ["product_id"]),
        unique(products, "stored_products", ["store", "name"]),
        orphans,
        not_null(rates, "stored_rates", ["month", "rate_pct"]),
        unique(rates, "stored_rates", ["rate_id"]),
        unique(rates, "stored_rates", ["series", "month"]),
        unique(categories, "basket_categories", ["category"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "check_name", F.col("violations").cast("long"))


def unknown_feed_categories(feed: DataFrame, categories: DataFrame) -> DataFrame:
    """Feed category values that match no category exactly, with their row count
    and the category they match once case, accents and outer spaces are ignored
    (null when none does). The counts are pre-aggregated per value before the
    lookup, so a frequent misspelling is one row however often it occurs."""
    cats = categories.select("category")
    counts = (feed.where(F.col("categoria").isNotNull())
                  .groupBy("categoria").agg(F.count(F.lit(1)).alias("n_rows")))
    unknown = counts.join(small_dimension(cats.withColumnRenamed("category", "categoria")), "categoria", "left_anti")
    loose = small_dimension(cats.select(folded(unicode_trim(F.col("category"))).alias("_key"),
                                        F.col("category").alias("suggested_category")))
    return (unknown.withColumn("_key", folded(unicode_trim(F.col("categoria"))))
                   .join(loose, "_key", "left")
                   .select("categoria", "n_rows", "suggested_category"))
