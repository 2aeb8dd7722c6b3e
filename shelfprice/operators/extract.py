"""Product facts from crawled pages: JSON-LD, brand markup and pack sizes.

Parsing is native Spark, but for brands that only the markup names: ``try_parse_json`` reads the JSON-LD into a
VARIANT whose shape (object or list, brand as object or string, offers as
object or list, prices as numbers or strings) is tested with
``schema_of_variant`` before values are read; sizes are read with regular
expressions. A page whose JSON does not parse simply yields no
product; the job never fails on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.markup import markup_brand
from shelfprice.functions.ordering import exact_median
from shelfprice.functions.parse import POINT_DECIMAL
from shelfprice.functions.text import computed, shortest_decimal_text, spread_for_parsing
from shelfprice.sources.storage import materialize

# Text of the first <script type="application/ld+json"> element.
_LD_SCRIPT = (r"(?is)<script\b[^>]*?\btype\s*=\s*[\"']application/ld\+json[\"'][^>]*>"
              r"(.*?)</script\s*>")

# Pack size: a number with an optional '.' or ',' decimal mark, optional white
# space, then one of the units (tried in this order) at a word boundary.
PACK_SIZE = r"(?iU)(\d+[.,]?\d*)\s*(kg|g|ml|l|litro|litros)\b"

_NUMERIC_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]


def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_numeric(t: Column) -> Column:
    return t.isin(_NUMERIC_TYPES) | t.startswith("DECIMAL")


def with_ld_object(df: DataFrame, html_col: str = "html", out_col: str = "_ld") -> DataFrame:
    """Add the first JSON-LD script parsed, or its first element if it is a list.

    Null when there is no script, the JSON does not parse, the list is empty
    or the value is not an object. Each step is its own column so the page
    is scanned and parsed once.
    """
    return (df.withColumn("_ld_v", F.try_parse_json(F.regexp_extract(F.col(html_col), _LD_SCRIPT, 1)))
              .withColumn("_ld_f", F.when(_vtype(F.col("_ld_v")).startswith("ARRAY"),
                                          F.try_variant_get("_ld_v", "$[0]", "variant"))
                                    .otherwise(F.col("_ld_v")))
              .withColumn(out_col, F.when(_vtype(F.col("_ld_f")).startswith("OBJECT"), F.col("_ld_f")))
              .drop("_ld_v", "_ld_f"))


def _with_ld_object_kept(df: DataFrame, html_col: str = "html") -> DataFrame:
    return computed(with_ld_object(df, html_col))


def _falsy(v: Column, t: Column) -> Column:
    """Whether a JSON value (with type ``t``) counts as missing for the lowPrice fallback."""
    return (v.isNull() | F.is_variant_null(v)
            | ((t == "STRING") & (F.try_variant_get(v, "$", "string") == ""))
            | (_is_numeric(t) & (F.try_variant_get(v, "$", "double") == 0))
            | ((t == "BOOLEAN") & ~F.try_variant_get(v, "$", "boolean"))
            | (t == "OBJECT<>") | ((t.startswith("ARRAY")) & (F.to_json(v) == "[]")))


def _price_of(v: Column, t: Column) -> Column:
    text = F.try_variant_get(v, "$", "string")
    return (F.when(t == "STRING", F.when(text.rlike(POINT_DECIMAL),
                                         F.trim(text).try_cast("decimal(38,10)")))
             .when(_is_numeric(t), F.try_variant_get(v, "$", "decimal(38,10)")))


def with_ld_fields(df: DataFrame, obj_col: str = "_ld") -> DataFrame:
    """Add name, ld_brand and price read from a JSON-LD product object.

    name is the name field as text; the brand is brand.name for an object
    and the value for a string; the price is the offer's lowPrice unless it
    is missing, null, '' or numeric 0, else its price, when offers is an
    object. Prices are JSON numbers or point-decimal strings, half-up to 2
    places.
    """
    obj = F.col(obj_col)
    staged = (df.withColumns({"_b": F.try_variant_get(obj, "$.brand", "variant"),
                              "_o": F.try_variant_get(obj, "$.offers", "variant")})
                .withColumns({"_bt": _vtype(F.col("_b")), "_ot": _vtype(F.col("_o"))})
                .withColumn("_lp", F.when(F.col("_ot").startswith("OBJECT"),
                                          F.try_variant_get("_o", "$.lowPrice", "variant")))
                .withColumn("_lpt", _vtype(F.col("_lp")))
                .withColumn("_ch", F.when(F.col("_ot").startswith("OBJECT"),
                                          F.when(~_falsy(F.col("_lp"), F.col("_lpt")), F.col("_lp"))
                                           .otherwise(F.try_variant_get("_o", "$.price", "variant"))))
                .withColumn("_cht", _vtype(F.col("_ch"))))
    return (staged
            .withColumns({
                "name": F.try_variant_get(obj, "$.name", "string"),
                "ld_brand": (F.when(F.col("_bt").startswith("OBJECT"), F.try_variant_get("_b", "$.name", "string"))
                              .when(F.col("_bt") == "STRING", F.try_variant_get("_b", "$", "string"))),
                "price": F.round(_price_of(F.col("_ch"), F.col("_cht")), 2).cast("decimal(18,2)")})
            .drop("_b", "_o", "_bt", "_ot", "_lp", "_lpt", "_ch", "_cht"))


def resolved_brand(ld_brand: Column, html: Column) -> Column:
    """A non-empty JSON-LD brand as it is; otherwise the brand in the page markup, or ''."""
    named = ld_brand.isNotNull() & (ld_brand != "")
    # The parser runs on whatever it is given, so pages that need no markup are hidden from it.
    return F.when(named, ld_brand).otherwise(F.coalesce(markup_brand(F.when(~named, html)), F.lit("")))


def with_pack_size(df: DataFrame, name_col: str = "name") -> DataFrame:
    """Add size_qty (kg or L), size_unit and pack_label found in a product name.

    g becomes kg and ml becomes L by dividing by 1000; 'l' keeps its lower
    case. The label is the shortest decimal text of the size plus the unit.
    """
    staged = (df.withColumn("_m", F.nullif(F.regexp_extract(F.col(name_col), PACK_SIZE, 0), F.lit("")))
                .withColumns({"_num": F.regexp_extract("_m", PACK_SIZE, 1),
                              "_unit": F.lower(F.regexp_extract("_m", PACK_SIZE, 2))}))
    value = F.translate("_num", ",", ".").try_cast("double")
    unit = F.col("_unit")
    size_unit = (F.when(unit.isin("kg", "g"), F.lit("kg"))
                  .when(unit.isin("ml", "litro", "litros"), F.lit("L"))
                  .when(unit == "l", F.lit("l")))
    staged = staged.withColumns({
        "size_qty": F.when(F.col("_m").isNotNull(),
                           F.when(unit.isin("g", "ml"), value / 1000.0).otherwise(value)),
        "size_unit": F.when(F.col("_m").isNotNull(), size_unit)})
    return (staged.withColumn("pack_label", F.concat(shortest_decimal_text(F.col("size_qty")),
                                                     F.col("size_unit")))
                  .drop("_m", "_num", "_unit"))


def ok_pages(pages: DataFrame) -> DataFrame:
    return spread_for_parsing(pages.where((F.col("status") == 200) & F.col("html").isNotNull()))


def extract_jsonld(pages: DataFrame) -> DataFrame:
    """One row per successful page whose first JSON-LD script yields an object."""
    return (_with_ld_object_kept(ok_pages(pages).select("page_id", "store", "url", "html"))
            .where(F.col("_ld").isNotNull())
            .select("page_id", "store", "url", F.to_json("_ld").alias("ld_json")))


def with_product_fields(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add _ld, name, ld_brand and price read from the page's JSON-LD (null if none)."""
    return computed(with_ld_fields(with_ld_object(pages, html_col)))


def product_fields(pages: DataFrame) -> DataFrame:
    """name, brand and offer price of each page that has a JSON-LD object."""
    return (with_product_fields(ok_pages(pages).select("page_id", "html"))
            .where(F.col("_ld").isNotNull())
            .select("page_id", "name", F.col("ld_brand").alias("brand"), "price"))


def brand_fallback(pages: DataFrame) -> DataFrame:
    """Brand of each JSON-LD page: the JSON-LD brand, else the page markup."""
    fields = with_product_fields(ok_pages(pages).select("page_id", "html")).where(F.col("_ld").isNotNull())
    return fields.select("page_id", resolved_brand(F.col("ld_brand"), F.col("html")).alias("brand"))


def extract_pack_size(pages: DataFrame) -> DataFrame:
    """Pack size of each JSON-LD page's product name."""
    sized = with_pack_size(product_fields(pages))
    return sized.select("page_id", "size_qty", "size_unit", "pack_label")


def offer_is_valid(name: Column, price: Column, size_qty: Column) -> Column:
    """A product needs a non-empty name, a price above 0 and a size above 0."""
    return (name.isNotNull() & (name != "") & price.isNotNull() & (price > 0)
            & size_qty.isNotNull() & (size_qty > 0))


def with_offer(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add name, ld_brand, price, size_qty, size_unit, pack_label and is_valid."""
    out = with_pack_size(with_product_fields(pages, html_col))
    return computed(out.withColumn("is_valid", F.coalesce(
        offer_is_valid(F.col("name"), F.col("price"), F.col("size_qty")), F.lit(False))))


def valid_offers(pages: DataFrame) -> DataFrame:
    """Successful pages whose offer has a name, a positive price and a size."""
    return (with_offer(ok_pages(pages)).where("is_valid")
            .select("page_id", "store", "url", "name", "price",
                    F.col("size_qty").cast("decimal(18,3)").alias("size_qty")))


def unit_price(price: Column, size_qty: Column) -> Column:
    """Pack price over pack size, half-up to 2 places, in decimal arithmetic.

    The size enters as the decimal its shortest text denotes (0.9, not the
    binary double nearest to it).
    """
    size_dec = shortest_decimal_text(size_qty).try_cast("decimal(28,12)")
    return F.round(F.try_divide(price, size_dec), 2).cast("decimal(18,2)")


def product_records(attached: DataFrame) -> DataFrame:
    """The seven-field feed record of each attached page with a valid offer.

    ``attached`` carries store, url, category, page_id and html. The offer is
    read only where the page has a category, which keeps the parsing above
    the join with the selected URLs instead of running on every page.
    """
    gated = attached.withColumn("_html", F.when(F.col("category").isNotNull(), F.col("html")))
    offers = with_offer(gated, "_html").where("is_valid")
    return offers.select(
        "page_id", "store",
        F.col("category").alias("categoria"),
        F.col("name").alias("nome"),
        resolved_brand(F.col("ld_brand"), F.col("_html")).alias("marca"),
        F.col("price").alias("preco"),
        F.col("pack_label").alias("volume"),
        unit_price(F.col("price"), F.col("size_qty")).alias("preco_por_kg"),
        "url")


RECORD_FIELDS = ["nome", "marca", "preco", "volume", "preco_por_kg"]


def page_offers(pages: DataFrame) -> DataFrame:
    """The offer of every status-200 fetch, read where the page is scanned.

    Only the compact record (name, brand, price, label, unit price and
    ``is_valid``) leaves the scan, so choosing each URL's latest fetch and
    joining it with the selected URLs never moves HTML through a shuffle.
    Brand fallback and unit price are computed for valid offers only.
    """
    ok = spread_for_parsing(pages.where(F.col("status") == 200)
                                 .select("page_id", "store", "url", "fetched_at", "html"))
    offers = with_offer(ok)
    valid = F.col("is_valid")
    return offers.select(
        "page_id", "store", "url", "fetched_at", "is_valid",
        F.col("name").alias("nome"),
        F.when(valid, resolved_brand(F.col("ld_brand"), F.when(valid, F.col("html")))).alias("marca"),
        F.col("price").alias("preco"),
        F.col("pack_label").alias("volume"),
        F.when(valid, unit_price(F.col("price"), F.col("size_qty"))).alias("preco_por_kg"))


def records_of_latest_pages(selected: DataFrame, pages: DataFrame) -> DataFrame:
    """Feed records of the selected URLs whose latest successful fetch has a valid offer."""
    from shelfprice.operators.discover import latest_per_url

    latest = latest_per_url(page_offers(pages))
    return (selected.join(latest, ["store", "url"]).where("is_valid")
                    .select("page_id", "store", F.col("category").alias("categoria"), *RECORD_FIELDS, "url"))


def fetch_health(pages: DataFrame) -> DataFrame:
    """Per store: fetch counts by status and the share of ok pages with a product."""
    ok = (F.col("status") == 200) & F.col("html").isNotNull()
    scored = with_offer(spread_for_parsing(pages.withColumn("_h", F.when(ok, F.col("html")))), "_h")
    agg = scored.groupBy("store").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_if(F.col("status") == 200).alias("n_ok"),
        F.count_if(F.col("status") == 404).alias("n_not_found"),
        F.count_if(~F.col("status").isin(200, 404)).alias("n_error"),
        F.count_if(ok & F.col("is_valid")).alias("n_with_offer"))
    return agg.withColumn("offer_rate", F.when(F.col("n_ok") > 0,
                                               F.col("n_with_offer") / F.col("n_ok")))


def page_price_changes(pages: DataFrame) -> DataFrame:
    """First and last offer price of pages fetched successfully more than once."""
    priced = (with_product_fields(ok_pages(pages).select("page_id", "store", "url", "fetched_at", "html"))
              .where(F.col("price").isNotNull()))
    agg = priced.groupBy("store", "url").agg(
        F.count(F.lit(1)).alias("n_priced"),
        F.min_by("price", F.struct(F.col("fetched_at"), (-F.col("page_id")))).alias("first_price"),
        F.max_by("price", F.struct("fetched_at", "page_id")).alias("last_price"))
    return (agg.where(F.col("n_priced") >= 2)
               .select("store", "url", "first_price", "last_price", "n_priced",
                       ((F.try_divide(F.col("last_price"), F.col("first_price")) - 1) * 100)
                       .cast("double").alias("change_pct")))


def monthly_offers(selected: DataFrame, pages: DataFrame, categories: DataFrame) -> DataFrame:
    """Per store, month of fetch and selected URL: the offer of the month's latest
    successful fetch, when it is valid, with its basket category."""
    from pyspark.sql import Window

    offers = page_offers(pages).withColumn("month", F.trunc(F.to_date("fetched_at"), "month"))
    w_url = Window.partitionBy("store", "month", "url").orderBy(F.desc("fetched_at"), F.desc("page_id"))
    latest = offers.withColumn("_rn", F.row_number().over(w_url)).where("_rn = 1").where("is_valid")
    cats = categories.select(F.col("category").alias("_cat"), "category_id", "required_qty", "tier")
    return (selected.join(latest, ["store", "url"])
                    .join(F.broadcast(cats), F.col("category") == F.col("_cat")).drop("_cat", "_rn"))


def category_price_trend(selected: DataFrame, pages: DataFrame, categories: DataFrame) -> DataFrame:
    """Per basket category and month of fetch: how many offers there were across
    all stores and their median unit price (mean of the two middle values for
    an even count)."""
    rows = monthly_offers(selected, pages, categories)
    rows = materialize(rows.select("category", "month", "preco_por_kg"))  # read twice, and costly to parse
    medians = exact_median(rows, ["category", "month"], "preco_por_kg", "median_unit_price")
    return (rows.groupBy("category", "month").agg(F.count(F.lit(1)).alias("n_offers")).join(medians, ["category", "month"])
                .withColumn("median_unit_price", F.col("median_unit_price").cast("double")))


def basket_by_fetch_month(selected: DataFrame, pages: DataFrame, categories: DataFrame) -> DataFrame:
    """Cheapest basket per store and calendar month of fetch, from crawled offers.

    Within a month the latest successful fetch of each selected URL decides
    its offer (an invalid latest fetch leaves the URL out that month); per
    category the lowest unit price wins (ties: smaller URL). Tier totals sum
    the unrounded line costs and round once; full is base plus extra.
    """
    from pyspark.sql import Window

    lines = monthly_offers(selected, pages, categories)
    w_cat = Window.partitionBy("store", "month", "category_id").orderBy("preco_por_kg", "url")
    best = lines.withColumn("_rn", F.row_number().over(w_cat)).where("_rn = 1")
    cost = (F.col("required_qty") * F.col("preco_por_kg")).cast("decimal(30,5)")

    def total(tier):
        return F.round(F.coalesce(F.sum(F.when(F.col("tier") == tier, cost)), F.lit(0)), 2).cast("decimal(18,2)")

    agg = best.groupBy("store", "month").agg(
        total("base").alias("base"), total("extra").alias("extra"),
        F.count_if(F.col("tier") == "base").alias("n_base"),
        F.count_if(F.col("tier") == "extra").alias("n_extra"))
    return agg.select("store", "month", "base", "extra",
                      (F.col("base") + F.col("extra")).cast("decimal(18,2)").alias("full"), "n_base", "n_extra")


def promo_effect(selected: DataFrame, pages: DataFrame) -> DataFrame:
    """Per store and category: offers on promotion URLs ('/promo/' in the URL)
    against regular ones, each side's lowest unit price, and how much lower
    the promotional one is (null unless both sides have offers)."""
    records = records_of_latest_pages(selected, pages)
    promo = F.lower("url").contains("/promo/")
    agg = records.groupBy("store", "categoria").agg(
        F.count_if(promo).alias("n_promo"), F.count_if(~promo).alias("n_regular"),
        F.min(F.when(promo, F.col("preco_por_kg"))).alias("promo_min_unit_price"),
        F.min(F.when(~promo, F.col("preco_por_kg"))).alias("regular_min_unit_price"))
    saving = (1 - F.try_divide(F.col("promo_min_unit_price"), F.col("regular_min_unit_price"))) * 100
    return agg.withColumn("saving_pct", saving.cast("double"))
