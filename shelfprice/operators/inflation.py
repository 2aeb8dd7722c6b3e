"""Monthly inflation series: parsing, compounding, deflation and series checks.

Series are keyed by ``series``; each has at most a few hundred months, so
windows partitioned by series are small. Annual rates are compounded in
doubles and rounded to 4 places, as reported; deflation carries unrounded
values and rounds once at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.config import DEFAULT_MIN_YEAR
from shelfprice.functions.parse import parse_feed_date, parse_percent

CONVENTIONS = ("start_of_year", "end_of_year")


def parse_rate_rows(feed: DataFrame) -> DataFrame:
    """Parse every landed rate element (repeats kept) and flag the good ones.

    ``month`` is the first of the parsed month (d/M/yyyy or yyyy-MM-dd);
    ``rate_pct`` reads a decimal comma or point; ``ok`` needs both.
    """
    month = F.trunc(parse_feed_date(F.col("data")), "month")
    return (feed.select("batch_id", "seq", "series", "landed_at", "data", "valor",
                        month.alias("month"), parse_percent(F.col("valor")).alias("rate_pct"))
                .withColumn("ok", F.col("month").isNotNull() & F.col("rate_pct").isNotNull()))


def rate_quarantine(parsed: DataFrame) -> DataFrame:
    """Rows that cannot be loaded, with 'bad_date' or 'bad_value' (or 'no_series')."""
    reason = (F.when(F.col("month").isNull(), F.lit("bad_date"))
               .when(F.col("rate_pct").isNull(), F.lit("bad_value"))
               .when(F.col("series").isNull(), F.lit("no_series")))
    return (parsed.withColumn("reason", reason).where(F.col("reason").isNotNull())
                  .select("batch_id", "seq", "series", "data", "valor", "reason"))


ARRIVAL = ["landed_at", "batch_id", "seq"]


def first_per_month(parsed: DataFrame) -> DataFrame:
    """Among good rows, the first in arrival order per (series, month)."""
    good = parsed.where(F.col("ok") & F.col("series").isNotNull())
    w = Window.partitionBy("series", "month").orderBy(*ARRIVAL)
    return good.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def new_rates(parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """Good feed rows for months the stored series lacks; first arrival wins.

    Stored values are never revised.
    """
    first = first_per_month(parsed)
    fresh = first.join(stored.select("series", "month"), ["series", "month"], "left_anti")
    return fresh.select("series", "month", "rate_pct", "batch_id", "seq", "landed_at")


def tag_rate_rows(parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """Tag every parsed feed row 'rejected', 'duplicate' or 'inserted'.

    A good row is inserted when it is the first in arrival order of a
    (series, month) that is not stored; later rows of that month are
    duplicates. Identical rows (a payload that landed more than once) are
    first collapsed into one row with a count, aggregated partially on every
    partition, so however many copies land they never reach one task; each
    is then emitted again, the first copy carrying the row's outcome and the
    others 'duplicate'.
    """
    cols = parsed.columns
    good = F.col("ok") & F.col("series").isNotNull()
    distinct = parsed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("series", "month").orderBy(*ARRIVAL)
    stored_keys = stored.select("series", "month").distinct().withColumn("_stored", F.lit(True))
    ranked = (distinct.where(good).withColumn("_rn", F.row_number().over(w))
                      .join(stored_keys, ["series", "month"], "left"))
    first_outcome = (F.when(F.col("_stored").isNotNull(), F.lit("duplicate"))
                      .when(F.col("_rn") == 1, F.lit("inserted"))
                      .otherwise(F.lit("duplicate")))
    accepted = ranked.withColumn("_first_outcome", first_outcome).drop("_rn", "_stored")
    rejected = distinct.where(~good).withColumn("_first_outcome", F.lit("rejected"))
    both = accepted.unionByName(rejected)
    copies = both.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))))
    outcome = (F.when((F.col("_copy") > 1) & (F.col("_first_outcome") != "rejected"), F.lit("duplicate"))
                .otherwise(F.col("_first_outcome")))
    return copies.select(*cols, outcome.alias("outcome"))


def payload_rows(parsed: DataFrame) -> DataFrame:
    """Every row of every payload once, with when its payload first landed and how many of its rows are bad.

    Rows equal in (batch_id, seq) are copies: payloads can land more than once.
    """
    rows = parsed.groupBy("batch_id", "seq").agg(
        F.min("landed_at").alias("landed_at"),
        *[F.any_value(c).alias(c) for c in ["series", "data", "valor", "month", "rate_pct", "ok"]])
    payloads = rows.groupBy("batch_id").agg(
        F.min("landed_at").alias("payload_landed_at"), F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~F.col("ok") | F.col("series").isNull()).alias("n_bad"))
    return rows.join(payloads, "batch_id")


def first_of_good_payloads(rows: DataFrame) -> DataFrame:
    """The first row of each (series, month) among payloads without a bad row, in order of landing."""
    order = F.struct("payload_landed_at", "batch_id", "seq")
    return (rows.where("n_bad = 0").groupBy("series", "month")
            .agg(F.min(F.struct(order.alias("order"), "rate_pct")).alias("_first"))
            .select("series", "month", F.col("_first.rate_pct").alias("rate_pct"), "_first.order.*"))


def payload_outcomes(rows: DataFrame) -> DataFrame:
    """One row for each payload: loaded, or rejected for its bad rows."""
    return (rows.select("batch_id", "payload_landed_at", "n_rows", "n_bad").distinct()
            .withColumn("outcome", F.when(F.col("n_bad") == 0, "loaded").otherwise("rejected")))


def rate_revisions(parsed: DataFrame, stored: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Good feed values that differ from the stored value of the same month."""
    good = (parsed.where("ok").select("series", "month", "batch_id", "seq", "landed_at",
                                      F.col("rate_pct").alias("feed_pct"))
                  .dropDuplicates(["series", "month", "batch_id", "seq"]))
    st = stored.select("series", "month", F.col("rate_pct").alias("stored_pct"))
    return (good.join(st, ["series", "month"])
                .where(F.abs(F.col("feed_pct") - F.col("stored_pct")) > tolerance)
                .select("series", "month", "batch_id", "seq", "landed_at", "stored_pct", "feed_pct"))


def rate_series(rates: DataFrame, by: list[str] = ("series",)) -> DataFrame:
    """The stored monthly series with its calendar year, in date order."""
    return (rates.select(*by, "month", F.year("month").cast("int").alias("year"), "rate_pct")
                 .orderBy(*by, "month"))


def annual_inflation(rates: DataFrame, by: list[str] = ("series",)) -> DataFrame:
    """Per key and year: (product of (1 + rate/100) - 1) * 100, rounded to 4 places.

    Partial years count as they are; ``n_months`` is the months used.
    """
    return (rates.where(F.col("rate_pct").isNotNull())
                 .groupBy(*by, F.year("month").cast("int").alias("year"))
                 .agg(F.round((F.product(1 + F.col("rate_pct") / 100) - 1) * 100, 4).alias("annual_pct"),
                      F.count(F.lit(1)).alias("n_months")))


def annual_inflation_from_feed(parsed: DataFrame) -> DataFrame:
    """Annual inflation straight from the landed feed, first parsed value per month."""
    return annual_inflation(first_per_month(parsed).select("series", "month", "rate_pct"))


def base_year(rates: DataFrame, by: list[str] = ("series",)) -> DataFrame:
    """Per key, the latest year with any stored month, even a partial one."""
    return rates.groupBy(*by).agg(F.max(F.year("month")).cast("int").alias("base_year"))


def deflation_factors(annual: DataFrame, min_year: int = DEFAULT_MIN_YEAR,
                      conventions=CONVENTIONS, by: list[str] = ("series",)) -> DataFrame:
    """Per key, year and convention, the divisor that takes the base-year value
    back to that year.

    start_of_year divides by the rates of years y..B-1 (a year's own rate is
    applied when stepping back into it); end_of_year by those of y+1..B.
    Years before ``min_year`` and years without a rate give no row; the
    base year B always has divisor 1.
    """
    by = list(by)
    f = 1 + F.col("annual_pct") / 100
    latest = Window.partitionBy(*by)
    desc = Window.partitionBy(*by).orderBy(F.desc("year"))
    with_b = annual.withColumn("_b", F.max("year").over(latest))
    start = F.product(F.when(F.col("year") < F.col("_b"), f).otherwise(F.lit(1.0))).over(
        desc.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    end = F.coalesce(F.product(f).over(desc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0))
    out = (with_b.withColumn("_start", start).withColumn("_end", end)
                 .where((F.col("year") >= min_year) | (F.col("year") == F.col("_b"))))
    parts = []
    for conv in conventions:
        col = "_start" if conv == "start_of_year" else "_end"
        parts.append(out.select(*by, "year", "annual_pct", F.lit(conv).alias("convention"),
                                F.col(col).alias("divisor")))
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    return res


def deflate(values: DataFrame, annual: DataFrame, value_cols: list[str], min_year: int = DEFAULT_MIN_YEAR,
            conventions=CONVENTIONS, by: list[str] = ("series",)) -> DataFrame:
    """Each value in ``value_cols`` taken back through the earlier years of its series.

    ``values`` carries the ``by`` keys; the factor table has a few rows per
    series, which adaptive execution broadcasts where that is small; every value row fans
    out into its reported years. Values are rounded half-up to 2 places.
    """
    out = values.join(deflation_factors(annual, min_year, conventions, by), list(by))
    for c in value_cols:
        out = out.withColumn(c, F.round(F.col(c).cast("double") / F.col("divisor"), 2))
    return out.drop("divisor")


def rolling_12m_inflation(rates: DataFrame, by: list[str] = ("series",)) -> DataFrame:
    """Inflation compounded over the twelve months ending at each stored month,
    for months whose whole window is stored."""
    by = list(by)
    idx = F.year("month") * 12 + F.month("month")
    w = Window.partitionBy(*by).orderBy("_idx").rangeBetween(-11, 0)
    out = (rates.withColumn("_idx", idx)
                .withColumn("_n", F.count(F.lit(1)).over(w))
                .withColumn("_p", F.product(1 + F.col("rate_pct") / 100).over(w)))
    return (out.where(F.col("_n") == 12)
               .select(*by, "month", ((F.col("_p") - 1) * 100).alias("pct_12m")))


def price_index_levels(rates: DataFrame, base: float = 100.0, by: list[str] = ("series",)) -> DataFrame:
    """Index level per stored month: ``base`` at the first month, then each
    month's level is the previous stored level times (1 + rate/100)."""
    by = list(by)
    w = Window.partitionBy(*by).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.row_number().over(Window.partitionBy(*by).orderBy("month")) == 1
    factor = F.when(first, F.lit(1.0)).otherwise(1 + F.col("rate_pct") / 100)
    return rates.select(*by, "month", (F.lit(base) * F.product(factor).over(w)).alias("level"))


def series_gaps(rates: DataFrame, by: list[str] = ("series",)) -> DataFrame:
    """First-of-month dates strictly inside each series' span with no stored row.

    Each stored month is compared with the next stored one; only the missing
    months between them are generated, so work follows the gaps.
    """
    by = list(by)
    nxt = F.lead("month").over(Window.partitionBy(*by).orderBy("month"))
    pairs = (rates.select(*by, "month").distinct().withColumn("_next", nxt)
                  .where(F.col("_next") > F.add_months(F.col("month"), 1)))
    return pairs.select(*by, F.explode(F.sequence(F.add_months(F.col("month"), 1),
                                                   F.add_months(F.col("_next"), -1),
                                                   F.expr("interval 1 month"))).alias("month"))
