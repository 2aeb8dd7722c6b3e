"""Rate parsing, compounding and deflation."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shelfprice import schemas
from shelfprice.operators import inflation as I

# Landed elements: (seq, data, valor) of one payload.
FEED = [(0, "01/01/2015", "1,00"), (1, "01/01/2022", "1,00"), (2, "01/02/2022", "2.00"),
        (3, "01/02/2022", "9.99"), (4, "01/01/2023", "10.00"), (5, "01/01/2024", "5.00"),
        (6, "1/2/2024", "-1.00")]


def feed_df(spark, rows=FEED):
    landed = dt.datetime(2024, 3, 1)
    return spark.createDataFrame([(1, s, "cpi", d, v, landed) for s, d, v in rows], schemas.RATE_FEED)


def empty_rates(spark):
    return spark.createDataFrame([], schemas.STORED_RATES)


def test_parse_forms(spark):
    rows = [(0, "01/10/2014", "0,36"), (1, "1/2/2015", "-0.5"), (2, "2020-08-01", "0.20"),
            (3, "", "0.1"), (4, None, "0.1"), (5, "01/03/2015", "n/d"), (6, "01/03/2015", "-"),
            (7, "01/03/2015", ""), (8, "31/02/2015", "1"), (9, "01/03/2015", None)]
    got = {r.seq: (r.month, r.rate_pct, r.ok) for r in I.parse_rate_rows(feed_df(spark, rows)).collect()}
    assert got[0] == (dt.date(2014, 10, 1), 0.36, True)
    assert got[1] == (dt.date(2015, 2, 1), -0.5, True)
    assert got[2] == (dt.date(2020, 8, 1), 0.2, True)
    assert [got[k][2] for k in range(3, 10)] == [False] * 7
    reasons = {r.seq: r.reason for r in I.rate_quarantine(I.parse_rate_rows(feed_df(spark, rows))).collect()}
    assert reasons == {3: "bad_date", 4: "bad_date", 5: "bad_value", 6: "bad_value", 7: "bad_value",
                       8: "bad_date", 9: "bad_value"}


def test_first_arrival_wins_and_history_follows_the_worked_example(spark):
    parsed = I.parse_rate_rows(feed_df(spark))
    new = {(r.month, r.rate_pct) for r in I.new_rates(parsed, empty_rates(spark)).collect()}
    assert (dt.date(2022, 2, 1), 2.0) in new and (dt.date(2022, 2, 1), 9.99) not in new
    rates = I.new_rates(parsed, empty_rates(spark)).select("series", "month", "rate_pct")
    annual = {r.year: r.annual_pct for r in I.annual_inflation(rates).collect()}
    assert annual == {2015: 1.0, 2022: 3.02, 2023: 10.0, 2024: 3.95}
    values = spark.createDataFrame([("cpi", 60.60, 71.10)], "series string, c double, f double")
    out = I.deflate(values, I.annual_inflation(rates), ["c", "f"], 2016)
    start = {r.year: (r.c, r.f) for r in out.where(F.col("convention") == "start_of_year").collect()}
    end = {r.year: r.c for r in out.where(F.col("convention") == "end_of_year").collect()}
    assert start == {2022: (53.48, 62.74), 2023: (55.09, 64.64), 2024: (60.60, 71.10)}
    assert end == {2022: 53.00, 2023: 58.30, 2024: 60.60}


def test_history_report_starts_at_its_first_year(spark, data_dir):
    from shelfprice.plans import reports

    root = f"{data_dir}/sf0.001"
    last = spark.read.parquet(f"{root}/stored_rates.parquet").agg(F.year(F.max("month"))).first()[0]
    assert {r.year for r in reports.basket_history_report(spark, root, min_year=last).collect()} == {last}
    assert reports.basket_history_report(spark, root, min_year=last + 1).count() == 0


def test_zero_inflation_leaves_values_unchanged(spark):
    rows = [(i, f"01/{m:02d}/{y}", "0,00") for i, (y, m) in enumerate((y, m) for y in (2018, 2019, 2020)
                                                                      for m in range(1, 13))]
    rates = I.new_rates(I.parse_rate_rows(feed_df(spark, rows)), empty_rates(spark)).select(
        "series", "month", "rate_pct")
    values = spark.createDataFrame([("cpi", 123.45)], "series string, v double")
    out = I.deflate(values, I.annual_inflation(rates), ["v"], 2016)
    assert {r.v for r in out.collect()} == {123.45}


def test_series_checks(spark):
    months = [dt.date(2020, m, 1) for m in (1, 2, 3, 5, 6, 7, 8, 9, 10, 11, 12)] + [dt.date(2021, 1, 1), dt.date(2021, 4, 1)]
    rates = spark.createDataFrame([(i, "s", m, 1.0) for i, m in enumerate(months)], schemas.STORED_RATES)
    gaps = sorted(r.month for r in I.series_gaps(rates).collect())
    assert gaps == [dt.date(2020, 4, 1), dt.date(2021, 2, 1), dt.date(2021, 3, 1)]
    levels = [round(r.level, 6) for r in I.price_index_levels(rates).orderBy("month").collect()][:3]
    assert levels == [100.0, 101.0, 102.01]
    assert I.rolling_12m_inflation(rates).count() == 0
    full = spark.createDataFrame([(i, "s", dt.date(2020, m, 1), 1.0) for i, m in enumerate(range(1, 13))],
                                 schemas.STORED_RATES)
    r = I.rolling_12m_inflation(full).collect()
    assert len(r) == 1 and abs(r[0].pct_12m - (1.01 ** 12 - 1) * 100) < 1e-9


def test_repeated_payload_rows_count_once(spark):
    landed = dt.datetime(2024, 3, 1)
    rows = [(1, 0, "cpi", "01/01/2020", "0,5", landed), (1, 0, "cpi", "01/01/2020", "0,5", landed),
            (2, 0, "cpi", "01/01/2020", "0,7", dt.datetime(2024, 4, 1))]
    tagged = I.tag_rate_rows(I.parse_rate_rows(spark.createDataFrame(rows, schemas.RATE_FEED)), empty_rates(spark))
    outcomes = sorted(r.outcome for r in tagged.collect())
    assert outcomes == ["duplicate", "duplicate", "inserted"]
    kept = [r for r in tagged.collect() if r.outcome == "inserted"][0]
    assert kept.rate_pct == 0.5


def test_a_payload_landed_many_times_counts_once(spark):
    landed = dt.datetime(2024, 3, 1)
    payload = [(7, s, "cpi", f"01/{m:02d}/2021", "0,4", landed) for s, m in enumerate(range(1, 13))]
    rows = payload * 50 + [(8, 0, "cpi", "01/01/2021", "0,9", dt.datetime(2024, 5, 1)), (9, 0, "cpi", "", "x", landed)]
    feed = spark.createDataFrame(rows, schemas.RATE_FEED).repartition(5)
    tagged = I.tag_rate_rows(I.parse_rate_rows(feed), empty_rates(spark))
    counts = {r.outcome: r["count"] for r in tagged.groupBy("outcome").count().collect()}
    assert counts == {"inserted": 12, "duplicate": 12 * 49 + 1, "rejected": 1}
    assert sum(counts.values()) == len(rows)
    kept = {r.month.month: r.rate_pct for r in tagged.where("outcome = 'inserted'").collect()}
    assert kept[1] == 0.4
