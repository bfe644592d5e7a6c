"""Planted defects in tiny tables built here; each check must catch exactly them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from parcelmark.operators import checks, scoring, timeseries

PRICE_DDL = "ticker string, date date, open double, high double, low double, close double, volume long"


def d(s):
    return dt.date.fromisoformat(s)


def test_robust_z_flags_the_outlier(spark):
    vals = [1.0, 1.1, 0.9, 1.0, 1.05, 0.95, 50.0]
    df = spark.createDataFrame([("A", i, v) for i, v in enumerate(vals)], "k string, i int, v double")
    z = {r["i"]: r["robust_z"] for r in timeseries.robust_z(df, "k", "v").collect()}
    assert z[6] > 10
    assert all(abs(z[i]) <= 2 for i in range(6))
    assert z[6] == pytest.approx((50.0 - 1.0) / (1.4826 * 0.05))


def test_robust_z_constant_series_scores_zero(spark):
    df = spark.createDataFrame([("A", i, 5.0) for i in range(3)], "k string, i int, v double")
    assert [r["robust_z"] for r in timeseries.robust_z(df, "k", "v").collect()] == [0.0] * 3


def test_empty_population_scores_zero_and_fails(spark):
    spec = checks.CheckSpec("x.empty", "t", "validity", "critical", "nothing to check")
    empty = spark.createDataFrame([], PRICE_DDL)
    outcome = checks.CheckOutcome(spec, empty.select(F.count(F.lit(1)).alias("n")),
                                  empty.select(F.lit("k").alias("record_key"), F.lit("v").alias("value"),
                                               F.lit(None).cast("double").alias("order_value")))
    run = scoring.evaluate(spark, [lambda: outcome])
    row = run.results.first()
    assert row["rows_checked"] == 0 and row["pass_rate"] == 0.0 and row["status"] == "FAIL"


def test_ohlc_flags_high_below_close(spark):
    prices = spark.createDataFrame([
        ("AAA", d("2017-01-03"), 10.0, 11.0, 9.0, 10.5, 100),
        ("AAA", d("2017-01-04"), 10.0, 10.2, 9.0, 10.8, 100)], PRICE_DDL)
    out = checks.check_ohlc(prices)
    rows = out.exceptions.collect()
    assert [r["record_key"] for r in rows] == ["AAA 2017-01-04"]
    assert rows[0]["value"] == "O=10.00 H=10.20 L=9.00 C=10.80"
    run = scoring.evaluate(spark, [lambda: out])
    assert run.results.first()["status"] == "FAIL"


def test_ohlc_null_operand_never_flags(spark):
    prices = spark.createDataFrame([
        ("AAA", d("2017-01-03"), None, 9.0, 9.5, 10.0, 100)], PRICE_DDL)
    assert checks.check_ohlc(prices).exceptions.count() == 0


def test_full_calendar_finds_the_hole(spark):
    prices = spark.createDataFrame([
        ("AAA", d("2017-01-03"), 1.0, 1.0, 1.0, 1.0, 1),
        ("AAA", d("2017-01-04"), 1.0, 1.0, 1.0, 1.0, 1),
        ("BBB", d("2017-01-03"), 1.0, 1.0, 1.0, 1.0, 1)], PRICE_DDL)
    out = checks.check_full_calendar(prices)
    assert out.population.first()["n"] == 4
    assert [r["record_key"] for r in out.exceptions.collect()] == ["BBB 2017-01-04"]


def test_full_calendar_matches_brute_force(spark):
    # made-up sparse calendar: holes at the start, middle and end of series
    rows = []
    for t, days in {"A": [0, 1, 2, 5, 9], "B": [3, 4], "C": [0, 9], "D": [7]}.items():
        for k in days:
            rows.append((t, d("2017-01-01") + dt.timedelta(days=k), 1.0, 1.0, 1.0, 1.0, 1))
    prices = spark.createDataFrame(rows, PRICE_DDL)
    got = sorted(r["record_key"] for r in checks.check_full_calendar(prices).exceptions.collect())
    dates = sorted({r[1] for r in rows})
    present = {(r[0], r[1]) for r in rows}
    want = sorted(f"{t} {x.isoformat()}" for t in "ABCD" for x in dates if (t, x) not in present)
    assert got == want


def test_returns_reconcile_flags_wrong_stored_return(spark):
    prices = spark.createDataFrame([
        ("AAA", d("2017-01-03"), 10.0, 10.0, 10.0, 10.0, 1),
        ("AAA", d("2017-01-04"), 11.0, 11.0, 11.0, 11.0, 1)], PRICE_DDL)
    returns = spark.createDataFrame([
        ("AAA", d("2017-01-03"), None, None, None),
        ("AAA", d("2017-01-04"), 0.12, None, None)],
        "ticker string, date date, daily_return double, ma_7 double, ma_30 double")
    rows = checks.check_returns_reconcile(returns, prices).exceptions.collect()
    assert [r["record_key"] for r in rows] == ["AAA 2017-01-04"]
    assert rows[0]["value"] == "stored=0.120000 expected=0.100000"


def test_return_outliers_flag_only_the_jump(spark):
    rets = [0.001, -0.002, 0.0015, -0.001, 0.002, -0.0015, 0.0005, 0.25]
    returns = spark.createDataFrame(
        [("AAA", d("2017-01-02") + dt.timedelta(days=i), r, None, None) for i, r in enumerate(rets)],
        "ticker string, date date, daily_return double, ma_7 double, ma_30 double")
    out = checks.check_return_outliers(returns)
    rows = out.exceptions.collect()
    assert [r["record_key"] for r in rows] == ["AAA 2017-01-09"]
    assert rows[0]["value"].startswith("+25.00% (z=+")
    assert out.population.first()["n"] == 8


def test_sales_values_and_required(spark):
    sales = spark.createDataFrame([
        (1, "Queens", 1, 1, "N", "C", 500000.0, d("2017-01-01"), 1000.0, 1950),
        (2, "Atlantis", 1, 2, "N", "C", 500000.0, d("2017-01-01"), 1000.0, 1950),
        (3, None, 1, None, "N", "C", 5000.0, d("2017-01-01"), 1000.4, 1950)],
        "sale_id long, borough string, block int, lot int, neighborhood string, "
        "building_class_category string, sale_price double, sale_date date, gross_sqft double, "
        "year_built int")
    vals = {r["record_key"]: r["value"] for r in checks.check_sales_values(sales).exceptions.collect()}
    assert vals == {"2": "Atlantis | $500000 | 1000 sqft", "3": " | $5000 | 1000 sqft"}
    req = [r["record_key"] for r in checks.check_sales_required(sales).exceptions.collect()]
    assert req == ["3"]


def test_lineage_check_reports_mismatch(spark):
    meta = spark.createDataFrame([("source_rows", "10"), ("dropped_rows", "3"), ("kept_rows", "8")],
                                 "key string, value string")
    sales = spark.range(8).withColumnRenamed("id", "sale_id")
    rows = checks.check_lineage(meta, sales).exceptions.collect()
    assert [(r["record_key"], r["value"]) for r in rows] == [
        ("nyc_property_sales", "source 10 - dropped 3, kept 8, loaded 8")]


def test_borough_coverage_value_format(spark):
    meta = spark.createDataFrame([("source_rows.Manhattan", "18306"), ("source_rows.Bronx", "10")],
                                 "key string, value string")
    sales = spark.createDataFrame([("Manhattan",)] * 922 + [("Bronx",)] * 9, "borough string")
    out = checks.check_borough_coverage(meta, sales)
    rows = out.exceptions.collect()
    assert [(r["record_key"], r["value"]) for r in rows] == [
        ("Manhattan", "922 of 18,306 source records kept (5.0%)")]
    assert out.population.first()["n"] == 2
