"""Moving averages, returns against other stocks and price summaries, with values worked out by hand."""

import datetime as dt

import pytest

from parcelmark.operators import timeseries
from parcelmark.plans import analysis

D = [dt.date(2017, 1, 30) + dt.timedelta(i) for i in range(4)]  # 30 and 31 January, 1 and 2 February


@pytest.fixture(scope="module")
def prices(spark):
    closes = {"AAA": [10.0, 11.0, None, 22.0], "BBB": [50.0, 40.0, 44.0, 33.0], "CCC": [8.0, 8.0, 10.0]}
    return spark.createDataFrame([(t, d, c) for t, cs in closes.items() for d, c in zip(D, cs)], "ticker string, date date, close double")


@pytest.fixture(scope="module")
def companies(spark):
    rows = [("AAA", "Alpha", "Real Estate", 1), ("BBB", "Beta", "Real Estate", 1), ("CCC", "Gamma", "Energy", 1), ("DDD", "Delta", "Energy", 0)]
    return spark.createDataFrame(rows, "ticker string, name string, sector string, is_nyc_hq int")


def test_moving_averages_count_rows_and_skip_nulls(prices):
    full = {(r["ticker"], r["date"]): r["ma_3"] for r in timeseries.moving_averages(prices, [3]).collect()}
    assert [full["BBB", d] for d in D] == [None, None, pytest.approx(134 / 3), 39.0]
    assert [full["AAA", d] for d in D] == [None, None, 10.5, 16.5]
    short = {(r["ticker"], r["date"]): r["ma_3"] for r in timeseries.moving_averages(prices, [3], partial=True).collect()}
    assert [short["BBB", d] for d in D[:2]] == [50.0, 45.0]


def test_returns_against_all_other_stocks(spark):
    rows = [("AAA", D[0], 0.1), ("BBB", D[0], -0.2), ("CCC", D[0], 0.4), ("DDD", D[0], None), ("AAA", D[1], 0.3)]
    found = timeseries.leave_one_out_mean(spark.createDataFrame(rows, "ticker string, date date, daily_return double"))
    got = {(r["ticker"], r["date"]): (r["others"], r["specific"]) for r in found.collect()}
    assert got == {("AAA", D[0]): (pytest.approx(0.1), pytest.approx(0.0)), ("BBB", D[0]): (pytest.approx(0.25), pytest.approx(-0.45)),
                   ("CCC", D[0]): (pytest.approx(-0.05), pytest.approx(0.45)), ("AAA", D[1]): (None, None)}


def test_price_summaries(prices, companies):
    assert [tuple(r) for r in analysis.latest_close(prices, companies).collect()] == [
        ("Beta", "Real Estate", D[3], 33.0), ("Alpha", "Real Estate", D[3], 22.0)]
    assert [tuple(r) for r in analysis.endpoint_change(prices, companies).collect()] == [("Alpha", 10.0, 22.0, 120.0), ("Beta", 50.0, 33.0, -34.0)]
    ranks = [tuple(r) for r in analysis.cumulative_return_rank(prices, companies).collect()]
    assert ranks == [("AAA", "Alpha", 120.0, 1), ("BBB", "Beta", -34.0, 2)]
    returns = timeseries.daily_returns(prices)
    # returns: AAA 10 %; BBB -20, 10 and -25 %; CCC 0 and 25 %
    assert [tuple(r) for r in analysis.sector_returns(returns, companies).collect()] == [("Energy", 1, 12.5, 3150.0), ("Real Estate", 2, -6.25, -1575.0)]
    assert [tuple(r) for r in analysis.monthly_return_profile(returns, "BBB").collect()] == [
        ("2017-01", -20.0, -20.0, -20.0), ("2017-02", -7.5, -25.0, 10.0)]


def test_trend_state_uses_the_rows_there_are(prices):
    rows = analysis.trend_state(prices, ["BBB"]).collect()
    assert [(r["ma_7"], r["ma_30"], r["short_vs_long"]) for r in rows] == [(50.0, 50.0, "below"), (45.0, 45.0, "below"), (44.67, 44.67, "below"), (41.75, 41.75, "below")]


def test_repeated_keys_and_calendars(prices):
    rows = prices.union(prices.where("ticker = 'CCC'").limit(1))
    assert [(r["ticker"], r["copies"]) for r in analysis.duplicate_keys(rows).collect()] == [("CCC", 2)]
    assert [tuple(r) for r in analysis.calendar_summary(prices).collect()] == [
        ("CCC", 3, D[0], D[2]), ("AAA", 4, D[0], D[3]), ("BBB", 4, D[0], D[3])]


def test_sales_summaries(spark):
    rows = [("Queens", "A", dt.date(2017, 1, 5), 100000.0, 100.0, 1920), ("Queens", "A", dt.date(2017, 1, 6), 300000.0, 100.0, 2001),
            ("Queens", "B", dt.date(2017, 2, 1), 200000.0, 100.0, 0), ("Bronx", "A", dt.date(2017, 2, 2), 50000.0, 100.0, 1950)]
    sales = spark.createDataFrame(rows, "borough string, neighborhood string, sale_date date, sale_price double, gross_sqft double, year_built int")
    result = lambda df: [tuple(r) for r in df.collect()]
    assert result(analysis.borough_profile(sales)) == [("Queens", 2, 2000.0, 200000.0, 57.0), ("Bronx", 1, 500.0, 50000.0, 67.0)]
    assert result(analysis.monthly_sales(sales)) == [("2017-01", 2, 2000.0), ("2017-02", 2, 1250.0)]
    assert result(analysis.top_neighborhoods(sales, 1, 2)) == [("Queens", "A", 2, 2000.0), ("Bronx", "A", 1, 500.0)]
    assert result(analysis.construction_mix(sales)) == [("Queens", 2, 1, 50.0, 3000.0, 1000.0), ("Bronx", 1, 0, 0.0, None, None)]
