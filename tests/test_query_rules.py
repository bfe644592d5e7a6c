"""Query rules on small tables built here, including the awkward rows."""

import datetime as dt

from pyspark.sql import functions as F

from parcelmark.plans import analysis, feed

FEED_DDL = ("record_id string, fetched_at timestamp, page_no int, borough string, neighborhood string, "
            "building_class_category string, sale_price string, sale_date string, "
            "gross_square_feet string, year_built string")
PRICE_DDL = "ticker string, date date, open double, high double, low double, close double, volume long"


def ts(s):
    return dt.datetime.fromisoformat(s)


def _feed(spark, rows):
    return spark.createDataFrame(rows, FEED_DDL)


def test_resume_rows_follow_stored_max_since_and_full(spark):
    raw = _feed(spark, [
        ("a", ts("2017-09-02 06:00:00"), 1, "1", "N", "C", "500,000", "2017-09-01T00:00:00.000", "1,000", "1990"),
        ("b", ts("2017-09-03 06:00:00"), 1, "1", "N", "C", "600,000", "2017-08-15T00:00:00.000", "1,000", "1990"),
        ("c", ts("2017-09-03 06:00:00"), 2, "1", "N", "C", "700,000", "not a date", "1,000", "1990"),
    ])
    stored = spark.createDataFrame([(dt.date(2017, 8, 20),)], "sale_date date")
    assert sorted(r["record_id"] for r in feed.resume_rows(raw, stored).collect()) == ["a"]
    assert sorted(r["record_id"] for r in feed.resume_rows(raw, stored, since="2017-08-01").collect()) == ["a", "b"]
    assert sorted(r["record_id"] for r in feed.resume_rows(raw, stored, full=True).collect()) == ["a", "b", "c"]
    empty = stored.where(F.lit(False))
    assert feed.resume_rows(raw, empty).count() == 3


def test_merge_prefers_stored_then_earliest_fetch_then_record_id(spark):
    raw = _feed(spark, [
        # the same sale fetched twice, and once more under a smaller record id at the same time
        ("r2", ts("2017-09-05 06:00:00"), 1, " 2 ", "N", "C", "400,000", "2017-09-01T00:00:00.000", "900", "1950"),
        ("r1", ts("2017-09-05 06:00:00"), 1, "2", "N", "C", "400,000", "2017-09-01T00:00:00.000", "900", "1951"),
        ("r0", ts("2017-09-06 06:00:00"), 1, "2", "N", "C", "400,000", "2017-09-01T00:00:00.000", "900", "1952"),
        # null area keys compare equal: both rows are dropped as non-market anyway
        ("r3", ts("2017-09-05 06:00:00"), 1, "3", "M", "C", "5,000", "2017-09-01T00:00:00.000", None, None),
    ])
    first = feed.merge_feed(None, feed.clean_feed(raw))
    rows = first.collect()
    assert len(rows) == 1 and rows[0]["year_built"] == 1951 and rows[0]["borough"] == "Bronx"
    stored = first.withColumn("year_built", F.lit(1800))
    again = feed.merge_feed(stored, feed.clean_feed(raw)).collect()
    assert [r["year_built"] for r in again] == [1800]
    assert [r["year_built"] for r in feed.merge_feed(stored, feed.clean_feed(raw), full=True).collect()] == [1951]


def test_trend_state_partial_windows_and_labels(spark):
    rows = [("QXR", dt.date(2017, 1, 2) + dt.timedelta(days=i), 1.0, 1.0, 1.0, c, 1)
            for i, c in enumerate([10.0, 12.0, 11.0])]
    out = analysis.trend_state(spark.createDataFrame(rows, PRICE_DDL)).collect()
    assert (out[0]["ma_7"], out[0]["ma_30"], out[0]["short_vs_long"]) == (10.0, 10.0, "below")
    assert out[2]["ma_7"] == 11.0 and out[2]["short_vs_long"] == "below"


def test_cumulative_rank_ties_share_a_rank(spark):
    d0, d1 = dt.date(2017, 1, 2), dt.date(2017, 1, 3)
    prices = spark.createDataFrame([
        ("A", d0, 1.0, 1.0, 1.0, 10.0, 1), ("A", d1, 1.0, 1.0, 1.0, 11.0, 1),
        ("B", d0, 1.0, 1.0, 1.0, 20.0, 1), ("B", d1, 1.0, 1.0, 1.0, 22.0, 1),
        ("C", d0, 1.0, 1.0, 1.0, 5.0, 1), ("C", d1, 1.0, 1.0, 1.0, 6.0, 1),
        ("D", d0, 1.0, 1.0, 1.0, 5.0, 1)], PRICE_DDL)
    companies = spark.createDataFrame([(t, f"{t} Co") for t in "ABCD"], "ticker string, name string")
    ranks = {r["ticker"]: (r["rank"], r["cumulative_return_pct"])
             for r in analysis.cumulative_return_rank(prices, companies).collect()}
    assert ranks == {"C": (1, 20.0), "A": (2, 10.0), "B": (2, 10.0)}


def test_sales_composition_on_empty_input_is_null(spark):
    empty = spark.createDataFrame([], "borough string, building_class_category string")
    row = analysis.sales_composition(empty).first()
    assert tuple(row) == (None, None, None)


def test_period_returns_need_rows_on_both_exact_days(spark):
    d = dt.date(2017, 1, 2)
    prices = spark.createDataFrame([
        ("A", d, 1.0, 1.0, 1.0, 10.0, 1), ("A", d + dt.timedelta(days=2), 1.0, 1.0, 1.0, 12.0, 1),
        ("B", d, 1.0, 1.0, 1.0, 10.0, 1)], PRICE_DDL)
    companies = spark.createDataFrame([("A", "Real Estate"), ("B", "Real Estate")], "ticker string, sector string")
    periods = spark.createDataFrame([("p", d, d + dt.timedelta(days=2)), ("q", d, d + dt.timedelta(days=1))],
                                    "label string, start_day date, end_day date")
    out = [tuple(r) for r in analysis.period_returns(prices, companies, periods).collect()]
    assert out == [("Real Estate", "p", 20.0)]


def test_company_dimension_manual_rows_fill_only_gaps(spark):
    from parcelmark.operators import clean

    cols = "symbol string, name string, sector string, market_cap double, hq_city string"
    issuers = spark.createDataFrame([
        ("AAA", "Alpha Co", "Tech", 1e9, " New York\t"),
        ("BBB", "Beta Co", "Energy", None, "New York, NY"),
        ("ZZZ", "Unlisted", None, None, None)], cols)
    manual = spark.createDataFrame([
        ("AAA", "Manual Alpha", "Tech", 2e9, "Boston"),
        ("CCC", "Gamma Co", "Utilities", 3e9, "new york")], cols)
    tickers = spark.createDataFrame([("AAA",), ("BBB",), ("CCC",)], "ticker string")
    rows = {r["ticker"]: r for r in clean.build_dimension(issuers, tickers, manual).collect()}
    assert set(rows) == {"AAA", "BBB", "CCC"}
    assert rows["AAA"]["name"] == "Alpha Co" and rows["AAA"]["is_nyc_hq"] == 1
    assert rows["BBB"]["is_nyc_hq"] == 0 and rows["BBB"]["industry"] == "Energy"
    assert rows["CCC"]["name"] == "Gamma Co" and rows["CCC"]["is_nyc_hq"] == 1


def test_record_id_is_stable_across_reloads_and_partitioning(spark):
    from parcelmark.operators import clean

    df = spark.createDataFrame([("Queens", 1, 2, dt.date(2017, 1, 1), 5e5), ("Bronx", 1, 2, None, 1e5)],
                               "borough string, block int, lot int, sale_date date, sale_price double")
    keys = ["borough", "block", "lot", "sale_date", "sale_price"]
    a = {tuple(r[:5]): r["sale_id"] for r in clean.assign_record_id(df, keys).collect()}
    b = {tuple(r[:5]): r["sale_id"] for r in clean.assign_record_id(df.repartition(3), keys).collect()}
    assert a == b and len(set(a.values())) == 2
