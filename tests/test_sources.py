"""File sources and sinks, header normalisation and the coercion report."""

import csv
import json

from parcelmark.operators import clean, guards
from parcelmark.plans import ingest
from parcelmark.sources import files


def test_ticker_csv_files_bind_by_header_and_keep_the_file_name(spark, tmp_path):
    # made-up bars; the second file lists its columns in another order
    with open(tmp_path / "aaa.us.txt", "w", newline="") as f:
        w = csv.writer(f)
        w.writerow(["Date", "Open", "High", "Low", "Close", "Volume", "OpenInt"])
        w.writerow(["2016-09-01", "10", "11", "9", "10.5", "100", "0"])
        w.writerow(["2015-01-02", "1", "1", "1", "1", "1", "0"])
    with open(tmp_path / "bbb.us.txt", "w", newline="") as f:
        w = csv.writer(f)
        w.writerow(["Volume", "Close", "Low", "High", "Open", "Date", "OpenInt"])
        w.writerow(["200", "20.5", "19", "21", "20", "2016-09-02", "0"])
    bars = files.scan_ticker_files(spark, str(tmp_path))
    prices = ingest.prices_frame(bars).orderBy("ticker").collect()
    assert [(r["ticker"], str(r["date"]), r["close"], r["volume"]) for r in prices] == [
        ("AAA", "2016-09-01", 10.5, 100), ("BBB", "2016-09-02", 20.5, 200)]


def test_json_pages_are_read_as_text_with_a_since_filter(spark, tmp_path):
    # made-up API pages
    page = [{"borough": "1", "neighborhood": "X", "building_class_category": "01 A",
             "sale_price": "1,250,000", "sale_date": "2017-09-03T00:00:00.000",
             "gross_square_feet": "1,000", "year_built": "1990"},
            {"borough": "2", "neighborhood": "Y", "building_class_category": "02 B",
             "sale_price": "0", "sale_date": "2017-08-01T00:00:00.000",
             "gross_square_feet": None, "year_built": None}]
    (tmp_path / "p1.json").write_text(json.dumps(page))
    df = files.scan_json_pages(spark, str(tmp_path), since="2017-09-01")
    rows = df.collect()
    assert len(rows) == 1 and rows[0]["sale_price"] == "1,250,000"


def test_mapped_csv_and_sink_round_trip(spark, tmp_path):
    src = tmp_path / "in.csv"
    src.write_text("Symbol,Name,Sector,Market Cap\nAAA,Test Co,Tech,1e9\n")
    df = files.scan_csv_mapped(spark, str(src), {"Symbol": "symbol", "Market Cap": "market_cap"})
    assert df.columns == ["symbol", "market_cap"]
    files.sink_csv_overwrite(df, str(tmp_path / "out"))
    files.sink_csv_overwrite(df, str(tmp_path / "out"))
    back = spark.read.option("header", True).csv(str(tmp_path / "out")).collect()
    assert [tuple(r) for r in back] == [("AAA", "1e9")]


def test_normalize_columns_and_coercion_report(spark):
    df = spark.createDataFrame([(" 12 ", " -  "), ("x", "5")], "`SALE PRICE` string, `GROSS-SQUARE FEET` string")
    norm = clean.normalize_columns(df)
    assert norm.columns == ["sale_price", "gross_square_feet"]
    out, report = clean.coerce_numerics(norm, ["sale_price", "gross_square_feet", "absent"])
    assert [tuple(r) for r in out.collect()] == [(12.0, None), (None, 5.0)]
    assert {r["column"]: r["introduced"] for r in report.collect()} == {
        "sale_price": 1, "gross_square_feet": 1}


def test_guards_report_and_raise(spark):
    df = spark.createDataFrame([("A", 1), ("A", 1), ("B", None)], "k string, v int")
    assert {r["column"]: r["nulls"] for r in guards.null_counts(df, ["k", "v"]).collect()} == {"k": 0, "v": 1}
    assert [tuple(r) for r in guards.repeated_keys(df, ["k", "v"]).collect()] == [("A", 1, 2)]
    for call in (lambda: guards.expect_no_nulls(df, ["v"]), lambda: guards.expect_unique(df, ["k"]),
                 lambda: guards.expect_numeric(df, ["k"]), lambda: guards.expect_rows(df, 4)):
        try:
            call()
        except guards.DataQualityError:
            continue
        raise AssertionError("guard did not raise")
    assert guards.reconcile_counts(10, 7) == 3
    even = {r["k"]: r["even"] for r in guards.calendar_evenness(df, "k").collect()}
    assert even == {"A": False, "B": False}
