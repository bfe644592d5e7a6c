"""The lasting store of the sales feed: pulls in turn, repeats, failures and full reloads."""

import pytest
from pyspark.sql import functions as F
from parcelmark.functions import utc_date
from parcelmark.plans import feed
from parcelmark.sources.feed_store import FeedStore
from parcelmark.sources.tables import read_table
from parcelmark.streaming import feed_stream

COLUMNS = ("record_id string, fetched_at timestamp, page_no int, borough string, neighborhood string, building_class_category string, "
           "sale_price string, sale_date string, gross_square_feet string, year_built string")


def _feed(spark, *rows):
    """Made-up feed rows from (pull day, borough, day of sale, price)."""
    table = [(f"r{i}", f"{pull} 06:00:00", 1, borough, "HILL", "01 ONE FAMILY DWELLINGS", price, day and f"{day}T00:00:00.000", "1,000", "1950")
             for i, (pull, borough, day, price) in enumerate(rows)]
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    raw = spark.createDataFrame(table, ", ".join(f"{n} {'int' if n == 'page_no' else 'string'}" for n in names))
    return raw.withColumn("fetched_at", F.to_timestamp("fetched_at"))


def _log(report):
    return [(str(r["pull_day"]), r["resume_date"] and str(r["resume_date"]), *tuple(r)[2:]) for r in report.collect()]


def _stored(store):
    return sorted(map(str, store.sales().collect()))


def test_pulls_one_by_one_equal_all_at_once(spark, small_dir, tmp_path):
    raw = read_table(spark, small_dir, "sales_feed")
    days = [r[0] for r in raw.select(utc_date("fetched_at")).distinct().orderBy(F.lit(1)).collect()]
    days = sorted(days)[:6]
    some = raw.where(utc_date("fetched_at").isin(days))
    single, whole = FeedStore(spark, str(tmp_path / "single")), FeedStore(spark, str(tmp_path / "whole"))
    one_by_one = [line for day in days for line in _log(feed.scheduled_pulls(single, some.where(utc_date("fetched_at") == day)))]
    assert one_by_one == _log(feed.scheduled_pulls(whole, some))
    assert _stored(single) == _stored(whole)


def test_a_merge_reads_only_the_months_it_touches(spark, tmp_path):
    store = FeedStore(spark, str(tmp_path))
    feed.merge_batch(store, _feed(spark, ("2018-01-20", "1", "2018-01-02", "500,000"), ("2018-01-20", "1", "2017-11-02", "500,000")))
    for file in tmp_path.glob("sales/*/month=2017-11/*.parquet"):
        file.write_bytes(b"damaged for the test: reading this month fails")
    more = _feed(spark, ("2018-01-21", "1", "2018-01-02", "500,000"), ("2018-01-21", "2", "2018-01-03", "500,000"))
    assert _log(feed.scheduled_pulls(store, more)) == [("2018-01-21", "2018-01-02", 2, 0, 1, 3)]


def test_since_and_full(spark, tmp_path):
    store = FeedStore(spark, str(tmp_path))
    first = _feed(spark, ("2018-01-20", "1", "2018-01-02", "500,000"), ("2018-01-20", "1", "2017-11-02", "500,000"))
    assert feed.merge_batch(store, first).count() == 2
    late = _feed(spark, ("2018-01-21", "2", "2017-12-02", "300,000"), ("2018-01-21", "2", "2017-10-02", "300,000"))
    assert feed.merge_batch(store, late).count() == 2
    assert feed.merge_batch(store, late, since="2017-12-01").count() == 3
    assert feed.merge_batch(store, late, full=True).count() == 2
    assert feed.merge_batch(store, first).count() == 3  # resumes from 2017-12-02
    assert store.log().count() == 4  # the batch without newer rows left no trace


def test_the_monthly_stream_keeps_no_state_and_counts_late_rows(spark, tmp_path):
    landing, target, progress = (str(tmp_path / n) for n in ("landing", "counts", "progress"))
    batches = [[("2018-01-20", "1", "2018-01-02", "500,000"), ("2018-01-20", "1", "2018-02-02", "500,000")],
               [("2018-03-20", "1", "2018-01-02", "500,000"), ("2018-03-20", "2", "2018-01-03", "500,000")], [("2018-03-21", "2", "2018-01-03", "7")]]
    for rows, months in zip(batches, ({"2018-01": 1, "2018-02": 1}, {"2018-01": 2, "2018-02": 1}, {"2018-01": 2, "2018-02": 1})):
        _feed(spark, *rows).coalesce(1).write.mode("append").parquet(landing)
        counts = feed_stream.feed_stream_monthly_volume(spark, landing, target, progress)
        assert {r["month"]: r["sales"] for r in counts.collect()} == months
    assert not (tmp_path / "progress" / "state").exists()
