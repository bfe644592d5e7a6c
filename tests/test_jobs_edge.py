"""Jobs on input at the edge: folders of part files, clean runs, junk batches, other headers."""

import pytest
from pyspark.sql import functions as F

from parcelmark import catalog
from parcelmark.operators import checks, scoring
from parcelmark.sources import files
from parcelmark.sources.store import QualityHistory
from parcelmark.streaming import feed_stream

# made-up API sales
COLUMNS = ("record_id string, fetched_at timestamp, page_no int, borough string, neighborhood string, "
           "building_class_category string, sale_price string, sale_date string, gross_square_feet string, year_built string")


def sale(record, minute, name, price="500,000", year="1990"):
    return record, f"2018-01-02 00:{minute:02d}:00", 1, "1", name, "01 A", price, "2018-01-01T00:00:00.000", "1,000", year


def frame(spark, rows):
    df = spark.createDataFrame(rows, COLUMNS.replace("fetched_at timestamp", "fetched_at string"))
    return df.withColumn("fetched_at", F.to_timestamp("fetched_at"))


def test_stream_and_batch_read_a_folder_of_part_files(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/sales_feed.parquet").repartition(3).write.parquet(f"{tmp_path}/sales_feed.parquet")
    stream, batch = catalog.feed_stream_ingest(spark, str(tmp_path)), catalog.feed_incremental_merge(spark, str(tmp_path))
    assert stream.count() > 0
    assert stream.exceptAll(batch).isEmpty() and batch.exceptAll(stream).isEmpty()


def test_a_new_checkpoint_adds_to_the_store_before_and_after_compaction(spark, tmp_path):
    store = f"{tmp_path}/store"
    for k, name in enumerate("ABC"):
        frame(spark, [sale(str(k), k, name)]).write.parquet(f"{tmp_path}/landing{k}")
        found = feed_stream.feed_stream_ingest(spark, f"{tmp_path}/landing{k}", store, f"{tmp_path}/checkpoint{k}")
        assert found.count() == k + 1
        if k == 1:
            feed_stream.compact_store(spark, store)
            assert feed_stream.store_view(spark, store).count() == 2


def test_the_cut_into_batches_does_not_matter(spark, tmp_path):
    rows = [sale("b", 5, "A", year="1950"), sale("a", 5, "A", year="1960")]
    for row in rows:
        frame(spark, [row]).write.mode("append").parquet(f"{tmp_path}/landing")
    found = feed_stream.feed_stream_ingest(spark, f"{tmp_path}/landing", f"{tmp_path}/s", f"{tmp_path}/c", files_per_batch=1)
    assert [r["year_built"] for r in found.collect()] == [1960]


def test_a_run_without_exceptions_is_saved(spark, tmp_path):
    # made-up prices without a fault
    prices = spark.sql("select 'AAA' ticker, date'2017-01-03' date, 1d open, 2d high, 1d low, 1d close, 5L volume")
    history = QualityHistory(spark, str(tmp_path))
    for expected in (1, 2):
        run = scoring.save_run(history, [lambda: checks.check_price_required(prices)])
        assert run.run_id == expected
        assert [(r["status"], r["rows_failed"]) for r in run.results.collect()] == [("PASS", 0)]
    assert sorted(r["run_id"] for r in history.results().collect()) == [1, 2]
