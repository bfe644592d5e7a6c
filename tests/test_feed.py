"""Feed merge and the checkpointed stream: restart, replay and batch boundaries."""

import shutil

from pyspark.sql import functions as F

from parcelmark.plans import feed
from parcelmark.sources.tables import read_table
from parcelmark.streaming import feed_stream

COLS = ["borough", "neighborhood", "building_class_category", "sale_price", "sale_date", "gross_sqft",
        "year_built"]


def _rows(df):
    return sorted(tuple(r) for r in df.select(*COLS).collect())


def _land(spark, source_dir, landing, pages):
    """Lay the feed out as page files in fetch order, oldest first."""
    raw = read_table(spark, source_dir, "sales_feed")
    (raw.repartitionByRange(pages, "fetched_at", "record_id").sortWithinPartitions("fetched_at", "record_id")
     .write.mode("overwrite").parquet(landing))
    return sorted(p for p in __import__("glob").glob(f"{landing}/*.parquet"))


def test_merge_stored_rows_win_and_empty_batch_changes_nothing(spark, small_dir, tmp_path):
    raw = read_table(spark, small_dir, "sales_feed")
    first = feed.incremental_merge(raw, None, str(tmp_path / "v1"))
    again = feed.incremental_merge(raw, first, str(tmp_path / "v2"), full=False)
    assert _rows(again) == _rows(first)
    empty = raw.where(F.lit(False))
    merged = feed.merge_feed(first, feed.clean_feed(empty))
    assert _rows(merged) == _rows(first)


def test_stream_equals_batch_merge_across_restart_and_replay(spark, small_dir, tmp_path):
    landing = str(tmp_path / "landing")
    files = _land(spark, small_dir, landing, 6)
    staged = str(tmp_path / "staged")
    shutil.copytree(landing, staged)
    for f in files[3:]:
        (tmp_path / "landing" / f.split("/")[-1]).unlink()
    target, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    feed_stream.feed_stream_ingest(spark, landing, target, ckpt, files_per_batch=1)
    for f in files[3:]:
        shutil.copy(f"{staged}/{f.split('/')[-1]}", landing)
    store = feed_stream.feed_stream_ingest(spark, landing, target, ckpt, files_per_batch=2)
    # a replayed batch: forget the last commit so Spark runs that batch again
    commits = sorted((tmp_path / "ckpt" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    commits[-1].unlink()
    crc = commits[-1].with_name(f".{commits[-1].name}.crc")
    if crc.exists():
        crc.unlink()
    store = feed_stream.feed_stream_ingest(spark, landing, target, ckpt, files_per_batch=2)
    batch = feed.incremental_merge(read_table(spark, small_dir, "sales_feed"), None, str(tmp_path / "b"))
    assert _rows(store) == _rows(batch)


def test_stream_monthly_volume_counts_distinct_sales(spark, small_dir, tmp_path):
    landing = str(tmp_path / "landing")
    _land(spark, small_dir, landing, 4)
    counts = feed_stream.feed_stream_monthly_volume(spark, landing, str(tmp_path / "c"),
                                                    str(tmp_path / "ck"), files_per_batch=1)
    batch = feed.incremental_merge(read_table(spark, small_dir, "sales_feed"), None, str(tmp_path / "b"))
    want = {r["month"]: r["sales"] for r in feed.monthly_feed_volume(batch).collect()}
    assert {r["month"]: r["sales"] for r in counts.collect()} == want


def test_compaction_keeps_the_store_and_later_batches_still_merge(spark, small_dir, tmp_path):
    landing = str(tmp_path / "landing")
    files = _land(spark, small_dir, landing, 6)
    staged = str(tmp_path / "staged")
    shutil.copytree(landing, staged)
    for f in files[3:]:
        (tmp_path / "landing" / f.split("/")[-1]).unlink()
    target, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    before = _rows(feed_stream.feed_stream_ingest(spark, landing, target, ckpt, files_per_batch=1))
    upto = feed_stream.compact_store(spark, target)
    assert upto is not None and _rows(feed_stream.store_view(spark, target)) == before
    for f in files[3:]:
        shutil.copy(f"{staged}/{f.split('/')[-1]}", landing)
    store = feed_stream.feed_stream_ingest(spark, landing, target, ckpt, files_per_batch=1)
    batch = feed.incremental_merge(read_table(spark, small_dir, "sales_feed"), None, str(tmp_path / "b"))
    assert _rows(store) == _rows(batch)


def test_feed_days_are_utc_whatever_the_session_time_zone(spark, small_dir):
    from parcelmark import catalog

    def run():
        return (sorted(tuple(r) for r in catalog.feed_late_arrivals(spark, small_dir).collect()),
                sorted(tuple(r) for r in catalog.feed_month_revisions(spark, small_dir).collect()))

    base = run()
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        tokyo = run()
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        west = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tokyo == base and west == base
