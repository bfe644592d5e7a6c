"""The API feed as a checkpointed Structured Streaming job.

``feed_stream_ingest`` reads landed feed files as a stream and, in
``foreachBatch``, cleans and guards each micro-batch and writes it to a folder
of its own, named by the query's id and the batch number. A replayed batch
overwrites its own folder only, and a new checkpoint, which counts batches from
0 again, has another id. A batch counts once its commit is written, after its
rows. The store keeps one row for each sale, the first by fetch time and record
id, so the cut into batches makes no difference.

``feed_stream_monthly_volume`` keeps a running count of distinct market sales per
month from a store divided by month, so that the stream holds no state.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelmark import schemas
from parcelmark.schemas import ddl
from parcelmark.operators import clean
from parcelmark.plans.feed import FEED_KEY, check_feed, clean_feed, monthly_feed_volume
from parcelmark.session import shared_root
from parcelmark.sources.feed_store import FeedStore
from parcelmark.sources.store import read_or_empty

FEED_RAW = ddl(
    "record_id string, fetched_at timestamp, page_no int, borough string, neighborhood string, "
    "building_class_category string, sale_price string, sale_date string, "
    "gross_square_feet string, year_built string")

_ROWS = ddl(
    "borough string, neighborhood string, building_class_category string, sale_price double, "
    "sale_date date, gross_sqft double, year_built int, fetched_at timestamp, record_id string")
_BATCHES = ddl("stream string, batch long")
_LOG = StructType([*_ROWS, *_BATCHES])
_BASES = ddl("base long")


def read_feed_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Feed records as a stream, oldest files first.

    ``landing`` is a folder of Parquet files or a single file.
    """
    reader = spark.readStream.schema(FEED_RAW).option("latestFirst", False)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folder, _, name = landing.rstrip("/").rpartition("/")
    return reader.parquet(f"{folder}/{{{name}}}")  # as a pattern, a path may also be a file


def _newest_base(spark: SparkSession, target: str) -> int | None:
    return read_or_empty(spark, f"{target}/_bases", _BASES).agg(F.max("base")).first()[0]


def _store_rows(spark: SparkSession, target: str) -> DataFrame:
    """Rows of the newest base and of every committed batch that it lacks."""
    commits = read_or_empty(spark, f"{target}/_commits", _BATCHES).distinct()
    base = _newest_base(spark, target)
    if base is not None:
        commits = commits.join(spark.read.schema(_BATCHES).parquet(f"{target}/base/{base}/batches"), ["stream", "batch"], "left_anti")
    log = read_or_empty(spark, f"{target}/rows", _LOG)
    rows = log.join(commits, ["stream", "batch"], "left_semi").select(_ROWS.fieldNames())
    return rows if base is None else rows.unionByName(spark.read.schema(_ROWS).parquet(f"{target}/base/{base}/rows"))


def _first_fetched(rows: DataFrame) -> DataFrame:
    return clean.keep_first(rows, list(FEED_KEY), [F.col("fetched_at").asc_nulls_first(), F.col("record_id").asc_nulls_first()])


def store_view(spark: SparkSession, target: str) -> DataFrame:
    """The feed store: one row for each sale, the one fetched first."""
    return schemas.conform(_first_fetched(_store_rows(spark, target)), schemas.FEED_SALES)


def compact_store(spark: SparkSession, target: str) -> int:
    """Fold all committed batches into a new base; returns its number.

    A base holds its rows and the list of batches in them, and counts once its
    marker is written, so a reader sees the old or the new one. Nothing that is
    written already changes.
    """
    shared_root(spark)
    batches = read_or_empty(spark, f"{target}/_commits", _BATCHES).distinct().checkpoint()
    base = (_newest_base(spark, target) or 0) + 1
    _first_fetched(_store_rows(spark, target)).select(_ROWS.fieldNames()).write.mode("overwrite").parquet(f"{target}/base/{base}/rows")
    batches.write.mode("overwrite").parquet(f"{target}/base/{base}/batches")
    spark.createDataFrame([(base,)], _BASES).coalesce(1).write.mode("append").parquet(f"{target}/_bases")
    return base


def _append_batch(target: str, checkpoint: str):
    def write(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        stream = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        rows = clean_feed(batch).select(_ROWS.fieldNames()).persist()
        try:
            check_feed(rows, least=0)
            rows.write.mode("overwrite").parquet(f"{target}/rows/stream={stream}/batch={number}")
        finally:
            rows.unpersist()
        spark.createDataFrame([(stream, int(number))], _BATCHES).coalesce(1).write.mode("append").parquet(f"{target}/_commits")
    return write


def feed_stream_ingest(spark: SparkSession, landing: str, target: str, checkpoint: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Process everything in ``landing``, then stop; returns the store.

    Progress lives in ``checkpoint``: a rerun resumes after the last committed
    batch.
    """
    query = (read_feed_stream(spark, landing, files_per_batch).writeStream
             .foreachBatch(_append_batch(target, checkpoint))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return store_view(spark, target)


def monthly_counts_view(spark: SparkSession, target: str) -> DataFrame:
    """Running count per month of the sales that :func:`feed_stream_monthly_volume` has stored."""
    return monthly_feed_volume(FeedStore(spark, target).sales())


def feed_stream_monthly_volume(spark: SparkSession, landing: str, target: str, checkpoint: str,
                               files_per_batch: int | None = None) -> DataFrame:
    """Running distinct market sales per month of sale from the feed stream.

    Known sales are kept in a store divided by month, not in the stream's state, which
    therefore stays empty. A batch is compared with the months it touches, however old,
    so late rows count, and one that is replayed adds nothing.
    """

    def add(batch: DataFrame, number: int) -> None:
        shared_root(batch.sparkSession)
        rows = clean_feed(batch).withColumn("pull_day", F.lit(None).cast("date")).checkpoint()
        if check_feed(rows, least=0):
            FeedStore(batch.sparkSession, target).add(rows, [{"pull_day": None, "resume_date": None, "fetched": rows.count(), "skipped": 0}])

    query = (read_feed_stream(spark, landing, files_per_batch).writeStream.foreachBatch(add)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return monthly_counts_view(spark, target)
