"""The lasting store of the sales feed: append-only, divided by month of sale.

A merge adds only rows whose key is new. The date of a sale is part of its key, so a
merge reads the months that its rows fall in and no others, and rewrites nothing. Its
rows lie in a folder of its own; a line for each pull in the store's log, written last,
makes them visible. A merge that fails halfway leaves the store as it was. One writer
at a time is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmark import schemas
from parcelmark.functions import month_of
from parcelmark.operators.clean import keep_first
from parcelmark.schemas import ddl
from parcelmark.sources.store import read_or_empty

FEED_KEY = ("borough", "neighborhood", "sale_date", "sale_price", "gross_sqft")
LOG = ddl("merge_id long, batch string, full boolean, pull_day date, resume_date date, fetched long, skipped long, "
          "added long, stored long, newest_sale date")
_STORED = ddl(", ".join(f"{f.name} {f.dataType.simpleString().replace('bigint', 'long')}" for f in schemas.FEED_SALES)
              + ", pull_day date, batch string, month string")


class FeedStore:
    """Distinct market sales of the feed below ``root``, and the log of the pulls that brought them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def log(self) -> DataFrame:
        """One row for each pull, those from before a full reload included."""
        return read_or_empty(self.spark, f"{self.root}/pulls", LOG)

    def _state(self) -> dict:
        """Newest stored sale, rows stored, and the merges that count: those from the last full reload on."""
        log = self.log()
        reload = log.where("full").select(F.max("merge_id")).scalar()
        now = log.where(F.col("merge_id") >= F.coalesce(reload, F.lit(0)))
        found = now.agg(F.max("newest_sale").alias("newest"), F.coalesce(F.sum("added"), F.lit(0)).alias("stored"),
                        F.coalesce(F.min("merge_id"), F.lit(1)).alias("first")).first().asDict()
        return found | {"next": (log.agg(F.max("merge_id")).first()[0] or 0) + 1}

    @property
    def newest_sale(self) -> date | None:
        """The largest stored date of sale, from the log."""
        return self._state()["newest"]

    def sales(self, months: Iterable[str] | None = None) -> DataFrame:
        """Stored sales, of all months or of those named (``yyyy-MM``)."""
        rows = read_or_empty(self.spark, f"{self.root}/sales", _STORED)
        if months is not None:
            rows = rows.where(F.col("month").isin(list(months)))
        # one row for each merge
        merges = self.log().where(F.col("merge_id") >= self._state()["first"]).select("batch").distinct()
        return rows.join(F.broadcast(merges), "batch", "left_semi").select(*schemas.FEED_SALES.fieldNames())

    def last_pulls(self) -> DataFrame:
        """What the pulls of the latest merge did, in their order."""
        log = self.log()
        return (log.where(F.col("merge_id") == log.select(F.max("merge_id")).scalar())
                .select("pull_day", "resume_date", "fetched", "skipped", "added", "stored").orderBy("pull_day"))

    def add(self, new: DataFrame, pulls: list[dict], full: bool = False) -> None:
        """Add the rows of ``new`` whose key is not stored yet, and log their pulls.

        ``new`` has the columns of a feed sale, ``pull_day``, ``fetched_at`` and ``record_id``,
        and is read more than once. Of new rows with one key the earliest fetched stays, then
        the smallest record id; null keys are equal. ``pulls`` has a dict for each pull, in
        order, with ``pull_day``, ``resume_date``, ``fetched`` and ``skipped``. With ``full``, the
        rows replace what was stored.
        """
        state = self._state()
        new = new.withColumn("month", month_of("sale_date"))
        first = keep_first(new, FEED_KEY, [F.asc_nulls_first("fetched_at"), F.asc_nulls_first("record_id")])
        if state["stored"] and not full:
            months = [r["month"] for r in new.select("month").distinct().collect()]  # calendar months
            known = self.sales(months).select(*[F.col(c).alias(f"_{c}") for c in FEED_KEY])
            same = reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in FEED_KEY])
            first = first.join(known, same, "left_anti")
        batch = uuid.uuid4().hex
        names = [*schemas.FEED_SALES.fieldNames(), "pull_day", "month"]
        path = f"{self.root}/sales/batch={batch}"
        first.select(*names).write.partitionBy("month").parquet(path)
        written = read_or_empty(self.spark, path, ddl("pull_day date, sale_date date, month string"))
        added = {r["pull_day"]: r for r in written.groupBy("pull_day").agg(F.count("*").alias("n"), F.max("sale_date").alias("newest")).collect()}  # pulls
        stored, lines = 0 if full else state["stored"], []
        for pull in pulls:
            mine = added.get(pull["pull_day"])
            stored += mine["n"] if mine else 0
            lines.append((state["next"], batch, full, pull["pull_day"], pull["resume_date"], pull["fetched"], pull["skipped"],
                          mine["n"] if mine else 0, stored, mine["newest"] if mine else None))
        self.spark.createDataFrame(lines, LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/pulls")
