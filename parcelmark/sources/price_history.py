"""Every version of a vendor's daily bars, with the days on which it was the known one.

A delivery adds a row only for a bar that is new or changed, so what is stored stays
small and is never rewritten. Version numbers and ends of validity follow from the rows'
order and are worked out when the history is read. Rows of a delivery lie in a folder of
their own; a line in the log, written last, makes them visible. One writer at a time is
assumed.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelmark.functions import month_of
from parcelmark.schemas import ddl
from parcelmark.sources.store import read_or_empty

VALUES = ("open", "high", "low", "close", "volume")
LOG = ddl("batch string, delivery date")
_STORED = ddl("ticker string, date date, known_from date, open double, high double, low double, close double, "
              "volume long, batch string, month string")


class PriceHistory:
    """Versions of daily bars below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def deliveries(self) -> DataFrame:
        """One row ``batch, delivery`` for each delivery in the history."""
        return read_or_empty(self.spark, f"{self.root}/deliveries", LOG)

    def versions(self, months: list[str] | None = None) -> DataFrame:
        """One row for each version of a ticker's day, of all months or of those named (``yyyy-MM``).

        ``version`` counts from 1; ``known_until`` is the day on which the next one came, null
        for the last.
        """
        rows = read_or_empty(self.spark, f"{self.root}/bars", _STORED)
        if months is not None:
            rows = rows.where(F.col("month").isin(months))
        # one row for each load
        rows = rows.join(F.broadcast(self.deliveries().select("batch").distinct()), "batch", "left_semi")
        order = Window.partitionBy("ticker", "date").orderBy("known_from")
        return rows.select("ticker", "date", F.row_number().over(order).alias("version"), "known_from",
                           F.lead("known_from").over(order).alias("known_until"), *VALUES)

    def known_on(self, day: date) -> DataFrame:
        """The bars as they were known on a day."""
        day = F.lit(day)
        return (self.versions().where((F.col("known_from") <= day) & (F.col("known_until").isNull() | (F.col("known_until") > day)))
                .select("ticker", "date", *VALUES))

    def add(self, bars: DataFrame) -> None:
        """Add deliveries that are later than all in the history; earlier ones are passed over.

        ``bars`` has ``ticker, date, delivery`` and the values of a bar, one row for each
        ticker and day of a delivery, and is read more than once.
        """
        newest = self.deliveries().agg(F.max("delivery")).first()[0]
        new = bars if newest is None else bars.where(F.col("delivery") > F.lit(newest))
        new = new.withColumn("month", month_of("date"))
        found = new.select("delivery", "month").distinct().collect()  # deliveries by calendar months
        if not found:
            return
        rows = new.select("ticker", "date", F.col("delivery").alias("known_from"), *VALUES, "month", F.lit(True).alias("_new"))
        if newest is not None:
            last = self.versions(sorted({r["month"] for r in found})).where("known_until is null")
            rows = rows.unionByName(last.select("ticker", "date", "known_from", *VALUES, month_of("date").alias("month"), F.lit(False).alias("_new")))
        values = F.struct(*VALUES)
        before = F.lag(values).over(Window.partitionBy("ticker", "date").orderBy("known_from"))
        changed = rows.withColumn("_same", before.eqNullSafe(values)).where("_new and not _same").drop("_new", "_same")
        batch = uuid.uuid4().hex
        changed.write.partitionBy("month").parquet(f"{self.root}/bars/batch={batch}")
        log = self.spark.createDataFrame([(batch, d) for d in sorted({r["delivery"] for r in found})], LOG)
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/deliveries")
