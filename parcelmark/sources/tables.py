"""Readers for the raw input tables of one source directory.

A source directory holds one Parquet dataset per raw input:

* ``price_bars``: daily bars as read from per-ticker files (``source_file`` keeps the file name);
* ``issuers``: the company list;
* ``rolling_sales``: property sales from the bulk file, one row per file line;
* ``sales_feed``: sales pulled from the paged web API, in fetch order;
* ``market_events``: known news by day;
* ``report_periods``: named, possibly overlapping report periods.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def with_line_numbers(df: DataFrame, column: str) -> DataFrame:
    """Number the rows of a file scan 1, 2, ... in file order, files in path order.

    ``df`` must come straight from a file read. Each row's position is the
    number of rows in earlier files plus its own row index in its file. Only
    one row per file is aggregated and joined back, so no task ever sees more
    than its own split of the data.
    """
    pos = df.select("*", F.col("_metadata.file_path").alias("_lf"),
                    F.col("_metadata.row_index").alias("_lr"))
    per_file = pos.groupBy("_lf").agg(F.count(F.lit(1)).alias("_ln"))
    earlier = Window.orderBy("_lf").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("_lf", F.coalesce(F.sum("_ln").over(earlier), F.lit(0)).alias("_lo"))
    return (pos.join(offsets, "_lf")
            .withColumn(column, (F.col("_lo") + F.col("_lr") + F.lit(1)).cast("long"))
            .drop("_lf", "_lr", "_lo"))


class RawTables:
    """Lazy readers of the raw inputs under ``source_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    @cached_property
    def price_bars(self) -> DataFrame:
        return self.read("price_bars")

    @cached_property
    def issuers(self) -> DataFrame:
        return self.read("issuers")

    @cached_property
    def rolling_sales(self) -> DataFrame:
        return self.read("rolling_sales")

    @cached_property
    def numbered_sales(self) -> DataFrame:
        """``rolling_sales`` with ``sale_id``: its line number in file order, from 1."""
        return with_line_numbers(self.read("rolling_sales"), "sale_id")

    @cached_property
    def sales_feed(self) -> DataFrame:
        return self.read("sales_feed")

    @cached_property
    def market_events(self) -> DataFrame:
        return self.read("market_events")

    @cached_property
    def report_periods(self) -> DataFrame:
        return self.read("report_periods")
