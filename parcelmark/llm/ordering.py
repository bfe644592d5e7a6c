"""Gapless ranks over a whole table without a single-task window."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelmark.session import new_workspace, shared_root

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scratch: ContextVar[str | None] = ContextVar("scratch", default=None)  # folder of the innermost open block


def pinned(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder.

    What it shuffled on the way is removed at once, where Spark offers that.
    """
    spark = df.sparkSession
    shared_root(spark)
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        return df.checkpoint()
    finally:
        spark.conf.set(CLEAN_UP, before)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a table in the shared folder and read again.

    For loops: a checkpoint keeps the estimated size of the joins before it, a
    number whose digits double with every round, while a table has its real size.
    Within :func:`scratch_tables` the table goes when the block ends.
    """
    root = _scratch.get()
    return _written(df, f"{root}/{uuid4().hex}" if root else new_workspace(df.sparkSession, "step"))


def _written(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that writes a table and reads it again, for steps that later steps don't need.

    What a table shuffled is removed once it is written, which a checkpoint doesn't do, and
    the tables themselves when the block ends, with those that :func:`stored` wrote in it.
    """
    root = new_workspace(spark, "scratch")
    outer = _scratch.set(root)
    try:
        yield lambda df: _written(df, f"{root}/{uuid4().hex}")
    finally:
        _scratch.reset(outer)
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)  # made above
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def with_row_key(df: DataFrame) -> DataFrame:
    """``df`` with a unique number ``_row`` for each row, which it keeps however often it is read.

    For joins of a table with what was found out about its rows, where ids may
    be null or repeated. Rows of a Parquet table are numbered by their file and their
    place in it, without a copy; anything else is pinned.
    """
    if not re.fullmatch(r"Relation \[.*\] parquet\s*", df._jdf.queryExecution().analyzed().toString()):
        return pinned(df.withColumn("_row", F.monotonically_increasing_id()))
    placed = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    names = sorted(r["_file"] for r in placed.select("_file").distinct().collect())  # one for each file
    numbers = df.sparkSession.createDataFrame(list(enumerate(names)), "_number long, _file string")
    return (placed.join(F.broadcast(numbers), "_file").withColumn("_row", F.shiftleft("_number", 40) + F.col("_place"))
            .drop("_file", "_number", "_place"))


def with_position(df: DataFrame, *order: str | Column, name: str = "position") -> DataFrame:
    """Add each row's rank from 0 in ``order``, which must be a total order.

    Rows are pinned, because range partitioning reads them twice, then sorted and
    pinned again, so that a row keeps its place when a task runs again. A row's rank is its place in its partition
    plus the rows of the partitions before it; only one count for each
    partition meets in one task.
    """
    spread = pinned(pinned(df).repartitionByRange(*order).sortWithinPartitions(*order))
    placed = spread.withColumn("_place", F.monotonically_increasing_id())
    part = F.shiftright("_place", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
               .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    within = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return (placed.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")  # one row for each partition
            .withColumn(name, F.col("_before") + within)
            .drop("_part", "_place", "_before"))
