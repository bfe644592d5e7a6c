"""Shards cut from a Hilbert curve over several metadata columns.

Rows that are close in all chosen columns are close on the curve, so each
shard covers a small box of every column and a filter on any of them skips
most shards' files.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelmark.llm.ordering import with_position

BITS = 5


def curve_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of grid coordinates below ``2**bits``.

    Coordinates are turned, bit by bit from the top, into the frame of the
    sub-cube they fall in (Skilling, "Programming the Hilbert curve", 2004).
    """
    x = cells.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    bit = top
    while bit > 1:
        low = bit - 1
        for i in range(len(x)):
            upper = (x[i] & bit) != 0
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(upper, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    bit = top
    while bit > 1:
        flip = np.where(x[-1] & bit, flip ^ (bit - 1), flip)
        bit >>= 1
    x ^= flip
    place = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for row in x:
            place = (place << 1) | ((row >> b) & 1)
    return place


def with_cell(df: DataFrame, column: str, name: str, bits: int = BITS) -> DataFrame:
    """Add ``name``: the column's values, in order, cut into ``2**bits`` near-equal parts.

    Null comes first. Rows are counted by value, so equal values share a cell.
    """
    counts = df.groupBy(column).agg(F.count("*").alias("_n"))
    upto = Window.orderBy(F.asc_nulls_first(column)).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    part = F.coalesce(F.sum("_n").over(upto), F.lit(0)) * (1 << bits) / F.sum("_n").over(every)
    cells = counts.select(F.col(column).alias("_value"), F.floor(part).cast("int").alias(name))
    return df.join(cells, df[column].eqNullSafe(cells["_value"])).drop("_value")


def curve_shards(df: DataFrame, columns: Sequence[str], tie: str | Column, shards: int = 8,
                 bits: int = BITS) -> DataFrame:
    """Order rows along the curve over ``columns`` and cut it into equal runs.

    Adds ``curve long, shard int, slot long``, in place of columns of these names; row
    counts of shards differ by one at most and slots count from 0 in each shard. ``tie``
    orders rows of one cell and must be unique. Columns need few distinct values: cut
    continuous ones to steps first. An empty table stays empty.
    """

    @F.pandas_udf("long")
    def place(cells: pd.Series) -> pd.Series:
        return pd.Series(curve_index(np.stack(cells.to_numpy()), bits) if len(cells) else [], dtype="int64")

    names = [f"_cell_{i}" for i in range(len(columns))]
    celled = df
    for column, name in zip(columns, names, strict=True):
        celled = with_cell(celled, column, name, bits)
    celled = celled.withColumn("_curve", place(F.array(*names))).drop(*names)
    ranked = with_position(celled, "_curve", tie, name="_position")
    total = ranked.agg(F.count("*").alias("_total"))
    shard = F.floor(F.col("_position") * shards / F.col("_total"))
    first = F.ceil(F.col("_shard") * F.col("_total") / shards)
    return (ranked.crossJoin(F.broadcast(total)).withColumn("_shard", shard)
            .withColumn("curve", F.col("_curve"))
            .withColumn("shard", F.col("_shard").cast("int"))
            .withColumn("slot", F.col("_position") - first)
            .drop("_total", "_shard", "_position", "_curve"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder of Parquet files for each shard, rows in slot order."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` in eight shards by language, source and size; null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    stepped = docs.withColumn("size_step", F.floor(F.log2("size") * 4).cast("int"))
    return curve_shards(stepped, ["lang", "source", "size_step"], "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
