"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with a cosine of at least c lie within sqrt(2 - 2c) of each
other. Vectors are turned to their principal axes and sorted by the grid cells
(of that width) of the leading ones; the sorted sequence is cut into blocks.
Pairs of intervals of blocks are halved again and again, and a pair whose
bounding boxes lie further apart than that distance is dropped. What is left
is compared block against block, many pairs in one task, so that a block is sent
to few tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmark.llm.groups import connected_groups
from parcelmark.llm.ordering import pinned, with_position

COSINE = 0.9
AXES = 8
BLOCK_ROWS = 2048
SIDE_BYTES = 1 << 23  # a task compares two runs of blocks of this size
SLACK = 1e-5  # single-precision products this near the threshold are taken again in double precision


def _unit_rows(column: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Rows of a list column that are usable vectors, scaled to length 1, and their places."""
    rows, places = [], []
    for i, value in enumerate(column.to_pylist()):
        if value and all(x is not None and math.isfinite(x) for x in value) and any(value):
            v = np.array(value, np.float64)
            v /= np.abs(v).max()  # so that squares neither overflow nor vanish
            rows.append(v / np.linalg.norm(v))
            places.append(i)
    return rows, np.array(places, np.int64)


def _moments(vectors: DataFrame, width: int) -> np.ndarray:
    """Sum of outer products over all vectors: one matrix from each task, added on Spark."""

    def outer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column(0).to_pylist())).reshape(-1, width)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(range(width * width)), pa.array(total.ravel())], ["cell", "value"])

    cells = vectors.select("unit").mapInArrow(outer, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    out = np.zeros(width * width)
    for r in cells.collect():  # width * width numbers
        out[r[0]] = r[1]
    return out.reshape(width, width)


def unit_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, unit`` (packed doubles) of the usable vectors: no null, zero or non-finite ones."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places = _unit_rows(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(places)), pa.array([r.tobytes() for r in rows], pa.binary())], ["id", "unit"])

    return df.select(F.col(id_col).cast("long"), F.col(vector_col).cast("array<double>")).mapInArrow(pack, "id long, unit binary")


def _grid_blocks(vectors: DataFrame, width: int, reach: float) -> DataFrame:
    """Sort vectors in epsilon grid order; one row for each block with its ids, vectors and box."""
    values, axes = np.linalg.eigh(_moments(vectors, width))
    axes = np.ascontiguousarray(axes[:, ::-1])  # leading axes first
    lead = min(AXES, width)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column(1).to_pylist())).reshape(-1, width) @ axes
            cells = np.floor(x[:, :lead] / reach).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r.tobytes() for r in x], pa.binary()), pa.array(cells.tolist(), pa.list_(pa.int32()))],
                ["id", "unit", "cells"])

    placed = with_position(vectors.select("id", "unit").mapInArrow(turn, "id long, unit binary, cells array<int>"), "cells", "id")

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        x = np.frombuffer(b"".join(rows["unit"])).reshape(-1, width)
        return pd.DataFrame({"block": rows["block"].iloc[:1], "ids": [rows["id"].to_numpy(np.int64).tobytes()], "data": [x.tobytes()],
                             "low": [x[:, :lead].min(0).tolist()], "high": [x[:, :lead].max(0).tolist()]})

    return (placed.withColumn("block", F.floor(F.col("position") / BLOCK_ROWS)).groupBy("block")
            .applyInPandas(pack, "block long, ids binary, data binary, low array<double>, high array<double>"))


def _near_blocks(boxes: DataFrame, reach: float) -> DataFrame:
    """Pairs ``a <= b`` of blocks whose boxes are within reach, by halving intervals.

    Level k has one box for every 2**k blocks. A pair of intervals is replaced
    by the pairs of their halves; distant ones are dropped at once.
    """
    # vectors may have fewer axes than the boxes; the missing ones are null
    levels = [pinned(boxes.select("block", "low", "high"))]
    top = levels[0].agg(F.max("block")).first()[0] or 0
    merge = lambda c, f: F.array(*[f(F.get(c, F.lit(i))) for i in range(AXES)])
    while top:
        top //= 2
        levels.append(pinned(levels[-1].groupBy(F.shiftright("block", 1).alias("block")).agg(
            merge("low", F.min).alias("low"), merge("high", F.max).alias("high"))))
    apart = F.zip_with(F.zip_with("low_a", "high_b", lambda x, y: x - y), F.zip_with("low_b", "high_a", lambda x, y: x - y),
                       lambda x, y: F.greatest(x, y, F.lit(0.0)))
    squared = F.aggregate(apart, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)) * F.coalesce(x, F.lit(0.0)))
    pairs = levels[-1].select(F.col("block").alias("a"), F.col("block").alias("b"))
    for level in reversed(levels[:-1]):
        side = lambda s: level.select(F.col("block").alias(s), F.shiftright("block", 1).alias(f"up_{s}"), F.col("low").alias(f"low_{s}"), F.col("high").alias(f"high_{s}"))
        pairs = pinned(pairs.select(F.col("a").alias("up_a"), F.col("b").alias("up_b")).join(side("a"), "up_a").join(side("b"), "up_b")
                       .where(F.col("a") <= F.col("b")).where(squared <= reach * reach + 1e-9).select("a", "b"))
    return pairs


def _compare(a_ids: np.ndarray, a: np.ndarray, b_ids: np.ndarray, b: np.ndarray, cosine: float, same: bool) -> tuple[np.ndarray, ...]:
    """Ids with their number of links in this pair of blocks and the smallest id of their group here."""
    near = a.astype(np.float32) @ b.astype(np.float32).T
    hit = near >= cosine + SLACK
    i, j = np.nonzero(~hit & (near >= cosine - SLACK))
    exact = np.einsum("ij,ij->i", a[i], b[j]) >= cosine
    hit[i[exact], j[exact]] = True
    if same:
        np.fill_diagonal(hit, False)
    rows, columns = np.nonzero(hit.any(1))[0], np.nonzero(hit.any(0))[0]
    hit = hit[np.ix_(rows, columns)]
    top_a, top_b = a_ids[rows].copy(), b_ids[columns].copy()
    last = np.iinfo(np.int64).max
    while len(rows):  # the smallest id spreads along links until nothing changes
        new_a = np.minimum(top_a, np.where(hit, top_b, last).min(1))
        new_b = np.minimum(top_b, np.where(hit, new_a[:, None], last).min(0))
        if (new_a == top_a).all() and (new_b == top_b).all():
            break
        top_a, top_b = new_a, new_b
    if same:
        return a_ids[rows], hit.sum(1), top_a
    return np.r_[a_ids[rows], b_ids[columns]], np.r_[hit.sum(1), hit.sum(0)], np.r_[top_a, top_b]


def _links(usable: DataFrame, width: int, cosine: float) -> DataFrame:
    """Links among vectors of one length: ``id, n, near_id`` rows as :func:`_compare` finds them."""
    reach = math.sqrt(2 - 2 * cosine)
    blocks = pinned(_grid_blocks(usable, width, reach))
    side = max(1, SIDE_BYTES // (BLOCK_ROWS * width * 8))
    task = [F.floor(F.col(c) / side).alias(f"task_{c}") for c in "ab"]
    pairs = pinned(_near_blocks(blocks, reach).select("a", "b", *task))
    near = pairs.groupBy("task_a", "task_b").agg(F.collect_list(F.struct("a", "b")).alias("pairs"))  # side * side at most
    sent = pairs.select("task_a", "task_b", F.explode(F.array("a", "b")).alias("block")).distinct()
    spread = sent.join(blocks.select("block", "ids", "data"), "block").select("task_a", "task_b", "block", "ids", "data", F.lit(None).cast(near.schema["pairs"].dataType).alias("pairs"))
    listed = near.select("task_a", "task_b", F.lit(None).cast("long").alias("block"), F.lit(None).cast("binary").alias("ids"), F.lit(None).cast("binary").alias("data"), "pairs")

    def link(rows: pa.Table) -> pa.Table:
        held, wanted = {}, []
        for row in rows.to_pylist():
            if row["block"] is None:
                wanted = row["pairs"]
            else:
                held[row["block"]] = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["data"]).reshape(-1, width)
        found = [_compare(*held[p["a"]], *held[p["b"]], cosine, p["a"] == p["b"]) for p in wanted]
        return pa.table([pa.array(np.concatenate(c), pa.int64()) for c in zip(*found, strict=True)], ["id", "n", "near_id"])

    return pinned(spread.union(listed).groupBy("task_a", "task_b").applyInArrow(link, "id long, n long, near_id long"))


def similar_vectors(df: DataFrame, id_col: str, vector_col: str, cosine: float = COSINE) -> DataFrame:
    """Link all pairs of vectors with at least this cosine, in double precision.

    Returns ``id, n_links, group_id`` for every row, where ``group_id`` is the
    smallest id that links reach. Ids are unique. Null
    and zero vectors and those with null or non-finite parts have no links.
    Vectors of different lengths aren't linked; each length is searched on its own, so
    there should be few. An empty table gives no rows.
    """
    usable = pinned(unit_vectors(df, id_col, vector_col))
    every = df.select(F.col(id_col).cast("long").alias("id"))
    size = F.octet_length("unit")
    widths = sorted(r[0] // 8 for r in usable.select(size).distinct().collect())
    if not widths:
        return every.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("group_id"))
    links = reduce(DataFrame.union, [_links(usable.where(size == 8 * w), w, cosine) for w in widths])
    groups = connected_groups(links.select(F.col("id").alias("a"), F.col("near_id").alias("b")))
    counts = links.groupBy("id").agg(F.sum("n").alias("n_links"))
    return every.join(counts, "id", "left").join(groups, "id", "left").select(
        "id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("group_id", "id").alias("group_id"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all rows of ``embeddings``; the smallest id of a group stays."""
    found = similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding")
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("group_id").alias("component_id"),
                        (F.col("id") == F.col("group_id")).alias("kept"))
