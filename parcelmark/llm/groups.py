"""Connected groups of linked ids, computed on Spark."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelmark.llm.ordering import pinned, stored


def connected_groups(links: DataFrame) -> DataFrame:
    """Map every linked id to the smallest id that its links reach.

    ``links`` has two long columns ``a`` and ``b``. Each round points every id
    at its smallest neighbour, follows the pointers to their ends by doubling
    steps, and contracts the links to those ends. Every end is pointed at by
    another id, so the number of ids at least halves and a few rounds suffice.
    Nothing but emptiness tests reaches the driver. Returns ``id, group_id``
    with one row for each id in a link to another id.
    """
    left = stored(links.where("a <> b").select("a", "b").distinct())
    found = None
    while not left.isEmpty():
        near = (left.union(left.select("b", "a")).groupBy("a")
                .agg(F.min("b").alias("b"))
                .select(F.col("a").alias("id"), F.least("a", "b").alias("root")))
        near = stored(near)
        moving = True
        while moving:
            beyond = near.select(F.col("id").alias("root"), F.col("root").alias("next"))
            step = stored(near.join(beyond, "root"))
            near = step.select("id", F.col("next").alias("root"))
            moving = not step.where("root <> next").isEmpty()
        if found is None:
            found = near
        else:
            step = near.select(F.col("id").alias("root"), F.col("root").alias("next"))
            found = stored(found.join(step, "root", "left")
                           .select("id", F.coalesce("next", "root").alias("root")))
        ends = near.select(F.col("id").alias("a"), F.col("root").alias("x"))
        other = near.select(F.col("id").alias("b"), F.col("root").alias("y"))
        left = stored(left.join(ends, "a").join(other, "b")
                      .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                      .where("a <> b").distinct())
    if found is None:
        return left.select(F.col("a").alias("id"), F.col("b").alias("group_id"))
    return found.withColumnRenamed("root", "group_id")


def in_company(buckets: DataFrame) -> DataFrame:
    """Rows of ``buckets`` whose ``bucket`` has other rows too."""
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    return buckets.join(shared, "bucket")


def open_cells(led: DataFrame, groups: DataFrame, cell_size: int) -> DataFrame:
    """``cell, block, id, group_id``: rows that must still be compared with each other.

    ``led`` has ``bucket, id, size, a``, where ``a`` leads the bucket and has been
    compared with every ``id``. Rows in the leader's group need no comparison with
    each other, only with the rows outside it. A bucket larger than
    ``cell_size`` is cut into blocks, and each pair of blocks is a cell, but for
    pairs of blocks within the leader's group. Buckets with the same members
    count once.
    """
    group = lambda c: groups.select(F.col("id").alias(c), F.col("group_id").alias(f"group_{c}"))
    rows = led.join(group("id"), "id", "left").join(group("a"), "a", "left").select(
        "bucket", "id", "size", F.coalesce("group_id", "id").alias("group_id"), F.coalesce("group_a", "a").alias("leader"))
    rows = pinned(rows.withColumn("inside", F.col("group_id") == F.col("leader")))
    part = lambda inside: F.ceil(F.sum(F.when(F.col("inside") == inside, F.col("size")).otherwise(0)) / cell_size)
    # decimal sums don't overflow, whatever the number of members
    members = F.sum(F.xxhash64("id").cast("decimal(20,0)"))
    open_ = (rows.groupBy("bucket").agg(
        F.min("group_id").alias("low"), F.max("group_id").alias("high"), F.count("*").alias("n"), members.alias("members"),
        (F.sum("size") <= cell_size).alias("whole"), part(False).alias("outer"), part(True).alias("inner"))
        .where("low < high").dropDuplicates(["low", "high", "n", "members"]))
    spread = lambda n: F.pmod(F.xxhash64("id", F.lit(1)), F.greatest(n, F.lit(1)))
    outer, inner = F.col("outer"), F.col("inner")
    block = F.when(F.col("whole"), 0).when(F.col("inside"), outer + spread(inner)).otherwise(spread(outer))
    last = F.when(F.col("whole"), 0).when(F.col("inside"), outer - 1).otherwise(outer + inner - 1)
    return (rows.join(open_, "bucket").withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long"))))
            .select(F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("cell"),
                    F.col("block").cast("long").alias("block"), "id", "group_id"))


def groups_by_bucket(buckets: DataFrame, similar: Callable[[DataFrame], DataFrame],
                     links_in_cells: Callable[[DataFrame], DataFrame], cell_size: int,
                     pairs: DataFrame | None = None) -> DataFrame:
    """Group the ids that share a bucket and are alike, without making all pairs of a bucket.

    ``buckets`` has ``bucket, id, size``. The smallest id leads its bucket and all
    others are compared with it, so a large group of copies costs one pair a
    member. ``similar`` keeps the pairs ``a, b`` that are alike. Rows in different
    groups after that are compared in the cells of :func:`open_cells`:
    ``links_in_cells`` returns ``a, b`` pairs that join the groups in a cell.
    No pair of a bucket is left out, unless both are in one group already.
    ``pairs`` has more candidates ``a, b``, for buckets that are not listed. Returns
    ``id, group_id`` as :func:`connected_groups` does.
    """
    leaders = buckets.groupBy("bucket").agg(F.min("id").alias("a"))
    led = pinned(buckets.join(leaders, "bucket").where("id > a"))
    first = led.select("a", F.col("id").alias("b"))
    groups = connected_groups(similar((first.union(pairs) if pairs is not None else first).distinct()))
    more = links_in_cells(open_cells(led, groups, cell_size))
    return connected_groups(groups.select(F.col("group_id").alias("a"), F.col("id").alias("b")).union(more))


def joined_groups(block: np.ndarray, label: np.ndarray, bounds: np.ndarray, keys: np.ndarray, similarity: float,
                  alike: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join the groups of one cell, as pairs of rows.

    Row ``i`` is the set ``keys[bounds[i]:bounds[i + 1]]``; rows are sorted by the
    size of their sets, and sizes of similar rows differ by a factor of
    ``1 / similarity`` at most. ``alike`` gets a row, candidates and the number of
    keys that each shares with it, and returns the candidates that are alike.
    Rows of one block are compared only if the cell has no other block.
    """
    label, links, size = label.copy(), [], np.diff(bounds)
    keys = np.unique(keys, return_inverse=True)[1]
    marked = np.zeros(len(keys) + 1, bool)
    ends = np.searchsorted(size, size / similarity + 1e-6, "right")
    across = block[0] != block[-1] or len(np.unique(block)) > 1
    for i, end in enumerate(ends):
        open_ = label[i + 1:end] != label[i]
        if across:
            open_ &= block[i + 1:end] != block[i]
        if not open_.any():
            continue
        mine = keys[bounds[i]:bounds[i + 1]]
        marked[mine] = True
        common = np.add.reduceat(marked[keys[bounds[i + 1]:bounds[end]]], bounds[i + 1:end] - bounds[i + 1], dtype=np.int64)
        marked[mine] = False
        at = np.flatnonzero(open_)
        for j in alike(i, at + i + 1, common[at]):
            if label[j] != label[i]:
                links.append((i, int(j)))
                label[label == label[j]] = label[i]
    return links
