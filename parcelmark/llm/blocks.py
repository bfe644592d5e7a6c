"""Look up what a whole corpus knows about the keys of many rows at once.

Tasks write one row for each block of input: what they keep about its rows, and the
distinct keys in them. Only these distinct keys are joined with a table of values, so
a key that stands in nearly every row costs one row for each block, not one for each
row. The values then travel to their block, whose size bounds what a task holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def numbered_blocks(batches: Iterator[pa.RecordBatch], text: int, block_bytes: int) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Cut batches into blocks with about ``block_bytes`` of text (one row at least).

    ``text`` is the place of the text column. Each block gets a number that no other
    task of the stage gives.
    """
    numbers = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        upto = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < len(batch):
            before = upto[first - 1] if first else 0
            last = max(int(np.searchsorted(upto, before + block_bytes, "right")), first + 1)
            yield next(numbers), batch.slice(first, last - first)
            first = last


def keys_of(blocks: DataFrame, **lists: str) -> DataFrame:
    """``block, place`` and a column for each list that ``lists`` names, one row for each key."""
    zipped = F.arrays_zip(*[F.col(source).alias(name) for name, source in lists.items()])
    return blocks.select("block", F.posexplode(zipped).alias("place", "key")).select(
        "block", "place", *[F.col("key")[name].alias(name) for name in lists])


def answered(blocks: DataFrame, found: DataFrame, answer: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Call ``answer`` with the row of each block and what was found for its keys, in their order.

    ``found`` has ``block``, ``place`` and the values.
    """

    def in_order(block: pa.Table, values: pa.Table) -> pa.Table:
        return answer(block, values.sort_by("place"))

    return blocks.groupBy("block").cogroup(found.withColumnRenamed("block", "of").groupBy("of")).applyInArrow(in_order, schema)
