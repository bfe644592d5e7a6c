"""Near-duplicate documents by BagMinHash signatures of word shingles.

A document is the multiset of its runs of five words. Each unit of a shingle's
count is a process of random points in time, seeded by the shingle, and each
point falls on one slot of the signature; a slot keeps its earliest point. Two
documents agree in a slot with a probability equal to their weighted Jaccard
similarity. Counts are cut into intervals that double in length, [0, 1),
[1, 2), [2, 4) ..., each with one process for its whole length, so a shingle
that occurs thousands of times costs a handful of processes.

Signatures are cut into bands. Documents that share a band are compared by their
whole multisets, first with the band's leader and then, where that leaves several
groups, block against block. Links join into groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmark.llm.groups import groups_by_bucket, in_company, joined_groups
from parcelmark.llm.ordering import pinned, with_row_key
from parcelmark.llm.words import WordBlock, mix, run_hashes, step, word_blocks

SHINGLE = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 20, 4  # of documents at the threshold, 1 in 40,000 shares no band
SLOTS = BANDS * BAND_ROWS
POINTS = math.log(SLOTS) + 7  # expected points in a slot; 1 signature in 1,000 has an empty slot
HASH_BITS = 44
CELL_SHINGLES = 1 << 19  # texts with this many shingles are compared at a time


def shingle_counts(block: WordBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and count of each distinct shingle; a shorter text is one shingle."""
    first, text = block.run_starts(SHINGLE)
    short = np.flatnonzero((block.counts > 0) & (block.counts < SHINGLE))
    starts = np.r_[first, block.bounds[short]]
    ends = np.r_[first + SHINGLE, block.bounds[short + 1]]
    text = np.r_[text, short].astype(np.uint64)
    hashes = run_hashes(block.hashes, starts, ends) >> np.uint64(64 - HASH_BITS)
    keys, counts = np.unique(text << np.uint64(HASH_BITS) | hashes, return_counts=True)
    return (keys >> np.uint64(HASH_BITS)).astype(np.int64), keys & np.uint64((1 << HASH_BITS) - 1), counts


def bag_minhash(text: np.ndarray, hashes: np.ndarray, counts: np.ndarray, texts: int) -> np.ndarray:
    """Signatures, one row for each text: times of the earliest points."""
    total = np.bincount(text, counts, texts)
    limit = POINTS / np.maximum(total, 1)
    signature = np.full(texts * SLOTS, np.inf)
    low, high, level = 0, 1, 0
    while len(text):
        seeds = mix(hashes + step(level + 1))
        live, time, k = np.arange(len(text)), np.zeros(len(text)), 0
        while len(live):
            k += 1
            draw = mix(seeds[live] + step(k))
            time = time - np.log(((draw >> np.uint64(11)) + 0.5) * 2.0**-53) / (SLOTS * (high - low))
            near = time <= limit[text[live]]
            live, time, draw = live[near], time[near], mix(draw[near])
            place = low + (high - low) * ((draw >> np.uint64(32)) * 2.0**-32)
            slot = text[live] * SLOTS + (draw & np.uint64(0xFFFFFFFF)).astype(np.int64) % SLOTS
            inside = place < counts[live]
            np.minimum.at(signature, slot[inside], time[inside])
        more = counts > high
        text, hashes, counts = text[more], hashes[more], counts[more]
        low, high, level = high, high * 2, level + 1
    return signature.reshape(texts, SLOTS)


def band_hashes(signature: np.ndarray) -> np.ndarray:
    """One 64-bit bucket for each band of each signature."""
    rows = signature.view(np.uint64).reshape(len(signature), BANDS, BAND_ROWS)
    out = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for k in range(BAND_ROWS):
        out = mix(out * step(1) + rows[:, :, k])
    return out.view(np.int64)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in word_blocks(batch.column(1)):
            text, hashes, counts = shingle_counts(block)
            bands = band_hashes(bag_minhash(text, hashes, counts, len(block.counts)))
            whole = run_hashes(block.hashes, block.bounds[:-1], block.bounds[1:]).view(np.int64)
            sums = np.r_[np.uint64(0), np.cumsum(block.hashes)]
            total = (sums[block.bounds[1:]] - sums[block.bounds[:-1]]).view(np.int64)
            some = np.flatnonzero(block.counts)
            flat = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * BANDS), pa.array(bands[some].ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(some + block.first)), pa.array(whole[some]), pa.array(total[some]),
                 pa.array(np.maximum(block.counts[some] - SHINGLE + 1, 1)), flat], ["id", "whole", "total", "size", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted 32-bit hashes of a text's shingles; the k-th copy of one has a hash of its own."""
    for batch in batches:
        for block in word_blocks(batch.column(1)):
            text, hashes, counts = shingle_counts(block)
            nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            keys = mix(np.repeat(hashes, counts) + step(1) * nth.astype(np.uint64)) >> np.uint64(32)
            keys = np.sort(np.repeat(text, counts).astype(np.uint64) << np.uint64(32) | keys)
            bounds = np.searchsorted(keys >> np.uint64(32), np.arange(len(block.counts) + 1).astype(np.uint64))
            small = keys.astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, len(block.counts)),
                 pa.array([small[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())], ["id", "shingles"])


def _alike(similarity: float):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32)
                both = np.sort(np.concatenate([x, y]), kind="stable")
                common = np.count_nonzero(both[1:] == both[:-1])
                good.append(common >= similarity * (len(both) - common) - 1e-9)
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    return keep


def _joining(similarity: float):
    """Links between the groups of one cell of texts."""

    def links(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        size = pc.binary_length(cell["shingles"]).to_numpy() // 4
        order = np.argsort(size, kind="stable")
        size, cell = size[order], cell.take(pa.array(order))
        keys = np.frombuffer(b"".join(cell["shingles"].to_pylist()), np.uint32)

        def alike(i: int, others: np.ndarray, common: np.ndarray) -> np.ndarray:
            return others[common >= similarity * (size[i] + size[others] - common) - 1e-9]

        ids = cell["id"].to_numpy()
        found = joined_groups(cell["block"].to_numpy(), cell["group_id"].to_numpy(), np.r_[0, np.cumsum(size)], keys, similarity, alike)
        left, right = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[left], "b": ids[right]})

    return links


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts whose shingle multisets have at least this Jaccard similarity.

    Returns ``id, group_id`` for every row; ``group_id`` is the smallest id that
    links reach. Texts with the same words in the same order are one text to
    the search. Null texts and texts without words stand alone. Ids must be
    unique and not null.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = pinned(texts.mapInArrow(_signed, "id long, whole long, total long, size long, bands array<long>"))
    first = signed.groupBy("whole", "total").agg(F.min("id").alias("first_id"))
    copies = pinned(signed.select("id", "whole", "total").join(first, ["whole", "total"]).select("id", "first_id"))
    buckets = pinned(in_company(signed.join(copies.where("id = first_id").select("id"), "id")
                                .select(F.explode("bands").alias("bucket"), "id", "size")))
    sets = pinned(texts.join(buckets.select("id").distinct(), "id", "left_semi").select("id", "text").mapInArrow(_sets, "id long, shingles binary"))
    least = lambda x, y: F.least(x, y) >= F.greatest(x, y) * similarity - 1e-9

    def similar(pairs: DataFrame) -> DataFrame:
        left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
        right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
        return (pairs.join(right, "b").join(left, "a").where(least(F.octet_length("x"), F.octet_length("y")))
                .select("a", "b", "x", "y").mapInArrow(_alike(similarity), "a long, b long"))

    def links_in_cells(cells: DataFrame) -> DataFrame:
        return cells.join(sets, "id").groupBy("cell").applyInArrow(_joining(similarity), "a long, b long")

    groups = groups_by_bucket(buckets, similar, links_in_cells, CELL_SHINGLES)
    of_first = copies.join(groups.withColumnRenamed("id", "first_id"), "first_id", "left").select(
        "id", F.coalesce("group_id", "first_id").alias("group_id"))
    return texts.select("id").join(of_first, "id", "left").select("id", F.coalesce("group_id", "id").alias("group_id"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies in ``documents``; the smallest id of each stays."""
    groups = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select(F.col("id").alias("doc_id"), "group_id", (F.col("id") == F.col("group_id")).alias("kept"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without all but the first document of each group of near copies."""
    rows = with_row_key(docs)
    kept = near_duplicates(rows, id_col="_row").where("id = group_id").select(F.col("id").alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)
