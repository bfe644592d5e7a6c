"""Exact duplicates by composable fingerprints, confirmed by comparing texts.

A text is normalised (each run of white space becomes one space) and cut into
chunks. A chunk's fingerprint is a pair of polynomials modulo two primes,
stored with the factor by which the chunk's length shifts what stands before
it. Fingerprints of neighbouring chunks therefore combine in any grouping, so
chunks of one huge text can be hashed apart. Texts with equal fingerprints are
then compared chunk by chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmark.llm.ordering import pinned
from parcelmark.llm.words import text_bytes

SPACES = r"[\x20\x09-\x0D]+"
CHUNK_BYTES = 1 << 16
PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 48271001)
MEMBERS_PER_COPY = 200  # texts compared with one copy of their group's first text

CHUNK_FIELDS = ("chunk int, bytes long, hash_0 long, shift_0 long, hash_1 long, shift_1 long")


@lru_cache(maxsize=2)
def _falling_powers(which: int) -> np.ndarray:
    """base**(CHUNK_BYTES - 1) ... base**0 modulo the prime."""
    powers, p = [1], PRIMES[which]
    for _ in range(CHUNK_BYTES):
        powers.append(powers[-1] * BASES[which] % p)
    return np.array(powers[::-1], np.uint64)


def _chunk_hash(chunk: np.ndarray, which: int) -> tuple[int, int]:
    powers = _falling_powers(which)
    wide = chunk.astype(np.uint64) + np.uint64(1)
    total = int(np.dot(wide, powers[len(powers) - len(wide):]))  # below 2**56
    return total % PRIMES[which], int(powers[len(powers) - 1 - len(wide)])


def _normalised(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, int, np.ndarray]]:
    for batch in batches:
        texts = pc.replace_substring_regex(pc.fill_null(batch.column(1), ""), SPACES, " ")
        data, bounds = text_bytes(texts)
        for i in range(len(texts)):
            yield batch.column(0)[i].as_py(), i, data[bounds[i]:bounds[i + 1]]


def _hashed_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    names = ["id", "chunk", "bytes", "hash_0", "shift_0", "hash_1", "shift_1", "sha256"]
    types = [pa.int64(), pa.int32()] + [pa.int64()] * 5 + [pa.string()]

    def flush() -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[] for _ in names]
        out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
        rows.clear()
        return out

    for key, _, text in _normalised(batches):
        sha = hashlib.sha256(text).hexdigest()
        for k in range(max(1, -(-len(text) // CHUNK_BYTES))):
            chunk = text[k * CHUNK_BYTES:(k + 1) * CHUNK_BYTES]
            rows.append((key, k, len(chunk), *_chunk_hash(chunk, 0), *_chunk_hash(chunk, 1), None if k else sha))
        if len(rows) >= 10_000:
            yield flush()
    yield flush()


def _combined(which: int) -> Column:
    """Fold a text's chunks, in order, into one fingerprint."""
    p = F.lit(PRIMES[which])
    return F.aggregate("chunks", F.lit(0).cast("long"),
                       lambda acc, c: (acc * c[f"shift_{which}"] + c[f"hash_{which}"]) % p)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each text: ``id, bytes, hash_0, hash_1, sha256`` of the normalised text."""
    chunks = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string")).mapInArrow(
        _hashed_chunks, f"id long, {CHUNK_FIELDS}, sha256 string")
    fields = [f.split()[0] for f in CHUNK_FIELDS.split(", ")]
    return (chunks.groupBy("id")
            .agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("chunks"), F.max("sha256").alias("sha256"),
                 F.sum("bytes").alias("bytes"))
            .select("id", "bytes", _combined(0).alias("hash_0"), _combined(1).alias("hash_1"), "sha256"))


def _text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: list[tuple] = []
        for key, _, text in _normalised(iter([batch])):
            rows += [(key, k // CHUNK_BYTES, text[k:k + CHUNK_BYTES].tobytes())
                     for k in range(0, max(1, len(text)), CHUNK_BYTES)]
        ids, numbers, parts = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(numbers, pa.int32()), pa.array(parts, pa.binary())],
            ["id", "chunk", "part"])


def _unequal(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Of ``id, keep_id`` pairs, those whose texts differ, found chunk by chunk.

    The first text of a large group is copied once for every
    ``MEMBERS_PER_COPY`` members, so that no task compares a whole group.
    """
    sizes = pairs.groupBy("keep_id").agg(F.ceil(F.count("*") / MEMBERS_PER_COPY).cast("int").alias("copies"))
    pairs = pairs.join(sizes, "keep_id").withColumn("copy", F.pmod(F.xxhash64("id"), F.col("copies")).cast("int"))
    firsts = sizes.select(F.col("keep_id").alias("id"), "keep_id", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    wanted = pairs.select("id").union(sizes.select("keep_id")).distinct()
    chunks = texts.join(wanted, "id", "left_semi").select("id", "text").mapInArrow(
        _text_chunks, "id long, chunk int, part binary")
    chunks = pinned(chunks)
    mine = chunks.join(pairs.select("id", "keep_id", "copy"), "id")
    first = chunks.join(firsts, "id").select("keep_id", "copy", "chunk", F.col("part").alias("first_part"))
    return (mine.join(first, ["keep_id", "copy", "chunk"], "left")
            .where(~F.col("part").eqNullSafe(F.col("first_part"))).select("id", "keep_id").distinct())


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts that are equal once each run of white space is one space.

    Returns ``id, keep_id, group_size, kept, sha256`` with one row for every
    row of ``docs``; ``keep_id`` is the smallest id of the group. Null texts
    count as empty and equal each other; ids must be unique and not null.
    Should texts with one fingerprint differ, those that differ from the first
    form groups of their own, compared in turn.
    """
    marked = pinned(fingerprints(docs, id_col, text_col))
    key = ["bytes", "hash_0", "hash_1"]
    first = marked.groupBy(*key).agg(F.min("id").alias("keep_id"), F.count("*").alias("n"))
    grouped = pinned(marked.join(first, key).select("id", "keep_id", "n", *key, "sha256"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    moved = None
    open_pairs = grouped.where("n > 1 and id <> keep_id").select("id", "keep_id")
    while True:
        unequal = pinned(_unequal(texts, open_pairs))
        if unequal.isEmpty():
            break
        again = unequal.join(unequal.groupBy("keep_id").agg(F.min("id").alias("next_id")), "keep_id")
        again = pinned(again.select("id", F.col("next_id").alias("keep_id")))
        moved = again if moved is None else pinned(moved.join(again, "id", "left_anti").union(again))
        open_pairs = again.where("id <> keep_id")
    if moved is not None:
        grouped = (grouped.join(moved.withColumnRenamed("keep_id", "moved_to"), "id", "left")
                   .withColumn("keep_id", F.coalesce("moved_to", "keep_id")))
        sizes = grouped.groupBy("keep_id").agg(F.count("*").alias("group_size"))
        grouped = grouped.join(sizes, "keep_id")
    else:
        grouped = grouped.withColumnRenamed("n", "group_size")
    return grouped.select("id", "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"), "sha256")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies in ``documents``: which row of each group stays."""
    groups = duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                         F.col("sha256").alias("text_sha256"))
