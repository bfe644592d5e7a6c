"""Pack tokenised documents into as few fixed-length sequences as possible.

Best fit in bulk-synchronous steps. Documents are range-sorted by length on
Spark. One step places all documents of one length, longest first: each takes
the smallest gap that holds it, and documents that want the same gap are dealt
the gaps of that size in rank order. Gaps are updated before the next step.

A step needs only how many documents have a length and which runs of sequences
have a gap, so the steps work on runs: at most one count for each length, and
a number of runs set by the capacity, whatever the number of documents. Spark
then looks up every document's place by its rank.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmark.llm.ordering import with_position
from parcelmark.llm.token_ids import byte_level_ids

CAPACITY = 2048
END_ID = 0


def piece_bounds(length: int, capacity: int) -> list[tuple[int, int]]:
    """Cut a document: full pieces, before them what is left over."""
    first = length % capacity or capacity
    return [(0, first)] + [(k, k + capacity) for k in range(first, length, capacity)]


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise texts, end each with ``END_ID`` and cut those above the capacity.

    Returns ``doc_id, piece, start, length, ids_crc32``; the checksum covers
    the piece's ids as little-endian 32-bit integers. A null text is empty.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = byte_level_ids(tokenizer_path)
        end = np.array([END_ID], "<u4").tobytes()
        names = ["doc_id", "piece", "start", "length", "ids_crc32"]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = tokens.encode(text.as_py() or "").astype("<u4").tobytes() + end
                rows += [(key.as_py(), k, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                         for k, (a, b) in enumerate(piece_bounds(len(ids) // 4, capacity))]
            columns = zip(*rows, strict=True) if rows else [[] for _ in names]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit_runs(counts: Mapping[int, int] | Iterable[tuple[int, int]],
                  capacity: int) -> list[tuple[int, int, int]]:
    """Place ``counts[length]`` documents of each length, longest first.

    Returns runs ``(rank, sequence, offset)``: from that rank on, in order of
    falling length, documents stand at that offset of that sequence and of the
    ones after it, one each, up to the next run's rank.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: runs (sequence, how many)
    sizes: list[int] = []
    runs, rank, opened = [], 0, 0

    def leave(gap: int, sequence: int, many: int) -> None:
        if gap and many:
            if not gaps[gap]:
                bisect.insort(sizes, gap)
            gaps[gap].append((sequence, many))

    for length, left in sorted(dict(counts).items(), reverse=True):
        while left:
            at = bisect.bisect_left(sizes, length)
            if at == len(sizes):
                fresh = -(-left // (capacity // length))
                leave(capacity, opened, fresh)
                opened += fresh
                continue
            gap = sizes[at]
            sequence, many = gaps[gap].pop()
            if not gaps[gap]:
                del sizes[at]
            taken = min(many, left)
            leave(gap, sequence + taken, many - taken)
            leave(gap - length, sequence, taken)
            runs.append((rank, sequence, capacity - gap))
            rank, left = rank + taken, left - taken
    return runs


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id, piece, length``.

    Lengths lie between 1 and the capacity, and ``doc_id, piece`` is unique.
    An empty table gives an empty result.
    """
    ranked = with_position(pieces, F.desc("length"), "doc_id", "piece")
    counts = [(r[0], r[1]) for r in ranked.groupBy("length").count().collect()]  # at most one row for each length
    runs = np.array(best_fit_runs(counts, capacity), np.int64).reshape(-1, 3)
    shared = pieces.sparkSession.sparkContext.broadcast(runs)  # its size is set by the capacity

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, sequence, offset = shared.value.T
        for batch in batches:
            mine = batch.column(batch.schema.get_field_index("position")).to_numpy()
            run = np.searchsorted(rank, mine, "right") - 1
            kept = [c for n, c in zip(batch.schema.names, batch.columns, strict=True) if n != "position"]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sequence[run] + mine - rank[run]), pa.array(offset[run])],
                [n for n in batch.schema.names if n != "position"] + ["sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.select(*pieces.columns, "position").mapInArrow(place, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise, cut and pack ``doc_id, text`` rows; one row for each piece."""
    return pack_pieces(token_pieces(docs, tokenizer_path, capacity), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` in sequences of 2,048 tokens, by the tokenizer in ``TOKENIZER_DIR``."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
