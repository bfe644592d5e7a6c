"""Remove passages that stand in an earlier document already.

A passage repeats where a window of ``WINDOW`` consecutive words also starts
in a document with a smaller id. All windows of all documents would be too many
rows to compare, so windows are first represented by anchors: the run of
``GRAM`` words with the least hash in the window. Equal windows have equal
anchors and neighbouring windows mostly share theirs. Only windows whose anchor
stands in several documents are compared, each by the hash of all its words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmark.llm.ordering import pinned
from parcelmark.llm.words import WordBlock, run_hashes, word_blocks

WINDOW = 50
GRAM = 20


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _windows(block: WordBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, text and anchor of every window in a block."""
    if len(block.hashes) < WINDOW:
        none = np.zeros(0, np.int64)
        return none, none, none
    starts = np.arange(len(block.hashes) - GRAM + 1)
    anchors = _least(run_hashes(block.hashes, starts, starts + GRAM), WINDOW - GRAM + 1)
    first, text = block.run_starts(WINDOW)
    return first, text, anchors[first].view(np.int64)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in word_blocks(batch.column(1)):
            _, text, anchor = _windows(block)
            fresh = np.ones(len(anchor), bool)
            fresh[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
            ids = batch.column(0).take(pa.array(text[fresh] + block.first))
            yield pa.RecordBatch.from_arrays([ids, pa.array(anchor[fresh])], ["id", "anchor"])


def _shared_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.filter(batch.column(2).is_valid())
        for block in word_blocks(batch.column(1)):
            first, text, anchor = _windows(block)
            kept = np.zeros(len(first), bool)
            bounds = np.searchsorted(text, np.arange(len(block.counts) + 1))
            for i in range(len(block.counts)):
                mine = slice(bounds[i], bounds[i + 1])
                kept[mine] = np.isin(anchor[mine], batch.column(2)[block.first + i].values.to_numpy())
            first, text = first[kept], text[kept]
            ids = batch.column(0).take(pa.array(text + block.first))
            place = first - block.bounds[:-1][text]
            hashes = run_hashes(block.hashes, first, first + WINDOW).view(np.int64)
            yield pa.RecordBatch.from_arrays([ids, pa.array(place.astype(np.int32)), pa.array(hashes)], ["id", "place", "window"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for block in word_blocks(batch.column(1)):
            for i, many in enumerate(block.counts):
                key, starts = batch.column(0)[block.first + i].as_py(), batch.column(2)[block.first + i]
                edge = np.zeros(many + 1, np.int64)
                if starts.is_valid:
                    at = starts.values.to_numpy()
                    np.add.at(edge, at, 1)
                    np.add.at(edge, at + WINDOW, -1)
                kept = np.flatnonzero(np.cumsum(edge)[:many] == 0) + block.bounds[i]
                words = [block.data[a:b].tobytes() for a, b in zip(block.starts[kept], block.ends[kept], strict=True)]
                rows.append((key, int(many), int(many) - len(words), b" ".join(words).decode()))
        columns = zip(*rows, strict=True) if rows else [[] for _ in range(4)]
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                         ["id", "n_words", "n_removed", "kept_text"])


def repeated_windows(texts: DataFrame) -> DataFrame:
    """``id, starts``: first words of windows that also start in a text with a smaller id.

    ``texts`` has ``id, text``. Counts by anchor and by window are combined
    before they are shuffled. The joins back to the texts bring all windows of a
    passage together; where many texts share one, Spark's handling of skewed joins
    has to split them.
    """
    anchors = texts.mapInArrow(_anchors, "id long, anchor long")
    several = anchors.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("anchor")
    shared = pinned(anchors.join(several, "anchor").groupBy("id").agg(F.collect_set("anchor").alias("anchors")))
    windows = texts.join(shared, "id", "left").select("id", "text", "anchors").mapInArrow(
        _shared_windows, "id long, place int, window long")
    first = windows.groupBy("window").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("window", "low")
    return windows.join(first, "window").where("id > low").groupBy("id").agg(F.collect_list("place").alias("starts"))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text without its repeated passages: ``id, n_words, n_removed, kept_text``.

    Kept words are joined by one space. A null text has no words. Ids must be
    unique and not null. Windows are judged on the texts as given, not on what
    is left of them.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.join(repeated_windows(texts), "id", "left").select("id", "text", "starts").mapInArrow(
        _cut, "id long, n_words long, n_removed long, kept_text string")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each text in ``documents`` repeats earlier ones, and a digest of the rest."""
    left = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
