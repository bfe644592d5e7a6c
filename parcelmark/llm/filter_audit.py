"""Count what each text filter removes, in every order in which the filters can run.

Five filters fail a text that is short (A), repetitive (B), loud (C), holds marks of code
or tables (D) or repeats the text of a smaller id (E). The filters that fail a document
decide which of the 32 subsets of filters it survives. These are the 32 bits of its
survival word, and how often each bit is set, by part and label, is all that the audit of
any order needs. Bits are counted by carry-save addition: three words become a word of
sums and a word of carries, so all 32 counters advance at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmark.llm.ordering import pinned
from parcelmark.llm.words import WordBlock, mix, word_blocks

FILTERS = "ABCDE"
LEAST_WORDS = 200      # A
LEAST_DISTINCT = 50    # B, percent of words
MOST_CAPITALS = 2      # C, percent of characters
MARKS = b"#$%&*|"      # D
SUBSETS = 1 << len(FILTERS)
ALL = SUBSETS - 1
LABELS = ("every", "good", "toxic")
# Bit s of word m is set if a document that the filters in m fail survives the filters in s.
SURVIVAL_WORDS = np.array([sum(1 << s for s in range(SUBSETS) if not s & m) for m in range(SUBSETS)], np.uint32)


def failures(block: WordBlock) -> np.ndarray:
    """The filters A to D that fail each text of a block, as bits."""
    words = block.counts
    text = np.repeat(np.arange(len(words)), words)
    _, first = np.unique(mix(block.hashes + mix(text.astype(np.uint64))), return_index=True)
    distinct = np.bincount(text[first], minlength=len(words))

    def bytes_where(chosen: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(chosen)][block.edges])

    is_mark = np.zeros(256, bool)
    is_mark[list(MARKS)] = True
    capitals = bytes_where((block.data >= ord("A")) & (block.data <= ord("Z")))
    characters = bytes_where((block.data & 0xC0) != 0x80)
    failed = (words < LEAST_WORDS, 100 * distinct < LEAST_DISTINCT * words, 100 * capitals > MOST_CAPITALS * characters,
              bytes_where(is_mark[block.data]) > 0)
    return sum(f.astype(np.int32) << i for i, f in enumerate(failed))


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id, part, digest, failed``: the filters that fail each of the ``doc_id, source, text`` rows, as bits.

    Only digests of texts travel. A text fails E unless its row has the smallest id of that
    text, so rows that meet the smallest ids have their own id in the key and no key is hot.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(0)):
                found = failures(block)
                rest = [c.slice(block.first, len(found)) for c in batch.columns[1:]]
                yield pa.RecordBatch.from_arrays([*rest, pa.array(found)], ["doc_id", "part", "digest", "failed"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(text, F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")), F.unhex(F.sha2(text, 256)))
    rows = pinned(rows.mapInArrow(measure, "doc_id long, part string, digest binary, failed int"))
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    first = first.select(F.col("digest").alias("d"), F.col("doc_id").alias("i"), "first")
    repeats = F.col("first").isNull()
    return (rows.join(first, (rows["digest"] == first["d"]) & rows["doc_id"].eqNullSafe(first["i"]), "left")
            .select("doc_id", "part", F.col("failed").bitwiseOR(F.when(repeats, 1 << FILTERS.index("E")).otherwise(0)).alias("failed")))


def positional_popcounts(words: np.ndarray) -> np.ndarray:
    """How many of the words have each bit set."""
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            carries.append(a & b | c & (a ^ b))
            words = np.r_[a ^ b ^ c, words[3 * third:]]
        for word in words:
            counts += weight * (word >> np.arange(32, dtype=np.uint32) & 1)
        words, weight = np.concatenate(carries) if carries else words[:0], 2 * weight
    return counts


def survivors(failed: DataFrame) -> DataFrame:
    """``part`` and, for each label, how many documents survive each subset of the filters.

    ``failed`` has ``part, failed, good, toxic``; the last two are booleans.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = batch.column(0).dictionary_encode()
            order = np.argsort(part.indices.to_numpy(), kind="stable")
            bounds = np.searchsorted(part.indices.to_numpy()[order], np.arange(len(part.dictionary) + 1))
            words = SURVIVAL_WORDS[batch.column(1).to_numpy()[order]]
            chosen = [np.ones(len(batch), bool), *(batch.column(c).to_numpy(zero_copy_only=False)[order] for c in (2, 3))]
            counts = [[positional_popcounts(words[a:b][c[a:b]]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)] for c in chosen]
            yield pa.RecordBatch.from_arrays([part.dictionary, *(pa.array(c, pa.list_(pa.int64())) for c in counts)], ["part", *LABELS])

    kinds = ", ".join(f"{label} array<long>" for label in LABELS)
    counted = failed.select("part", "failed", "good", "toxic").mapInArrow(count, f"part string, {kinds}")
    total = lambda label: F.array(*[F.sum(F.col(label)[s]) for s in range(SUBSETS)]).alias(label)
    return counted.groupBy("part").agg(*map(total, LABELS))


def _set_of(letters: Column) -> Column:
    """The subset that a string of filters names."""
    return sum((F.when(F.contains(letters, F.lit(f)), 1 << i).otherwise(0) for i, f in enumerate(FILTERS)), F.lit(0))


def audit(counts: DataFrame) -> DataFrame:
    """One row for each part, order of filters and step, from the table of :func:`survivors`."""
    orders = F.array(*[F.lit("".join(p)) for p in permutations(FILTERS)])
    steps = (counts.withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("after", _set_of(F.left("filter_order", "step")))
             .withColumn("own", _set_of(F.substr("filter_order", "step", F.lit(1))))
             .withColumn("before", F.col("after") - F.col("own")))
    left = lambda label, subset: F.get(F.col(label), subset)
    lost = lambda label: left(label, F.col("before")) - left(label, F.col("after"))
    fails = left("every", F.lit(0)) - left("every", F.col("own"))
    # over all orders, a filter comes right after a given set of k others k! (4 - k)! times
    others = [[s for s in range(SUBSETS) if not s >> i & 1] for i in range(len(FILTERS))]
    times = [24, 6, 4, 6, 24]
    share = [sum((times[s.bit_count()] * (F.col("every")[s] - F.col("every")[s | 1 << i]) for s in some), F.lit(0)) for i, some in enumerate(others)]
    shapley = F.coalesce(*[F.when(F.col("own") == 1 << i, x) for i, x in enumerate(share)])
    return steps.select(
        "part", "filter_order", "step", left("every", F.col("after")).alias("kept"), lost("every").alias("removed"),
        (fails - lost("every")).alias("redundant"), (left("every", ALL - F.col("own")) - left("every", F.lit(ALL))).alias("unique_fails"),
        lost("good").alias("good_lost"), lost("toxic").alias("toxic_lost"), shapley.cast("long").alias("shapley"))


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does to ``docs`` (``doc_id, text, source``) in all orders.

    One row for each source, order and step: documents ``kept`` after the step and
    ``removed`` by it, ``redundant`` ones that fail its filter but went before,
    ``unique_fails`` that fail no other filter, good and toxic documents lost (by
    ``labels``: ``doc_id, quality, toxic``), and ``shapley``, what the filter removes in all
    120 orders together. Null texts are empty; null and empty sources are one part, ''. A
    repeated row counts each time, and no copy of it makes another fail E. A null id is larger
    than any other. Documents without labels, or with null ones, are neither good nor toxic;
    one of several label rows suffices. Other columns play no part. An empty table gives no rows.
    """
    known = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    failed = failed_filters(docs)
    marked = failed.join(known, failed["doc_id"] == known["labelled"], "left")
    no = F.lit(False)
    return audit(survivors(marked.select("part", "failed", F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic"))))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the five filters over all ``documents`` with their ``labels``."""
    return filter_audit(*(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels")))
