"""Remove lines that repeat, exactly or nearly, anywhere in a corpus.

Lines are compared without case and punctuation, those without letters and digits
as they stand. In scripts without spaces each letter is a word. Equal lines, however
short, are one line to the search. Each distinct line gets ``ANCHORS`` buckets: a random order of all words
picks one word of the line, and that word with its two neighbours is the bucket.
Lines that differ in a fifth of their words pick the same word two times in three
and mostly find the same neighbours, so nearly all of them share a bucket, while
runs of three words are rare enough to keep other lines apart. Candidates are
confirmed by their edit distance in words, and of each connected group one
occurrence stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmark.llm.groups import groups_by_bucket, joined_groups
from parcelmark.llm.ordering import pinned, scratch_tables, with_row_key
from parcelmark.llm.words import WordBlock, mix, run_hashes, step, word_blocks

SIMILARITY = 0.8      # 1 - edit distance / words of the longer line
ANCHORS = 12
CELL_WORDS = 1 << 19  # lines with this many words are compared at a time
SENT_LINES = 1 << 16
SHARD_BUCKETS = 1 << 19
PAIRED_LINES = 64     # larger buckets are compared by their leaders first
MARKS = r"[^\pL\pM\pN]+"
BLANKS = r"[\pZ\pC]+"
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


def _lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Normalised lines of a column, with their texts and their numbers in them."""
    cut = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    text = pc.list_parent_indices(cut).to_numpy()
    number = np.arange(len(text)) - np.searchsorted(text, text)
    lines = pc.utf8_lower(pc.list_flatten(cut))
    words = pc.replace_substring_regex(lines, MARKS, " ")
    for which, source, pattern, new in ((pc.match_substring_regex(lines, UNSPACED), words, UNSPACED, r" \1 "),
                                        (pc.invert(pc.match_substring_regex(lines, r"[\pL\pN]")), lines, BLANKS, " ")):
        words = pc.replace_with_mask(words, which, pc.replace_substring_regex(source.filter(which), pattern, new))
    return words, text, number


def anchor_buckets(block: WordBlock) -> np.ndarray:
    """``ANCHORS`` buckets for each text of a block; texts without words get zeros."""
    out = np.zeros((len(block.counts), ANCHORS), np.uint64)
    some = np.flatnonzero(block.counts)
    if len(some):
        starts, counts = block.bounds[some], block.counts[some]
        before, after = np.r_[np.uint64(0), block.hashes[:-1]], np.r_[block.hashes[1:], np.uint64(0)]
        before[starts] = after[starts + counts - 1] = 0
        runs = mix(mix(before + step(1)) + block.hashes) + after
        for k in range(ANCHORS):
            order = mix(block.hashes ^ step(k + 2))
            at = np.flatnonzero(order == np.repeat(np.minimum.reduceat(order, starts), counts))
            first = at[np.searchsorted(at, starts)]  # a word may stand in a line more than once
            out[some, k] = mix(runs[first] ^ step(k + 2))
    return out.view(np.int64)


def word_letters(block: WordBlock) -> np.ndarray:
    """One UTF-16 character for each word, for edit distances in words."""
    return (0x4E00 + block.hashes % np.uint64(0x5000)).astype("<u2")


def _binaries(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Consecutive runs of ``values`` as one binary each."""
    offsets = np.r_[0, np.cumsum(counts * values.itemsize)].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _hashed_lines(similarity: float):
    """Place, key and size of each line; of those that may have similar ones, also buckets and words.

    Copies of a line in one block leave the last two to the first of them.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, text, number = _lines(batch.column(1))
            for block in word_blocks(lines):
                some = np.flatnonzero(block.counts)
                at, size = some + block.first, block.counts[some]
                whole = run_hashes(block.hashes, block.bounds[some], block.bounds[some + 1])
                first = np.zeros(len(some), bool)
                first[np.unique(whole, return_index=True)[1]] = True
                first &= size * (1 - similarity) >= 1 - 1e-9  # one edit is too many for a shorter line
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text[at])), pa.array(number[at].astype(np.int32)), pa.array(whole.view(np.int64)), pa.array(size),
                     _binaries(anchor_buckets(block)[some][first], first * ANCHORS),
                     _binaries(word_letters(block)[np.repeat(first, size)], first * size)], ["id", "line", "key", "size", "buckets", "words"])

    return hashed


def _dealt_buckets(shards: int):
    """One row for each shard and ``SENT_LINES`` lines: the buckets that fall into it, with their lines."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                waiting.append(batch)
                rows += len(batch)
            if not rows or batch is not None and rows < SENT_LINES:
                continue
            lines = pa.Table.from_batches(waiting).combine_chunks()
            waiting, rows = [], 0
            bucket = np.frombuffer(b"".join(lines["buckets"].to_pylist()), np.int64)
            shard = (bucket.view(np.uint64) >> np.uint64(16)) % np.uint64(shards)
            order = np.argsort(shard, kind="stable")
            key, size = (np.repeat(lines[c].to_numpy(), ANCHORS)[order] for c in ("key", "size"))
            some, counts = np.unique(shard, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(some.astype(np.int64)), _binaries(bucket[order], counts), _binaries(key, counts), _binaries(size.astype(np.int32), counts)],
                ["shard", "buckets", "keys", "sizes"])

    return deal


def _candidates_in_shard(similarity: float):

    def candidates(shard: pa.Table) -> pa.Table:
        bucket, key, size = (np.frombuffer(b"".join(shard[c].to_pylist()), kind) for c, kind in (("buckets", np.int64), ("keys", np.int64), ("sizes", np.int32)))
        order = np.lexsort((key, bucket))
        bucket, key, size = bucket[order], key[order], size[order].astype(np.int64)
        new = np.r_[True, (bucket[1:] != bucket[:-1]) | (key[1:] != key[:-1])]  # copies of a line are one line
        bucket, key, size = bucket[new], key[new], size[new]
        starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        counts = np.diff(np.r_[starts, len(bucket)])
        large, ends = np.repeat(counts > PAIRED_LINES, counts), np.repeat(starts + counts, counts)
        left, pairs = np.flatnonzero(~large), [np.zeros((2, 0), np.int64)]
        for gap in range(1, PAIRED_LINES):
            left = left[left + gap < ends[left]]
            a, b = size[left], size[left + gap]
            near = left[np.minimum(a, b) >= similarity * np.maximum(a, b) - 1e-9]  # each word more costs one edit
            pairs.append(np.stack([key[near], key[near + gap]]))
        a, b = np.concatenate(pairs, axis=1)
        none, rows = pa.nulls(len(a), pa.int64()), int(large.sum())
        return pa.concat_tables([
            pa.table({"a": a, "b": b, "bucket": none, "size": none}),
            pa.table({"a": pa.nulls(rows, pa.int64()), "b": key[large], "bucket": bucket[large], "size": size[large]})])

    return candidates


def candidate_lines(lines: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``a, b, bucket, size``: pairs of different lines that share a bucket, and the lines of large buckets.

    ``lines`` is a stored table of ``key, size, buckets``. Most buckets hold one line, so
    they are dealt to shards as arrays. Up to ``PAIRED_LINES`` lines of a bucket make pairs
    ``a, b``, if their sizes allow them to be similar; a larger bucket has a row with ``b``,
    ``bucket`` and ``size`` for each line.
    """
    lines = lines.where("length(buckets) > 0").select("key", "size", "buckets")
    shards = lines.count() * ANCHORS // SHARD_BUCKETS + 1
    dealt = lines.mapInArrow(_dealt_buckets(shards), "shard long, buckets binary, keys binary, sizes binary")
    return dealt.groupBy("shard").applyInArrow(_candidates_in_shard(similarity), "a long, b long, bucket long, size long")


def edit_distance(a: str, b: str) -> int:
    """Levenshtein distance; a column of its table is held as the bits of two integers (Myers, 1999)."""
    if not a:
        return len(b)
    whole, last = (1 << len(a)) - 1, 1 << len(a) >> 1
    places: dict[str, int] = {}
    for i, letter in enumerate(a):
        places[letter] = places.get(letter, 0) | 1 << i
    rises, falls, distance = whole, 0, len(a)
    for letter in b:
        same = places.get(letter, 0)
        level = (((same & rises) + rises) ^ rises) | same | falls
        right_rises, right_falls = falls | (whole & ~(level | rises)), rises & level
        distance += bool(right_rises & last) - bool(right_falls & last)
        right_rises, right_falls = right_rises << 1 | 1, right_falls << 1
        rises, falls = (right_falls | ~(level | right_rises)) & whole, right_rises & level & whole
    return distance


def _joining(similarity: float):
    """Links between the groups of one cell of lines."""

    def links(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        size = pc.utf8_length(cell["words"]).to_numpy()
        order = np.argsort(size, kind="stable")
        size, cell = size[order], cell.take(pa.array(order))
        words = cell["words"].to_pylist()
        keys = np.frombuffer("".join(words).encode("utf-16-le"), np.uint16)

        def alike(i: int, others: np.ndarray, common: np.ndarray) -> np.ndarray:
            # each word without a partner costs one edit at least
            near = others[common >= similarity * size[others] - 1e-9]
            return np.array([j for j in near if edit_distance(words[i], words[j]) <= size[j] * (1 - similarity) + 1e-9], np.int64)

        ids = cell["id"].to_numpy()
        found = joined_groups(cell["block"].to_numpy(), cell["group_id"].to_numpy(), np.r_[0, np.cumsum(size)], keys, similarity, alike)
        left, right = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[left], "b": ids[right]})

    return links


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for key, text, gone in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if gone:
                gone = set(gone)
                text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
            rows.append((key, text, len(gone or ())))
        ids, texts, counts = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(texts, pa.string()), pa.array(counts, pa.int64())],
                                         ["id", "text", "n_removed"])


def similar_lines(candidates: DataFrame, words: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Groups of distinct lines that are nearly equal: ``id, group_id``, both line keys.

    ``candidates`` comes from :func:`candidate_lines`; ``words`` has ``id, words`` for each line in it.
    """

    def similar(pairs: DataFrame) -> DataFrame:
        side = lambda s: words.select(F.col("id").alias(s), F.col("words").alias(f"words_{s}"))
        sizes = F.char_length("words_a"), F.char_length("words_b")
        longer = F.greatest(*sizes)
        return (pairs.join(side("b"), "b").join(side("a"), "a").where(F.least(*sizes) >= longer * similarity - 1e-9)
                .where(F.levenshtein("words_a", "words_b") <= longer * (1 - similarity) + 1e-9).select("a", "b"))

    def links_in_cells(cells: DataFrame) -> DataFrame:
        return cells.join(words, "id").groupBy("cell").applyInArrow(_joining(similarity), "a long, b long")

    large = candidates.where("bucket is not null").select("bucket", F.col("b").alias("id"), "size")
    return groups_by_bucket(large, similar, links_in_cells, CELL_WORDS, candidates.where("bucket is null").select("a", "b"))


def _repeated(texts: DataFrame, similarity: float) -> DataFrame:
    """``id, gone``: numbers of the lines that each text loses."""
    with scratch_tables(texts.sparkSession) as keep:
        with scratch_tables(texts.sparkSession) as keep_marks:
            marked = keep_marks(texts.mapInArrow(_hashed_lines(similarity), "id long, line int, key long, size long, buckets binary, words binary"))
            found = keep(marked.select("id", "line", "key"))
            candidates = keep(candidate_lines(marked, similarity))
            wanted = candidates.select(F.col("b").alias("id")).union(candidates.where("a is not null").select("a")).distinct()
            words = (marked.where("length(words) > 0").select(F.col("key").alias("id"), "words").join(wanted, "id", "left_semi")
                     .groupBy("id").agg(F.first("words").alias("words")))
            words = keep(words.select("id", F.decode("words", "UTF-16LE").alias("words")))
        place = F.struct("id", "line")
        lines = found.groupBy("key").agg(F.min(place).alias("first"), F.count("*").alias("n"))
        groups = similar_lines(candidates, words, similarity).withColumnRenamed("id", "key")
        grouped = keep(lines.join(groups, "key", "left").where("n > 1 or group_id is not null")
                       .select("key", "first", F.coalesce("group_id", "key").alias("group_id")))
        kept = grouped.groupBy("group_id").agg(F.min("first").alias("kept"))
        return pinned(found.join(grouped.join(kept, "group_id").select("key", "kept"), "key").where(place != F.col("kept"))
                      .groupBy("id").agg(F.collect_list("line").alias("gone")))


def without_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Keep one occurrence of each group of equal or similar lines.

    ``docs`` has ``doc_id, text``. Returns ``id, text, n_removed`` for every
    row; the first occurrence by id and line number stays. Blank lines stay too.
    Null texts stay null, and a text may become
    empty. Ids must be unique and not null.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    return (texts.join(_repeated(texts, similarity), "id", "left").select("id", "text", "gone")
            .mapInArrow(_without_lines, "id long, text string, n_removed long"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each text in ``documents`` loses, and a digest of what is left."""
    left = without_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select(F.col("id").alias("doc_id"), "n_removed", F.char_length("text").cast("long").alias("n_chars_kept"),
                       F.sha2("text", 256).alias("kept_sha256"))


def deduplicated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines removed from ``text`` and ``n_chars`` counted anew."""
    rows = with_row_key(docs)
    left = without_repeated_lines(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("id").alias("_row"), F.col("text").alias("_text"))
    new = {"text": F.col("_text"), "n_chars": F.char_length("_text").cast("long")}
    return rows.drop("text").join(left, "_row").select(*[new.get(c, F.col(c)).alias(c) if c in new else F.col(c) for c in docs.columns])
