"""Which tokens of two tokenizers stand for the same stretch of text.

Both tokenizers encode a text after a space. Where a token of each ends at the same
byte, the text is cut into groups, and tokens of one group are linked. How many
documents link two ids tells how well they match.

Tokens are handled as Arrow tables: lists are flattened with their parent indices,
cumulative sums of token lengths give their ends, a hash join on document and end
finds the cuts, and grouped counts of each block are added up by Spark.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmark.llm.blocks import answered, keys_of, numbered_blocks
from parcelmark.llm.ordering import pinned
from parcelmark.llm.token_ids import byte_level_ids

BLOCK_BYTES = 4 << 20  # texts that one table of tokens covers (one text at least)
TEXT_SPACE = "▁"  # stands for a space in pieces
RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
          "groups_sha256 string")


@lru_cache(maxsize=2)
def _piece_model(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


@lru_cache(maxsize=2)
def byte_level_tokens(path: str) -> pa.Array:
    """Bytes of each id of a byte-level vocabulary."""
    tokens = byte_level_ids(path, special=False).tokens
    known = {i: t for t, i in tokens.items()}
    return pa.array([known.get(i, b"") for i in range(max(known) + 1)], pa.large_binary())


@lru_cache(maxsize=2)
def piece_tokens(path: str) -> pa.Array:
    """Bytes of each id of a piece vocabulary."""
    model = _piece_model(path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return pa.array([bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(TEXT_SPACE, " ").encode()
                     for i, p in enumerate(pieces)], pa.large_binary())


def _lists(rows: list) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)])
    flat = np.concatenate([np.zeros(0, np.int32), *(np.asarray(r, np.int32) for r in rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))


def _spelled(lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The bytes of each list of ids."""
    return pc.binary_join(pa.ListArray.from_arrays(lists.offsets, tokens.take(lists.values)), pa.scalar(b"", pa.large_binary()))


def token_table(lists: pa.ListArray, tokens: pa.Array) -> pa.Table:
    """``text, id, end`` of each token; ``end`` counts bytes from the start of its text."""
    text, ids = pc.list_parent_indices(lists), pc.list_flatten(lists)
    upto = pc.cumulative_sum(pc.binary_length(tokens).take(ids).cast(pa.int64()))
    before = pa.array(np.r_[0, upto.to_numpy()][lists.offsets.to_numpy()[:-1]])
    return pa.table({"text": text, "id": ids, "end": pc.subtract(upto, before.take(text))})


def common_ends(a: pa.Table, b: pa.Table) -> pa.Table:
    """``text, end`` where tokens of both tables end, in order. No token is empty."""
    both = a.select(["text", "end"]).join(b.select(["text", "end"]), ["text", "end"], join_type="inner", use_threads=False)
    return both.sort_by([("text", "ascending"), ("end", "ascending")])


def _with_group(tokens: pa.Table, cuts: pa.Table, width: int) -> pa.Table:
    """Add ``group``, the number of the cut that ends each token's group."""
    key = lambda t: t["text"].to_numpy() * width + t["end"].to_numpy()
    return tokens.append_column("group", pa.array(np.searchsorted(key(cuts), key(tokens))))


def _group_texts(tokens: pa.Table, groups: int) -> pa.Array:
    """Ids of each group in decimal, joined by commas."""
    ends = np.searchsorted(tokens["group"].to_numpy(), np.arange(groups + 1))
    ids = tokens["id"].combine_chunks().cast(pa.string())
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids), ",")


def align(a: pa.ListArray, b: pa.ListArray, tokens_a: pa.Array, tokens_b: pa.Array) -> tuple[pa.Table, pa.Table]:
    """Groups and links of texts given as lists of ids that spell the same bytes.

    Returns ``text, ids`` for each group, and ``text, a, b, links`` for each pair of
    ids that a text links, both in the order of texts.
    """
    left, right = token_table(a, tokens_a), token_table(b, tokens_b)
    cuts = common_ends(left, right)
    width = int(pc.max(left["end"]).as_py() or 0) + 1
    left, right = _with_group(left, cuts, width), _with_group(right, cuts, width)
    groups = pa.table({"text": cuts["text"], "ids": pc.binary_join_element_wise(
        _group_texts(left, len(cuts)), _group_texts(right, len(cuts)), "|")})
    times = lambda t, name: t.group_by(["group", "id"], use_threads=False).aggregate([([], "count_all")]).rename_columns(["group", name, f"n_{name}"])
    pairs = times(left, "a").join(times(right, "b"), "group", join_type="inner", use_threads=False)
    pairs = pa.table({"text": cuts["text"].take(pairs["group"]), "a": pairs["a"], "b": pairs["b"],
                      "links": pc.multiply(pairs["n_a"], pairs["n_b"])})
    pairs = pairs.group_by(["text", "a", "b"], use_threads=False).aggregate([("links", "sum")])
    return groups, pairs.rename_columns(["text", "a", "b", "links"]).sort_by("text")


def _packed(numbers: np.ndarray) -> bytes:
    return pa.compress(numbers.astype("<i8").tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, 8 * size, "zstd"), "<i8")


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.r_[0, np.cumsum(values)][bounds])


# One row for each block of texts. Texts share the lists ``a, b, docs`` of distinct pairs of ids; ``place`` tells
# which pairs each text links, ``links`` how often, and ``bounds`` where each text begins in both.
BLOCK = pa.schema([("block", pa.int64()), *((c, pa.list_(pa.int64())) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")),
                   ("groups_sha256", pa.list_(pa.string())), ("bounds", pa.list_(pa.int64())), ("place", pa.binary()), ("links", pa.binary()),
                   ("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32())), ("docs", pa.list_(pa.int64()))])
BLOCK_DDL = ("block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, groups_sha256 array<string>, "
             "bounds array<long>, place binary, links binary, a array<int>, b array<int>, docs array<long>")


def _aligned_block(number: int, ids: list[int | None], texts: list[str | None], path_a: str, path_b: str) -> dict:
    encoder, model = byte_level_ids(path_a, special=False), _piece_model(path_b)
    tokens_a, tokens_b = byte_level_tokens(path_a), piece_tokens(path_b)
    whole = pa.array([f" {t}".encode() if t else b"" for t in texts], pa.large_binary())
    a = [encoder.encode(f" {t}") if t else () for t in texts]
    b = [model.encode(t) if t else () for t in texts]
    same = pc.and_(pc.equal(_spelled(_lists(a), tokens_a), whole), pc.equal(_spelled(_lists(b), tokens_b), whole)).to_pylist()
    a, b = (_lists([x if ok else () for x, ok in zip(rows, same, strict=True)]) for rows in (a, b))
    groups, pairs = align(a, b, tokens_a, tokens_b)
    every = np.arange(len(texts) + 1)
    of_groups, of_pairs = (np.searchsorted(t["text"].to_numpy(), every) for t in (groups, pairs))
    digests = pc.binary_join(pa.ListArray.from_arrays(pa.array(of_groups, pa.int32()), groups["ids"].combine_chunks()), ";")
    counts = pairs.group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")])
    key = lambda t: pc.bit_wise_or(pc.shift_left(t["a"].cast(pa.int64()), 32), t["b"].cast(pa.int64())).combine_chunks()
    links = pairs["links"].to_numpy()
    return {"block": number, "doc_id": ids, "n_a": pc.list_value_length(a).to_numpy(), "n_b": pc.list_value_length(b).to_numpy(),
            "n_groups": np.diff(of_groups), "n_links": _sums(links, of_pairs),
            "groups_sha256": [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in digests.to_pylist()],
            "bounds": of_pairs, "place": _packed(pc.index_in(key(pairs), key(counts)).to_numpy()), "links": _packed(links),
            "a": counts["a"].to_numpy(), "b": counts["b"].to_numpy(), "docs": counts["count_all"].to_numpy()}


def aligned_blocks(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and align all texts; one row with the columns of ``BLOCK`` for each block of them."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in numbered_blocks(batches, 1, BLOCK_BYTES):
            row = _aligned_block(number, *(c.to_pylist() for c in part.columns), path_a, path_b)
            yield pa.RecordBatch.from_pylist([row], BLOCK)

    return pinned(docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(work, BLOCK_DDL))


def linked_ids(blocks: DataFrame) -> DataFrame:
    """``a, b, docs, best``: how many documents link two ids, and whether no other ``b`` has more with that ``a``."""
    counts = keys_of(blocks, a="a", b="b", docs="docs").groupBy("a", "b").agg(F.sum("docs").alias("docs"))
    most = counts.groupBy("a").agg(F.max("docs").alias("most"))
    return counts.join(most, "a").select("a", "b", "docs", (F.col("docs") == F.col("most")).alias("best"))


def _document_rows(block: pa.Table, found: pa.Table) -> pa.Table:
    row = {c: block[c][0] for c in block.column_names}
    bounds = row["bounds"].values.to_numpy()
    place, links = (_unpacked(row[c].as_py(), int(bounds[-1])) for c in ("place", "links"))
    docs, best = found["docs"].to_numpy(), found["best"].to_numpy()
    kept = {c: row[c].values for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}
    return pa.table(kept | {"n_best": _sums(links * best[place], bounds), "count_sum": _sums(links * docs[place], bounds),
                            "groups_sha256": row["groups_sha256"].values})


def token_alignment(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of each text match between a byte-level tokenizer (A) and a piece model (B).

    One row for each row of ``docs``: ``doc_id``, tokens ``n_a`` and ``n_b``, ``n_groups``,
    ``n_links``, ``n_best`` (links to the id that most documents link with that id of A, ties
    included), ``count_sum`` (documents with the pair of ids, summed over links) and a digest of
    the groups. Texts that are null or empty, or that a tokenizer alters, count as having no
    tokens: zeros and an empty digest. Rows with equal or null ids stay apart; other columns
    play no part. An empty table gives no rows.
    """
    blocks = aligned_blocks(docs, path_a, path_b, id_col, text_col)
    found = keys_of(blocks, a="a", b="b").join(linked_ids(blocks), ["a", "b"]).select("block", "place", "docs", "best")
    return answered(blocks.drop("a", "b", "docs"), found, _document_rows, RESULT)


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align two public tokenizers in ``TOKENIZER_DIR`` over all ``documents``."""
    path = os.environ["TOKENIZER_DIR"]
    return token_alignment(spark.read.parquet(f"{folder}/documents.parquet"),
                           os.path.join(path, "byte_bpe_50k.json"), os.path.join(path, "piece_bpe_32k.model"))
