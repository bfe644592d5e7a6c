"""The filter audit against a plain one that runs the filters in every order."""

import re
from itertools import permutations

import numpy as np

from parcelmark.llm.filter_audit import filter_audit, positional_popcounts


def _plain(docs, labels):
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, toxic in labels if toxic == 1}
    size = lambda i: float("inf") if i is None else i
    first = {}
    for i, text, _ in docs:
        first[text or ""] = min(size(i), first.get(text or "", float("inf")))
    parts = {}
    for i, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                  "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < size(i)}
        parts.setdefault(source or "", []).append((i, {f for f, bad in failed.items() if bad}))
    rows, shapley = set(), {}
    for part, members in parts.items():
        found = []
        for order in permutations("ABCDE"):
            left = members
            for step, f in enumerate(order, 1):
                gone = [m for m in left if f in m[1]]
                left = [m for m in left if f not in m[1]]
                shapley[part, f] = shapley.get((part, f), 0) + len(gone)
                found.append(((part, "".join(order), step, len(left), len(gone), sum(f in m[1] for m in members) - len(gone),
                               sum(m[1] == {f} for m in members), sum(m[0] in good for m in gone), sum(m[0] in toxic for m in gone)), f))
        rows |= {(*row, shapley[part, f]) for row, f in found}
    return rows


def _check(spark, docs, labels, **more):
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, source string, failed string").repartition(3)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    rows = [tuple(r) for r in filter_audit(table, marks).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _plain(docs, labels)


def test_odd_rows(spark):
    words = " ".join(f"w{i}" for i in range(300))
    docs = [(1, words, "a"), (2, words, "b"), (3, words, None), (3, words, None), (4, None, "a"), (5, "", ""), (None, words, "a"), (None, "only here", "b"),
            (6, "LOUD " * 400, "a"), (7, words + " #", "a"), (8, words + " #", "b"), (9, "é" * 99 + "AB", "c"), (10, "é" * 98 + "AB", "c")]
    _check(spark, docs, [(1, 1, 0), (2, 1, 1), (6, 0, 1), (7, None, None), (8, 1, None), (99, 1, 1)])


def test_real_texts(spark, small_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "source").collect()]
    labels = [tuple(r) for r in spark.read.parquet(f"{small_dir}/labels.parquet").select("doc_id", "quality", "toxic").collect()]
    _check(spark, docs, labels)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_audit(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []


def test_bits_are_counted_for_any_number_of_words():
    words = np.random.default_rng(1).integers(0, 2**32, 1000, np.uint32)
    for n in (0, 1, 2, 3, 4, 10, 999, 1000):
        assert positional_popcounts(words[:n]).tolist() == [int((words[:n] >> np.uint32(b) & 1).sum()) for b in range(32)]
