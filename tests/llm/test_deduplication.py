"""Duplicate searches against brute force on small made-up texts."""

import hashlib
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from parcelmark.llm import embedding_join, exact_dedup, line_dedup, passage_dedup, weighted_minhash
from parcelmark.llm.groups import connected_groups
from parcelmark.session import shared_root


def prose(seed, words):
    draw = random.Random(seed)
    return [f"w{draw.randrange(5000)}" for _ in range(words)]


BASE = prose(1, 200)
TEXTS = [" ".join(BASE), " ".join(BASE), "  ".join(BASE), " ".join(BASE[:100] + ["new"] + BASE[101:]), None, "", " ", "one",
         " ".join(prose(2, 90) + BASE[20:90]), " ".join(prose(3, 60)), "é" * 200_000, "é" * 199_999 + "e", " ".join(["again"] * 500)]


def test_exact_groups(texts):
    found = {r["id"]: r for r in exact_dedup.duplicate_groups(texts(TEXTS)).collect()}
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in TEXTS]
    for i, t in enumerate(plain):
        assert (found[i]["keep_id"], found[i]["group_size"]) == (plain.index(t), plain.count(t))
        assert found[i]["sha256"] == hashlib.sha256(t.encode()).hexdigest()


def test_equal_fingerprints_of_unequal_texts_are_told_apart(texts, monkeypatch):
    monkeypatch.setattr(exact_dedup, "fingerprints", lambda docs, *_: docs.selectExpr(
        "doc_id id", "1L bytes", "0L hash_0", "0L hash_1", "'' sha256"))
    found = exact_dedup.duplicate_groups(texts(["a", "b", "a", "c", "b"])).orderBy("id").collect()
    assert [(r["keep_id"], r["group_size"]) for r in found] == [(0, 2), (1, 2), (0, 2), (3, 1), (1, 2)]


def test_repeated_passages(texts):
    found = {r["id"]: r for r in passage_dedup.without_repeats(texts(TEXTS)).collect()}
    earlier = set()
    for i, t in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = [tuple(words[k:k + 50]) for k in range(len(words) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in earlier for j in range(50)}
        earlier |= set(windows)
        assert found[i]["kept_text"] == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(words), len(gone))


def test_near_copies_share_a_group_and_others_do_not(texts):
    found = {r["id"]: r["group_id"] for r in weighted_minhash.near_duplicates(texts(TEXTS)).collect()}
    assert found == {i: 0 if i < 4 else i for i in range(len(TEXTS))}


def test_texts_around_one_passage_are_told_apart(texts):
    own = [prose(100 + i, 12) for i in range(60)]
    rows = [" ".join(BASE[:60] + words) for words in own] + [" ".join(BASE[:60] + words[:-1] + ["new"]) for words in own[:20]]
    found = {r["id"]: r["group_id"] for r in weighted_minhash.near_duplicates(texts(rows)).collect()}
    assert found == {i: i % 60 for i in range(80)}


@pytest.mark.parametrize("cell", [1 << 19, 500])
def test_groups_of_one_bucket_equal_brute_force(texts, monkeypatch, cell):
    monkeypatch.setattr(weighted_minhash, "CELL_SHINGLES", cell)  # the small one cuts buckets into blocks
    draw = random.Random(4)
    rows = [list(BASE[:80]) for _ in range(60)]
    for i, words in enumerate(rows[1:]):  # chains of texts that drift away from the first
        words[:] = rows[i // 2]
        words[draw.randrange(80)] = f"new{i}"
    rows = [" ".join(words) for words in rows]
    bags = [Counter(tuple(t.split()[k:k + 5]) for k in range(76)) for t in rows]
    group = list(range(60))
    for _ in rows:
        group = [min(group[j] for j in range(60) if (bags[i] & bags[j]).total() >= 0.8 * (bags[i] | bags[j]).total()) for i in range(60)]
    assert {r["id"]: r["group_id"] for r in weighted_minhash.near_duplicates(texts(rows)).collect()} == dict(enumerate(group))


def test_edit_distances():
    draw = random.Random(6)
    for _ in range(300):
        a, b = ("".join(draw.choices("abcd", k=draw.randrange(12))) for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        assert line_dedup.edit_distance(a, b) == row[-1]


def test_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(5)
    shared = draw.integers(0, 1 << 44, 300, dtype=np.uint64)
    one, two = draw.integers(1, 6, 300), draw.integers(1, 6, 300)
    pairs = 40
    hashes = np.concatenate([shared + np.uint64(k) for k in range(pairs) for _ in range(2)])
    rows = weighted_minhash.bag_minhash(np.repeat(np.arange(2 * pairs), 300), hashes, np.tile(np.r_[one, two], pairs), 2 * pairs)
    expected = np.minimum(one, two).sum() / np.maximum(one, two).sum()
    assert abs((rows[::2] == rows[1::2]).mean() - expected) < 0.04


def test_one_occurrence_of_similar_lines_stays(texts):
    line = " ".join(prose(7, 120))
    close = line.replace(line.split()[50], "other")
    rows = [f"{line}\nshort line", f"{line.upper()}!\nshort line", f"own words of this text alone\n{close}", None, "", line]
    found = {r["id"]: (r["text"], r["n_removed"]) for r in line_dedup.without_repeated_lines(texts(rows)).collect()}
    assert found[0] == (rows[0], 0) and found[1] == ("", 2) and found[5] == ("", 1)
    assert found[3] == (None, 0) and found[4] == ("", 0)
    assert found[2][0].startswith("own words of this text alone")


def test_short_lines_and_lines_without_spaces_repeat_too(texts):
    chinese = "春眠不觉晓处处闻啼鸟夜来风雨声花落知多少"
    rows = ["All rights reserved.\n\n* * *\nhindi कि", f"all rights reserved\n\n* * *\n* *\n\u00a0\nhindi की\n{chinese}", f"\u00a0\n{chinese}", chinese.replace("风", "雷")]
    found = {r["id"]: (r["text"], r["n_removed"]) for r in line_dedup.without_repeated_lines(texts(rows)).collect()}
    assert found == {0: (rows[0], 0), 1: (f"\n* *\n\u00a0\nhindi की\n{chinese}", 2), 2: ("\u00a0", 1), 3: ("", 1)}


def test_line_search_leaves_no_tables_behind(spark, texts):
    rows = ["\n".join(" ".join(prose(100 * i + k, 40)) for k in range(20)) for i in range(100)]
    root = Path(shared_root(spark).removeprefix("file:"))
    size = lambda: sum(f.stat().st_size for f in root.rglob("*") if f.is_file())
    before = size()
    found = line_dedup.without_repeated_lines(texts([*rows, rows[0]])).collect()
    assert {r["id"]: r["n_removed"] for r in found if r["n_removed"]} == {100: 20}
    assert size() - before < sum(map(len, rows)) / 5


@pytest.mark.parametrize("paired", [2, 64])
def test_buckets_of_any_size_give_the_same_groups(texts, monkeypatch, paired):
    monkeypatch.setattr(line_dedup, "PAIRED_LINES", paired)
    rows = []
    for i in range(8):
        line = prose(i, 30)
        line[10:13] = "these words repeat".split()
        rows += [" ".join(line), " ".join([*line[:-2], f"new{i}", "end"])]
    found = {r["id"]: r["n_removed"] for r in line_dedup.without_repeated_lines(texts(rows)).collect()}
    assert found == {i: i % 2 for i in range(16)}


@pytest.mark.parametrize("words", [10, 20, 50])
def test_lines_that_differ_in_a_fifth_of_their_words_are_found(texts, words):
    draw, rows = random.Random(words), []
    for i in range(200):
        line = prose(1000 * words + i, words)
        rows.append(" ".join(line))
        for k in draw.sample(range(words), words // 5):
            line[k] = f"new{k}"
        rows.append(" ".join(line))
    found = {r["id"]: r["n_removed"] for r in line_dedup.without_repeated_lines(texts(rows)).collect()}
    assert sum(found[i] for i in range(0, 400, 2)) == 0
    assert sum(found[i] for i in range(1, 400, 2)) >= 190


@pytest.mark.parametrize("rows", [0, 400])
def test_vector_links(spark, rows, monkeypatch):
    monkeypatch.setattr(embedding_join, "BLOCK_ROWS", 64)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(40, 12))
    data = [(i, (centres[i % 40] + draw.normal(size=12) * 0.25).tolist()) for i in range(rows)]
    odd = [(1000, None), (1001, [0.0] * 12), (1002, [float("nan")] * 12), (1003, [None] * 12), (1004, [])]
    df = spark.createDataFrame(data + odd, "v long, e array<double>")
    found = {r["id"]: (r["n_links"], r["group_id"]) for r in embedding_join.similar_vectors(df, "v", "e").collect()}
    x = np.array([v for _, v in data]).reshape(rows, 12)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    group = np.arange(rows)
    for _ in range(rows and 50):
        group = np.where(near, group, rows).min(1)
    assert found == {**{i: (near[i].sum() - 1, group[i]) for i in range(rows)}, **{i: (0, i) for i, _ in odd}}


def test_short_vectors_and_mixed_lengths(spark, monkeypatch):
    monkeypatch.setattr(embedding_join, "BLOCK_ROWS", 16)
    monkeypatch.setattr(embedding_join, "SIDE_BYTES", 16 * 3 * 8 * 2)  # two blocks a side
    draw = np.random.default_rng(8)
    data = [(i, draw.normal(size=3).tolist()) for i in range(150)] + [(200, [1.0]), (201, [2.0]), (202, [-1.0]), (203, [1.0, 0.0])]
    found = {r["id"]: (r["n_links"], r["group_id"]) for r in embedding_join.similar_vectors(spark.createDataFrame(data, "v long, e array<double>"), "v", "e").collect()}
    x = np.array([v for _, v in data[:150]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    group = np.arange(150)
    for _ in range(150):
        group = np.where(near, group, 150).min(1)
    odd = {200: (1, 200), 201: (1, 200), 202: (0, 202), 203: (0, 203)}
    assert found == {**{i: (near[i].sum() - 1, group[i]) for i in range(150)}, **odd}


def test_long_chains_are_one_group(spark):
    links = spark.range(1, 60).selectExpr("id a", "id + 1 b").union(spark.createDataFrame([(100, 90), (5, 5)], "a long, b long"))
    found = {r["id"]: r["group_id"] for r in connected_groups(links).collect()}
    assert found == {**dict.fromkeys(range(1, 61), 1), 90: 90, 100: 90}
