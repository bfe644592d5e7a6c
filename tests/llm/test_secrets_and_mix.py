"""Secrets against plain searches, and how near each source of a mix comes to its target."""

import math
import random
import re
import time
from collections import Counter

from pyspark.sql import functions as F

from parcelmark.llm import mixing, secret_scan


def _entropy(window):
    return -sum(n / len(window) * math.log2(n / len(window)) for n in Counter(window).values())


def test_random_tokens_equal_a_search_of_every_window(spark):
    rng = random.Random(6)  # made-up tokens, no real credentials
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz23456789"
    tokens = ["xy1" * 20 + "".join(rng.choices(letters, k=n)) + "zz9" * m for n, m in ((0, 9), (30, 0), (200, 100), (257, 30), (900, 5))]
    docs = spark.createDataFrame([(i, f"see: {t} end") for i, t in enumerate(tokens)], "doc_id long, text string")
    rule = secret_scan.CLASSES[1]
    for row in secret_scan.secret_spans(docs).collect():
        token = tokens[row["doc_id"]]
        hits = [i for i in range(len(token) - rule.window + 1) if _entropy(token[i:i + rule.window]) >= rule.bits]
        want = [(5 + hits[0], 5 + hits[-1] + rule.window)] if hits else []
        assert [(s["start"], s["end"]) for s in row["secrets"]] == want


def test_time_grows_with_the_length_of_a_token(spark):
    rng = random.Random(7)  # stands for an embedded image
    text = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=40_000))
    started = time.time()
    spans = secret_scan.secret_spans(spark.createDataFrame([(f"data {text}",)], "text string")).first()["secrets"]
    assert [(s["start"], s["end"]) for s in spans] == [(5, 40_005)] and time.time() - started < 60


def _check_targets(rows):
    """No document that a source's last pass leaves out would bring its sum nearer to the target."""
    by_source = {}
    for r in rows:
        by_source.setdefault(r["source"], []).append(r)
    for source, some in by_source.items():
        target, size = some[0]["target"], some[0]["source_size"]
        gap = target - sum(r["takes"] * r["size"] for r in some)
        passes = min(int(target // size), 3) if size else 0
        left_out = [r["size"] for r in some if r["size"] and r["takes"] == passes < 3]
        assert all(r["takes"] <= 3 for r in some) and all(abs(gap - s) >= abs(gap) - 1e-6 for s in left_out), (source, gap)


def test_small_documents_close_the_gap_to_each_target(spark):
    rng = random.Random(8)
    rows = [(i, f"s{i % 4}", rng.choice([3000, 4000, 5000]) if i % 40 < 4 else rng.randint(1, 60)) for i in range(800)]
    rows += [(900, None, 1000), (901, None, 700), (902, "empty", 0), (903, "tiny", 7)]
    _, planned = mixing.plan_mix(spark.createDataFrame(rows, "id long, source string, size long"))
    found = planned.collect()
    _check_targets(found)
    for source in ("s0", "s1", "s2", "s3"):
        mine = [r for r in found if r["source"] == source]
        assert abs(mine[0]["target"] - sum(r["takes"] * r["size"] for r in mine)) <= 1


def test_the_odd_tables_meet_their_targets(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "source", mixing.word_count(F.col("text")).alias("size"))
    _check_targets(mixing.plan_mix(docs)[1].collect())
