"""Operators that replace per-group buffers and global windows, checked by brute force."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelmark.functions import parse_number, round_half_away
from parcelmark.operators.quantiles import approx_group_quantiles, exact_group_quantiles
from parcelmark.sources.tables import with_line_numbers


def test_exact_quantiles_match_numpy_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = [("hot", rng.gauss(0, 1)) for _ in range(3000)]          # a third of all rows and more
    rows += [(f"g{i % 40}", rng.random()) for i in range(2000)]
    rows += [("tie", 1.0)] * 7 + [("one", 3.5), (None, 2.0), ("nul", None)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(5)
    got = {r["g"]: r for r in exact_group_quantiles(df, ["g"], "x", (0.25, 0.5, 0.75), 6).collect()}
    groups = {}
    for g, x in rows:
        if g is not None and x is not None:
            groups.setdefault(g, []).append(x)
    assert set(got) == set(groups)
    for g, xs in groups.items():
        assert got[g]["n"] == len(xs)
        for p, c in ((0.25, "q0_25"), (0.5, "q0_5"), (0.75, "q0_75")):
            assert got[g][c] == pytest.approx(float(np.quantile(xs, p)), abs=1e-12)


def test_approx_quantiles_rank_error_is_small(spark):
    xs = [float(i) for i in range(10000)]
    df = spark.createDataFrame([("a", x) for x in xs], "g string, x double")
    r = approx_group_quantiles(df, ["g"], "x", (0.25, 0.75)).first()
    assert abs(r["q0_25"] - 2499.75) <= 0.001 * 10000 + 1
    assert abs(r["q0_75"] - 7499.25) <= 0.001 * 10000 + 1


def test_line_numbers_follow_file_order_across_files(spark, tmp_path):
    for i, n in enumerate([3, 5, 2]):
        spark.createDataFrame([(f"f{i}", j) for j in range(n)], "f string, j int") \
            .coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
    paths = sorted(str(p) for p in tmp_path.glob("part*/*.parquet"))
    df = with_line_numbers(spark.read.parquet(*paths), "line")
    got = [(r["f"], r["j"]) for r in df.orderBy("line").collect()]
    assert got == [(f"f{i}", j) for i, n in enumerate([3, 5, 2]) for j in range(n)]
    assert [r["line"] for r in df.orderBy("line").collect()] == list(range(1, 11))


def test_parse_number_and_rounding(spark):
    df = spark.createDataFrame([(" 12 ",), (" -  ",), ("1,250",), ("NaN",), ("1e5",), (".5",)], "s string")
    got = [r[0] for r in df.select(parse_number("s")).collect()]
    assert got == [12.0, None, None, None, None, 0.5]
    got = [r[0] for r in df.select(parse_number("s", strip="commas")).collect()]
    assert got[2] == 1250.0
    vals = spark.createDataFrame([(2.5,), (-2.5,), (0.125,), (-0.04,), (None,)], "x double")
    assert [r[0] for r in vals.select(round_half_away("x", 0)).collect()][:2] == [3.0, -3.0]
    assert [r[0] for r in vals.select(round_half_away("x", 2)).collect()] == [2.5, -2.5, 0.13, -0.04, None]
    assert str(vals.select(round_half_away(F.lit(-0.004), 2)).first()[0]) == "0.0"


def test_quantiles_of_many_equal_values(spark):
    df = spark.range(1000).selectExpr("id", "'a' g", "if(id < 100, 1.0D, if(id < 900, 2.0D, 3.0D)) x")
    got = exact_group_quantiles(df, ["g"], "x", (0.05, 0.5, 0.95), 6, ties=["id"]).first()
    assert (got["n"], got["q0_05"], got["q0_5"], got["q0_95"]) == (1000, 1.0, 2.0, 3.0)
