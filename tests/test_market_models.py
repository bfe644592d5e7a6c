"""The sale price model, lead and lag between markets, and the second opinion on extreme moves."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from parcelmark import __main__ as command
from parcelmark import catalog
from parcelmark.operators.regression import with_least_squares
from parcelmark.plans import analysis, property_sales


def test_least_squares_equal_those_of_the_whole_matrix(spark):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        a, b = rng.choice("xyz"), rng.choice(["p", "q", None])
        b = "only with w" if i % 50 == 0 else b
        a = "w" if i % 50 == 0 else a  # two indicators that are always equal
        rows.append((i, 3 + rng.random(), 1900 + 100 * rng.random(), a, b, rng.gauss(5, 2) + (a == "x") * 3))
    df = spark.createDataFrame([*rows, (300, None, 1.0, "x", "p", 2.0)], "id long, u double, v double, a string, b string, y double")
    got = {r["id"]: r["fit"] for r in with_least_squares(df.repartition(4), "y", ["u", "v"], ["a", "b"], "fit").collect()}
    kinds = [sorted({r[c] for r in rows}, key=str) for c in (3, 4)]
    matrix = np.array([[1, r[1], r[2], *(r[c] == k for c, ks in zip((3, 4), kinds) for k in ks)] for r in rows], float)
    fit = matrix @ np.linalg.lstsq(matrix, np.array([r[5] for r in rows]), rcond=None)[0]
    assert np.allclose([got[i] for i in range(300)], fit, atol=1e-8) and got[300] is None


def test_price_ratios_balance_and_scale_with_prices(spark, small_dir):
    sales = catalog._d(spark, small_dir).pin("sales").sales
    found = property_sales.estimate_sale_values(sales)
    joined = found.join(sales.select("sale_id", "borough", "building_class_category"), "sale_id").withColumn("r", F.log10("price_ratio"))
    for key in ("borough", "building_class_category"):
        assert all(abs(r["s"]) < 1e-6 for r in joined.groupBy(key).agg(F.sum("r").alias("s")).collect())
    once = {r["sale_id"]: r["expected_price"] for r in found.collect()}
    twice = property_sales.estimate_sale_values(sales.withColumn("sale_price", F.col("sale_price") * 2)).collect()
    assert len(once) == len(twice) == sales.where("year_built > 1800").count()
    assert all(abs(r["expected_price"] / once[r["sale_id"]] - 2) < 1e-9 for r in twice)


def test_a_planted_lag_is_found_and_a_missing_month_drops_its_pairs(spark):
    rng = random.Random(1)
    level, closes = 100.0, []
    for i in range(20):  # months from 2017-01 on
        level *= 1 + rng.uniform(-0.1, 0.1)
        closes.append((dt.date(2017 + i // 12, i % 12 + 1, 5), level))
    shifted = [(dt.date(2017 + (i + 2) // 12, (i + 2) % 12 + 1, 9), v * 1000) for i, (_, v) in enumerate(closes)]
    prices = spark.createDataFrame([("QXR", d, c) for d, c in [*closes, closes[0]]], "ticker string, date date, close double")
    sales = spark.createDataFrame([(d, p, 1000.0) for d, p in shifted], "sale_date date, sale_price double, gross_sqft double")
    lags = {r["lag"]: r for r in analysis.market_lead_lag(prices, sales).collect()}
    assert [*lags] == [-3, -2, -1, 0, 1, 2, 3]
    assert lags[2]["correlation"] == 1.0 and lags[2]["months"] == 19 and lags[0]["months"] == 17
    assert all(abs(lags[k]["correlation"]) < 0.9 for k in lags if k != 2)
    gap = analysis.market_lead_lag(prices, sales.where("sale_date <> date'2017-08-09'")).collect()
    assert {r["lag"]: r["months"] for r in gap}[2] == 17
    empty = analysis.market_lead_lag(prices, sales.where("false")).collect()
    assert [(r["months"], r["correlation"]) for r in empty] == [(0, None)] * 7


def test_the_command_fails_when_a_check_fails_and_only_then(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command, "get_session", lambda master: spark)
    assert command.main(["run_quality_suite", small_dir, "--store", str(tmp_path / "s")]) == 1
    result = spark.read.parquet(str(tmp_path / "s" / "history" / "dq_results"))
    assert result.where("status = 'FAIL'").count() > 0
    clean = result.where("status <> 'FAIL'")
    monkeypatch.setattr(catalog, "_saved_run", lambda *a: type("Run", (), {"results": clean.withColumn("run_id", F.lit(1))}))
    assert command.main(["run_quality_suite", small_dir]) == 0
    assert command.main(["latest_close", small_dir]) == 0
