"""Repaired prices, price versions, event studies, comparable sales, the repeat-sales index and the dashboard."""

import datetime as dt
import json
import math
import random

import numpy as np
import pytest

from parcelmark import catalog
from parcelmark.plans import publish, resales

DAY = dt.date(2017, 1, 2)
BAR = "ticker string, date date, open double, high double, low double, close double, volume long"


def days(n):
    return [DAY + dt.timedelta(i) for i in range(n)]


SALE = "sale_id long, borough string, neighborhood string, building_class_category string, gross_sqft double, sale_date date, sale_price double"


@pytest.mark.parametrize("k", [1, 5])
def test_comparable_sales_equal_brute_force(spark, k):
    draw = random.Random(k)
    pick = lambda *values: draw.choice(values)
    rows = [(i, "Queens", pick("A", "B", None), pick("01", "02"), float(pick(*range(10, 24))), pick(None, *days(4)), 1000.0 + i) for i in range(500)]
    rows.append((500, "Bronx", "A", "01", 10.0, DAY, 99.0))  # no peers
    asked = {*range(0, 500, 25), 500}
    expected = []
    for s in (r for r in rows if r[0] in asked):
        peers = [r for r in rows if r[0] not in asked and r[1:4] == s[1:4] and None not in s[1:4]]
        apart = lambda r: abs((r[5] - s[5]).days) if r[5] and s[5] else math.inf
        best = sorted(peers, key=lambda r: (abs(r[4] - s[4]), apart(r), r[0]))[:k]
        expected += [(s[0], n, r[0], s[6] / s[4], r[6] / r[4]) for n, r in enumerate(best, 1)] or [(s[0], 0, None, s[6] / s[4], None)]
    ids = spark.createDataFrame([(i,) for i in asked], "sale_id long")
    assert [tuple(r) for r in resales.find_comparable_sales(spark.createDataFrame(rows, SALE), ids, k).collect()] == sorted(expected)


RAW = "borough int, block int, lot int, apartment_number string, sale_price string, sale_date string"


def test_repeat_sales_index_equals_the_whole_regression(spark):
    draw, rows = random.Random(9), []
    for home in range(60):
        for _ in range(draw.choice([1, 2, 3])):
            rows.append((1 + home % 5, home, 1, draw.choice([" a", "A "]), str(draw.randrange(20000, 90000)), f"2017-0{draw.randrange(1, 7)}-0{draw.randrange(1, 9)} 00:00:00"))
    odd = [(1, 900, 1, None, "50000", "2017-08-01 00:00:00"), (1, 900, 1, "", "50000", "2017-08-01 00:00:00"), (1, 900, 1, " ", "60000", "2017-09-01 00:00:00"),
           (9, 1, 1, None, "50000", "2017-10-01 00:00:00"), (1, 1, 1, None, "9999", "2017-10-01 00:00:00"), (1, 1, 1, None, "50000", "2017-02-31 00:00:00")]
    build = lambda rows: {r["month"]: (r["repeat_properties"], r["index"]) for r in resales.repeat_sales_index(spark.createDataFrame(rows, RAW)).collect()}
    got = build([*rows, *rows[:9], *odd])
    assert got.pop("2017-08") == (1, None) and got.pop("2017-09") == (1, None)  # linked with each other only
    known = sorted({(r[1], r[5], float(r[4])) for r in rows})
    months = sorted({r[1][:7] for r in known})
    matrix = np.array([[*(r[1][:7] == m for m in months), *(r[0] == h for h in range(60))] for r in known], float)
    fit = np.linalg.lstsq(matrix, np.log10([r[2] for r in known]), rcond=None)[0]
    sold = [{r[1][:7] for r in known if r[0] == h} for h in range(60)]
    assert list(got) == months
    for i, m in enumerate(months):
        assert got[m] == (sum(m in s and len(s) > 1 for s in sold), pytest.approx(100 * 10 ** (fit[i] - fit[0])))
    assert build([(1, 1, 1, None, "x", None)]) == {}


def test_the_dashboard_document_holds_the_same_points(spark, small_dir, tmp_path):
    for _ in range(2):
        points = catalog.publish_dashboard(spark, small_dir, str(tmp_path)).collect()
    document = json.loads("".join(r[0] for r in spark.read.text(str(tmp_path / "dashboard" / "document")).collect()))
    assert set(document) == set(publish.DATASETS) and all(document.values())
    flat = {(d, p["series"], p["x"], p.get("value")) for d, ps in document.items() for p in ps}
    assert flat == {(r["dataset"], r["series"], r["x"], r["value"]) for r in points} and len(flat) == len(points)
    close = {(r["ticker"], str(r["date"])): r["index"] for r in catalog.basket_rebased_close(spark, small_dir).collect()}
    assert {(r["series"], r["x"]): r["value"] for r in points if r["dataset"] == "reitIndex"} == close
    both = {r["month"]: r["reit_index"] for r in catalog.index_comparison(spark, small_dir).collect()}
    assert all(abs(r["value"] - both[r["x"]]) <= 0.051 for r in points if r["series"] == "reit_index")


def test_demo_data_is_marked(spark, small_dir, tmp_path):
    catalog.load_snapshot(spark, small_dir, str(tmp_path / "s"))
    tables = catalog.SnapshotStore(spark, str(tmp_path / "s")).tables()
    tables["pipeline_meta"] = tables["pipeline_meta"].replace("real", "demo")
    with pytest.warns(UserWarning, match="demo"):
        points = publish.publish_dashboard(tables, str(tmp_path / "d"))
    assert [r["value"] for r in points.where("dataset = 'isDemo'").collect()] == [1.0]
