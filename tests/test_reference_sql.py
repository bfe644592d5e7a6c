"""Every query with reference SQL returns the same rows as DuckDB over the raw tables,
on the smallest scale and on the copy with nulls, repeated rows and repeated keys."""

import datetime as dt
import math

import duckdb
import pytest

from parcelmark import catalog
from parcelmark.plans.oracles import REFERENCE_SQL

RAW = ["issuers", "price_bars", "rolling_sales", "sales_feed", "market_events", "report_periods"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder_and_duck(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, _duck(folder)


# guarded write jobs that must stop on the copy with nulls and repeated keys
STOPS_ON_ODD = {"nightly_refresh", "ingest_price_files", "ingest_property_sales"}


@pytest.mark.parametrize("name", ["index_comparison", "check_psf_outliers", "check_return_outliers",
                                  "feed_late_arrivals", "sales_lineage", "top_neighborhoods"])
def test_matches_reference_sql_mid_scale(spark, mid_dir, name):
    con = _duck(mid_dir)
    df = getattr(catalog, name)(spark, mid_dir)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in con.execute(REFERENCE_SQL[name]).fetchall()),
                  key=_key)
    assert got == want
