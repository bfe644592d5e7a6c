"""Write jobs: atomic stores, guardrails, the quality history and the gate."""

import pytest
from pyspark.sql import functions as F

from parcelmark import catalog
from parcelmark.operators import checks, scoring
from parcelmark.plans import ingest
from parcelmark.plans.derived import Derived
from parcelmark.sources.store import QualityHistory, SnapshotStore


def test_snapshot_publish_replaces_whole_snapshot(spark, small_dir, tmp_path):
    d = Derived(spark, small_dir)
    store = SnapshotStore(spark, str(tmp_path / "snap"))
    assert store.current_load() is None
    counts = {r["table_name"]: r["rows"] for r in ingest.load_snapshot(
        store, d.companies, d.prices, d.returns, d.sales, d.lineage).collect()}
    assert counts["daily_prices"] == d.prices.count()
    assert counts["nyc_property_sales"] == d.sales.count()
    assert counts["pipeline_meta"] == d.lineage.count() + 1
    second = store.publish(d.snapshot())
    assert second == 2 and store.current_load() == 2
    meta = {r["key"]: r["value"] for r in store.table("pipeline_meta").collect()}
    assert meta["data_source"] == "real"
    assert store.table("daily_prices").columns == ["ticker", "date", "open", "high", "low", "close", "volume"]


def test_exception_samples_from_stored_history(spark, small_dir, tmp_path):
    d = Derived(spark, small_dir)
    history = QualityHistory(spark, str(tmp_path / "hist"))
    snap = d.snapshot()
    scoring.save_run(history, checks.standard_checks(snap), snap["pipeline_meta"])
    samples = scoring.exception_samples(history.results(), history.exceptions(), history.runs()).collect()
    by_check = {}
    for r in samples:
        by_check.setdefault(r["check_id"], []).append(r)
    assert all(len(v) <= 5 for v in by_check.values())
    z = [r for r in samples if r["check_id"] == "prices.return_outliers"]
    if z:
        flags = checks.return_outlier_rows(d.returns).select(F.abs("robust_z").alias("a")) \
            .orderBy(F.desc("a")).limit(len(z)).collect()
        assert [abs(float(r["value"].split("z=")[1].rstrip(")"))) for r in sorted(z, key=lambda r: r["sample_no"])] \
            == pytest.approx([round(abs(f["a"]), 1) for f in flags], abs=0.051)


def test_nightly_chain_gates_on_failures(spark, small_dir):
    rows = catalog.nightly_refresh(spark, small_dir).collect()
    assert len(rows) == 16
    failing = [r for r in rows if r["status"] == "FAIL"]
    assert {r["gate"] for r in rows} == {"failed" if failing else "passed"}


def test_results_unchanged_by_repartition(spark, small_dir):
    d = Derived(spark, small_dir)
    base = sorted(checks.check_psf_outliers(d.sales).exceptions.collect())
    shuffled = sorted(checks.check_psf_outliers(d.sales.repartition(7, "lot")).exceptions.collect())
    assert base == shuffled


def test_sales_ingest_lineage_from_one_pass_matches_recount(spark, mid_dir, tmp_path):
    d = Derived(spark, mid_dir)
    stored, lineage = ingest.ingest_property_sales(d.raw.numbered_sales, str(tmp_path / "sales"))
    assert sorted(tuple(r) for r in lineage.collect()) == sorted(tuple(r) for r in d.lineage.collect())
    assert stored.count() == d.sales.count()
