"""Each rebuilt run scores as the quality suite does on the raw rows known by that day."""

from pyspark.sql import functions as F

from parcelmark import catalog
from parcelmark.sources.store import QualityHistory

SCORES = ["check_id", "rows_checked", "rows_failed", "pass_rate", "status"]


def _scores(df):
    return sorted(tuple(r) for r in df.select(*SCORES).collect())


def test_rebuilt_runs_equal_runs_on_the_rows_of_their_day(spark, small_dir, tmp_path):
    rebuilt = catalog.quality_history_backfill(spark, small_dir, str(tmp_path / "store"))
    assert rebuilt.count() == 12 * 16
    assert [str(r[0]) for r in rebuilt.select("as_of").distinct().orderBy("as_of").collect()][::11] == ["2016-09-30", "2017-08-31"]
    for run, day in ((4, "2016-12-31"), (12, "2017-08-31")):
        folder = str(tmp_path / day)
        for table, kept in (("issuers", "true"), ("price_bars", f"bar_date <= '{day}'"),
                            ("rolling_sales", f"coalesce(try_to_date(substr(sale_date, 1, 10)) <= '{day}', true)")):
            spark.read.parquet(f"{small_dir}/{table}.parquet").where(kept).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
        assert _scores(rebuilt.where(F.col("run_id") == run)) == _scores(catalog.run_quality_suite(spark, folder))
    history = QualityHistory(spark, str(tmp_path / "store" / "history"))
    counted = history.exceptions().groupBy("run_id", "check_id").count()
    assert {(r["run_id"], r["check_id"], r["count"]) for r in counted.collect()} == {
        (r["run_id"], r["check_id"], r["rows_failed"]) for r in rebuilt.where("rows_failed > 0").collect()}
    assert history.runs().count() == 12 and history.next_run_id() == 13
