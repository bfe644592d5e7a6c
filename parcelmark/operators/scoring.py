"""Scoring check outcomes, saving runs, the quality gate and run readers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelmark import schemas
from parcelmark.errors import QualityGateError
from parcelmark.operators.checks import RETURN_OUTLIERS, CheckOutcome, CheckSpec, row_exceptions
from parcelmark.sources.store import QualityHistory


def spec_frame(spark: SparkSession, specs: Sequence[CheckSpec]) -> DataFrame:
    rows = [(s.check_id, s.table_name, s.dimension, s.severity, s.description, float(s.threshold))
            for s in specs]
    return spark.createDataFrame(rows, "check_id string, table_name string, dimension string, "
                                       "severity string, description string, threshold double")


def pass_rate(checked: Column, failed: Column) -> Column:
    """``1 - failed / checked``, and 0 when nothing was checked."""
    return F.when(checked == 0, F.lit(0.0)).otherwise(F.lit(1.0) - failed / checked)


def status(rate: Column, threshold: Column, severity: Column) -> Column:
    """PASS at or above the threshold, else FAIL when critical, else WARN."""
    return (F.when(rate >= threshold, F.lit("PASS"))
            .when(severity == "critical", F.lit("FAIL")).otherwise(F.lit("WARN")))


def _by_table(outcomes: Iterable[CheckOutcome]) -> list[list[CheckOutcome]]:
    """Checks of all rows of one table, together."""
    tables: dict[int, list[CheckOutcome]] = {}
    for o in outcomes:
        tables.setdefault(id(o.rows_of), []).append(o)
    return list(tables.values())


def tagged_exceptions(outcomes: Sequence[CheckOutcome]) -> DataFrame:
    """``check_id`` and the exception rows of all checks; row checks of one table share a scan."""
    frames = [row_exceptions(some[0].rows_of, some) for some in _by_table(o for o in outcomes if o.rule)]
    frames += [o.exceptions.select(F.lit(o.spec.check_id).alias("check_id"), "record_key",
                                   "value", "order_value") for o in outcomes if not o.rule]
    return reduce(DataFrame.unionByName, frames)


def populations(outcomes: Sequence[CheckOutcome]) -> DataFrame:
    """``check_id, rows_checked``; a table whose every row counts is counted once for all its checks."""
    counts = [(some[0].population, some) for some in _by_table(o for o in outcomes if o.rows_of is not None)]
    counts += [(o.population, [o]) for o in outcomes if o.rows_of is None]
    frames = [n.select(F.explode(F.array(*[F.lit(o.spec.check_id) for o in some])).alias("check_id"), F.col("n").cast("long").alias("rows_checked"))
              for n, some in counts]
    return reduce(DataFrame.unionByName, frames)


def score_runs(specs: DataFrame, checked: DataFrame, exceptions: DataFrame, runs: int) -> DataFrame:
    """Results rows of runs 1 to ``runs``: specs with population and exception counts, pass rate and status.

    ``checked`` is ``(run_id, check_id, rows_checked)``; ``exceptions`` carries
    ``run_id, check_id``. Failed counts are one grouped count, so exception rows are
    never brought together beyond their partial counts.
    """
    key = ["run_id", "check_id"]
    failed = exceptions.groupBy(*key).agg(F.count(F.lit(1)).alias("rows_failed"))
    every = specs.withColumn("run_id", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(runs).cast("long"))))
    joined = (every.join(checked, key, "left").join(failed, key, "left")
              .withColumn("rows_checked", F.coalesce("rows_checked", F.lit(0)).cast("long"))
              .withColumn("rows_failed", F.coalesce("rows_failed", F.lit(0)).cast("long")))
    rate = pass_rate(F.col("rows_checked"), F.col("rows_failed"))
    return joined.select(
        "run_id", "check_id", "table_name", "dimension",
        "severity", "description", "rows_checked", "rows_failed", rate.alias("pass_rate"),
        "threshold", status(rate, F.col("threshold"), F.col("severity")).alias("status"))


def score(run_id: int, specs: DataFrame, checked: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Results rows of one run, from ``(check_id, rows_checked)`` and exceptions with a ``check_id``."""
    one = F.lit(1).cast("long")
    results = score_runs(specs, checked.withColumn("run_id", one), exceptions.select("check_id", one.alias("run_id")), 1)
    return results.withColumn("run_id", F.lit(run_id).cast("long"))


def run_summary(results: DataFrame, run_at: datetime, data_source: Column) -> DataFrame:
    """One ``dq_runs`` row from a run's results."""
    return results.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("long").alias("checks_run"),
        F.count_if(F.col("status") == "PASS").cast("long").alias("checks_passed"),
        F.count_if(F.col("status") == "WARN").cast("long").alias("checks_warned"),
        F.count_if(F.col("status") == "FAIL").cast("long").alias("checks_failed"),
    ).select("run_id", F.lit(run_at).cast("timestamp").alias("run_at"),
             data_source.alias("data_source"), "checks_run", "checks_passed", "checks_warned",
             "checks_failed")


def data_source_of(meta: DataFrame | None) -> Column:
    if meta is None:
        return F.lit("unknown")
    src = meta.where(F.col("key") == "data_source").select(F.max("value")).scalar()
    return F.coalesce(src, F.lit("unknown"))


@dataclass
class QualityRun:
    """One run's three tables; in memory (lazy) or read back from a history."""
    run_id: int
    runs: DataFrame
    results: DataFrame
    exceptions: DataFrame

    @property
    def id_frame(self) -> DataFrame:
        """The run's id as a one-row table, for readers of the latest run: it needs no check to be evaluated."""
        return self.runs.sparkSession.range(1).select(F.lit(self.run_id).cast("long").alias("run_id"))


def evaluate(spark: SparkSession, checks: Sequence[Callable[[], CheckOutcome]],
             meta: DataFrame | None = None, run_id: int = 1,
             run_at: datetime | None = None) -> QualityRun:
    """Score checks lazily, without storing anything: a run as a history would hold it."""
    run_at = run_at or datetime.now(timezone.utc)
    outcomes = [make() for make in checks]
    specs = spec_frame(spark, [o.spec for o in outcomes])
    exc = tagged_exceptions(outcomes)
    results = score(run_id, specs, populations(outcomes), exc)
    runs = run_summary(results, run_at, data_source_of(meta))
    return QualityRun(run_id, runs, results,
                      exc.select(F.lit(run_id).cast("long").alias("run_id"), "*"))


def save_run(history: QualityHistory, checks: Sequence[Callable[[], CheckOutcome]],
             meta: DataFrame | None = None, run_at: datetime | None = None) -> QualityRun:
    """Run, score and append one run to ``history``: all of it or nothing visible.

    Exceptions are written first and counted from storage, so each check's
    logic runs once; the ``dq_runs`` row is written last. Exceptions are not
    shuffled by check before the write: each task writes its own file per
    check, so a check with very many exceptions is spread over all tasks.
    """
    spark = history.spark
    run_at = run_at or datetime.now(timezone.utc)
    run_id = history.next_run_id()
    outcomes = [make() for make in checks]
    specs = spec_frame(spark, [o.spec for o in outcomes])
    exc_path = f"{history.root}/dq_exceptions/run_id={run_id}"
    (schemas.conform(tagged_exceptions(outcomes).withColumn("run_id", F.lit(run_id)),
                     schemas.DQ_EXCEPTIONS).drop("run_id")
     .write.mode("overwrite").partitionBy("check_id").parquet(exc_path))
    declared = StructType([f for f in schemas.DQ_EXCEPTIONS if f.name != "run_id"])  # a clean run writes no files to infer it from
    stored_exc = spark.read.schema(declared).parquet(exc_path)
    results = score(run_id, specs, populations(outcomes), stored_exc)
    res_path = f"{history.root}/dq_results/run_id={run_id}"
    schemas.conform(results, schemas.DQ_RESULTS).drop("run_id").write.mode("overwrite").parquet(res_path)
    stored_res = spark.read.parquet(res_path).withColumn("run_id", F.lit(run_id).cast("long"))
    runs = run_summary(stored_res, run_at, data_source_of(meta))
    (schemas.conform(runs, schemas.DQ_RUNS).drop("run_id").coalesce(1)
     .write.mode("overwrite").parquet(f"{history.root}/dq_runs/run_id={run_id}"))
    return QualityRun(run_id, latest(history.runs()), latest(history.results()),
                      latest(history.exceptions()))


def quality_gate(results: DataFrame) -> list[str]:
    """Fail when any result is FAIL; WARN never fails. Returns the failed check ids."""
    rows = results.where(F.col("status") == "FAIL").select("run_id", "check_id") \
        .orderBy("check_id").collect()
    if rows:
        raise QualityGateError([r["check_id"] for r in rows], rows[0]["run_id"])
    return []


# ---------------------------------------------------------------- readers

def latest(df: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Rows of the latest run: the largest ``run_id`` of ``runs`` (or of ``df``)."""
    src = runs if runs is not None else df
    newest = src.select(F.max("run_id")).scalar()
    return df.where(F.col("run_id") == newest)


def latest_flags(exceptions: DataFrame, runs: DataFrame, check_id: str) -> DataFrame:
    """Exception rows of one check in the latest run."""
    return latest(exceptions.where(F.col("check_id") == check_id), runs)


def exception_samples(results: DataFrame, exceptions: DataFrame, runs: DataFrame,
                      n: int = 5) -> DataFrame:
    """First ``n`` exceptions of each check that flagged anything in the latest run.

    Return outliers come most extreme first; other checks by record key, then
    value. ``row_number() <= n`` lets Spark keep only ``n`` rows per check in
    each task before the shuffle, so a check with many exceptions is never
    gathered in one place.
    """
    res = latest(results, runs).where(F.col("rows_failed") > 0).select("check_id", "rows_failed")
    exc = latest(exceptions, runs)
    order = [F.when(F.col("check_id") == RETURN_OUTLIERS.check_id, F.col("order_value"))
             .desc_nulls_last(), F.col("record_key").asc_nulls_last(), F.col("value").asc_nulls_last()]
    w = Window.partitionBy("check_id").orderBy(*order)
    top = exc.withColumn("sample_no", F.row_number().over(w)).where(F.col("sample_no") <= n)
    return (top.join(F.broadcast(res), "check_id")
            .select("check_id", F.col("sample_no").cast("int"), "rows_failed", "record_key", "value"))


def analysis_ready(sales: DataFrame, exceptions: DataFrame, runs: DataFrame,
                   check_id: str = "sales.price_per_sqft_outliers") -> DataFrame:
    """Sales without the latest run's flags of ``check_id``; every row when there is no run."""
    flags = latest_flags(exceptions, runs, check_id).select(F.col("record_key").alias("_k"))
    return sales.join(flags, sales["sale_id"].cast("string") == F.col("_k"), "left_anti")
