"""Parquet stores with all-or-nothing publication.

Plain Parquet has no transactions, so each store writes new data into a new
folder and publishes it by appending a marker row last. Readers follow only
published markers, so they see either the old or the new tables, never a
mix. One writer per store is assumed when numbering loads and runs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelmark import schemas
from parcelmark.schemas import ddl


def path_exists(spark: SparkSession, path: str) -> bool | None:
    """Whether ``path`` exists, asked of the Hadoop file system that holds it.

    Returns None where the JVM is not reachable from Python (Spark Connect).
    """
    jvm = getattr(spark.sparkContext, "_jvm", None)
    if jvm is None:
        return None
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet dataset with a declared schema; empty if it does not exist."""
    if path_exists(spark, path) is False:
        return spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def _max_id(df: DataFrame, column: str) -> int:
    row = df.agg(F.max(column)).first()
    return int(row[0]) if row and row[0] is not None else 0


LOADS_SCHEMA = ddl("load_id long, published_at timestamp")


class SnapshotStore:
    """Whole-snapshot replacement of the core tables under ``root``."""

    ORDER = ("companies", "daily_prices", "daily_returns", "nyc_property_sales", "pipeline_meta")
    # rows are sorted within each written file so Parquet row-group statistics
    # let readers skip data on ticker, date and sale-date filters
    CLUSTER = {"daily_prices": ("ticker", "date"), "daily_returns": ("ticker", "date"),
               "nyc_property_sales": ("sale_date", "borough")}

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _loads(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/_published", LOADS_SCHEMA)

    def current_load(self) -> int | None:
        n = _max_id(self._loads(), "load_id")
        return n or None

    def publish(self, tables: Mapping[str, DataFrame]) -> int:
        """Write every table of a new load, then publish the load's marker."""
        missing = [t for t in self.ORDER if t not in tables]
        if missing:
            raise ValueError(f"snapshot lacks tables: {missing}")
        load_id = (self.current_load() or 0) + 1
        base = f"{self.root}/loads/load_id={load_id}"
        for name in self.ORDER:  # pipeline_meta is written last
            frame = schemas.conform(tables[name], schemas.SNAPSHOT_TABLES[name])
            if name in self.CLUSTER:
                frame = frame.sortWithinPartitions(*self.CLUSTER[name])
            frame.write.mode("overwrite").parquet(f"{base}/{name}")
        marker = self.spark.createDataFrame([(load_id,)], "load_id long").select(
            "load_id", F.current_timestamp().alias("published_at"))
        marker.coalesce(1).write.mode("append").parquet(f"{self.root}/_published")
        return load_id

    def table(self, name: str, load_id: int | None = None) -> DataFrame:
        load_id = load_id or self.current_load()
        schema = schemas.SNAPSHOT_TABLES[name]
        if load_id is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/loads/load_id={load_id}/{name}")

    def tables(self, load_id: int | None = None) -> dict[str, DataFrame]:
        load_id = load_id or self.current_load()
        return {name: self.table(name, load_id) for name in self.ORDER}


class QualityHistory:
    """Append-only quality history: runs, results and exceptions by ``run_id``.

    A run's results and exceptions are written first, each into its own
    ``run_id=`` folder; its ``dq_runs`` row is written last and is what makes
    the run visible. A run that died halfway is invisible and its folders are
    replaced by the next run, which takes the same id.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def runs(self) -> DataFrame:
        return read_or_empty(self.spark, self._path("dq_runs"), schemas.DQ_RUNS)

    def _committed(self, df: DataFrame) -> DataFrame:
        return df.join(self.runs().select("run_id"), "run_id", "left_semi")

    def results(self) -> DataFrame:
        df = read_or_empty(self.spark, self._path("dq_results"), schemas.DQ_RESULTS)
        return self._committed(df).select(schemas.DQ_RESULTS.fieldNames())

    def exceptions(self) -> DataFrame:
        df = read_or_empty(self.spark, self._path("dq_exceptions"), schemas.DQ_EXCEPTIONS)
        return self._committed(df).select(schemas.DQ_EXCEPTIONS.fieldNames())

    def next_run_id(self) -> int:
        return _max_id(self.runs(), "run_id") + 1

    def append(self, runs: DataFrame, results: DataFrame, exceptions: DataFrame) -> None:
        """Append any number of runs at once, by their ``run_id``; ``dq_runs`` is written last, as the commit."""
        for table, frame, schema, parts in (("dq_exceptions", exceptions, schemas.DQ_EXCEPTIONS, ["run_id", "check_id"]),
                                            ("dq_results", results, schemas.DQ_RESULTS, ["run_id"]), ("dq_runs", runs, schemas.DQ_RUNS, ["run_id"])):
            # only the folders of these runs are replaced
            (schemas.conform(frame, schema).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*parts).parquet(self._path(table)))
