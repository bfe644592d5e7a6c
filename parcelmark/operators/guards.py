"""Rules that a table must meet before a job writes it.

A table's rules are declared together and measured together, in one aggregate
over the table: rows, missing values and surplus copies of a key. The
``expect_*`` functions are rules of one kind. Reports that a reader may want
whatever their outcome are DataFrames.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from parcelmark.errors import DataQualityError

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableRules:
    """What a table promises: enough rows, filled columns, a key and numeric columns."""

    table: str = "table"
    rows: int = 0
    filled: Sequence[str] = ()
    key: Sequence[str] = ()
    numbers: Sequence[str] = ()

    def faults_of_schema(self, df: DataFrame) -> list[str]:
        numeric = {f.name for f in df.schema if isinstance(f.dataType, NumericType)}
        wanted = dict.fromkeys([*self.filled, *self.key, *self.numbers])
        absent = [c for c in wanted if c not in df.columns]
        return [f"no column {c}" for c in absent] + [
            f"{c} holds no numbers" for c in self.numbers if c not in numeric and c not in absent]

    def enforce(self, df: DataFrame) -> int:
        """Measure ``df`` once; raise :class:`DataQualityError` naming every broken rule. Returns its rows."""
        faults = self.faults_of_schema(df)
        if faults:
            raise DataQualityError(f"{self.table}: {'; '.join(faults)}")
        measures = [F.count(F.lit(1)).alias("rows")]
        measures += [F.count_if(F.col(c).isNull()).alias(f"empty {c}") for c in self.filled]
        if self.key:
            measures.append(F.count_distinct(F.struct(*self.key)).alias("keys"))
        found = df.agg(*measures).first().asDict()
        if found["rows"] < self.rows:
            faults.append(f"{found['rows']} of at least {self.rows} rows")
        faults += [f"{c} is empty in {found[f'empty {c}']} rows" for c in self.filled if found[f"empty {c}"]]
        if self.key and found["keys"] < found["rows"]:
            some = [tuple(r)[:-1] for r in repeated_keys(df, self.key).limit(3).collect()]
            faults.append(f"{found['rows'] - found['keys']} rows repeat a key of {', '.join(self.key)}, such as {some}")
        if faults:
            raise DataQualityError(f"{self.table}: {'; '.join(faults)}")
        return found["rows"]


def expect_rows(df: DataFrame, min_rows: int = 1, label: str = "table") -> int:
    return TableRules(label, rows=min_rows).enforce(df)


def expect_no_nulls(df: DataFrame, cols: Sequence[str], label: str = "table") -> None:
    TableRules(label, filled=cols).enforce(df)


def expect_unique(df: DataFrame, cols: Sequence[str], label: str = "table") -> None:
    TableRules(label, key=cols).enforce(df)


def expect_numeric(df: DataFrame, cols: Sequence[str], label: str = "table") -> None:
    """Reads only the schema."""
    faults = TableRules(label, numbers=cols).faults_of_schema(df)
    if faults:
        raise DataQualityError(f"{label}: {'; '.join(faults)}")


def expect_fk(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, label: str = "table") -> None:
    """Every value of the child column needs a row of the parent."""
    orphans = keys_without_rows(child.select(F.col(child_col).alias("value")), parent.select(F.col(parent_col).alias("value")), "value")
    first = [str(r["value"]) for r in orphans.orderBy("value").limit(10).collect()]
    if first:
        raise DataQualityError(f"{label}: {orphans.count()} values of {child_col} have no parent row, such as {', '.join(first)}")


def reconcile_counts(before: int, after: int, label: str = "step", allow_drop: bool = True) -> int:
    """Rows that a step dropped. Steps never add rows, and some may not drop any."""
    if not (after == before or (allow_drop and after < before)):
        raise DataQualityError(f"{label}: {before} rows became {after}")
    log.info("%s", {"step": label, "rows_in": before, "rows_out": after})
    return before - after


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column, nulls`` for each column."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).unpivot([], list(cols), "column", "nulls")


def repeated_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keys that occur more than once, with ``copies``."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")


def keys_without_rows(expected: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Expected keys (one column ``key``) with no row in ``df``."""
    return expected.select(key).distinct().join(df.select(key), key, "left_anti")


def calendar_evenness(prices: DataFrame, key: str = "ticker") -> DataFrame:
    """Rows per key, and whether every key has the same count (a warning only)."""
    per = prices.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    lo = per.select(F.min("rows")).scalar()
    hi = per.select(F.max("rows")).scalar()
    return per.select(key, F.col("rows").cast("long").alias("rows"), (lo == hi).alias("even"))


def warmup_report(returns: DataFrame, key: str = "ticker",
                  sizes: Sequence[int] = (7, 30)) -> DataFrame:
    """Null counts of the return and moving-average columns against their warm-up."""
    cols = ["daily_return"] + [f"ma_{n}" for n in sizes]
    lags = [1] + [n - 1 for n in sizes]
    agg = returns.agg(F.countDistinct(key).alias("_t"),
                      *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    rows = F.array(*[F.struct(F.lit(c).alias("column"),
                              (F.col("_t") * F.lit(k)).cast("long").alias("expected"),
                              F.col(c).cast("long").alias("actual"))
                     for c, k in zip(cols, lags)])
    return agg.select(F.inline(rows))
