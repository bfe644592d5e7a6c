"""Cleaning operators: header and number normalisation, market filter, dedupe.

Every operator maps DataFrames to a DataFrame with built-in expressions only.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelmark.functions import parse_number, round_half_away, strip_ws
from parcelmark.functions.numeric import col_

MIN_SALE_PRICE = 10_000

ANALYSIS_START = "2016-09-01"
ANALYSIS_END = "2017-08-31"


def normalize_columns(df: DataFrame) -> DataFrame:
    """Headers stripped, lower-cased, each space or hyphen turned into ``_``."""
    names = [re.sub(r"[ \-]", "_", c.strip().lower()) for c in df.columns]
    return df.toDF(*names)


def coerce_numerics(df: DataFrame, columns: Iterable[str], strip: str = "edges"
                    ) -> tuple[DataFrame, DataFrame]:
    """Turn text columns into doubles; junk such as ``-`` becomes NULL.

    Absent columns are skipped. Returns the frame and a report
    ``(column, introduced)`` of the NULLs the coercion introduced; the report
    is one aggregate, evaluated only when read.
    """
    present = [c for c in columns if c in df.columns]
    out = df
    for c in present:
        out = out.withColumn(c, parse_number(F.col(c), strip=strip))
    if not present:
        report = df.sparkSession.createDataFrame([], "column string, introduced long")
        return out, report
    counts = df.agg(*[
        F.count_if(F.col(c).isNotNull() & parse_number(F.col(c), strip=strip).isNull()).alias(c)
        for c in present])
    report = counts.unpivot([], present, "column", "introduced")
    return out, report


def clip_window(df: DataFrame, column: str = "date", start: str = ANALYSIS_START,
                end: str = ANALYSIS_END) -> DataFrame:
    """Rows whose date lies in ``[start, end]``, both inclusive."""
    return df.where(F.col(column).between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))


def filter_market_sales(df: DataFrame, price: str = "sale_price", area: str = "gross_sqft",
                        min_price: float = MIN_SALE_PRICE) -> DataFrame:
    """Arm's-length market sales: ``price >= min_price`` and ``area > 0``; NULLs drop out."""
    return df.where((F.col(price) >= F.lit(min_price)) & (F.col(area) > 0))


DROP_REASONS = ("price missing", "price == 0", "price < min", "gross_sqft missing or 0")


def drop_reason_profile(df: DataFrame, price: str = "sale_price", area: str = "gross_sqft",
                        min_price: float = MIN_SALE_PRICE) -> DataFrame:
    """Count and share of rows for each of four overlapping drop reasons.

    Always four rows ``(reason, rows, pct)``; pct is 0 on an empty input.
    """
    p, a = F.col(price), F.col(area)
    conds: dict[str, Column] = {
        "price missing": p.isNull(),
        "price == 0": p == 0,
        "price < min": (p > 0) & (p < F.lit(min_price)),
        "gross_sqft missing or 0": a.isNull() | (a == 0),
    }
    agg = df.agg(F.count(F.lit(1)).alias("_all"),
                 *[F.count_if(c).alias(f"_r{i}") for i, c in enumerate(conds.values())])
    rows = F.array(*[F.struct(F.lit(name).alias("reason"), F.col(f"_r{i}").alias("rows"))
                     for i, name in enumerate(conds)])
    out = agg.select("_all", F.inline(rows))
    return out.select(
        "reason",
        F.col("rows").cast("long").alias("rows"),
        F.coalesce(round_half_away(F.try_divide(F.col("rows") * 100.0, F.col("_all")), 1),
                   F.lit(0.0)).alias("pct"),
    )


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep the first row per key under an explicit order; NULL keys compare equal.

    ``row_number() == 1`` lets Spark insert a per-partition group limit before
    the shuffle, so repeated keys are reduced map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*[col_(o) for o in order])
    return df.withColumn("_first", F.row_number().over(w)).where("_first = 1").drop("_first")


def assign_record_id(df: DataFrame, keys: Sequence[str], column: str = "sale_id") -> DataFrame:
    """A surrogate id from the natural key: ``xxhash64`` of the key columns.

    Unlike a load-order counter it is the same on every reload, so flags
    stored against it stay valid. Ids can collide only for distinct keys with
    equal hashes; :func:`parcelmark.operators.guards.expect_unique` on the id
    column detects that.
    """
    return df.withColumn(column, F.xxhash64(*[F.col(k) for k in keys]))


def survival_by_group(source: DataFrame, kept: DataFrame, group: str,
                      source_group: Column | None = None) -> DataFrame:
    """Kept rows against source rows per group, for groups with survivors.

    ``source_group`` derives the group from a source row (for example a decoded
    code); source rows without a group count nowhere.
    """
    src_key = source_group if source_group is not None else F.col(group)
    src = (source.select(src_key.alias(group)).where(F.col(group).isNotNull())
           .groupBy(group).agg(F.count(F.lit(1)).alias("source")))
    k = kept.where(F.col(group).isNotNull()).groupBy(group).agg(F.count(F.lit(1)).alias("kept"))
    return (k.join(src, group, "left")
            .select(group, "kept", F.coalesce("source", F.lit(0)).alias("source"),
                    round_half_away(F.try_divide(F.col("kept") * 100.0, F.col("source")), 1)
                    .alias("pct")))


def build_dimension(issuers: DataFrame, tickers: DataFrame, manual: DataFrame | None = None,
                    hq_cities: Iterable[str] = ("new york",)) -> DataFrame:
    """One company row per listed ticker, from the issuer list or a manual row.

    ``tickers`` has one column ``ticker``. Issuers match on exact symbol; a
    manual row (same columns as ``issuers``) is used only for a ticker the
    issuer list lacks. ``industry`` copies ``sector``; ``is_nyc_hq`` is 1 when
    the trimmed, lower-cased head-office city is in ``hq_cities``.
    """
    wanted = tickers.select("ticker").distinct()
    cols = ["symbol", "name", "sector", "market_cap", "hq_city"]
    listed = issuers.select(*cols).join(wanted, F.col("symbol") == F.col("ticker"), "left_semi")
    source = listed
    if manual is not None:
        extra = (manual.select(*cols)
                 .join(wanted, F.col("symbol") == F.col("ticker"), "left_semi")
                 .join(issuers.select(F.col("symbol").alias("_s")),
                       F.col("symbol") == F.col("_s"), "left_anti"))
        source = listed.unionByName(extra)
    cities = [c.strip().lower() for c in hq_cities]
    return source.select(
        F.col("symbol").alias("ticker"),
        "name",
        "sector",
        F.col("sector").alias("industry"),
        F.col("market_cap").cast("double").alias("market_cap"),
        F.coalesce(F.lower(strip_ws(F.col("hq_city"))).isin(cities), F.lit(False))
        .cast("int").alias("is_nyc_hq"),
    )


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.select([F.col(c).alias(mapping.get(c, c)) for c in df.columns])
