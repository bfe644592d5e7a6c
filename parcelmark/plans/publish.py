"""All data behind the dashboard, published in one run from one snapshot."""

from __future__ import annotations

import warnings
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelmark.functions import iso_date, round_half_away
from parcelmark.plans import analysis, dashboard, quality

DATASETS = ("isDemo", "kpis", "reitIndex", "psfByBorough", "monthlyVolume", "reitVsProperty", "sectorReturns")


def _points(df: DataFrame, dataset: str, value: Column, series: Column | None = None, x: Column | None = None,
            n: Column | None = None, note: Column | None = None) -> DataFrame:
    name = F.lit(dataset)
    return df.select(name.alias("dataset"), (name if series is None else series).alias("series"), (name if x is None else x).alias("x"),
                     value.cast("double").alias("value"), (F.lit(None) if n is None else n).cast("long").alias("n"),
                     (F.lit(None) if note is None else note).cast("string").alias("note"))


def dashboard_points(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row for each figure and chart point, from the tables of one snapshot."""
    companies, prices, returns, sales, meta = (
        tables[t] for t in ("companies", "daily_prices", "daily_returns", "nyc_property_sales", "pipeline_meta"))
    demo = meta.agg(F.coalesce(F.max(((F.col("key") == "data_source") & (F.col("value") == "demo")).cast("int")), F.lit(0)).alias("demo"))
    figures = quality.dataset_kpis(companies, prices, sales, meta)
    figure = lambda c: F.struct(F.lit(c).alias("name"), (F.lit(None) if c == "range" else F.col(c)).cast("double").alias("number"),
                                (F.col(c) if c == "range" else F.lit(None)).cast("string").alias("words"))
    kpis = figures.select(F.inline(F.array(*map(figure, figures.columns))))
    property_, basket = (analysis.rebased(m, "index") for m in (analysis.monthly_psf(sales), analysis.basket_monthly_close(prices)))
    both = basket.join(property_.withColumnRenamed("index", "_p"), "month").select("month", F.inline(F.array(
        F.struct(F.lit("reit_index").alias("name"), F.col("index")), F.struct(F.lit("property_index").alias("name"), F.col("_p").alias("index")))))
    parts = [
        _points(demo, "isDemo", F.col("demo")),
        _points(kpis, "kpis", F.col("number"), x=F.col("name"), note=F.col("words")),
        _points(dashboard.basket_rebased_close(prices), "reitIndex", F.col("index"), F.col("ticker"), iso_date("date")),
        _points(dashboard.psf_by_borough(sales), "psfByBorough", F.col("value"), x=F.col("label"), n=F.col("n")),
        _points(dashboard.monthly_volume(sales), "monthlyVolume", F.col("sales"), x=F.col("month")),
        _points(both, "reitVsProperty", round_half_away("index", 2), F.col("name"), F.col("month")),
        _points(analysis.sector_returns(returns, companies), "sectorReturns", F.col("avg_daily_return_pct"), x=F.col("sector"), n=F.col("tickers")),
    ]
    return reduce(DataFrame.unionByName, parts)


def publish_dashboard(tables: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Write the points to ``target/points`` and as one JSON document to ``target/document``, replaced whole.

    The document has a list of points for each of ``DATASETS``. Their number is bounded by the
    calendar, the basket, boroughs and sectors. Warns when the snapshot holds demo data.
    """
    spark = tables["companies"].sparkSession
    dashboard_points(tables).coalesce(1).write.mode("overwrite").parquet(f"{target}/points")
    points = spark.read.parquet(f"{target}/points")
    listed = F.sort_array(F.collect_list(F.struct("series", "x", "value", "n", "note")))
    lists = points.groupBy("dataset").agg(listed.alias("points"))
    whole = lists.agg(F.map_from_entries(F.collect_list(F.struct("dataset", "points"))).alias("all"))
    document = F.to_json(F.struct(*[F.coalesce(F.try_element_at("all", F.lit(d)), F.array()).alias(d) for d in DATASETS]))
    whole.select(document).write.mode("overwrite").text(f"{target}/document")
    if not points.where("dataset = 'isDemo' and value = 1").isEmpty():
        warnings.warn("the dashboard shows demo data", stacklevel=2)
    return points
