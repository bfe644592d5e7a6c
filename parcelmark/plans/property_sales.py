"""Property sales across sources and lots: one table, one row per deal, one fair index."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelmark.functions import decode_borough, month_of, ratio, round_half_away
from parcelmark.operators.regression import with_least_squares
from parcelmark.plans.analysis import monthly_psf, rebased
from parcelmark.plans.feed import FEED_KEY

COLUMNS = ("sale_id", "block", "lot", "borough", "neighborhood", "building_class_category",
           "sale_price", "sale_date", "gross_sqft", "year_built")


def combined_sales(file_sales: DataFrame, feed_sales: DataFrame) -> DataFrame:
    """All file sales, and the feed sales that no file sale equals in ``FEED_KEY`` (null equals null)."""
    known = file_sales.select(*[F.col(c).alias(f"_{c}") for c in FEED_KEY]).distinct()
    same = reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in FEED_KEY])
    fresh = (feed_sales.join(known, same, "left_anti")
             .withColumns({"sale_id": F.lit(None).cast("long"), "block": F.lit(None).cast("int"), "lot": F.lit(None).cast("int")}))
    return (file_sales.select(F.lit("file").alias("source"), *COLUMNS)
            .unionByName(fresh.select(F.lit("feed").alias("source"), *COLUMNS)))


def combine_sales_sources(file_sales: DataFrame, feed_sales: DataFrame, target: str) -> DataFrame:
    """Write :func:`combined_sales` to ``target``, replaced whole, and read it back."""
    combined_sales(file_sales, feed_sales).write.mode("overwrite").parquet(target)
    return file_sales.sparkSession.read.parquet(target)


def merge_multi_lot_sales(sales: DataFrame) -> DataFrame:
    """One row per deal: rows of one borough, day and price are lots sold together.

    Each row of such a deal carries the full price, so a price per area is fair
    only over the area of all its lots.
    """
    deals = sales.groupBy("borough", "sale_date", "sale_price").agg(
        F.min("sale_id").alias("sale_id"), F.count("*").alias("lots"), F.sum("gross_sqft").alias("total_sqft"))
    return deals.select("sale_id", "borough", "sale_date", "sale_price", "lots", "total_sqft",
                        ratio("sale_price", "total_sqft").alias("psf"))


def coverage_weighted_index(sales: DataFrame, rolling_sales: DataFrame) -> DataFrame:
    """Monthly price index in which each borough counts by its share of the source records.

    Boroughs lose very different shares of their sales to the rule that an area
    must be known. The plain index follows what is left; this one follows the source.
    """
    monthly = (sales.where("borough is not null and sale_date is not null").groupBy("borough", month_of("sale_date").alias("month"))
               .agg(F.avg(ratio("sale_price", "gross_sqft")).alias("p")))
    base = monthly.groupBy("borough").agg(F.min_by("p", "month").alias("base"))
    weights = rolling_sales.groupBy(decode_borough("borough").alias("borough")).agg(F.count("*").alias("w"))
    weighted = (monthly.join(base, "borough").join(weights, "borough").groupBy("month").agg(
        F.count("*").alias("boroughs"), (F.sum(F.col("w") * F.col("p") / F.col("base")) * 100 / F.sum("w")).alias("index")))
    return (rebased(monthly_psf(sales), "plain").join(weighted, "month", "left")
            .select("month", F.coalesce("boroughs", F.lit(0).cast("long")).alias("boroughs"),
                    round_half_away("plain", 1).alias("plain_index"), round_half_away("index", 1).alias("weighted_index"))
            .orderBy("month"))


def estimate_sale_values(sales: DataFrame) -> DataFrame:
    """What buildings like each sold one sell for, by a price model of all sales with a known year built.

    The model explains the logarithm of the price by the logarithm of the area, the age at
    sale, the borough and the building class. ``price_ratio`` is the price over the expected
    one. A sale without a date has no age, so it plays no part in the fit and gets nulls.
    """
    built = sales.where("year_built > 1800").select(
        "sale_id", "sale_price", "borough", "building_class_category", F.log10("sale_price").alias("_price"),
        F.log10("gross_sqft").alias("_area"), (F.year("sale_date") - F.col("year_built")).cast("double").alias("_age"))
    fitted = with_least_squares(built, "_price", ["_area", "_age"], ["borough", "building_class_category"], "_fit")
    expected = F.pow(F.lit(10.0), F.col("_fit"))
    return fitted.select("sale_id", "sale_price", expected.alias("expected_price"), (F.col("sale_price") / expected).alias("price_ratio"))
