"""Sales compared with each other: similar buildings, and the same property sold again."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelmark.functions import BOROUGHS, month_of, parse_date_text, parse_number, ratio, strip_ws
from parcelmark.operators.clean import MIN_SALE_PRICE

PEERS = ("borough", "neighborhood", "building_class_category")


def find_comparable_sales(sales: DataFrame, flagged: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most similar other sales of each flagged one, nearest in area, then in time.

    ``flagged`` has the ``sale_id`` of sales to judge, which never serve as comparables.
    Peers share neighbourhood and building class. A flagged sale meets only peers of the ``k``
    next areas on either side, and of those at most ``k`` for each day, so a large group of
    peers isn't paired up. One without peers gets a row with rank 0.
    """
    judged = sales.join(flagged.select("sale_id"), "sale_id", "left_semi").select("sale_id", *PEERS, "gross_sqft", "sale_date", "sale_price")
    clean = sales.join(flagged.select("sale_id"), "sale_id", "left_anti").dropna(subset=[*PEERS, "gross_sqft"])
    daily = Window.partitionBy(*PEERS, "gross_sqft", "sale_date").orderBy("sale_id")
    peers = clean.withColumn("_n", F.row_number().over(daily)).where(F.col("_n") <= k).select(
        *PEERS, F.col("gross_sqft").alias("_area"), F.col("sale_date").alias("_date"), F.col("sale_id").alias("comparable_id"),
        ratio("sale_price", "gross_sqft").alias("comparable_psf"))
    # places of the distinct areas of a group, and of each flagged sale among them
    areas = clean.select(*PEERS, F.col("gross_sqft").alias("_area")).distinct().withColumn("_id", F.lit(None).cast("long"))
    asked = judged.select(*PEERS, F.col("gross_sqft").alias("_area"), F.col("sale_id").alias("_id"))
    upto = Window.partitionBy(*PEERS).orderBy(F.col("_area"), F.col("_id").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    placed = areas.union(asked).withColumn("_place", F.count(F.when(F.col("_id").isNull(), 1)).over(upto))
    near = (placed.where("_id is not null").select(*PEERS, F.col("_id").alias("sale_id"), F.explode(F.sequence(F.col("_place") - k + 1, F.col("_place") + k)).alias("_place"))
            .join(placed.where("_id is null").select(*PEERS, "_place", "_area"), [*PEERS, "_place"]))
    pairs = near.join(peers, [*PEERS, "_area"]).drop(*PEERS).join(judged.select("sale_id", "gross_sqft", "sale_date"), "sale_id")
    order = Window.partitionBy("sale_id").orderBy(
        F.abs(F.col("_area") - F.col("gross_sqft")), F.asc_nulls_last(F.abs(F.datediff("_date", "sale_date"))), "comparable_id")
    best = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("sale_id", "rank", "comparable_id", "comparable_psf")
    return (judged.select("sale_id", ratio("sale_price", "gross_sqft").alias("psf")).join(best, "sale_id", "left")
            .select("sale_id", F.coalesce("rank", F.lit(0)).alias("rank"), "comparable_id", "psf", "comparable_psf")
            .orderBy("sale_id", "rank"))


def repeat_sales_index(rolling_sales: DataFrame, min_price: float = MIN_SALE_PRICE) -> DataFrame:
    """Monthly price index from properties that were sold in more than one month.

    Least squares of the logarithm of the price on one constant for each property and one for
    each month. The properties' constants drop out of the sums that Spark adds up for each
    pair of months; only those reach the driver. A month that no chain of such properties
    links to the earliest one has no index.
    """
    unit = F.lower(strip_ws(F.coalesce("apartment_number", F.lit(""))))
    sold = (rolling_sales.where(F.col("borough").isin(list(BOROUGHS)))
            .select("borough", "block", "lot", unit.alias("unit"), parse_number("sale_price").alias("price"),
                    parse_date_text("sale_date", "yyyy-MM-dd HH:mm:ss").alias("day"))
            .where((F.col("price") >= min_price) & F.col("day").isNotNull()).distinct())
    monthly = (sold.groupBy("borough", "block", "lot", "unit", month_of("day").alias("month"))
               .agg(F.count("*").alias("n"), F.sum(F.log10("price")).alias("total")))
    # at most one entry for each calendar month
    homes = monthly.groupBy("borough", "block", "lot", "unit").agg(
        F.collect_list(F.struct("month", "n", "total")).alias("months"), F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean"))
    one = homes.select("months", "n", "mean", F.explode("months").alias("a"))
    pairs = one.select("a", "n", "mean", F.explode("months").alias("b"))
    same = F.col("a.month") == F.col("b.month")
    shared = F.col("a.n") * F.col("b.n") / F.col("n")
    sums = pairs.groupBy(F.col("a.month").alias("a"), F.col("b.month").alias("b")).agg(
        F.count("*").alias("homes"), F.sum(F.when(same, F.col("a.n") - shared).otherwise(-shared)).alias("weight"),
        F.sum(F.when(same, F.col("a.total") - F.col("a.n") * F.col("mean"))).alias("excess"))
    repeats = one.where(F.size("months") > 1).groupBy(F.col("a.month").alias("a")).agg(F.count("*").alias("repeats"))
    rows = sums.join(repeats, "a", "left").collect()  # pairs of calendar months
    months = sorted({r["a"] for r in rows})
    place = {m: i for i, m in enumerate(months)}
    weights, excess, repeated = np.zeros((len(months), len(months))), np.zeros(len(months)), [0] * len(months)
    for r in rows:
        i, j = place[r["a"]], place[r["b"]]
        weights[i, j] = r["weight"]
        if i == j:
            excess[i], repeated[i] = r["excess"], r["repeats"] or 0
    linked, fresh = set(), {0} if months else set()
    while fresh:
        linked |= fresh
        fresh = {int(j) for i in fresh for j in np.flatnonzero(weights[i])} - linked
    rest = sorted(linked - {0})
    level = {0: 0.0, **dict(zip(rest, np.linalg.solve(weights[np.ix_(rest, rest)], excess[rest]).tolist(), strict=True))}
    found = [(m, repeated[i], 100 * 10 ** level[i] if i in level else None) for i, m in enumerate(months)]
    return rolling_sales.sparkSession.createDataFrame(found, "month string, repeat_properties long, index double").orderBy("month")
