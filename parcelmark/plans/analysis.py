"""Analysis queries over prices, returns, companies and sales.

Monthly comparisons reduce each source to one row per month before joining
them, so the cross-source join and any window over months handle a few
hundred rows whatever the size of the inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelmark.functions import month_of, pearson, ratio, round_half_away as rnd
from parcelmark.operators import timeseries
from parcelmark.operators.ordered import with_rank
from parcelmark.operators.timeseries import BASKET


def _last_date(prices: DataFrame):
    return prices.select(F.max("date")).scalar()


def latest_close(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Close on the table's last date of every head-office-flagged company, highest first."""
    hq = companies.where(F.col("is_nyc_hq") == 1).select("ticker", "name", "sector")
    day = prices.where(F.col("date") == _last_date(prices))
    return (day.join(hq, "ticker")
            .select("name", "sector", "date", "close").orderBy(F.desc("close")))


def endpoint_change(prices: DataFrame, companies: DataFrame,
                    sector: str = "Real Estate") -> DataFrame:
    """First-to-last close change of each ticker of one sector, best first."""
    members = companies.where(F.col("sector") == sector).select("ticker", "name")
    ends = (prices.join(members, "ticker")
            .groupBy("ticker", "name")
            .agg(F.min_by("close", "date").alias("_first"), F.max_by("close", "date").alias("_last")))
    pct = rnd(ratio((F.col("_last") - F.col("_first")) * 100.0, F.col("_first")), 2)
    return (ends.select("name", rnd("_first", 2).alias("open_price"),
                        rnd("_last", 2).alias("close_price"), pct.alias("pct_change"))
            .orderBy(F.desc_nulls_last("pct_change")))


def sector_returns(returns: DataFrame, companies: DataFrame) -> DataFrame:
    """Mean daily return per sector of head-office-flagged companies, and annualised."""
    hq = companies.where(F.col("is_nyc_hq") == 1).select("ticker", "sector")
    agg = (returns.where(F.col("daily_return").isNotNull()).join(hq, "ticker")
           .groupBy("sector").agg(F.countDistinct("ticker").alias("tickers"),
                                  F.avg("daily_return").alias("_m")))
    return (agg.select("sector", F.col("tickers").cast("long"),
                       rnd(F.col("_m") * 100.0, 4).alias("avg_daily_return_pct"),
                       rnd(F.col("_m") * 100.0 * 252, 2).alias("annualized_pct"))
            .orderBy(F.desc("avg_daily_return_pct")))


def monthly_return_profile(returns: DataFrame, ticker: str = "QXR") -> DataFrame:
    """Mean, worst and best daily return per month of one ticker."""
    r = returns.where((F.col("ticker") == ticker) & F.col("daily_return").isNotNull())
    agg = r.groupBy(month_of("date").alias("month")).agg(
        F.avg("daily_return").alias("_a"), F.min("daily_return").alias("_lo"),
        F.max("daily_return").alias("_hi"))
    return agg.select("month", rnd(F.col("_a") * 100.0, 4).alias("avg_daily_return_pct"),
                      rnd(F.col("_lo") * 100.0, 2).alias("worst_day_pct"),
                      rnd(F.col("_hi") * 100.0, 2).alias("best_day_pct")).orderBy("month")


def trend_state(prices: DataFrame, basket: Sequence[str] = BASKET) -> DataFrame:
    """7-row against 30-row trailing mean close per basket ticker; partial windows count."""
    p = prices.where(F.col("ticker").isin(list(basket)))
    ma7 = timeseries.trailing_mean("close", 7)
    ma30 = timeseries.trailing_mean("close", 30)
    df = p.select("ticker", "date", "close", ma7.alias("_m7"), ma30.alias("_m30"))
    return df.select("ticker", "date", rnd("close", 2).alias("close"), rnd("_m7", 2).alias("ma_7"),
                     rnd("_m30", 2).alias("ma_30"),
                     F.when(F.col("_m7") > F.col("_m30"), F.lit("above")).otherwise(F.lit("below"))
                     .alias("short_vs_long")).orderBy("ticker", "date")


def cumulative_return_rank(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Each ticker's return from its first close to the table's last date, ranked."""
    per = prices.groupBy("ticker").agg(F.min_by("close", "date").alias("_first"))
    last = prices.where(F.col("date") == _last_date(prices)).select("ticker", F.col("close").alias("_last"))
    df = (last.join(per, "ticker").join(companies.select("ticker", "name"), "ticker")
          .withColumn("_r", ratio(F.col("_last") - F.col("_first"), F.col("_first"))))
    return (with_rank(df.select("ticker", "name", "_r"), "_r")
            .select("ticker", "name", rnd(F.col("_r") * 100.0, 2).alias("cumulative_return_pct"), "rank").orderBy("rank", "ticker"))


def duplicate_keys(prices: DataFrame) -> DataFrame:
    """Repeated ``(ticker, date)`` keys with their number of copies."""
    return (prices.groupBy("ticker", "date").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1).select("ticker", "date", F.col("copies").cast("long")))


def calendar_summary(prices: DataFrame) -> DataFrame:
    """Rows and date span per ticker, fewest trading days first."""
    return (prices.groupBy("ticker").agg(F.count(F.lit(1)).cast("long").alias("trading_days"),
                                         F.min("date").alias("first_day"),
                                         F.max("date").alias("last_day"))
            .orderBy("trading_days", "ticker"))


LINEAGE_KEYS = ("data_source", "source_rows", "kept_rows", "dropped_rows", "duplicate_rows")


def lineage_summary(meta: DataFrame) -> DataFrame:
    """The five top-level provenance entries present in the metadata."""
    return meta.where(F.col("key").isin(list(LINEAGE_KEYS))).select("key", "value")


def _psf():
    return ratio("sale_price", "gross_sqft")


def borough_profile(sales: DataFrame, as_of_year: int = 2017) -> DataFrame:
    """Per borough, where ``year_built > 1800``: count, mean psf, mean price, mean age."""
    s = sales.where(F.col("year_built") > 1800)
    agg = s.groupBy("borough").agg(F.count(F.lit(1)).cast("long").alias("sales"),
                                   F.avg(_psf()).alias("_psf"), F.avg("sale_price").alias("_p"),
                                   F.avg(F.lit(as_of_year) - F.col("year_built")).alias("_age"))
    return (agg.select("borough", "sales", rnd("_psf", 0).alias("avg_psf"),
                       rnd("_p", 0).alias("avg_price"), rnd("_age", 0).alias("avg_building_age"))
            .orderBy(F.desc("avg_psf")))


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Count and mean psf per month of sale."""
    agg = sales.groupBy(month_of("sale_date").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("sales"), F.avg(_psf()).alias("_psf"))
    return agg.select("month", "sales", rnd("_psf", 0).alias("avg_psf")).orderBy("month")


def top_neighborhoods(sales: DataFrame, min_sales: int = 100, k: int = 15) -> DataFrame:
    """The ``k`` busiest (borough, neighborhood) groups of at least ``min_sales`` sales."""
    agg = sales.groupBy("borough", "neighborhood").agg(
        F.count(F.lit(1)).cast("long").alias("sales"), F.avg(_psf()).alias("_psf"))
    return (agg.where(F.col("sales") >= min_sales)
            .select("borough", "neighborhood", "sales", rnd("_psf", 0).alias("avg_psf"))
            .orderBy(F.desc("sales"), F.asc_nulls_first("borough"), F.asc_nulls_first("neighborhood"))
            .limit(k))


def construction_mix(sales: DataFrame) -> DataFrame:
    """Per borough: share built from 2000 on, and psf of new against pre-war buildings."""
    s = sales.where(F.col("year_built") > 1800)
    y = F.col("year_built")
    agg = s.groupBy("borough").agg(
        F.count(F.lit(1)).cast("long").alias("total_sales"),
        F.count_if(y >= 2000).cast("long").alias("built_since_2000"),
        F.avg(F.when(y >= 2000, _psf())).alias("_new"),
        F.avg(F.when((y >= 1801) & (y <= 1949), _psf())).alias("_old"))
    return (agg.select("borough", "total_sales", "built_since_2000",
                       rnd(ratio(F.col("built_since_2000") * 100.0, F.col("total_sales")), 1)
                       .alias("pct_new"),
                       rnd("_new", 0).alias("new_psf"), rnd("_old", 0).alias("prewar_psf"))
            .orderBy(F.desc("pct_new")))


# ------------------------------------------------------------ monthly indexes

def basket_monthly_close(prices: DataFrame, basket: Sequence[str] = BASKET) -> DataFrame:
    """``(month, v)``: mean close over all basket rows of each month."""
    return (prices.where(F.col("ticker").isin(list(basket)))
            .groupBy(month_of("date").alias("month")).agg(F.avg("close").alias("v"))
            .where(F.col("month").isNotNull()))


def monthly_psf(sales: DataFrame) -> DataFrame:
    """``(month, v)``: mean price per square foot of the sales of each month."""
    return (sales.groupBy(month_of("sale_date").alias("month")).agg(F.avg(_psf()).alias("v"))
            .where(F.col("month").isNotNull()))


def rebased(monthly: DataFrame, name: str) -> DataFrame:
    """A monthly series rebased to 100 at its own earliest month (unrounded)."""
    return timeseries.rebase_index(monthly, None, "month", "v", places=None, name=name)


def index_comparison(prices: DataFrame, sales: DataFrame,
                     basket: Sequence[str] = BASKET) -> DataFrame:
    """Monthly basket and property indexes, each rebased at its own first month, and the gap."""
    b = rebased(basket_monthly_close(prices, basket), "_b")
    p = rebased(monthly_psf(sales), "_p")
    return (b.join(p, "month")
            .select("month", rnd("_b", 1).alias("reit_index"), rnd("_p", 1).alias("property_index"),
                    rnd(F.col("_p") - F.col("_b"), 1).alias("gap"))
            .orderBy("month"))


def index_sensitivity(prices: DataFrame, sales: DataFrame, clean: DataFrame,
                      basket: Sequence[str] = BASKET) -> DataFrame:
    """The monthly index on all sales and on clean sales, side by side."""
    b = rebased(basket_monthly_close(prices, basket), "_b")
    a = rebased(monthly_psf(sales), "_a")
    c = rebased(monthly_psf(clean), "_c")
    return (b.join(a, "month").join(c, "month")
            .select("month", rnd("_b", 1).alias("reit_index"),
                    rnd("_a", 1).alias("property_index_all"),
                    rnd("_c", 1).alias("property_index_clean"))
            .orderBy("month"))


def index_year_change(prices: DataFrame, sales: DataFrame, clean: DataFrame,
                      basket: Sequence[str] = BASKET) -> DataFrame:
    """Change of each rebased series from its base month to the last month common to all three."""
    series = {"basket": basket_monthly_close(prices, basket), "property all sales": monthly_psf(sales),
              "property clean sales": monthly_psf(clean)}
    frames = []
    for label, m in series.items():
        r = rebased(m, "idx")
        base = m.select(F.min("month")).scalar()
        frames.append(r.select(F.lit(label).alias("series"), base.alias("base_month"), "month", "idx"))
    months = [f.select("month") for f in frames]
    common = months[0].join(months[1], "month").join(months[2], "month")
    last = common.select(F.max("month")).scalar()
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.where(F.col("month") == last).select(
        "series", "base_month", F.col("month").alias("last_month"),
        rnd(F.col("idx") - 100.0, 1).alias("change_pct"))


def change_correlation(prices: DataFrame, sales: DataFrame, clean: DataFrame,
                       basket: Sequence[str] = BASKET) -> DataFrame:
    """Correlation of month-on-month basket changes with psf changes, all and clean sales.

    Months are first restricted to those present in all three series; each
    change is against the previous kept month.
    """
    b = basket_monthly_close(prices, basket).withColumnRenamed("v", "b")
    a = monthly_psf(sales).withColumnRenamed("v", "a")
    c = monthly_psf(clean).withColumnRenamed("v", "c")
    # one row per month: a single ordered window over a few hundred rows
    w = Window.orderBy("month")
    m = b.join(a, "month").join(c, "month")
    ch = m.select(*[(ratio(F.col(x), F.lag(x).over(w)) - 1.0).alias(f"d{x}") for x in ("b", "a", "c")])
    agg = ch.agg(
        F.count_if(F.col("db").isNotNull() & F.col("da").isNotNull()).alias("na"),
        pearson("db", "da").alias("ra"),
        F.count_if(F.col("db").isNotNull() & F.col("dc").isNotNull()).alias("nc"),
        pearson("db", "dc").alias("rc"))
    rows = F.array(
        F.struct(F.lit("all sales").alias("property_series"), F.col("na").cast("long").alias("monthly_changes"),
                 rnd("ra", 2).alias("correlation")),
        F.struct(F.lit("quality flags removed").alias("property_series"),
                 F.col("nc").cast("long").alias("monthly_changes"), rnd("rc", 2).alias("correlation")))
    return agg.select(F.inline(rows))


def _monthly_changes(monthly: DataFrame, name: str) -> DataFrame:
    """``n, <name>``: change of a ``month, v`` series from the calendar month before; a gap has none."""
    number = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")
    now = monthly.select(number.alias("n"), "v")
    before = now.select((F.col("n") + 1).alias("n"), F.col("v").alias("_before"))
    return now.join(before, "n").select("n", (ratio("v", "_before") - 1.0).alias(name)).where(F.col(name).isNotNull())


def market_lead_lag(prices: DataFrame, sales: DataFrame, basket: Sequence[str] = BASKET, max_lag: int = 3) -> DataFrame:
    """Correlation of the basket's monthly change with the change in property prices ``lag`` months later.

    A high value at a positive lag means that stocks move first. Each series has at most one
    row per month after the first aggregate, and months pair by the calendar, so a missing
    month drops its pairs instead of joining months further apart. ``prices`` and ``sales`` may
    reach as far as there is data.
    """
    closes = prices.where(F.col("ticker").isin(list(basket)) & F.col("close").isNotNull()).select("ticker", "date", "close").distinct()
    stocks = _monthly_changes(basket_monthly_close(closes, basket), "b")
    homes = _monthly_changes(monthly_psf(sales), "p").withColumnRenamed("n", "_n")
    lags = sales.sparkSession.range(-max_lag, max_lag + 1).select(F.col("id").cast("int").alias("lag"))
    pairs = (stocks.withColumn("lag", F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag))))
             .join(homes, F.col("n") + F.col("lag") == F.col("_n")).groupBy("lag")
             .agg(F.count("*").alias("months"), pearson("b", "p").alias("r")))
    return (lags.join(pairs, "lag", "left").select("lag", F.coalesce("months", F.lit(0)).cast("long").alias("months"), rnd("r", 2).alias("correlation"))
            .orderBy("lag"))


def period_returns(prices: DataFrame, companies: DataFrame, periods: DataFrame,
                   sectors: Sequence[str] = ("Real Estate", "Financials")) -> DataFrame:
    """Mean start-to-end close return per sector over named report periods.

    A ticker counts only with a price row exactly on both the start and the
    end day. Periods are a short list, joined by broadcast on each day.
    """
    members = companies.where(F.col("sector").isin(list(sectors))).select("ticker", "sector")
    per = periods.select("label", "start_day", "end_day")
    start = prices.select("ticker", F.col("date").alias("start_day"), F.col("close").alias("_c0"))
    end = prices.select("ticker", F.col("date").alias("end_day"), F.col("close").alias("_c1"))
    joined = (start.join(F.broadcast(per), "start_day").join(end, ["ticker", "end_day"])
              .join(members, "ticker"))
    ret = ratio((F.col("_c1") - F.col("_c0")) * 100.0, F.col("_c0"))
    return (joined.groupBy("sector", "label").agg(F.avg(ret).alias("_r"))
            .select("sector", "label", rnd("_r", 1).alias("avg_return_pct")).orderBy("sector", "label"))


def sector_correlation(pairs: DataFrame, companies: DataFrame) -> DataFrame:
    """Basket correlations averaged by the sector of the other ticker."""
    sec = companies.select(F.col("ticker").alias("y_ticker"), F.col("sector").alias("vs_sector"))
    agg = (pairs.join(sec, "y_ticker").groupBy(F.col("x_ticker").alias("reit"), "vs_sector")
           .agg(F.avg("corr").alias("_c")))
    return (agg.select("reit", "vs_sector", rnd("_c", 2).alias("avg_correlation"))
            .orderBy("reit", F.desc_nulls_last("avg_correlation"), "vs_sector"))


def sales_composition(sales: DataFrame) -> DataFrame:
    """Share outside Manhattan, share of outer-borough one- and two-family homes, office sales."""
    b, cls = F.col("borough"), F.col("building_class_category")
    outside = b.isNotNull() & (b != "Manhattan")
    family = outside & (cls.startswith("01 ") | cls.startswith("02 "))
    agg = sales.agg(F.count(F.lit(1)).alias("_n"), F.count_if(outside).alias("_o"),
                    F.count_if(family).alias("_f"),
                    F.count_if(F.upper(cls).contains("OFFICE")).alias("_office"))
    return agg.select(rnd(ratio(F.col("_o") * 100.0, F.col("_n")), 1).alias("pct_outside_manhattan"),
                      rnd(ratio(F.col("_f") * 100.0, F.col("_n")), 1).alias("pct_outer_borough_1_2_family"),
                      F.when(F.col("_n") > 0, F.col("_office")).cast("long").alias("office_building_sales"))
