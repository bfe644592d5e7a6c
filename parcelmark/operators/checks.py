"""Data-quality checks.

A check maps tables to a population (a one-row count) and exception rows
``(record_key, value, order_value)``; the population is what the pass rate
is measured against. Checks are built lazily: nothing runs until a result is
counted or written. A check that looks at single rows names its rule, so that a
run can apply all rules of a table in one scan (:func:`row_exceptions`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelmark.functions import (
    BOROUGHS,
    fixed,
    grouped,
    integer_text,
    iso_date,
    month_of,
    price_key,
    ratio,
    signed_fixed,
)
from parcelmark.operators import timeseries
from parcelmark.operators.quantiles import approx_group_quantiles, exact_group_quantiles
from parcelmark.session import shared_root

MIN_SALE_PRICE = 10_000


@dataclass(frozen=True)
class CheckSpec:
    check_id: str
    table_name: str
    dimension: str
    severity: str
    description: str
    threshold: float = 1.0


@dataclass(frozen=True)
class RowRule:
    """Which rows of a table fail a check, and how they are reported."""
    fails: Column
    key: Column
    value: Column


@dataclass
class CheckOutcome:
    """A check's population (one row, column ``n``) and its exception rows.

    ``rows_of`` is the table, if all its rows are the population, and ``rule`` tells how
    a check of single rows judges them.
    """
    spec: CheckSpec
    population: DataFrame
    exceptions: DataFrame
    rows_of: DataFrame | None = None
    rule: RowRule | None = None


def _count(df: DataFrame) -> DataFrame:
    return df.select(F.count(F.lit(1)).cast("long").alias("n"))


def _exceptions(df: DataFrame, key: Column, value: Column,
                order_value: Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    return df.select(*keep, key.cast("string").alias("record_key"), value.cast("string").alias("value"),
                     (order_value if order_value is not None else F.lit(None)).cast("double")
                     .alias("order_value"))


def _every_row(spec: CheckSpec, df: DataFrame, exceptions: DataFrame) -> CheckOutcome:
    return CheckOutcome(spec, _count(df), exceptions, df)


def _row_check(spec: CheckSpec, df: DataFrame, fails: Column, key: Column, value: Column) -> CheckOutcome:
    return CheckOutcome(spec, _count(df), _exceptions(df.where(fails), key, value), df, RowRule(fails, key, value))


def row_exceptions(df: DataFrame, outcomes: Sequence[CheckOutcome], keep: Sequence[str] = ()) -> DataFrame:
    """Exceptions of all row checks of one table, with their ``check_id``, from a single scan."""
    failed = [F.when(o.rule.fails, F.struct(
        F.lit(o.spec.check_id).alias("check_id"), o.rule.key.cast("string").alias("record_key"),
        o.rule.value.cast("string").alias("value"), F.lit(None).cast("double").alias("order_value"))) for o in outcomes]
    return df.select(*keep, F.inline(F.array_compact(F.array(*failed))))


def _copies(n: Column) -> Column:
    return F.concat(n.cast("string"), F.lit(" copies"))


# ------------------------------------------------------------------ prices

PRICE_REQUIRED = CheckSpec("prices.required_fields", "daily_prices", "completeness", "critical",
                           "open, high, low, close and volume are present")


def check_price_required(prices: DataFrame) -> CheckOutcome:
    cond = None
    for c in ("open", "high", "low", "close", "volume"):
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return _row_check(PRICE_REQUIRED, prices, cond, price_key(), F.lit("null price or volume"))


FULL_CALENDAR = CheckSpec("prices.full_trading_calendar", "daily_prices", "completeness",
                          "critical", "every ticker has a row on every observed trading date")


def calendar_holes(prices: DataFrame, key: str = "ticker", order: str = "date") -> DataFrame:
    """``(key, date)`` pairs of the observed key-by-date grid that have no row.

    Dates are numbered once (one row per distinct date, materialised in the
    shared checkpoint folder); each key's gap before every present date and,
    after its last date, the tail up to the last observed date are expanded
    into the missing date numbers in a single pass. Only the holes are
    produced; the grid itself is never built.
    """
    shared_root(prices.sparkSession)
    dates = prices.select(order).where(F.col(order).isNotNull()).distinct()
    # one row per calendar date: a single ordered window over a bounded table
    numbered = dates.select(order, (F.row_number().over(Window.orderBy(order)) - 1).alias("_d")) \
        .checkpoint(eager=True)
    n_dates = numbered.count()
    present = (prices.where(F.col(key).isNotNull() & F.col(order).isNotNull())
               .select(key, order).distinct().join(numbered, order).select(key, "_d"))
    w = Window.partitionBy(key).orderBy("_d")
    start = F.coalesce(F.lag("_d").over(w) + 1, F.lit(0))
    is_last = F.lead("_d").over(w).isNull()
    gaps = present.select(key, "_d", start.alias("_from"), is_last.alias("_last"))

    def span(lo, hi):
        return F.when(hi >= lo, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))

    missing = F.concat(span(F.col("_from"), F.col("_d") - 1),
                       F.when(F.col("_last"), span(F.col("_d") + 1, F.lit(n_dates - 1)))
                       .otherwise(F.array().cast("array<int>")))
    holes = gaps.select(key, F.explode(missing).alias("_d"))
    return holes.join(numbered, "_d").select(key, order)


def check_full_calendar(prices: DataFrame) -> CheckOutcome:
    holes = calendar_holes(prices)
    pop = prices.agg((F.countDistinct("ticker") * F.countDistinct("date")).cast("long").alias("n"))
    return CheckOutcome(FULL_CALENDAR, pop, _exceptions(holes, price_key(), F.lit("missing")))


OHLC = CheckSpec("prices.ohlc_consistent", "daily_prices", "validity", "critical",
                 "low is positive and not above open or close; high not below them")


def check_ohlc(prices: DataFrame) -> CheckOutcome:
    o, h, lo, c = F.col("open"), F.col("high"), F.col("low"), F.col("close")
    both = o.isNotNull() & c.isNotNull()
    bad = (lo <= 0) | (both & (lo > F.least(o, c))) | (both & (h < F.greatest(o, c)))
    value = F.format_string("O=%s H=%s L=%s C=%s", *[fixed(x, 2, null_as_zero=True)
                                                      for x in (o, h, lo, c)])
    return _row_check(OHLC, prices, bad, price_key(), value)


VOLUME_POSITIVE = CheckSpec("prices.volume_positive", "daily_prices", "validity", "warning",
                            "traded volume is positive")


def check_volume_positive(prices: DataFrame) -> CheckOutcome:
    return _row_check(VOLUME_POSITIVE, prices, F.col("volume") <= 0, price_key(), integer_text("volume"))


PRICE_UNIQUE = CheckSpec("prices.unique_ticker_date", "daily_prices", "uniqueness", "critical",
                         "one row per ticker and date")


def check_price_unique(prices: DataFrame) -> CheckOutcome:
    rep = (prices.groupBy("ticker", "date").agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("_n") > 1))
    exc = _exceptions(rep, price_key(), _copies(F.col("_n")))
    return _every_row(PRICE_UNIQUE, prices, exc)


TICKER_REFERENCE = CheckSpec("prices.ticker_in_companies", "daily_prices", "consistency",
                             "critical", "every priced ticker has a company row")


def check_ticker_reference(prices: DataFrame, companies: DataFrame) -> CheckOutcome:
    tickers = prices.select("ticker").where(F.col("ticker").isNotNull()).distinct()
    orphans = tickers.join(companies.select("ticker"), "ticker", "left_anti")
    exc = _exceptions(orphans, F.col("ticker"), F.lit("no row in companies"))
    return CheckOutcome(TICKER_REFERENCE, _count(tickers), exc)


RETURNS_RECONCILE = CheckSpec("returns.reconcile_to_prices", "daily_returns", "consistency",
                              "critical", "stored returns equal returns recomputed from closes")


def check_returns_reconcile(returns: DataFrame, prices: DataFrame,
                            tolerance: float = 1e-9) -> CheckOutcome:
    expected = timeseries.daily_returns(prices.select("ticker", "date", "close")) \
        .select("ticker", "date", F.col("daily_return").alias("_expected"))
    joined = returns.select("ticker", "date", "daily_return").join(expected, ["ticker", "date"], "left")
    s, e = F.col("daily_return"), F.col("_expected")
    bad = (F.abs(s - e) > tolerance) | (s.isNull() != e.isNull())
    value = F.format_string("stored=%s expected=%s", fixed(s, 6, True), fixed(e, 6, True))
    return _every_row(RETURNS_RECONCILE, returns, _exceptions(joined.where(bad), price_key(), value))


# ------------------------------------------------------------------- sales

SALES_REQUIRED = CheckSpec("sales.required_fields", "nyc_property_sales", "completeness",
                           "critical", "borough, block, lot, date, price and area are present")


def check_sales_required(sales: DataFrame) -> CheckOutcome:
    cond = None
    for c in ("borough", "block", "lot", "sale_date", "sale_price", "gross_sqft"):
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return _row_check(SALES_REQUIRED, sales, cond, F.col("sale_id"), F.lit("null required field"))


SALES_VALUES = CheckSpec("sales.valid_values", "nyc_property_sales", "validity", "critical",
                         "known borough, market price and positive area")


def check_sales_values(sales: DataFrame, min_price: float = MIN_SALE_PRICE) -> CheckOutcome:
    b, p, a = F.col("borough"), F.col("sale_price"), F.col("gross_sqft")
    bad = (~b.isin(list(BOROUGHS.values()))) | (p < F.lit(min_price)) | (a <= 0)
    value = F.format_string("%s | $%s | %s sqft", F.coalesce(b, F.lit("")),
                            fixed(p, 0, True), fixed(a, 0, True))
    return _row_check(SALES_VALUES, sales, bad, F.col("sale_id"), value)


YEAR_BUILT = CheckSpec("sales.year_built_plausible", "nyc_property_sales", "validity", "warning",
                       "year built is known, from 1800 and not after the sale", 0.999)


def check_year_built(sales: DataFrame) -> CheckOutcome:
    y = F.col("year_built")
    bad = y.isNull() | (y < 1800) | (y > F.year("sale_date"))
    return _row_check(YEAR_BUILT, sales, bad, F.col("sale_id"), integer_text(y))


SALES_UNIQUE = CheckSpec("sales.unique_natural_key", "nyc_property_sales", "uniqueness",
                         "critical", "one row per borough, block, lot, date and price")


def check_sales_unique(sales: DataFrame) -> CheckOutcome:
    keys = ["borough", "block", "lot", "sale_date", "sale_price"]
    rep = sales.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    key = F.concat(F.coalesce(F.col("borough"), F.lit("")), F.lit(" "),
                   F.coalesce(F.col("block").cast("string"), F.lit("")), F.lit("-"),
                   F.coalesce(F.col("lot").cast("string"), F.lit("")), F.lit(" "),
                   F.coalesce(iso_date("sale_date"), F.lit("")))
    return _every_row(SALES_UNIQUE, sales, _exceptions(rep, key, _copies(F.col("_n"))))


# ------------------------------------------------------------------- cross

PERIOD_ALIGNMENT = CheckSpec("cross.period_alignment", "daily_prices + nyc_property_sales",
                             "consistency", "critical", "both sources cover the same months")


def check_period_alignment(prices: DataFrame, sales: DataFrame) -> CheckOutcome:
    pm = prices.where(F.col("date").isNotNull()).select(month_of("date").alias("m")).distinct() \
        .withColumn("_p", F.lit(True))
    sm = sales.where(F.col("sale_date").isNotNull()).select(month_of("sale_date").alias("m")) \
        .distinct().withColumn("_s", F.lit(True))
    both = pm.join(sm, "m", "full_outer")
    one = both.where(F.col("_p").isNull() | F.col("_s").isNull())
    value = F.when(F.col("_s").isNull(), F.lit("prices only")).otherwise(F.lit("sales only"))
    return CheckOutcome(PERIOD_ALIGNMENT, _count(both), _exceptions(one, F.col("m"), value))


LINEAGE = CheckSpec("pipeline.lineage_reconciles", "pipeline_meta", "consistency", "critical",
                    "recorded source, dropped and kept counts reconcile with the rows loaded")


def check_lineage(meta: DataFrame, sales: DataFrame,
                  table_name: str = "nyc_property_sales") -> CheckOutcome:
    def pick(k: str) -> Column:
        return F.max(F.when(F.col("key") == k, F.col("value"))).try_cast("long").alias(k)

    loaded = sales.select(F.count(F.lit(1))).scalar()
    row = meta.agg(pick("source_rows"), pick("dropped_rows"), pick("kept_rows")) \
        .withColumn("loaded", loaded)
    s, d, k, n = F.col("source_rows"), F.col("dropped_rows"), F.col("kept_rows"), F.col("loaded")
    bad = (s.isNull() | d.isNull() | k.isNull() | (s - d != k) | (k != n))
    value = F.format_string("source %d - dropped %d, kept %d, loaded %d",
                            *[F.coalesce(x, F.lit(0)).cast("long") for x in (s, d, k, n)])
    exc = _exceptions(row.where(bad), F.lit(table_name), value)
    pop = meta.sparkSession.range(1).select(F.lit(1).cast("long").alias("n"))
    return CheckOutcome(LINEAGE, pop, exc)


# --------------------------------------------------------------- accuracy

RETURN_OUTLIERS = CheckSpec("prices.return_outliers", "daily_returns", "accuracy", "warning",
                            "daily returns within z_limit robust deviations of the ticker's median",
                            0.99)


def return_outlier_rows(returns: DataFrame, z_limit: float = 5.0, within: Sequence[str] = ()) -> DataFrame:
    """Rows of the robust z-score with ``|z| > z_limit`` (ticker, date, daily_return, robust_z).

    Columns named in ``within`` hold several snapshots apart, each scored by itself.
    """
    z = timeseries.robust_z(returns.select(*within, "ticker", "date", "daily_return"), [*within, "ticker"],
                            "daily_return")
    return z.where(F.abs("robust_z") > z_limit)


def return_outlier_exceptions(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    value = F.concat(signed_fixed(F.col("daily_return") * 100.0, 2), F.lit("% (z="),
                     signed_fixed("robust_z", 1), F.lit(")"))
    return _exceptions(rows, price_key(), value, F.abs("robust_z"), keep)


def check_return_outliers(returns: DataFrame, z_limit: float = 5.0) -> CheckOutcome:
    pop = returns.where(F.col("daily_return").isNotNull()).select(
        F.count(F.lit(1)).cast("long").alias("n"))
    return CheckOutcome(RETURN_OUTLIERS, pop, return_outlier_exceptions(return_outlier_rows(returns, z_limit)))


PSF_OUTLIERS = CheckSpec("sales.price_per_sqft_outliers", "nyc_property_sales", "accuracy",
                         "warning", "price per square foot inside the peer group's quartile fences",
                         0.98)


def psf_outlier_rows(sales: DataFrame, fence: float = 3.0, min_peers: int = 30,
                     exact: bool = True, accuracy: int = 10_000, within: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Rows of peer groups of at least ``min_peers``, and exception rows of those outside the fences.

    Peer groups are (borough, building_class_category), both present. Columns named in
    ``within`` hold several snapshots apart, each with its own peer groups.
    """
    keys = [*within, "borough", "building_class_category"]
    x = sales.where(F.col("borough").isNotNull() & F.col("building_class_category").isNotNull()) \
        .select("sale_id", *keys, ratio("sale_price", "gross_sqft").alias("psf")) \
        .withColumn("_x", F.log10("psf"))
    q = (exact_group_quantiles(x, keys, "_x", (0.25, 0.75), ties=["sale_id"]) if exact
         else approx_group_quantiles(x, keys, "_x", (0.25, 0.75), accuracy))
    peers = q.where(F.col("n") >= min_peers).select(
        *keys, (F.col("q0_25") - fence * (F.col("q0_75") - F.col("q0_25"))).alias("_lo"),
        (F.col("q0_75") + fence * (F.col("q0_75") - F.col("q0_25"))).alias("_hi"))
    # one row per peer group: a bounded table next to the sales
    scored = x.join(F.broadcast(peers), keys)
    outliers = scored.where((F.col("_x") < F.col("_lo")) | (F.col("_x") > F.col("_hi")))
    value = F.concat(F.lit("$"), grouped("psf", 2), F.lit("/sqft"))
    return scored, _exceptions(outliers, F.col("sale_id"), value, F.col("psf"), within)


def check_psf_outliers(sales: DataFrame, fence: float = 3.0, min_peers: int = 30,
                       exact: bool = True, accuracy: int = 10_000) -> CheckOutcome:
    scored, exc = psf_outlier_rows(sales, fence, min_peers, exact, accuracy)
    return CheckOutcome(PSF_OUTLIERS, _count(scored), exc)


BOROUGH_COVERAGE = CheckSpec("sales.borough_coverage", "nyc_property_sales", "completeness",
                             "warning", "each borough keeps at least min_share of its source rows")


def check_borough_coverage(meta: DataFrame, sales: DataFrame,
                           min_share: float = 0.20) -> CheckOutcome:
    prefix = "source_rows."
    src = meta.where(F.col("key").startswith(prefix)).select(
        F.substr(F.col("key"), F.lit(len(prefix) + 1)).alias("borough"),
        F.col("value").try_cast("long").alias("s"))
    kept = sales.groupBy("borough").agg(F.count(F.lit(1)).alias("k"))
    joined = src.join(kept, "borough", "left").withColumn("k", F.coalesce("k", F.lit(0)))
    return CheckOutcome(BOROUGH_COVERAGE, _count(src), low_coverage(joined, min_share))


def low_coverage(counts: DataFrame, min_share: float = 0.20, keep: Sequence[str] = ()) -> DataFrame:
    """Exception rows of boroughs (``borough, s, k``) that keep ``k`` of ``s`` source rows, too few."""
    share = ratio("k", "s")
    value = F.format_string("%s of %s source records kept (%s%%)", grouped("k", 0),
                            grouped("s", 0), fixed(share * 100.0, 1))
    return _exceptions(counts.where(share < min_share), F.col("borough"), value, keep=keep)


# ------------------------------------------------------------------ custom

def custom_rule(spark: SparkSession, spec: CheckSpec, failing_rows_sql: str,
                population_sql: str | None = None, tables: dict[str, DataFrame] | None = None) -> CheckOutcome:
    """A user's rule: a failing-rows query and an optional population query.

    The failing-rows query returns ``record_key`` and ``value``; the population
    query returns one number, else the table named by ``spec.table_name`` is
    counted. Both are Spark SQL, in which ``{name}`` stands for the table of that name in
    ``tables``; other names are the session's own views, which stay as they are.
    """
    tables = tables or {}
    failing = spark.sql(failing_rows_sql, **tables)
    exc = _exceptions(failing, F.col("record_key"), F.col("value"))
    if population_sql:
        pop = spark.sql(population_sql, **tables)
        pop = pop.select(F.col(pop.columns[0]).cast("long").alias("n"))
    else:
        pop = _count(tables[spec.table_name] if spec.table_name in tables else spark.table(spec.table_name))
    return CheckOutcome(spec, pop, exc)


ALL_SPECS: Sequence[CheckSpec] = (
    PRICE_REQUIRED, FULL_CALENDAR, OHLC, VOLUME_POSITIVE, PRICE_UNIQUE, TICKER_REFERENCE,
    RETURNS_RECONCILE, SALES_REQUIRED, SALES_VALUES, YEAR_BUILT, SALES_UNIQUE, PERIOD_ALIGNMENT,
    LINEAGE, RETURN_OUTLIERS, PSF_OUTLIERS, BOROUGH_COVERAGE,
)


def standard_checks(tables: dict[str, DataFrame]) -> list[Callable[[], CheckOutcome]]:
    """The sixteen built-in checks over a snapshot, as deferred constructors."""
    p, r = tables["daily_prices"], tables["daily_returns"]
    c, s, m = tables["companies"], tables["nyc_property_sales"], tables["pipeline_meta"]
    return [
        lambda: check_price_required(p),
        lambda: check_full_calendar(p),
        lambda: check_ohlc(p),
        lambda: check_volume_positive(p),
        lambda: check_price_unique(p),
        lambda: check_ticker_reference(p, c),
        lambda: check_returns_reconcile(r, p),
        lambda: check_sales_required(s),
        lambda: check_sales_values(s),
        lambda: check_year_built(s),
        lambda: check_sales_unique(s),
        lambda: check_period_alignment(p, s),
        lambda: check_lineage(m, s),
        lambda: check_return_outliers(r),
        lambda: check_psf_outliers(s),
        lambda: check_borough_coverage(m, s),
    ]
