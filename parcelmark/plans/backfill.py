"""The quality history as if the suite had run at the end of each month.

The snapshots of the month ends are nested: a row is in all of them from the first month end
on that isn't before its date. Most exceptions depend on rows that never change, so each is
found once, with the first run that sees it, and so are the rows that are checked. Only
medians and quartiles move as rows come in; for these the rows of all runs are stacked, and
one job works out every run.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelmark.functions import decode_borough, month_of, parse_date_text
from parcelmark.operators import checks, clean, scoring
from parcelmark.plans import ingest
from parcelmark.session import shared_root
from parcelmark.sources.store import QualityHistory

FIRST_MONTH, RUNS = (2016, 9), 12


def first_run(day: Column) -> Column:
    """The first run whose snapshot holds a row of this date; rows without a date are in all runs."""
    months = F.year(day) * 12 + F.month(day) - (12 * FIRST_MONTH[0] + FIRST_MONTH[1]) + 1
    return F.greatest(F.coalesce(months, F.lit(1)), F.lit(1)).cast("long")


def _all_runs(df: DataFrame) -> DataFrame:
    """Each row once for every run that sees it, with ``run_id`` instead of ``since``."""
    return df.withColumn("run_id", F.explode(F.sequence("since", F.lit(RUNS).cast("long")))).drop("since")


def _key_day(width: int = 10) -> Column:
    """The date at the end of a record key."""
    return parse_date_text(F.right("record_key", F.lit(width)), "yyyy-MM-dd")


def dated_exceptions(tables: dict[str, DataFrame]) -> DataFrame:
    """``since, check_id`` and exception rows of the checks whose findings never change."""
    prices, sales = tables["daily_prices"], tables["nyc_property_sales"]
    listed = prices.groupBy("ticker").agg(F.min("since").alias("listed"))
    tagged = lambda o, exceptions, since: exceptions.select(since.alias("since"), F.lit(o.spec.check_id).alias("check_id"), "record_key", "value", "order_value")
    row_checks = [(prices, [checks.check_price_required(prices), checks.check_ohlc(prices), checks.check_volume_positive(prices)]),
                  (sales, [checks.check_sales_required(sales), checks.check_sales_values(sales), checks.check_year_built(sales)])]
    found = [checks.row_exceptions(table, some, ["since"]) for table, some in row_checks]
    for o in (checks.check_price_unique(prices), checks.check_returns_reconcile(tables["daily_returns"], prices), checks.check_sales_unique(sales)):
        found.append(tagged(o, o.exceptions, first_run(_key_day())))
    # a hole shows once both its ticker and its date have been seen
    holes = checks.check_full_calendar(prices)
    seen = holes.exceptions.join(listed, F.substring_index("record_key", " ", 1) == F.col("ticker"))
    found.append(tagged(holes, seen, F.greatest("listed", first_run(_key_day()))))
    orphans = checks.check_ticker_reference(prices, tables["companies"])
    found.append(tagged(orphans, orphans.exceptions.join(listed, F.col("record_key") == F.col("ticker")), F.col("listed")))
    months = checks.check_period_alignment(prices, sales)
    found.append(tagged(months, months.exceptions, first_run(parse_date_text(F.concat("record_key", F.lit("-01")), "yyyy-MM-dd"))))
    return reduce(DataFrame.unionByName, found).where(F.col("since") <= RUNS)


def _running(counts: DataFrame, *keys: str) -> DataFrame:
    """``run_id``, keys and ``n``: the sum of ``n`` over all rows that a run sees."""
    return _all_runs(counts.where(F.col("since") <= RUNS)).groupBy("run_id", *keys).agg(F.sum("n").alias("n"))


def _since_counts(df: DataFrame, *checked: checks.CheckSpec) -> DataFrame:
    """``check_id, since, n``: rows of ``df`` by the first run that sees them, for each check of them."""
    ids = F.array(*[F.lit(c.check_id) for c in checked])
    return df.groupBy("since").agg(F.count("*").alias("n")).select(F.explode(ids).alias("check_id"), "since", "n")


def checked_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """``run_id, check_id, rows_checked`` of all checks but the outliers of price per area and the boroughs."""
    prices, sales, returns = tables["daily_prices"], tables["nyc_property_sales"], tables["daily_returns"]
    firsts = lambda df, key: df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("since").alias("since"))
    tickers, days = firsts(prices, "ticker"), firsts(prices, "date")
    months = firsts(prices.select(month_of("date").alias("m"), "since").union(sales.select(month_of("sale_date"), "since")), "m")
    one = prices.sparkSession.range(1).select(F.lit(1).cast("long").alias("since"))
    counts = [_since_counts(prices, checks.PRICE_REQUIRED, checks.OHLC, checks.VOLUME_POSITIVE, checks.PRICE_UNIQUE, checks.RETURNS_RECONCILE),
              _since_counts(sales, checks.SALES_REQUIRED, checks.SALES_VALUES, checks.YEAR_BUILT, checks.SALES_UNIQUE),
              _since_counts(returns.where("daily_return is not null"), checks.RETURN_OUTLIERS),
              _since_counts(tickers, checks.TICKER_REFERENCE), _since_counts(months, checks.PERIOD_ALIGNMENT), _since_counts(one, checks.LINEAGE)]
    simple = _running(reduce(DataFrame.unionByName, counts), "check_id")
    side = lambda df, name: _running(_since_counts(df, checks.FULL_CALENDAR)).withColumnRenamed("n", name)
    grid = side(tickers, "t").join(side(days, "d"), "run_id").select("run_id", F.lit(checks.FULL_CALENDAR.check_id).alias("check_id"), (F.col("t") * F.col("d")).alias("n"))
    return simple.select("run_id", "check_id", "n").unionByName(grid).withColumnRenamed("n", "rows_checked")


def dated_tables(price_bars: DataFrame, issuers: DataFrame, numbered_sales: DataFrame) -> dict[str, DataFrame]:
    """The core tables of the last run, with ``since``: the first run that sees each row."""
    shared_root(price_bars.sparkSession)
    prices = ingest.prices_frame(price_bars, start=clean.ANALYSIS_START, end=clean.ANALYSIS_END)
    prices = prices.withColumn("since", first_run(F.col("date"))).checkpoint()
    sales = ingest.sales_frame(numbered_sales).withColumn("since", first_run(F.col("sale_date"))).where(F.col("since") <= RUNS)
    returns = ingest.returns_frame(prices).withColumn("since", first_run(F.col("date")))
    return {"daily_prices": prices, "nyc_property_sales": sales.checkpoint(), "daily_returns": returns.checkpoint(),
            "companies": ingest.companies_frame(issuers, prices)}


def backfill_history(history: QualityHistory, price_bars: DataFrame, issuers: DataFrame, numbered_sales: DataFrame,
                     data_source: str = "real") -> DataFrame:
    """Append a run for each month end to an empty history: ``run_id, as_of`` and the scores of every check.

    Each run scores as :func:`parcelmark.operators.scoring.save_run` would have on the snapshot
    of that day. Lineage always reconciles, since each run's counts are those of its own rows.
    """
    if history.next_run_id() != 1:
        raise ValueError(f"{history.root} already holds runs")
    tables = dated_tables(price_bars, issuers, numbered_sales)
    sales = tables["nyc_property_sales"]
    scored, psf = checks.psf_outlier_rows(_all_runs(sales), within=["run_id"])
    returns = checks.return_outlier_rows(_all_runs(tables["daily_returns"]), within=["run_id"])
    by_borough = lambda df, name: _running(df.groupBy("borough", "since").agg(F.count("*").alias("n")), "borough").withColumnRenamed("n", name)
    sold = parse_date_text("sale_date", "yyyy-MM-dd HH:mm:ss")
    source = by_borough(numbered_sales.select(decode_borough("borough").alias("borough"), first_run(sold).alias("since")).where("borough is not null"), "s")
    kept = source.join(by_borough(sales, "k"), ["run_id", "borough"], "left").withColumn("k", F.coalesce("k", F.lit(0)))
    moving = [(checks.RETURN_OUTLIERS, checks.return_outlier_exceptions(returns, ["run_id"])), (checks.PSF_OUTLIERS, psf),
              (checks.BOROUGH_COVERAGE, checks.low_coverage(kept, keep=["run_id"]))]
    tagged = [e.select("run_id", F.lit(spec.check_id).alias("check_id"), "record_key", "value", "order_value") for spec, e in moving]
    exceptions = reduce(DataFrame.unionByName, tagged, _all_runs(dated_exceptions(tables))).checkpoint()
    counted = [df.groupBy("run_id").agg(F.count("*").alias("rows_checked")).select("run_id", F.lit(spec.check_id).alias("check_id"), "rows_checked")
               for spec, df in ((checks.PSF_OUTLIERS, scored), (checks.BOROUGH_COVERAGE, kept))]
    checked = reduce(DataFrame.unionByName, counted, checked_rows(tables))
    results = scoring.score_runs(scoring.spec_frame(history.spark, checks.ALL_SPECS), checked, exceptions, RUNS).checkpoint()
    runs = scoring.run_summary(results, datetime.now(timezone.utc), F.lit(data_source))
    history.append(runs, results, exceptions)
    as_of = F.last_day(F.add_months(F.make_date(*map(F.lit, (*FIRST_MONTH, 1))), (F.col("run_id") - 1).cast("int")))
    return history.results().select("run_id", as_of.alias("as_of"), "check_id", "rows_checked", "rows_failed", "pass_rate", "status")
