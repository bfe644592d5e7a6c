"""Named jobs over a source directory of raw tables.

Every function takes ``(spark, source_dir)`` and returns a DataFrame. Jobs
whose purpose is to write (ingest, snapshot load, quality run, feed merge,
the nightly chain) write into a fresh folder under the shared storage root
(``spark.checkpoint.dir``) and return what they wrote, read back. The others
are lazy plans over the cleaned tables of :class:`~parcelmark.plans.derived.Derived`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmark.errors import QualityGateError
from parcelmark.operators import checks, clean, guards, scoring, timeseries
from parcelmark.plans import (
    analysis,
    backfill,
    dashboard,
    events,
    feed,
    feed_pages,
    ingest,
    property_sales,
    publish,
    quality,
    resales,
    vendor,
)
from parcelmark.plans.derived import Derived
from parcelmark.session import new_workspace
from parcelmark.sources.feed_store import FeedStore
from parcelmark.sources.price_history import PriceHistory
from parcelmark.sources.store import QualityHistory, SnapshotStore
from parcelmark.sources.tables import read_table, table_path
from parcelmark.streaming import feed_stream


def _d(spark: SparkSession, source_dir: str) -> Derived:
    return Derived(spark, source_dir)


def _exceptions_only(outcome: checks.CheckOutcome) -> DataFrame:
    return outcome.exceptions.select("record_key", "value")


# --------------------------------------------------------------- ingest jobs

def ingest_price_files(spark: SparkSession, source_dir: str) -> DataFrame:
    d = _d(spark, source_dir)
    return ingest.ingest_price_files(d.raw.price_bars, f"{new_workspace(spark, 'prices')}/daily_prices")


def build_company_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    d = _d(spark, source_dir)
    return ingest.build_company_dimension(d.raw.issuers, d.prices,
                                          f"{new_workspace(spark, 'companies')}/companies")


def ingest_property_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    d = _d(spark, source_dir)
    sales, _ = ingest.ingest_property_sales(d.raw.numbered_sales, new_workspace(spark, "sales"))
    return sales


def derive_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    d = _d(spark, source_dir)
    return ingest.derive_returns(d.prices, f"{new_workspace(spark, 'returns')}/daily_returns")


def load_snapshot(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Publish a snapshot in ``store_dir``, or in a new folder."""
    d = _d(spark, source_dir).pin("prices", "sales")
    store = SnapshotStore(spark, store_dir or new_workspace(spark, "snapshot"))
    return ingest.load_snapshot(store, d.companies, d.prices, d.returns, d.sales, d.lineage)


def _saved_run(spark: SparkSession, source_dir: str, store_dir: str | None) -> scoring.QualityRun:
    d = _d(spark, source_dir).pin("prices", "sales")
    root = store_dir or new_workspace(spark, "quality")
    store = SnapshotStore(spark, f"{root}/snapshot")
    store.publish(d.snapshot())
    tables = store.tables()
    history = QualityHistory(spark, f"{root}/history")
    return scoring.save_run(history, checks.standard_checks(tables), tables["pipeline_meta"])


# jobs whose command fails, after everything is saved, when a check has the status FAIL
GATED = frozenset({"run_quality_suite", "nightly_refresh"})

RESULT_COLUMNS = ["run_id", "check_id", "table_name", "dimension", "severity", "rows_checked",
                  "rows_failed", "pass_rate", "threshold", "status"]


def run_quality_suite(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Publish the snapshot, append one quality run, and return its results.

    The gate (:func:`parcelmark.operators.scoring.quality_gate`) is applied by
    :func:`nightly_refresh`; here the saved results are the output. Runs into
    one ``store_dir`` build up one history.
    """
    return _saved_run(spark, source_dir, store_dir).results.select(*RESULT_COLUMNS)


def nightly_refresh(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """The whole chain: ingest, derive, load, quality run, gate.

    Returns the run's results with a ``gate`` column: ``failed`` when the
    gate stopped the chain (the error names the failing checks), else ``passed``.
    """
    d = _d(spark, source_dir)
    root = store_dir or new_workspace(spark, "nightly")
    prices = ingest.ingest_price_files(d.raw.price_bars, f"{root}/stage/daily_prices")
    companies = ingest.build_company_dimension(d.raw.issuers, prices, f"{root}/stage/companies")
    returns = ingest.derive_returns(prices, f"{root}/stage/daily_returns")
    sales, lineage = ingest.ingest_property_sales(d.raw.numbered_sales, f"{root}/stage/sales")
    store = SnapshotStore(spark, f"{root}/snapshot")
    ingest.load_snapshot(store, companies, prices, returns, sales, lineage)
    tables = store.tables()
    history = QualityHistory(spark, f"{root}/history")
    run = scoring.save_run(history, checks.standard_checks(tables), tables["pipeline_meta"])
    try:
        scoring.quality_gate(run.results)
        gate = "passed"
    except QualityGateError:
        gate = "failed"
    return run.results.select(*RESULT_COLUMNS, F.lit(gate).alias("gate"))


def quality_history_backfill(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Rebuild the quality history of the analysis year, one run for each month end, in ``store_dir`` or a new folder."""
    d = _d(spark, source_dir)
    history = QualityHistory(spark, f"{store_dir or new_workspace(spark, 'backfill')}/history")
    return backfill.backfill_history(history, d.raw.price_bars, d.raw.issuers, d.raw.numbered_sales)


def quality_run_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """What remediation changes in the scorecard.

    Stores a run on the snapshot, then a second run on the same snapshot with
    sales replaced by the analysis-ready view (the first run's price-per-area
    outliers removed), and lists the checks whose status or failed count
    changed between the two runs.
    """
    d = _d(spark, source_dir).pin("prices", "sales")
    root = new_workspace(spark, "quality-diff")
    store = SnapshotStore(spark, f"{root}/snapshot")
    store.publish(d.snapshot())
    tables = store.tables()
    history = QualityHistory(spark, f"{root}/history")
    first = scoring.save_run(history, checks.standard_checks(tables), tables["pipeline_meta"])
    remediated = dict(tables)
    remediated["nyc_property_sales"] = scoring.analysis_ready(
        tables["nyc_property_sales"], first.exceptions, first.runs).checkpoint(eager=True)
    remediated["pipeline_meta"] = ingest.recounted_meta(tables["pipeline_meta"], remediated["nyc_property_sales"])
    scoring.save_run(history, checks.standard_checks(remediated), remediated["pipeline_meta"])
    return quality.run_diff(history.results(), history.runs())


def sales_drop_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.sales_drop_reasons(_d(spark, source_dir).raw.rolling_sales)


def borough_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    d = _d(spark, source_dir)
    return ingest.borough_survival(d.raw.rolling_sales, d.sales)


def sales_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    return _d(spark, source_dir).lineage


def missing_tickers(spark: SparkSession, source_dir: str) -> DataFrame:
    d = _d(spark, source_dir)
    listed = d.raw.issuers.select(F.col("symbol").alias("ticker"))
    return ingest.missing_tickers(d.raw.price_bars, listed)


def calendar_evenness(spark: SparkSession, source_dir: str) -> DataFrame:
    return guards.calendar_evenness(_d(spark, source_dir).prices)


def returns_warmup_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return guards.warmup_report(_d(spark, source_dir).returns)


# ---------------------------------------------------------------- feed jobs

def feed_incremental_merge(spark: SparkSession, source_dir: str, store_dir: str | None = None,
                           since: str | None = None, full: bool = False) -> DataFrame:
    """Add the feed to the store in ``store_dir``, or to a new one, and return what is stored then."""
    store = FeedStore(spark, store_dir or new_workspace(spark, "feed"))
    return feed.merge_batch(store, _d(spark, source_dir).raw.sales_feed, since, full)


def feed_scheduled_pulls(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Add the feed's daily pulls in turn to the store in ``store_dir``, or to a new one."""
    store = FeedStore(spark, store_dir or new_workspace(spark, "feed-pulls"))
    return feed.scheduled_pulls(store, _d(spark, source_dir).raw.sales_feed)


def feed_resume_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    d = _d(spark, source_dir)
    return feed.resume_rows(d.raw.sales_feed, d.sales)


def feed_drop_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.feed_drop_reasons(_d(spark, source_dir).raw.sales_feed)


def feed_late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.late_arrivals(_d(spark, source_dir).raw.sales_feed)


def feed_month_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.month_revisions(_d(spark, source_dir).raw.sales_feed)


def feed_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_workspace(spark, "feed-stream")
    return feed_stream.feed_stream_ingest(spark, table_path(source_dir, "sales_feed"), f"{root}/store", f"{root}/checkpoint")


def feed_stream_monthly_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_workspace(spark, "feed-monthly")
    return feed_stream.feed_stream_monthly_volume(spark, table_path(source_dir, "sales_feed"), f"{root}/counts",
                                                  f"{root}/checkpoint")


def ingest_feed_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed_pages.ingest_feed_pages(read_table(spark, source_dir, "feed_pages"), new_workspace(spark, "feed-pages"))


# ------------------------------------------------- second vendor, all sales

def ingest_vendor_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return vendor.ingest_vendor_files(read_table(spark, source_dir, "bar_lines"), new_workspace(spark, "vendor"))


def reconcile_price_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return vendor.price_differences(_d(spark, source_dir).prices, vendor.vendor_prices(read_table(spark, source_dir, "bar_lines")))


def combine_sales_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    d = _d(spark, source_dir)
    feed_sales = feed.merge_feed(None, feed.clean_feed(d.raw.sales_feed))
    return property_sales.combine_sales_sources(d.sales, feed_sales, f"{new_workspace(spark, 'combined')}/sales")


def merge_multi_lot_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return property_sales.merge_multi_lot_sales(_d(spark, source_dir).sales)


def coverage_weighted_index(spark: SparkSession, source_dir: str) -> DataFrame:
    d = _d(spark, source_dir)
    return property_sales.coverage_weighted_index(d.sales, d.raw.rolling_sales)


def estimate_sale_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return property_sales.estimate_sale_values(_d(spark, source_dir).pin("sales").sales)


def verify_extreme_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    d = _d(spark, source_dir)
    return vendor.verify_extreme_moves(d.returns, vendor.vendor_prices(read_table(spark, source_dir, "bar_lines")),
                                       d.companies, d.raw.market_events)


def market_lead_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Over all months from the start of the analysis window on, with the sales of both sources."""
    d = _d(spark, source_dir)
    sales = property_sales.combined_sales(d.sales, feed.merge_feed(None, feed.clean_feed(d.raw.sales_feed)))
    bars = ingest.bars_with_ticker(d.raw.price_bars).where(F.col("date") >= F.to_date(F.lit(clean.ANALYSIS_START)))
    return analysis.market_lead_lag(bars, sales)


def analysis_ready_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    d = _d(spark, source_dir).pin("prices")
    theirs = vendor.vendor_prices(read_table(spark, source_dir, "bar_lines")).checkpoint()
    return vendor.analysis_ready_prices(d.prices, d.returns, theirs, f"{new_workspace(spark, 'repaired')}/daily_prices")


def price_revision_history(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Add new deliveries to the history in ``store_dir``, or to a new one, and return all versions."""
    history = PriceHistory(spark, store_dir or new_workspace(spark, "price-history"))
    return vendor.price_revision_history(read_table(spark, source_dir, "bar_lines"), history)


def find_comparable_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    sales = _d(spark, source_dir).pin("sales").sales
    flagged = checks.check_psf_outliers(sales).exceptions.select(F.col("record_key").cast("long").alias("sale_id"))
    return resales.find_comparable_sales(sales, flagged.checkpoint())


def repeat_sales_index(spark: SparkSession, source_dir: str) -> DataFrame:
    return resales.repeat_sales_index(_d(spark, source_dir).raw.rolling_sales)


def event_study(spark: SparkSession, source_dir: str) -> DataFrame:
    d = _d(spark, source_dir).pin("prices")
    return events.event_study(d.prices, d.companies, d.raw.market_events, d.leave_one_out, d.relative_volume)


def publish_dashboard(spark: SparkSession, source_dir: str, store_dir: str | None = None) -> DataFrame:
    """Publish a snapshot and the dashboard made from it in ``store_dir``, or in a new folder."""
    root = store_dir or new_workspace(spark, "dashboard")
    load_snapshot(spark, source_dir, f"{root}/snapshot")
    return publish.publish_dashboard(SnapshotStore(spark, f"{root}/snapshot").tables(), f"{root}/dashboard")


# --------------------------------------------------------------- time series

def relative_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return _d(spark, source_dir).relative_volume


def leave_one_out_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    return _d(spark, source_dir).leave_one_out


def basket_rebased_close(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.basket_rebased_close(_d(spark, source_dir).prices)


def basket_pairwise_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return timeseries.basket_correlation(_d(spark, source_dir).returns)


def robust_return_z(spark: SparkSession, source_dir: str) -> DataFrame:
    r = _d(spark, source_dir).returns.select("ticker", "date", "daily_return")
    return timeseries.robust_z(r, "ticker", "daily_return")


# -------------------------------------------------------------------- checks

def check_price_required(spark, source_dir):
    return _exceptions_only(checks.check_price_required(_d(spark, source_dir).prices))


def check_full_calendar(spark, source_dir):
    return _exceptions_only(checks.check_full_calendar(_d(spark, source_dir).prices))


def check_ohlc(spark, source_dir):
    return _exceptions_only(checks.check_ohlc(_d(spark, source_dir).prices))


def check_volume_positive(spark, source_dir):
    return _exceptions_only(checks.check_volume_positive(_d(spark, source_dir).prices))


def check_price_unique(spark, source_dir):
    return _exceptions_only(checks.check_price_unique(_d(spark, source_dir).prices))


def check_ticker_reference(spark, source_dir):
    d = _d(spark, source_dir)
    return _exceptions_only(checks.check_ticker_reference(d.prices, d.companies))


def check_returns_reconcile(spark, source_dir):
    d = _d(spark, source_dir)
    return _exceptions_only(checks.check_returns_reconcile(d.returns, d.prices))


def check_sales_required(spark, source_dir):
    return _exceptions_only(checks.check_sales_required(_d(spark, source_dir).sales))


def check_sales_values(spark, source_dir):
    return _exceptions_only(checks.check_sales_values(_d(spark, source_dir).sales))


def check_year_built(spark, source_dir):
    return _exceptions_only(checks.check_year_built(_d(spark, source_dir).sales))


def check_sales_unique(spark, source_dir):
    return _exceptions_only(checks.check_sales_unique(_d(spark, source_dir).sales))


def check_period_alignment(spark, source_dir):
    d = _d(spark, source_dir)
    return _exceptions_only(checks.check_period_alignment(d.prices, d.sales))


def check_lineage(spark, source_dir):
    d = _d(spark, source_dir).pin("sales")
    return _exceptions_only(checks.check_lineage(d.meta, d.sales))


def check_return_outliers(spark, source_dir):
    return _exceptions_only(checks.check_return_outliers(_d(spark, source_dir).returns))


def check_psf_outliers(spark, source_dir):
    return _exceptions_only(checks.check_psf_outliers(_d(spark, source_dir).pin("sales").sales))


def approx_psf_outliers(spark, source_dir):
    return _exceptions_only(checks.check_psf_outliers(_d(spark, source_dir).sales, exact=False))


def check_borough_coverage(spark, source_dir):
    d = _d(spark, source_dir).pin("sales")
    return _exceptions_only(checks.check_borough_coverage(d.meta, d.sales))


# A user rule in plain Spark SQL over the snapshot's tables: companies that
# carry no market value, measured against every company.
MARKET_CAP_RULE = checks.CheckSpec("companies.market_cap_present", "companies", "completeness",
                                   "warning", "every company has a market value", 0.95)
MARKET_CAP_FAILING_SQL = ("SELECT ticker AS record_key, 'no market cap' AS value "
                          "FROM {companies} WHERE market_cap IS NULL")
MARKET_CAP_POPULATION_SQL = "SELECT count(*) FROM {companies}"


def custom_rule_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score a user's SQL rule over the snapshot's tables like the built-in checks."""
    d = _d(spark, source_dir)
    tables = {"companies": d.companies, "daily_prices": d.prices, "daily_returns": d.returns, "nyc_property_sales": d.sales}
    run = scoring.evaluate(spark, [lambda: checks.custom_rule(spark, MARKET_CAP_RULE, MARKET_CAP_FAILING_SQL,
                                                              MARKET_CAP_POPULATION_SQL, tables)])
    return run.results.select(*RESULT_COLUMNS)


# ------------------------------------------------------- run-based queries

def exception_samples(spark, source_dir):
    run = _d(spark, source_dir).run()
    return scoring.exception_samples(run.results, run.exceptions, run.id_frame)


def exceptions_by_day(spark, source_dir):
    run = _d(spark, source_dir).run()
    return quality.exceptions_by_day(run.exceptions, run.id_frame)


def analysis_ready_sales(spark, source_dir):
    return _d(spark, source_dir).clean_sales


def latest_run(spark, source_dir):
    return quality.latest_run(_d(spark, source_dir).run().runs)


def quality_scorecard(spark, source_dir):
    run = _d(spark, source_dir).run()
    return quality.scorecard(run.results, run.id_frame)


def dimension_summary(spark, source_dir):
    run = _d(spark, source_dir).run()
    return quality.dimension_summary(run.results, run.id_frame)


def quality_trend(spark, source_dir):
    run = _d(spark, source_dir).run()
    return quality.quality_trend(run.results, run.runs)


def flags_by_date(spark, source_dir):
    run = _d(spark, source_dir).return_flags_run()
    return quality.flags_by_date(run.exceptions, run.id_frame)


def review_queue(spark, source_dir):
    d = _d(spark, source_dir)
    run = d.psf_flags_run()
    return quality.review_queue(run.exceptions, run.id_frame, d.sales)


def flag_rate_by_class(spark, source_dir):
    d = _d(spark, source_dir)
    run = d.psf_flags_run()
    return quality.flag_rate_by_class(d.sales, run.exceptions, run.id_frame)


def outlier_sides(spark, source_dir):
    d = _d(spark, source_dir)
    run = d.psf_flags_run()
    return quality.outlier_sides(run.exceptions, run.id_frame, d.sales)


def event_attribution(spark, source_dir):
    d = _d(spark, source_dir)
    run = d.return_flags_run()
    return quality.event_attribution(run.exceptions, run.id_frame, d.returns, d.relative_volume,
                                     d.leave_one_out, d.companies, d.raw.market_events)


def explained_move_share(spark, source_dir):
    return quality.explained_move_share(event_attribution(spark, source_dir))


def flagged_volume_profile(spark, source_dir):
    d = _d(spark, source_dir)
    run = d.return_flags_run()
    return quality.flagged_volume_profile(run.exceptions, run.id_frame, d.relative_volume)


def dataset_kpis(spark, source_dir):
    d = _d(spark, source_dir).pin("prices", "sales")
    return quality.dataset_kpis(d.companies, d.prices, d.sales, d.meta)


# ---------------------------------------------------------------- analysis

def latest_close(spark, source_dir):
    d = _d(spark, source_dir)
    return analysis.latest_close(d.prices, d.companies)


def endpoint_change(spark, source_dir):
    d = _d(spark, source_dir)
    return analysis.endpoint_change(d.prices, d.companies)


def sector_returns(spark, source_dir):
    d = _d(spark, source_dir)
    return analysis.sector_returns(d.returns, d.companies)


def monthly_return_profile(spark, source_dir):
    return analysis.monthly_return_profile(_d(spark, source_dir).returns)


def trend_state(spark, source_dir):
    return analysis.trend_state(_d(spark, source_dir).prices)


def cumulative_return_rank(spark, source_dir):
    d = _d(spark, source_dir)
    return analysis.cumulative_return_rank(d.prices, d.companies)


def duplicate_price_keys(spark, source_dir):
    return analysis.duplicate_keys(_d(spark, source_dir).prices)


def calendar_summary(spark, source_dir):
    return analysis.calendar_summary(_d(spark, source_dir).prices)


def lineage_summary(spark, source_dir):
    return analysis.lineage_summary(_d(spark, source_dir).meta)


def borough_profile(spark, source_dir):
    return analysis.borough_profile(_d(spark, source_dir).sales)


def monthly_sales(spark, source_dir):
    return analysis.monthly_sales(_d(spark, source_dir).sales)


def top_neighborhoods(spark, source_dir):
    return analysis.top_neighborhoods(_d(spark, source_dir).sales)


def construction_mix(spark, source_dir):
    return analysis.construction_mix(_d(spark, source_dir).sales)


def index_comparison(spark, source_dir):
    d = _d(spark, source_dir)
    return analysis.index_comparison(d.prices, d.sales)


def index_sensitivity(spark, source_dir):
    d = _d(spark, source_dir)
    return analysis.index_sensitivity(d.prices, d.sales, d.clean_sales)


def index_year_change(spark, source_dir):
    d = _d(spark, source_dir)
    return analysis.index_year_change(d.prices, d.sales, d.clean_sales)


def change_correlation(spark, source_dir):
    d = _d(spark, source_dir)
    return analysis.change_correlation(d.prices, d.sales, d.clean_sales)


def period_returns(spark, source_dir):
    d = _d(spark, source_dir)
    return analysis.period_returns(d.prices, d.companies, d.raw.report_periods)


def sector_correlation(spark, source_dir):
    d = _d(spark, source_dir)
    return analysis.sector_correlation(timeseries.basket_correlation(d.returns), d.companies)


def sales_composition(spark, source_dir):
    return analysis.sales_composition(_d(spark, source_dir).sales)


def psf_by_borough(spark, source_dir):
    return dashboard.psf_by_borough(_d(spark, source_dir).sales)


def monthly_volume(spark, source_dir):
    return dashboard.monthly_volume(_d(spark, source_dir).sales)
