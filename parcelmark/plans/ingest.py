"""Ingest jobs: raw bars, issuers and sales files to the core tables.

Each job is a pure transform (``*_frame``) plus the guarded job that checks
the result and writes it. Analyses that only need the cleaned rows use the
transforms; the jobs are what a scheduled run calls.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from parcelmark import schemas
from parcelmark.errors import DataQualityError
from parcelmark.functions import BOROUGHS, decode_borough, parse_date_text, parse_number, strip_ws
from parcelmark.operators import clean, guards, timeseries
from parcelmark.session import shared_root
from parcelmark.sources.store import SnapshotStore

log = logging.getLogger(__name__)

MIN_ROWS_PER_TICKER = 200
SALES_NATURAL_KEY = ("borough_code", "block", "lot", "sale_date_text", "sale_price")


def _pinned(df: DataFrame) -> DataFrame:
    """Materialise a transform once, so its guards and its write read stored rows."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


# --------------------------------------------------------------------- prices

def ticker_of_file(source_file: str = "source_file"):
    """Ticker of a bar file ``<ticker>.us.txt``: the name before the suffix, upper-cased."""
    return F.upper(F.substring_index(F.col(source_file), ".us.txt", 1))


def bars_with_ticker(price_bars: DataFrame) -> DataFrame:
    """Every bar row with its ticker, unclipped, in the daily-prices shape."""
    return price_bars.select(
        ticker_of_file().alias("ticker"),
        F.col("bar_date").alias("date"),
        "open", "high", "low", "close",
        F.col("volume").cast("long").alias("volume"),
    )


def prices_frame(price_bars: DataFrame, tickers: Iterable[str] | None = None,
                 start: str = clean.ANALYSIS_START, end: str = clean.ANALYSIS_END) -> DataFrame:
    """Daily prices: bars of the listed tickers inside ``[start, end]``, nulls kept."""
    df = clean.clip_window(bars_with_ticker(price_bars), "date", start, end)
    if tickers is not None:
        df = df.where(F.col("ticker").isin(list(tickers)))
    return df


def missing_tickers(price_bars: DataFrame, tickers: DataFrame,
                    start: str = clean.ANALYSIS_START, end: str = clean.ANALYSIS_END) -> DataFrame:
    """Listed tickers (column ``ticker``) without any bar inside the window.

    ``reason`` is ``no file`` when the ticker has no bar at all, else
    ``no rows in window``. The raw bars are read once, into one row per ticker.
    """
    summary = bar_summary(price_bars, start, end)
    return (tickers.select("ticker").distinct().join(summary, "ticker", "left")
            .where(F.coalesce("rows_in_window", F.lit(0)) == 0)
            .select("ticker", F.when(F.col("rows_all").isNull(), F.lit("no file"))
                    .otherwise(F.lit("no rows in window")).alias("reason")))


def bar_summary(price_bars: DataFrame, start: str = clean.ANALYSIS_START,
                end: str = clean.ANALYSIS_END) -> DataFrame:
    """One row per ticker with a file: its rows overall and inside the window."""
    bars = bars_with_ticker(price_bars)
    inside = F.col("date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    return bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("rows_all"),
                                      F.count_if(inside).alias("rows_in_window"))


def check_prices(prices: DataFrame, listed: DataFrame, summary: DataFrame) -> dict:
    """Guardrails of the price ingest; raises :class:`DataQualityError`.

    ``summary`` is :func:`bar_summary` of the raw bars (one row per ticker),
    so the raw files are scanned once for every file-level check.
    """
    known = listed.select("ticker").distinct().join(summary, "ticker", "left")
    idle = F.coalesce("rows_in_window", F.lit(0)) == 0
    totals = known.agg(F.count(F.lit(1)).alias("tickers"), F.sum("rows_all").alias("read"),
                       F.count_if(idle).alias("idle"), F.min(F.when(idle, F.col("ticker"))).alias("first")).first()
    n_tickers, read = totals["tickers"], totals["read"] or 0
    if totals["idle"]:
        raise DataQualityError(f"daily_prices: {totals['idle']} of {n_tickers} listed tickers have no price in the window, first {totals['first']}; "
                               "the job missing_tickers lists them with the reason")
    kept = guards.TableRules("daily_prices", rows=n_tickers * MIN_ROWS_PER_TICKER, filled=("ticker", "date", "close"),
                             key=("ticker", "date")).enforce(prices)
    spread = (prices.groupBy("ticker").count()
              .agg(F.min("count").alias("lo"), F.max("count").alias("hi")).first())
    if spread["lo"] != spread["hi"]:
        log.warning("daily_prices: tickers have %s to %s rows", spread["lo"], spread["hi"])
    log.info("daily_prices: read %d rows of the listed tickers, kept %d", read, kept)
    return {"rows_read": read, "rows_kept": kept, "tickers": n_tickers}


def ingest_price_files(price_bars: DataFrame, target: str, tickers: Iterable[str] | None = None,
                       start: str = clean.ANALYSIS_START, end: str = clean.ANALYSIS_END) -> DataFrame:
    """Clip, guard and write ``daily_prices`` to ``target`` (replaced whole).

    Nothing is written when a guard fails. Returns the written table.
    """
    spark = price_bars.sparkSession
    shared_root(spark)
    summary = bar_summary(price_bars, start, end).checkpoint(eager=True)  # one row per ticker
    if tickers is None:
        listed = summary.select("ticker")
    else:
        listed = spark.createDataFrame([(t,) for t in tickers], "ticker string")
    prices = _pinned(prices_frame(price_bars, tickers, start, end))
    check_prices(prices, listed, summary)
    schemas.conform(prices, schemas.DAILY_PRICES).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# ------------------------------------------------------------------ companies

def companies_frame(issuers: DataFrame, prices: DataFrame, manual: DataFrame | None = None,
                    hq_cities: Iterable[str] = ("new york",),
                    tickers: DataFrame | None = None) -> DataFrame:
    """The company dimension for the priced tickers (or a given ticker list)."""
    listed = tickers if tickers is not None else prices.select("ticker").distinct()
    return clean.build_dimension(issuers, listed, manual, hq_cities)


def build_company_dimension(issuers: DataFrame, prices: DataFrame, target: str,
                            manual: DataFrame | None = None,
                            hq_cities: Iterable[str] = ("new york",),
                            tickers: Iterable[str] | None = None) -> DataFrame:
    """Guard and write the company dimension to ``target`` (replaced whole).

    It covers ``tickers``, or every ticker with prices.
    """
    if tickers is None:
        listed = prices.select("ticker").distinct()
    else:
        listed = issuers.sparkSession.createDataFrame([(t,) for t in tickers], "ticker string")
    companies = _pinned(companies_frame(issuers, prices, manual, hq_cities, listed))
    guards.expect_fk(listed, "ticker", companies, "ticker", "companies")
    guards.TableRules("companies", filled=("ticker", "name", "sector"), key=("ticker",)).enforce(companies)
    schemas.conform(companies, schemas.COMPANIES).write.mode("overwrite").parquet(target)
    return companies.sparkSession.read.parquet(target)


# -------------------------------------------------------------------- returns

def returns_frame(prices: DataFrame) -> DataFrame:
    """Daily return and trailing 7- and 30-row moving averages of close per ticker."""
    df = timeseries.daily_returns(prices.select("ticker", "date", "close"))
    df = timeseries.moving_averages(df, (7, 30))
    return df.select("ticker", "date", "daily_return", "ma_7", "ma_30")


def derive_returns(prices: DataFrame, target: str) -> DataFrame:
    """Derive, guard and write ``daily_returns`` to ``target`` (replaced whole)."""
    returns = _pinned(returns_frame(prices))
    report = {r["column"]: (r["expected"], r["actual"])
              for r in guards.warmup_report(returns).collect()}
    expected, actual = report["daily_return"]
    if expected != actual:
        raise DataQualityError(f"daily_returns: {actual} null returns, expected {expected}")
    for c in ("ma_7", "ma_30"):
        log.info("daily_returns: %s has %d nulls, warm-up implies %d", c, report[c][1], report[c][0])
    schemas.conform(returns, schemas.DAILY_RETURNS).write.mode("overwrite").parquet(target)
    return returns.sparkSession.read.parquet(target)


# ---------------------------------------------------------------------- sales

def coerced_sales(numbered: DataFrame) -> DataFrame:
    """Raw sales lines with numbers coerced; before any filter or dedupe."""
    return numbered.select(
        "sale_id",
        F.col("borough").alias("borough_code"),
        "block", "lot", "neighborhood", "building_class_category",
        parse_number("sale_price").alias("sale_price"),
        parse_number("gross_square_feet").alias("gross_sqft"),
        parse_number("land_square_feet").alias("land_sqft"),
        "year_built",
        F.col("sale_date").alias("sale_date_text"),
    )


def market_sales(coerced: DataFrame, min_price: float = clean.MIN_SALE_PRICE) -> DataFrame:
    return clean.filter_market_sales(coerced, "sale_price", "gross_sqft", min_price)


def standardize_sales(deduped: DataFrame) -> DataFrame:
    """Decode boroughs, parse dates, strip text; the stored sales shape."""
    return deduped.select(
        F.col("sale_id").cast("long").alias("sale_id"),
        decode_borough("borough_code").alias("borough"),
        F.col("block").cast("int").alias("block"),
        F.col("lot").cast("int").alias("lot"),
        strip_ws("neighborhood").alias("neighborhood"),
        strip_ws("building_class_category").alias("building_class_category"),
        "sale_price",
        parse_date_text("sale_date_text", "yyyy-MM-dd HH:mm:ss").alias("sale_date"),
        "gross_sqft",
        F.col("year_built").cast("int").alias("year_built"),
    )


def sales_frame(numbered: DataFrame, min_price: float = clean.MIN_SALE_PRICE) -> DataFrame:
    """Market sales, deduplicated on the natural key keeping the lowest ``sale_id``."""
    market = market_sales(coerced_sales(numbered), min_price)
    deduped = clean.keep_first(market, list(SALES_NATURAL_KEY), ["sale_id"])
    return standardize_sales(deduped)


def sales_drop_reasons(numbered_or_raw: DataFrame,
                       min_price: float = clean.MIN_SALE_PRICE) -> DataFrame:
    """Why raw sales would be dropped as non-market: four overlapping reasons."""
    df = numbered_or_raw.select(parse_number("sale_price").alias("sale_price"),
                                parse_number("gross_square_feet").alias("gross_sqft"))
    return clean.drop_reason_profile(df, "sale_price", "gross_sqft", min_price)


def borough_survival(raw: DataFrame, sales: DataFrame) -> DataFrame:
    """Kept sales against source rows per borough, for boroughs with survivors."""
    return clean.survival_by_group(raw, sales, "borough", decode_borough("borough"))


def sales_lineage(raw: DataFrame, sales: DataFrame,
                  min_price: float = clean.MIN_SALE_PRICE) -> DataFrame:
    """Lineage pairs of one sales ingest as ``(key, value)`` text.

    ``dropped_rows = source_rows - kept_rows`` includes the duplicates;
    ``duplicate_rows`` counts rows removed by the natural-key dedupe. The raw
    file is read once, into one stored row per borough.
    """
    coerced = raw.select(decode_borough("borough").alias("b"), parse_number("sale_price").alias("sale_price"),
                         parse_number("gross_square_feet").alias("gross_sqft"))
    market = F.coalesce((F.col("sale_price") >= F.lit(min_price)) & (F.col("gross_sqft") > 0), F.lit(False))
    per_borough = _pinned(coerced.groupBy("b").agg(F.count(F.lit(1)).alias("n"), F.count_if(market).alias("market")))
    kept = sales.select(F.count(F.lit(1))).scalar()
    sums = per_borough.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("source"), F.coalesce(F.sum("market"), F.lit(0)).alias("market")) \
        .withColumn("kept", kept)
    figures = {"source_rows": F.col("source"), "kept_rows": F.col("kept"), "dropped_rows": F.col("source") - F.col("kept"),
               "duplicate_rows": F.col("market") - F.col("kept")}
    totals = sums.select(F.inline(F.array(*[F.struct(F.lit(k).alias("key"), v.cast("long").alias("n")) for k, v in figures.items()])))
    boroughs = per_borough.where(F.col("b").isNotNull()).select(
        F.concat(F.lit("source_rows."), F.col("b")).alias("key"), "n")
    return totals.unionByName(boroughs).select("key", F.col("n").cast("string").alias("value"))


def check_sales(sales: DataFrame, min_rows: int = 1) -> int:
    """Guardrails of the sales ingest; returns the row count."""
    return guards.TableRules(
        "nyc_property_sales", rows=min_rows, filled=("borough", "sale_date", "sale_price", "gross_sqft"),
        key=("borough", "block", "lot", "sale_date", "sale_price"), numbers=("sale_price", "gross_sqft")).enforce(sales)


def _source_metrics(min_price: float) -> list:
    """Counts taken while the raw lines stream through the cleaning pass."""
    p, a = F.col("sale_price"), F.col("gross_sqft")
    metrics = [
        F.count(F.lit(1)).alias("source_rows"),
        F.count_if((p >= F.lit(min_price)) & (a > 0)).alias("market_rows"),
        F.count_if(p.isNull()).alias("price missing"),
        F.count_if(p == 0).alias("price == 0"),
        F.count_if((p > 0) & (p < F.lit(min_price))).alias("price < min"),
        F.count_if(a.isNull() | (a == 0)).alias("gross_sqft missing or 0"),
    ]
    metrics += [F.count_if(F.col("borough_code") == code).alias(f"source_rows.{name}")
                for code, name in BOROUGHS.items()]
    return metrics


def ingest_property_sales(numbered: DataFrame, target: str, min_rows: int = 1,
                          min_price: float = clean.MIN_SALE_PRICE) -> tuple[DataFrame, DataFrame]:
    """Clean, guard and write ``nyc_property_sales``; returns (sales, lineage).

    The raw lines are read once: while the cleaned sales are materialised,
    ``observe`` counts the source rows, the four drop reasons, the market
    rows and the source rows per borough, so the drop-reason profile, the
    survival per borough and the lineage need no further scan of the raw
    file. The profile and survival are logged; lineage is written beside the
    table. Nothing is written when a guard fails.
    """
    spark = numbered.sparkSession
    seen = Observation("sales_source")
    coerced = coerced_sales(numbered).observe(seen, *_source_metrics(min_price))
    market = market_sales(coerced, min_price)
    deduped = clean.keep_first(market, list(SALES_NATURAL_KEY), ["sale_id"])
    sales = _pinned(standardize_sales(deduped))
    counts = seen.get
    total = counts["source_rows"]
    kept = check_sales(sales, min_rows)
    per_borough = {r["borough"]: r["n"] for r in sales.groupBy("borough")
                   .agg(F.count(F.lit(1)).alias("n")).collect()}  # at most one row per borough
    log.info("sales ingest: %s", json.dumps({"read": counts, "kept": kept, "kept_by_borough": per_borough}, default=str))
    schemas.conform(sales, schemas.SALES).write.mode("overwrite").parquet(f"{target}/sales")
    stored = spark.read.parquet(f"{target}/sales")
    pairs = [("source_rows", total), ("kept_rows", kept), ("dropped_rows", total - kept),
             ("duplicate_rows", counts["market_rows"] - kept)]
    pairs += [(f"source_rows.{name}", counts[f"source_rows.{name}"]) for name in BOROUGHS.values()
              if counts[f"source_rows.{name}"]]
    lineage = spark.createDataFrame([(k, str(int(v))) for k, v in pairs], "key string, value string")
    lineage.coalesce(1).write.mode("overwrite").parquet(f"{target}/lineage")
    return stored, spark.read.parquet(f"{target}/lineage")


# ------------------------------------------------------------------- snapshot

def pipeline_meta(lineage: DataFrame, data_source: str = "real") -> DataFrame:
    spark = lineage.sparkSession
    src = spark.createDataFrame([("data_source", data_source)], "key string, value string")
    return lineage.select("key", "value").unionByName(src)


def recounted_meta(meta: DataFrame, sales: DataFrame) -> DataFrame:
    """Lineage for a smaller sales table: rows that are gone count as dropped."""
    gone = (meta.where("key = 'kept_rows'").select(F.max(F.col("value").cast("long"))).scalar()
            - sales.select(F.count(F.lit(1))).scalar())
    n = F.col("value").try_cast("long")
    value = (F.when(F.col("key") == "kept_rows", (n - gone).cast("string"))
             .when(F.col("key") == "dropped_rows", (n + gone).cast("string")).otherwise(F.col("value")))
    return meta.select("key", value.alias("value"))


def load_snapshot(store: SnapshotStore, companies: DataFrame, prices: DataFrame,
                  returns: DataFrame, sales: DataFrame, lineage: DataFrame,
                  data_source: str = "real") -> DataFrame:
    """Check foreign keys, publish one snapshot, report ``(table_name, rows)`` stored."""
    for label, child in (("daily_prices", prices), ("daily_returns", returns)):
        guards.expect_fk(child, "ticker", companies, "ticker", label)
    meta = pipeline_meta(lineage, data_source)
    load_id = store.publish({
        "companies": companies, "daily_prices": prices, "daily_returns": returns,
        "nyc_property_sales": sales, "pipeline_meta": meta,
    })
    return snapshot_counts(store.tables(load_id))


def snapshot_counts(tables: dict[str, DataFrame], names: Sequence[str] = SnapshotStore.ORDER
                    ) -> DataFrame:
    frames = [tables[n].select(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("rows"))
              for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
