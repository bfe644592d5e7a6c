"""The API sales feed: cleaning, resume selection and the idempotent merge.

The feed arrives in fetch order, with late rows and repeated fetches. The
store keeps one row per natural key; stored rows win over new ones, so a
replayed batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelmark import schemas
from parcelmark.functions import (
    decode_borough,
    parse_date_text,
    parse_number,
    round_half_away,
    strip_ws,
    utc_date,
)
from parcelmark.operators import clean, guards
from parcelmark.session import shared_root
from parcelmark.operators.ordered import max_of_strictly_earlier
from parcelmark.sources.feed_store import FEED_KEY, FeedStore

def feed_sale_date(c: Column | str = "sale_date") -> Column:
    """The date of an API sale: its first 10 characters, NULL when unreadable."""
    return parse_date_text(F.substring(c, 1, 10) if isinstance(c, str) else F.substring(c, 1, 10),
                           "yyyy-MM-dd")


def coerced_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with numbers coerced (commas and white space removed), nothing dropped."""
    return feed.select(
        "record_id", "fetched_at",
        decode_borough(strip_ws("borough"), as_text=True).alias("borough"),
        strip_ws("neighborhood").alias("neighborhood"),
        strip_ws("building_class_category").alias("building_class_category"),
        parse_number("sale_price", strip="commas").alias("sale_price"),
        feed_sale_date("sale_date").alias("sale_date"),
        parse_number("gross_square_feet", strip="commas").alias("gross_sqft"),
        parse_number("year_built", strip="commas").try_cast("int").alias("year_built"),
    )


def clean_feed(feed: DataFrame, min_price: float = clean.MIN_SALE_PRICE) -> DataFrame:
    """Market sales of the feed, with fetch metadata kept for ordering."""
    return clean.filter_market_sales(coerced_feed(feed), "sale_price", "gross_sqft", min_price)


def feed_drop_reasons(feed: DataFrame, min_price: float = clean.MIN_SALE_PRICE) -> DataFrame:
    """Why pulled API sales would be dropped as non-market: four overlapping reasons."""
    c = feed.select(parse_number("sale_price", strip="commas").alias("sale_price"),
                    parse_number("gross_square_feet", strip="commas").alias("gross_sqft"))
    return clean.drop_reason_profile(c, "sale_price", "gross_sqft", min_price)


def resume_mark(stored: DataFrame | None, since: str | None = None, full: bool = False,
                date_col: str = "sale_date") -> Column | None:
    """The resume date: none if ``full``, else ``since``, else the stored maximum date."""
    if full:
        return None
    if since is not None:
        return F.to_date(F.lit(since))
    if stored is None:
        return None
    return stored.select(F.max(date_col)).scalar()


def resume_rows(feed: DataFrame, stored: DataFrame | None, since: str | None = None,
                full: bool = False) -> DataFrame:
    """Raw feed rows dated on or after the resume date; every row when there is none.

    With a resume date, rows with an unreadable date are left out.
    """
    mark = resume_mark(stored, since, full)
    if mark is None:
        return feed
    day = feed_sale_date("sale_date")
    return feed.where(F.coalesce(day >= mark, F.lit(mark).isNull()))


def merge_feed(stored: DataFrame | None, new: DataFrame, keys: Sequence[str] = FEED_KEY,
               full: bool = False) -> DataFrame:
    """Stored rows plus new ones, one row per key; NULL keys compare equal.

    A stored row beats a new one; among new rows the earliest ``fetched_at``,
    then the smallest ``record_id`` wins. With ``full``, new rows alone.
    """
    cols = schemas.FEED_SALES.fieldNames()
    fresh = new.select(*cols, F.lit(1).alias("_src"), F.col("fetched_at").alias("_at"),
                       F.col("record_id").alias("_rid"))
    if stored is None or full:
        both = fresh
    else:
        old = stored.select(*cols, F.lit(0).alias("_src"), F.lit(None).cast("timestamp").alias("_at"),
                            F.lit(None).cast("string").alias("_rid"))
        both = old.unionByName(fresh)
    kept = clean.keep_first(both, list(keys), [F.col("_src"), F.col("_at").asc_nulls_first(),
                                               F.col("_rid").asc_nulls_first()])
    return kept.select(*cols)


def check_feed(batch: DataFrame, least: int = 1) -> int:
    """Fail when too few rows survive cleaning, or one lacks a required field."""
    return guards.TableRules("feed_sales", rows=least, filled=("borough", "sale_date", "sale_price", "gross_sqft")).enforce(batch)


def incremental_merge(feed: DataFrame, stored: DataFrame | None, target: str,
                      since: str | None = None, full: bool = False) -> DataFrame:
    """Clean a pulled batch, merge it into the stored feed, guard, and write ``target``.

    ``target`` must be a new folder, never the one ``stored`` is read from.
    A pull without rows leaves the store unchanged; one of which no row
    survives cleaning fails, whatever the store holds.
    """
    pulled = resume_rows(feed, stored, since, full)
    shared_root(feed.sparkSession)
    batch = clean_feed(pulled).checkpoint()
    check_feed(batch, least=0 if pulled.isEmpty() else 1)
    merged = merge_feed(stored, batch, full=full)
    schemas.conform(merged, schemas.FEED_SALES).write.mode("overwrite").parquet(target)
    return merged.sparkSession.read.schema(schemas.FEED_SALES).parquet(target)


def merge_batch(store: FeedStore, feed: DataFrame, since: str | None = None, full: bool = False) -> DataFrame:
    """Clean one pulled batch, add it to the lasting store and return the stored sales.

    Rows dated before the resume date are ignored: none if ``full``, which also replaces what
    was stored, else ``since``, else the newest stored sale. A batch without such rows leaves
    the store unchanged; one of which no row survives cleaning, or whose rows lack a required
    field, fails and leaves it unchanged too.
    """
    newest = None if full else since or store.newest_sale
    pulled = resume_rows(feed, None, since=str(newest) if newest else None)
    shared_root(feed.sparkSession)
    batch = clean_feed(pulled).withColumn("pull_day", F.lit(None).cast("date")).checkpoint()
    taken = pulled.count()
    if check_feed(batch, least=min(taken, 1)):
        resumed = F.to_date(F.lit(str(newest))) if newest else F.lit(None).cast("date")
        fetched, resume = feed.agg(F.count("*"), F.max(resumed)).first()
        store.add(batch, [{"pull_day": None, "resume_date": resume, "fetched": fetched, "skipped": fetched - taken}], full)
    return store.sales()


def scheduled_pulls(store: FeedStore, feed: DataFrame, min_price: float = clean.MIN_SALE_PRICE) -> DataFrame:
    """Add the daily pulls in ``feed`` to the store in turn, and return what each one did.

    A pull is all rows fetched on one UTC day. It resumes from the newest sale stored before
    it and adds nothing if none of its sales survives or one lacks a required field. Whether
    a pull succeeds, and up to which date, follows from three figures of each pull, so the
    outcome of any number of pulls is worked out first and their rows are added in one merge:
    running them one by one gives the same store and log. Returns ``pull_day, resume_date,
    fetched, skipped, added, stored`` for the pulls of this call.
    """
    spark = feed.sparkSession
    shared_root(spark)
    rows = coerced_feed(feed).withColumn("pull_day", utc_date("fetched_at")).checkpoint()
    market = (F.col("sale_price") >= F.lit(min_price)) & (F.col("gross_sqft") > 0)
    dated = lambda *more: F.max(F.when(reduce(lambda x, y: x & y, more, market), F.col("sale_date")))
    figures = rows.groupBy("pull_day").agg(
        dated().alias("newest"), dated(F.col("borough").isNull()).alias("faulty"),
        F.coalesce(F.bool_or(market & F.col("sale_date").isNull()), F.lit(False)).alias("undated")).orderBy("pull_day").collect()  # one row a day
    newest, outcomes = store.newest_sale, []
    for pull in figures:
        reaches = lambda day: day is not None and (newest is None or day >= newest)
        succeeds = reaches(pull["newest"]) and not reaches(pull["faulty"]) and not (newest is None and pull["undated"])
        outcomes.append((pull["pull_day"], newest, succeeds))
        newest = pull["newest"] if succeeds else newest
    planned = spark.createDataFrame(outcomes, "day date, resume_date date, succeeds boolean")
    rows = rows.join(F.broadcast(planned), F.col("pull_day").eqNullSafe(F.col("day")))
    before = F.coalesce(F.col("sale_date") < F.col("resume_date"), F.lit(False))
    pulls = rows.groupBy("pull_day", "resume_date").agg(F.count("*").alias("fetched"), F.count_if(before).alias("skipped")).orderBy("pull_day").collect()  # one row a day
    store.add(rows.where(market & F.col("succeeds") & ~before & F.col("sale_date").isNotNull()), [r.asDict() for r in pulls])
    return store.last_pulls()


def late_arrivals(feed: DataFrame) -> DataFrame:
    """Per pull day: rows fetched, rows dated before what earlier pulls reached, and max lag.

    The mark of a row is the largest sale date among rows fetched strictly
    earlier: a running maximum over the global fetch order, computed without
    a single-partition window.
    """
    rows = feed.select("fetched_at", feed_sale_date("sale_date").alias("d"))
    marked = max_of_strictly_earlier(rows, "fetched_at", "d", "_mark")
    day = utc_date("fetched_at")
    return (marked.groupBy(day.alias("pull_day")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col("d") < F.col("_mark")).cast("long").alias("late_rows"),
        F.max(F.datediff(day, F.col("d"))).cast("long").alias("max_lag_days"))
        .orderBy("pull_day"))


def month_revisions(feed: DataFrame, min_price: float = clean.MIN_SALE_PRICE) -> DataFrame:
    """Per sale month: distinct market sales, and how many arrived after the month closed.

    A sale is one natural key of the cleaned feed; its arrival is the UTC day
    of its earliest fetch. ``revised`` counts sales that arrived after the last
    day of their sale month, which is how much late rows move a month's figure
    after the month is over. One grouped aggregate per level; no window.
    """
    sales = clean_feed(feed, min_price)
    first = sales.groupBy(*FEED_KEY).agg(F.min("fetched_at").alias("_t"))
    agg = first.groupBy(F.date_format("sale_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("sales"),
        F.count_if(utc_date("_t") > F.last_day("sale_date")).cast("long").alias("revised"))
    return agg.select("month", "sales", "revised",
                      round_half_away(F.col("revised") * 100.0 / F.col("sales"), 1).alias("pct_revised")) \
        .orderBy("month")


def monthly_feed_volume(store: DataFrame) -> DataFrame:
    """Rows of the feed store per month of sale."""
    return (store.groupBy(F.date_format("sale_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).cast("long").alias("sales")).orderBy("month"))


__all__ = [
    "FEED_KEY", "check_feed", "clean_feed", "coerced_feed", "feed_drop_reasons",
    "incremental_merge", "late_arrivals", "merge_batch", "merge_feed", "month_revisions", "monthly_feed_volume",
    "resume_mark", "resume_rows", "scheduled_pulls",
]
