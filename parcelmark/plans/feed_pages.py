"""Market sales from the stored JSON answers of the sales API.

A page is good when it is an array of objects. Error objects and cut-off
answers are set aside whole; the API sends their sales again in a later page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelmark import schemas
from parcelmark.plans import feed
from parcelmark.session import shared_root

FIELDS = ("borough", "neighborhood", "building_class_category", "sale_price", "sale_date", "gross_square_feet", "year_built")


def read_pages(feed_pages: DataFrame) -> DataFrame:
    """Pages with their ``sales`` (an array of variants), or the ``reason`` why they have none."""
    parsed = feed_pages.select("page_path", "fetched_at", F.try_parse_json("body").alias("body"))
    kind = F.schema_of_variant("body")
    sales = F.when(kind.startswith("ARRAY"), F.try_variant_get("body", "$", "array<variant>"))
    only_objects = F.forall("sales", lambda s: F.coalesce(F.schema_of_variant(s).startswith("OBJECT"), F.lit(False)))
    reason = (F.when(F.col("body").isNull(), F.lit("no complete JSON"))
              .when(F.col("sales").isNull(), F.lit("no array"))
              .when(~only_objects, F.lit("an element is no object")))
    return parsed.withColumn("sales", sales).select("page_path", "fetched_at", "sales", reason.alias("reason"))


def page_records(pages: DataFrame) -> DataFrame:
    """Rows like those of the feed table. Record ids sort by page and place in the page."""
    rows = pages.where("reason is null").select("page_path", "fetched_at", F.posexplode("sales").alias("place", "sale"))
    record_id = F.concat("page_path", F.lit("\u0001"), F.lpad(F.col("place").cast("string"), 10, "0"))
    return rows.select(record_id.alias("record_id"), "fetched_at",
                       *[F.try_variant_get("sale", f"$.{c}", "string").alias(c) for c in FIELDS])


def ingest_feed_pages(feed_pages: DataFrame, target: str) -> DataFrame:
    """Write ``sales``, ``bad_pages`` and ``drop_reasons`` below ``target``, each replaced whole.

    Fails before sales are written when no market sale survives or one lacks a
    required field.
    """
    spark = feed_pages.sparkSession
    shared_root(spark)
    pages = read_pages(feed_pages)
    pages.where("reason is not null").select("page_path", "reason").write.mode("overwrite").parquet(f"{target}/bad_pages")
    records = page_records(pages).checkpoint()
    feed.feed_drop_reasons(records).write.mode("overwrite").parquet(f"{target}/drop_reasons")
    batch = feed.clean_feed(records)
    feed.check_feed(batch)
    schemas.conform(feed.merge_feed(None, batch), schemas.FEED_SALES).write.mode("overwrite").parquet(f"{target}/sales")
    return spark.read.parquet(f"{target}/sales")
