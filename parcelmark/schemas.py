"""Declared schemas of the stored tables, in storage column order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


_TYPES = {"string": StringType, "date": DateType, "double": DoubleType, "int": IntegerType,
          "long": LongType, "timestamp": TimestampType, "boolean": BooleanType}


def ddl(text: str) -> StructType:
    """A flat schema from ``"name type, ..."``; importable without a running session."""
    fields = []
    for part in text.split(","):
        name, kind = part.split()
        fields.append(StructField(name, _TYPES[kind]()))
    return StructType(fields)

COMPANIES = ddl(
    "ticker string, name string, sector string, industry string, "
    "market_cap double, is_nyc_hq int")

DAILY_PRICES = ddl(
    "ticker string, date date, open double, high double, low double, "
    "close double, volume long")

DAILY_RETURNS = ddl(
    "ticker string, date date, daily_return double, ma_7 double, ma_30 double")

SALES = ddl(
    "sale_id long, borough string, block int, lot int, neighborhood string, "
    "building_class_category string, sale_price double, sale_date date, "
    "gross_sqft double, year_built int")

FEED_SALES = ddl(
    "borough string, neighborhood string, building_class_category string, "
    "sale_price double, sale_date date, gross_sqft double, year_built int")

PIPELINE_META = ddl("key string, value string")

DQ_RUNS = ddl(
    "run_id long, run_at timestamp, data_source string, checks_run long, "
    "checks_passed long, checks_warned long, checks_failed long")

DQ_RESULTS = ddl(
    "run_id long, check_id string, table_name string, dimension string, "
    "severity string, description string, rows_checked long, rows_failed long, "
    "pass_rate double, threshold double, status string")

# order_value keeps the number a check sorts its exceptions by (|z| for the
# return-outlier check), so samples can be drawn after the run is stored.
DQ_EXCEPTIONS = ddl(
    "run_id long, check_id string, record_key string, value string, order_value double")

SNAPSHOT_TABLES = {
    "companies": COMPANIES,
    "daily_prices": DAILY_PRICES,
    "daily_returns": DAILY_RETURNS,
    "nyc_property_sales": SALES,
    "pipeline_meta": PIPELINE_META,
}


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns, in its order."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
