"""File sources and sinks: per-ticker CSV bars, mapped CSVs, API JSON pages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from parcelmark.errors import DataQualityError
from parcelmark.functions.text import parse_date_text

# Columns of one per-ticker bar file and the names they take in price_bars.
BAR_FILE_COLUMNS = {
    "Date": "bar_date",
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Volume": "volume",
    "OpenInt": "open_int",
}

# Fields of one sale record in an API page.
API_SALE_FIELDS = (
    "borough", "neighborhood", "building_class_category", "sale_price",
    "sale_date", "gross_square_feet", "year_built",
)


def scan_ticker_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read per-ticker bar CSVs (``<ticker>.us.txt``) into the price_bars shape.

    Values are bound by each file's own header line, whatever the order of its
    columns and however many others it has. ``OpenInt`` may be absent and is
    then null; a file without another column stops the read and is named.
    ``source_file`` keeps the file name, from which the ticker is derived.
    """
    lines = spark.read.text(paths if isinstance(paths, str) else list(paths)).select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_name").alias("source_file"),
        F.transform(F.split("value", ","), lambda v: F.btrim(v, F.lit(' "\r'))).alias("_values"))
    is_header = F.array_contains("_values", "Date")
    headers = lines.groupBy("_file").agg(F.max(F.when(is_header, F.col("_values"))).alias("_names"))
    needed = F.array(*[F.lit(c) for c in BAR_FILE_COLUMNS if c != "OpenInt"])
    lacking = F.array_except(needed, F.coalesce("_names", F.array().cast("array<string>")))
    broken = headers.where(F.size(lacking) > 0).agg(F.count("*"), F.min(F.struct("_file", lacking))).first()
    if broken[0]:
        raise DataQualityError(f"{broken[0]} price files lack columns, first {broken[1][0]}: {', '.join(broken[1][1])}")

    def pick(name: str):
        place = F.array_position("_names", name).cast("int")
        return F.when(place > 0, F.get("_values", place - 1))

    return lines.where(~is_header).join(headers, "_file").select(
        "source_file",
        parse_date_text(pick("Date"), "yyyy-MM-dd").alias("bar_date"),
        *[pick(c).try_cast("double").alias(c.lower()) for c in ("Open", "High", "Low", "Close")],
        pick("Volume").try_cast("long").alias("volume"),
        pick("OpenInt").try_cast("long").alias("open_int"),
    )


def scan_csv_mapped(spark: SparkSession, path: str | Sequence[str],
                    mapping: Mapping[str, str]) -> DataFrame:
    """Read a CSV with a header and keep only ``mapping``'s columns, renamed."""
    raw = spark.read.option("header", True).csv(path if isinstance(path, str) else list(path))
    return raw.select([F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


def scan_json_pages(spark: SparkSession, landing_dir: str,
                    fields: Sequence[str] = API_SALE_FIELDS, since: str | None = None) -> DataFrame:
    """Read API pages (JSON arrays of records) from a landing directory.

    Every field is read as text; with ``since``, only records whose sale date
    (first 10 characters) is on or after it are kept.
    """
    schema = StructType([StructField(f, StringType()) for f in fields])
    df = spark.read.schema(schema).option("multiLine", True).json(landing_dir)
    if since is not None:
        day = parse_date_text(F.substring("sale_date", 1, 10), "yyyy-MM-dd")
        df = df.where(day >= F.to_date(F.lit(since)))
    return df


def sink_csv_overwrite(df: DataFrame, path: str) -> None:
    """Write a stage result as CSV with a header; a rerun replaces it."""
    df.write.mode("overwrite").option("header", True).csv(path)
