"""Text column expressions: trimming, keys, months and fixed formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelmark.functions.numeric import col_, round_half_away


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space of any kind (``trim`` leaves tabs)."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def iso_date(c: Column | str) -> Column:
    return F.date_format(col_(c), "yyyy-MM-dd")


def month_of(c: Column | str) -> Column:
    """Calendar month of a date as ``yyyy-MM`` text."""
    return F.date_format(col_(c), "yyyy-MM")


def price_key(ticker: Column | str = "ticker", date: Column | str = "date") -> Column:
    """Record key of a price row: ``'<ticker> <yyyy-MM-dd>'``."""
    return F.concat(col_(ticker), F.lit(" "), iso_date(date))


def fixed(c: Column | str, places: int, null_as_zero: bool = False) -> Column:
    """``%.<places>f`` of a value rounded half away from zero."""
    v = round_half_away(c, places)
    if null_as_zero:
        v = F.coalesce(v, F.lit(0.0))
    return F.format_string(f"%.{places}f", v)


def signed_fixed(c: Column | str, places: int) -> Column:
    """Like :func:`fixed` with an explicit sign, as ``+9.03`` or ``-4.10``."""
    return F.format_string(f"%+.{places}f", round_half_away(c, places))


def grouped(c: Column | str, places: int = 0) -> Column:
    """Thousands commas and ``places`` decimals, rounded half away from zero."""
    return F.format_number(round_half_away(c, places), places)


def integer_text(c: Column | str) -> Column:
    return col_(c).cast("long").cast("string")


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(col_(c), F.current_timezone()))


def parse_date_text(c: Column | str, pattern: str) -> Column:
    """Parse text with one pattern; invalid or impossible dates become NULL."""
    return F.to_date(F.try_to_timestamp(col_(c), F.lit(pattern)))
