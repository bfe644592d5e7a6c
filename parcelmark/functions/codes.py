"""Code lookups written as CASE expressions (no join, no UDF)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelmark.functions.numeric import col_

# Borough codes of the property-sales files and their names.
BOROUGHS: dict[int, str] = {
    1: "Manhattan",
    2: "Bronx",
    3: "Brooklyn",
    4: "Queens",
    5: "Staten Island",
}


def decode(c: Column | str, mapping: Mapping[object, str]) -> Column:
    """Map each code to its label; codes outside the mapping give NULL."""
    src = col_(c)
    expr = None
    for code, label in mapping.items():
        expr = (F.when(src == F.lit(code), F.lit(label)) if expr is None
                else expr.when(src == F.lit(code), F.lit(label)))
    return expr if expr is not None else F.lit(None).cast("string")


def decode_borough(c: Column | str, as_text: bool = False) -> Column:
    """Borough code (an int, or its text in the API feed) to its name."""
    if as_text:
        return decode(c, {str(k): v for k, v in BOROUGHS.items()})
    return decode(c, BOROUGHS)
