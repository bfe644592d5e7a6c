"""Column expressions: rounding, safe division, parsing, keys and formats."""

from parcelmark.functions.codes import BOROUGHS, decode, decode_borough
from parcelmark.functions.numeric import (
    PLAIN_DECIMAL,
    parse_number,
    pearson,
    ratio,
    round_half_away,
)
from parcelmark.functions.text import (
    fixed,
    grouped,
    integer_text,
    iso_date,
    month_of,
    parse_date_text,
    price_key,
    signed_fixed,
    strip_ws,
    utc_date,
)

__all__ = [
    "BOROUGHS", "PLAIN_DECIMAL", "decode", "decode_borough", "fixed", "grouped",
    "integer_text", "iso_date", "month_of", "parse_date_text", "parse_number",
    "pearson", "price_key", "ratio", "round_half_away", "signed_fixed", "strip_ws", "utc_date",
]
