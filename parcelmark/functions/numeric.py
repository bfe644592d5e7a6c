"""Numeric column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or
# a bare fraction. Anything else (dashes, words, exponents, NaN) is not a number.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

_EDGE_SPACE = r"^\s+|\s+$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, places: int = 0) -> Column:
    """Round half away from zero to ``places`` decimals.

    Written as ``sign(x) * floor(|x| * 10^n + 0.5) / 10^n`` so that the result
    is plain IEEE arithmetic, identical in any engine, and a rounded zero is
    never printed as ``-0.0``.
    """
    x = col_(c).cast("double")
    scale = float(10**places)
    r = F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)
    return F.when(r == 0, F.lit(0.0)).otherwise(r)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double, NULL when the divisor is 0 or NULL."""
    return F.try_divide(col_(numerator).cast("double"), col_(denominator).cast("double"))


def parse_number(text: Column | str, strip: str = "edges") -> Column:
    """Text to double; anything that is not a plain decimal number becomes NULL.

    ``strip="edges"`` trims surrounding white space (bulk file);
    ``strip="commas"`` also removes thousands commas and any white space (API feed).
    """
    t = col_(text)
    if strip == "commas":
        t = F.regexp_replace(t, r"[,\s]", "")
    else:
        t = F.regexp_replace(t, _EDGE_SPACE, "")
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Population Pearson correlation over rows where both values are present.

    Spark's ``corr`` raises on a constant series under ANSI mode; this form
    returns NULL when either deviation is 0.
    """
    xc, yc = col_(x), col_(y)
    both = xc.isNotNull() & yc.isNotNull()
    xs = F.when(both, xc)
    ys = F.when(both, yc)
    return F.try_divide(F.covar_pop(xs, ys), F.stddev_pop(xs) * F.stddev_pop(ys))
