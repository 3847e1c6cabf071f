"""Exact decimal rounding of doubles and strict parsing of confidence text.

Rounding a double to ``d`` decimals "exactly" means rounding its exact binary
value, with exact halves going to the even neighbour.  Spark's ``round`` and
``bround`` go through the shortest decimal text of the double instead, which
differs on values such as 0.00015 (a double slightly below the half).  The
expressions here split ``x * 10**d`` into a double and its exact rounding
error (Dekker's product) and decide the direction from the sign of the
remainder, all as plain JVM arithmetic inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from phylloscope.functions.text import UNICODE_SPACE

_SPLIT = 134217729.0  # 2**27 + 1, Veltkamp's splitting constant


def _exact_scaled(x: Column, scale: float) -> tuple[Column, Column]:
    """``(p, e)`` with ``p + e == x * scale`` exactly, ``scale`` a power of ten below 2**26."""
    c = x * F.lit(_SPLIT)
    hi = c - (c - x)
    lo = x - hi
    p = x * F.lit(scale)
    e = (hi * F.lit(scale) - p) + lo * F.lit(scale)
    return p, e


def round_half_even_units(x: Column, decimals: int) -> Column:
    """``x * 10**decimals`` rounded to an integer (long), from x's exact value, halves to even.

    Meant for finite values of moderate size such as confidences and percentages.
    """
    scale = float(10 ** decimals)
    p, e = _exact_scaled(x, scale)
    n = F.floor(p)
    # Exact remainder above n + 0.5; its sign decides the direction.
    s = (p - n - F.lit(0.5)) + e
    up = (s > 0) | ((s == 0) & (F.pmod(n, F.lit(2)) == 1))
    return (n + F.when(up, 1).otherwise(0)).cast("long")


def round_half_even(x: Column, decimals: int) -> Column:
    """The double nearest to ``x`` rounded to ``decimals`` places from its exact value, halves to even."""
    return round_half_even_units(x, decimals) / F.lit(float(10 ** decimals))


# A decimal number: optional sign, digits and/or a fraction, optional exponent.
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_POS_INF = ("inf", "+inf", "infinity", "+infinity")
_NEG_INF = ("-inf", "-infinity")
_NAN = ("nan", "+nan", "-nan")


def parse_confidence(text: Column) -> Column:
    """Parse confidence text into a double in [0, 1] rounded to 4 decimals.

    Surrounding Unicode white space is removed first.  Decimal numbers and
    ``nan`` / ``inf`` / ``infinity`` (any case, optional sign) are accepted;
    NULL and anything else, as well as NaN, give 0.0.  The value is then
    clamped to [0, 1] and rounded exactly to 4 decimals, halves to even.
    """
    t = F.regexp_replace(text, f"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")
    lowered = F.lower(t)
    value = (F.when(lowered.isin(*_POS_INF), F.lit(1.0))
             .when(lowered.isin(*_NEG_INF) | lowered.isin(*_NAN), F.lit(0.0))
             .when(t.rlike(_DECIMAL_TEXT), t.try_cast("double"))
             .otherwise(F.lit(0.0)))
    return clamp_round4(value)


def clamp_round4(value: Column) -> Column:
    """Clamp a double to [0, 1] (NaN and NULL give 0.0) and round it exactly to 4 decimals."""
    v = F.coalesce(F.nanvl(value, F.lit(0.0)), F.lit(0.0))
    v = F.least(F.greatest(v, F.lit(0.0)), F.lit(1.0))
    return round_half_even(v, 4)
