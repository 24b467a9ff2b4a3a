"""Numeric text: the strict number rule and printf-style percent text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign and exponent, padded by ASCII whitespace.
# Java's \d and \s are ASCII-only, so thousands separators, words, hex, Java
# suffixes ("1d"), "Infinity" and non-Latin digits all fail the rule.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def parse_number(col: Column | str) -> Column:
    """The text as a double when it matches ``NUMBER_PATTERN``, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(NUMBER_PATTERN), F.trim(c, F.lit(" \t\n\x0b\f\r")).try_cast("double"))


def is_junk_number(col: Column | str) -> Column:
    """True for non-null text that is not a number under ``NUMBER_PATTERN``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.isNotNull() & ~c.rlike(NUMBER_PATTERN), F.lit(False))


def _round_half_even_exact(x: Column, scale: int) -> Column:
    """Round the exact binary value of ``x`` to ``scale`` decimals, ties to even.

    ``p = x * 10**scale`` is inexact; Veltkamp's split recovers its rounding
    error ``e`` so that ``p + e`` is the exact product. Only a product that
    lands on an exact half needs ``e``: it then rounds towards the sign of
    ``e``; every other ``p`` rounds like the exact value.
    Returns the rounded product (an integral double).
    """
    m = float(10**scale)
    p = x * F.lit(m)
    t = x * F.lit(134217729.0)
    hi = t - (t - x)
    e = (hi * F.lit(m) - p) + (x - hi) * F.lit(m)
    fl = F.floor(p).cast("double")
    tie = (p - fl) == F.lit(0.5)
    return (
        F.when(tie & (e > 0), fl + 1)
        .when(tie & (e < 0), fl)
        .otherwise(F.rint(p))
    )


def percent_text(x: Column) -> Column:
    """``x`` as text with two decimals and a ``%`` sign, rounded as printf does.

    Java's formatter rounds the shortest decimal form half-up (3.125 gives
    3.13, 2.675 gives 2.68); printf rounds the exact binary value, ties to
    even (3.12 and 2.67). Values of 1e15 and above are already integral.
    """
    n = _round_half_even_exact(x, 2)
    exact = (n.cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)").cast("string")
    big = F.format_string("%.2f", x)
    return F.concat(F.when(F.abs(x) < F.lit(1e15), exact).otherwise(big), F.lit("%"))
