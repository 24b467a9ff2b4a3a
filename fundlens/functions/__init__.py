"""Column-level building blocks: text, numbers, months and market classes."""

from fundlens.functions.dates import is_month_text, month_end_date, month_of, parse_month
from fundlens.functions.market import classify_market_cap
from fundlens.functions.numbers import is_junk_number, parse_number, percent_text
from fundlens.functions.text import (
    NA_TOKENS,
    clean_derivative_name,
    has_outer_whitespace,
    na_to_null,
    strip_unicode,
)

__all__ = [
    "NA_TOKENS",
    "clean_derivative_name",
    "classify_market_cap",
    "has_outer_whitespace",
    "is_junk_number",
    "is_month_text",
    "month_end_date",
    "month_of",
    "na_to_null",
    "parse_month",
    "parse_number",
    "percent_text",
    "strip_unicode",
]
