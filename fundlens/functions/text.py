"""Text columns: missing-value tokens, Unicode trimming and contract-name cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that pandas' CSV reader treats as missing by default. A holdings export
# written by one tool and read back by another turns these into nulls, so every
# holdings job applies the same rule on the way in. Matching is exact.
NA_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Unicode whitespace as Python's str.strip() sees it: the Unicode White_Space
# class plus the four ASCII information separators.
_WS = r"[\s\x1c-\x1f]"


def na_to_null(col: Column | str) -> Column:
    """Null for a value that is exactly one of ``NA_TOKENS``; other text unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(*NA_TOKENS), c)


def strip_unicode(col: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (no-break spaces included)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, rf"(?U)^{_WS}+|{_WS}+$", "")


def canonical_ticker(col: Column | str) -> Column:
    """A ticker without outer whitespace and in upper case."""
    return F.upper(strip_unicode(col))


def has_outer_whitespace(col: Column | str) -> Column:
    """True when the text starts or ends with Unicode whitespace."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(rf"(?U)^{_WS}|{_WS}$")


# Full English month names, removed from contract names when followed by a year.
MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)


def clean_derivative_name(col: Column | str) -> Column:
    """Reduce a futures or options contract name to the issuer's name.

    Five steps, case-insensitive, with Unicode word boundaries:
    1. drop each full month name followed by one space and a four-digit year;
    2. drop each ``d/m/yyyy`` date (one or two digits for day and month);
    3. drop the whole word ``Future`` (``Futures`` stays);
    4. cut everything after the first whole word ``Limited`` or ``Ltd``;
    5. strip outer whitespace, keeping inner runs.

    ``'Acme Ltd. June 2024 Future'`` becomes ``'Acme Ltd'``.
    """
    c = F.col(col) if isinstance(col, str) else col
    months = "|".join(MONTH_NAMES)
    c = F.regexp_replace(c, rf"(?iU)\b(?:{months})\b \d{{4}}", "")
    c = F.regexp_replace(c, r"(?U)\d{1,2}/\d{1,2}/\d{4}", "")
    c = F.regexp_replace(c, r"(?iU)\bFuture\b", "")
    c = F.regexp_replace(c, r"(?iU)\b(Limited|Ltd)\b.*", "$1")
    return strip_unicode(c)
