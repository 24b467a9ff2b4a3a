"""Disclosure months: strict ISO parsing and month arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM or YYYY-MM-DD with ASCII digits (Java's \d is ASCII-only).
ISO_MONTH_PATTERN = r"^\d{4}-\d{2}(-\d{2})?$"


def parse_month(col: Column | str) -> Column:
    """First day of the month named by ``YYYY-MM`` or ``YYYY-MM-DD`` text, else null.

    The month and day must exist: ``2024-13``, ``2024-02-30``, ``2024_06`` and
    ``Jun-2024`` give null.
    """
    c = F.col(col) if isinstance(col, str) else col
    full = F.when(F.length(c) == 7, F.concat(c, F.lit("-01"))).otherwise(c)
    d = F.try_to_date(full, "yyyy-MM-dd")
    return F.when(c.rlike(ISO_MONTH_PATTERN), F.trunc(d, "month"))


def month_of(col: Column | str) -> Column:
    """``yyyy-MM`` text of the month named by ISO month or date text, else null."""
    return F.date_format(parse_month(col), "yyyy-MM")


def is_month_text(col: Column | str) -> Column:
    """True when the text parses to a month under ``parse_month``."""
    return parse_month(col).isNotNull()


def month_end_date(month_year: Column | str) -> Column:
    """Last calendar day of a ``yyyy-MM`` month."""
    c = F.col(month_year) if isinstance(month_year, str) else month_year
    return F.last_day(F.to_date(F.concat(c, F.lit("-01"))))


DAY_MICROS = 86400 * 1000000


def utc_date(moment: Column | str) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / F.lit(DAY_MICROS)).cast("int"))


def utc_midnight(day: Column) -> Column:
    """The moment a day begins in UTC, whatever the session's time zone."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(DAY_MICROS))
