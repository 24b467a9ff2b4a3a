"""The common first steps of every holdings job.

* ``normalize_lines``: NA tokens to null in the twelve data columns.
* ``valued_lines``: lines with a numeric value and a manager, fund and period;
  the lines every weight and concentration figure is computed from.
* ``monthly_lines``: valued lines whose period names a calendar month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.dates import month_of
from fundlens.functions.numbers import is_junk_number, parse_number
from fundlens.functions.text import NA_TOKENS, na_to_null
from fundlens.sources.tables import HOLDING_COLUMNS


def normalize_lines(lines: DataFrame) -> DataFrame:
    """Turn NA tokens into nulls in the twelve data columns; other columns pass through."""
    return lines.select(
        *[na_to_null(c).alias(c) if c in HOLDING_COLUMNS else F.col(c) for c in lines.columns]
    )


def coerce_numbers(lines: DataFrame) -> DataFrame:
    """Normalised lines with ``quantity`` and ``investment_value`` parsed to doubles.

    Text failing the number rule becomes null; ``quantity_junk`` and
    ``value_junk`` flag non-null text that was not a number.
    """
    return lines.select(
        "line_id",
        parse_number("quantity").alias("quantity"),
        parse_number("investment_value").alias("investment_value"),
        is_junk_number("quantity").alias("quantity_junk"),
        is_junk_number("investment_value").alias("value_junk"),
    )


def valued_lines(normalized: DataFrame) -> DataFrame:
    """Lines with a numeric value and non-null manager, fund and period.

    ``value`` is the parsed ``investment_value``; zero and negative values stay
    and repeated lines count each time.
    """
    value = parse_number("investment_value")
    return normalized.withColumn("value", value).where(
        F.col("value").isNotNull()
        & F.col("amc").isNotNull()
        & F.col("fund").isNotNull()
        & F.col("period").isNotNull()
    )


def monthly_lines(valued: DataFrame) -> DataFrame:
    """Valued lines whose period is ISO month or date text naming a real month, with ``month_year``."""
    return valued.withColumn("month_year", month_of("period")).where(F.col("month_year").isNotNull())


def equity_lines(monthly: DataFrame) -> DataFrame:
    """Monthly lines of listed equity with an ISIN."""
    return monthly.where((F.col("holding_type") == "Equity Listed") & F.col("isin").isNotNull())


def _sql_na(col: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)
    return f"CASE WHEN {col} IN ({tokens}) THEN NULL ELSE {col} END"


_SQL_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def sql_number(col: str) -> str:
    """DuckDB text for the number rule applied to ``col``."""
    return (
        f"CASE WHEN regexp_matches({col}, '{_SQL_NUMBER}') "
        f"THEN TRY_CAST(regexp_replace({col}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"
    )


def sql_month(col: str) -> str:
    """DuckDB text for the month rule applied to ``col`` (``yyyy-MM`` or null)."""
    return (
        f"CASE WHEN regexp_matches({col}, '^\\d{{4}}-\\d{{2}}(-\\d{{2}})?$') THEN strftime(try_strptime("
        f"CASE WHEN length({col}) = 7 THEN {col} || '-01' ELSE {col} END, '%Y-%m-%d'), '%Y-%m') END"
    )


# DuckDB views shared by the reference SQL of the holdings jobs: normalised
# lines, valued lines (the kept lines of the weights table) and monthly lines.
HOLDINGS_SQL_PRELUDE = (
    "WITH normalized AS (SELECT line_id, source_file, loaded_at, "
    + ", ".join(f"{_sql_na(c)} AS {c}" for c in HOLDING_COLUMNS)
    + " FROM holding_lines),\n"
    + "valued AS (SELECT *, "
    + sql_number("investment_value")
    + " AS value FROM normalized),\n"
    + "kept AS (SELECT * FROM valued WHERE value IS NOT NULL AND amc IS NOT NULL "
    + "AND fund IS NOT NULL AND period IS NOT NULL),\n"
    + "monthly AS (SELECT * FROM (SELECT *, "
    + sql_month("period")
    + " AS month_year FROM kept) WHERE month_year IS NOT NULL)"
)

# Reference SQL: NA normalisation of the holdings export.
NORMALIZED_LINES_SQL = HOLDINGS_SQL_PRELUDE + "\nSELECT * FROM normalized"

# Reference SQL: numbers parsed from quantity and value text.
NUMERIC_COERCION_SQL = (
    HOLDINGS_SQL_PRELUDE
    + "\nSELECT line_id, "
    + sql_number("quantity")
    + " AS quantity, "
    + sql_number("investment_value")
    + " AS investment_value, "
    + "coalesce(quantity IS NOT NULL AND NOT regexp_matches(quantity, '"
    + _SQL_NUMBER
    + "'), false) AS quantity_junk, "
    + "coalesce(investment_value IS NOT NULL AND NOT regexp_matches(investment_value, '"
    + _SQL_NUMBER
    + "'), false) AS value_junk FROM normalized"
)

# Reference SQL: every distinct period text and the month it names.
PERIOD_PARSING_SQL = (
    HOLDINGS_SQL_PRELUDE
    + "\nSELECT period, "
    + sql_month("period")
    + " AS month_year, count(*) AS n_lines FROM normalized WHERE period IS NOT NULL GROUP BY period"
)


def period_parsing(normalized: DataFrame) -> DataFrame:
    """Each distinct non-null period text, the month it names (or null) and its line count."""
    return (
        normalized.where(F.col("period").isNotNull())
        .groupBy("period")
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .select("period", month_of("period").alias("month_year"), "n_lines")
    )
