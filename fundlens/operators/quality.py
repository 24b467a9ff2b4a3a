"""Data-quality audits of the holdings export and the loaded documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.numbers import is_junk_number
from fundlens.functions.text import canonical_ticker, has_outer_whitespace, na_to_null
from fundlens.sources.tables import HOLDING_COLUMNS

NUMERIC_COLUMNS = ("quantity", "investment_value")


def holding_line_quality(lines: DataFrame) -> DataFrame:
    """Per data column: rows, missing cells (null or NA token), junk numbers and padded cells.

    One pass computes every column's counts; the result is then unpivoted to
    one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in HOLDING_COLUMNS:
        norm = na_to_null(c)
        aggs.append(F.count_if(norm.isNull()).alias(f"{c}__null"))
        aggs.append(F.count_if(F.coalesce(has_outer_whitespace(norm), F.lit(False))).alias(f"{c}__padded"))
        if c in NUMERIC_COLUMNS:
            aggs.append(F.count_if(is_junk_number(norm)).alias(f"{c}__junk"))
    wide = lines.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__null").alias("n_null"),
                (F.col(f"{c}__junk") if c in NUMERIC_COLUMNS else F.lit(None).cast("long")).alias("n_junk"),
                F.col(f"{c}__padded").alias("n_padded"),
            )
            for c in HOLDING_COLUMNS
        ]
    )
    return wide.select("n_rows", F.explode(rows).alias("r")).select(
        "r.column_name", "n_rows", "r.n_null", "r.n_junk", "r.n_padded"
    )


def duplicate_holding_lines(lines: DataFrame) -> DataFrame:
    """Groups of lines equal in all twelve data columns (null equals null), with their line ids.

    Grouping treats nulls as equal values. The id list of a group is only
    as long as the number of copies of one line.
    """
    return (
        lines.groupBy(*HOLDING_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.min("line_id").alias("first_line_id"),
            F.sort_array(F.collect_list("line_id")).alias("line_ids"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("n_copies") >= 2)
        .select("first_line_id", "n_copies", "line_ids", "last_loaded_at")
    )


def isin_name_conflicts(normalized: DataFrame) -> DataFrame:
    """ISINs of listed equity that appear under two or more distinct name texts."""
    lines = normalized.where(
        (F.col("holding_type") == "Equity Listed") & F.col("isin").isNotNull() & F.col("name").isNotNull()
    )
    per_name = lines.groupBy("isin", "name").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_name.groupBy("isin")
        .agg(
            F.count(F.lit(1)).alias("n_names"),
            F.sort_array(F.collect_list("name")).alias("names"),
            F.sum("_n").alias("n_lines"),
        )
        .where(F.col("n_names") >= 2)
    )


def ticker_variants(normalized: DataFrame) -> DataFrame:
    """Tickers that differ only by case or outer whitespace, grouped by their canonical form."""
    lines = normalized.where(F.col("ticker").isNotNull())
    per_raw = lines.groupBy("ticker").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "canonical", canonical_ticker("ticker")
    )
    return (
        per_raw.groupBy("canonical")
        .agg(
            F.sort_array(F.collect_list("ticker")).alias("variants"),
            F.sum("_n").alias("n_lines"),
        )
        .where(F.size("variants") >= 2)
    )


def document_resends(fund_docs: DataFrame) -> DataFrame:
    """Groups of loaded rows with byte-identical bodies.

    Rows are grouped by a SHA-256 digest of the body with its length, so the
    shuffle carries 40 bytes per row instead of bodies of up to hundreds of KB.
    """
    keyed = fund_docs.select(
        F.sha2("body", 256).alias("_h"), F.length("body").alias("_len"), "doc_seq", "loaded_at"
    )
    return (
        keyed.groupBy("_h", "_len")
        .agg(
            F.min("doc_seq").alias("first_doc_seq"),
            F.count(F.lit(1)).alias("n_copies"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("n_copies") >= 2)
        .select("first_doc_seq", "n_copies", "first_loaded_at", "last_loaded_at")
    )


_SQL_WS = r"[\s\pZ\x{85}\x{1c}-\x{1f}\x{0b}]"


def _sql_quality_column(c: str) -> str:
    from fundlens.operators.holdings import _sql_na, _SQL_NUMBER

    norm = _sql_na(c)
    junk = (
        f"count(CASE WHEN ({norm}) IS NOT NULL AND NOT regexp_matches({norm}, '{_SQL_NUMBER}') THEN 1 END)"
        if c in NUMERIC_COLUMNS
        else "CAST(NULL AS BIGINT)"
    )
    return (
        f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(CASE WHEN ({norm}) IS NULL THEN 1 END) AS n_null, "
        f"{junk} AS n_junk, count(CASE WHEN regexp_matches({norm}, '^{_SQL_WS}|{_SQL_WS}$') THEN 1 END) AS n_padded "
        f"FROM holding_lines"
    )


# Reference SQL: per-column missing, junk and padded counts.
HOLDING_LINE_QUALITY_SQL = "\nUNION ALL\n".join(_sql_quality_column(c) for c in HOLDING_COLUMNS)

# Reference SQL: groups of lines equal in all data columns.
DUPLICATE_HOLDING_LINES_SQL = (
    "SELECT min(line_id) AS first_line_id, count(*) AS n_copies, list_sort(list(line_id)) AS line_ids, "
    "max(loaded_at) AS last_loaded_at FROM holding_lines GROUP BY "
    + ", ".join(HOLDING_COLUMNS)
    + " HAVING count(*) >= 2"
)

# Reference SQL: byte-identical document bodies.
DOCUMENT_RESENDS_SQL = """
SELECT min(doc_seq) AS first_doc_seq, count(*) AS n_copies, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at FROM fund_docs GROUP BY body HAVING count(*) >= 2"""


def _prelude():
    from fundlens.operators.holdings import HOLDINGS_SQL_PRELUDE

    return HOLDINGS_SQL_PRELUDE


# Reference SQL: ISINs with several name texts.
ISIN_NAME_CONFLICTS_SQL = _prelude() + """,
e AS (SELECT isin, name, count(*) AS n FROM normalized
      WHERE holding_type = 'Equity Listed' AND isin IS NOT NULL AND name IS NOT NULL GROUP BY ALL)
SELECT isin, count(*) AS n_names, list_sort(list(name)) AS names, sum(n) AS n_lines
FROM e GROUP BY isin HAVING count(*) >= 2"""

# Reference SQL: tickers differing only by case or outer whitespace.
TICKER_VARIANTS_SQL = _prelude() + """,
t AS (SELECT ticker, count(*) AS n FROM normalized WHERE ticker IS NOT NULL GROUP BY ticker)
SELECT upper(regexp_replace(ticker, '^""" + _SQL_WS + "+|" + _SQL_WS + """+$', '', 'g')) AS canonical,
       list_sort(list(ticker)) AS variants, sum(n) AS n_lines
FROM t GROUP BY canonical HAVING count(*) >= 2"""
