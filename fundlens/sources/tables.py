"""Input tables, read with declared schemas so scans prune columns and push filters.

The four inputs:

* ``fund_docs``: one loaded Extended-JSON disclosure document per row;
* ``holding_lines``: the flat holdings export, all data columns as text;
* ``cap_quotes``: market-cap snapshots per exchange symbol;
* ``price_bars``: daily bars per symbol, the index included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The twelve data columns of the holdings export, in export order.
HOLDING_COLUMNS = (
    "doc_id",
    "amc",
    "fund",
    "period",
    "isin",
    "quantity",
    "investment_value",
    "name",
    "ticker",
    "sector",
    "industry",
    "holding_type",
)

HOLDING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
    + [T.StructField(c, T.StringType()) for c in HOLDING_COLUMNS]
)

FUND_DOCS_SCHEMA = T.StructType(
    [
        T.StructField("doc_seq", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

CAP_QUOTES_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("market_cap", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("quoted_at", T.TimestampType()),
    ]
)

PRICE_BARS_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

SCHEMAS = {
    "fund_docs": FUND_DOCS_SCHEMA,
    "holding_lines": HOLDING_LINES_SCHEMA,
    "cap_quotes": CAP_QUOTES_SCHEMA,
    "price_bars": PRICE_BARS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the four input tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_holding_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holding_lines")


def read_fund_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fund_docs")


def read_cap_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cap_quotes")


def read_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_bars")
