"""The holdings table as a headed CSV folder in the export's column layout, and back.

Values are written exactly: no trimming, RFC 4180 quote doubling, fields with
separators, quotes or line breaks quoted. Null and empty text are both
written as an empty field and come back as null; every other value comes
back unchanged, spaces, no-break spaces and NA-like tokens included.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.operators.groups import materialize
from fundlens.sources.tables import HOLDING_COLUMNS

# Export headers, in column order, for the twelve holdings columns.
EXPORT_HEADERS = (
    "_id",
    "AMC",
    "Fund",
    "Date",
    "ISIN",
    "Quantity",
    "Investment_Value",
    "Name",
    "Ticker",
    "Sector",
    "Industry",
    "holding_type",
)

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}

EXPORT_SCHEMA = T.StructType([T.StructField(h, T.StringType()) for h in EXPORT_HEADERS])


def write_holdings_csv(holdings: DataFrame, path: str) -> bool:
    """Write the twelve holdings columns under the export headers, overwriting ``path``.

    Writes nothing and returns False when there are no rows.
    """
    if holdings.isEmpty():
        return False
    out = holdings.select(*[F.col(c).alias(h) for c, h in zip(HOLDING_COLUMNS, EXPORT_HEADERS)])
    out.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)
    return True


def write_result_csv(result: DataFrame, path: str, order_by=()) -> None:
    """Write a result table as a headed CSV folder, overwriting ``path``.

    Columns keep their names; with ``order_by`` the rows are written in that
    order across the part files (a global sort), else in partition order.
    Unlike the holdings export, an empty result still writes a header-only
    folder.
    """
    out = result.orderBy(*order_by) if order_by else result
    out.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def read_holdings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed holdings CSV folder back as text, columns renamed to the library's names."""
    raw = spark.read.schema(EXPORT_SCHEMA).options(**_READ_OPTIONS).csv(path)
    return raw.select(*[F.col(h).alias(c) for c, h in zip(HOLDING_COLUMNS, EXPORT_HEADERS)])


def _position_in_file(files: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Each row's number in its file, from 0. A file's rows follow each other within one partition."""
    last, seen = None, 0
    for file in files:
        position = file.groupby(file).cumcount()
        yield position.where(file != last, position + seen)
        if len(file):
            seen = (seen if file.iloc[-1] == last else 0) + int((file == file.iloc[-1]).sum())
            last = file.iloc[-1]


def export_and_read_back(lines: DataFrame, path: str) -> DataFrame:
    """Write ``lines`` as CSV to ``path``, read the files back and re-attach each row's ``line_id``.

    ``line_id`` is not a column of the export, so rows are matched by
    position: the lines are persisted first, which fixes their partitions;
    partition ``i`` is written, in order, to the file named ``part-i``. On
    the way back a row's file number and its position in the file give the
    same (partition, position) pair. Only that join shuffles whole rows.
    """
    spark = lines.sparkSession
    staged = lines.select("line_id", *HOLDING_COLUMNS).persist(StorageLevel.DISK_ONLY)
    try:
        # The id holds the partition in its upper bits and counts its rows in the lower 33.
        place = F.monotonically_increasing_id()
        placed = materialize(staged.select("line_id", place.alias("_place")))
        written = write_holdings_csv(staged, path)
    finally:
        staged.unpersist()
    if not written:
        return spark.createDataFrame([], T.StructType([T.StructField("line_id", T.LongType())] + [T.StructField(c, T.StringType()) for c in HOLDING_COLUMNS]))
    file = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).cast("long")
    back = read_holdings_csv(spark, path).select("*", file.alias("_file"))
    position = F.pandas_udf(_position_in_file, "long")
    back = back.withColumn("_place", F.shiftleft("_file", 33) + position("_file"))
    return back.join(placed, "_place").select("line_id", *HOLDING_COLUMNS)
