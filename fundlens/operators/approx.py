"""Approximate and top-k summaries computed with mergeable per-group aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct_issuers(equity: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ISINs held per month (HyperLogLog++, relative error about ``rsd``)."""
    return equity.groupBy("month_year").agg(F.approx_count_distinct("isin", rsd).cast("double").alias("distinct_isins"))


def top_issuers(equity: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` securities held by the most portfolios in each month.

    Holder counts are exact: (month, isin, portfolio) is made distinct, then
    counted per (month, isin); the ``row_number() <= k`` filter is applied
    inside each task before the final shuffle. Ties go to the smaller ISIN.
    """
    holders = equity.select("month_year", "isin", "amc", "fund").distinct()
    counts = holders.groupBy("month_year", "isin").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("month_year").orderBy(F.col("_n").desc(), F.col("isin"))
    return (
        counts.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= k)
        .select("month_year", "isin", F.col("_n").cast("double").alias("est_funds"))
    )
