"""Per-group statistics joined back to their rows.

Totals per portfolio are computed with ``groupBy`` (partial aggregation runs
before the shuffle, so a portfolio with a third of all rows costs no more
than any other) and joined back on the group key. The statistics have one
row per group; adaptive execution broadcasts them when their measured size is
small and otherwise splits skewed partitions of the row side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where null equals null; the result keeps one copy of each key."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = term if cond is None else cond & term
    joined = left.join(r, cond, how)
    if how in ("full", "full_outer", "outer", "right", "right_outer"):
        joined = joined.select(
            *[F.coalesce(F.col(k), F.col(f"__r_{k}")).alias(k) if k in keys else F.col(k) for k in left.columns],
            *[c for c in r.columns if not c.startswith("__r_")],
        )
    else:
        joined = joined.drop(*[f"__r_{k}" for k in keys])
    return joined


def share(part: Column, whole: Column, scale: float = 100.0) -> Column:
    """``part / whole * scale``, null when ``whole`` is 0 or null."""
    return F.try_divide(part, whole) * F.lit(scale)


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    For per-group tables that a job reads several times (the pair searches'
    entries, the month-over-month comparisons' aggregates): writing them once
    keeps the holdings scan and its aggregation to a single pass, where each
    read would otherwise repeat it, and cuts the lineage, so a lost executor
    recomputes from the written table rather than from the raw lines.

    The table is Parquet in a new folder under the session's checkpoint
    directory: one job writes it (an RDD checkpoint of an uncached frame
    would compute it twice), and each read prunes to the columns it uses.
    """
    from fundlens.session import new_work_dir

    spark = df.sparkSession
    path = new_work_dir(spark, "tables") + "/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
