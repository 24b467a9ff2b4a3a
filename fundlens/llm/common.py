"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import window as W

from fundlens.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` (``documents``, ``pages``, ``labels``, ``benchmark``) of a data folder."""
    # Python workers on this machine can then import the package from a source checkout.
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    return spark.read.parquet(table_path(data_dir, name))


def number_within(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str, parts: int = 64
) -> DataFrame:
    """Add ``name``: numbers from 0 without gaps within each combination of ``keys``.

    One window per key would put all rows of a frequent key into one task.
    Rows are therefore dealt over ``parts`` parts of each key by a hash of
    ``order``, numbered within their part, and shifted by the row counts of
    the parts before it. ``df`` is read twice, so pass a written table.
    """
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = W.Window.partitionBy(*keys).orderBy("_part").rowsBetween(W.Window.unboundedPreceding, -1)
    shifts = (
        dealt.groupBy(*keys, "_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_shift", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .drop("_rows")
    )
    own = W.Window.partitionBy(*keys, "_part").orderBy(*order)
    numbered = dealt.withColumn("_place", F.row_number().over(own) - 1)
    return (
        numbered.join(shifts, [*keys, "_part"])
        .withColumn(name, (F.col("_place") + F.col("_shift")).cast("long"))
        .drop("_part", "_place", "_shift")
    )


def run_value(starts: str, values: str, rank: str) -> Column:
    """The entry of array ``values`` at the last position whose ``starts`` is at most ``rank``."""
    return F.element_at(F.col(values), F.size(F.filter(F.col(starts), lambda s: s <= F.col(rank))))


def by_bytes(batches: Iterator[pa.RecordBatch], column: str, most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut where the values of ``column`` reach about ``most`` bytes, to bound a worker's memory."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        groups = np.cumsum(sizes, dtype=np.int64) // most
        edges = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(batch)]
        yield from (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)
