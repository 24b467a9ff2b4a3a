"""Similar portfolio pairs and co-holding groups.

Any two portfolios may share a security, so the number of pairs to look at
grows with the square of the portfolios. Pairs are therefore never rows of a
table until they are known to belong to the result: a month's portfolios are
dealt into blocks of bounded size, every two blocks meet in one task, and that
task adds up what their portfolios share, one portfolio against all others at
a time. What is shuffled are the portfolios, once per block of their month.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.operators.analytics import equity_weights
from fundlens.operators.graph import connected_components
from fundlens.operators.groups import materialize

SET_KEYS = ("amc", "fund")

#: Holdings in a block of portfolios, about. Two blocks are in a task's memory at once.
BLOCK_HOLDINGS = 200_000
#: Found pairs that a task hands back at once.
BATCH_PAIRS = 100_000

PAIR_SCHEMA = (
    "month_year string, amc_a string, fund_a string, amc_b string, fund_b string, "
    "n_shared bigint, overlap double, n_a bigint, n_b bigint"
)

#: Which pairs to keep, from shared securities, sum of the smaller weights, and securities of either portfolio.
Keep = Callable[[np.ndarray, np.ndarray, int, np.ndarray], np.ndarray]


def _met_blocks(entries: DataFrame, weight: str) -> DataFrame:
    """Each portfolio with its securities, once for every pair of blocks in which it meets others."""
    portfolios = entries.groupBy("month_year", *SET_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("isin", F.col(weight).alias("weight")))).alias("held")
    )
    blocks = entries.groupBy("month_year").agg(F.ceil(F.count(F.lit(1)) / BLOCK_HOLDINGS).alias("_blocks"))
    dealt = portfolios.join(F.broadcast(blocks), "month_year").withColumn(
        "block", F.pmod(F.xxhash64(*SET_KEYS), F.col("_blocks"))
    )
    met = dealt.withColumn("_met", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
    return met.select(
        "month_year",
        *SET_KEYS,
        "block",
        F.col("held.isin").alias("isins"),
        F.col("held.weight").alias("weights"),
        F.least("block", "_met").alias("first"),
        F.greatest("block", "_met").alias("second"),
    )


def _pairs_between(portfolios: pa.Table, keep: Keep) -> Iterator[tuple[np.ndarray, ...]]:
    """Row numbers of kept pairs between two blocks (or within one), with shared count and overlap."""
    size = pc.list_value_length(portfolios["isins"]).to_numpy()
    owner = np.repeat(np.arange(len(size)), size)
    isin = portfolios["isins"].combine_chunks().flatten().dictionary_encode().indices.to_numpy()
    weight = portfolios["weights"].combine_chunks().flatten().to_numpy()
    block, first, second = (portfolios[c].to_numpy() for c in ("block", "first", "second"))

    # Holders of each security in the second block, one security after the other.
    holdings = np.flatnonzero(block[owner] == second[owner])
    holdings = holdings[np.argsort(isin[holdings], kind="stable")]
    holder, held = owner[holdings], weight[holdings]
    ends = np.cumsum(np.bincount(isin[holdings], minlength=isin.max() + 1))
    stop = ends[isin]
    if first[0] == second[0]:
        start = np.empty_like(stop)
        start[holdings] = np.arange(1, len(holdings) + 1)  # only holders after this one
    else:
        start = np.concatenate([[0], ends])[isin]

    offset = np.concatenate([[0], np.cumsum(size)])
    for i in np.flatnonzero(block == first):
        own = slice(offset[i], offset[i + 1])
        spans = [slice(*span) for span in zip(start[own], stop[own])]
        others = np.concatenate([holder[s] for s in spans])
        smaller = np.minimum(np.concatenate([held[s] for s in spans]), np.repeat(weight[own], stop[own] - start[own]))
        n_shared = np.bincount(others, minlength=len(size))
        overlap = np.bincount(others, smaller, minlength=len(size))
        found = np.flatnonzero((n_shared > 0) & keep(n_shared, overlap, size[i], size))
        yield np.minimum(i, found), np.maximum(i, found), n_shared[found], overlap[found]


def sharing_pairs(entries: DataFrame, weight: str, keep: Keep) -> DataFrame:
    """Pairs (a < b) of one month's portfolios that share a security and that ``keep`` accepts.

    ``entries`` has one row per ``month_year``, portfolio and ``isin``.
    ``overlap`` is the sum of the smaller weights over shared securities,
    ``n_a`` and ``n_b`` count the securities of either portfolio.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        portfolios = pa.Table.from_batches(list(batches)).sort_by([(k, "ascending") for k in SET_KEYS])
        size = pc.list_value_length(portfolios["isins"]).cast("int64")

        def rows(parts):
            a, b, n_shared, overlap = (np.concatenate(p) for p in zip(*parts))
            sides = [portfolios[k].take(pa.array(side)) for side in (a, b) for k in SET_KEYS]
            columns = [portfolios["month_year"].take(pa.array(a)), *sides, n_shared, overlap, size.take(a), size.take(b)]
            names = [field.split()[0] for field in PAIR_SCHEMA.split(", ")]
            return pa.table(columns, names).combine_chunks().to_batches()

        parts, n = [], 0
        for part in _pairs_between(portfolios, keep):
            parts.append(part)
            n += len(part[0])
            if n >= BATCH_PAIRS:
                yield from rows(parts)
                parts, n = [], 0
        if parts:
            yield from rows(parts)

    return _met_blocks(entries, weight).groupBy("month_year", "first", "second").applyInArrow(compare, PAIR_SCHEMA)


def fund_overlap(monthly: DataFrame, threshold: float = 60.0) -> DataFrame:
    """Portfolio pairs of one month whose listed-equity weight overlap is at least ``threshold``.

    overlap_pct = sum over shared ISINs of the smaller percent weight.
    """
    pairs = sharing_pairs(materialize(equity_weights(monthly)), "w", lambda n_shared, overlap, *_: overlap >= threshold)
    return pairs.select(
        "month_year", "amc_a", "fund_a", "amc_b", "fund_b", "n_shared", F.col("overlap").alias("overlap_pct")
    )


def holding_sets(equity: DataFrame) -> DataFrame:
    """Distinct (month_year, amc, fund, isin) of listed-equity lines, with unit weight."""
    return equity.select("month_year", *SET_KEYS, "isin").distinct().withColumn("one", F.lit(1.0))


def similar_fund_pairs(equity: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Portfolio pairs of one month whose ISIN sets have Jaccard similarity of at least ``threshold``."""

    def similar(n_shared, overlap, n, others):
        return n_shared / (n + others - n_shared) >= threshold

    pairs = sharing_pairs(materialize(holding_sets(equity)), "one", similar)
    similarity = F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))
    return pairs.select("month_year", "amc_a", "fund_a", "amc_b", "fund_b", similarity.alias("similarity"))


def co_holding_links(sets: DataFrame, min_shared: int = 20) -> DataFrame:
    """Pairs of portfolios (one month's ISIN sets) sharing at least ``min_shared`` ISINs."""
    pairs = sharing_pairs(sets, "one", lambda n_shared, *_: n_shared >= min_shared)
    return pairs.select("amc_a", "fund_a", "amc_b", "fund_b")


def component_labels(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Each node (amc, fund) with the smallest (amc, fund) of its connected component and the component's size."""
    pairs = links.select(
        F.struct(F.col("amc_a").alias("amc"), F.col("fund_a").alias("fund")).alias("a"),
        F.struct(F.col("amc_b").alias("amc"), F.col("fund_b").alias("fund")).alias("b"),
    )
    parts = connected_components(pairs).withColumnRenamed("node", "_node")
    own = nodes.select(F.struct("amc", "fund").alias("node")).distinct()
    labels = own.join(parts, F.col("node") == F.col("_node"), "left").select(
        "node", F.coalesce("component", "node").alias("label")
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node.amc").alias("amc"),
        F.col("node.fund").alias("fund"),
        F.col("label.amc").alias("component_amc"),
        F.col("label.fund").alias("component_fund"),
        "size",
    )


def co_holding_components(equity: DataFrame, month_year: str = "2024-12", min_shared: int = 20) -> DataFrame:
    """Connected groups of one month's portfolios linked by sharing at least ``min_shared`` ISINs."""
    sets = materialize(holding_sets(equity.where(F.col("month_year") == month_year)))
    nodes = sets.select(*SET_KEYS).distinct()
    return component_labels(nodes, co_holding_links(sets, min_shared))
