"""Shards of nearly equal size from indivisible groups, by best-fit-decreasing bin packing.

Best fit decreasing takes the groups from the largest to the smallest and puts
each into the fullest shard that still has room for it. Groups of one size are
interchangeable, so the packing itself runs on a histogram of sizes, whose
length has a fixed bound (see ``size_class``), and Spark then hands the planned
places out to the rows.
"""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.common import number_within, read_corpus_table, run_value
from fundlens.operators.groups import materialize

#: Sizes below this are exact in the histogram; larger ones are rounded up by at most one part in half of it.
EXACT_SIZES = 4096


class CapacityTree:
    """Open shards by remaining capacity, in a randomly balanced search tree."""

    def __init__(self) -> None:
        self._root: list | None = None  # [key, priority, left, right]
        self._random = random.Random(0)

    def _split(self, node, key):
        if node is None:
            return None, None
        if node[0] < key:
            node[3], right = self._split(node[3], key)
            return node, right
        left, node[2] = self._split(node[2], key)
        return left, node

    def _merge(self, a, b):
        if a is None or b is None:
            return a or b
        if a[1] > b[1]:
            a[3] = self._merge(a[3], b)
            return a
        b[2] = self._merge(a, b[2])
        return b

    def add(self, remaining: int, shard: int) -> None:
        left, right = self._split(self._root, (remaining, shard))
        node = [(remaining, shard), self._random.random(), None, None]
        self._root = self._merge(self._merge(left, node), right)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the (remaining, shard) with the least room that holds ``size``."""
        left, right = self._split(self._root, (size, -1))
        if right is None:
            self._root = left
            return None
        above, node = None, right
        while node[2] is not None:
            above, node = node, node[2]
        if above is None:
            right = node[3]
        else:
            above[2] = node[3]
        self._root = self._merge(left, right)
        return node[0]


def best_fit_decreasing(
    histogram: dict[int, int], capacity: int, most: int | None = None
) -> tuple[dict[int, list[tuple[int, int]]], int] | None:
    """Pack ``histogram`` (size to number of groups) into shards of ``capacity``.

    Returns, for each size, runs ``(first rank, shard)`` over its groups in
    rank order, and the number of shards. A group larger than ``capacity``
    gets a shard to itself. With ``most``, None if more shards are needed.
    """
    tree, used = CapacityTree(), 0
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for size in sorted(histogram, reverse=True):
        rank, count = 0, histogram[size]
        while rank < count:
            remaining, shard = tree.take_tightest(size) or (capacity, used)
            if shard == used:
                used += 1
                if most is not None and used > most:
                    return None
            # After one group went in, the same shard is still the tightest, until it is full.
            taken = min(count - rank, max(1, remaining // size))
            runs[size].append((rank, shard))
            rank += taken
            if remaining > size * taken:
                tree.add(remaining - size * taken, shard)
    return runs, used


def pack_into(histogram: dict[int, int], n_shards: int) -> dict[int, list[tuple[int, int]]]:
    """Runs of the best-fit-decreasing packing with the smallest capacity that needs ``n_shards`` at most."""
    total = sum(size * count for size, count in histogram.items())
    low = max(-(-total // n_shards), max(histogram, default=1))
    step = max(1, low // 1_000_000)
    reach = 0
    while (packed := best_fit_decreasing(histogram, low + reach, n_shards)) is None:
        reach = max(step, 2 * reach)
    failed = reach // 2
    while reach - failed > step:
        middle = (reach + failed) // 2
        if (better := best_fit_decreasing(histogram, low + middle, n_shards)) is None:
            failed = middle
        else:
            packed, reach = better, middle
    return packed[0]


def size_class(size: Column) -> Column:
    """``size`` rounded up to a class: exact when small, else to 12 binary digits.

    However large the corpus, there are at most 2048 classes per doubling.
    """
    step = F.pow(F.lit(2.0), F.greatest(F.lit(0), F.floor(F.log2(size)) - 11))
    return F.when(size < EXACT_SIZES, size).otherwise((F.ceil(size / step) * step).cast("long"))


def shard_documents(docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal all documents into ``n_shards`` shards of nearly equal bytes, equal texts together.

    Returns ``id_col, size, text_crc32, shard, slot``: size is the UTF-8 bytes
    of the text plus 16, slot numbers a shard's documents from 0 without gaps.
    Documents with equal texts form one group, which stays in one shard; only
    a group larger than a shard's even share is cut into pieces of that size.
    A null text counts as empty. An empty table gives no rows; repeated rows
    count as documents of their own. With fewer groups than shards, some
    shards stay empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + 16).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
        )
    )
    group = ["text_hash", "text_crc32", "size"]
    groups = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("copies"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    share = max(1, -(-total // n_shards))
    # Fewer than n_shards groups can exceed an even share, so this table is small whatever the input.
    large = groups.where((F.col("copies") > 1) & (F.col("copies") * F.col("size") > share))
    large = large.withColumn("per_piece", F.greatest(F.lit(1), F.floor(F.lit(share) / F.col("size")))).drop("copies")
    large_rows = large.collect()
    if large_rows:
        large = F.broadcast(docs.sparkSession.createDataFrame(large_rows, large.schema))
        cut = number_within(materialize(rows.join(large, group)), group, ["id"], "copy", parts=256)
        cut = cut.select(*rows.columns, F.floor(F.col("copy") / F.col("per_piece")).alias("piece"))
        whole = rows.join(large, group, "left_anti").withColumn("piece", F.lit(0).cast("long"))
        rows = materialize(whole.unionByName(cut))
    else:
        rows = rows.withColumn("piece", F.lit(0).cast("long"))
    group.append("piece")

    pieces = materialize(
        rows.groupBy(*group)
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("size_class", size_class(F.col("copies") * F.col("size")))
        .drop("copies")
    )
    histogram = {r[0]: r[1] for r in pieces.groupBy("size_class").count().collect()}
    plan = [
        (size, [start for start, _ in runs], [shard for _, shard in runs])
        for size, runs in pack_into(histogram, n_shards).items()
    ]
    plan = docs.sparkSession.createDataFrame(plan, "size_class long, starts array<long>, shards array<int>")
    placed = (
        number_within(pieces, ["size_class"], group, "rank", parts=16)
        .join(F.broadcast(plan), "size_class")
        .select(*group, run_value("starts", "shards", "rank").alias("shard"))
    )
    dealt = materialize(rows.join(placed, group).select("id", "size", "text_crc32", "shard"))
    return number_within(dealt, ["shard"], ["id", "text_crc32"], "slot", parts=256).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, with each document's slot in its shard."""
    dealt = shard_documents(read_corpus_table(spark, data_dir, "documents"), 40)
    return dealt.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
