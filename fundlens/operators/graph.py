"""Connected components of large graphs, as a few joins and aggregations per step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.operators.groups import materialize


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); component is its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then itself and its smaller neighbours to
    the smallest of these. Each component ends as a star around its smallest
    node after about log(nodes) steps. Links stay in written tables, so a lost
    executor costs one step at most. Links to oneself or with a null are
    ignored; without links the result is empty.
    """
    links = materialize(
        links.where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    state = None
    while True:
        both = _both_ways(links)
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("least").alias("a"), "b")
        larger = materialize(larger.where(F.col("a") != F.col("b")).distinct())

        least = larger.groupBy("b").agg(F.min("a").alias("least"))
        smaller = larger.join(least, "b")
        links = materialize(
            smaller.select(F.col("least").alias("a"), "b")
            .unionByName(smaller.select(F.col("least").alias("a"), F.col("a").alias("b")))
            .where(F.col("a") != F.col("b"))
            .distinct()
        )
        before, state = state, links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    stars = links.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return stars.unionByName(links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
