"""Peer groups of portfolios by sector allocation, with Spark ML's k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.operators.groups import materialize


def sector_vectors(equity_lines: DataFrame) -> DataFrame:
    """Per (amc, fund): ``features``, the share of listed-equity value in each sector.

    Sectors are numbered in ascending order of their exact text, a null sector
    first. Portfolios with a non-positive total are left out.
    """
    per_sector = materialize(equity_lines.groupBy("amc", "fund", "sector").agg(F.sum("value").alias("value")))
    # One row per sector text, so a single window over them is small.
    numbers = per_sector.select("sector").distinct().select(
        F.col("sector").alias("_sector"), (F.row_number().over(Window.orderBy("sector")) - 1).alias("number")
    )
    numbers = materialize(numbers)
    last = numbers.count() - 1
    places = per_sector.join(numbers, F.col("sector").eqNullSafe(F.col("_sector")))
    portfolios = places.groupBy("amc", "fund").agg(
        F.sum("value").alias("total"), F.map_from_entries(F.collect_list(F.struct("number", "value"))).alias("values")
    )
    share = F.transform(
        F.sequence(F.lit(0), F.lit(max(last, 0))),
        lambda k: F.coalesce(F.try_element_at("values", k), F.lit(0.0)) / F.col("total"),
    )
    return portfolios.where(F.col("total") > 0).select("amc", "fund", array_to_vector(share).alias("features"))


def kmeans_clusters(vectors: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 1000) -> DataFrame:
    """Lloyd's k-means to convergence; cluster ids renumbered 0.. over non-empty clusters.

    ``k`` drops to the number of distinct vectors when there are fewer.
    With tolerance 0 the last iteration moves no centre, so every vector is
    nearest to the mean of its own cluster; if ``max_iter`` iterations don't
    get there, the job fails.
    """
    distinct = vectors.select("features").distinct().count()
    k_eff = max(1, min(k, distinct))
    if k_eff == 1:
        return vectors.select("amc", "fund", F.lit(0).alias("cluster"))
    model = KMeans(k=k_eff, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="features", predictionCol="_c").fit(vectors)
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"peer groups still change after {max_iter} iterations")
    labelled = model.transform(vectors)
    dense = F.dense_rank().over(Window.orderBy("_c")) - 1
    ids = labelled.select("_c").distinct().withColumn("cluster", dense.cast("int"))
    return labelled.join(F.broadcast(ids), "_c").select("amc", "fund", "cluster")


def fund_peer_clusters(equity: DataFrame, month_year: str = "2024-12", k: int = 8) -> DataFrame:
    """Peer groups of one month's portfolios by their sector allocation of listed equity."""
    lines = equity.where((F.col("month_year") == month_year) & (F.col("holding_type") == "Equity Listed"))
    return kmeans_clusters(sector_vectors(lines), k=k)
