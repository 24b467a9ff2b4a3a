"""Document quality from text evidence and from where the document lies, by hierarchical empirical Bayes.

A classifier judges each text alone. Its probabilities are averaged per host
and per path of a host, each average shrunk towards the level above it: a path
with few documents takes its host's rate, a host with few documents the
corpus's. How strongly is estimated from how much hosts, and the paths of a
host, differ. A document's posterior combines its own evidence with the rate of
the other documents on its path.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.llm.common import read_corpus_table
from fundlens.operators.groups import materialize

#: Labelled documents that the classifier sees at most.
MAX_LABELLED = 10_000
_SYMBOLS = b"#*$%&|<>{}[]\\~^"
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_evidence(text: str | None) -> list[float]:
    """Shares of symbols, capitals, repeated neighbours, distinct words and repeated lines, word length, text length."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    n, size = max(1, len(words)), max(1, len(raw))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return [
        min(1.0, (len(raw) - len(raw.translate(None, _SYMBOLS))) / n),
        (len(raw) - len(raw.translate(None, _CAPITALS))) / size,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        len(set(words)) / n,
        1 - len(set(lines)) / max(1, len(lines)),
        min(20.0, size / n),
        float(np.log1p(len(words))),
    ]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _evidence(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([text_evidence(text) for text in batch])


def _logit(p: Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))


def judge_texts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` and ``evidence``, the classifier's probability that the text is good."""
    known = labels.where(F.col("quality").isin(0, 1)).select(F.col(id_col).alias("_id"), F.col("quality").alias("label"))
    known = known.orderBy(F.xxhash64("_id")).limit(MAX_LABELLED)
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(known), "_id")
    rows = materialize(rows.select(array_to_vector(_evidence("_text")).alias("features"), F.col("label").cast("double"))).coalesce(2)
    if len(rows.select("label").distinct().take(2)) < 2:
        return docs.select(*keep, F.lit(0.5).alias("evidence"))
    model = LogisticRegression(regParam=1e-4, maxIter=50).fit(rows)
    judged = model.transform(docs.select(*keep, array_to_vector(_evidence(text_col)).alias("features")))
    return judged.select(*keep, F.element_at(vector_to_array("probability"), 2).alias("evidence"))


def shrink(total: Column, n: Column, prior: Column, strength: Column) -> Column:
    """The posterior mean of ``total`` evidence over ``n`` documents, given a prior mean and its weight in documents."""
    return (total + prior * strength) / (n + strength)


def _prior_weight(spread: float | None, freedom: int, documents: int | None, noise: float) -> float:
    """How many documents a prior counts as: many where groups differ no more than by chance, few where they differ."""
    between = max(0.0, ((spread or 0.0) - freedom * noise) / (documents or 1))
    return float(min(1e6, max(1.0, noise / max(between, 1e-9) - 1)))


def _path_rate(own: Column, count: int) -> Column:
    """A path's posterior mean without the evidence ``own`` of ``count`` of its documents, from ``site_posteriors``."""
    host_rate = shrink(F.col("host_total") - own, F.col("host_n") - count, F.col("prior"), F.col("host_weight"))
    return shrink(F.col("total") - own, F.col("n") - count, host_rate, F.col("path_weight"))


def site_posteriors(judged: DataFrame) -> DataFrame:
    """``host, path, path_rate, prior`` from documents with ``host``, ``path`` and ``evidence``.

    Also what the rates are made of: ``total`` evidence over ``n`` documents of
    the path, ``host_total`` and ``host_n`` of its host, and the weights of the
    priors, in documents. ``host_weight`` follows from the variance between
    hosts, ``path_weight`` from that between the paths of a host: alike groups
    are shrunk strongly, different ones hardly.
    """
    paths = materialize(judged.groupBy("host", "path").agg(F.sum("evidence").alias("total"), F.count(F.lit(1)).alias("n")))
    hosts = materialize(paths.groupBy(F.col("host").alias("_host")).agg(F.sum("total").alias("host_total"), F.sum("n").alias("host_n")))
    joined = paths.join(hosts, F.col("host").eqNullSafe(F.col("_host"))).drop("_host")
    total, documents = hosts.agg(F.sum("host_total"), F.sum("host_n")).first()
    mean = total / documents if documents else 0.5
    noise = mean * (1 - mean)
    host_mean = F.col("host_total") / F.col("host_n")
    hosts_apart, n_hosts = hosts.agg(F.sum(F.col("host_n") * F.pow(host_mean - mean, 2)), F.count(F.lit(1))).first()
    paths_apart, n_paths = joined.agg(
        F.sum(F.col("n") * F.pow(F.col("total") / F.col("n") - host_mean, 2)), F.count(F.lit(1))
    ).first()
    return joined.withColumns(
        {
            "prior": F.lit(mean),
            "host_weight": F.lit(_prior_weight(hosts_apart, n_hosts - 1, documents, noise)),
            "path_weight": F.lit(_prior_weight(paths_apart, n_paths - n_hosts, documents, noise)),
        }
    ).withColumn("path_rate", _path_rate(F.lit(0.0), 0))


def classify_quality(
    docs: DataFrame, labels: DataFrame, host: Column, path: Column, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col, evidence, path_rate, posterior, kept`` of every document.

    ``labels`` has ``id_col`` and ``quality`` (1 good, 0 bad, or null).
    path_rate comes from the other documents of the path and its host, so that
    a document's own evidence counts once; one that is alone there has the
    corpus's rate. kept is whether the posterior is at least one half. Null
    hosts and paths are groups like any other; a null text counts as empty.
    Repeated rows are judged each, and an empty table gives no rows. Without
    labels of both kinds every text's evidence is one half.
    """
    named = docs.select(F.col(id_col), F.col(text_col), host.alias("host"), path.alias("path"))
    judged = materialize(judge_texts(named, labels, id_col, text_col, [id_col, "host", "path"]))
    sites = site_posteriors(judged).drop("path_rate").withColumnsRenamed({"host": "_host", "path": "_path"})
    same = F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path"))
    rated = judged.join(sites, same).withColumn("path_rate", _path_rate(F.col("evidence"), 1))
    score = _logit(F.col("evidence")) + _logit(F.col("path_rate")) - _logit(F.col("prior"))
    posterior = 1 / (1 + F.exp(-score))
    return rated.select(id_col, "evidence", "path_rate", posterior.alias("posterior"), (posterior >= 0.5).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality posterior; its source is the host, and the source's texts in one language a path."""
    docs, labels = read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "labels")
    return classify_quality(docs, labels, F.col("source"), F.col("lang"))
