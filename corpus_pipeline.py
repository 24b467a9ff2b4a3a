"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, written as a table
in between. Toxic documents, near-duplicates and documents that hold benchmark
passages go; secrets are blotted out; what is left is packed.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm import decontamination, packing, secret_scan, simhash, toxicity
from fundlens.llm.common import read_corpus_table
from fundlens.operators.groups import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Bytes of texts that a task passes to Python at once. All stages use the same workers, which keep the memory they once took.
BATCH_BYTES = "4m"


def in_small_batches(stage: Stage) -> Stage:
    """``stage`` with the session's limit on the bytes of an Arrow batch set to ``BATCH_BYTES``.

    The limit stays set, as a stage's result is only computed after it returns.
    """

    @wraps(stage)
    def limited(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return limited


@in_small_batches
def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    return toxicity.without_toxic(docs, read_corpus_table(spark, sf_dir, "labels"))


@in_small_batches
def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints over 3-word shingles are linked by 2 bits or fewer."""
    return simhash.without_near_duplicates(docs, shingle_words=3, max_bits=2)


@in_small_batches
def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    found = decontamination.benchmark_overlaps(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    leaks = materialize(found.select(F.col("doc_id").alias("_leak")).distinct())
    return docs.join(leaks, docs["doc_id"] == leaks["_leak"], "left_anti")


@in_small_batches
def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced."""
    model = secret_scan.fit_false_positive_filter(spark, secret_scan.starter_findings())
    clean = secret_scan.redact_secrets(docs, secret_scan.find_secrets(docs, model))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


@in_small_batches
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token pieces with their places in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("secret scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
