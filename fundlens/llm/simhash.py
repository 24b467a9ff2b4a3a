"""Near-duplicate documents by SimHash fingerprints and Hamming balls.

Fingerprints of two documents link when few of their 64 bits differ. To find
links, each distinct fingerprint is entered in a table under all keys of a small
Hamming ball around its whole 64 bits. Two linked fingerprints always meet
under such a key, and a key has few fingerprints around it, so even a cluster
of thousands of almost equal fingerprints gives links in proportion to its
size, not to its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import window as W

from fundlens.llm.common import read_corpus_table
from fundlens.operators.graph import connected_components
from fundlens.operators.groups import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash over word shingles, as a signed integer.

    Words are runs without ASCII white space, A-Z in lower case. A bit is set
    if more than half of the shingles' XXH64 hashes have it. Texts with fewer
    words than a shingle count as one shingle; texts without words give 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    last = max(0, len(words) - shingle_words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:last].tolist()]
    stops = (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, stops)], dtype=">u8")
    counts = np.zeros(64, dtype=np.int64)
    for first in range(0, len(hashes), 255):  # up to 255 ones fit a byte
        bits = np.unpackbits(hashes[first : first + 255].view(np.uint8)).reshape(-1, 64)
        counts += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id, fingerprint`` of every document; a null text counts as empty."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = pa.array([fingerprint(text.as_py(), shingle_words) for text in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["id"], marks], names=["id", "fingerprint"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(mark, "id long, fingerprint long")


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that join all distinct ``fingerprint`` values at most ``max_bits`` (0, 2 or 4) bits apart.

    Each fingerprint is entered under every key at most half of ``max_bits``
    away from it. Two fingerprints within ``max_bits`` have a key halfway
    between them, and those that meet under a key are within ``max_bits`` of
    each other, so each links to the smallest one there. The link's complete
    distance is verified.
    """
    if max_bits not in (0, 2, 4):
        raise ValueError("max_bits must be 0, 2 or 4")
    bits = [1 << bit for bit in range(63)] + [-(1 << 63)]
    ball = [sum(flipped) for n in range(max_bits // 2 + 1) for flipped in combinations(bits, n)]
    keys = fingerprints.select(
        "fingerprint", F.explode(F.transform(F.lit(ball), lambda flip: F.col("fingerprint").bitwiseXOR(flip))).alias("key")
    )
    around = W.Window.partitionBy("key").orderBy("fingerprint")
    met = keys.select(F.first("fingerprint").over(around).alias("a"), F.col("fingerprint").alias("b"))
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return met.where((F.col("a") != F.col("b")) & (distance <= max_bits)).distinct()


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``id_col, fingerprint (long), component_id`` of every document.

    Documents whose fingerprints differ in ``max_bits`` bits or fewer link;
    component_id is the smallest id that links reach, the document's own
    included. Texts that are null, empty or blank have fingerprint 0 and link
    like any other. Repeated rows share a component; an empty table gives no
    rows. Ids are integers.
    """
    marked = materialize(with_fingerprints(docs, id_col, text_col, shingle_words))
    firsts = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    parts = connected_components(fingerprint_links(marked.select("fingerprint").distinct(), max_bits))
    firsts = firsts.join(parts, firsts["fingerprint"] == parts["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    firsts = materialize(firsts)
    smallest = firsts.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = firsts.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def without_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_col: str = "doc_id"
) -> DataFrame:
    """``docs`` with one document of each near-duplicate component: the one with the smallest id.

    Rows that repeat an id are one document, and stay or go together.
    """
    found = near_duplicates(docs, id_col, shingle_words=shingle_words, max_bits=max_bits)
    copies = materialize(found.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_copy")).distinct())
    return docs.join(copies, docs[id_col] == copies["_copy"], "left_anti")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, as 16 hexadecimal digits, and its near-duplicate component."""
    found = near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
