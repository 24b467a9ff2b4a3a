"""Benchmark passages in training documents, found by spaced-seed hashing.

A spaced seed hashes only some positions of a run of words, so a hit survives
changed words at the others. The hashes of all benchmark items are joined with
those of every place in every document; around each hit, item and document are
laid over each other and the overlap is verified word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fundlens.llm.common import by_bytes, read_corpus_table
from fundlens.operators.groups import materialize

#: Positions that count (1) and that may differ (0).
SEEDS = ("11111", "1101011", "11001101", "1010010011")
#: An overlap has at least this many equal words (all words of shorter items), and this share of equal words.
LEAST_WORDS = 10
LEAST_SHARE = 0.8
#: Items with fewer words are no evidence of a leak: they occur in clean texts.
SHORTEST_ITEM = 5
#: Bits of the filter that keeps places without a benchmark hash out of the join: 8 MB whatever the benchmark's size.
FILTER_BITS = 1 << 26
_BITMAP = 1 << 15  # bits of one of Spark's bitmaps

_words = re.compile(r"\w+").findall
_FACTORS = np.random.default_rng(11).integers(1, 2**63, 16, dtype=np.uint64) | np.uint64(1)


class _WordHashes(dict):
    """Hashes of words, each computed when first asked for."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 50_000:
            self.clear()
        self[word] = value = xxh64_intdigest(word)
        return value

    def of(self, text: str) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, _words(text.lower())), dtype=np.uint64)


def _seed_hashes(words: np.ndarray, seed: str) -> np.ndarray:
    """A hash of the counted positions at every place of ``words`` where the seed fits."""
    n = max(0, len(words) - len(seed) + 1)
    total = np.full(n, SEEDS.index(seed), dtype=np.uint64)
    for k, counted in enumerate(seed):
        if counted == "1":
            total += words[k : k + n] * _FACTORS[k]
    total ^= total >> np.uint64(31)
    total *= _FACTORS[-1]
    return total ^ (total >> np.uint64(29))


def _text_key(text: str) -> Column:
    return F.unhex(F.md5(text))


def seed_table(texts: DataFrame, shortest: int = 1, wanted: np.ndarray | None = None) -> DataFrame:
    """``hash, key, place, size`` of every place in ``texts (key, text)``; size is the text's number of words.

    Texts with fewer than ``shortest`` words have no rows. ``wanted``, from
    ``hash_filter``, leaves out nearly all places whose hash is not in its table.
    """
    bits = None if wanted is None else texts.sparkSession.sparkContext.broadcast(wanted)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for part in by_bytes(batches, "text"):
            texts = [known.of(text) for text in part["text"].to_pylist()]
            texts = [words if len(words) >= shortest else words[:0] for words in texts]
            sizes = np.array([len(words) for words in texts])
            owner = np.repeat(np.arange(len(texts)), sizes)
            begins = np.cumsum(sizes) - sizes
            words = np.concatenate(texts)
            for seed in SEEDS:
                hashes = _seed_hashes(words, seed)
                places = np.arange(len(hashes))
                if bits is not None:
                    slot = hashes % np.uint64(FILTER_BITS)
                    held = bits.value[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1
                    places = np.flatnonzero(held)
                places = places[owner[places] == owner[places + len(seed) - 1]]
                own = owner[places]
                found = [hashes[places].view(np.int64), part["key"].take(pa.array(own)), places - begins[own], sizes[own]]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in found], ["hash", "key", "place", "size"])

    return texts.mapInArrow(hashed, "hash long, key binary, place long, size long")


def hash_filter(table: DataFrame) -> np.ndarray:
    """A bitmap of ``FILTER_BITS`` bits with those of the hashes in ``table`` set."""
    slot = F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1))
    maps = table.groupBy(F.shiftright(slot, 15).alias("map")).agg(
        F.bitmap_construct_agg(slot.bitwiseAND(F.lit(_BITMAP - 1))).alias("bits")
    )
    bits = np.zeros((FILTER_BITS // _BITMAP, _BITMAP // 8), dtype=np.uint8)
    for row in maps.collect():
        bits[row["map"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits.reshape(-1)


def _best_run(same: np.ndarray) -> tuple[int, int, int] | None:
    """``(start, length, equal)`` of the run with the most equal words among those with ``LEAST_SHARE`` of them."""
    if not same.any():
        return None
    equal = np.concatenate([[0], np.cumsum(same)])
    # A run has the share if its words beyond the share make up for its unequal ones: if the balance doesn't fall.
    balance = np.round(equal - LEAST_SHARE * np.arange(len(equal)), 6)
    # The longest such run to each end starts where the balance is first as low as there.
    starts = np.searchsorted(-np.minimum.accumulate(balance), -balance, side="left")
    end = int(np.argmax(equal - equal[starts]))
    start = int(starts[end])
    start += int(np.argmax(same[start:end]))
    return start, end - start, int(equal[end] - equal[start])


def _cut_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The words of a text that lie under each item laid over it."""
    known = _WordHashes()
    for batch in batches:
        for key, text, laid in zip(batch["key"], batch["text"], batch["laid"]):
            words = known.of(text).view(np.int64)
            for first in range(0, len(laid), 1000):
                rows = [
                    (key, item["item"], item["shift"], words[max(0, item["shift"]) : item["shift"] + item["size"]])
                    for item in laid[first : first + 1000]
                ]
                yield pd.DataFrame(rows, columns=["key", "item", "shift", "window"])


def _verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each window compared with its item word by word; rows for those that overlap."""
    known = _WordHashes()
    for batch in batches:
        rows = []
        for key, item, shift, window, text in batch.itertuples(index=False):
            words = known.of(text).view(np.int64)
            found = _best_run(words[max(0, -shift) :][: len(window)] == window)
            if found and found[2] >= min(LEAST_WORDS, len(words)):
                rows.append((key, item, max(0, shift) + found[0], found[1], found[2]))
        yield pd.DataFrame(rows, columns=["key", "item", "first_word", "n_words", "n_equal"])


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``id_col, item_id, first_word, n_words, n_equal``: one row per document and item that overlap.

    Case and punctuation do not count. An overlap has ``LEAST_WORDS`` equal
    words or the whole of a shorter item, and ``LEAST_SHARE`` of its words are
    equal; of several, the one with the most equal words is given. Items under
    ``SHORTEST_ITEM`` words are not looked for. Texts are searched whole,
    however long.

    Null and empty texts and items overlap nothing. Repeated rows, of documents
    or items, each give their own rows, and a null id stays null. An empty
    table on either side gives an empty result. Other columns are ignored.

    Equal texts are verified once. The hashes are joined in Spark, so neither
    side has to fit a task.
    """
    texts = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), _text_key(text_col).alias("key"), F.col(text_col).alias("text")
    )
    items = materialize(
        benchmark.where(F.col(item_text_col).isNotNull()).select(
            F.col(item_col).cast("long").alias("item_id"),
            _text_key(item_text_col).alias("item"),
            F.col(item_text_col).alias("item_text"),
        )
    )
    item_texts = items.select("item", "item_text").dropDuplicates(["item"])
    seeds = materialize(seed_table(item_texts.toDF("key", "text"), SHORTEST_ITEM))

    hits = seed_table(texts.select("key", "text"), wanted=hash_filter(seeds)).select("hash", "key", "place")
    entries = seeds.select("hash", F.col("key").alias("item"), F.col("place").alias("item_place"), "size")
    over = F.struct("item", (F.col("place") - F.col("item_place")).alias("shift"), "size")
    # Written, so that its size is known: when few texts have hits, the others need no shuffle to be told apart.
    laid = materialize(hits.join(entries, "hash").groupBy("key").agg(F.collect_set(over).alias("laid")))

    suspects = texts.select("key", "text").join(laid, "key").dropDuplicates(["key"])
    windows = suspects.select("key", "text", "laid").mapInPandas(
        _cut_windows, "key binary, item binary, shift long, window array<long>"
    )
    pairs = windows.join(item_texts, "item").select("key", "item", "shift", "window", "item_text")
    verified = pairs.mapInPandas(_verify, "key binary, item binary, first_word long, n_words long, n_equal long")
    place = F.struct("n_equal", "n_words", (-F.col("first_word")).alias("back"))
    best = materialize(verified.groupBy("key", "item").agg(F.max(place).alias("best")))
    return (
        texts.select("id", "key")
        .join(best, "key")
        .join(items.select("item_id", "item"), "item")
        .select(
            F.col("id").alias(id_col), "item_id", (-F.col("best.back")).alias("first_word"), "best.n_words", "best.n_equal"
        )
    )


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item and the place."""
    return benchmark_overlaps(
        read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "benchmark")
    )
