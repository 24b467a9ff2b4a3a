"""Phrases that occur more often together than their parts would suggest (collocations), per language.

Phrases are counted in a shallow trie over word ids whose leaves are hash
containers: a container covers a range of phrases and bursts into two when it
grows too large. A task that has filled its memory spills the subtrees as sorted
runs, cut by the hash of their first two words. All runs of one such prefix
meet in one place, where they are merged, so no task holds the phrases of the
whole corpus. A phrase's count is the sum over its subtree; only what is left
above the least count goes on to scoring, which is plain joins.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import window as W

from fundlens.llm.common import by_bytes, read_corpus_table
from fundlens.operators.groups import materialize

#: Phrases have up to three words, whose ids share a 64-bit key.
ID_BITS = 21
LEAST_COUNT = 10
#: A shorter phrase goes when a longer one around it has this percentage of its count.
COVERED_PERCENT = 50
TOP_PHRASES = 2000
#: Phrases and words that a task holds before it spills, and the phrases of a container before it bursts.
HELD_PHRASES = 1_000_000
HELD_WORDS = 400_000
CONTAINER_PHRASES = 50_000

_MASK = np.uint64((1 << ID_BITS) - 1)
_SECOND, _FIRST = np.uint64(ID_BITS), np.uint64(2 * ID_BITS)
#: Letters A-Z in lower case, tabs as spaces and all characters that end a piece as line breaks.
_SIMPLER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)


class WordIds(dict):
    """Ids of words in order of appearance; 0 is the end of a piece."""

    def __init__(self) -> None:
        super().__init__({b"\n": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = new = len(self)
        return new

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def words_of(texts: list[str]) -> list[bytes]:
    """The words of ``texts``, with a line break after each piece."""
    data = "\n".join([*texts, ""]).encode("utf-8", "surrogatepass").translate(_SIMPLER)
    return list(filter(None, data.replace(b"\n", b" \n ").split(b" ")))


def phrase_keys(ids: np.ndarray) -> np.ndarray:
    """For every word but the last two, its id and those of the next two words of its piece (0 beyond the end) in one number."""
    first, second, third = ids[:-2], ids[1:-1], ids[2:]
    keys = first << _FIRST | second << _SECOND | np.where(second > 0, third, np.uint64(0))
    return keys[first > 0]


class PhraseTrie:
    """Counts of phrase keys in hash containers, each for the keys from its lower bound to the next one's."""

    def __init__(self) -> None:
        self.lows = [0]
        self.containers: list[Counter[int]] = [Counter()]

    def __len__(self) -> int:
        return sum(map(len, self.containers))

    def add(self, keys: np.ndarray) -> None:
        keys = np.sort(keys)
        edges = [*np.searchsorted(keys, np.array(self.lows, dtype=np.uint64)).tolist(), len(keys)]
        for k in range(len(self.containers) - 1, -1, -1):
            if edges[k] < edges[k + 1]:
                self.containers[k].update(keys[edges[k] : edges[k + 1]].tolist())
                if len(self.containers[k]) > CONTAINER_PHRASES:
                    self._burst(k)

    def _burst(self, k: int) -> None:
        """Split a container between two words of the highest level that its phrases differ in."""
        full = self.containers[k]
        keys = np.sort(np.fromiter(full, dtype=np.uint64, count=len(full)))
        middle = int(keys[len(keys) // 2])
        low = next(b for b in (middle >> s << s for s in (2 * ID_BITS, ID_BITS, 0)) if b > keys[0])
        upper = Counter({key: full.pop(key) for key in keys[np.searchsorted(keys, np.uint64(low)) :].tolist()})
        self.containers[k] = Counter(full)
        self.lows.insert(k + 1, low)
        self.containers.insert(k + 1, upper)

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        """All keys in order, with their counts."""
        keys = np.concatenate([np.fromiter(c, dtype=np.uint64, count=len(c)) for c in self.containers])
        counts = np.concatenate([np.fromiter(c.values(), dtype=np.int64, count=len(c)) for c in self.containers])
        order = np.argsort(keys)
        return keys[order], counts[order]


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``keys`` in order with the sums of their ``counts``."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts


def _packed(values: np.ndarray) -> bytes:
    """Numbers as bytes, equal places together, which compresses well."""
    return pa.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, kind: type, n: int) -> np.ndarray:
    size = np.dtype(kind).itemsize
    raw = pa.decompress(data, n * size, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, dtype=np.uint8).reshape(size, n).T).view(kind).ravel()


def spilled_runs(tries: dict[str, PhraseTrie], ids: WordIds, prefixes: int) -> Iterator[pa.RecordBatch]:
    """The tries' subtrees as runs for each hash of the first two words.

    Phrases of one word stand for the sum over their subtree, as their subtree
    is spread over many prefixes.
    """
    words = list(ids)
    hashes = np.fromiter(map(zlib.crc32, words), dtype=np.uint64, count=len(words))
    hashes[0] = 0
    for lang, trie in tries.items():
        keys, counts = trie.run()
        singles, totals = summed(keys >> _FIRST << _FIRST, counts)
        longer = keys >> _SECOND & _MASK > 0
        keys, counts = np.concatenate([keys[longer], singles]), np.concatenate([counts[longer], totals])
        prefix = (hashes[keys >> _FIRST] * np.uint64(31) + hashes[keys >> _SECOND & _MASK]) % np.uint64(prefixes)
        order = np.lexsort((keys, prefix))
        keys, counts, prefix = keys[order], counts[order], prefix[order]
        edges = [*np.flatnonzero(np.diff(prefix, prepend=prefixes)).tolist(), len(keys)]
        runs = []
        for a, b in zip(edges, edges[1:]):
            own = keys[a:b]
            parts = np.stack([own >> _FIRST, own >> _SECOND & _MASK, own & _MASK])
            used, local = np.unique(parts, return_inverse=True)
            texts = zlib.compress(b" ".join(words[i] for i in used.tolist()), 1)
            numbers = _packed(local.astype(np.uint32).ravel()), _packed(counts[a:b])
            runs.append((lang, int(prefix[a]), b - a, texts, *numbers))
        if runs:
            types = (pa.string(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
            columns = [pa.array(values, kind) for values, kind in zip(zip(*runs), types)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "prefix", "n", "words", "keys", "counts"])


class PrefixCounts:
    """Runs of one prefix merged into the counts of its phrases."""

    def __init__(self) -> None:
        self.ids = WordIds()
        self.pairs: list[np.ndarray] = []
        self.thirds: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []
        self.waiting = 0

    def add(self, n: int, words: bytes, keys: bytes, counts: bytes) -> None:
        first, second, third = self.ids.of(zlib.decompress(words).split(b" "))[_unpacked(keys, np.uint32, 3 * n).reshape(3, n)]
        self.pairs.append(first << np.uint64(32) | second)
        self.thirds.append(third)
        self.counts.append(_unpacked(counts, np.int64, n))
        self.waiting += n
        if self.waiting > HELD_PHRASES:
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first two words, the third one and the count of each distinct phrase so far."""
        pairs, numbers = np.unique(np.concatenate(self.pairs), return_inverse=True)
        keys, counts = summed(numbers.astype(np.uint64) << np.uint64(32) | np.concatenate(self.thirds), np.concatenate(self.counts))
        merged = pairs[keys >> np.uint64(32)], keys & np.uint64(2**32 - 1), counts
        self.pairs, self.thirds, self.counts = ([part] for part in merged)
        self.waiting = 0
        return merged

    def frequent(self, least: int) -> pd.DataFrame:
        """``phrase, n_words, count`` of phrases with ``least`` occurrences, and of all words together under ``n_words`` 0."""
        pairs, thirds, counts = self.merge()
        words = list(self.ids)
        single = pairs & np.uint64(2**32 - 1) == 0
        doubles, double_counts = summed(pairs[~single], counts[~single])
        rows = [("", 0, int(counts[single].sum()))]
        levels = [
            (1, pairs[single], thirds[single], counts[single]),
            (2, doubles, doubles, double_counts),
            (3, pairs[thirds > 0], thirds[thirds > 0], counts[thirds > 0]),
        ]
        for n_words, pair, third, own in levels:
            often = own >= least
            for p, t, count in zip(pair[often].tolist(), third[often].tolist(), own[often].tolist()):
                phrase = b" ".join(words[i] for i in (p >> 32, p & 0xFFFFFFFF, t)[:n_words])
                rows.append((phrase.decode("utf-8", "surrogatepass"), n_words, count))
        return pd.DataFrame(rows, columns=["phrase", "n_words", "count"])


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang, phrase, n_words, count`` of all phrases of one to three words that occur ``least`` times in a language.

    Rows with ``n_words`` 0 add up to all words of the language. Letters A-Z
    count as lower case; phrases lie within a piece, which ends at ``.,;:!?``
    or a line break. A null language is ``und``; null and empty texts have no
    phrases. Repeated rows count each time; an empty table gives no rows.
    """
    texts = docs.select(
        F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    # In proportion to the input, so that a prefix stays the same size.
    prefixes = max(16, 2 * texts.rdd.getNumPartitions())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, PhraseTrie] = defaultdict(PhraseTrie)
        ids = WordIds()
        for part in by_bytes(batches, "text"):
            by_lang = defaultdict(list)
            for lang, text in zip(part["lang"].to_pylist(), part["text"].to_pylist()):
                by_lang[lang].append(text)
            for lang, own in by_lang.items():
                words = [*words_of(own), b"\n"]
                for first in range(0, len(words) - 2, HELD_WORDS):
                    tries[lang].add(phrase_keys(ids.of(words[first : first + HELD_WORDS + 2])))
                    if len(ids) > HELD_WORDS or sum(map(len, tries.values())) > HELD_PHRASES:
                        yield from spilled_runs(tries, ids, prefixes)
                        tries.clear()
                        ids = WordIds()
        yield from spilled_runs(tries, ids, prefixes)

    def merge(key: tuple, runs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merged = PrefixCounts()
        for frame in runs:
            for run in zip(frame["n"], frame["words"], frame["keys"], frame["counts"]):
                merged.add(*run)
        yield merged.frequent(least).assign(lang=key[0])

    runs = texts.mapInArrow(count, "lang string, prefix int, n long, words binary, keys binary, counts binary")
    return runs.groupBy("lang", "prefix").applyInPandas(merge, "lang string, phrase string, n_words int, count long")


def collocations(
    docs: DataFrame,
    least: int = LEAST_COUNT,
    covered_percent: int = COVERED_PERCENT,
    top: int = TOP_PHRASES,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of two or three words scores ``1000000 * a * a / (l * r)``, rounded
    down, where it occurs ``a`` times and its parts ``l`` and ``r`` times; of two
    ways to cut it, the lower score counts. A phrase inside a longer one that has
    ``covered_percent`` of its count is left out. ``n`` is the number of all
    words. Ties go to the more frequent, then to the lesser phrase. See
    ``phrase_counts`` for odd rows.
    """
    counts = materialize(phrase_counts(docs, least, text_col, lang_col))
    totals = counts.where("n_words = 0").groupBy("lang").agg(F.sum("count").alias("n"))
    counts = counts.where("n_words > 0").select("lang", "phrase", "n_words", F.col("count").alias("a"))
    longer = counts.where("n_words > 1").withColumn("words", F.split("phrase", " "))

    def part(first: int | Column, length: int | Column) -> Column:
        return F.array_join(F.slice("words", first, length), " ")

    cuts = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
    cuts = cuts.withColumn("left", part(1, F.col("k"))).withColumn("right", part(F.col("k") + 1, F.col("n_words") - F.col("k")))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r"))
    score = F.expr("(1000000BD * cast(a as decimal(15,0)) * cast(a as decimal(15,0))) div (cast(l as decimal(15,0)) * r)")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("score", score)
    scored = scored.groupBy("lang", "phrase", "n_words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = longer.where("n_words > 2").select("lang", "a", F.explode(F.array(part(1, 2), part(2, 2))).alias("phrase"))
    covers = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longest_a"))
    kept = scored.join(covers, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longest_a") < covered_percent * F.col("a"), F.lit(True))
    )
    best = W.Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language in all documents."""
    return collocations(read_corpus_table(spark, data_dir, "documents"))
