"""Training sequences of a fixed token length from documents, by cutting-stock column generation.

Documents are tokenized and cut at multiples of the sequence length; what is
left of each is packed with other leftovers. Which lengths go together is a
cutting-stock problem over the histogram of lengths: a linear program over
patterns (how many pieces of each length class share a sequence), where a
knapsack dynamic program finds the next pattern worth adding. The rounded
patterns are then handed out to the pieces by their rank in their class. The
histogram has a fixed number of classes, so planning costs the same for any
corpus; everything that grows with it runs in Spark.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import window as W

from fundlens.llm.common import by_bytes, number_within, read_corpus_table, run_value
from fundlens.llm.sharding import best_fit_decreasing
from fundlens.operators.groups import materialize

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
#: Room is planned in units of this many tokens. As many pieces of equal length as this fit their units exactly.
LENGTH_STEP = 16
#: Words whose ids a Python worker remembers.
REMEMBERED_WORDS = 200_000


class WordTokenizer:
    """Ids of a lower-casing BPE vocabulary with word ends, word by word.

    Gives the same ids as ``tokenizers`` gives for the file, many times
    faster: words are merged by ``tiktoken`` with the vocabulary's ranks, a NUL
    standing for the word end, and frequent words are remembered. Texts with
    characters for which the two could differ go to ``tokenizers`` itself, and
    so do words with characters that were added to Unicode after version 3.2,
    which libraries can know in different versions.
    """

    def __init__(self, path: str) -> None:
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            description = json.load(f)
        self._special = [t["content"] for t in description["added_tokens"]]
        suffix = description["model"]["end_of_word_suffix"]
        # Byte-level vocabularies show printable bytes as themselves and the others as characters from 256 on.
        shown = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()]
        hidden = [b for b in range(256) if b not in set(shown)]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {}
        for token, token_id in description["model"]["vocab"].items():
            if token not in self._special:
                end = token.endswith(suffix)
                word = token[: -len(suffix)] if end else token
                ranks[bytes(byte_of[c] for c in word) + b"\0" * end] = token_id
        self._words = tiktoken.Encoding("words", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={})
        self._parts = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+").findall
        self._odd = ("\0", "\x1c", "\x1d", "\x1e", "\x1f", "Σ", *self._special)
        self._ends = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self._ends[[token_id for word, token_id in ranks.items() if len(word) > 1 and word.endswith(b"\0")]] = True
        self._known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new ``words``, merged in one go and cut where as many parts have ended."""
        recent = [w for w in words if not w.isascii() and "Cn" in map(unicodedata.ucd_3_2_0.category, w)]
        for word in recent:
            self._known[word] = np.array(self._whole.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
        words = list(set(words).difference(recent)) if recent else words
        parts, counts = [], []
        for word in words:
            word = word.lower() if word.isascii() else unicodedata.normalize("NFC", word).lower()
            own = [word] if word.isalpha() else self._parts(word)
            parts += own
            counts.append(len(own))
        ids = self._words.encode_to_numpy("\0".join(parts) + "\0") if parts else np.zeros(0, dtype=np.uint32)
        ends = np.concatenate([[0], np.flatnonzero(self._ends[ids]) + 1])
        cuts = (4 * ends[np.cumsum([0, *counts])]).tolist()
        raw = ids.astype("<u4").tobytes()
        self._known.update((word, raw[a:b]) for word, a, b in zip(words, cuts, cuts[1:]))

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        odd = [any(map(text.__contains__, self._odd)) for text in texts]
        split = [[] if whole else text.split() for text, whole in zip(texts, odd)]
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        self._learn(list(set().union(*split).difference(self._known)))
        known = self._known.__getitem__
        for text, whole, words in zip(texts, odd, split):
            if whole:
                yield np.array(self._whole.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
            else:
                yield b"".join(map(known, words))


_TOKENIZERS: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", most: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Each document's token ids and a closing ``END_OF_DOCUMENT``, cut into pieces of ``most`` ids.

    Returns ``id_col, start, length, ids, doc_tokens``; ids is a binary of
    little-endian unsigned 32-bit numbers. A null or empty text gives the
    closing id alone.
    """
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()

    kept = {"id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(), "doc_tokens": pa.int64()}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokenizer(tokenizer_path)
        for batch in by_bytes(batches, "text", 2_000_000):
            out = []
            for doc, ids in zip(batch["id"].to_pylist(), tokens(batch["text"].to_pylist())):
                ids += end
                for start in range(0, len(ids), 4 * most):
                    piece = ids[start : start + 4 * most]
                    out.append((doc, start // 4, len(piece) // 4, piece, len(ids) // 4))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kept.values())], names=list(kept))

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    pieces = texts.mapInArrow(cut, "id long, start long, length long, ids binary, doc_tokens long")
    return pieces.withColumnRenamed("id", id_col)


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of ``sizes`` within ``capacity``: an unbounded knapsack."""
    value = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    for room in range(int(sizes[0]), capacity + 1):
        fits = np.searchsorted(sizes, room, side="right")
        worth = value[room - sizes[:fits]] + prices[:fits]
        best = int(np.argmax(worth))
        value[room], choice[room] = worth[best], best
        if value[room - 1] >= worth[best]:
            value[room], choice[room] = value[room - 1], -1
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= int(sizes[choice[room]])
    return float(value[capacity]), pattern


def cutting_stock(demand: dict[int, int], capacity: int, gap: float = 1e-3) -> list[tuple[int, dict[int, int]]]:
    """Patterns ``(sequences, {size: pieces in each})`` that cover ``demand`` (size to number of pieces).

    The linear program starts from patterns of one size each. Every step
    prices the sizes, asks the knapsack for the best pattern at these prices
    and swaps it in, until no pattern could save more than the share ``gap``
    of the sequences. Numbers of sequences are rounded down; the few pieces
    left over are packed by best fit decreasing.
    """
    sizes = np.array(sorted(demand))
    if not len(sizes):
        return []
    wanted = np.array([demand[s] for s in sizes], dtype=float)
    patterns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(patterns))
    amounts = inverse @ wanted
    for _ in range(40 * len(sizes)):
        prices = inverse.sum(axis=0)
        worth, pattern = best_pattern(prices, sizes, capacity)
        if worth <= 1 + gap:  # the optimum is at least the present total divided by worth
            break
        change = inverse @ pattern
        able = change > 1e-9
        steps = np.where(able, amounts / np.where(able, change, 1), np.inf)
        out = int(np.argmin(steps))
        amounts = np.maximum(amounts - steps[out] * change, 0)
        amounts[out] = steps[out]
        patterns[:, out] = pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    plan, left = [], wanted.astype(np.int64)
    for k, amount in enumerate(np.floor(amounts + 1e-6).astype(np.int64)):
        pattern = patterns[:, k].astype(np.int64)
        some = pattern > 0
        amount = min(amount, int((left[some] // pattern[some]).min()))
        if amount > 0:
            left -= amount * pattern
            plan.append((int(amount), {int(s): int(n) for s, n in zip(sizes, pattern) if n}))
    rest = {int(s): int(n) for s, n in zip(sizes, left) if n}
    if rest:
        runs, used = best_fit_decreasing(rest, capacity)
        bins: list[dict[int, int]] = [{} for _ in range(used)]
        for size, own in runs.items():
            ends = [start for start, _ in own[1:]] + [rest[size]]
            for (start, shard), end in zip(own, ends):
                bins[shard][size] = bins[shard].get(size, 0) + end - start
        plan += [(1, pattern) for pattern in bins]
    return plan


def bundle(length: int, most: int) -> tuple[int, int]:
    """How many pieces of equal ``length`` are planned together, and the units of ``LENGTH_STEP`` tokens they take.

    One short piece would leave most of its last unit empty. The smallest
    bundle that fills a sequence of its own kind within half a percent of the
    best one is taken.
    """
    fills = {}
    for pieces in range(1, min(LENGTH_STEP, max(1, most // length)) + 1):
        units = -(-pieces * length // LENGTH_STEP)
        if units * LENGTH_STEP <= most:
            fills[pieces, units] = (most // LENGTH_STEP // units) * pieces * length
    return next(size for size, fill in fills.items() if fill >= 0.995 * max(fills.values()))


def pack_pieces(pieces: DataFrame, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to written pieces with a ``length`` from 1 to ``most``.

    ``most`` is a multiple of ``LENGTH_STEP``. The pieces of a sequence have
    ``most`` tokens at most together; offset is a piece's place in its
    sequence, without gaps. Pieces of equal length are taken in no particular
    order. An empty table stays empty.
    """
    capacity = most // LENGTH_STEP
    own = pieces.columns
    spark = pieces.sparkSession
    demand: dict[int, int] = defaultdict(int)
    kinds = []  # for each length: its whole bundles and the one of what is left
    for length, count in sorted(pieces.groupBy("length").count().collect()):  # most lengths at most
        together, units = bundle(length, most)
        whole, left = divmod(count, together)
        left_units = -(-left * length // LENGTH_STEP)
        before = demand[units]
        demand[units] += whole
        kinds.append((length, together, whole, units, before, left_units, demand[left_units]))
        demand[left_units] += left > 0
    demand = {units: bundles for units, bundles in demand.items() if bundles}
    full = demand.pop(capacity, 0)
    starts: dict[int, list[int]] = defaultdict(list)
    firsts: dict[int, list[int]] = defaultdict(list)
    every: dict[int, list[int]] = defaultdict(list)
    given: dict[int, int] = defaultdict(int)
    sequences = 0
    for amount, pattern in cutting_stock(demand, capacity) + ([(full, {capacity: 1})] if full else []):
        for size, count in pattern.items():
            starts[size].append(given[size])
            firsts[size].append(sequences)
            every[size].append(count)
            given[size] += amount * count
        sequences += amount
    # Both tables have a bounded size, whatever the input: a row per length, and at most capacity**2 runs.
    columns = ("length", "_together", "_whole", "_units", "_before", "_left_units", "_left_before")
    kinds = F.broadcast(spark.createDataFrame(kinds, ", ".join(f"{c} long" for c in columns)))
    plan = F.broadcast(
        spark.createDataFrame(
            [(s, starts[s], list(zip(starts[s], firsts[s], every[s]))) for s in starts],
            "_size long, _starts array<long>, _runs array<struct<start: long, first: long, every: long>>",
        )
    )
    keys = [c for c in own if c != "length"][:2]
    placed = (
        number_within(pieces, ["length"], keys, "_place_of_length", parts=64)
        .join(kinds, "length")
        .withColumn("_bundle", F.expr("_place_of_length div _together"))
        .withColumn("_size", F.expr("if(_bundle < _whole, _units, _left_units)"))
        .withColumn("_rank", F.expr("if(_bundle < _whole, _before + _bundle, _left_before)"))
        .join(plan, "_size")
        .withColumn("_run", run_value("_starts", "_runs", "_rank"))
        .withColumn("sequence_id", F.expr("_run.first + (_rank - _run.start) div _run.every"))
    )
    order = W.Window.partitionBy("sequence_id").orderBy("_size", "_rank", "_place_of_length")
    before = order.rowsBetween(W.Window.unboundedPreceding, -1)
    return placed.select(*own, "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Pack all documents into sequences of ``SEQUENCE_TOKENS`` tokens.

    Returns one row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``. ``tokenize_pieces`` gives the ids of each piece
    again; their checksum is kept here so that readers can verify them.
    """
    pieces = tokenize_pieces(docs, tokenizer_path).withColumn("ids_crc32", F.crc32("ids"))
    return pack_pieces(materialize(pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed for training, with the vocabulary file in the folder ``TOKENIZER_DIR`` names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_corpus_table(spark, data_dir, "documents"), path)
