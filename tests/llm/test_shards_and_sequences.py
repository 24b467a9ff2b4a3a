"""Sharding and packing: every document once, in whole groups, within capacity."""

import os
import random
import unicodedata
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundlens.llm import packing, sharding
from fundlens.operators.groups import materialize

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_best_fit_decreasing_takes_the_tightest_shard():
    runs, used = sharding.best_fit_decreasing({7: 1, 6: 1, 3: 1, 4: 1, 2: 1}, 10)
    # 7 and 6 open a shard each; 4 fills the second, 3 the first; 2 needs a third.
    assert used == 3
    assert runs == {7: [(0, 0)], 6: [(0, 1)], 4: [(0, 1)], 3: [(0, 0)], 2: [(0, 2)]}


def test_best_fit_decreasing_against_a_plain_scan():
    draw = np.random.default_rng(3)
    sizes = draw.integers(1, 60, 400).tolist()
    bins = []
    for size in sorted(sizes, reverse=True):
        fits = [k for k, room in enumerate(bins) if room >= size]
        if fits:
            bins[min(fits, key=bins.__getitem__)] -= size
        else:
            bins.append(100 - size)
    assert sharding.best_fit_decreasing(dict(Counter(sizes)), 100)[1] == len(bins)


def test_shards_hold_all_documents_in_whole_groups(odd_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    dealt = sharding.shard_documents(odd_docs, 4).collect()
    want = Counter((r.doc_id, len((r.text or "").encode()) + 16, zlib.crc32((r.text or "").encode())) for r in rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in dealt) == want
    slots, groups, sizes = defaultdict(list), defaultdict(set), Counter()
    for r in dealt:
        slots[r.shard].append(r.slot)
        groups[r.text_crc32].add(r.shard)
        sizes[r.shard] += r["size"]
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert set(slots) <= set(range(4)) and all(len(own) == 1 for own in groups.values())
    # One text is larger than an even share; the others are spread evenly.
    rest = sorted(sizes.values())[:-1]
    assert rest[-1] - rest[0] < 0.1 * rest[0]


def test_a_group_larger_than_a_shard_is_cut(spark):
    rows = [(k, "the same text again") for k in range(900)] + [(1000 + k, f"text {k}") for k in range(100)]
    dealt = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 5)
    sizes = [r[1] for r in dealt.groupBy("shard").sum("size").collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) < 0.02 * max(sizes)


def test_no_documents_give_no_shards_or_sequences(no_docs):
    assert sharding.shard_documents(no_docs, 4).collect() == []
    assert packing.pack_documents(no_docs, TOKENIZER).collect() == []


def test_patterns_cover_the_demand():
    demand = {3: 50, 5: 40, 7: 30, 11: 9}
    plan = packing.cutting_stock(demand, 16)
    made = Counter()
    for amount, pattern in plan:
        assert sum(size * count for size, count in pattern.items()) <= 16
        for size, count in pattern.items():
            made[size] += amount * count
    assert made == demand
    least = -(-sum(s * n for s, n in demand.items()) // 16)
    assert sum(amount for amount, _ in plan) <= least + 4


@pytest.mark.parametrize("capacity", [1, 2, 17])
def test_the_knapsack_against_all_multisets(capacity):
    sizes, prices = np.array([1, 4, 6]), np.array([0.1, 0.55, 0.8])
    best = max(
        a * 0.1 + b * 0.55 + c * 0.8
        for a in range(capacity + 1)
        for b in range(capacity // 4 + 1)
        for c in range(capacity // 6 + 1)
        if a + 4 * b + 6 * c <= capacity
    )
    worth, pattern = packing.best_pattern(prices, sizes, capacity)
    assert worth == pytest.approx(best) == pytest.approx(float(pattern @ prices)) and pattern @ sizes <= capacity


def test_packed_pieces_give_the_tokens_back(odd_docs):
    whole = Tokenizer.from_file(TOKENIZER)
    want = Counter()
    for r in odd_docs.select("doc_id", "text").collect():
        ids = np.array(whole.encode(r.text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        for start in range(0, len(ids), 4096):
            piece = ids[start : start + 4096]
            want[r.doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)] += 1
    packed = packing.pack_documents(odd_docs, TOKENIZER).collect()
    assert Counter((r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens) for r in packed) == want
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 4096
    least = -(-sum(r.length for r in packed) // 4096)
    assert len(sequences) <= least + 2


def test_short_documents_leave_little_padding(spark):
    for lengths in ([1], [5], [33], [37], range(1, 41), range(250, 262)):
        rows = spark.range(60_000 if max(lengths) < 50 else 6_000)
        choice = F.element_at(F.array(*map(F.lit, lengths)), (F.col("id") % len(lengths) + 1).cast("int"))
        pieces = materialize(rows.select(F.col("id").alias("doc_id"), F.lit(0).alias("start"), choice.cast("long").alias("length")))
        per_sequence = packing.pack_pieces(pieces).groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
        n, total, most, gaps = per_sequence.agg(F.count("n"), F.sum("n"), F.max("n"), F.sum((F.col("n") != F.col("end")).cast("int"))).first()
        assert most <= 4096 and gaps == 0 and total > 0.95 * 4096 * (n - 1), list(lengths)


def test_every_length_has_a_bundle_that_fills_its_sequence():
    for length in range(1, 4097):
        together, units = packing.bundle(length, 4096)
        assert together * length <= 16 * units <= 4096
        if length <= 300:
            assert 256 // units * together * length > 0.9 * 4096


def test_ids_of_any_characters_are_the_tokenizers():
    whole, own, draw = Tokenizer.from_file(TOKENIZER), packing.WordTokenizer(TOKENIZER), random.Random(4)
    assigned = [chr(c) for c in range(0x110000) if unicodedata.category(chr(c)) not in ("Cs", "Cn", "Co")]
    marks = [c for c in assigned if unicodedata.category(c) in ("Mn", "Mc", "Lm", "Sk")]
    texts = ["".join(draw.choice(draw.choice((assigned, marks, "ab 1'"))) for _ in range(draw.randint(1, 5))) for _ in range(30_000)]
    wrong = [t for t, ids in zip(texts, own(texts)) if np.frombuffer(ids, dtype="<u4").tolist() != whole.encode(t, add_special_tokens=False).ids]
    assert wrong == []
