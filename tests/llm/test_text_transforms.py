"""Fill-in-the-middle and byte-level BPE: exact round trips, and the same results as plain versions."""

import base64
import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundlens.llm import byte_pairs, fill_in_middle

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def plain_version(doc_id, text):
    """Lines, form, rearranged text and part lengths, by splitting the text into a list of lines."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", text, None, None
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < 50:
        return len(lines), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(lines), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def test_rearranged_texts_against_a_plain_version(spark, odd_docs):
    marked = [(300, "a\n<S>\nb", None, None, 7), (301, "\n\n\n", None, None, 3), (302, "ü\r\nß\n" * 3000, None, None, 0)]
    own = odd_docs.select("doc_id", "text", "lang", "source", "n_chars")
    docs = own.unionByName(spark.createDataFrame(marked, own.schema))
    want = Counter((r.doc_id, *plain_version(r.doc_id, r.text)) for r in docs.collect())
    made = fill_in_middle.fill_in_middle(docs)
    assert Counter(map(tuple, made.collect())) == want
    assert {form for _, _, form, *_ in want} == {"plain", "psm", "spm"}
    restored = made.select("doc_id", fill_in_middle.restored_text(F.col("output"), F.col("form")))
    assert Counter(map(tuple, restored.collect())) == Counter((r.doc_id, r.text or "") for r in docs.collect())


def test_the_share_of_rearranged_texts_is_a_setting(odd_docs):
    forms = {r.form for r in fill_in_middle.fill_in_middle(odd_docs, percent=0).collect()}
    assert forms == {"plain"}
    forms = Counter(r.form for r in fill_in_middle.fill_in_middle(odd_docs, percent=40, suffix_first_percent=0).collect())
    assert set(forms) == {"plain", "psm"} and forms["plain"] > forms["psm"] / 2


def test_chunks_of_a_shared_passage_are_the_same():
    draw = random.Random(5)
    passage = bytes(draw.choices(b"abcdefgh \n", k=40_000))
    texts = [b"one beginning " + passage, b"x" * 777 + passage + b"another end"]
    cut = []
    for text in texts:
        ends = fill_in_middle.chunk_ends(text)
        cut.append({text[a:b] for a, b in zip([0, *ends], ends)})
    assert len(cut[0] & cut[1]) > 20 and len(cut[0] ^ cut[1]) <= 6
    assert fill_in_middle.chunk_ends(b"") == [0] and len(fill_in_middle.chunk_ends(b" " * 100_000)) <= 2


def reference_encoding():
    with open(RANKS, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_ids_and_places_against_another_library(odd_docs):
    other = reference_encoding()
    encoded = byte_pairs.encode_documents(odd_docs, VOCABULARY)
    texts = Counter((r.doc_id, r.text or "") for r in odd_docs.select("doc_id", "text").collect())
    decoded = byte_pairs.decode_documents(encoded, VOCABULARY).collect()
    assert Counter((r.doc_id, bytes(r.decoded).decode()) for r in decoded) == texts
    for r in decoded:
        ids = np.frombuffer(r.ids, dtype="<u4").tolist()
        text, starts = other.decode_with_offsets(ids)
        assert ids == other.encode_ordinary(text) and r.n_tokens == len(ids) and r.starts == starts


def test_random_blanks_and_marks_give_the_same_ids():
    draw, other = random.Random(2), reference_encoding()
    parts = [" ", "  ", "\n", "\t", "a", "ü", "'s", "'t", "1", "!", " ", "漢", "\x1c", "\x85", " ", "\0", "<|endoftext|>"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 9))) for _ in range(20_000)]
    ids = byte_pairs.ByteTokenizer(VOCABULARY).encode(texts)
    assert all(np.frombuffer(i, dtype="<u4").tolist() == other.encode_ordinary(t) for t, i in zip(texts, ids))


def test_encoding_keeps_nothing_of_the_texts():
    tokens = byte_pairs.ByteTokenizer(VOCABULARY)
    tracemalloc.start()
    try:
        for first in range(0, 200_000, 20_000):
            tokens.encode([" ".join(f"word{k:x}" for k in range(first, first + 20_000))])
        kept, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert kept < 1_000_000


def test_long_runs_of_blanks_give_the_same_ids():
    other = reference_encoding()
    runs = [" " * k for k in (99_999, 100_000, 100_001, 250_000)] + ["\n" * 100_001, " \t\u3000\x85" * 40_000, " " * 100_001 + "\x1c"]
    texts = [before + run + after for run in runs for before in ("", "a") for after in ("", "b c", "\x1c ", "!" + run)]
    for path in (VOCABULARY, RANKS):
        ids = byte_pairs.ByteTokenizer(path).encode(texts)
        assert all(np.frombuffer(i, dtype="<u4").tolist() == other.encode_ordinary(t) for t, i in zip(texts, ids))


def test_a_million_blanks_are_encoded():
    whole, tokens = Tokenizer.from_file(VOCABULARY), byte_pairs.ByteTokenizer(RANKS)
    for text in (" " * 1_200_000, "a" + "\n" * 1_200_000 + " b"):
        (ids,) = tokens.encode([text])
        assert np.frombuffer(ids, dtype="<u4").tolist() == whole.encode(text).ids and tokens.decode(ids) == text.encode()


def test_no_documents_give_no_rows(no_docs):
    assert fill_in_middle.fill_in_middle(no_docs).collect() == []
    assert byte_pairs.decode_documents(byte_pairs.encode_documents(no_docs, VOCABULARY), VOCABULARY).collect() == []
