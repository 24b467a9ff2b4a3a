"""Byte-level BPE: token ids with their places in the text, and the text from the ids.

Texts are encoded whole by the ``tiktoken`` library, which keeps nothing of
them, so a worker's memory doesn't grow with the distinct words it has seen.
Token places come from the bytes each token stands for: the bytes before it
give its place in the UTF-8 text, and a map from bytes to characters its place
in the string.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.common import by_bytes, read_corpus_table

#: Finds the same pieces as GPT-2's pattern, but takes blanks at the end of a text without backtracking.
PIECES = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

#: What ``\s`` means in ``PIECES``; Python's own ``\s`` has four more characters.
BLANKS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: Runs of so many blanks are cut out before encoding: backtracking over a million fails.
LONG_RUN = 100_000


def byte_of_character() -> dict[str, int]:
    """The character that a byte-level vocabulary shows each byte as, mapped back to the byte.

    Printable bytes are shown as themselves, the others as the characters from 256 on.
    """
    shown = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def ranked_tokens(path: str) -> list[tuple[bytes, int]]:
    """Bytes and id of each token of a vocabulary file, those that are merged first in front.

    The file is either one of ``tiktoken`` ranks or a ``tokenizers`` file
    (``.json``) of the byte-level kind that splits texts by GPT-2's pattern.
    """
    if not path.endswith(".json"):
        with open(path, "rb") as f:
            ranks = [(base64.b64decode(token), int(rank)) for token, rank in map(bytes.split, f)]
        return sorted(ranks, key=lambda r: r[1])
    with open(path, encoding="utf-8") as f:
        file = json.load(f)
    splits = file["pre_tokenizer"]
    if splits["type"] != "ByteLevel" or splits["add_prefix_space"] or not splits.get("use_regex", True):
        raise ValueError(f"{path} does not split texts by GPT-2's pattern")
    byte_of, ids = byte_of_character(), file["model"]["vocab"]
    merged = ("".join(m.split(" ") if isinstance(m, str) else m) for m in file["model"]["merges"])
    return [(bytes(map(byte_of.__getitem__, token)), ids[token]) for token in dict.fromkeys([*byte_of, *merged])]


class ByteTokenizer:
    """Encodes by a vocabulary file that ``ranked_tokens`` reads; strings of special tokens count as text."""

    # Like the pattern, leaves the last blank of a run to the word after it.
    _split_long_runs = re.compile(f"((?<![{BLANKS}])[{BLANKS}]{{{LONG_RUN},}}(?![^{BLANKS}]))").split

    def __init__(self, path: str) -> None:
        import tiktoken

        tokens = ranked_tokens(path)
        ranks = {token: rank for rank, (token, _) in enumerate(tokens)}
        self._encoding = tiktoken.Encoding(path, pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self._id_of_rank = np.array([token_id for _, token_id in tokens], dtype="<u4")
        self.bytes_of = [b""] * (int(self._id_of_rank.max()) + 1)
        for token, token_id in tokens:
            self.bytes_of[token_id] = token
        self.lengths = np.array([len(b) for b in self.bytes_of])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        return [b"".join(map(self._encode_part, self._parts(text))) for text in texts]

    def _parts(self, text: str) -> list[str]:
        return [text] if len(text) < LONG_RUN else self._split_long_runs(text)

    def _encode_part(self, text: str) -> bytes:
        return self._id_of_rank[np.array(self._encoding.encode_ordinary(text), dtype=np.intp)].tobytes()

    def starts(self, text: str, ids: bytes) -> np.ndarray:
        """The place in ``text`` of the character that holds each token's first byte."""
        lengths = self.lengths[np.frombuffer(ids, dtype="<u4")]
        first_bytes = np.frombuffer(text.encode(), dtype=np.uint8) & 0xC0 != 0x80
        return (np.cumsum(first_bytes) - 1)[np.cumsum(lengths) - lengths].astype(np.int32)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the tokens stand for, joined, so that characters split between tokens are whole again."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


_TOKENIZERS: dict[str, ByteTokenizer] = {}


def _tokenizer(path: str) -> ByteTokenizer:
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = ByteTokenizer(path)
    return _TOKENIZERS[path]


def encode_documents(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", places: bool = True
) -> DataFrame:
    """``id_col, n_tokens, ids, starts``: the token ids of each whole text and where the tokens start.

    ``ids`` is a binary of little-endian unsigned 32-bit numbers, ``starts`` an
    array of character places; tokens that split one character share its
    place. Without ``places``, ``starts`` is null. A null text counts as empty
    and has no tokens. Repeated rows are encoded each for itself; an empty
    table gives no rows; other columns are left out, whatever their names.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokenizer(tokenizer_path)
        for part in by_bytes(batches, "text"):
            texts = part["text"].to_pylist()
            ids = tokens.encode(texts)
            starts = [tokens.starts(t, i) for t, i in zip(texts, ids)] if places else [None] * len(ids)
            columns = [
                part["id"],
                pa.array([len(i) // 4 for i in ids], pa.int64()),
                pa.array(ids, pa.binary()),
                pa.array(starts, pa.list_(pa.int32())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "ids", "starts"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    encoded = texts.mapInArrow(encode, "id long, n_tokens long, ids binary, starts array<int>")
    return encoded.withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, tokenizer_path: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``: the UTF-8 bytes that the ids in ``ids_col`` stand for.

    Ids are joined before anything is read as text, so characters that are
    split between tokens come back whole. Null ids give null.
    """

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        tokens = _tokenizer(tokenizer_path)
        return pa.array([tokens.decode(i.as_py()) if i.is_valid else None for i in ids], pa.binary())

    return encoded.withColumn("decoded", decode(F.col(ids_col)))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them.

    The vocabulary is ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode_documents(read_corpus_table(spark, data_dir, "documents"), path, places=False)
    decoded = decode_documents(encoded, path)
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
