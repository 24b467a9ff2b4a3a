"""Documents rearranged for fill-in-the-middle training: the middle part comes last.

Texts are cut between lines, so the place of a line has to be found in every
text. A rolling hash cuts texts into chunks whose ends depend on nearby bytes
alone; passages that texts share therefore give the same chunks. A chunk's line
ends and characters are counted once and remembered by its content. Adding up
the counts of a text's chunks leads to the chunk that holds a cut, and only
there is the place of the line looked up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.common import by_bytes, read_corpus_table

#: What stands before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
#: A chunk ends where the hash of the last 8 bytes has this many leading zeros: every 1,024 bytes on average.
CHUNK_BITS = 10
#: Chunk ends that follow another one this closely don't count, so that runs of one byte stay whole.
LEAST_GAP = 32
#: Bytes of chunks that a Python worker remembers.
REMEMBERED_BYTES = 64_000_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_NEWLINE = 10


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end, the last one at its end."""
    ends = []
    for offset in range(8):  # 8-byte windows at every place, one offset at a time
        windows = np.frombuffer(data, dtype="<u8", count=max(0, len(data) - offset) // 8, offset=min(offset, len(data)))
        ends.append(np.flatnonzero(windows * _FACTOR >> np.uint64(64 - CHUNK_BITS) == 0) * 8 + offset + 8)
    found = np.sort(np.concatenate(ends))
    found = found[np.diff(found, prepend=0) > LEAST_GAP]
    return [*found[found < len(data)].tolist(), len(data)]


def _characters(data: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(data, dtype=np.uint8) & 0xC0 != 0x80))


class LineIndex:
    """Finds lines in UTF-8 texts by the remembered line ends of their chunks."""

    def __init__(self) -> None:
        self._known: dict[bytes, tuple[np.ndarray, int]] = {}
        self._bytes = 0

    def _summary(self, chunk: bytes) -> tuple[np.ndarray, int]:
        """The chunk's line ends and how many characters start in it. Equal contents are counted once."""
        found = self._known.get(chunk)
        if found is None:
            lines = np.flatnonzero(np.frombuffer(chunk, dtype=np.uint8) == _NEWLINE) + 1
            found = lines, _characters(chunk)
            self._bytes += len(chunk)
            if self._bytes > REMEMBERED_BYTES:
                self._known.clear()
                self._bytes = len(chunk)
            self._known[chunk] = found
        return found

    def lines(self, data: bytes) -> tuple[int, list[tuple[int, int, int, np.ndarray]]]:
        """How many lines ``data`` has, and of each chunk: its place, the characters and lines before it, its line ends."""
        start = characters = lines = 0
        chunks = []
        for end in chunk_ends(data):
            breaks, own = self._summary(data[start:end])
            chunks.append((start, characters, lines, breaks))
            start, characters, lines = end, characters + own, lines + len(breaks)
        return lines + (len(data) > 0 and data[-1] != _NEWLINE), chunks

    @staticmethod
    def place(data: bytes, chunks: list[tuple[int, int, int, np.ndarray]], line: int) -> tuple[int, int]:
        """The byte and the character at which ``line`` lines have ended."""
        if line == 0:
            return 0, 0
        start, characters, before, breaks = next(c for c in reversed(chunks) if c[2] < line)
        if line > before + len(breaks):  # the last line, which no line break ends
            end = len(data)
        else:
            end = start + int(breaks[line - before - 1])
        return end, characters + _characters(data[start:end])


def arrange(data: bytes, cuts: tuple[int, int], form: str, markers: tuple[bytes, ...]) -> bytes:
    """``data`` with its parts marked and in the order of ``form``: prefix, suffix, middle (psm) or suffix first (spm)."""
    first, last = cuts
    prefix, middle, suffix = markers[0] + data[:first], markers[2] + data[first:last], markers[1] + data[last:]
    return prefix + suffix + middle if form == "psm" else suffix + prefix + middle


def fill_in_middle(
    docs: DataFrame,
    seed: int = 7,
    percent: int = 100,
    suffix_first_percent: int = 50,
    markers: tuple[str, str, str] = MARKERS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id_col, n_lines, form, output, prefix_chars, middle_chars`` of each whole text.

    Of the texts, ``percent`` are cut at two places between lines and
    rearranged, ``suffix_first_percent`` of these in the form ``spm``, the
    others in the form ``psm``. The choice and the places depend on ``seed``
    and the id alone, so a rerun gives the same. All other texts stay as they
    are, in the form ``plain``, and so do empty texts and texts that hold a
    marker, which couldn't be told from those put in. A null text counts as
    empty and a null id as an empty one. Repeated rows give equal rows, an
    empty table none; other columns are left out, whatever their names.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    chosen = F.when(draws[2] % 100 >= percent, "plain").when(draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    marks = tuple(m.encode() for m in markers)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LineIndex()
        for part in by_bytes(batches, "text"):
            rows = []
            for text, draw_1, draw_2, form in zip(*(part[c].to_pylist() for c in ("text", "draw_1", "draw_2", "form"))):
                data = text.encode()
                n_lines, chunks = index.lines(data)
                if form == "plain" or not data or any(m in data for m in marks):
                    rows.append((n_lines, "plain", text, None, None))
                    continue
                first, last = sorted((draw_1 % (n_lines + 1), draw_2 % (n_lines + 1)))
                (start, before), (end, until) = index.place(data, chunks, first), index.place(data, chunks, last)
                rows.append((n_lines, form, arrange(data, (start, end), form, marks).decode(), before, until - before))
            types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64())
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays([part["id"], *columns], names)

    names = ["id", "n_lines", "form", "output", "prefix_chars", "middle_chars"]
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        draws[0].alias("draw_1"),
        draws[1].alias("draw_2"),
        chosen.alias("form"),
    )
    arranged = texts.mapInArrow(
        cut, "id long, n_lines long, form string, output string, prefix_chars long, middle_chars long"
    )
    return arranged.withColumnRenamed("id", id_col)


def restored_text(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""

    def parts(first: str, second: str, third: str) -> list[Column]:
        one, rest = _cut_at(F.substring(output, len(first) + 1, 2**31 - 1), second)
        return [one, *_cut_at(rest, third)]

    def _cut_at(text: Column, marker: str) -> tuple[Column, Column]:
        halves = F.split(text, rf"\Q{marker}\E", 2)
        return halves[0], halves[1]

    prefix, suffix, middle = markers
    p, s, m = parts(prefix, suffix, middle)
    suffix_first = parts(suffix, prefix, middle)
    return (
        F.when(form == "psm", F.concat(p, m, s))
        .when(form == "spm", F.concat(suffix_first[1], suffix_first[2], suffix_first[0]))
        .otherwise(output)
    )


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's form and parts, with digests of the rearranged and of the restored text."""
    made = fill_in_middle(read_corpus_table(spark, data_dir, "documents"))
    return made.select(
        "doc_id",
        F.col("n_lines").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
