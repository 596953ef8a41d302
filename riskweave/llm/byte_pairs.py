"""Byte-level BPE of long texts by a tree of mergeable encodings.

Encodings of neighbouring slices form a monoid: two halves are encoded on
their own and joined by encoding a window around the cut again.  Outside the
window nothing can change, because the tokenizer always cuts at a *seam*, a
space that follows a character other than white space and precedes one: its
split pattern has no match with a space inside or at the end of a word, and
each match is encoded separately.  A window that starts at the last seam of
the left half and ends at the first seam of the right half therefore yields
the tokens of the whole text.  The window grows until it has both.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.rows import texts

#: How the tokenizer cuts a text into separately encoded matches.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEAM = re.compile(r"(?<=[!-~]) (?=[!-~])")
#: Characters of a leaf, and of the first window on each side of a cut.
LEAF, WINDOW = 1 << 14, 1 << 6
#: Documents whose ids a task holds as Python numbers at a time.
SLICE = 128


class BytePairs:
    def __init__(self, ranks_path: str, pattern: str = PATTERN):
        with open(ranks_path, "rb") as file:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
        self.leaf = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.octets = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.octets[rank] = token
        self.sizes = np.array([len(x) for x in self.octets])

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= LEAF:
            return self.leaf(text[start:end])
        cut = (start + end) // 2
        return self.join(text, start, cut, end, self._encode(text, start, cut), self._encode(text, cut, end))

    def join(self, text: str, start: int, cut: int, end: int, left: list[int], right: list[int]) -> list[int]:
        """Tokens of ``text[start:end]`` from those of its parts before and after ``cut``."""
        size = WINDOW
        while True:
            low, high = max(start, cut - size), min(end, cut + size)
            # The neighbours of a seam must lie in its own half: each half
            # then had the same cut when it was encoded alone.
            before = [m.start() for m in SEAM.finditer(text, low, cut)]
            after = SEAM.search(text, cut + 1, high) if cut + 1 < high else None
            first = before[-1] if before else start if low == start else None
            last = after.start() if after else end if high == end else None
            if first is not None and last is not None:
                break
            size *= 2
        keep = self._tokens(left, len(text[first:cut].encode()), from_end=True)
        skip = self._tokens(right, len(text[cut:last].encode()), from_end=False)
        return left[: len(left) - keep] + self.leaf(text[first:last]) + right[skip:]

    def _tokens(self, ids: list[int], octets: int, from_end: bool) -> int:
        """How many tokens at one end of ``ids`` make up so many bytes."""
        size = min(len(ids), octets)
        part = ids[len(ids) - size :][::-1] if from_end else ids[:size]
        return int(np.searchsorted(np.cumsum(self.sizes[part]), octets)) + 1 if octets else 0

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of ``ids``, concatenated up a tree of halves."""
        if len(ids) <= LEAF:
            return b"".join([self.octets[i] for i in ids])
        cut = len(ids) // 2
        return self.decode(ids[:cut]) + self.decode(ids[cut:])


@lru_cache(maxsize=2)
def byte_pairs(ranks_path: str) -> BytePairs:
    return BytePairs(ranks_path)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            yield batch.slice(start, SLICE)


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text; none for a null or empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = byte_pairs(ranks_path)
        for batch in _slices(batches):
            ids = pa.array((own.encode(t.as_py()) for t in batch.column(1)), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=["doc_id", "ids"])

    return texts(docs).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Adds ``decoded``, the bytes that ``ids`` stand for; none for null ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = byte_pairs(ranks_path)
        for batch in _slices(batches):
            decoded = pa.array((own.decode(x.as_py() or []) for x in batch.column(1)), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", F.col("ids")).mapInArrow(run, "doc_id long, ids array<int>, decoded binary")
