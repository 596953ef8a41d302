"""Packing token sequences into training sequences of fixed size."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.pieces import encoder
from riskweave.llm.rows import texts
from riskweave.session import materialize

#: Sequences that a packer holds open.
OPEN_SEQUENCES = 1 << 14
#: Tokens that one task packs; only the last sequences of a task stay part-filled.
TASK_TOKENS = 1 << 26


class Packer:
    """Online best-fit with a bounded number of open sequences.

    ``spaces`` has a bit for every amount of free space that some open
    sequence has, so the fullest one that still fits is its lowest bit at or
    above the length.  When too many are open, the fullest closes.
    """

    def __init__(self, capacity: int, most_open: int):
        self.capacity, self.most_open = capacity, most_open
        self.spaces, self.open, self.made = 0, 0, 0
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, least: int) -> tuple[int, int] | None:
        fitting = self.spaces >> least
        if not fitting:
            return None
        space = least + (fitting & -fitting).bit_length() - 1
        sequence = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.open -= 1
        return sequence, space

    def place(self, length: int) -> tuple[int, int]:
        """Sequence number and offset of a piece of 1 to ``capacity`` tokens."""
        found = self._take(length)
        if not found:
            found = self.made, self.capacity
            self.made += 1
        sequence, space = found
        if left := space - length:
            if self.open == self.most_open:
                self._take(1)
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.open += 1
        return sequence, self.capacity - space


def pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, with_ids: bool = False) -> DataFrame:
    """Every text's tokens with an end id, in pieces of at most ``capacity``.

    Only documents longer than that are cut.  All pieces but the first then
    have ``capacity`` tokens.
    """
    end = end_id.to_bytes(4, "little")
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column(0).to_pylist(), own.encode(t.as_py() for t in batch.column(1)), strict=True):
                ids += end
                total, start, piece = len(ids) // 4, 0, 0
                while start < total:
                    stop = start + ((total - start - 1) % capacity + 1)
                    part = ids[4 * start : 4 * stop]
                    rows.append((doc, piece, start, stop - start, zlib.crc32(part), part))
                    start, piece = stop, piece + 1
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)][: len(names)], names=names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return texts(docs).mapInArrow(run, schema)


def _packed(capacity: int, most_open: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer, base = Packer(capacity, most_open), TaskContext.get().partitionId() << 32
        for frame in frames:
            places = [packer.place(n) for n in frame["length"].tolist()]
            yield frame.assign(sequence_id=[base + s for s, _ in places], offset=[o for _, o in places])

    return run


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024, with_ids: bool = False) -> DataFrame:
    """Places all pieces of all documents in sequences of ``capacity`` tokens.

    Returns a row for each piece: ``doc_id``, ``piece`` (from 0), ``start``
    (the document's tokens before it), ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``, and with ``with_ids`` the little-endian
    32-bit ``ids``.  Pieces fill a sequence from 0 without gaps.  A null or
    empty text is one piece that holds the end id.  Each task packs its own
    sequences, longest pieces first; an empty table gives an empty result.
    """
    cut = materialize(pieces(docs, tokenizer, end_id, capacity, with_ids), "token_pieces")
    total = cut.agg(F.sum("length")).first()[0] or 0
    dealt = cut.repartition(-(-total // TASK_TOKENS) or 1, "doc_id", "piece")
    return dealt.sortWithinPartitions(F.desc("length"), "doc_id", "piece").mapInPandas(
        _packed(capacity, OPEN_SEQUENCES), f"{cut._jdf.schema().toDDL()}, sequence_id long, offset long"
    )
