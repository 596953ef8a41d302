"""Token ids of a corpus in compact files, in the order of the documents.

Within a segment of about a million ids, the ids are replaced by their rank by
frequency, so that common ones are small.  Each rank takes one to four bytes.
The lengths stand apart from the data, four to a control byte, so a reader
looks them up in a table and gathers all bytes at once, without a loop over
ids.  Segments are rows of a Parquet table, which any cluster file system
holds and Spark writes and restores.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.llm.pieces import ID, encoder
from riskweave.llm.rows import texts

#: Ids after which a segment ends; a longer document is a segment of its own.
SEGMENT_IDS = 1 << 20
#: Documents in each file.
FILE_DOCS = 8192
#: Rows of file offsets, 12 bytes each, that are broadcast rather than shuffled to.
MOST_BROADCAST = 1_000_000
#: Bytes of each of the four ranks that a control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
SEGMENT = (
    "file int, segment int, before long, n long, doc_ids array<long>, lengths array<long>, "
    "ids_by_rank binary, control binary, data binary"
)


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Ids by falling frequency, control bytes and data of ``ids``."""
    counts = np.bincount(ids)
    by_rank = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank = np.zeros(len(counts), ID)
    rank[by_rank] = np.arange(len(by_rank), dtype=ID)
    ranks = rank[ids]
    octets = ranks.view(np.uint8).reshape(-1, 4)
    size = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = octets[np.arange(4) < size[:, None]]
    codes = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    codes[: len(ids)] = size - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return by_rank.astype(ID).tobytes(), control.tobytes(), data.tobytes()


def unpack(n: int, ids_by_rank: bytes, control: bytes, data: bytes) -> np.ndarray:
    """The ``n`` ids of a segment."""
    size = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    octets = np.zeros((n, 4), np.uint8)
    octets[np.arange(4) < size[:, None]] = np.frombuffer(data, np.uint8)
    return np.frombuffer(ids_by_rank, ID)[octets.view(ID).ravel()]


def _tokens(tokenizer: str, end_id: int, starts: list[int]):
    width = np.dtype("<u2") if encoder(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else ID
    end = np.array([end_id], width).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        for batch in batches:
            coded = own.encode(t.as_py() for t in batch.column(1))
            ids = [np.frombuffer(x, ID).astype(width).tobytes() + end for x in coded]
            file = np.searchsorted(starts, batch.column(0).to_numpy(), side="right").astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(file), batch.column(0), pa.array(ids, pa.binary())], names=["file", "doc_id", "ids"])

    return run, width


def _segments(width: np.dtype):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, segment, before, size, docs, held = None, 0, 0, 0, [], []

        def made() -> pa.RecordBatch:
            ids = np.concatenate([np.frombuffer(x, width) for x in held])
            row = [file, segment, before, len(ids), docs, [len(x) // width.itemsize for x in held], *pack(ids)]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.binary()] * 3]
            names = [c.split()[0] for c in SEGMENT.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names=names)

        for batch in batches:
            for f, doc, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and (f != file or size >= SEGMENT_IDS):
                    yield made()
                    segment, before, size, docs, held = segment + 1, before + size, 0, [], []
                if f != file:
                    file, segment, before = f, 0, 0
                docs.append(doc)
                held.append(ids)
                size += len(ids) // width.itemsize
        if held:
            yield made()

    return run


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Encodes every whole text, ends it with ``end_id`` and writes all ids to ``path``.

    Files and their segments follow ascending ``doc_id``.  A null or empty
    text has the end id alone.  An empty table gives an empty token table.
    """
    rows = texts(docs)
    ids = rows.select("doc_id")
    files = -(-ids.count() // FILE_DOCS) or 1
    cuts = [k / files for k in range(1, files)]
    starts = [int(x) for x in ids.approxQuantile("doc_id", cuts, 0.1 / files)] if cuts else []
    encode, width = _tokens(tokenizer, end_id, starts)
    (
        rows.mapInArrow(encode, "file int, doc_id long, ids binary")
        .repartitionById(files, F.col("file"))
        .sortWithinPartitions("file", "doc_id")
        .mapInArrow(_segments(width), SEGMENT)
        .write.mode("error")
        .parquet(path)
    )


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for x in batch.to_pylist():
            ids = unpack(x["n"], x["ids_by_rank"], x["control"], x["data"])
            raw, sizes = ids.tobytes(), np.array(x["lengths"], np.int64)
            ends = np.cumsum(sizes)
            found = [raw[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)]
            columns = [
                pa.array(x["doc_ids"], pa.int64()),
                pa.array(x["start"] + ends - sizes),
                pa.array(sizes),
                pa.array([zlib.crc32(b) for b in found], pa.int64()),
                pa.array(found, pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token table, decoded from its files.

    ``start`` counts the ids of all documents before it; ``ids`` holds its own
    as little-endian unsigned 32-bit integers and ``ids_crc32`` their CRC-32.
    """
    segments = spark.read.parquet(path)
    ahead = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    sizes = segments.groupBy("file").agg(F.sum("n").alias("n"))  # a row for each file
    starts = sizes.select("file", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("file_start"))
    if starts.count() <= MOST_BROADCAST:
        starts = F.broadcast(starts)
    return (
        segments.join(starts, "file")
        .select("doc_ids", "lengths", "n", "ids_by_rank", "control", "data", (F.col("file_start") + F.col("before")).alias("start"))
        .mapInArrow(_decoded, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")
    )
