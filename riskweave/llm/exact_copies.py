"""Exact copies of texts, found by exchanging compressed fingerprints.

Whole texts stay where they are until they are suspects.  Every task sends the
sorted 64-bit fingerprints of its documents to the owners of the hash ranges,
Golomb-coded: sorted uniform hashes have small gaps, which take a few bits
over the logarithm of the mean gap.  An owner answers each list with a bitmap
of the fingerprints that other lists hold as well.  Only texts whose
fingerprint is marked are then shuffled and compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm import sieve
from riskweave.llm.rows import texts
from riskweave.session import materialize

#: Fingerprints that a task collects before it sends its lists.
LIST_ROWS = 1 << 20
#: Documents for each owner, which bounds what one task decodes.
OWNER_ROWS = 1 << 20
LIST_COLUMNS = ["list", "owner", "n", "first", "shift", "code", "repeated"]


def golomb_encode(values: np.ndarray) -> tuple[int, bytes]:
    """Rice parameter and code of ascending uint64 ``values`` after the first.

    Quotients of the gaps in unary first, then all remainders of ``shift`` bits each.
    """
    gaps = np.diff(values)
    shift = max(0, (int(values[-1] - values[0]) // len(values)).bit_length() - 1)
    ends = np.cumsum((gaps >> np.uint64(shift)).astype(np.int64) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1 if len(ends) else 0, np.uint8)
    unary[ends] = 1
    places = np.arange(shift - 1, -1, -1).astype(np.uint64)
    rest = ((gaps[:, None] >> places) & np.uint64(1)).astype(np.uint8).ravel()
    return shift, np.packbits(np.concatenate([unary, rest])).tobytes()


def golomb_decode(count: int, first: int, shift: int, code: bytes) -> np.ndarray:
    """The ``count`` values that start at ``first``, a signed view of the uint64."""
    bits = np.unpackbits(np.frombuffer(code, np.uint8))
    ends = _first_ones(bits, count - 1)
    start = int(ends[-1]) + 1 if count > 1 else 0
    rest = bits[start : start + (count - 1) * shift].reshape(count - 1, shift).astype(np.uint64)
    gaps = np.diff(ends, prepend=-1).astype(np.uint64) - np.uint64(1)
    for k in range(shift):
        gaps = (gaps << np.uint64(1)) | rest[:, k]
    return np.cumsum(np.concatenate([np.array([first], np.int64).view(np.uint64), gaps]), dtype=np.uint64)


def _first_ones(bits: np.ndarray, count: int) -> np.ndarray:
    """Places of the first ``count`` set bits; the unary part takes under three bits a value."""
    size = 4 * count + 64
    while len(found := np.flatnonzero(bits[:size])) < count:
        size *= 2
    return found[:count]


def _send(owners: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, sent, held, size = TaskContext.get().partitionId(), 0, [], 0

        def lists() -> Iterator[pd.DataFrame]:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            owner = ((values >> np.uint64(32)) * np.uint64(owners)) >> np.uint64(32)
            for k in np.unique(owner).tolist():
                own = values[owner == k]
                shift, code = golomb_encode(own)
                repeated = np.packbits(counts[owner == k] > 1).tobytes()
                first = int(own[:1].view(np.int64)[0])
                yield pd.DataFrame(
                    [(f"{task}-{sent}", int(k), len(own), first, shift, code, repeated)], columns=LIST_COLUMNS
                )

        for frame in frames:
            held.append(frame["fp"].to_numpy(np.int64).view(np.uint64))
            size += len(frame)
            if size >= LIST_ROWS:
                yield from lists()
                sent, held, size = sent + 1, [], 0
        if size:
            yield from lists()

    return run


def _answer(frame: pd.DataFrame) -> pd.DataFrame:
    """For one owner: which fingerprints of each list other lists hold too."""
    lists = [golomb_decode(*x) for x in zip(frame["n"], frame["first"], frame["shift"], frame["code"], strict=True)]
    values, counts = np.unique(np.concatenate(lists), return_counts=True)
    shared = values[counts > 1]
    found = [np.packbits(np.isin(x, shared, assume_unique=True)).tobytes() for x in lists]
    return pd.DataFrame({"list": frame["list"], "owner": frame["owner"], "shared": found})


def _suspects(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for row in frame.itertuples():
            marks = np.frombuffer(row.shared, np.uint8) | np.frombuffer(row.repeated, np.uint8)
            values = golomb_decode(row.n, row.first, row.shift, row.code)
            yield pd.DataFrame({"fp": values[np.unpackbits(marks)[: row.n] == 1].view(np.int64)})


def suspect_fingerprints(prints: DataFrame) -> DataFrame:
    """The values ``fp`` that occur more than once in ``prints``, some repeatedly."""
    owners = -(-prints.count() // OWNER_ROWS) or 1
    sent = materialize(
        prints.select("fp").mapInPandas(
            _send(owners), "list string, owner long, n int, first long, shift int, code binary, repeated binary"
        ),
        "fingerprint_lists",
    )
    answers = (
        sent.select("list", "owner", "n", "first", "shift", "code")
        .groupBy("owner")
        .applyInPandas(_answer, "list string, owner long, shared binary")
    )
    return sent.join(answers, ["list", "owner"]).mapInPandas(_suspects, "fp long")


def exact_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every document.

    Texts are equal when all their bytes are; a null text equals an empty one.
    Of equal texts the document with the largest ``doc_id`` stays.  An empty
    table gives an empty result.
    """
    rows = texts(docs).withColumn("fp", F.xxhash64("text"))
    prints = materialize(rows.select("doc_id", "fp", F.sha2("text", 256).alias("text_sha256")), "text_fingerprints")
    marked = materialize(sieve.build(suspect_fingerprints(prints), "fp"), "copy_sieve")
    suspects, _ = sieve.split(rows, "fp", marked)
    # Grouping by the text itself is the comparison of bytes.  It starts
    # before the shuffle, so a large group of copies leaves each task once.
    copies = (
        suspects.groupBy("text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    found = prints.drop("fp").join(materialize(copies, "copy_groups"), "text_sha256", "left")
    keep = F.coalesce("keep_id", "doc_id")
    return found.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (keep == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )
