"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.components import components
from riskweave.llm.rows import texts
from riskweave.session import materialize

SEED = 42
#: Each segment's ball has radius one on both sides of the match, so two
#: segments meet when they differ in two bits or fewer.
REACH = 2


def fingerprint(text: str, shingle_words: int) -> int:
    """64-bit SimHash of the text's word shingles; 0 for a text without words.

    Words are what ASCII white space separates, with A-Z in lower case.  Each
    shingle counts as often as it occurs.  A text with fewer words than a
    shingle is one shingle.  A bit is set if it is set in over half the hashes.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, last = b" ".join(words), max(1, len(words) - shingle_words + 1)
    starts = np.zeros(len(words) + 1, np.int64)
    np.cumsum([len(w) + 1 for w in words], out=starts[1:])
    ends = starts[min(shingle_words, len(words)) :] - 1
    digest = xxhash.xxh64_intdigest
    votes, step = np.zeros(64, np.int64), 1 << 16
    for k in range(0, last, step):  # bounded memory for very long texts
        spans = zip(starts[k : min(k + step, last)].tolist(), ends[k : k + step].tolist(), strict=False)
        hashes = np.array([digest(joined[i:j], SEED) for i, j in spans], dtype=">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > last).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fp"])

    return texts(docs).mapInArrow(run, "doc_id long, fp long")


def _entries(part: int, low: int, high: int) -> Column:
    """Bits ``low`` to ``high`` of ``fp``, and every value within one bit of them."""
    own = F.shiftrightunsigned("fp", low).bitwiseAND(F.lit((1 << (high - low)) - 1))
    flips = F.lit([0, *(1 << i for i in range(high - low))]).cast("array<long>")
    entry = lambda flip: F.struct(F.lit(part).alias("part"), own.alias("own"), own.bitwiseXOR(flip).alias("value"))
    return F.transform(flips, entry)


def close_pairs(fps: DataFrame, max_bits: int = 4) -> DataFrame:
    """Pairs ``(u, v)`` of ``fps(node, fp)`` whose fingerprints differ in at most ``max_bits`` bits.

    ``fp`` must be distinct.  The fingerprint is cut into so many segments
    that two close ones differ by at most ``REACH`` bits in some segment.
    Every fingerprint enters a table under each value within one bit of each
    segment; equal values there are candidates, whose whole distance is then
    tested.  Of the values that two segments share only one yields the pair.
    """
    parts = max(2, -(-(max_bits + 1) // (REACH + 1)))
    cuts = [64 * k // parts for k in range(parts + 1)]
    entries = F.concat(*(_entries(k, low, high) for k, (low, high) in enumerate(zip(cuts, cuts[1:], strict=False))))
    table = fps.select("node", "fp", F.explode(entries).alias("e")).select("node", "fp", "e.*")
    # Spark sizes a table as if it weren't exploded, and would send this one to every executor.
    a, b = table.alias("a"), table.alias("b").hint("merge")
    other = F.col("a.own").bitwiseXOR(F.col("b.own")).bitwiseXOR(F.col("a.value"))
    once = F.when(F.col("a.own") == F.col("b.own"), F.col("a.value") == F.col("a.own")).otherwise(F.col("a.value") <= other)
    near = F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_bits
    return (
        a.join(b, (F.col("a.part") == F.col("b.part")) & (F.col("a.value") == F.col("b.value")) & (F.col("a.fp") < F.col("b.fp")) & near & once)
        .select(F.col("a.node").alias("u"), F.col("b.node").alias("v"))
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest ``doc_id`` that can be
    reached over links, a document's own included.  Equal fingerprints are
    folded into one before the search, so a large group of copies costs one
    entry.  Empty texts share the fingerprint zero and are linked like others.
    An empty table gives an empty result.
    """
    marked = materialize(fingerprints(docs, shingle_words), "fingerprints")
    nodes = materialize(marked.groupBy("fp").agg(F.min("doc_id").alias("node")), "distinct_fingerprints")
    groups = components(close_pairs(nodes, max_bits))
    owners = materialize(
        nodes.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id")),
        "fingerprint_groups",
    )
    return marked.join(owners, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
