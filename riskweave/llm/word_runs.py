"""Passages of a text that repeat a stretch of words four times or more.

A run is a longest stretch of words in which each word equals the one ``q``
places on, for the smallest such ``q``, its period.  Runs are found by string
synchronising sets, one for every power of two ``t``:

* A word is selected when the hash of the ``t`` words from it, or of those
  ``t`` words on, is the least of all hashes between the two.  Only the ``2t``
  words from a place decide, so equal passages have equal selections, and
  among ``t`` neighbouring words one is selected.
* A selected word and the next one with equal ``2t`` words behind it propose
  their distance as a period.  Each run with a period from ``t`` to ``2t - 1``
  holds such pairs, and they are exactly one period apart.
* In a passage with a period of ``t / 4`` or less too many hashes would be
  equal.  These passages are already known as runs of smaller ``t``; they take
  no part in the selection, and no period is lost.

All documents of a slice are searched together, as one array of word numbers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskweave.llm.rows import texts

#: A run has so many periods and words, or more.
LEAST_PERIODS, LEAST_WORDS = 4, 6
#: Bytes of text searched together.
TOGETHER = 1 << 22
#: Hash of places that can't be selected.
NEVER = np.uint64(2**64 - 1)
RUNS = "array<struct<start:long,length:long,period:long>>"


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of pairs of hashes."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ (b >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values, from those of blocks of that width."""
    count = len(values) - width + 1
    blocks = np.append(values, np.full(-len(values) % width, NEVER)).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def _selected(hashes: np.ndarray, t: int, known: np.ndarray) -> np.ndarray:
    """The synchronising set for ``t``; ``hashes`` are those of ``t`` words, ``known`` holds the runs found before."""
    periodic = np.zeros(len(hashes) + 1, np.int64)
    inner = known[(known[:, 2] * 4 <= t) & (known[:, 1] >= t)]
    np.add.at(periodic, inner[:, 0], 1)
    np.add.at(periodic, inner[:, 0] + inner[:, 1] - t + 1, -1)
    open_hashes = np.where(np.cumsum(periodic[:-1]) > 0, NEVER, hashes)
    least = _least(open_hashes, t + 1)
    ends = (open_hashes[: len(least)] == least) | (open_hashes[t:] == least)
    return np.flatnonzero(ends & (least != NEVER))


def _same_steps(words: np.ndarray, at: np.ndarray, period: np.ndarray, t: int, step: int) -> np.ndarray:
    """How many words from ``at`` on, up to ``t``, equal those a period later."""
    places = at[:, None] + step * np.arange(t)
    later = places + period[:, None]
    inside = (places >= 0) & (later < len(words))
    equal = inside & (words[np.where(inside, places, 0)] == words[np.where(inside, later, 0)])
    return np.where(equal.all(axis=1), t, np.argmin(equal, axis=1))


def _runs_of(words: np.ndarray, t: int, places: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Runs with a period from ``t`` to ``2t - 1``, from selected places and the hashes of their ``2t`` words."""
    order = np.lexsort((places, contexts))
    here, next_one = order[:-1], order[1:]
    period = places[next_one] - places[here]
    pairs = (contexts[here] == contexts[next_one]) & (period >= t) & (period < 2 * t)
    at, period = places[here][pairs], period[pairs]
    order = np.lexsort((at, period))
    at, period = at[order], period[order]
    if not len(at):
        return np.empty((0, 3), np.int64)
    # Pairs of one period whose contexts touch lie in the same run.
    first = np.append(True, (np.diff(period) != 0) | (np.diff(at) > 2 * t))
    last = np.append(first[1:], True)
    start, end, period = at[first], at[last] + 2 * t, period[first]
    found = []
    for k in range(0, len(start), max(1, TOGETHER // (4 * t))):
        part = slice(k, k + max(1, TOGETHER // (4 * t)))
        low = start[part] - _same_steps(words, start[part] - 1, period[part], t, -1)
        high = end[part] + _same_steps(words, end[part], period[part], t, 1) + period[part]
        found.append(np.stack([low, high - low, period[part]], axis=1))
    runs = np.concatenate(found)
    return runs[runs[:, 1] >= LEAST_PERIODS * runs[:, 2]]


def find_runs(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``start``, ``length`` and ``period`` of all runs of ``LEAST_PERIODS``, by start and period.

    ``words`` holds one number for each word of several texts; ``ends`` says
    where the texts end.  Numbers are equal only for equal words, and those
    behind the last word of a text occur nowhere else.
    """
    sizes = np.diff(ends, prepend=0)
    runs, t = np.empty((0, 3), np.int64), 1
    hashes = _mixed(words.astype(np.uint64), np.uint64(1))
    # Where each word stands in ``words``: short texts drop out as t grows.
    origin, own = np.arange(len(words)), words
    found = []
    while (long_enough := sizes >= LEAST_PERIODS * t).any():
        if not long_enough.all():
            kept = np.repeat(long_enough, sizes)
            moved = np.cumsum(kept) - 1
            runs = runs[kept[runs[:, 0]]]
            runs[:, 0] = moved[runs[:, 0]]
            origin, own, hashes, sizes = origin[kept], own[kept], hashes[kept], sizes[long_enough]
        # Hashes near the end of a text would reach into the next one, which
        # changes no run: the mark between them never repeats.
        wider = _mixed(hashes, np.append(hashes[t:], np.arange(t, dtype=np.uint64)))
        places = _selected(hashes, t, runs)
        new = _runs_of(own, t, places, wider[places])
        found.append(np.stack([origin[new[:, 0]], new[:, 1], new[:, 2]], axis=1))
        runs, hashes, t = np.concatenate([runs, new]), wider, 2 * t
    every = np.concatenate([np.empty((0, 3), np.int64), *found])
    return every[np.lexsort((every[:, 2], every[:, 0]))]


def _kept(size: int, runs: np.ndarray) -> np.ndarray:
    """Which words are left when each run keeps its first period only."""
    dropped = np.zeros(size + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(dropped[:-1]) == 0


def _searched(some: list[bytes]) -> Iterator[tuple[np.ndarray, bytes]]:
    """Runs of each text, and its words joined by one space, without the repeats."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    split = [text.split() for text in some]
    sizes = np.array([len(words) + 1 for words in split])
    ends = np.cumsum(sizes)
    every = np.empty(ends[-1], np.int64)
    for words, size, end in zip(split, sizes, ends, strict=True):
        every[end - size : end - 1] = np.fromiter(map(numbers.__getitem__, words), np.int64, size - 1)
    every[ends - 1] = len(numbers) + np.arange(len(ends))
    runs = find_runs(every, ends)
    runs = runs[runs[:, 1] >= LEAST_WORDS]
    owner = np.searchsorted(ends, runs[:, 0], side="right")
    cuts = np.searchsorted(owner, np.arange(len(ends) + 1))
    for k, words in enumerate(split):
        own = runs[cuts[k] : cuts[k + 1]] - [ends[k] - sizes[k], 0, 0]
        if len(own):
            words = np.array(words, object)[_kept(len(words), own)].tolist()
        yield own, b" ".join(words)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, its ``runs`` by start and period, and the ``collapsed`` text.

    Words are separated by ASCII white space.  ``collapsed`` holds the words
    that stand in no run, or only in the first period of runs, joined by one
    space.  A null, empty or blank text has no runs and collapses to an empty
    one; repeated rows are searched again; rows without a ``doc_id`` take no
    part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = batch.column(1).cast(pa.binary())
            sizes = np.cumsum([len(x.as_buffer() or b"") for x in whole])
            cuts = np.searchsorted(sizes, np.arange(TOGETHER, sizes[-1] if len(sizes) else 0, TOGETHER))
            cuts = [*dict.fromkeys([0, *cuts.tolist()]), batch.num_rows]
            for start, end in zip(cuts, cuts[1:], strict=False):
                if start == end:
                    continue
                runs, collapsed = zip(*_searched(whole[start:end].to_pylist()), strict=True)
                offsets = np.cumsum([0, *map(len, runs)])
                fields = [pa.array(column) for column in np.concatenate(runs).T]
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
                columns = [batch.column(0)[start:end], lists, pa.array(collapsed, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "runs", "collapsed"])

    return texts(docs).mapInArrow(run, f"doc_id long, runs {RUNS}, collapsed string")
