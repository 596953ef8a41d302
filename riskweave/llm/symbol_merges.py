"""SentencePiece encoding and decoding with vocabularies of merges.

A text starts as single characters.  An agenda holds the neighbours that make
a known piece when joined; the pair with the best score is joined first, the
leftmost of equal ones, until the agenda is empty.  Characters without a piece
become byte pieces.  No known piece holds a line break, a space behind another
character, or letters next to punctuation, so nothing is ever joined there:
each stretch between such places has its own agenda, and stretches met before
are looked up.

Every Arrow batch is also encoded and decoded by the sentencepiece library,
and a difference fails the task.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import groupby, repeat
from operator import add

import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from riskweave.llm.rows import texts

#: How pieces spell a space.
SPACE = "▁"
STRETCH = rf"{SPACE}*(?:[^\W_¹²³]+|(?:[^\w{SPACE}\n]|[_¹²³])+)|{SPACE}+|\n"
#: Up to so many characters, looking through all neighbours is faster than an agenda.
SHORT = 24
#: Stretches that a worker remembers, about 100 MB.
REMEMBERED = 400_000
#: Documents that a task encodes at a time.
SLICE = 256


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("replace_each_byte", _each_byte)


class SymbolMerges:
    """Encodes and decodes with a SentencePiece model file of merge type."""

    def __init__(self, model_path: str):
        self.library = SentencePieceProcessor(model_file=model_path)
        model, size = self.library, self.library.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_control(i) or model.is_unknown(i) for i in range(size)]
        normal = [not (special[i] or model.is_byte(i)) for i in range(size)]
        self.ids = {p: i for i, p in enumerate(pieces) if normal[i]}
        ranks = {score: k for k, score in enumerate(sorted({model.get_score(i) for i in self.ids.values()}, reverse=True))}
        self.order = {p: ranks[model.get_score(i)] for p, i in self.ids.items()}
        self.bytes = [i for i in range(size) if model.is_byte(i)]
        self.stretches = re.compile(STRETCH).findall
        joined = any(len(self.stretches(p)) > 1 for p in self.ids)
        if joined or len(self.bytes) != 256 or any(model.is_unused(i) for i in range(size)):
            raise ValueError("the vocabulary joins words, has unused pieces or lacks byte pieces")
        if model.normalize(" ﬁ  A ") != f"{SPACE * 2}ﬁ{SPACE * 2}A{SPACE}":
            raise ValueError("the model changes texts before it encodes them")
        self.octets = [b"" if special[i] else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.octets[model.unk_id()] = model.decode([model.unk_id()]).encode()
        for value, i in enumerate(self.bytes):
            self.octets[i] = bytes([value])
        self.spaced = {i for p, i in self.ids.items() if p.startswith(SPACE)}
        self.silent = {i for i in range(size) if model.is_control(i)}
        self.known: dict[str, bytes] = {}

    def _join_short(self, stretch: str) -> list[str]:
        """The pieces of a short stretch: each time the first of the best pairs is joined."""
        order, unknown, symbols = self.order.get, len(self.order), list(stretch)
        ranks = list(map(order, map(add, stretch, stretch[1:]), repeat(unknown)))
        while ranks and (best := min(ranks)) < unknown:
            left = ranks.index(best)
            del ranks[left]
            pair = symbols[left] = symbols[left] + symbols.pop(left + 1)
            if left < len(ranks):
                ranks[left] = order(pair + symbols[left + 1], unknown)
            if left:
                ranks[left - 1] = order(symbols[left - 1] + pair, unknown)
        return symbols

    def _join_long(self, stretch: str) -> list[str]:
        """The same for a stretch of any length, by an agenda."""
        order, symbols, end = self.order.get, list(stretch), len(stretch)
        before, after = list(range(-1, end)), list(range(1, end + 1))
        # An entry holds the rank of a pair's score and the place of its left symbol.
        agenda = [rank * end + left for left, pair in enumerate(map(add, stretch, stretch[1:])) if (rank := order(pair)) is not None]
        heapify(agenda)
        while agenda:
            entry = heappop(agenda)
            left = entry % end
            if (right := after[left]) == end:
                continue
            pair = symbols[left] + symbols[right]
            if order(pair) != entry // end:
                continue  # one of the two has been joined to another symbol since
            symbols[left], symbols[right] = pair, ""
            following = after[left] = after[right]
            after[right] = end
            if following < end:
                before[following] = left
                if (rank := order(pair + symbols[following])) is not None:
                    heappush(agenda, rank * end + left)
            if (preceding := before[left]) >= 0 and (rank := order(symbols[preceding] + pair)) is not None:
                heappush(agenda, rank * end + preceding)
        return [symbol for symbol in symbols if symbol]

    def merge(self, stretch: str) -> list[int]:
        """Ids of a text whose spaces are already spelled as in pieces."""
        symbols = self._join_short(stretch) if len(stretch) <= SHORT else self._join_long(stretch)
        ids = list(map(self.ids.get, symbols))
        if None not in ids:
            return ids
        spelled = ([self.bytes[b] for b in symbol.encode()] if i is None else [i] for i, symbol in zip(ids, symbols, strict=True))
        return [i for some in spelled for i in some]

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids of a whole text, without begin and end."""
        if not text:
            return b""
        stretches = self.stretches(SPACE + text.replace(" ", SPACE))
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        for stretch in set(stretches).difference(known):
            known[stretch] = array("I", self.merge(stretch)).tobytes()
        return b"".join(map(known.__getitem__, stretches))

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that encoding puts before it."""
        first = next((i for i in ids if i not in self.silent), None)
        # Bytes on two sides of a control id don't make up one character.
        if self.silent.isdisjoint(ids[1:-1]):
            parts = [ids]
        else:
            parts = (part for silent, part in groupby(ids, self.silent.__contains__) if not silent)
        text = "".join([b"".join(map(self.octets.__getitem__, part)).decode("utf-8", "replace_each_byte") for part in parts])
        return text[first in self.spaced :]


@lru_cache(maxsize=2)
def symbol_merges(model_path: str) -> SymbolMerges:
    """One model a worker process, kept between tasks."""
    return SymbolMerges(model_path)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            yield batch.slice(start, SLICE)


def _same(own: list, library: list, doc_ids: pa.Array) -> None:
    if own != library:
        k = next(k for k, pair in enumerate(zip(own, library, strict=True)) if pair[0] != pair[1])
        raise RuntimeError(f"document {doc_ids[k]} differs from what the sentencepiece library makes of it")


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text, between the begin and end ids.

    ``ids`` are little-endian unsigned 32-bit integers.  A null or empty text
    has only the begin and end ids; repeated rows are encoded again; rows
    without a ``doc_id`` take no part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = symbol_merges(model_path)
        begin, end = (array("I", [i]).tobytes() for i in (own.library.bos_id(), own.library.eos_id()))
        for batch in _slices(batches):
            whole = batch.column(1).to_pylist()
            ids = [begin + own.encode(text) + end for text in whole]
            checked = own.library.encode(whole, add_bos=True, add_eos=True, num_threads=1)
            _same(ids, [array("I", x).tobytes() for x in checked], batch.column(0))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return texts(docs).mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Adds ``decoded``, the text that ``ids`` stand for; empty for null ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = symbol_merges(model_path)
        for batch in _slices(batches):
            ids = [array("I", x or b"").tolist() for x in batch.column(1).to_pylist()]
            decoded = [own.decode(x) for x in ids]
            _same(decoded, own.library.decode(ids) if ids else [], batch.column(0))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.string())], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded string")
