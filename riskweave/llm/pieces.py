"""Token ids of whole texts through a cache of their pieces.

A text is cut where its tokenizer always cuts it, the pieces seen before are
looked up, and only new ones go to the tokenizer.  The ids are those that the
tokenizer gives the whole text; a natural text repeats most of its pieces.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: White space as tokenizers see it; Python's own classes add control characters.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Controls at which str.split() cuts, although they aren't white space.
CONTROLS = "\x1c\x1d\x1e\x1f"
WORDS = re.compile(f"[^{SPACE}]+")
#: A byte-level tokenizer joins one space to the next word and leaves the last
#: space of a longer run to it, so it always cuts at these matches.
SPACED_WORDS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: A word of Latin letters with punctuation behind it; tokenizers cut between
#: the two, except before some apostrophes.
LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
WORD_AND_TAIL = re.compile(f'( ?[{LATIN}]+)([!-&(-/:-@\\[-`{{-~]*)')
#: Pieces that a worker remembers, about 100 MB.
REMEMBERED = 400_000
#: Texts are encoded together up to this many characters.
TOGETHER = 1 << 20
ID = np.dtype("<u4")


class PieceEncoder:
    """Encodes with a ``tokenizers`` file, without special tokens."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.spaced = bool(self._ids(" ").size)
        # Between two new pieces stands a mark that is a token of its own.
        self.mark = "\n" if self.spaced else " | "
        self.mark_id = int(self._ids(self.mark)[0])
        self.known: dict[str, bytes] = {}
        # How the model spells Latin letters: in one character for each byte.
        letters = [chr(c) for c in range(256) if re.fullmatch(f"[{LATIN}]", chr(c))]
        spelled = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelling = {ord(c): spelled(c if self.spaced else c.lower())[0][0] for c in letters}
        if self.spaced:
            self.spelling[ord(" ")] = spelled(" a")[0][0][:-1]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=ID)

    def cut(self, text: str) -> list[str]:
        if self.spaced:
            return SPACED_WORDS.findall(text)
        return WORDS.findall(text) if any(c in text for c in CONTROLS) else text.split()

    def _learn(self, new: list[str]) -> None:
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        plain, split, rest = [], [], []
        for piece in new:
            if piece.isascii() and piece.isalpha():
                plain.append(piece)
            elif found := WORD_AND_TAIL.fullmatch(piece):
                split.append((piece, *found.groups()))
            else:
                rest.append(piece)
        rest += {tail for _, _, tail in split if tail and tail not in known}
        for k in range(0, len(rest), 1000):
            self._learn_others(rest[k : k + 1000])
        model, spelling = self.tokenizer.model.tokenize, self.spelling
        for word in plain:
            known[word] = array("I", [t.id for t in model(word.translate(spelling))]).tobytes()
        for piece, word, tail in split:
            ids = known.get(word)
            if ids is None:
                ids = known[word] = array("I", [t.id for t in model(word.translate(spelling))]).tobytes()
            if tail:
                known[piece] = ids + known[tail]

    def _learn_others(self, some: list[str]) -> None:
        """Encodes pieces in one text, with a mark between them."""
        mark = self.mark.strip(" ")
        plain = [p for p in some if mark not in p and not p.isspace()]
        ids = self._ids(self.mark.join(plain))
        ends = np.flatnonzero(ids == self.mark_id).tolist()
        if len(ends) == len(plain) - 1:
            raw, starts = ids.tobytes(), [0, *(e + 1 for e in ends)]
            self.known.update((p, raw[4 * i : 4 * j]) for p, i, j in zip(plain, starts, [*ends, len(ids)], strict=True))
        self.known.update((p, self._ids(p).tobytes()) for p in some if p not in self.known)

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        held: list[list[str]] = []
        size = 0
        for text in texts:
            held.append(self.cut(text))
            size += len(text)
            if size > TOGETHER:
                yield from self._encode(held)
                held, size = [], 0
        yield from self._encode(held)

    def _encode(self, held: list[list[str]]) -> Iterator[bytes]:
        if new := set().union(*held).difference(self.known):
            self._learn(list(new))
        known = self.known
        for pieces in held:
            try:
                yield b"".join(map(known.__getitem__, pieces))
            except KeyError:  # forgotten when the cache was emptied
                self._learn([p for p in set(pieces) if p not in known])
                yield b"".join(map(known.__getitem__, pieces))


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """One encoder a worker process, kept between tasks."""
    return PieceEncoder(path)
