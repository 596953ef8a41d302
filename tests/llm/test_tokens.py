"""Token ids, token files, byte-pair trees and packing against the tokenizers themselves."""

import base64
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from riskweave.llm import byte_pairs, packing, token_files
from riskweave.llm.pieces import PieceEncoder
from riskweave.session import table_path

#: Invented texts of characters at which tokenizers cut in special ways.
LETTERS = " \n\t''sretdvm aé1.,!中|\x1c\x85<  ÀÉß×²"
END = 2


def odd_texts(count, longest, seed=0):
    draw = random.Random(seed)
    made = ["".join(draw.choices(LETTERS, k=draw.randint(0, longest))) for _ in range(count)]
    return [*made, "<|endoftext|> a | b", "| |", "", " ", "word " * 5000, "x" * 3000]


def whole(path, texts):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_pieces_give_the_ids_of_whole_texts(tokenizers_dir, name):
    path, texts = os.path.join(tokenizers_dir, name), odd_texts(3000, 60)
    found = [np.frombuffer(x, "<u4").tolist() for x in PieceEncoder(path).encode(texts)]
    assert found == whole(path, texts)


def test_segment_code_round_trip():
    draw = np.random.default_rng(2)
    for n in (1, 3, 4, 5000):
        ids = np.minimum(draw.zipf(1.2, n), 300_000).astype("<u4")
        assert (token_files.unpack(n, *token_files.pack(ids)) == ids).all()


def test_token_files_return_every_document(spark, docs, tokenizers_dir, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_DOCS", 7)
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    texts = odd_texts(40, 80)
    ids = [10 * i - 50 for i in range(len(texts))]
    out = table_path(spark, "tokens")
    token_files.write_tokens(docs([*zip(ids, texts, strict=True), (9999, None)]).repartition(3), path, END, out)
    start, want = 0, []
    for i, own in zip([*ids, 9999], [*whole(path, texts), []], strict=True):
        raw = np.array([*own, END], "<u4").tobytes()
        want.append((i, start, len(own) + 1, zlib.crc32(raw), raw))
        start += len(own) + 1
    found = token_files.read_tokens(spark, out).orderBy("doc_id").collect()
    assert [(*r[:4], bytes(r[4])) for r in found] == want


@pytest.fixture(scope="module")
def ranks_path(tokenizers_dir):
    return os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken")


def test_joined_halves_equal_the_whole(ranks_path, monkeypatch):
    monkeypatch.setattr(byte_pairs, "LEAF", 20)
    monkeypatch.setattr(byte_pairs, "WINDOW", 4)
    own = byte_pairs.BytePairs(ranks_path)
    for text in odd_texts(3000, 200, seed=4):
        ids = own.encode(text)
        assert ids == own.leaf(text)
        assert own.decode(ids) == text.encode()


def test_byte_pair_jobs(docs, ranks_path):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(ranks_path, "rb"))}
    reference = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [*odd_texts(20, 100), "The end of it. " * 4000, None]
    rows = byte_pairs.decode(byte_pairs.encode(docs(list(enumerate(texts))), ranks_path), ranks_path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == reference.encode_ordinary(text) and bytes(row.decoded) == text.encode()


def test_packer_takes_the_fullest_that_fits():
    packer = packing.Packer(10, most_open=2)
    assert [packer.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert packer.open == 0 and packer.spaces == 0
    # With two open, a third closes the fullest: the one with 9 of 10 tokens.
    assert [packer.place(n) for n in (5, 9, 8, 1)] == [(2, 0), (3, 0), (4, 0), (4, 8)]


def test_packed_pieces(docs, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    texts = [*odd_texts(60, 300, seed=9), None]
    tokens = dict(enumerate([*x, END] for x in [*whole(path, texts[:-1]), []]))
    rows = packing.pack(docs(list(enumerate(texts))), path, END, capacity=64, with_ids=True).collect()
    filled, parts = {}, {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert filled.get(row.sequence_id, 0) == row.offset
        filled[row.sequence_id] = row.offset + row.length
        assert row.ids_crc32 == zlib.crc32(row.ids)
        parts.setdefault(row.doc_id, {})[row.piece] = row
    assert max(filled.values()) <= 64
    total = sum(map(len, tokens.values()))
    assert len(filled) <= 1.03 * total / 64 + 1
    for doc, own in tokens.items():
        pieces = [parts[doc][k] for k in range(len(parts[doc]))]
        assert b"".join(bytes(p.ids) for p in pieces) == np.array(own, "<u4").tobytes()
        assert [p.length for p in pieces[1:]] == [64] * (len(pieces) - 1)
        assert [p.start for p in pieces] == np.cumsum([0, *(p.length for p in pieces[:-1])]).tolist()


def test_empty_tables(spark, docs, tokenizers_dir, ranks_path):
    none, path = docs([]), os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    assert packing.pack(none, path, END).count() == 0
    assert byte_pairs.encode(none, ranks_path).count() == 0
    out = table_path(spark, "tokens")
    token_files.write_tokens(none, path, END, out)
    assert token_files.read_tokens(spark, out).count() == 0
