"""Periodic runs and Merkle manifests against brute force, merges against the sentencepiece library."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from riskweave.llm import jobs, manifest, symbol_merges, word_runs


def all_runs(words):
    """Every ``(start, length, period)``, by comparing all words at every distance."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            shorter = any(words[start : end + q - p] == words[start + p : end + q] for p in range(1, q))
            if end > start and length >= max(6, 4 * q) and not shorter:
                found.append((start, length, q))
            start = end + 1
    return sorted(found)


def collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def repetitive_text(draw):
    """Invented words, many of them in stretches that repeat."""
    letters, words = "abcdefghijklmnopqrst"[: draw.choice([1, 2, 3, 20])], []
    while len(words) < draw.choice([0, 5, 30, 120, 200]):
        stretch = draw.choices(letters, k=draw.randint(1, draw.choice([2, 5, 30])))
        words += (stretch * draw.randint(1, 9))[: draw.randint(1, 200)]
        if len(words) < 100 and draw.random() < 0.2:
            words *= draw.randint(1, 5)
    return draw.choice([" ", "\n", "\t "]).join(words)


def test_runs_match_brute_force(docs, monkeypatch):
    monkeypatch.setattr(word_runs, "TOGETHER", 2000)
    draw = random.Random(1)
    texts = [repetitive_text(draw) for _ in range(400)]
    texts += [None, "", " \n", "a", "é é é é é é", "a\x0bb a b a b a b", "x " * 30_000, "the end of it. " * 9000]
    rows = {r.doc_id: r for r in word_runs.periodic_runs(docs(list(enumerate(texts)))).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts[:-2]):
        words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").replace("\x0b", " ").split(" ") if w]
        want = all_runs(words)
        assert [tuple(r) for r in rows[i].runs] == want
        assert rows[i].collapsed == collapsed(words, want)
    assert [tuple(r) for r in rows[len(texts) - 2].runs] == [(0, 30_000, 1)]
    assert [tuple(r) for r in rows[len(texts) - 1].runs] == [(0, 36_000, 4)]
    assert rows[len(texts) - 1].collapsed == "the end of it."


def test_longest_run_and_its_ties(docs):
    texts = ["b a a a a a a c c c c c c d", "one two three", None]
    rows = {r.doc_id: tuple(r)[1:6] for r in jobs.longest_runs(docs(list(enumerate(texts)))).collect()}
    assert rows == {0: (2, 1, 6, 1, 6000), 1: (0, None, None, None, None), 2: (0, None, None, None, None)}
    assert jobs.longest_runs(docs([])).count() == 0


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves, fanout):
    """The root, and for each leaf the siblings on its way up."""
    proofs, own = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, node in enumerate(own):
            run = leaves[node // fanout * fanout :][:fanout]
            proofs[i] += run[: node % fanout] + run[node % fanout + 1 :]
            own[i] = node // fanout
        leaves = [digest(*leaves[k : k + fanout]) for k in range(0, len(leaves), fanout)]
    return leaves[0], proofs


@pytest.mark.parametrize(("levels", "fanout"), [(2, 2), (1, 3), (9, 2)])
def test_manifest_matches_brute_force(spark, monkeypatch, levels, fanout):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    draw = random.Random(levels)
    sizes = {None: 1, "de": 2, "en": 77, "éa": 9, "": 5}
    rows = [(name, draw.choice([i, None, 7]), draw.choice(["x", "é", None])) for name, n in sizes.items() for i in range(n)]
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {}
    for name, key, text in rows:
        trees.setdefault(name, []).append((key is not None, key or 0, digest(field(key), field(name), field(text))))
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    below = [tree([leaf for *_, leaf in sorted(trees[n])], fanout) for n in names]
    root, above = tree([subroot for subroot, _ in below], fanout)
    want = sorted(
        (leaf, subroot, root, "".join(own + rest))
        for n, (subroot, proofs), rest in zip(names, below, above, strict=True)
        for (*_, leaf), own in zip(sorted(trees[n]), proofs, strict=True)
    )
    table = spark.createDataFrame(rows, "name string, key long, text string").withColumns({"place": F.lit("x"), "top": F.lit(0)})
    made = manifest.manifest(table.withColumn("leaf", manifest.leaf("key", "name", "text")).repartition(5), "name", "key", fanout=fanout)
    found = made.withColumn("end", manifest.folded(F.col("leaf"), F.col("proof"))).collect()
    assert sorted((r.leaf, r.subroot, r.root, "".join(x for step in r.proof for x in step)) for r in found) == want
    assert all(r.end == root for r in found)


def test_changed_rows_are_found(docs):
    table = docs([(i, f"text {i}") for i in range(600)] + [(3, None), (3, None)])
    received = F.when(F.col("doc_id") % 50 == 1, manifest.leaf("doc_id", F.lit("changed")))
    table = table.withColumns({"leaf": manifest.leaf("doc_id", "text"), "received": received})
    rows = jobs.audited_rows(table, "digest", "doc_id").collect()
    assert len(rows) == 602 and {r.doc_id for r in rows if not r.verified} == set(range(1, 600, 50))
    assert jobs.audited_rows(table.limit(0), "digest", "doc_id").count() == 0


#: Invented texts of characters that models treat in special ways.
LETTERS = "  \n\n\t''sretdvm aé1.,!_中|\x1c\x85<  ÀÉß×²▁\0漢😀ﬁ"


@pytest.fixture(scope="module")
def model_path(tokenizers_dir):
    return os.path.join(tokenizers_dir, "piece_bpe_32k.model")


def test_merges_give_the_ids_of_the_library(model_path):
    draw, own = random.Random(1), symbol_merges.SymbolMerges(model_path)
    texts = ["".join(draw.choices(LETTERS, k=draw.randint(0, 40))) for _ in range(5000)]
    for text in [*texts, "", "a" * 5000, " " * 3000, "<s> </s> <0x0A>"]:
        ids = np.frombuffer(own.encode(text), "<u4").tolist()
        assert ids == own.library.encode(text)
        assert own.decode(ids) == own.library.decode(ids)
    for _ in range(5000):
        ids = [draw.choice([draw.randrange(400), draw.randrange(32_000), 0, 1, 259]) for _ in range(draw.randint(0, 6))]
        assert own.decode(ids) == own.library.decode(ids)


def test_short_stretches_are_joined_like_long_ones(model_path):
    draw, own = random.Random(2), symbol_merges.SymbolMerges(model_path)
    for _ in range(5000):
        stretch = "▁" + "".join(draw.choices("aeinrst漢", k=draw.randint(0, symbol_merges.SHORT)))
        assert own._join_short(stretch) == own._join_long(stretch)


def test_sentence_piece_jobs(docs, model_path):
    library = SentencePieceProcessor(model_file=model_path)
    texts = ["Some text, twice.", "Some text, twice.", None, "", "\n", "word " * 30_000, "漢字" * 5000]
    rows = symbol_merges.decode(symbol_merges.encode(docs(list(enumerate(texts))), model_path), model_path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True)
        assert row.decoded == text
    assert symbol_merges.encode(docs([]), model_path).count() == 0
