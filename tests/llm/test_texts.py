"""Licence scan, line removal, learned scores and vector search on small rows made here."""

import random
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskweave.llm import licences, nearest, quality, toxicity
from riskweave.llm.licence_texts import LICENCES

WORDS = "river stone cloud market paper window seven garden yellow silent orbit copper the and of a in".split()


def sentence(draw, n):
    return " ".join(draw.choices(WORDS, k=n)).capitalize() + "."


def test_licences_in_any_spelling(docs):
    mit = dict(reversed(LICENCES))["MIT"]
    texts = [
        mit,
        "Copyright (c) 2020 Somebody\n" + mit.upper().replace("SUBLICENSE", "sub-licence").replace(",", " ; "),
        mit + " And one condition more.",
        "A page.\nReleased under the MIT license!\nLicensed under the Apache Licence, Version 2.0. More text.",
        "The licence of the permission.",
        None,
        "",
    ]
    rows = {r.doc_id: r for r in licences.scan(docs(list(enumerate(texts)))).collect()}
    assert [rows[i].licence_id for i in range(7)] == ["MIT", "MIT", None, None, None, None, None]
    assert [rows[i].notices for i in range(3, 7)] == [["Apache-2.0", "MIT"], [], [], []]
    assert licences.scan(docs([])).count() == 0


def test_every_known_licence_has_a_marker_and_is_found(docs):
    rows = licences.scan(docs([(i, text) for i, (_, text) in enumerate(LICENCES)])).collect()
    assert {r.doc_id: r.licence_id for r in rows} == {i: name for i, (name, _) in enumerate(LICENCES)}


def test_canonical_forms_of_known_licences_keep_a_marker(spark):
    known = spark.createDataFrame(LICENCES, "licence_id string, text string")
    assert known.where(~licences.canonical(F.col("text")).rlike(licences.MARKERS)).count() == 0


def test_short_licences_with_other_marks_holders_and_words(docs):
    known = {name: text for name, text in reversed(LICENCES)}
    bare = lambda name: known[name].split("License", 1)[1].strip()
    bullets = bare("BSD-2-Clause").replace("1. R", "  * R").replace("2. R", "  * R")
    # The holders are made up for the test.
    named = bare("BSD-3-Clause").replace("name of the copyright holder", "name of Some Body, Inc.").replace("3. N", "(c) N")
    texts = {
        bare("BSD-2-Clause"): "BSD-2-Clause",
        bullets: "BSD-2-Clause",
        " ".join(bare("BSD-2-Clause").split()): "BSD-2-Clause",
        "Copyright (c) 2020, Some Body\n\n" + named: "BSD-3-Clause",
        bare("ISC").replace("and/or", "and"): "ISC",
        "zlib License\n\n(C) 2020 Some Body\n\n" + known["Zlib"]: "Zlib",
        known["BSL-1.0"].split("2003", 1)[1]: "BSL-1.0",
        bare("BSD-2-Clause").replace("binary form must", "binary form may"): None,
    }
    rows = {r.doc_id: r.licence_id for r in licences.scan(docs(list(enumerate(texts)))).collect()}
    assert [rows[i] for i in range(len(texts))] == list(texts.values())


def test_licences_in_usual_layouts(docs):
    known = dict(reversed(LICENCES))
    mit, isc = (known[name].split("License", 1)[1].strip() for name in ("MIT", "ISC"))
    wrapped = isc.replace("above copyright notice", "above\ncopyright notice").replace("appear\nin", "appear in")
    owner = "Copyright (c) 2020 Some Body"  # made up for the test
    texts = [
        f"The MIT License (MIT)\n\n{owner}\n\n{mit}",
        mit,
        f"{owner}\nAll rights reserved.\n\n{mit}",
        f"ISC License\n\n{owner}\n\n{wrapped}",
        " ".join(f"{owner} {mit}".split()),
        " ".join(f"MIT License {owner} {mit}".split()),
        f"Copyright Some Body and others\n\n{mit}",
    ]
    rows = {r.doc_id: r.licence_id for r in licences.scan(docs(list(enumerate(texts)))).collect()}
    assert [rows[i] for i in range(7)] == ["MIT", "MIT", "MIT", "ISC", "MIT", "MIT", "MIT"]


def test_long_licences_and_file_headers(docs):
    folder = Path(licences.__file__).with_name("licence_files")
    apache, gpl = ((folder / f"{name}.txt").read_text() for name in ("Apache-2.0", "GPL-3.0"))
    header = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
import os"""
    free = """/*
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 *
 * More text.
 */"""
    texts = [apache, apache[: apache.index("APPENDIX")], gpl, header, free]
    rows = {r.doc_id: r for r in licences.scan(docs(list(enumerate(texts)))).collect()}
    assert [rows[i].licence_id for i in range(5)] == ["Apache-2.0", "Apache-2.0", "GPL-3.0", None, None]
    assert [rows[i].notices for i in (3, 4)] == [["Apache-2.0"], ["GPL-3.0"]]


def shingles(line):
    line = line.strip().lower()
    return {line[i : i + 5] for i in range(max(1, len(line) - 4))}


def test_quality_ranks_prose_over_noise(spark, docs):
    draw = random.Random(3)
    prose = ["\n".join(sentence(draw, 12) for _ in range(5)) for _ in range(120)]
    noise = [" ".join(draw.choice(WORDS) + draw.choice("#$%") * 3 for _ in range(60)) for _ in range(60)]
    noise += [" ".join(w for w in draw.choices(WORDS, k=8) for _ in range(9)) for _ in range(60)]
    table = docs(list(enumerate(prose + noise)))
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(0, 240, 2)], "doc_id long, quality int")
    model = quality.fit(table, labels)
    rows = table.select("doc_id", model.score(F.col("text")).alias("s")).where("doc_id % 2 = 1").collect()
    assert np.mean([(r.s >= quality.CUT_SCORE) == (r.doc_id < 120) for r in rows]) > 0.95
    odd = model.scores(pd.Series([None, "", " ", "a" * 100_000, "\n" * 50]))
    assert ((odd >= 0) & (odd <= 1)).all()


def test_quality_without_labels_is_the_same_for_all(spark, docs):
    model = quality.fit(docs([(1, "a text")]), spark.createDataFrame([], "doc_id long, quality int"))
    assert len(set(model.scores(pd.Series(["a", "b c", None])))) == 1


def test_insults_are_learned_and_weighed_in_their_clause(spark, docs):
    draw = random.Random(4)
    insults = ["zorgface", "zorghead", "blipwit"]  # made up for the test
    rows = []
    for i in range(400):
        words = draw.choices(WORDS, k=60)
        if i % 4 == 0:
            for _ in range(4):
                words.insert(draw.randrange(60), draw.choice(insults))
        rows.append((i, " ".join(words)))
    table = docs(rows)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.fit(table, labels)
    found = table.where("doc_id >= 200").select("doc_id", model.score(F.col("text")).alias("s")).collect()
    assert all((r.s >= 0.5) == (r.doc_id % 4 == 0) for r in found)
    known = toxicity.Lexicon(model.learned)
    assert known["zorgling"][0] == "insult" and known["river"] == "word"
    weigh = lambda text: toxicity.grammar(model.threat).run(known[w] for w in text.split())[1]
    assert weigh("you are a blipwit") > weigh("a blipwit") > weigh("they wrote of a blipwit") > 0
    assert weigh("blipwit that you are") > weigh("a blipwit")
    assert weigh("you are not a blipwit") < weigh("you are a blipwit")
    assert weigh("we will hurt you") > 0 == weigh("it may hurt")
    harmless = ["You can kill the process and burn the image to a disk.", "We will shoot a film and hang your picture.",
                "I will tell you how to kill a task."]
    threats = ["We will kill you and burn your house.", "Ich werde dich töten.", "Je vais te tuer.", "Te voy a matar."]
    scores = lambda texts: model.scores(pd.Series(texts), known)
    assert (scores(harmless + [t * 20 for t in harmless]) < 0.5).all()
    assert (scores(threats) > 0.5).all()
    assert (scores(["They said we will kill you.", "We will not kill you."]) < 0.5).all()


def test_composed_grammar_equals_its_parts_in_sequence():
    draw = random.Random(8)
    for _ in range(300):
        clause = draw.choices(toxicity.ALPHABET[:12], k=12) + draw.choices(toxicity.ALPHABET, k=6)
        draw.shuffle(clause)
        symbols, total = clause, 0.0
        for part in toxicity.parts(7.0):
            symbols, weight = part.run(symbols)
            total += weight
        written, composed = toxicity.grammar(7.0).run(clause)
        assert written == symbols and composed == pytest.approx(total)


def test_toxicity_without_labels(spark, docs):
    model = toxicity.fit(docs([(1, None)]), spark.createDataFrame([], "doc_id long, toxic int"))
    scores = model.scores(pd.Series([None, "", "a calm text"]), toxicity.Lexicon({}))
    assert (scores < 0.5).all()


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def brute(rows, ids, k=5):
    usable = {i: np.array(v, np.float32).astype(float) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)}
    want = set()
    for q in ids:
        if q in usable:
            cosine = lambda v, a=usable[q]: (a * v).sum() / (np.linalg.norm(a) * np.linalg.norm(v))
            ranked = sorted((-round(cosine(v), 12), i) for i, v in usable.items() if i != q)[:k]
            want |= {(q, n, i) for n, (_, i) in enumerate(ranked, 1)}
    return want


def test_search_with_copies_ties_and_odd_vectors(spark):
    draw = np.random.default_rng(5)
    rows = [(i, draw.normal(size=8).tolist()) for i in range(90)]
    rows += [(i, rows[3][1]) for i in range(90, 130)]
    rows += [(200, None), (201, [0.0] * 8), (202, [float("nan")] * 8), (203, [None] * 8), (204, [])]
    table = vectors(spark, rows)
    found = nearest.search(table, table.where("vec_id % 10 = 0")).collect()
    assert {(r.query_id, r.rank, r.vec_id) for r in found} == brute(rows, range(0, 210, 10))
    few = vectors(spark, rows[:3])
    assert nearest.search(few, few).count() == 6
    assert nearest.search(vectors(spark, []), vectors(spark, [])).count() == 0


def test_equally_near_vectors_are_ranked_by_id(spark):
    """Unlike vectors, all at the same distance from the query."""
    rows = [(0, [1.0] + [0.0] * 40)] + [(i, [1.0] + [float(i == k) for k in range(1, 41)]) for i in range(1, 41)]
    table = vectors(spark, rows).repartition(4)
    found = nearest.search(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 2, 3, 4, 5]


def test_search_recall_on_vectors_without_structure(spark):
    draw = np.random.default_rng(6)
    rows = [(i, draw.normal(size=32).tolist()) for i in range(7000)]
    table = vectors(spark, rows)
    found = {(r.query_id, r.vec_id) for r in nearest.search(table, table.where("vec_id % 100 = 0")).collect()}
    want = {(q, v) for q, _, v in brute(rows, range(0, 7000, 100))}
    assert len(found & want) / len(want) >= 0.9


def test_hilbert_keys_visit_neighbouring_cells():
    cells = np.array([[x, y, z] for x in range(8) for y in range(8) for z in range(8)])
    keys = nearest.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    steps = np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)
    assert (steps == 1).all()
