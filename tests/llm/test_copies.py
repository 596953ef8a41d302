"""Exact copies, near duplicates and connected components against brute force."""

import contextlib
import hashlib
import io
import random

import numpy as np
import pytest
import xxhash

from riskweave.llm.components import bucket_pairs, components, overlapping_pairs, shared_buckets, torn_buckets
from riskweave.llm.exact_copies import exact_copies, golomb_decode, golomb_encode
from riskweave.llm.simhash import close_pairs, fingerprint, near_duplicates
from riskweave.session import materialize

WORDS = "river stone cloud market paper window seven garden yellow silent orbit copper".split()


def least_reachable(nodes, links):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def odd_texts():
    """Invented rows: copies, near copies, null, empty, blank and long texts."""
    draw = random.Random(3)
    base = [" ".join(draw.choices(WORDS, k=n)) for n in (1, 3, 4, 60, 200, 30_000)]
    rows = base + base[:4] + [None, "", " ", "\n\t", "é ünï 中文", base[4] + " more", base[4].upper(), base[3] + "\n"]
    return list(enumerate(rows * 2, start=5))


def test_golomb_code_round_trip():
    draw = np.random.default_rng(1)
    for high in (4, 1000, 1 << 62):
        for n in (1, 2, 50, 3000):
            values = np.sort(draw.integers(0, high, n).astype(np.uint64) * np.uint64(3))
            shift, code = golomb_encode(values)
            assert (golomb_decode(n, int(values[:1].view(np.int64)[0]), shift, code) == values).all()


def test_exact_copies_match_brute_force(docs):
    rows = odd_texts()
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    want = {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }
    found = exact_copies(docs(rows).repartition(5)).collect()
    assert len(found) == len(rows) and {tuple(r) for r in found} == want


def test_fingerprint_follows_its_definition():
    text = "A b\tC d  E é"
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in ("a b c d", "b c d e", "c d e é")]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)
    assert fingerprint(text, 4) == want
    assert fingerprint("One two", 4) == xxhash.xxh64_intdigest(b"one two", 42)
    assert fingerprint(" \n", 4) == 0


@pytest.mark.parametrize("bits", [0, 2, 4, 7])
def test_close_pairs_find_every_pair_once(spark, bits):
    draw = random.Random(bits)
    seeds = [draw.getrandbits(64) for _ in range(12)]
    near = [s ^ sum({1 << draw.randrange(64) for _ in range(k)}) for s in seeds for k in range(9)]
    prints = sorted({*seeds, *near})
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    want = {(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints) if i < j and (a ^ b).bit_count() <= bits}
    found = [tuple(sorted(r)) for r in close_pairs(spark.createDataFrame(signed, "node long, fp long"), bits).collect()]
    assert len(found) == len(want) and set(found) == want


def test_close_pairs_send_no_table_through_the_driver(spark):
    """The table of all entries is many times larger than that of the fingerprints, however small that looks."""
    prints = materialize(spark.range(50).selectExpr("id AS node", "xxhash64(id) AS fp"), "prints")
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        close_pairs(prints).explain()
    assert "SortMergeJoin" in plan.getvalue() and "BroadcastExchange" not in plan.getvalue()


def test_near_duplicates_match_brute_force(docs):
    rows = odd_texts()
    prints = {i: fingerprint(t or "", 4) for i, t in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    low = least_reachable(prints, links)
    want = {(i, f"{p:016x}", low[i]) for i, p in prints.items()}
    found = near_duplicates(docs(rows)).collect()
    assert len(found) == len(rows) and {tuple(r) for r in found} == want


def test_components_of_chains_stars_and_rings(spark):
    draw = random.Random(5)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(300, 301), (301, 302), (302, 300), (9, 9)]
    draw.shuffle(links)
    low = least_reachable({n for link in links for n in link}, links)
    found = components(spark.createDataFrame(links, "u long, v long")).collect()
    assert {tuple(r) for r in found} == {(n, c) for n, c in low.items() if n != 9}
    assert len(found) == len(low) - 1


def test_overlapping_pairs_lose_no_similar_sets_of_a_crowd(spark):
    """All sets share a passage, so each of them has more than a hundred others beside it."""
    draw = random.Random(8)
    passage = range(60)
    sets = [{*passage, *draw.sample(range(100, 10**6), 30)} for _ in range(120)]
    sets += [{*list(s)[draw.randrange(1, 9):], draw.randrange(10**6, 10**7)} for s in sets[:60]]
    alike = lambda a, b: len(a & b) >= 0.8 * len(a | b)
    want = {(i, j) for j, b in enumerate(sets) for i, a in enumerate(sets[:j]) if i % 50 != j % 50 and alike(a, b)}
    rows = spark.createDataFrame([(i, i % 50, list(s)) for i, s in enumerate(sets)], "node long, part long, items array<long>")
    found = [tuple(r) for r in overlapping_pairs(rows, 0.8).collect()]
    assert len(want) >= 50 and want <= set(found)
    assert len(found) == len(set(found)) < 2 * len(want)


def test_what_bucket_pairs_leave_out_is_found_in_torn_buckets(spark):
    """Nodes 3 and 9 are alike, but five others stand between them in their bucket."""
    items = {i: [*range(20), *range(100 * i, 100 * i + 20)] for i in range(1, 13)}
    items[9] = [*items[3][:-1], 5000]
    shared = shared_buckets(spark.createDataFrame([(7, i) for i in items], "bucket long, node long"))
    sketches = spark.createDataFrame([(i, [i, 0, 0, 0]) for i in items], "node long, sketch array<int>")
    assert (3, 9) not in {tuple(r) for r in bucket_pairs(shared, sketches, 4, 3).collect()}
    torn = torn_buckets(shared, spark.createDataFrame([(1, 1), (2, 1)], "node long, component long"))
    sets = torn.select("node", "part").join(spark.createDataFrame(list(items.items()), "node long, items array<long>"), "node")
    assert [tuple(r) for r in overlapping_pairs(sets, 0.8).collect()] == [(3, 9)]


def test_empty_tables(docs):
    assert exact_copies(docs([])).count() == 0
    assert near_duplicates(docs([])).count() == 0
