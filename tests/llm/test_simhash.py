"""SimHash fingerprints and their groups against plain-Python versions."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from campus_analytics.llm import simhash

DOCS = "doc_id long, text string, print string, component string, key string"


def _frame(spark, rows):
    """Documents with further columns whose names clash with those of the operator."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], DOCS)


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _components(prints):
    """The smallest id that links lead to, for each id; every pair is compared."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            for j, b in prints.items():
                if (a ^ b).bit_count() <= 4 and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_documents(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PIECE", 100)
    rng = random.Random(8)
    rows = [(900, None), (901, ""), (902, " \t"), (903, "Three short WORDS"), (904, "three short words"),
            (905, "many words " * 30_000), (906, "ein Wort É é")]
    for base in range(15):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice((8, 150, 400)))]
        for copy in range(10):
            changed = list(words)
            for _ in range(copy // 3):
                changed[rng.randrange(len(words))] = "new"
            rows.append((base * 20 + copy, " ".join(changed)))
    prints = {i: _fingerprint(t) for i, t in rows}
    label = _components(prints)
    got = sorted(tuple(r) for r in simhash.find_similar(_frame(spark, [*rows, rows[0]])).collect())
    assert got == sorted((i, f"{prints[i]:016x}", label[i]) for i, _ in [*rows, rows[0]])
    assert len(set(label.values())) < len(rows) - 20


@pytest.mark.parametrize("part", [10, 20_000])
def test_links_of_crowded_halves(spark, monkeypatch, tmp_path, part):
    """Made-up fingerprints around a few centres, so that many share a half; small parts cut them into blocks."""
    monkeypatch.setattr(simhash, "PART", part)
    monkeypatch.setattr(simhash, "COMPARISONS", 50)
    rng = random.Random(part)
    prints = set()
    for _ in range(6):
        centre = rng.getrandbits(64)
        for _ in range(60):
            flips = rng.sample(range(rng.choice((32, 64))), rng.randrange(9))
            prints.add(centre ^ sum(1 << bit for bit in flips))
    signed = {int(np.uint64(p).astype(np.int64)): p for p in prints}
    entries = spark.createDataFrame([(p,) for p in signed], "print long")
    links = simhash._links(simhash._filed(entries, str(tmp_path))).collect()
    assert all((signed[a] ^ signed[b]).bit_count() <= 4 for a, b in links)
    label = {p: p for p in signed}
    for _ in signed:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert label == _components(signed)


def test_odd_ids_and_empty_table(spark):
    got = {tuple(r)[::2] for r in simhash.find_similar(_frame(spark, [(None, "one lone text"), (None, "a b"), (7, "a b")])).collect()}
    assert got == {(None, None), (None, 7), (7, 7)}
    assert simhash.find_similar(_frame(spark, [])).count() == 0
