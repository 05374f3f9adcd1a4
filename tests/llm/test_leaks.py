"""Benchmark passages in documents against a comparison of all words in place."""

from __future__ import annotations

import random

from campus_analytics.llm import decontamination as D

DOCS = "doc_id long, text string, key string, position string"
ITEMS = "item_id long, text string, id string"


def _leaks(spark, docs, items):
    """Found pairs; both tables have further columns whose names clash with those of the operator."""
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in docs], DOCS)
    items = spark.createDataFrame([(i, t, "z") for i, t in items], ITEMS)
    return {(r.doc_id, r.item_id): r for r in D.find_leaks(docs, items).collect()}


def _most_agreeing(doc, item):
    """Most words that agree in place within a window, over all ways to lay the texts side by side."""
    best = 0
    for shift in range(-len(item), len(doc)):
        same = [0 <= k + shift < len(doc) and doc[k + shift] == w for k, w in enumerate(item)]
        best = max([best, *(sum(same[k:k + D.WINDOW]) for k in range(len(same)))])
    return best


def test_passages_with_replaced_words(spark):
    rng = random.Random(6)
    word = lambda: f"w{rng.randrange(400)}"
    items = [(k, [word() for _ in range(rng.randrange(8, 40))]) for k in range(25)]
    docs, planted = [], set()
    for k, item in items:
        for every in (100, 4, 5, 6):  # each so manieth word is replaced
            passage = [w if (j + 1) % every else "other" for j, w in enumerate(item)]
            planted.add((len(docs), k))
            docs.append((len(docs), [word() for _ in range(rng.randrange(60))] + passage + [word() for _ in range(30)]))
    docs += [(len(docs) + k, [word() for _ in range(150)]) for k in range(60)]
    text = lambda words: ", ".join(words).title()
    got = _leaks(spark, [(i, text(w)) for i, w in docs], [(i, " ".join(w)) for i, w in items])
    assert set(got) == planted
    for (doc, item), found in got.items():
        words = dict(items)[item]
        assert -(-3 * min(len(words), D.WINDOW) // 4) <= found.agreeing <= _most_agreeing(dict(docs)[doc], words)


def test_short_items_and_unspaced_scripts(spark):
    """Made-up items: a short one counts as a line of its own only."""
    items = [(1, "Why not?"), (2, "水は何度で沸騰しますか。"), (3, ""), (4, None), (5, "น้ำเดือดที่อุณหภูมิเท่าใด")]
    docs = [(1, "First line\nwhy NOT\nlast"), (2, "he asked why not, and left"), (3, "問い:「水は何度で沸騰しますか」と聞いた。"),
            (4, "水は冷たい"), (5, None), (6, ""), (7, "คำถาม น้ำเดือดที่อุณหภูมิเท่าใด ครับ")]
    assert set(_leaks(spark, docs, items)) == {(1, 1), (3, 2), (7, 5)}


def test_odd_rows(spark):
    passage = "one passage of eight words that is copied"
    long = "filler words " * 200_000 + passage
    got = _leaks(spark, [(1, passage), (1, passage), (None, passage), (2, long)], [(7, passage), (7, passage), (None, passage)])
    assert set(got) == {(1, 7), (2, 7)}
    assert _leaks(spark, [], [(1, passage)]) == _leaks(spark, [(1, passage)], []) == {}
