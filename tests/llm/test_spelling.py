"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from campus_analytics.llm import spelling


def _near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(occurrences, min_length=7):
    n = {w: k for w, k in Counter(w for w in occurrences if w and len(w) >= min_length).items() if k >= 2}
    near = {w: [o for o in n if _near(w, o)] for w in n}
    form = {w: min(near[w], key=lambda o: (-n[o], o)) for w in n if near[w]}
    form = {w: f for w, f in form.items() if n[f] >= 10 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), k, len(near[w]), n.get(form.get(w))) for w, k in n.items()}


def _made_up_words(rng):
    """Few letters and many errors, so that bigrams repeat within words and are shared by most."""
    for _ in range(60):
        word = "".join(rng.choice("abcé") for _ in range(rng.randrange(4, 12)))
        yield from [word] * rng.choice((2, 30, 400))
        for _ in range(8):
            at = rng.randrange(len(word))
            yield from [word[:at] + rng.choice(("", "a", "b", "a" + word[at])) + word[at + 1:]] * rng.choice((1, 2, 25))


def test_variants_equal_a_comparison_of_all_words(spark):
    rows = [None, "", "short", "z" * 5000, "z" * 5000, "z" * 4999, "z" * 4999, *_made_up_words(random.Random(4))]
    words = spark.createDataFrame([(w, "x", 1) for w in rows], "word string, other string, n int")
    got = spelling.group_variants(words, min_length=4)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in got.collect()} == _expected(rows, 4)


def test_forms_lead_to_the_root(spark):
    rows = ["parliament"] * 400 + ["parlament"] * 30 + ["parlamnt"] * 3
    got = {r.word: (r.form, r.root) for r in spelling.group_variants(
        spark.createDataFrame([(w,) for w in rows], "word string")).collect()}
    assert got == {"parliament": (None, "parliament"), "parlament": ("parliament", "parliament"),
                   "parlamnt": ("parlament", "parliament")}


def test_pivots_are_the_rarest_pair_without_overlap():
    rng = random.Random(1)
    places = np.array([sorted(rng.sample(range(9), 4)) for _ in range(300)])
    costs = np.array([[rng.randrange(20) for _ in range(4)] for _ in range(300)])
    for place, cost, one, other in zip(places, costs, *spelling.pivots(places, costs), strict=True):
        at = {p: c for p, c in zip(place, cost, strict=True)}
        assert other - one >= 2
        assert at[one] + at[other] == min(at[a] + at[b] for a, b in combinations(place, 2) if b - a >= 2)


def test_hashes_without_a_letter_are_those_of_the_shorter_word():
    words = ["banana", "ab", "été"]
    left, _ = spelling.Letters(words).without_each()
    shorter = [w[:k] + w[k + 1:] for w in words for k in range(len(w))]
    assert left.tolist() == spelling.Letters(shorter).without_each()[1].tolist()


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Été 2nd—WORD's end"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.letter_runs(docs).collect()] == [
        (1, "Été"), (1, "nd"), (1, "word"), (1, "s"), (1, "end")]


def test_empty_table_and_too_short_words(spark):
    none = spark.createDataFrame([], "word string")
    assert spelling.group_variants(none).count() == 0
    with pytest.raises(ValueError, match="four characters"):
        spelling.group_variants(none, min_length=3)
