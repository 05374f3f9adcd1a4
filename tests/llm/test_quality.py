"""The line model against sums over all labellings, and the quality filter on odd rows."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from campus_analytics.llm import quality


def _by_enumeration(evidence, stay_good, stay_bad):
    """Probability of "good" per line and expected equal neighbours, from every labelling of one chain."""
    total, good, pairs = 0.0, np.zeros(len(evidence)), np.zeros(2)
    for labels in product((0, 1), repeat=len(evidence)):
        both = np.array([sum(a == b == kind for a, b in zip(labels, labels[1:])) for kind in (1, 0)])
        weight = np.exp(np.dot(labels, evidence) + both @ (stay_good, stay_bad))
        total += weight
        good += weight * np.array(labels)
        pairs += weight * both
    return good / total, pairs / total


@pytest.mark.parametrize("stay", [(0.0, 0.0), (1.5, 0.4), (-0.7, 2.0)])
def test_marginals_equal_sums_over_all_labellings(stay):
    rng = np.random.default_rng(4)
    counts = np.array([1, 7, 3, 1, 7, 2])
    evidence = rng.normal(scale=2, size=counts.sum())
    chains = [_by_enumeration(e, *stay) for e in np.split(evidence, np.cumsum(counts)[:-1])]
    good, pairs = quality.marginals(evidence, counts, *stay)
    assert np.allclose(good, np.concatenate([g for g, _ in chains]))
    assert np.allclose(pairs, sum(p for _, p in chains))


DOCS = "doc_id long, text string, quality string, score string, low_id long"
LABELS = "doc_id long, quality int, text string"


def _made_up(spark):
    """Plain sentences are labelled good and lines of symbols bad; further columns clash with the filter's own."""
    good = [(i, f"The {i}th visitor walked slowly along the river.\nIt was a quiet day.") for i in range(60)]
    bad = [(i, f"$$$ {i} >>> ### CLICK\n=== {i} ### $$$ !!!") for i in range(100, 160)]
    labels = [(i, 1, "x") for i, _ in good] + [(i, 0, "x") for i, _ in bad] + [(None, 1, "x"), (5, None, "x")]
    return good, bad, spark.createDataFrame(labels, LABELS)


def test_filter_on_odd_rows(spark):
    good, bad, labels = _made_up(spark)
    long = (900, "They talked about the weather and the harvest.\n" * 50_000)
    rows = [(i, t, "a", "b", 1) for i, t in [*good, *good[:3], *bad, *bad[:3], long, (None, good[0][1])]]
    docs = spark.createDataFrame(rows, DOCS)
    kept = quality.good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(
        str(r) for r in docs.collect() if r.doc_id is None or not 100 <= r.doc_id < 160)


def test_empty_tables(spark):
    _, _, labels = _made_up(spark)
    none, one = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, None, "a", "b", 1)], DOCS)
    assert quality.good_documents(none, labels).isEmpty()
    assert quality.good_documents(one, labels.limit(0)).count() == 1  # without labels every score is 0.5
