"""Whitening against numpy on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from campus_analytics.llm import whitening

VECTORS = "id long, index array<double>, vector string, part string"


def _frame(spark, rows):
    """Vectors in a column ``index``, with further columns whose names clash with those of the operator."""
    return spark.createDataFrame([(i, v, "x", "y") for i, v in rows], VECTORS)


@pytest.mark.parametrize("block_entries", [35, whitening.BLOCK_ENTRIES])
def test_whitened_vectors(spark, monkeypatch, block_entries):
    """Small blocks make the products span many of them, a third of them copies of one vector."""
    monkeypatch.setattr(whitening, "BLOCK_ENTRIES", block_entries)
    rng = np.random.default_rng(2)
    x = rng.normal(size=(200, 5)) @ rng.normal(size=(5, 5)) + 1000
    x[:70] = x[0]
    odd = [None, [], [1.0] * 4, [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] + [0.0] * 4]
    found = whitening.whiten(_frame(spark, [*enumerate(x.tolist()), *((1000 + k, v) for k, v in enumerate(odd))]),
                             "id", "index", 3)
    rows = {r.id: r for r in found.rows.collect()}
    assert sorted(rows) == list(range(200))
    distinct = np.unique(x, axis=0)
    centred = distinct - distinct.mean(axis=0)
    variance, directions = np.linalg.eigh(centred.T @ centred / len(distinct))
    expected = (x - distinct.mean(axis=0)) @ directions[:, :1:-1] / np.sqrt(variance[:1:-1])
    got = np.array([rows[i].whitened for i in range(200)])
    signs = np.sign((got * expected).sum(axis=0))
    assert np.allclose(got, expected * signs, atol=1e-8)
    assert found.n == len(distinct) == 131
    assert np.allclose(found.explained, variance[:1:-1] / variance.sum())
    assert found.identity_error < 1e-10


def test_directions_without_variance_have_no_component(spark):
    flat = [(k, [float(k % 4), 2.0, 2.0 * (k % 4)]) for k in range(9)]
    found = whitening.whiten(_frame(spark, flat), "id", "index", 3)
    assert {len(r.whitened) for r in found.rows.collect()} == {1} and len(found.explained) == 1


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)]])
def test_fewer_than_two_different_vectors(spark, rows):
    found = whitening.whiten(_frame(spark, rows), "id", "index", 3)
    assert [r.whitened for r in found.rows.collect()] == [[] for _, v in rows if v]
