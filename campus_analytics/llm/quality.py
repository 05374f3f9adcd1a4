"""Document quality from a conditional random field over lines.

A linear-chain CRF labels every line good or bad. A line is described by its
characters and words and by those of the lines before and after it. The
probabilities of the lines (forward-backward marginals), weighted by their
lengths, give the document's score.

The model is fitted on at most ``SAMPLE`` labelled documents, whose lines carry
the document's label; scoring covers every line of every document.

Defined results for odd input: a null text counts as empty, which is one line
without characters; labels that are null are not used; without any labelled
documents of both kinds all scores are 0.5; repeated rows are scored each; an
empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_analytics.llm.tables import LABELS, documents
from campus_analytics.sources.tables import read_table

SAMPLE = 2000       # labelled documents that the model is fitted on
KEEP_FROM = 0.3     # score from which a document counts as good
STEPS = 200         # gradient steps
RATE = 0.1          # size of a step
PENALTY = 1e-3      # on squared weights
CHUNK_BYTES = 2 << 20

# Kinds of byte: all of UTF-8's longer characters count as small letters.
_SPACE, _SMALL, _CAPITAL, _DIGIT, _MARK, _SYMBOL = range(6)
_KIND = np.full(256, _SYMBOL, np.uint8)
for _kind, _bytes in ((_SPACE, b" \t\n\v\f\r"), (_SMALL, bytes(range(97, 123)) + bytes(range(128, 256))),
                      (_CAPITAL, bytes(range(65, 91))), (_DIGIT, b"0123456789"), (_MARK, b".,;:'\"()-?")):
    _KIND[list(_bytes)] = _kind


@dataclass(frozen=True)
class LineModel:
    """Weights of a line's features for "good", and of a good or bad line after one like it."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    stay_good: float
    stay_bad: float

    def evidence(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) / self.scale @ self.weights[1:] + self.weights[0]


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, bytes of each line, and lines of each text."""
    joined = b"\n".join(texts) + b"\n"
    counts = np.array([t.count(b"\n") + 1 for t in texts])
    data = np.frombuffer(joined, np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    kinds = _KIND[data]
    of_kind = np.stack([np.add.reduceat((kinds == k).astype(np.int32), starts) for k in range(6)], axis=1)
    of_kind[:, _SPACE] -= 1  # the line break
    size = of_kind.sum(axis=1)
    words = [line.split() for line in joined[:-1].split(b"\n")]
    n_words = np.array([len(w) for w in words])
    different = np.array([len(set(w)) for w in words]) / np.maximum(n_words, 1)
    letters = np.maximum(of_kind[:, _SMALL] + of_kind[:, _CAPITAL], 1)
    own = np.column_stack([
        of_kind[:, _CAPITAL] / letters,
        of_kind[:, _DIGIT] / np.maximum(size, 1),
        of_kind[:, _MARK] / np.maximum(n_words, 1),
        np.minimum(of_kind[:, _SYMBOL] / np.maximum(n_words, 1), 5),
        np.where(n_words > 0, different, 1.0),
        np.minimum(size / np.maximum(n_words, 1), 30),
        np.log1p(size),
        (size == 0).astype(float),
    ])
    # The neighbours' features; a missing neighbour looks like the line itself.
    first = np.concatenate([[0], np.cumsum(counts)[:-1]])
    before, after = np.arange(len(own)) - 1, np.arange(len(own)) + 1
    before[first] += 1
    after[first + counts - 1] -= 1
    return np.hstack([own, own[before][:, :6], own[after][:, :6]]), size, counts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def marginals(evidence: np.ndarray, counts: np.ndarray, stay_good: float, stay_bad: float) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``evidence`` holds the log-odds of all lines, ``counts`` the lines of each
    chain. Returns the probability of "good" of every line, and the expected
    numbers of good-good and bad-bad neighbours.
    """
    order = np.argsort(-counts, kind="stable")
    starts, lengths = (np.cumsum(counts) - counts)[order], counts[order]
    active = [int(np.searchsorted(-lengths, -t, side="left")) for t in range(int(lengths.max(initial=0)))]
    good, bad = np.exp(stay_good), np.exp(stay_bad)

    def message(p: np.ndarray) -> np.ndarray:
        return np.log((p * good + 1 - p) / (p + (1 - p) * bad))

    forward, backward = evidence.copy(), np.zeros_like(evidence)
    for t in range(1, len(active)):
        at = starts[:active[t]] + t
        forward[at] += message(_sigmoid(forward[at - 1]))
    for t in range(len(active) - 1, 0, -1):
        at = starts[:active[t]] + t
        backward[at - 1] = message(_sigmoid(evidence[at] + backward[at]))
    later = np.ones(len(evidence), bool)
    later[starts] = False
    at = np.flatnonzero(later)
    p, q = _sigmoid(forward[at - 1]), _sigmoid(evidence[at] + backward[at])
    both_good, both_bad = p * q * good, (1 - p) * (1 - q) * bad
    total = both_good + both_bad + p * (1 - q) + (1 - p) * q
    return _sigmoid(forward + backward), np.array([(both_good / total).sum(), (both_bad / total).sum()])


def fit(texts: list[bytes], labels: np.ndarray) -> LineModel:
    """Maximise the likelihood of the labelled lines by gradient steps with running scales (Adam)."""
    features, _, counts = line_features(texts)
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    x = np.hstack([np.ones((len(features), 1)), (features - mean) / scale])
    y = np.repeat(labels.astype(float), counts)
    pairs = np.array([((counts - 1) * labels).sum(), ((counts - 1) * (1 - labels)).sum()], float)
    weights, slow, fast = np.zeros(x.shape[1] + 2), 0.0, 0.0
    for step in range(1, STEPS + 1):
        p, expected = marginals(x @ weights[:-2], counts, *weights[-2:])
        gradient = np.concatenate([x.T @ (y - p), pairs - expected]) / len(y) - PENALTY * weights
        slow, fast = 0.9 * slow + 0.1 * gradient, 0.99 * fast + 0.01 * gradient ** 2
        weights = weights + RATE * (slow / (1 - 0.9 ** step)) / (np.sqrt(fast / (1 - 0.99 ** step)) + 1e-8)
    return LineModel(mean, scale, weights[:-2], float(weights[-2]), float(weights[-1]))


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose labels are never learnt."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> LineModel | None:
    """Fit the model on a fixed sample of the labelled documents that are not held out."""
    usable = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    chosen = usable.groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").orderBy("doc_id").limit(sample).toPandas()
    if rows["quality"].nunique() < 2:
        return None
    return fit([_bytes_of(t) for t in rows["text"]], rows["quality"].to_numpy())


def _bytes_of(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def score_documents(docs: DataFrame, model: LineModel | None) -> DataFrame:
    """Rows (doc_id, score, bad_lines): ``bad_lines`` are the numbers, from 1, of the lines labelled bad."""

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids.append(doc_id)
                texts.append(_bytes_of(text))
                size += len(texts[-1])
                if size >= CHUNK_BYTES:
                    yield chunk(ids, texts)
                    ids, texts, size = [], [], 0
            if ids:
                yield chunk(ids, texts)

    def chunk(ids: list, texts: list[bytes]) -> pd.DataFrame:
        if model is None:
            return pd.DataFrame({"doc_id": ids, "score": 0.5, "bad_lines": [[] for _ in ids]})
        features, size, counts = line_features(texts)
        good, _ = marginals(model.evidence(features), counts, model.stay_good, model.stay_bad)
        starts = np.cumsum(counts) - counts
        weight = size + 1.0
        score = np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts)
        bad = [np.flatnonzero(good[s:s + n] < 0.5) + 1 for s, n in zip(starts, counts, strict=True)]
        return pd.DataFrame({"doc_id": ids, "score": np.clip(score, 0, 1), "bad_lines": bad})

    return docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(
        scored, "doc_id string, score double, bad_lines array<int>").withColumn("doc_id", F.col("doc_id").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = documents(spark, data_dir)
    scores = score_documents(docs, learn(docs, read_table(spark, data_dir, LABELS)))
    return scores.select("doc_id", F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that score below ``KEEP_FROM``, all columns as they were."""
    low = score_documents(docs, learn(docs, labels)).groupBy("doc_id").agg(F.max("score").alias("score"))
    low = low.where(F.col("score") < KEEP_FROM).select(F.col("doc_id").alias("low_id"))
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    return packed.join(low, F.col("doc.doc_id") == F.col("low_id"), "left_anti").select("doc.*")
