"""Grouping of spelling variants: rare words that are one typing error away from a frequent one.

Two words are near if one inserted, deleted or replaced character turns one into
the other. The form of a word is its most frequent near word, if that is frequent
enough to be what was meant. Forms lead on to a root.

Near words are found by pivotal bigrams instead of comparing all words. Bigrams are
ordered from rare to common, and the first three of a word are its prefix. Two of
them that do not overlap are its pivots; dynamic programming picks the rarest two.
One error can break only one of two pivots, so of two near words the one whose
prefix ends first in that order has a pivot that is in the other's prefix as well.

A bigram alone is shared by many words, so it is looked up together with what an
error leaves of the word: for every place that an error can have, a hash of the word
without the character there. That fixes the bigram's place and keeps the work in
proportion to the letters of all words, however alike they are. Edit distance
confirms what the join finds.

The order of bigrams comes from counts in a table of fixed size. Bigrams that share
a cell share a count, which can cost time but no result.

Defined results for odd input: null words are ignored; very long words are words
like any other; repeated words are what is counted; an empty table gives an empty
result; other columns are ignored.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campus_analytics.llm.tables import run_folder, stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 7
MIN_COUNT = 2
DOMINANCE = 10  # a form is at least so many times as frequent

PREFIX = 3      # bigrams, of which one error can break two
CELLS = 1 << 16

# Letter k of a word adds its own number times _BASE ** k to the hash of the word.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def letter_runs(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, word): every run of letters, with A to Z in lower case."""
    run = F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0)))
    return docs.select("doc_id", run.alias("run")).select(
        "doc_id", F.translate("run", string.ascii_uppercase, string.ascii_lowercase).alias("word"))


def _mixed(numbers: np.ndarray) -> np.ndarray:
    numbers = (numbers ^ numbers >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return numbers ^ numbers >> np.uint64(29)


class Letters:
    """The letters of many words in one row, with the bigram that starts at each."""

    def __init__(self, words: list[str]):
        self.points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64)
        self.lengths = np.array([len(word) for word in words], np.int64)
        self.ends = np.cumsum(self.lengths)
        self.starts = self.ends - self.lengths
        self.word = np.repeat(np.arange(len(words)), self.lengths)
        self.gram = self.points << np.uint64(21) | np.append(self.points[1:], np.uint64(0))
        self.cell = (_mixed(self.gram) % np.uint64(CELLS)).astype(np.int64)
        self.gram[self.ends - 1], self.cell[self.ends - 1] = 0, CELLS  # no bigram starts at a last letter

    def prefixes(self, counts: np.ndarray) -> np.ndarray:
        """Where the rarest bigrams of each word start, from left to right."""
        rank = np.empty(CELLS + 1, np.uint64)
        rank[np.argsort(counts, kind="stable")] = np.arange(CELLS, dtype=np.uint64)
        rank[CELLS] = CELLS
        order = np.lexsort((rank[self.cell] << np.uint64(42) | self.gram, self.word))
        return np.sort(order[self.starts[:, None] + np.arange(PREFIX)], axis=1)

    def without_each(self) -> tuple[np.ndarray, np.ndarray]:
        """For each letter the hash of its word without it, and the hashes of whole words."""
        powers = np.multiply.accumulate(np.full(self.lengths.max(initial=0), _BASE))
        total = np.cumsum(_mixed(self.points + np.uint64(1)) * powers[np.arange(len(self.word)) - self.starts[self.word]])
        total = np.append(np.uint64(0), total)
        whole = total[self.ends] - total[self.starts]
        before, after = total[:-1] - total[self.starts][self.word], total[self.ends][self.word] - total[1:]
        return before + after * _INVERSE, whole


def pivots(places: np.ndarray, costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the two of ``places`` (ascending) that are two apart at least and cost least together."""
    n, width = places.shape
    every, best = np.arange(n), np.full(n, np.inf)
    first, second = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for k in range(1, width):
        # The cheapest place so far that does not overlap with place k.
        before = np.where(places[:, :k] <= places[:, k, None] - 2, costs[:, :k], np.inf)
        cheapest = before.argmin(axis=1)
        cost = before[every, cheapest] + costs[:, k]
        better = cost < best
        first[better], second[better], best[better] = cheapest[better], k, cost[better]
    return places[every, first], places[every, second]


def _counts(words: DataFrame) -> np.ndarray:
    """How many bigrams of all words fall into each cell."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(CELLS + 1, np.int64)
        for batch in batches:
            total += np.bincount(Letters(batch["word"].tolist()).cell, minlength=CELLS + 1)
        at = np.flatnonzero(total[:CELLS])
        yield pd.DataFrame({"cell": at, "n": total[at]})

    cells = words.select("word").mapInPandas(counted, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(CELLS, np.int64)
    total[cells["cell"].to_numpy(np.int64)] = cells["n"].to_numpy(np.int64)
    return total


def _keys(words: DataFrame) -> DataFrame:
    """Rows (key, id, sought): the keys that each word is filed under and, with ``sought``, those it is looked up by."""
    shared = words.sparkSession.sparkContext.broadcast(_counts(words))

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            letters, ids = Letters(batch["word"].tolist()), batch["id"].to_numpy()
            prefix = letters.prefixes(shared.value)
            first, second = pivots(prefix, shared.value[letters.cell[prefix]])
            left, whole = letters.without_each()
            # The pivot that an error at each letter does not hit; a whole word is looked up by both.
            second_there = second[letters.word]
            unhurt = np.where(np.arange(len(left)) < second_there, second_there, first[letters.word])
            seek = [(left, unhurt, letters.word), *((whole, place, slice(None)) for place in (first, second))]
            file = [(hashes, prefix[word, k], word) for k in range(PREFIX)
                    for hashes, word in ((left, letters.word), (whole, slice(None)))]
            for sought, parts in ((True, seek), (False, file)):
                keys = np.concatenate([_mixed(hashes ^ _mixed(letters.gram[place])) for hashes, place, _ in parts])
                yield pd.DataFrame({"key": keys.view(np.int64), "id": np.concatenate([ids[word] for _, _, word in parts]),
                                    "sought": sought})

    return words.select("word", "id").mapInPandas(keyed, "key long, id long, sought boolean")


def near_words(words: DataFrame, folder: str) -> DataFrame:
    """Rows (word, n, other, other_n) for all near words, both ways.

    ``words`` holds different words of four characters or more: id, word, n.
    """
    keys = stored(_keys(words), f"{folder}/keys")
    filed = keys.where("not sought").select("key", F.col("id").alias("other_id"))
    pairs = keys.where("sought").join(filed, "key").where("id <> other_id").select(
        F.least("id", "other_id").alias("id"), F.greatest("id", "other_id").alias("other_id")).distinct()
    other = words.select(F.col("id").alias("other_id"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    near = pairs.join(words, "id").join(other, "other_id").where(F.levenshtein("word", "other", 1) == 1)
    ways = F.array(F.struct("word", "n", "other", "other_n"),
                   F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"),
                            F.col("n").alias("other_n")))
    return near.select(F.inline(ways))


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """Rows (word, root): where the forms lead. Each form is far more frequent, so they cannot go round."""
    roots, step = forms.select("word", F.col("form").alias("root")), 0
    while True:
        roots = stored(roots, f"{folder}/roots-{step}")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots, step = roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root")), step + 1


def group_variants(occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                   dominance: int = DOMINANCE) -> DataFrame:
    """One row per different word: word, form, root, n, n_near, form_n.

    ``occurrences`` has a column ``word`` with a row for each time a word occurs.
    Words of fewer than ``min_length`` characters (four at least) or ``min_count``
    occurrences are left out. ``n_near`` counts near words; ``form`` and ``form_n``
    are null for a word without a near word ``dominance`` times as frequent.
    """
    if min_length < 4:
        raise ValueError("words need four characters for two bigrams that do not overlap")
    folder = run_folder(occurrences.sparkSession, "spelling")
    counted = occurrences.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = stored(counted.where(F.col("n") >= min_count).withColumn("id", F.monotonically_increasing_id()), f"{folder}/words")
    near = stored(near_words(words, folder).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min_by("other", F.struct(-F.col("other_n"), F.col("other"))).alias("top"),
        F.max("other_n").alias("top_n")), f"{folder}/near")
    meant = F.col("top_n") >= dominance * F.col("n")
    rows = stored(words.join(near, "word", "left").select(
        "word", F.when(meant, F.col("top")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(meant, F.col("top_n")).alias("form_n")), f"{folder}/forms")
    roots = _roots(rows.where("form is not null"), folder)
    return rows.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
