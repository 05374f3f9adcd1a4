"""Finding benchmark passages in a corpus, also with some words replaced.

Texts are compared by words, without case and punctuation. A spaced seed is a
mask over consecutive words that ignores some positions, so a word replaced
there does not hide the passage. The hashes under every mask are joined between
corpus and benchmark. Each hit carries the word hashes around it; it counts as a
leak when, in some window of ``WINDOW`` words at the hit, at least ``SHARE`` of
the words agree in place.

Before the join, the corpus side is thinned by a bitmap of the benchmark's
hashes. Its size is fixed: a larger benchmark lets more rows through to the join
and changes no result.

A benchmark item with fewer than six words is too common in running text to be
evidence. It matches where it is a whole line of a document, word for word.

In scripts without spaces between words (Chinese, Japanese, Thai and their like),
every character counts as a word.

Defined results for odd input: null and empty texts match nothing; very long texts
are hashed piece by piece; repeated documents or items are reported once per doc_id and item_id; empty tables
give an empty result; other columns are ignored.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_analytics.llm.tables import BENCHMARK, documents, run_folder, stored
from campus_analytics.sources.tables import read_table

# Six words each. They survive a replaced word at any single place, and passages
# in which every third, fourth, fifth or sixth word was replaced.
MASKS = ("111111", "1111011", "1110111", "11011011", "1101010011")
WINDOW = 13
SHARE = 0.75

BITMAP_BITS = 25       # 2**25 bits are 4 MB
CHUNK_CHARS = 2 << 20  # text that is hashed at a time
_SPAN = max(map(len, MASKS))
_BEFORE = WINDOW - 1
_CONTEXT = _BEFORE + _SPAN + WINDOW - 1
SHORT = len(MASKS[0].replace("0", ""))  # words that seeds need
_PUNCTUATION = re.compile("[\u00a1-\u00bf\u2000-\u206f\u3000-\u3004\u3008-\u303f\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")
_UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff"
                       "\U00020000-\U0003ffff])")
_SPACES = bytes(32 if chr(i) in string.punctuation else i for i in range(256))
_MIX = np.random.default_rng(13).integers(1 << 62, size=(len(MASKS), _SPAN), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _words(text: str | None) -> list[bytes]:
    if text and not text.isascii():
        text = _UNSPACED.sub(r" \1 ", _PUNCTUATION.sub(" ", text))
    return (text or "").lower().encode("utf-8", "replace").translate(_SPACES).split()


def _seeds(ids: list, texts: list[list[bytes]], bitmap: np.ndarray | None) -> pd.DataFrame:
    """Hashes under all masks, with position and context; only those in ``bitmap`` if given."""
    lengths = np.array([len(t) for t in texts])
    hashes = np.fromiter((zlib.crc32(w) | 1 for t in texts for w in t), np.uint32, lengths.sum())
    ends = np.repeat(np.cumsum(lengths), lengths)
    starts = ends - np.repeat(lengths, lengths)
    owner = np.repeat(np.arange(len(texts)), lengths)
    wide, found = hashes.astype(np.uint64), []
    for m, mask in enumerate(MASKS):
        n = len(wide) - len(mask) + 1
        if n <= 0:
            continue
        key = np.full(n, m, np.uint64)
        for k in (k for k, bit in enumerate(mask) if bit == "1"):
            key += wide[k:k + n] * _MIX[m, k]
        key ^= key >> np.uint64(29)
        key *= _MIX[m, 0]
        key ^= key >> np.uint64(32)
        inside = np.arange(n) + len(mask) <= ends[:n]
        if bitmap is not None:
            bit = key & np.uint64((1 << BITMAP_BITS) - 1)
            inside &= (bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
        at = np.flatnonzero(inside)
        found.append((key[at], at))
    if not found:
        return pd.DataFrame({"key": [], "id": [], "position": [], "n_words": [], "context": []})
    keys, at = (np.concatenate(x) for x in zip(*found, strict=True))
    around = at[:, None] + np.arange(-_BEFORE, _CONTEXT - _BEFORE)
    outside = (around < starts[at][:, None]) | (around >= ends[at][:, None])
    context = np.where(outside, np.uint32(0), hashes[np.clip(around, 0, len(hashes) - 1)])
    return pd.DataFrame({
        "key": keys.view(np.int64), "id": [ids[i] for i in owner[at]], "position": at - starts[at],
        "n_words": lengths[owner[at]], "context": [row.tobytes() for row in context]})


def seed_table(texts: DataFrame, id_column: str, bitmap: np.ndarray | None = None) -> DataFrame:
    """Rows (key, id, position, n_words, context) for the words under every mask."""
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, chunk, chars = [], [], 0
            for i, text in zip(batch["id"], batch["text"], strict=True):
                ids.append(i)
                chunk.append(_words(text))
                chars += len(text or "")
                if chars >= CHUNK_CHARS:
                    yield _seeds(ids, chunk, shared.value)
                    ids, chunk, chars = [], [], 0
            if chunk:
                yield _seeds(ids, chunk, shared.value)

    rows = texts.where(F.col("text").isNotNull() & F.col(id_column).isNotNull())
    return rows.select(F.col(id_column).cast("long").alias("id"), "text").mapInPandas(
        hashed, "key long, id long, position long, n_words long, context binary")


def hash_bitmap(seeds: DataFrame) -> np.ndarray:
    """Bitmap of the keys' low bits, put together by grouped aggregation; its size is fixed."""
    bit = F.col("key").bitwiseAND((1 << BITMAP_BITS) - 1)
    cells = seeds.groupBy(F.shiftright(bit, 6).alias("cell")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(key & 63 as int))")).alias("bits")).toPandas()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    bitmap[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64).view(np.uint64)
    return bitmap


def _agreeing(one: pd.Series, other: pd.Series) -> pd.Series:
    """Most words that agree in place within a window."""
    a, b = (np.frombuffer(b"".join(x), np.uint32).reshape(-1, _CONTEXT) for x in (one, other))
    sums = np.cumsum(np.pad((a == b) & (a != 0), ((0, 0), (1, 0))), axis=1)
    return pd.Series((sums[:, WINDOW:] - sums[:, :-WINDOW]).max(axis=1))


def _short_lines(texts: DataFrame, id_column: str, whole_text: bool) -> DataFrame:
    """Rows (id, line, n_words, position): lines of one to five words; of ``whole_text``, only all of it as one line."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for i, text in zip(batch["id"], batch["text"], strict=True):
                position = 0
                for line in [text] if whole_text else text.splitlines():
                    words = _words(line)
                    if 0 < len(words) < SHORT:
                        rows.append((i, b" ".join(words), len(words), position))
                    position += len(words)
            yield pd.DataFrame(rows, columns=["id", "line", "n_words", "position"])

    rows = texts.where(F.col("text").isNotNull() & F.col(id_column).isNotNull())
    return rows.select(F.col(id_column).cast("long").alias("id"), "text").mapInPandas(
        cut, "id long, line binary, n_words int, position long")


def _short_items(docs: DataFrame, benchmark: DataFrame, folder: str) -> DataFrame:
    """Rows (doc_id, item_id, agreeing, position) for short items that are a line of a document."""
    items = stored(_short_lines(benchmark, "item_id", whole_text=True).select("line", F.col("id").alias("item_id")).distinct(),
                   f"{folder}/short-items")
    if items.isEmpty():
        docs = docs.limit(0)  # no need to read them for this
    lines = _short_lines(docs, "doc_id", whole_text=False)
    return lines.join(items, "line").select(F.col("id").alias("doc_id"), "item_id", F.col("n_words").alias("agreeing"), "position")


def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """Pairs of document and benchmark item that share a passage.

    Returns doc_id, item_id, agreeing (most agreeing words in a window), and
    first_word and last_word, the places in the document at which hits begin.
    """
    folder = run_folder(docs.sparkSession, "decontamination")
    items = stored(seed_table(benchmark, "item_id"), f"{folder}/items")
    hits = seed_table(docs, "doc_id", hash_bitmap(items)).select(
        "key", F.col("id").alias("doc_id"), "position", "context")
    items = items.select("key", F.col("id").alias("item_id"), "n_words", F.col("context").alias("item_context"))
    agreeing = F.pandas_udf(_agreeing, "int")("context", "item_context")
    pairs = hits.join(items, "key").withColumn("agreeing", agreeing)
    pairs = pairs.where(F.col("agreeing") >= F.ceil(share * F.least("n_words", F.lit(WINDOW))))
    return (pairs.select("doc_id", "item_id", "agreeing", "position").union(_short_items(docs, benchmark, folder))
            .groupBy("doc_id", "item_id")
            .agg(F.max("agreeing").alias("agreeing"), F.min("position").alias("first_word"),
                 F.max("position").alias("last_word")))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    leaks = find_leaks(docs, benchmark).select(F.col("doc_id").alias("leaked")).distinct()
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    return packed.join(leaks, F.col("doc.doc_id") == F.col("leaked"), "left_anti").select("doc.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that hold passages of the benchmark, with the items they hold."""
    return find_leaks(documents(spark, data_dir), read_table(spark, data_dir, BENCHMARK))
