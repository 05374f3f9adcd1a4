"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits. Each is the majority vote of that bit over the hashes
of all 4-word shingles of a text. Documents are linked when their fingerprints
differ in at most four bits.

1. Equal fingerprints form one entry, so copies cost nothing from there on.
2. If two fingerprints differ in four bits at most, they differ in two at most in
   their upper or their lower half. Each entry is filed under both halves and under
   every half that differs from them in one bit (a Hamming ball), 66 keys in all.
   Two entries that are to be linked then share a key.
3. Entries that share a key are compared in full. A task returns only as many
   links as it takes to connect them, never all pairs.
4. Keys that many entries share are cut into parts, and every two parts meet in a
   block of bounded size, so that they spread over many tasks.

Defined results for odd input: a text without words (null, empty, blank) has
fingerprint zero and is linked like any other; a text of fewer than four words is
one shingle; very long texts are hashed piece by piece; each row gives a row,
repeated ones too; null doc_ids never name a component, so a document linked only
with such has component null; an empty table gives an empty result; other columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_analytics.llm.components import connected_components
from campus_analytics.llm.tables import documents, run_folder, stored

SHINGLE = 4
SEED = 42
DISTANCE = 4

PIECE = 1 << 15       # shingles whose bits are counted at a time
PART = 20_000         # entries of a key that go together into a block
COMPARISONS = 1 << 22  # made at a time
_HALF = (1 << 32) - 1
_BALL = [0, *(1 << bit for bit in range(32))]  # what turns a half into those that differ in one bit at most


def fingerprint(text: str | None) -> int:
    """The 64-bit SimHash of a text; ASCII letters count in either case."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    first = [0, *(ends[:-SHINGLE] + 1).tolist()] if len(words) > SHINGLE else [0]
    last = ends[SHINGLE - 1:].tolist() or [len(line)]
    votes = np.zeros(64, np.int64)
    for start in range(0, len(first), PIECE):
        spans = zip(first[start:start + PIECE], last[start:start + PIECE], strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in spans], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(first), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, print), the fingerprint as a signed long."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(text) for text in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "print": prints.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        hashed, "doc_id long, print long")


def _halves() -> list[Column]:
    """Both halves of a fingerprint; bit 32 tells the lower ones from the upper ones."""
    return [F.shiftrightunsigned("print", 32), F.col("print").bitwiseAND(_HALF).bitwiseOR(_HALF + 1)]


def _ball(half: Column) -> Column:
    return F.transform(F.array(*(F.lit(m).cast("long") for m in _BALL)), lambda m: half.bitwiseXOR(m))


def _filed(entries: DataFrame, folder: str) -> DataFrame:
    """Rows (key, block, print): each entry under all its keys, once per block of a crowded key."""
    half = entries.select(F.explode(F.array(*_halves())).alias("half")).groupBy("half").count()
    # A ball has 33 halves, so a key with more than PART entries lies near a half with a 33rd of them.
    crowded = half.where(F.col("count") * len(_BALL) > PART).select(F.explode(_ball(F.col("half"))).alias("key"), "count")
    crowded = stored(crowded.groupBy("key").agg((F.ceil(F.sum("count") / PART) + 1).cast("int").alias("parts")),
                     f"{folder}/crowded")
    part = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                         lambda other: F.least(part, other) * F.col("parts") + F.greatest(part, other))
    keys = entries.select("print", F.explode(F.concat(*map(_ball, _halves()))).alias("key"))
    return keys.join(crowded, "key", "left").select(
        "key", F.explode(F.coalesce(blocks, F.array(F.lit(0)))).alias("block"), "print")


def spanning_links(prints: np.ndarray) -> list[np.ndarray]:
    """Pairs within ``DISTANCE`` that connect all of ``prints`` that such pairs connect."""
    links, left = [], prints
    while len(left) > 1:
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            some, reached = np.split(reached, [max(1, COMPARISONS // len(left))])
            near = np.bitwise_count(some[:, None] ^ left) <= DISTANCE
            hit = near.any(axis=0)
            links.append(np.stack([some[near.argmax(axis=0)[hit]], left[hit]]))
            reached, left = np.concatenate([reached, left[hit]]), left[~hit]
    return links


def _links(filed: DataFrame) -> DataFrame:
    """Different pairs (a, b) of entries that connect those of each block."""

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        key, block, prints = (rows[c].to_numpy() for c in ("key", "block", "print"))
        prints = prints.view(np.uint64)
        starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (block[1:] != block[:-1])])
        ends = np.r_[starts[1:], len(rows)]
        half = np.where(key > _HALF, prints & np.uint64(_HALF), prints >> np.uint64(32))
        # Entries with one and the same half are compared under that half alone.
        one_half = np.minimum.reduceat(half, starts) == np.maximum.reduceat(half, starts)
        elsewhere = one_half & (half[starts] != key[starts].view(np.uint64) & np.uint64(_HALF))
        pairs = starts[(ends - starts == 2) & ~elsewhere]
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= DISTANCE]
        found = [np.stack([prints[pairs], prints[pairs + 1]])]
        for at in np.flatnonzero((ends - starts > 2) & ~elsewhere):
            found.extend(spanning_links(prints[starts[at]:ends[at]]))
        a, b = np.concatenate(found, axis=1).view(np.int64)
        return pd.DataFrame({"a": a, "b": b})

    def whole_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            last = (batch["key"] == batch["key"].iloc[-1]) & (batch["block"] == batch["block"].iloc[-1])
            cut = int(np.argmax(last.to_numpy()))
            ended = cut or (waiting and tuple(waiting[0].iloc[0][["key", "block"]]) != tuple(batch.iloc[0][["key", "block"]]))
            if ended:
                yield linked(pd.concat([*waiting, batch.iloc[:cut]], ignore_index=True))
                waiting = []
            waiting.append(batch.iloc[cut:])
        if waiting:
            yield linked(pd.concat(waiting, ignore_index=True))

    ordered = filed.repartition("key", "block").sortWithinPartitions("key", "block")
    return ordered.mapInPandas(whole_blocks, "a long, b long").distinct()


def find_similar(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest doc_id that links lead to, its own included.
    """
    folder = run_folder(docs.sparkSession, "simhash")
    prints = stored(fingerprints(docs), f"{folder}/prints")
    entries = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), f"{folder}/entries")
    links = stored(_links(_filed(entries, folder)), f"{folder}/links")
    groups = connected_components(links, f"{folder}/components").withColumnRenamed("doc_id", "print")
    grouped = entries.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("print", "component_id")
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def similarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its fingerprint and the component of similar documents it belongs to."""
    return find_similar(documents(spark, data_dir))
