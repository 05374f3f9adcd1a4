"""Near-duplicate documents by HyperMinHash sketches.

A document is the set of its 5-word shingles; two documents are linked when
their sets have a Jaccard similarity of 0.75 or more.

1. Each set becomes a HyperMinHash sketch of 128 buckets. A bucket keeps the
   number of leading zeros and ten mantissa bits of its smallest hash.
2. Documents with equal sets form one class; only its smallest doc_id goes on.
3. Four registers at a time form a band. A first pass sorts all bands and pairs
   next neighbours. Pairs that look alike by an estimate of their similarity
   from the registers, corrected for chance collisions, are confirmed on full
   sets. This joins most copies into components.
4. Documents that look like one of another component in the same band are still
   unsettled. They are joined on their rarest shingles: two similar sets always
   have a common shingle among those few, while the text of a template that
   thousands share is never joined on. Only pairs between components that can
   still be similar, given what is left of both sets, are confirmed on full sets.
   So a link is found also between texts that share a long template with many
   others, and no text is copied to meet all of them.

Defined results for odd input: a text without words (null, empty, blank) has no
shingles and is linked with nothing; a text of fewer than five words is one
shingle; rows that share a doc_id are one document; a null doc_id is left alone
and kept; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_analytics.llm.components import connected_components
from campus_analytics.llm.tables import documents, run_folder, stored

SHINGLE = 5
SIMILARITY = 75  # percent

BUCKETS = 128
MANTISSA = 10
BAND = 4                   # registers per band
BAND_PART = 4000           # documents of a band that are compared; of larger bands all are unsettled
LEAST_ESTIMATE = 0.6       # four standard errors below the similarity asked for
BROADCAST_IDS = 1_000_000  # ids sent to all tasks (8 MB); more are joined by a shuffle
CHANCE = 2.0 ** -MANTISSA / 3  # that registers of different sets agree

_BITS = BUCKETS.bit_length() - 1
_FLOOR = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(64 - _BITS)
_RANDOM = np.random.default_rng(5)
_MIX = _RANDOM.integers(1 << 62, size=SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Where an empty bucket borrows its register: the first full bucket of its row.
_BORROW = np.stack([_RANDOM.permutation(BUCKETS) for _ in range(BUCKETS)])
_BAND_MARK = _RANDOM.integers(1 << 63, size=BUCKETS // BAND, dtype=np.uint64)


def shingles(text: str | None) -> np.ndarray:
    """Sorted different 64-bit hashes of the text's shingles."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < SHINGLE:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - SHINGLE + 1
    mixed = np.zeros(n, np.uint64)
    for k in range(SHINGLE):
        mixed = (mixed ^ hashes[k:k + n]) * _MIX[k]
        mixed ^= mixed >> np.uint64(31)
    return np.unique(mixed)


def registers(sorted_hashes: np.ndarray) -> np.ndarray:
    """The sketch of a set: 16 bits per bucket, 0 for an empty one.

    The top bits of a hash name its bucket, so in sorted order the first hash of
    a bucket is its smallest. As a float, its exponent counts the leading zeros
    and its fraction starts with the mantissa bits.
    """
    at = np.searchsorted(sorted_hashes, _FLOOR)
    first = sorted_hashes[np.minimum(at, len(sorted_hashes) - 1)]
    full = (at < len(sorted_hashes)) & (first >> np.uint64(64 - _BITS) == np.arange(BUCKETS, dtype=np.uint64))
    rest = np.where(full, first - _FLOOR, np.uint64(0)).astype(np.float64) + 1.0
    packed = (rest.view(np.uint64) >> np.uint64(52 - MANTISSA)) - np.uint64(1023 << MANTISSA)
    return np.where(full, packed + np.uint64(1), np.uint64(0)).astype(np.uint16)


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """Keys of all bands, a row per sketch; empty buckets borrow from full ones."""
    full = sketches > 0
    source = np.stack([_BORROW[b][np.argmax(full[:, _BORROW[b]], axis=1)] for b in range(BUCKETS)], axis=1)
    filled = np.take_along_axis(sketches, source, axis=1)
    return np.ascontiguousarray(filled).view(np.uint64) ^ _BAND_MARK


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of sketches, row by row, corrected for chance collisions."""
    used = np.maximum(((a > 0) | (b > 0)).sum(axis=1), 1)
    agree = ((a == b) & (a > 0)).sum(axis=1) / used
    return (agree - CHANCE) / (1 - CHANCE)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, n_shingles, set_digest, sketch); both last columns are null for empty sets."""

    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                s = shingles(text)
                rows.append((len(s), xxhash.xxh3_128_digest(s.tobytes()), registers(s).tobytes()) if len(s)
                            else (0, None, None))
            yield pd.concat([batch[["doc_id"]], pd.DataFrame(rows, columns=["n_shingles", "set_digest", "sketch"])],
                            axis=1)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        sketched, "doc_id long, n_shingles long, set_digest binary, sketch binary")


def _bands(classes: DataFrame) -> DataFrame:
    """Rows (band, follows, doc_id, component); ``follows`` is the next band of the same sketch."""

    def banded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start:start + 1000]
                keys = band_keys(np.frombuffer(b"".join(part["sketch"]), np.uint16).reshape(-1, BUCKETS))
                yield pd.DataFrame({
                    "band": keys.ravel().view(np.int64), "follows": np.roll(keys, -1, axis=1).ravel().view(np.int64),
                    "doc_id": np.repeat(part["doc_id"].to_numpy(), keys.shape[1]),
                    "component": np.repeat(part["component"].to_numpy(), keys.shape[1])})

    return classes.select("doc_id", "component", "sketch").mapInPandas(
        banded, "band long, follows long, doc_id long, component long")


def _neighbours(bands: DataFrame) -> DataFrame:
    """Different pairs (a, b), a < b, that are next to each other in the order of a band."""

    def paired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            rows = batch if last is None else pd.concat([last, batch], ignore_index=True)
            band, doc = rows["band"].to_numpy(), rows["doc_id"].to_numpy()
            near = (band[1:] == band[:-1]) & (doc[1:] != doc[:-1])
            pairs = np.unique(np.sort(np.stack([doc[:-1][near], doc[1:][near]]), axis=0), axis=1)
            yield pd.DataFrame({"a": pairs[0], "b": pairs[1]})
            last = rows.iloc[-1:]

    order = ["band", "follows", "doc_id"]
    ordered = bands.repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.select("band", "doc_id").mapInPandas(paired, "a long, b long").distinct()


def _alike(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
    """Documents that estimates lead to from another component of their band; bands begin at ``starts``."""
    sketches = np.frombuffer(b"".join(rows["sketch"]), np.uint16).reshape(-1, BUCKETS)
    doc, component = rows["doc_id"].to_numpy(), rows["component"].to_numpy()
    next_alike = np.r_[estimate(sketches[:-1], sketches[1:]) >= LEAST_ESTIMATE, True]
    found = [np.empty(0, np.int64)]
    for start, end in zip(starts, np.r_[starts[1:], len(rows)], strict=True):
        if next_alike[start:end - 1].all():
            groups = [np.arange(start, end)]
        elif end - start == 2:
            continue
        else:
            groups, left = [], np.arange(start, end)
            while len(left):
                group, left = [left[0]], left[1:]
                for one in group:  # grows while it is read
                    if not len(left):
                        break
                    alike = estimate(sketches[one][None], sketches[left]) >= LEAST_ESTIMATE
                    group.extend(left[alike])
                    left = left[~alike]
                groups.append(np.array(group))
        found.extend(doc[group] for group in groups if (component[group] != component[group[0]]).any())
    return pd.DataFrame({"doc_id": np.unique(np.concatenate(found))})


def _unsettled(classes: DataFrame, path: str) -> DataFrame:
    """Ids of documents that look like one of another component in the same band."""

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            band = batch["band"].to_numpy()
            if waiting and band[0] != waiting[0]["band"].iloc[0]:
                yield pd.concat(waiting, ignore_index=True)
                waiting = []
            cut = int(np.searchsorted(band, band[-1]))
            if cut:
                yield pd.concat([*waiting, batch.iloc[:cut]], ignore_index=True)
                waiting = []
            waiting.append(batch.iloc[cut:])
        if waiting:
            yield pd.concat(waiting, ignore_index=True)

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole(batch for batch in batches if len(batch)):
            band = rows["band"].to_numpy()
            yield _alike(rows, np.flatnonzero(np.r_[True, band[1:] != band[:-1]]))

    bands = _bands(classes).drop("follows")
    mixed = bands.groupBy("band").agg(
        F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = stored(bands.join(mixed.where("low < high").select("band", "n"), "band"), path)
    small = mixed.where(F.col("n") <= BAND_PART).drop("n").join(classes.select("doc_id", "sketch"), "doc_id")
    small = small.repartition("band").sortWithinPartitions("band").mapInPandas(compared, "doc_id long")
    return small.union(mixed.where(F.col("n") > BAND_PART).select("doc_id")).distinct()


def shingle_sets(texts: DataFrame) -> DataFrame:
    """Replace the column ``text`` of (doc_id, component, text) by ``shingles``, an array of hashes."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start:start + 500]
                yield part[["doc_id", "component"]].assign(shingles=[shingles(t).view(np.int64) for t in part["text"]])

    return texts.select("doc_id", "component", "text").mapInPandas(
        hashed, "doc_id long, component long, shingles array<long>")


def rare_shingles(sets: DataFrame) -> DataFrame:
    """Rows (shingle, doc_id, component, size, rest): the shingles by which similar sets find each other.

    Shingles of one document only are left out, and the others of a set are put in order, those of
    the fewest documents first. ``rest`` is how many are left from a shingle on. The first one that two
    similar sets have in common has all other common ones behind it, so ``rest`` is at least
    ``SIMILARITY`` percent of the size there, and later shingles are not needed.
    """
    each = sets.select("doc_id", F.explode("shingles").alias("shingle"))
    holders = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    ordered = each.join(holders, "shingle").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("ordered"))
    sized = sets.select("doc_id", "component", F.size("shingles").alias("size"))
    return (ordered.join(sized, "doc_id")
            .select("doc_id", "component", "size", F.size("ordered").alias("n"), F.posexplode("ordered.shingle").alias("at", "shingle"))
            .withColumn("rest", F.col("n") - F.col("at")).where(100 * F.col("rest") >= SIMILARITY * F.col("size"))
            .select("shingle", "doc_id", "component", "size", "rest"))


def _possible_links(rare: DataFrame) -> DataFrame:
    """Different pairs (a, b) of different components, b not the larger set, that can still be similar."""

    def side(end: str) -> DataFrame:
        return rare.select("shingle", F.col("doc_id").alias(end), *[
            F.col(c).alias(f"{c}_{end}") for c in ("component", "size", "rest")])

    # The smaller set has to share more of itself, so fewer of its shingles are needed.
    smaller = side("b").where((100 + SIMILARITY) * F.col("rest_b") >= 2 * SIMILARITY * F.col("size_b"))
    return side("a").join(smaller, "shingle").where(
        (F.col("component_a") != F.col("component_b"))
        & (F.struct("size_b", "b") < F.struct("size_a", "a"))
        & ((100 + SIMILARITY) * F.least("rest_a", "rest_b") >= SIMILARITY * (F.col("size_a") + F.col("size_b")))
    ).select("a", "b").distinct()


def _with_both(pairs: DataFrame, values: DataFrame, name: str) -> DataFrame:
    """Add column ``name`` of ``values`` for both ends of each pair."""
    for end in ("a", "b"):
        pairs = pairs.join(values.select(F.col("doc_id").alias(end), F.col(name).alias(f"{name}_{end}")), end)
    return pairs


def _estimates(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(estimate(*(np.frombuffer(b"".join(x), np.uint16).reshape(-1, BUCKETS) for x in (a, b))))


def _linked(a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether the full shingle sets of two texts are similar enough."""
    sets = lru_cache(maxsize=64)(shingles)

    def similar(one: str, other: str) -> bool:
        both = np.concatenate([sets(one), sets(other)])
        both.sort()
        shared = int((both[1:] == both[:-1]).sum())
        return 100 * shared >= SIMILARITY * (len(both) - shared)

    return pd.Series([similar(x, y) for x, y in zip(a, b, strict=True)], dtype=bool)


def _texts_of(pairs: DataFrame, texts: DataFrame, path: str) -> DataFrame:
    """The texts of all documents in ``pairs``, written to ``path``."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return stored(texts.join(ids, "doc_id", "left_semi"), path)


def find_near_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest doc_id that links lead to, and the
    document with that id is the one kept.
    """
    folder = run_folder(docs.sparkSession, "near-dedup")
    sketches = stored(sketch_documents(docs), f"{folder}/sketches")
    known = sketches.where("doc_id is not null and set_digest is not null")
    classes = stored(known.groupBy("set_digest").agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch")),
                     f"{folder}/classes")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    estimated = _with_both(_neighbours(_bands(classes.withColumn("component", F.col("doc_id")))), classes, "sketch").where(
        F.pandas_udf(_estimates, "double")("sketch_a", "sketch_b") >= LEAST_ESTIMATE)
    likely = stored(estimated.select("a", "b"), f"{folder}/likely")
    checked = _with_both(likely, _texts_of(likely, texts, f"{folder}/texts"), "text").where(
        F.pandas_udf(_linked, "boolean")("text_a", "text_b"))
    near = stored(checked.select("a", "b"), f"{folder}/near-links")
    components = connected_components(near, f"{folder}/near-components")

    labelled = classes.join(components, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    unsettled = labelled.select("doc_id", "component").join(_unsettled(labelled, f"{folder}/bands"), "doc_id")
    sets = stored(shingle_sets(texts.join(unsettled, "doc_id")), f"{folder}/sets")
    possible = stored(_possible_links(stored(rare_shingles(sets), f"{folder}/rare")), f"{folder}/possible")
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    far = stored(_with_both(possible, sets, "shingles").where(
        (100 + SIMILARITY) * shared >= SIMILARITY * (F.size("shingles_a") + F.size("shingles_b"))).select("a", "b"),
        f"{folder}/far-links")
    components = connected_components(near.union(far), f"{folder}/components")

    of_class = classes.join(components, "doc_id", "left").select(
        "set_digest", F.col("doc_id").alias("class_id"), "component")
    component = F.coalesce("component", "class_id", "doc_id")
    return sketches.join(of_class, "set_digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component, all columns as they were."""
    dropped = find_near_copies(docs).where("not kept").select(F.col("doc_id").alias("dropped")).distinct()
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    return packed.join(dropped, F.col("doc.doc_id") == F.col("dropped"), "left_anti").select("doc.*")


def near_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: the size of its shingle set, its component, and whether it stays."""
    return find_near_copies(documents(spark, data_dir))
