"""Exact deduplication as a stateful stream.

Documents arrive in batches. A streaming aggregation keeps one state row per
text digest, in RocksDB on disk and without expiry: the digest, the identifier
of the document that stays, the file its content is in, and the number of
copies so far. A document that meets an existing digest is a hit; hits are
confirmed by comparing the whole texts, so two texts that share a digest never
count as copies.

Defined results for odd input:

* a null text counts as empty, and all empty texts are copies of each other;
* rows that repeat both doc_id and text are one document and count once, also
  when they land in different batches;
* a null doc_id sorts below all others, so it stays only if no copy has an id;
* an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_analytics.llm.tables import documents, run_folder, stored
from campus_analytics.sources.tables import remove_folder

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Disk-backed state whose memory is bounded per executor, saved as change logs.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A store is closed after its task, so that few of them are open at a time.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}

# Lets Spark drop most texts without a copy where they are read, by a Bloom filter of the
# copies. By default it does so only for large scans that meet a small table.
FILTER = "spark.sql.optimizer.runtime.bloomFilter"
FILTER_SETTINGS = {
    f"{FILTER}.enabled": "true",
    f"{FILTER}.applicationSideScanSizeThreshold": "0",
    f"{FILTER}.creationSideThreshold": "1000t",
}
FILTER_BITS = 10  # for each copy, so that one in a hundred other texts gets through

COPIES_A_PART = 1000  # copies of one text whose full texts are compared in one task


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the time of one block."""
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def arrivals(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """What the state needs of each document: doc_id, digest and the file that holds its text."""
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        digest(F.coalesce("text", F.lit(""))).alias("digest"),
        F.input_file_name().alias("locator"),
    )
    return rows.groupBy("doc_id", "digest").agg(F.min("locator").alias("locator"))


def update_state(spark: SparkSession, landing: str, state: str, files_per_batch: int | None = None) -> DataFrame:
    """Take in the arrivals that landed since the last call; return the state of every digest.

    ``landing`` is a folder of arrival files and ``state`` belongs to this
    stream alone. Both outlive the call, so calling it again after more files
    have landed continues where the last call stopped. A batch that is run
    again replaces its own output.
    """
    schema = "doc_id long, digest string, locator string"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The identifiers seen are state too, so a document that lands again does not count again.
    groups = reader.parquet(landing).dropDuplicates(["doc_id", "digest"]).groupBy("digest").agg(
        F.max(F.struct("doc_id", "locator")).alias("stays"), F.count(F.lit(1)).alias("group_size"))

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state}/changed/batch={batch_id}")

    with _settings(spark, STATE_SETTINGS):
        (groups.writeStream.outputMode("update").foreachBatch(save)
         .option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True)
         .start().awaitTermination())
    changed = spark.read.schema(
        "digest string, stays struct<doc_id: long, locator: string>, group_size long, batch long"
    ).parquet(f"{state}/changed")
    return (changed.groupBy("digest")
            .agg(F.max_by(F.struct("stays", "group_size"), "batch").alias("last"))
            .select("digest", F.col("last.stays.doc_id").alias("keep_id"),
                    F.col("last.stays.locator").alias("locator"),
                    F.col("last.group_size").alias("group_size")))


def copies_with_texts(docs: DataFrame, hits: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """``hits``, the judged documents that have copies, with their texts and the part they are compared in."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("digest", digest(F.col("text")))
    # The copies of a text are dealt into parts, and each part gets the kept text.
    parts = F.ceil(F.col("group_size") / COPIES_A_PART).cast("int")
    # As one key, so that one filter holds both columns; null identifiers are equal within it.
    same = F.struct(texts.doc_id, texts.digest) == F.struct(hits.doc_id, hits.digest)
    return texts.join(hits, same).select(
        hits.doc_id, hits.digest, "keep_id", "text", parts.alias("parts"),
        F.pmod(F.xxhash64(hits.doc_id), parts).cast("int").alias("part"))


def filter_settings(n_copies: int) -> dict[str, str]:
    """Settings for a join with ``n_copies`` rows.

    Spark bounds the filter at 8 MB. With far more than ten million copies, more
    texts without a copy get through to the join, which leaves them out.
    """
    return FILTER_SETTINGS | {f"{FILTER}.expectedNumItems": str(n_copies + 1),
                              f"{FILTER}.numBits": str(FILTER_BITS * (n_copies + 1))}


def find_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256,
                files_per_batch: int | None = None) -> DataFrame:
    """One row per document: doc_id, digest, keep_id, locator, group_size, kept.

    ``keep_id`` is the largest doc_id among the documents with the same text
    and ``locator`` the file that holds the kept text.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "exact-dedup")
    seen = stored(arrivals(docs, digest), f"{folder}/arrivals")
    groups = update_state(spark, f"{folder}/arrivals", f"{folder}/state", files_per_batch)
    judged = stored(seen.drop("locator").join(groups, "digest"), f"{folder}/judged")

    # Full texts are compared only where a digest was met again.
    hits = judged.where("group_size > 1")
    with _settings(spark, filter_settings(hits.count())):
        copies = stored(copies_with_texts(docs, hits, digest), f"{folder}/copies")
    kept = copies.where(F.col("doc_id").eqNullSafe(F.col("keep_id"))).select(
        F.col("digest").alias("kept_digest"), F.col("text").alias("kept_text"),
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("kept_part"))
    differs = stored(
        copies.join(kept, (F.col("digest") == F.col("kept_digest")) & (F.col("part") == F.col("kept_part"))
                    & (F.col("text") != F.col("kept_text")))
        .select("doc_id", "digest", "text").distinct(), f"{folder}/differs")
    remove_folder(spark, f"{folder}/copies")

    # Texts that only share a digest with the kept one form groups by their own text.
    apart = differs.groupBy("digest", "text").agg(
        F.max("doc_id").alias("own_keep_id"), F.count(F.lit(1)).alias("own_size"))
    apart = differs.join(apart, ["digest", "text"]).drop("text")
    lost = differs.groupBy("digest").agg(F.count(F.lit(1)).alias("n_apart"))
    return (
        judged.join(lost, "digest", "left")
        .join(apart.select(F.col("doc_id").alias("apart_id"), F.col("digest").alias("apart_digest"),
                           "own_keep_id", "own_size"),
              F.col("doc_id").eqNullSafe(F.col("apart_id")) & (F.col("digest") == F.col("apart_digest")), "left")
        .select("doc_id", "digest",
                F.when(F.col("own_size").isNull(), F.col("keep_id")).otherwise(F.col("own_keep_id")).alias("keep_id"),
                "locator",
                F.coalesce("own_size", F.col("group_size") - F.coalesce("n_apart", F.lit(0))).alias("group_size"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
    )


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: which copy of its text stays, how many there are, and the text's SHA-256."""
    return find_copies(documents(spark, data_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each different text, all columns as they were."""
    kept = find_copies(docs).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("digest").alias("kept_digest"))
    # Packed, so that no column of the documents can clash with those of the join.
    packed = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs["doc_id"].cast("long").alias("id"),
        sha256(F.coalesce(docs["text"], F.lit(""))).alias("digest"))
    joined = packed.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("kept_digest")))
    return joined.dropDuplicates(["id", "digest"]).select("doc.*")
