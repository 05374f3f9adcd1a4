"""Corpus tables and the shared folder that multi-step jobs keep their intermediate tables in."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from campus_analytics.sources.tables import output_root, read_table

DOCUMENTS = "documents"
PAGES = "pages"
BENCHMARK = "benchmark"
LABELS = "labels"
CONVERSATIONS = "conversations"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    return read_table(spark, data_dir, DOCUMENTS)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``, under the storage that all executors share."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back.

    Later steps then start from files that survive a lost executor, and no
    step computes the table a second time.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
