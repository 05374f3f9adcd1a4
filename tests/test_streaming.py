"""Streaming jobs: results equal the batch jobs, across restarts and failures."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from campus_analytics.plans import jobs
from campus_analytics.sources import tables as T
from campus_analytics.streaming import answers

TABLES = {"exam": T.EXAM_TABLE, "placement": T.PLACEMENT_TABLE, "faculty": T.FACULTY_TABLE}


def norm(rows):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows),
                  key=repr)


def land(spark, data_dir, landing, keep):
    """Land the record files whose source_file satisfies ``keep``."""
    for ds, table in TABLES.items():
        df = T.read_table(spark, data_dir, table).filter(keep)
        df.write.mode("append").partitionBy("source_file").parquet(f"{landing}/{ds}")
    return {ds: f"{landing}/{ds}" for ds in TABLES}


def test_answers_stream_once_per_question(spark, small_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    qs = T.read_table(spark, small_dir, T.QUESTION_TABLE)
    cut = qs.agg(F.percentile_approx("asked_at", 0.5)).first()[0]
    e, p, r = T.read_records(spark, small_dir)
    answers.write_snapshot(e, p, r, root + "/snapshot")
    args = (root + "/landing", root + "/snapshot", root + "/answers", root + "/ckpt")

    qs.filter(F.col("asked_at") <= cut).repartition(3).write.parquet(root + "/landing")
    answers.start_answering(spark, *args, max_files_per_trigger=1).awaitTermination()
    qs.filter(F.col("asked_at") > cut).repartition(3).write.mode("append").parquet(
        root + "/landing")
    answers.start_answering(spark, *args, max_files_per_trigger=1).awaitTermination()

    got = answers.answers_at(spark, root + "/answers")
    assert got.count() == qs.count()
    assert got.select("question_id").distinct().count() == qs.count()
    assert sorted(tuple(r) for r in got.collect()) == sorted(
        tuple(r) for r in jobs.answer_questions(spark, small_dir).collect())
