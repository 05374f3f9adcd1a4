"""Streaming question answers: answer questions as they arrive, once each.

The record tables are fixed for the run. Before the stream starts they are
reduced once to a small snapshot (fact summaries, known departments and numbered rankings) in a
durable folder, so that no micro-batch rescans the record tables. Each
micro-batch of question files is classified, tagged, looked up and answered
against the snapshot; its answers are written to ``answers/batch=<id>``,
replacing that batch's earlier output if the batch is replayed. The stream's
checkpoint records which question files each batch took, so across restarts
every question is answered exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from campus_analytics.operators import departments
from campus_analytics.plans import questions as Q
from campus_analytics.streaming import state as S

QUESTION_SCHEMA = StructType([
    StructField("question_id", LongType()),
    StructField("question", StringType()),
    StructField("asked_at", TimestampType()),
])


def write_snapshot(exam_raw: DataFrame, placement_raw: DataFrame, faculty_raw: DataFrame,
                   snapshot_dir: str) -> None:
    """Reduce the record tables to what answering needs and write it under ``snapshot_dir``."""
    spark = exam_raw.sparkSession
    summary = S.merge(S.summarize_raw(exam_raw, placement_raw, faculty_raw))
    summary.write.mode("overwrite").parquet(f"{snapshot_dir}/facts")
    facts = spark.read.parquet(f"{snapshot_dir}/facts")
    known = departments.known_from_facts(*S.split(facts))
    known.write.mode("overwrite").parquet(f"{snapshot_dir}/departments")
    Q.list_entries(Q.Sources(*S.split(facts))).write.mode("overwrite").parquet(f"{snapshot_dir}/rankings")


class QuestionAnswerer:
    """``foreachBatch`` handler answering one batch of questions against the snapshot."""

    def __init__(self, snapshot_dir: str, answers_dir: str):
        self.snapshot_dir = snapshot_dir.rstrip("/")
        self.answers_dir = answers_dir.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        facts = spark.read.parquet(f"{self.snapshot_dir}/facts")
        known = spark.read.parquet(f"{self.snapshot_dir}/departments")
        src = Q.Sources(*S.split(facts), spark.read.parquet(f"{self.snapshot_dir}/rankings"))
        answers = Q.answer_all(batch.select("question_id", "question"), known, src)
        answers.write.mode("overwrite").parquet(f"{self.answers_dir}/batch={batch_id}")


def start_answering(
    spark: SparkSession,
    question_landing: str,
    snapshot_dir: str,
    answers_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start answering the question files that land in ``question_landing``."""
    reader = spark.readStream.schema(QUESTION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(question_landing)
    writer = (
        stream.writeStream.foreachBatch(QuestionAnswerer(snapshot_dir, answers_dir))
        .option("checkpointLocation", checkpoint)
        .queryName("campus_question_answers")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def answers_at(spark: SparkSession, answers_dir: str) -> DataFrame:
    """(question_id, status, answer) of every batch answered so far."""
    return spark.read.parquet(answers_dir).select("question_id", "status", "answer")

