"""Repeated rows: which rows count as equal, and how many of them one task holds."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import functions as F

from campus_analytics.operators import quality


def test_rows_are_equal_only_if_every_column_is(spark):
    first, later = datetime(2024, 1, 1, tzinfo=UTC), datetime(2024, 1, 1, 0, 0, 0, 1, tzinfo=UTC)
    rows = [("a", "b", first), ("a", "b", first), ("a", "b", later), ("ab", "", first), ("", "ab", first),
            (None, "a", first), ("a", None, first), ("a", None, first), ("A", "b", first), ("a ", "b", first),
            ("-", "a", first), ("1:a", "", first), (None, None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "x string, y string, t timestamp")
    assert tuple(quality.repeated_rows(df, "t").first()) == ("t", len(rows), len(set(rows)), len(rows) - len(set(rows)))


def test_tasks_grow_in_number_and_not_in_rows(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 100)
    df = spark.range(5000).select(F.col("id").cast("string").alias("x"))
    audit = quality.repeated_rows(df, "t")
    plan = audit._jdf.queryExecution().executedPlan().toString()
    # Nothing is grouped before the rows are dealt to 51 tasks.
    assert ", 51)" in plan and "HashAggregate" not in plan[plan.index(", 51)"):]
    assert tuple(audit.first()) == ("t", 5000, 5000, 0)


def test_a_row_moves_as_16_bytes(spark):
    df = spark.createDataFrame([("a" * 500, None), (None, None)], "x string, y string")
    digests = [bytes(r[0]) for r in df.select(quality._row_digest(df)).collect()]
    assert [len(d) for d in digests] == [16, 16] and digests[0] != digests[1]
