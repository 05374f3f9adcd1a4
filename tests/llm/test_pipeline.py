"""The corpus pipeline on the test documents: what it leaves out, what it keeps, and what it repeats."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from campus_analytics.llm import decontamination, quality
from campus_analytics.llm.tables import documents
from campus_analytics.sources.tables import read_table


def test_pipeline(spark, medium_dir):
    docs = documents(spark, medium_dir)
    mix = corpus_pipeline.run(spark, medium_dir)
    kept = mix.select("doc_id", "text").distinct()
    assert kept.join(docs.select("doc_id", "text"), ["doc_id", "text"], "left_anti").isEmpty()
    assert kept.count() == kept.select("text").distinct().count()
    assert decontamination.find_leaks(kept, read_table(spark, medium_dir, "benchmark")).isEmpty()
    # No document comes more than twice, and most of the good ones are still there.
    assert mix.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2
    good = quality.good_documents(docs, read_table(spark, medium_dir, "labels"))
    assert kept.join(good, "doc_id", "left_anti").isEmpty()
    assert kept.count() > good.select("text").distinct().count() / 2
