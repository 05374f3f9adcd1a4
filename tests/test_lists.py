"""Ranked lists of any length that a question can ask for, results that outlive later runs, and exam dates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from campus_analytics.functions import expressions as X
from campus_analytics.operators import quality
from campus_analytics.operators.ranking import number_rows
from campus_analytics.plans import jobs, questions
from campus_analytics.sources import tables

QUESTIONS = {n: f"top {n} skills" for n in (0, 1, 5, 1_000_001, 900_000_000, 3_000_000_000, 10**30)}


@pytest.fixture(scope="module")
def lookup(spark, small_dir):
    """Rows found for each asked length, with full and with empty placement tables."""
    asked = spark.createDataFrame(list(enumerate(QUESTIONS.values())), "question_id long, question string")

    def rows(empty: bool):
        _, known, src = jobs._question_inputs(spark, small_dir)
        if empty:
            src = questions.Sources(src.exam, src.placement.limit(0), src.faculty)
        return questions.lookup_all(asked, known, src).collect()

    return rows


def test_lists_of_any_length(spark, small_dir, lookup):
    ranking = jobs.skill_counts(spark, small_dir).orderBy(F.col("n").desc(), "skill").collect()
    got = lookup(empty=False)
    for i, n in enumerate(QUESTIONS):
        mine = sorted((r["rank"], r["key"], r["value"]) for r in got if r["question_id"] == i)
        assert mine == [(k + 1, r["skill"], float(r["n"])) for k, r in enumerate(ranking[:n])]


def test_empty_ranking_gives_one_unavailable_row(lookup):
    got = lookup(empty=True)
    assert sorted((r["question_id"], r["status"], r["rank"]) for r in got) == [
        (i, "unavailable", None) for i in range(len(QUESTIONS))]


def test_number_rows_over_many_partitions(spark):
    got = number_rows(spark.range(5000).repartition(16), F.col("id").desc()).collect()
    assert {(r["id"], r["position"]) for r in got} == {(i, 5000 - i) for i in range(5000)}


def test_earlier_results_stay_readable(spark):
    first = tables.write_result(spark, spark.range(3), "kept")
    tables.write_result(spark, spark.range(5), "kept")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        tables.write_result(spark, spark.range(7).select((F.col("id") / F.lit(0)).alias("id")), "kept")
    assert first.count() == 3 and tables.latest_result(spark, "kept").count() == 5


@pytest.mark.parametrize("text, year", [
    ("2023-05-01", 2023), ("2023-05-01 10:00:00", 2023), ("2023-05-01T10:00:00", 2023), ("2023-05-01 10:30", 2023),
    ("2023-05-01 10:00:00.5", 2023), ("5/1/2023", 2023), ("2023-02-30", None), ("2023-05-01 25:00", None), ("tbd", None)])
def test_exam_dates(spark, text, year):
    assert spark.range(1).select(X.exam_year(F.lit(text))).first()[0] == year


def test_metrics_that_cannot_be_computed(spark):
    columns = "placement string, department string, cgpa string, company string, package_lpa string, skills string, gender string"
    row = lambda placed, company: (placed, "CSE", "8", company, "5", None, "M")
    status = lambda rows, schema=columns: {
        r.metric: r.status for r in quality.validate(spark.createDataFrame(rows, schema), "placement").collect()}
    assert set(status([], "cgpa string").values()) == {"empty_table"}
    assert status([row("Yes", None), row("No", "Acme")])["company_counts"] == "missing_optional_column"
    assert status([row("No", "Acme")])["company_counts"] == "nobody_placed"
    assert status([row("Yes", "Acme")])["company_counts"] == "ok"
