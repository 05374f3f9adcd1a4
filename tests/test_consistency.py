"""Invariants between metrics, and the long tables against the single metrics."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from campus_analytics.operators import cleaning, exams, placements
from campus_analytics.plans import jobs
from campus_analytics.sources import tables as T


def norm(rows):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows),
                  key=repr)


def test_counts_add_up(spark, odd_dir):
    clean_e = jobs.clean_exam_table(spark, odd_dir).count()
    clean_p = jobs.clean_placement_table(spark, odd_dir).count()
    clean_r = jobs.clean_review_table(spark, odd_dir).count()
    assert jobs.exam_grade_distribution(spark, odd_dir).agg(F.sum("n")).first()[0] == clean_e
    assert jobs.cgpa_distribution(spark, odd_dir).agg(F.sum("n")).first()[0] <= clean_p
    assert jobs.rating_distribution(spark, odd_dir).agg(F.sum("n")).first()[0] == clean_r
    cross = jobs.gender_placement(spark, odd_dir).agg(F.sum("placed") + F.sum("not_placed"))
    assert cross.first()[0] == clean_p
    shape = {r.dataset: r for r in jobs.load_shape_report(spark, odd_dir).collect()}
    assert shape["exam"].n_clean == clean_e and shape["placement"].n_clean == clean_p
    assert shape["faculty"].n_clean == clean_r


def test_top_k_is_a_prefix(spark, medium_dir):
    fx = placements.placement_facts(jobs.clean_placement_table(spark, medium_dir), ["company"])
    ten = sorted(tuple(r) for r in placements.top_companies(fx, 10).collect())
    three = sorted(tuple(r) for r in placements.top_companies(fx, 3).collect())
    assert ten[:3] == three


def test_results_survive_repartition(spark, small_dir):
    raw = T.read_table(spark, small_dir, T.EXAM_TABLE)
    a = exams.marks_by_department(exams.exam_facts(cleaning.clean_exams(raw), ["department"]))
    b = exams.marks_by_department(
        exams.exam_facts(cleaning.clean_exams(raw.repartition(13)), ["department"]))
    assert norm(a.collect()) == norm(b.collect())


def test_metric_table_equals_single_metrics(spark, small_dir):
    table = jobs.metric_long_table(spark, small_dir)
    singles = {
        "exam_marks_by_department": jobs.exam_marks_by_department,
        "placement_rate_by_department": jobs.placement_rate_by_department,
        "rating_by_semester": jobs.rating_by_semester,
        "top_skills": jobs.top_skills,
    }
    for metric, job in singles.items():
        got = table.filter(F.col("metric") == metric)
        df = job(spark, small_dir)
        if "rank" in df.columns:
            want = df.select(F.col(df.columns[1]).cast("string"), F.col(df.columns[2]).cast("double"),
                             "rank")
            got = got.select("key", "value", "rank")
        else:
            value = [c for c in df.columns if c not in ("ordinal",)][-1]
            want = df.select(F.col(df.columns[0]).cast("string"), F.col(value).cast("double"))
            got = got.select("key", "value")
        assert norm(got.collect()) == norm(want.collect()), metric


def test_scorecard_and_vs_overall(spark, small_dir):
    card = {r.department: r for r in jobs.department_scorecard(spark, small_dir).collect()}
    marks = {r.department: r.avg_mark for r in jobs.exam_marks_by_department(spark, small_dir)
             .collect()}
    for dept, v in marks.items():
        assert card[dept].avg_mark == v
    overall = jobs.exam_overall_avg_mark(spark, small_dir).first().avg_mark
    vs = jobs.department_vs_overall(spark, small_dir).filter(F.col("metric") == "avg_mark")
    assert {r.overall for r in vs.collect()} == {overall}


def test_report_document_has_three_sections(spark, small_dir):
    doc = json.loads(jobs.build_report_document(spark, small_dir).first().document)
    assert set(doc) == {"exam_data", "placement_data", "faculty_data"}
    for section in doc.values():
        assert set(section) == {"status", "department_list", "metrics"}
        assert section["department_list"] == sorted(set(section["department_list"])) != []
        assert section["status"] and section["metrics"]
    overall = jobs.exam_overall_avg_mark(spark, small_dir).first().avg_mark
    assert doc["exam_data"]["metrics"]["exam_overall_avg_mark"][0]["value"] == overall
    assert len(doc["placement_data"]["metrics"]["top_companies"]) <= 10
    rates = {r.department: r.rate for r in jobs.placement_rate_all_rows(spark, small_dir).collect()}
    assert {e["key"]: e["value"] for e in doc["placement_data"]["metrics"]["placement_rate_all_rows"]} == rates


def test_repeated_rows_counted_exactly(spark):
    # Made-up rows for the test: an exact repeat, a repeat with a null, and
    # rows that differ only by case or padding.
    df = spark.createDataFrame(
        [("a", None), ("a", None), ("a", "x"), ("A", "x"), (" a", "x"), ("a", "x")],
        "c1 string, c2 string")
    from campus_analytics.operators import quality
    r = quality.repeated_rows(df, "t").first()
    assert (r.n_rows, r.n_distinct, r.n_repeated) == (6, 4, 2)


def test_validate_sections_flags_missing_and_empty(spark):
    from campus_analytics.operators import quality

    # Made-up tables for the test: one without a required column, one with no
    # usable rows, one lacking an optional column, one with nobody placed.
    no_date = spark.createDataFrame([("1", "CSE", "mid")], "marks string, department string, "
                                    "exam_type string")
    st = {r.metric: r.status for r in quality.validate(no_date, "exam").collect()}
    assert set(st.values()) == {"missing_column"}
    bad = spark.createDataFrame([("absent", "CSE", "mid", "tbd")],
                                "marks string, department string, exam_type string, date string")
    st = {r.metric: r.status for r in quality.validate(bad, "exam").collect()}
    assert set(st.values()) == {"no_clean_rows"}
    ok = spark.createDataFrame([("50", "CSE", "mid", "tbd")],
                               "marks string, department string, exam_type string, date string")
    st = {r.metric: r.status for r in quality.validate(ok, "exam").collect()}
    assert st["exam_marks_by_year"] == "no_parseable_date"
    assert st["exam_top_subjects"] == "missing_optional_column"
    assert st["exam_overall_avg_mark"] == "ok"
    nobody = spark.createDataFrame(
        [("No", "CSE", "8.0", "0", "M", "Acme", "sql")],
        "placement string, department string, cgpa string, package_lpa string, gender string, "
        "company string, skills string")
    st = {r.metric: r.status for r in quality.validate(nobody, "placement").collect()}
    assert st["top_companies"] == "nobody_placed" and st["placement_overall_rate"] == "ok"
