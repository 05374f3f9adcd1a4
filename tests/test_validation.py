"""A metric is reported as 'ok' exactly where it returns a row."""

from __future__ import annotations

import json
import tempfile

import pytest

from campus_analytics.operators import quality
from campus_analytics.plans import jobs

SCHEMAS = {
    "exam_results": "prn string, subjects string, marks string, date string, department string, exam_type string",
    "placements": "placement string, department string, package_lpa string, cgpa string, gender string, company string, skills string",
    "faculty_reviews": "faculty string, review string, department string, course_taught string, semester string, student_year string",
}
# Made-up tables: usual ones, ones where much is missing or alike, and ones where no row is clean.
CASES = {
    "usual": (
        [("1", "Art", "80", "2023-05-01", "CSE", "viva"), ("2", "Law", "30", "5/1/2024", "ECE", "mid")],
        [("yes", "CSE", "7", "8.5", "M", "Acme", "sql"), ("no", "ECE", "0", "7", "F", None, "go")],
        [("Ann", "4", "CSE", "Art", "Sem 1", "1"), ("Bob", "2", "ECE", "Law", "Sem 2", "2")]),
    "alike": (
        [(None, None, "80", "2023-05-01", " ", "mid"), (None, "", "30", "2023-06-01", None, "mid")],
        [("no", "CSE", "0", "8.5", "M", "Acme", "sql"), ("pending", "CSE", "0", "7", "M", "Acme", "go")],
        [(None, "4", None, " ", "Sem 1", "1"), ("Bob", "2", None, None, "Sem 1", "1")]),
    "bare": (
        [(None, None, "80", "tbd", "CSE", None)],
        [("yes", None, "7", "8.5", None, None, None)],
        [(None, "5", None, None, None, None)]),
    "unclean": (
        [("1", "Art", "absent", "2023-05-01", "CSE", "mid")],
        [("yes", "CSE", "n/a", "8.5", "M", "Acme", "sql")],
        [("Ann", "9", "CSE", "Art", "Sem 1", "1")]),
}


def _folder(spark, tables):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for (name, schema), rows in zip(SCHEMAS.items(), tables, strict=True):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("case", CASES)
def test_ok_means_rows(spark, case):
    folder = _folder(spark, CASES[case])
    status = {(r.dataset, r.metric): r.status for r in jobs.validate_sections(spark, folder).collect()}
    assert set(status) == {(d, m) for d, metrics in quality.METRIC_COLUMNS.items() for m in metrics}
    for (dataset, metric), found in status.items():
        if found == "no_clean_rows":
            assert case == "unclean"
        else:
            assert (found == "ok") == (not getattr(jobs, metric)(spark, folder).isEmpty()), (metric, found)
    if case == "alike":
        assert status["placement", "gender_placement"] == status["exam", "exam_year_trend"] == "too_few_groups"
        assert status["placement", "cgpa_extent"] == status["placement", "company_counts"] == "nobody_placed"
        assert status["exam", "exam_top_subjects"] == "missing_optional_column"
    if case == "bare":
        assert status["exam", "exam_marks_by_year"] == "no_parseable_date"


def test_report_holds_every_metric_and_the_audits(spark):
    folder = _folder(spark, CASES["usual"])
    report = json.loads(jobs.build_report_document(spark, folder).first().document)
    assert {name: set(section["metrics"]) for name, section in report.items()} == {
        "exam_data": {
            "exam_overall_avg_mark", "exam_marks_by_department", "exam_marks_by_exam_type", "exam_marks_by_year",
            "exam_grade_distribution", "exam_top_subjects", "exam_pass_rate", "exam_grade_share", "exam_modal_grade",
            "exam_best_department", "exam_worst_department", "exam_type_audit"},
        "placement_data": {
            "placement_overall_avg_package", "placement_rate_by_department", "package_by_department", "cgpa_distribution",
            "cgpa_by_placement", "top_companies", "top_skills", "placement_overall_rate", "placement_best_rate_department",
            "placement_best_package_department", "gender_placed", "gender_not_placed", "cgpa_extent",
            "placement_rate_all_rows", "placement_label_audit"},
        "faculty_data": {
            "review_overall_avg_rating", "rating_distribution", "rating_by_department", "rating_by_semester",
            "rating_by_study_year", "top_faculty", "top_courses", "modal_rating", "review_best_department",
            "review_worst_department", "dropped_review_audit"}}
    assert report["exam_data"]["metrics"]["exam_type_audit"] == [
        {"rank": 1, "key": "mid", "value": None}, {"rank": 2, "key": "viva", "value": None}]
    assert report["placement_data"]["metrics"]["placement_label_audit"] == [{"rank": None, "key": None, "value": 0.0}]
    assert {e["key"]: e["value"] for e in report["faculty_data"]["metrics"]["dropped_review_audit"]} == {
        "n_rows": 2.0, "n_dropped": 0.0}
