"""Chart points and the path from uploaded files to metrics."""

from __future__ import annotations

import pytest

from campus_analytics.operators import cleaning
from campus_analytics.plans import jobs
from campus_analytics.sources import tables
from tests.oracle import bag

# Chart: its label column, value columns, and the column that orders it.
CHARTS = {
    "exam_marks_by_department": ("department", ("avg_mark",), "department"),
    "exam_marks_by_exam_type": ("exam_category", ("avg_mark",), None),
    "exam_year_trend": ("year", ("avg_mark",), "position"),
    "exam_grade_distribution": ("grade", ("n",), "ordinal"),
    "exam_top_subjects": ("subject", ("avg_mark",), "rank"),
    "placement_rate_by_department": ("department", ("rate",), "department"),
    "package_by_department": ("department", ("avg_package",), "department"),
    "cgpa_distribution": ("band", ("n",), "ordinal"),
    "cgpa_by_placement": ("status", ("avg_cgpa",), "status"),
    "top_companies": ("company", ("n",), "rank"),
    "top_skills": ("skill", ("n",), "rank"),
    "gender_placement": ("gender", ("placed", "not_placed"), "gender"),
    "rating_distribution": ("rating_bucket", ("n",), "rating_bucket"),
    "rating_by_department": ("department", ("avg_rating",), "department"),
    "rating_by_semester": ("semester", ("avg_rating",), "ordinal"),
    "study_year_trend": ("study_year", ("avg_rating",), "position"),
    "top_faculty": ("faculty", ("avg_rating",), "rank"),
    "top_courses": ("course", ("avg_rating",), "rank"),
}


def _order(value):
    return value.encode() if isinstance(value, str) else value


def test_charts_hold_the_metrics_in_order(spark, small_dir):
    want = []
    for chart, (label, series, order) in CHARTS.items():
        rows = [r for r in getattr(jobs, chart)(spark, small_dir).collect()
                if any(r[s] is not None for s in series)]
        # 'Internal' comes before 'External'.
        rows.sort(key=lambda r: _order(r[order]) if order else r[label] != "Internal")
        want += [(chart, s, i, str(r[label]), float(r[s])) for i, r in enumerate(rows, 1) for s in series
                 if r[s] is not None]
    assert bag(jobs.dashboard_charts(spark, small_dir).collect()) == bag(want)


def test_no_charts_without_clean_rows(spark, tmp_path):
    for name, columns in ((tables.EXAM_TABLE, cleaning.EXAM_COLUMNS), (tables.PLACEMENT_TABLE, cleaning.PLACEMENT_COLUMNS),
                          (tables.FACULTY_TABLE, cleaning.FACULTY_COLUMNS)):
        spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns)).write.parquet(f"{tmp_path}/{name}.parquet")
    assert jobs.dashboard_charts(spark, str(tmp_path)).collect() == []


def test_load_reports_count_dropped_rows(spark, tmp_path):
    # Made-up exam rows: two of four have no numeric mark.
    rows = [("1", "80"), ("2", "absent"), ("3", None), ("4", " 7 ")]
    spark.createDataFrame(rows, "prn string, marks string").selectExpr(
        "*", "'CSE' department", "'mid' exam_type", "'2024-01-01' date", "'Maths' subjects"
    ).write.parquet(f"{tmp_path}/exam_results.parquet")
    assert sorted(r.prn for r in jobs.load_exam_results(spark, str(tmp_path)).collect()) == ["1", "4"]
    report = tables.latest_result(spark, "clean/exam_results_load_report").collect()
    assert [tuple(r) for r in report] == [("exam", 4, 2)]
