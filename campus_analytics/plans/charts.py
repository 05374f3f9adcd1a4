"""Points of the dashboard's labelled charts, numbered in display order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campus_analytics.functions import expressions as X
from campus_analytics.operators import exams, faculty, placements
from campus_analytics.operators.ranking import number_rows
from campus_analytics.operators.summary import fact_set


def _chart(name: str, rows: DataFrame, label: str, series: tuple[str, ...], order: Column | None = None) -> DataFrame:
    """Rows (chart, label, order, points); labels without an order are sorted by their text."""
    points = F.array(*[F.struct(F.lit(s).alias("series"), F.col(s).cast("double").alias("value")) for s in series])
    return rows.select(
        F.lit(name).alias("chart"), F.col(label).cast("string").alias("label"),
        (F.lit(None) if order is None else order).cast("long").alias("order"),
        F.filter(points, lambda p: p["value"].isNotNull()).alias("points"))


def _with_rows(charts: list[DataFrame], fx: DataFrame) -> DataFrame:
    """The union of ``charts``, or nothing when their table has no clean rows."""
    n = fact_set(fx, "all").agg(F.count(F.lit(1))).scalar()
    return reduce(DataFrame.unionByName, charts).filter(n > 0)


def exam_charts(fx: DataFrame) -> DataFrame:
    internal_first = F.when(F.col("exam_category") == "Internal", 1).otherwise(2)
    return _with_rows([
        _chart("exam_marks_by_department", exams.marks_by_department(fx), "department", ("avg_mark",)),
        _chart("exam_marks_by_exam_type", exams.marks_by_exam_type(fx), "exam_category", ("avg_mark",), internal_first),
        _chart("exam_year_trend", exams.year_trend(fx), "year", ("avg_mark",), F.col("position")),
        _chart("exam_grade_distribution", exams.grade_distribution(fx), "grade", ("n",), F.col("ordinal")),
        _chart("exam_top_subjects", exams.top_subjects(fx), "subject", ("avg_mark",), F.col("rank")),
    ], fx)


def placement_charts(fx: DataFrame) -> DataFrame:
    return _with_rows([
        _chart("placement_rate_by_department", placements.rate_by_department(fx), "department", ("rate",)),
        _chart("package_by_department", placements.package_by_department(fx), "department", ("avg_package",)),
        _chart("cgpa_distribution", placements.cgpa_distribution(fx), "band", ("n",), F.col("ordinal")),
        _chart("cgpa_by_placement", placements.cgpa_by_placement(fx), "status", ("avg_cgpa",)),
        _chart("top_companies", placements.top_companies(fx), "company", ("n",), F.col("rank")),
        _chart("top_skills", placements.top_skills(fx), "skill", ("n",), F.col("rank")),
        _chart("gender_placement", placements.gender_placement(fx), "gender", ("placed", "not_placed")),
    ], fx)


def faculty_charts(fx: DataFrame) -> DataFrame:
    return _with_rows([
        _chart("rating_distribution", faculty.rating_distribution(fx), "rating_bucket", ("n",), F.col("rating_bucket")),
        _chart("rating_by_department", faculty.rating_by_department(fx), "department", ("avg_rating",)),
        _chart("rating_by_semester", faculty.semester_ratings(fx), "semester", ("avg_rating",),
               X.trailing_number("semester")),
        _chart("study_year_trend", faculty.study_year_trend(fx), "study_year", ("avg_rating",), F.col("position")),
        _chart("top_faculty", faculty.top_faculty(fx), "faculty", ("avg_rating",), F.col("rank")),
        _chart("top_courses", faculty.top_courses(fx), "course", ("avg_rating",), F.col("rank")),
    ], fx)


def dashboard_charts(e_fx: DataFrame, p_fx: DataFrame, r_fx: DataFrame) -> DataFrame:
    """(chart, series, position, label, value): every labelled chart, a row per point.

    ``position`` counts a chart's labels from 1; the series of one label share
    it. Points without a value are left out. The fact summaries must hold all sets.
    """
    labels = exam_charts(e_fx).unionByName(placement_charts(p_fx)).unionByName(faculty_charts(r_fx))
    labels = number_rows(labels.filter(F.size("points") > 0),
                         F.col("chart").asc(), F.col("order").asc_nulls_last(), F.col("label").asc(), name="_row_no")
    # One row per chart: where its labels start in the order of all charts.
    starts = labels.groupBy("chart").agg(F.min("_row_no").alias("_start"))
    return labels.join(starts, "chart").select(
        "chart", (F.col("_row_no") - F.col("_start") + 1).cast("int").alias("position"), "label",
        F.inline("points")).select("chart", "series", "position", "label", "value")
