"""The long metric table and the headline facts of each section.

Both are unions of many metrics. Each table is reduced once into its fact
summary (one scan, one small shuffle); every branch of the union reads that
same summary, and Spark reuses the shared exchange instead of rescanning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campus_analytics.operators import exams, faculty, placements

METRIC_COLUMNS = ("domain", "metric", "key", "value", "rank")
HIGHLIGHT_COLUMNS = ("fact", "key", "value", "rank")


def _long(df: DataFrame, domain: str, metric: str, key: str | None, value: str,
          rank: str | None = None) -> DataFrame:
    return df.select(
        F.lit(domain).alias("domain"),
        F.lit(metric).alias("metric"),
        (F.col(key).cast("string") if key else F.lit(None).cast("string")).alias("key"),
        F.col(value).cast("double").alias("value"),
        (F.col(rank).cast("int") if rank else F.lit(None).cast("int")).alias("rank"),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def exam_metrics(e_fx: DataFrame) -> DataFrame:
    d = "exam"
    return _union([
        _long(exams.overall_avg_mark(e_fx), d, "exam_overall_avg_mark", None, "avg_mark"),
        _long(exams.marks_by_department(e_fx), d, "exam_marks_by_department", "department",
              "avg_mark"),
        _long(exams.marks_by_exam_type(e_fx), d, "exam_marks_by_exam_type", "exam_category",
              "avg_mark"),
        _long(exams.marks_by_year(e_fx), d, "exam_marks_by_year", "year", "avg_mark"),
        _long(exams.grade_distribution(e_fx), d, "exam_grade_distribution", "grade", "n"),
        _long(exams.top_subjects(e_fx), d, "exam_top_subjects", "subject", "avg_mark", "rank"),
    ])


def placement_metrics(p_fx: DataFrame) -> DataFrame:
    d = "placement"
    return _union([
        _long(placements.overall_avg_package(p_fx), d, "placement_overall_avg_package", None,
              "avg_package"),
        _long(placements.rate_by_department(p_fx), d, "placement_rate_by_department",
              "department", "rate"),
        _long(placements.package_by_department(p_fx), d, "package_by_department", "department",
              "avg_package"),
        _long(placements.cgpa_distribution(p_fx), d, "cgpa_distribution", "band", "n"),
        _long(placements.cgpa_by_placement(p_fx), d, "cgpa_by_placement", "status", "avg_cgpa"),
        _long(placements.top_companies(p_fx), d, "top_companies", "company", "n", "rank"),
        _long(placements.top_skills(p_fx), d, "top_skills", "skill", "n", "rank"),
    ])


def faculty_metrics(r_fx: DataFrame) -> DataFrame:
    d = "faculty"
    return _union([
        _long(faculty.overall_avg_rating(r_fx), d, "review_overall_avg_rating", None,
              "avg_rating"),
        _long(faculty.rating_distribution(r_fx), d, "rating_distribution", "rating_bucket", "n"),
        _long(faculty.rating_by_department(r_fx), d, "rating_by_department", "department",
              "avg_rating"),
        _long(faculty.semester_ratings(r_fx), d, "rating_by_semester", "semester",
              "avg_rating"),
        _long(faculty.rating_by_study_year(r_fx), d, "rating_by_study_year", "study_year",
              "avg_rating"),
        _long(faculty.top_faculty(r_fx), d, "top_faculty", "faculty", "avg_rating", "rank"),
        _long(faculty.top_courses(r_fx), d, "top_courses", "course", "avg_rating", "rank"),
    ])


def metric_table(e_fx: DataFrame, p_fx: DataFrame, r_fx: DataFrame) -> DataFrame:
    """(domain, metric, key, value, rank): every KPI, breakdown and ranking in long form.

    The fact summaries must hold all sets (the defaults of ``exam_facts``,
    ``placement_facts`` and ``review_facts``).
    """
    return exam_metrics(e_fx).unionByName(placement_metrics(p_fx)).unionByName(
        faculty_metrics(r_fx)
    )


def _fact(df: DataFrame, fact: str, key: str | None, value: str,
          rank: str | None = None) -> DataFrame:
    return _long(df, "", fact, key, value, rank).select(
        F.col("metric").alias("fact"), "key", "value", "rank"
    )


def exam_highlights(e_fx: DataFrame, top: int = 3) -> DataFrame:
    """(fact, key, value, rank): headline exam facts."""
    ext = exams.department_extremes(e_fx)
    return _union([
        _fact(exams.overall_avg_mark(e_fx), "avg_mark", None, "avg_mark"),
        _fact(exams.grade_distribution(e_fx), "grade_count", "grade", "n"),
        _fact(exams.marks_by_exam_type(e_fx), "exam_type_avg", "exam_category", "avg_mark"),
        _fact(exams.marks_by_year(e_fx), "year_avg", "year", "avg_mark"),
        _fact(exams.marks_by_department(e_fx), "department_avg", "department", "avg_mark"),
        _fact(exams.modal_grade(e_fx), "modal_grade", "grade", "n"),
        _fact(ext, "best_department", "best_department", "best_avg_mark"),
        _fact(ext, "worst_department", "worst_department", "worst_avg_mark"),
        _fact(exams.top_subjects(e_fx, top), "top_subject", "subject", "avg_mark", "rank"),
    ])


def placement_highlights(p_fx: DataFrame, top: int = 3) -> DataFrame:
    """(fact, key, value, rank): headline placement facts."""
    ext = placements.department_extremes(p_fx)
    rate = placements.overall_rate(p_fx).select(
        F.regexp_replace("rate_text", "%$", "").cast("double").alias("rate")
    )
    return _union([
        _fact(rate, "placement_rate", None, "rate"),
        _fact(placements.overall_avg_package(p_fx), "avg_package", None, "avg_package"),
        _fact(placements.rate_by_department(p_fx), "department_rate", "department", "rate"),
        _fact(placements.package_by_department(p_fx), "department_package", "department",
              "avg_package"),
        _fact(placements.cgpa_distribution(p_fx), "cgpa_band_count", "band", "n"),
        _fact(placements.cgpa_by_placement(p_fx), "cgpa_by_status", "status", "avg_cgpa"),
        _fact(ext.filter(F.col("best_rate_department").isNotNull()), "best_rate_department",
              "best_rate_department", "best_rate"),
        _fact(ext.filter(F.col("best_package_department").isNotNull()),
              "best_package_department", "best_package_department", "best_package"),
        _fact(placements.top_companies(p_fx, top), "top_company", "company", "n", "rank"),
        _fact(placements.top_skills(p_fx, top), "top_skill", "skill", "n", "rank"),
    ])


def faculty_highlights(r_fx: DataFrame, top: int = 3) -> DataFrame:
    """(fact, key, value, rank): headline teaching facts."""
    ext = faculty.department_extremes(r_fx)
    return _union([
        _fact(faculty.overall_avg_rating(r_fx), "avg_rating", None, "avg_rating"),
        _fact(faculty.rating_distribution(r_fx), "rating_count", "rating_bucket", "n"),
        _fact(faculty.modal_rating(r_fx), "modal_rating", "rating_bucket", "n"),
        _fact(faculty.rating_by_department(r_fx), "department_rating", "department",
              "avg_rating"),
        _fact(faculty.rating_by_study_year(r_fx), "study_year_rating", "study_year",
              "avg_rating"),
        _fact(ext, "best_department", "best_department", "best_avg_rating"),
        _fact(ext, "worst_department", "worst_department", "worst_avg_rating"),
        _fact(faculty.top_faculty(r_fx, top), "top_faculty", "faculty", "avg_rating", "rank"),
        _fact(faculty.top_courses(r_fx, top), "top_course", "course", "avg_rating", "rank"),
    ])
