"""Exam metrics: means, grade distribution, pass rate, rankings and audits.

Every metric reads a fact summary built by :func:`exam_facts` over the
clean exam table (``cleaning.clean_exams``). Ask :func:`exam_facts` only for
the sets a metric needs, or for all of them when computing many metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campus_analytics.functions import expressions as X
from campus_analytics.operators.ranking import (
    best_and_worst,
    complete_domain,
    numbered,
    series_if_enough,
    top_k,
    whole,
)
from campus_analytics.operators.summary import FactSet, fact_set, facts
from campus_analytics.sources.tables import materialize

ALL_SETS = ("all", "department", "grade", "category", "year", "subject")


def exam_facts(clean: DataFrame, sets=ALL_SETS) -> DataFrame:
    """Summary (set, key, n, total): row count and sum of marks per key."""
    defs = {
        "all": FactSet("all"),
        "department": FactSet("department", F.col("department"), X.non_blank("department")),
        "grade": FactSet("grade", F.col("grade")),
        "category": FactSet("category", F.col("exam_category")),
        "year": FactSet("year", F.col("exam_year")),
        "subject": FactSet("subject", F.col("subjects"), X.non_blank("subjects")),
    }
    return facts(
        clean,
        [defs[s] for s in sets],
        {"n": F.count(F.lit(1)), "total": F.sum("marks")},
    )


def _mean(total="total", n="n"):
    return F.col(total) / F.col(n)


def overall_avg_mark(fx: DataFrame) -> DataFrame:
    """(avg_mark): mean of all clean marks, two digits; no row for no rows."""
    return fact_set(fx, "all").select(X.r2(_mean()).alias("avg_mark"))


def marks_by_department(fx: DataFrame) -> DataFrame:
    """(department, avg_mark) per non-blank department, keys exactly as stored."""
    return fact_set(fx, "department").select(
        F.col("key").alias("department"), X.r2(_mean()).alias("avg_mark")
    )


def grade_distribution(fx: DataFrame) -> DataFrame:
    """(grade, ordinal, n, pct) for all six grades; pct is a share of all rows."""
    grades = fact_set(fx, "grade")
    dist = complete_domain(
        grades, F.col("key"), X.GRADES,
        {"n": lambda c: F.coalesce(F.sum(F.when(c, F.col("n"))), F.lit(0)).cast("long")},
        key_name="grade",
    )
    # Six rows only, so the whole-result window costs nothing.
    total = F.sum("n").over(Window.partitionBy())
    return dist.select(
        "grade", "ordinal", "n",
        F.when(total > 0, X.round_half_up_1(F.col("n") * 100.0 / total))
        .otherwise(F.lit(0.0)).alias("pct"),
    )


def marks_by_exam_type(fx: DataFrame) -> DataFrame:
    """(exam_category, avg_mark): always Internal and External; null when absent."""
    cats = fact_set(fx, "category")
    rows = complete_domain(
        cats, F.col("key"), ("Internal", "External"),
        {
            "n": lambda c: F.sum(F.when(c, F.col("n"))),
            "total": lambda c: F.sum(F.when(c, F.col("total"))),
        },
        key_name="exam_category", ordinal_name=None,
    )
    return rows.select(
        "exam_category", F.when(F.col("n") > 0, X.r2(_mean())).alias("avg_mark")
    )


def marks_by_year(fx: DataFrame) -> DataFrame:
    """(year, avg_mark) per calendar year of the exam date; unparsed dates left out."""
    return fact_set(fx, "year").select(
        F.col("key").cast("int").alias("year"), X.r2(_mean()).alias("avg_mark")
    )


def pass_rate(fx: DataFrame) -> DataFrame:
    """(n, n_passed, pass_pct): share of rows not graded F, one digit, ties up."""
    grades = fact_set(fx, "grade")
    one = grades.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n"),
        F.coalesce(F.sum(F.when(F.col("key") != "F", F.col("n"))), F.lit(0))
        .cast("long").alias("n_passed"),
    )
    return one.select(
        "n", "n_passed",
        F.when(F.col("n") > 0, X.round_half_up_1(F.col("n_passed") * 100.0 / F.col("n")))
        .alias("pass_pct"),
    )


def modal_grade(fx: DataFrame) -> DataFrame:
    """(grade, n): the most frequent grade; a tie goes to the better grade."""
    grades = fact_set(fx, "grade").filter(F.col("n") > 0)
    one = grades.agg(
        F.min_by("key", F.struct(-F.col("n"), X.grade_ordinal("key"))).alias("grade"),
        F.max("n").alias("n"),
    )
    return one.filter(F.col("grade").isNotNull())


def marks_by_subject(fx: DataFrame) -> DataFrame:
    """(subject, avg_mark, n) for every non-blank subject."""
    return fact_set(fx, "subject").select(
        F.col("key").alias("subject"), X.r2(_mean()).alias("avg_mark"), F.col("n").cast("long")
    )


def top_subjects(fx: DataFrame, k: int = 5) -> DataFrame:
    """(rank, subject, avg_mark): ranked on the unrounded mean, ties by subject."""
    subjects = fact_set(fx, "subject").select(
        F.col("key").alias("subject"), _mean().alias("mean")
    )
    ranked = top_k(subjects, [F.col("mean").desc(), F.col("subject").asc()], k)
    return ranked.select("rank", "subject", X.r2("mean").alias("avg_mark"))


def department_extremes(fx: DataFrame) -> DataFrame:
    """Best and worst department by rounded mean mark; ties to the smallest name."""
    return best_and_worst(
        marks_by_department(fx), "department", "avg_mark",
        ("best_department", "best_avg_mark", "worst_department", "worst_avg_mark"),
    )


def year_trend(fx: DataFrame) -> DataFrame:
    """(position, year, avg_mark) in year order; nothing when under two points."""
    years = series_if_enough(marks_by_year(fx), "avg_mark")
    return numbered(years, [F.col("year").asc()]).select("position", "year", "avg_mark")


def exam_type_audit(clean: DataFrame, k: int = 10) -> DataFrame:
    """Raw exam types for review, when some row's exam type is not recognised.

    Lists the ``k`` smallest distinct non-null raw values, mapped or not, or
    nothing when every row maps to Internal or External.
    """
    per_type = materialize(clean.groupBy("exam_type").agg(
        F.bool_or(F.col("exam_category") == "Other").alias("unmapped")
    ))
    unmapped = per_type.agg(F.bool_or("unmapped")).scalar()
    listed = per_type.filter(F.col("exam_type").isNotNull() & unmapped)
    return listed.select("exam_type").orderBy("exam_type").limit(k)
