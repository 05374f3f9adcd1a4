"""Teaching-review metrics: ratings overall, by group and ranked.

Metrics read a fact summary built by :func:`review_facts` over the clean
review table (``cleaning.clean_reviews``). Means use the unrounded rating;
only the distribution and the mode use the rounded bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campus_analytics.functions import expressions as X
from campus_analytics.operators.ranking import (
    best_and_worst,
    complete_domain,
    natural_order,
    number_rows,
    top_k,
)
from campus_analytics.operators.summary import FactSet, fact_set, facts

ALL_SETS = (
    "all", "bucket", "department", "semester", "year_number", "year_text", "faculty", "course",
)

RATING_BUCKETS = (1, 2, 3, 4, 5)


def review_facts(clean: DataFrame, sets=ALL_SETS) -> DataFrame:
    """Summary (set, key, n, total): review count and rating sum per key.

    Study years are kept twice: ``year_number`` holds numeric years
    truncated to an integer, ``year_text`` every non-blank year as typed.
    :func:`rating_by_study_year` picks one of them.
    """
    defs = {
        "all": FactSet("all"),
        "bucket": FactSet("bucket", F.col("rating_bucket")),
        "department": FactSet("department", F.col("department"), X.non_blank("department")),
        "semester": FactSet("semester", F.col("semester"), X.non_blank("semester")),
        "year_number": FactSet("year_number", X.study_year_key("student_year"),
                               X.non_blank("student_year")),
        "year_text": FactSet("year_text", F.col("student_year"), X.non_blank("student_year")),
        "faculty": FactSet("faculty", F.col("faculty"), X.non_blank("faculty")),
        "course": FactSet("course", F.col("course_taught"), X.non_blank("course_taught")),
    }
    return facts(
        clean,
        [defs[s] for s in sets],
        {"n": F.count(F.lit(1)), "total": F.sum("rating")},
    )


def _mean():
    return F.col("total") / F.col("n")


def _by_key(fx: DataFrame, fact: str, key_name: str) -> DataFrame:
    return fact_set(fx, fact).select(
        F.col("key").alias(key_name), X.r2(_mean()).alias("avg_rating")
    )


def overall_avg_rating(fx: DataFrame) -> DataFrame:
    """(avg_rating): mean of all clean ratings, two digits; no row for no rows."""
    return fact_set(fx, "all").select(X.r2(_mean()).alias("avg_rating"))


def rating_distribution(fx: DataFrame) -> DataFrame:
    """(rating_bucket, n) for buckets 1 to 5, zeros included."""
    buckets = fact_set(fx, "bucket")
    dist = complete_domain(
        buckets, F.col("key").cast("int"), RATING_BUCKETS,
        {"n": lambda c: F.coalesce(F.sum(F.when(c, F.col("n"))), F.lit(0)).cast("long")},
        key_name="rating_bucket", ordinal_name=None,
    )
    return dist.select(F.col("rating_bucket").cast("int"), "n")


def modal_rating(fx: DataFrame) -> DataFrame:
    """(rating_bucket, n): the most frequent bucket; a tie goes to the lowest."""
    buckets = fact_set(fx, "bucket").select(
        F.col("key").cast("int").alias("bucket"), "n"
    ).filter(F.col("n") > 0)
    one = buckets.agg(
        F.min_by("bucket", F.struct(-F.col("n"), F.col("bucket"))).alias("rating_bucket"),
        F.max("n").cast("long").alias("n"),
    )
    return one.filter(F.col("rating_bucket").isNotNull())


def rating_by_department(fx: DataFrame) -> DataFrame:
    """(department, avg_rating) per non-blank department."""
    return _by_key(fx, "department", "department")


def semester_ratings(fx: DataFrame) -> DataFrame:
    """(semester, avg_rating) per semester as typed."""
    return _by_key(fx, "semester", "semester")


def rating_by_semester(fx: DataFrame) -> DataFrame:
    """(semester, ordinal, avg_rating) in natural order: by trailing number, then text."""
    return natural_order(semester_ratings(fx), "semester").select("semester", "ordinal", "avg_rating")


def rating_by_study_year(fx: DataFrame) -> DataFrame:
    """(study_year, avg_rating): numeric years when any is numeric, else text keys.

    ``fx`` is read twice, so a summary that is not yet computed should be materialised first.
    """
    numeric = fx.filter(F.col("set") == "year_number").agg(F.count(F.lit(1))).scalar()
    chosen = fx.filter(F.col("set") == F.when(numeric > 0, "year_number").otherwise("year_text"))
    return chosen.select(F.col("key").alias("study_year"), X.r2(_mean()).alias("avg_rating"))


def study_year_trend(fx: DataFrame) -> DataFrame:
    """(position, study_year, avg_rating) in year order; nothing under two points."""
    years = number_rows(rating_by_study_year(fx).filter(F.col("avg_rating").isNotNull()),
                        F.col("study_year").try_cast("long").asc_nulls_last(), F.col("study_year").asc())
    points = years.agg(F.count(F.lit(1))).scalar()
    return years.filter(points >= 2).select(F.col("position").cast("int").alias("position"), "study_year", "avg_rating")


def rating_by_faculty(fx: DataFrame) -> DataFrame:
    """(faculty, avg_rating) per faculty name as typed; no minimum review count."""
    return _by_key(fx, "faculty", "faculty")


def rating_by_course(fx: DataFrame) -> DataFrame:
    """(course, avg_rating) per course taught."""
    return _by_key(fx, "course", "course")


def top_faculty(fx: DataFrame, k: int = 5) -> DataFrame:
    """(rank, faculty, avg_rating): highest rounded mean first, ties by name."""
    ranked = top_k(rating_by_faculty(fx), [F.col("avg_rating").desc(), F.col("faculty").asc()], k)
    return ranked.select("rank", "faculty", "avg_rating")


def top_courses(fx: DataFrame, k: int = 5) -> DataFrame:
    """(rank, course, avg_rating): highest rounded mean first, ties by name."""
    ranked = top_k(rating_by_course(fx), [F.col("avg_rating").desc(), F.col("course").asc()], k)
    return ranked.select("rank", "course", "avg_rating")


def department_extremes(fx: DataFrame) -> DataFrame:
    """Best and worst department by rounded mean rating; ties to the smallest name."""
    return best_and_worst(
        rating_by_department(fx), "department", "avg_rating",
        ("best_department", "best_avg_rating", "worst_department", "worst_avg_rating"),
    )


def dropped_review_audit(raw: DataFrame) -> DataFrame:
    """(n_rows, n_dropped): raw reviews whose rating is missing or not a number.

    Numeric ratings outside the scale are dropped by cleaning too, but are
    not counted here.
    """
    review = X.null_tokens("review")
    return raw.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~X.is_numeric(review)).alias("n_dropped"),
    )
