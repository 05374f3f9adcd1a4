"""Data-quality audits: table shapes, repeated rows and which metrics can be computed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campus_analytics.functions import expressions as X
from campus_analytics.operators import cleaning, exams, faculty, placements
from campus_analytics.sources.tables import materialize

DATASETS = ("exam", "placement", "faculty")

# Rows whose digests one task groups at a time; keeps its memory near 200 MB.
ROWS_PER_TASK = 1_000_000


def _keep_condition(dataset: str):
    """Whether a raw row survives cleaning, as one expression over the raw text."""
    if dataset == "exam":
        return X.is_numeric(X.null_tokens("marks"))
    if dataset == "placement":
        return X.is_numeric(X.null_tokens("cgpa")) & X.is_numeric(X.null_tokens("package_lpa"))
    bucket = X.rating_bucket(X.to_number(X.null_tokens("review")))
    return F.coalesce(bucket.between(1, 5), F.lit(False))


def shape(raw: DataFrame, dataset: str) -> DataFrame:
    """(dataset, n_rows, n_cols, n_clean, n_dropped) of one raw table, in one pass."""
    keep = _keep_condition(dataset)
    return raw.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(keep).alias("n_clean")
    ).select(
        F.lit(dataset).alias("dataset"), "n_rows", F.lit(len(raw.columns)).alias("n_cols"),
        "n_clean", (F.col("n_rows") - F.col("n_clean")).alias("n_dropped"),
    )


def shape_report(exam_raw: DataFrame, placement_raw: DataFrame,
                 faculty_raw: DataFrame) -> DataFrame:
    """Raw rows, raw columns, clean rows and dropped rows of the three record tables."""
    return shape(exam_raw, "exam").unionByName(shape(placement_raw, "placement")).unionByName(
        shape(faculty_raw, "faculty")
    )


def _row_digest(df: DataFrame) -> Column:
    """128 bits of the SHA-256 of a whole row; lengths and null marks keep neighbouring columns apart.

    Among 10^12 different rows, the chance that any two share them is about 10^-15.
    """
    def part(name: str, kind: str) -> Column:
        # As text, a time would depend on the time zone of the session.
        text = (F.unix_micros(name) if kind == "timestamp" else F.col(name)).cast("string")
        return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    digest = F.sha2(F.concat(*[part(name, kind) for name, kind in df.dtypes]), 256)
    return F.unhex(F.substring(digest, 1, 32))


def repeated_rows(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, n_rows, n_distinct, n_repeated): exact repeats across all columns.

    Rows are equal when every column is (nulls equal nulls). They meet by their
    digests, in as many tasks as the number of rows asks for. Hardly any row
    repeats, so grouping before the shuffle would only hold all rows of a task.
    """
    n_tasks = max(df.sparkSession.sparkContext.defaultParallelism, df.count() // ROWS_PER_TASK + 1)
    digests = df.select(_row_digest(df).alias("_row")).repartition(n_tasks, "_row")
    groups = digests.groupBy("_row").agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_distinct"),
    ).select(
        F.lit(table_name).alias("table_name"), "n_rows", "n_distinct",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"),
    )


# The column that a metric needs beyond those that cleaning does, if any.
METRIC_COLUMNS = {
    "exam": {
        "exam_overall_avg_mark": None, "exam_grade_distribution": None, "exam_modal_grade": None, "exam_pass_rate": None,
        "exam_marks_by_exam_type": None, "exam_type_audit": None, "exam_marks_by_year": "date", "exam_year_trend": "date",
        "exam_marks_by_department": "department", "exam_department_extremes": "department",
        "exam_pass_rate_by_department": "department", "exam_marks_by_subject": "subjects", "exam_top_subjects": "subjects",
    },
    "placement": {
        "placement_overall_rate": None, "placement_overall_avg_package": None, "cgpa_distribution": None,
        "cgpa_by_placement": None, "gender_placement": None, "placement_label_audit": None, "cgpa_extent": None,
        "cgpa_package_points": None, "placement_rate_all_rows": "department", "placement_rate_by_department": "department",
        "placement_department_extremes": "department", "package_by_department": "department",
        "cgpa_package_correlation": "department", "company_counts": "company", "top_companies": "company",
        "skill_counts": "skills", "top_skills": "skills",
    },
    "faculty": {
        "review_overall_avg_rating": None, "rating_distribution": None, "modal_rating": None, "dropped_review_audit": None,
        "rating_by_department": "department", "review_department_extremes": "department", "rating_by_semester": "semester",
        "rating_by_study_year": "student_year", "study_year_trend": "student_year", "rating_by_faculty": "faculty",
        "top_faculty": "faculty", "rating_by_course": "course_taught", "top_courses": "course_taught",
    },
}

# Metrics over placed students only.
PLACED_METRICS = ("package_by_department", "cgpa_extent", "cgpa_package_points", "cgpa_package_correlation",
                  "company_counts", "top_companies", "skill_counts", "top_skills")

# Columns that are read of placed students only.
PLACED_COLUMNS = ("company", "skills")

# Metrics that are withheld when there are too few groups to compare.
COMPARISONS = ("gender_placement", "exam_year_trend", "study_year_trend")


def _exam_metrics(clean: DataFrame, fx: DataFrame) -> dict[str, DataFrame]:
    by_department = exams.marks_by_department(fx)
    return {
        "exam_overall_avg_mark": exams.overall_avg_mark(fx), "exam_grade_distribution": exams.grade_distribution(fx),
        "exam_modal_grade": exams.modal_grade(fx), "exam_pass_rate": exams.pass_rate(fx),
        "exam_marks_by_exam_type": exams.marks_by_exam_type(fx), "exam_type_audit": exams.exam_type_audit(clean),
        "exam_marks_by_year": exams.marks_by_year(fx), "exam_year_trend": exams.year_trend(fx),
        "exam_marks_by_department": by_department, "exam_department_extremes": exams.department_extremes(fx),
        "exam_pass_rate_by_department": by_department,  # the same departments
        "exam_marks_by_subject": exams.marks_by_subject(fx), "exam_top_subjects": exams.top_subjects(fx),
    }


def _placement_metrics(clean: DataFrame, fx: DataFrame) -> dict[str, DataFrame]:
    packages = placements.package_by_department(fx)
    return {
        "placement_overall_rate": placements.overall_rate(fx),
        "placement_overall_avg_package": placements.overall_avg_package(fx),
        "cgpa_distribution": placements.cgpa_distribution(fx), "cgpa_by_placement": placements.cgpa_by_placement(fx),
        "gender_placement": placements.gender_placement(fx),
        "placement_label_audit": placements.overall_rate(fx),  # one row whenever there are clean rows
        "cgpa_extent": placements.cgpa_extent(fx), "cgpa_package_points": placements.cgpa_extent(fx),
        "placement_rate_by_department": placements.rate_by_department(fx),
        "placement_department_extremes": placements.department_extremes(fx),
        "package_by_department": packages, "cgpa_package_correlation": packages,
        "company_counts": placements.company_counts(fx), "top_companies": placements.top_companies(fx),
        "skill_counts": placements.skill_counts(fx), "top_skills": placements.top_skills(fx),
    }


def _faculty_metrics(clean: DataFrame, fx: DataFrame) -> dict[str, DataFrame]:
    return {
        "review_overall_avg_rating": faculty.overall_avg_rating(fx), "rating_distribution": faculty.rating_distribution(fx),
        "modal_rating": faculty.modal_rating(fx), "dropped_review_audit": faculty.overall_avg_rating(fx),
        "rating_by_department": faculty.rating_by_department(fx), "review_department_extremes": faculty.department_extremes(fx),
        "rating_by_semester": faculty.semester_ratings(fx), "rating_by_study_year": faculty.rating_by_study_year(fx),
        "study_year_trend": faculty.study_year_trend(fx), "rating_by_faculty": faculty.rating_by_faculty(fx),
        "top_faculty": faculty.top_faculty(fx), "rating_by_course": faculty.rating_by_course(fx),
        "top_courses": faculty.top_courses(fx),
    }


_DATASETS = {
    "exam": (cleaning.clean_exams, exams.exam_facts, _exam_metrics),
    "placement": (cleaning.clean_placements, placements.placement_facts, _placement_metrics),
    "faculty": (cleaning.clean_reviews, faculty.review_facts, _faculty_metrics),
}


def validate(raw: DataFrame, dataset: str, fx: DataFrame | None = None) -> DataFrame:
    """(dataset, metric, status, detail) for every metric of one raw table.

    A table without rows ('empty_table'), without a required column
    ('missing_column') or without a row that survives cleaning ('no_clean_rows')
    has no metrics. Otherwise each metric is computed from the fact summary ``fx``,
    and its status is 'ok' exactly if it has a row. If it has none, the reason is the
    first that holds: 'nobody_placed' for metrics of placed students,
    'missing_optional_column' if the column named in ``detail`` is absent or blank in
    all rows it reads, 'no_parseable_date', 'too_few_groups' to compare, or
    'nothing_found'. The placement rate of all rows needs no package, so it can be
    'ok' where no row is clean.
    """
    columns = METRIC_COLUMNS[dataset]
    missing = [c for c in cleaning.REQUIRED_COLUMNS[dataset] if c not in raw.columns]
    if missing:
        status = F.when(F.col("n_rows") == 0, "empty_table").otherwise("missing_column")
        return raw.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(dataset).alias("dataset"), F.explode(F.array(*map(F.lit, columns))).alias("metric"),
            status.alias("status"), F.lit(", ".join(missing)).alias("detail"))

    clean_rows, summarise, metrics_of = _DATASETS[dataset]
    clean = clean_rows(raw)
    fx = materialize(summarise(clean)) if fx is None else fx
    metrics = metrics_of(clean, fx)
    if dataset == "placement":
        metrics["placement_rate_all_rows"] = placements.rate_all_rows(raw)
    found = reduce(DataFrame.unionByName, [df.limit(1).select(F.lit(name).alias("metric")) for name, df in metrics.items()])

    keep, placed = _keep_condition(dataset), X.placed_flag(X.null_tokens("placement")) == 1
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.count_if(keep).alias("n_clean")]
    for c in sorted({c for c in columns.values() if c}):
        present = X.non_blank(X.null_tokens(F.col(c))) if c in raw.columns else F.lit(False)
        if c in PLACED_COLUMNS:
            present = present & placed
        aggs.append(F.count_if(keep & present).alias(f"n_{c}"))
    if dataset == "placement":
        aggs.append(F.count_if(keep & placed).alias("n_placed"))

    def reason(metric: str, column: str | None):
        table = F.when(F.col("n_rows") == 0, "empty_table").when(F.col("n_clean") == 0, "no_clean_rows")
        why = F.when(F.col("n_placed") == 0, "nobody_placed") if metric in PLACED_METRICS else F.when(F.lit(False), "")
        if column:
            why = why.when(F.col(f"n_{column}") == 0, "missing_optional_column")
        other = "too_few_groups" if metric in COMPARISONS else "no_parseable_date" if column == "date" else "nothing_found"
        return F.struct(F.lit(metric).alias("metric"), table.alias("table"), why.otherwise(other).alias("why"),
                        F.lit(column).cast("string").alias("detail"))

    reasons = raw.agg(*aggs).select(F.inline(F.array(*[reason(m, c) for m, c in columns.items()])))
    ok = F.col("found").isNotNull() & (F.col("table").isNull() | (F.col("metric") == "placement_rate_all_rows"))
    return reasons.join(found.select("metric", F.lit(True).alias("found")), "metric", "left").select(
        F.lit(dataset).alias("dataset"), "metric",
        F.when(ok, "ok").otherwise(F.coalesce("table", "why")).alias("status"), "detail")


def validate_all(exam_raw: DataFrame, placement_raw: DataFrame, faculty_raw: DataFrame,
                 facts: tuple[DataFrame, DataFrame, DataFrame] = (None, None, None)) -> DataFrame:
    """The status of every metric of the three tables; ``facts`` are their summaries, if known."""
    parts = [validate(raw, dataset, fx) for raw, dataset, fx in
             zip((exam_raw, placement_raw, faculty_raw), DATASETS, facts, strict=True)]
    return reduce(DataFrame.unionByName, parts)
