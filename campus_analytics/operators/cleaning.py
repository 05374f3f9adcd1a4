"""Cleaning: raw text records into typed, filtered tables.

The raw layer is all nullable strings, exactly as typed in the uploaded
files. Cleaning turns null markers into nulls, coerces measures leniently,
drops rows whose measure is not a number and derives the label columns.
Repeated rows are kept and nothing is range-checked, so every metric counts
rows, not students.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campus_analytics.functions import expressions as X

EXAM_COLUMNS = ("prn", "subjects", "marks", "date", "department", "exam_type")
EXAM_REQUIRED = ("marks", "department", "exam_type", "date")

PLACEMENT_COLUMNS = (
    "year", "placement", "department", "internship", "prn", "cgpa", "company",
    "package_lpa", "skills", "gender",
)
PLACEMENT_REQUIRED = ("department", "placement", "package_lpa", "cgpa", "gender")

FACULTY_COLUMNS = (
    "faculty", "review", "department", "course_taught", "experience_years",
    "qualification", "feedback_text", "semester", "student_year", "feedback_date",
)
FACULTY_REQUIRED = ("review",)

LINEAGE_COLUMNS = ("source_file", "loaded_at")

REQUIRED_COLUMNS = {
    "exam": EXAM_REQUIRED,
    "placement": PLACEMENT_REQUIRED,
    "faculty": FACULTY_REQUIRED,
}

# Header spellings accepted for a canonical column, per dataset.
HEADER_ALIASES = {
    "exam": {"dept": "department", "exam_ty": "exam_type"},
    "placement": {"dept": "department", "pkg_lpa": "package_lpa"},
    "faculty": {"fac_name": "faculty", "course": "course_taught", "dept": "department"},
}


class MissingColumnsError(ValueError):
    """A raw table lacks a column that its dataset requires."""

    def __init__(self, dataset: str, missing: list[str]):
        super().__init__(f"{dataset} table lacks required column(s): {', '.join(missing)}")
        self.dataset = dataset
        self.missing = missing


def normalize_headers(df: DataFrame, dataset: str) -> DataFrame:
    """Strip and lower-case column names and rename the dataset's aliases.

    When a table has both an alias and its canonical column (``dept`` and
    ``department``), the canonical column is kept and the alias dropped.
    """
    aliases = HEADER_ALIASES[dataset]
    names = [c.strip().lower() for c in df.columns]
    canonical = [aliases.get(n, n) for n in names]
    keep, seen = [], set()
    # Canonical spellings first, then aliases, each in column order.
    order = sorted(range(len(names)), key=lambda i: (names[i] in aliases, i))
    for i in order:
        if canonical[i] not in seen:
            seen.add(canonical[i])
            keep.append(i)
    keep.sort()
    return df.select(*[F.col(f"`{df.columns[i]}`").alias(canonical[i]) for i in keep])


def conform(raw: DataFrame, dataset: str, columns: tuple[str, ...]) -> DataFrame:
    """Canonical raw layer: known columns as text after null tokens, lineage kept.

    Missing required columns raise ``MissingColumnsError``; other missing
    columns become nulls so that a metric needing them finds nothing.
    """
    present = set(raw.columns)
    missing = [c for c in REQUIRED_COLUMNS[dataset] if c not in present]
    if missing:
        raise MissingColumnsError(dataset, missing)
    cols = []
    for name in columns:
        if name in present:
            cols.append(X.null_tokens(F.col(name).cast("string")).alias(name))
        else:
            cols.append(F.lit(None).cast("string").alias(name))
    for name in LINEAGE_COLUMNS:
        if name in present:
            cols.append(F.col(name))
    return raw.select(*cols)


def clean_exams(raw: DataFrame) -> DataFrame:
    """Clean exam rows: numeric marks only; adds grade, exam_category, exam_year."""
    df = conform(raw, "exam", EXAM_COLUMNS)
    lineage = [c for c in LINEAGE_COLUMNS if c in df.columns]
    # A text that passes the numeric test always converts, so the filter needs
    # only the test and the conversion runs once, in the projection.
    typed = df.filter(X.is_numeric("marks")).select(
        *[X.checked_number(c).alias(c) if c == "marks" else F.col(c) for c in EXAM_COLUMNS],
        *lineage,
    )
    return typed.select(
        *EXAM_COLUMNS,
        X.letter_grade("marks").alias("grade"),
        X.exam_category("exam_type").alias("exam_category"),
        X.exam_year("date").alias("exam_year"),
        *lineage,
    )


def clean_placements(raw: DataFrame, require_package: bool = True) -> DataFrame:
    """Clean placement rows: numeric CGPA and (by default) numeric package.

    Rows without a numeric package are dropped before any metric, so unplaced
    students with a blank package leave the rate's denominator. Pass
    ``require_package=False`` to keep them.
    """
    df = conform(raw, "placement", PLACEMENT_COLUMNS)
    lineage = [c for c in LINEAGE_COLUMNS if c in df.columns]
    numeric = ("cgpa", "package_lpa")
    keep = X.is_numeric("cgpa")
    if require_package:
        keep = keep & X.is_numeric("package_lpa")
    typed = df.filter(keep).select(
        *[(X.checked_number(c) if require_package or c == "cgpa" else X.to_number(c)).alias(c)
          if c in numeric else F.col(c) for c in PLACEMENT_COLUMNS],
        *lineage,
    )
    return typed.select(
        *PLACEMENT_COLUMNS,
        X.placed_flag("placement").alias("placed"),
        X.gender_label("gender").alias("gender_label"),
        X.cgpa_band("cgpa").alias("cgpa_band"),
        *lineage,
    )


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Clean review rows: numeric ratings whose rounded value is 1 to 5."""
    df = conform(raw, "faculty", FACULTY_COLUMNS)
    lineage = [c for c in LINEAGE_COLUMNS if c in df.columns]
    rest = [c for c in FACULTY_COLUMNS if c not in ("faculty", "review")]
    rating = X.to_number("review")
    typed = df.select("faculty", rating.alias("rating"), *rest, *lineage)
    bucket = X.rating_bucket("rating")
    return typed.filter(bucket.between(1, 5)).select(
        "faculty", "rating", bucket.alias("rating_bucket"), *rest, *lineage,
    )


def placed_only(clean_placements_df: DataFrame) -> DataFrame:
    """Clean placement rows of placed students."""
    return clean_placements_df.filter(F.col("placed") == 1)


def drop_measures(dataset: str) -> list[Column]:
    """Aggregates n_rows and n_dropped over a raw table: its rows, and those that cleaning removes."""
    if dataset == "exam":
        keep = X.is_numeric(X.null_tokens("marks"))
    elif dataset == "placement":
        keep = X.is_numeric(X.null_tokens("cgpa")) & X.is_numeric(X.null_tokens("package_lpa"))
    else:
        bucket = X.rating_bucket(X.to_number(X.null_tokens("review")))
        keep = F.coalesce(bucket.between(1, 5), F.lit(False))
    # A null marker makes the test null; such a row is dropped too.
    return [F.count(F.lit(1)).alias("n_rows"), F.count_if(~F.coalesce(keep, F.lit(False))).alias("n_dropped")]
