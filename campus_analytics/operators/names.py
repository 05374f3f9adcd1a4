"""One name for all spellings of a department, subject, company, faculty member or course.

Spellings that differ only in case and white space are one name. The commonest of
them, with its white space tidied up, becomes the name of all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campus_analytics.functions import expressions as X

# Per clean table, the column of each kind of name.
NAME_COLUMNS = {
    "exam": {"department": "department", "subject": "subjects"},
    "placement": {"department": "department", "company": "company"},
    "faculty": {"department": "department", "faculty": "faculty", "course": "course_taught"},
}


def tidy(text: Column) -> Column:
    """Outer white space removed, each inner run of it made one space."""
    return F.regexp_replace(X.strip(text), r"(?U)\s+", " ")


def spellings(clean: dict[str, DataFrame]) -> DataFrame:
    """(kind, spelling, n, name) over the clean tables, given by dataset; blank values are left out."""
    counted = []
    for dataset, columns in NAME_COLUMNS.items():
        entries = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("spelling")) for kind, c in columns.items()])
        counted.append(clean[dataset].select(F.inline(entries)).groupBy("kind", "spelling").agg(F.count(F.lit(1)).alias("n")))
    rows = reduce(DataFrame.unionByName, counted).where(tidy(F.col("spelling")) != "")
    rows = rows.groupBy("kind", "spelling").agg(F.sum("n").alias("n")).withColumn("folded", F.lower(tidy(F.col("spelling"))))
    names = rows.groupBy("kind", "folded").agg(
        tidy(F.min_by("spelling", F.struct(-F.col("n"), F.col("spelling")))).alias("name"))
    return rows.join(names, ["kind", "folded"]).select("kind", "spelling", "n", "name")


def with_names(clean: DataFrame, dataset: str, names: DataFrame) -> DataFrame:
    """A clean table with every spelling replaced by its name; blank values stay as they are."""
    columns = clean.columns
    for kind, column in NAME_COLUMNS[dataset].items():
        of_kind = names.where(F.col("kind") == kind).select(F.col("spelling").alias(column), F.col("name").alias("_name"))
        clean = clean.join(of_kind, column, "left").withColumn(column, F.coalesce("_name", column)).drop("_name")
    return clean.select(*columns)
