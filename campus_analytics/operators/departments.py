"""Cross-table department views: name lists, scorecard and department-vs-overall.

The three record tables are never joined row by row. Each is first reduced
to one row per department, and only those small results are combined, in
long form, with a single group-by instead of chained outer joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campus_analytics.functions import expressions as X
from campus_analytics.operators import exams, faculty, placements
from campus_analytics.operators.summary import fact_set


def department_list(e_clean: DataFrame, p_clean: DataFrame, r_clean: DataFrame) -> DataFrame:
    """(dataset, department): distinct upper-cased departments of each clean table."""
    parts = []
    for name, df in (("exam", e_clean), ("placement", p_clean), ("faculty", r_clean)):
        parts.append(
            df.filter(X.non_blank("department"))
            .select(F.lit(name).alias("dataset"), F.upper("department").alias("department"))
        )
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return union.distinct()


def known_departments(e_clean: DataFrame, p_clean: DataFrame, r_clean: DataFrame) -> DataFrame:
    """(department): every upper-cased department known to any clean table."""
    return department_list(e_clean, p_clean, r_clean).select("department").distinct()


def known_from_facts(e_fx: DataFrame, p_fx: DataFrame, r_fx: DataFrame) -> DataFrame:
    """(department): known departments read off fact summaries holding the department set.

    The department set of a summary has one row per non-blank department of
    the clean rows, so this equals :func:`known_departments` without another
    scan of the record tables.
    """
    parts = [fact_set(fx, "department").select(F.upper("key").alias("department"))
             for fx in (e_fx, p_fx, r_fx)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()


def department_breakdowns(e_fx: DataFrame, p_fx: DataFrame, r_fx: DataFrame) -> DataFrame:
    """Long form (metric, department, value) of the four per-department metrics."""
    marks = exams.marks_by_department(e_fx).select(
        F.lit("avg_mark").alias("metric"), "department", F.col("avg_mark").alias("value")
    )
    rates = placements.rate_by_department(p_fx).select(
        F.lit("placement_rate").alias("metric"), "department", F.col("rate").alias("value")
    )
    packages = placements.package_by_department(p_fx).select(
        F.lit("avg_package").alias("metric"), "department", F.col("avg_package").alias("value")
    )
    ratings = faculty.rating_by_department(r_fx).select(
        F.lit("avg_rating").alias("metric"), "department", F.col("avg_rating").alias("value")
    )
    return marks.unionByName(rates).unionByName(packages).unionByName(ratings)


SCORECARD_METRICS = ("avg_mark", "placement_rate", "avg_package", "avg_rating")


def scorecard(e_fx: DataFrame, p_fx: DataFrame, r_fx: DataFrame) -> DataFrame:
    """(department, avg_mark, placement_rate, avg_package, avg_rating), exact names.

    A full outer combination of the four breakdowns, done as one group-by
    over their union; a value is null where its breakdown lacks the
    department.
    """
    long = department_breakdowns(e_fx, p_fx, r_fx)
    return long.groupBy("department").agg(
        *[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in SCORECARD_METRICS]
    )


def versus_overall(e_fx: DataFrame, p_fx: DataFrame, r_fx: DataFrame) -> DataFrame:
    """(metric, department, value, overall): each department beside its overall KPI.

    ``e_fx``, ``p_fx`` and ``r_fx`` must hold the ``all`` and ``department``
    fact sets. The overall figure is computed over all clean rows, not as a
    mean of department means; it is null when that KPI has no row.
    """
    overall = {
        "avg_mark": exams.overall_avg_mark(e_fx).select(F.col("avg_mark").alias("v")),
        "placement_rate": placements.overall_rate_value(p_fx).select(F.col("rate").alias("v")),
        "avg_package": placements.overall_avg_package(p_fx).select(F.col("avg_package").alias("v")),
        "avg_rating": faculty.overall_avg_rating(r_fx).select(F.col("avg_rating").alias("v")),
    }
    long = department_breakdowns(e_fx, p_fx, r_fx)
    overall_col = F.lit(None).cast("double")
    for metric, kpi in overall.items():
        overall_col = F.when(F.col("metric") == metric, kpi.agg(F.max("v")).scalar()).otherwise(
            overall_col
        )
    return long.select("metric", "department", "value", overall_col.alias("overall"))
