"""The report document: every metric of the three sections in one JSON document.

The document is assembled from long-form metric rows by aggregation alone:
per metric, its rows become an ordered array of (rank, key, value) entries;
per section, the metrics become a map; the three sections become one row.
Only small aggregated rows reach the final single-row aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campus_analytics.operators import cleaning, exams, faculty, placements
from campus_analytics.operators.summary import fact_set
from campus_analytics.plans import metric_table as M

SECTIONS = {"exam": "exam_data", "placement": "placement_data", "faculty": "faculty_data"}


def extra_metrics(e_fx: DataFrame, p_fx: DataFrame, r_fx: DataFrame) -> DataFrame:
    """Report metrics beyond the lookup table: pass rate, modes, extremes, CGPA views.

    Only metrics with a bounded number of rows go into the document (KPIs,
    fixed domains, per-department and per-period breakdowns, top-k lists);
    tables that grow with the data, such as marks per subject or counts per
    company, stay tables of their own.
    """
    e_ext = exams.department_extremes(e_fx)
    p_ext = placements.department_extremes(p_fx)
    r_ext = faculty.department_extremes(r_fx)
    gender = placements.gender_placement(p_fx)
    extent = placements.cgpa_extent(p_fx)
    rate = placements.overall_rate(p_fx)
    parts = [
        M._long(exams.pass_rate(e_fx), "exam", "exam_pass_rate", None, "pass_pct"),
        M._long(exams.grade_distribution(e_fx), "exam", "exam_grade_share", "grade", "pct"),
        M._long(exams.modal_grade(e_fx), "exam", "exam_modal_grade", "grade", "n"),
        M._long(e_ext, "exam", "exam_best_department", "best_department", "best_avg_mark"),
        M._long(e_ext, "exam", "exam_worst_department", "worst_department", "worst_avg_mark"),
        M._long(rate.select((F.col("n_placed") * 100.0 / F.col("n")).alias("pct")),
                "placement", "placement_overall_rate", None, "pct"),
        M._long(p_ext.filter(F.col("best_rate_department").isNotNull()), "placement",
                "placement_best_rate_department", "best_rate_department", "best_rate"),
        M._long(p_ext.filter(F.col("best_package_department").isNotNull()), "placement",
                "placement_best_package_department", "best_package_department",
                "best_package"),
        M._long(gender, "placement", "gender_placed", "gender", "placed"),
        M._long(gender, "placement", "gender_not_placed", "gender", "not_placed"),
        M._long(extent.select(F.lit("lo").alias("k"), F.col("lo").alias("v")), "placement",
                "cgpa_extent", "k", "v"),
        M._long(extent.select(F.lit("hi").alias("k"), F.col("hi").alias("v")), "placement",
                "cgpa_extent", "k", "v"),
        M._long(faculty.modal_rating(r_fx), "faculty", "modal_rating", "rating_bucket", "n"),
        M._long(r_ext, "faculty", "review_best_department", "best_department",
                "best_avg_rating"),
        M._long(r_ext, "faculty", "review_worst_department", "worst_department",
                "worst_avg_rating"),
    ]
    return M._union(parts)


def report_document(e_fx: DataFrame, p_fx: DataFrame, r_fx: DataFrame, status: DataFrame,
                    more: DataFrame | None = None) -> DataFrame:
    """One row, one ``document`` column: the JSON report with three sections.

    Each section holds ``status`` (metric name to its status, from
    ``quality.validate_all``), ``department_list`` (upper-cased names) and
    ``metrics`` (metric name to its entries ``[{rank, key, value}]``, ordered by
    rank, then key). ``more`` adds metric rows that the fact summaries lack.
    """
    rows = M.metric_table(e_fx, p_fx, r_fx).unionByName(extra_metrics(e_fx, p_fx, r_fx))
    if more is not None:
        rows = rows.unionByName(more)
    per_metric = rows.groupBy("domain", "metric").agg(
        F.array_sort(F.collect_list(F.struct("rank", "key", "value"))).alias("entries")
    )
    metrics = per_metric.groupBy("domain").agg(
        F.map_from_entries(F.collect_list(F.struct("metric", "entries"))).alias("metrics")
    )
    names = M._union([
        fact_set(fx, "department").select(F.lit(domain).alias("domain"), F.upper("key").alias("name"))
        for domain, fx in zip(SECTIONS, (e_fx, p_fx, r_fx), strict=True)
    ]).groupBy("domain").agg(F.array_sort(F.collect_set("name")).alias("department_list"))
    sections = status.groupBy(F.col("dataset").alias("domain")).agg(
        F.map_from_entries(F.collect_list(F.struct("metric", "status"))).alias("status")
    ).join(names, "domain", "left").join(metrics, "domain", "left")
    one = sections.agg(*[
        F.first(F.when(F.col("domain") == domain, F.struct("status", "department_list", "metrics")),
                ignorenulls=True).alias(name)
        for domain, name in SECTIONS.items()
    ])
    return one.select(F.to_json(F.struct(*SECTIONS.values()), {"ignoreNullFields": "false"})
                      .alias("document"))


def metrics_of_raw_tables(exam_raw: DataFrame, placement_raw: DataFrame, faculty_raw: DataFrame) -> DataFrame:
    """Metric rows that need the raw tables: the placement rate of all rows, and the audits.

    Audits list the values to review by rank, and counts of rows under a key of their own.
    """
    types = exams.exam_type_audit(cleaning.clean_exams(exam_raw))
    labels = placements.label_audit(cleaning.clean_placements(placement_raw))
    dropped = faculty.dropped_review_audit(faculty_raw)
    value = F.lit(None).cast("double").alias("value")
    return M._union([
        M._long(placements.rate_all_rows(placement_raw), "placement", "placement_rate_all_rows", "department", "rate"),
        M._long(types.select("exam_type", value, F.row_number().over(Window.orderBy("exam_type")).alias("rank")),
                "exam", "exam_type_audit", "exam_type", "value", "rank"),
        M._long(labels, "placement", "placement_label_audit", None, "n_unmapped"),
        M._long(labels.select(F.posexplode("sample").alias("at", "label")).select("label", value, (F.col("at") + 1).alias("rank")),
                "placement", "placement_label_audit", "label", "value", "rank"),
        M._long(dropped.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("key"), F.col(name).alias("value")) for name in ("n_rows", "n_dropped")]))),
            "faculty", "dropped_review_audit", "key", "value"),
    ])


def write_document(document: DataFrame, path: str) -> str:
    """Write the one-row document as a single JSON text file under ``path``."""
    document.coalesce(1).write.mode("overwrite").text(path)
    return path
