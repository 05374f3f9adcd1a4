"""Physical plans: no Python in the metric plans, pruned scans, one scan per table."""

from __future__ import annotations

from campus_analytics.functions import expressions as X
from campus_analytics.plans import jobs

METRIC_JOBS = (
    "exam_overall_avg_mark", "exam_grade_distribution", "exam_top_subjects",
    "placement_rate_by_department", "top_skills", "gender_placement",
    "rating_by_semester", "rating_by_study_year", "department_scorecard",
    "metric_long_table", "tag_question_departments", "upload_load_status",
)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_metric_plans(spark, small_dir):
    for name in METRIC_JOBS:
        plan = plan_of(getattr(jobs, name)(spark, small_dir))
        for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert node not in plan, (name, node)


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_of(jobs.exam_overall_avg_mark(spark, small_dir))
    assert "ReadSchema: struct<marks:string>" in plan


def test_metric_table_scans_each_table_once(spark, small_dir):
    # The fact summaries are computed once, in one scan per table, and every
    # branch of the union reads the materialised summary, not the raw tables.
    df = jobs.metric_long_table(spark, small_dir)
    plan = plan_of(df)
    assert "FileScan parquet" not in plan
    assert plan.count("ExistingRDD") >= 3


def test_label_audit_scans_once(spark, small_dir):
    # The counts per label are computed first and read twice.
    plan = plan_of(jobs.placement_label_audit(spark, small_dir))
    assert "FileScan parquet" not in plan


def test_tagging_summarises_no_metric(spark, small_dir):
    plan = plan_of(jobs.tag_question_departments(spark, small_dir))
    for column in ("marks", "company", "skills", "course_taught"):
        assert f"sum({column}" not in plan
    assert "ReadSchema: struct<marks:string,department:string>" in plan


def test_no_nested_loop_or_cartesian_joins(spark, small_dir):
    from campus_analytics.operators import quality
    from campus_analytics.plans import report
    from campus_analytics.sources import tables as T

    doc = report.report_document(*jobs._all_facts(spark, small_dir),
                                 status=quality.validate_all(*T.read_records(spark, small_dir)))
    frames = [doc] + [getattr(jobs, name)(spark, small_dir) for name in METRIC_JOBS]
    frames.append(jobs.lookup_question_metrics(spark, small_dir))
    for df in frames:
        plan = plan_of(df)
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_null_markers_are_looked_up_in_a_set(spark, small_dir):
    # Comparing every cell with one marker after another costs more than the rest of the cleaning.
    for clean in (jobs.clean_exam_table, jobs.clean_placement_table, jobs.clean_review_table):
        plan = plan_of(clean(spark, small_dir))
        assert "INSET" in plan and "array_contains" not in plan


def test_null_markers_are_compared_exactly(spark):
    texts = [None, "", " ", "NA", "na", "NA ", "N/A", "#N/A N/A", "1.#IND", "it's", "a\\b", "NAN", *X.NULL_TOKENS]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(X.null_tokens("t"), X.in_list("t", ("it's", "a\\b", "na"))).collect()
    assert [tuple(r) for r in got] == [
        (None if t in X.NULL_TOKENS else t, None if t is None else t in ("it's", "a\\b", "na")) for t in texts]
