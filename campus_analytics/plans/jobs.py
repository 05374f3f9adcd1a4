"""Runnable jobs: each reads the raw tables under ``data_dir`` and returns a result.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds one
Parquet table per record set (``exam_results.parquet``, ``placements.parquet``,
``faculty_reviews.parquet``, ``questions.parquet``, ``upload_files.parquet``).
Results are lazy DataFrames; nothing runs until the caller acts on them. Jobs
whose purpose includes writing a table write it under the session's output
folder (see ``sources.tables.output_root``) and return what they wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from campus_analytics.functions import expressions as X
from campus_analytics.operators import (
    cleaning,
    departments,
    exams,
    faculty,
    names,
    odds,
    outcomes,
    placements,
    quality,
    sketches,
)
from campus_analytics.plans import charts, metric_table, questions, report
from campus_analytics.sources import tables as T
from campus_analytics.sources import csv_files, uploads
from campus_analytics.streaming import state


def _exam_facts(spark: SparkSession, data_dir: str, sets) -> DataFrame:
    raw = T.read_table(spark, data_dir, T.EXAM_TABLE)
    return exams.exam_facts(cleaning.clean_exams(raw), sets)


def _placement_facts(spark: SparkSession, data_dir: str, sets) -> DataFrame:
    raw = T.read_table(spark, data_dir, T.PLACEMENT_TABLE)
    return placements.placement_facts(cleaning.clean_placements(raw), sets)


def _review_facts(spark: SparkSession, data_dir: str, sets) -> DataFrame:
    raw = T.read_table(spark, data_dir, T.FACULTY_TABLE)
    return faculty.review_facts(cleaning.clean_reviews(raw), sets)


def clean_exam_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_exams(T.read_table(spark, data_dir, T.EXAM_TABLE))


def clean_placement_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_placements(T.read_table(spark, data_dir, T.PLACEMENT_TABLE))


def clean_review_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_reviews(T.read_table(spark, data_dir, T.FACULTY_TABLE))


# Exams -----------------------------------------------------------------------

def exam_overall_avg_mark(spark, data_dir):
    return exams.overall_avg_mark(_exam_facts(spark, data_dir, ["all"]))


def exam_marks_by_department(spark, data_dir):
    return exams.marks_by_department(_exam_facts(spark, data_dir, ["department"]))


def exam_grade_distribution(spark, data_dir):
    return exams.grade_distribution(_exam_facts(spark, data_dir, ["grade"]))


def exam_marks_by_exam_type(spark, data_dir):
    return exams.marks_by_exam_type(_exam_facts(spark, data_dir, ["category"]))


def exam_marks_by_year(spark, data_dir):
    return exams.marks_by_year(_exam_facts(spark, data_dir, ["year"]))


def exam_pass_rate(spark, data_dir):
    return exams.pass_rate(_exam_facts(spark, data_dir, ["grade"]))


def exam_pass_rate_by_department(spark, data_dir):
    return outcomes.pass_rate_by_department(clean_exam_table(spark, data_dir))


def exam_modal_grade(spark, data_dir):
    return exams.modal_grade(_exam_facts(spark, data_dir, ["grade"]))


def exam_top_subjects(spark, data_dir):
    return exams.top_subjects(_exam_facts(spark, data_dir, ["subject"]))


def exam_marks_by_subject(spark, data_dir):
    return exams.marks_by_subject(_exam_facts(spark, data_dir, ["subject"]))


def exam_department_extremes(spark, data_dir):
    return exams.department_extremes(_exam_facts(spark, data_dir, ["department"]))


def exam_type_audit(spark, data_dir):
    return exams.exam_type_audit(clean_exam_table(spark, data_dir))


def exam_year_trend(spark, data_dir):
    return exams.year_trend(_exam_facts(spark, data_dir, ["year"]))


# Placements ------------------------------------------------------------------

def placement_overall_rate(spark, data_dir):
    return placements.overall_rate(_placement_facts(spark, data_dir, ["all"]))


def placement_overall_avg_package(spark, data_dir):
    return placements.overall_avg_package(_placement_facts(spark, data_dir, ["all"]))


def placement_rate_by_department(spark, data_dir):
    return placements.rate_by_department(_placement_facts(spark, data_dir, ["department"]))


def package_by_department(spark, data_dir):
    return placements.package_by_department(_placement_facts(spark, data_dir, ["department"]))


def cgpa_distribution(spark, data_dir):
    return placements.cgpa_distribution(_placement_facts(spark, data_dir, ["band"]))


def cgpa_by_placement(spark, data_dir):
    return placements.cgpa_by_placement(_placement_facts(spark, data_dir, ["status"]))


def cgpa_extent(spark, data_dir):
    return placements.cgpa_extent(_placement_facts(spark, data_dir, ["all"]))


def cgpa_package_points(spark, data_dir):
    placed = cleaning.placed_only(clean_placement_table(spark, data_dir))
    return placed.select("cgpa", "package_lpa")


def cgpa_package_correlation(spark, data_dir):
    return outcomes.cgpa_package_correlation(clean_placement_table(spark, data_dir))


def placement_odds(spark, data_dir):
    return odds.placement_odds(clean_placement_table(spark, data_dir))


def company_counts(spark, data_dir):
    return placements.company_counts(_placement_facts(spark, data_dir, ["company"]))


def skill_counts(spark, data_dir):
    return placements.skill_counts(_placement_facts(spark, data_dir, ["skill"]))


def top_companies(spark, data_dir):
    return placements.top_companies(_placement_facts(spark, data_dir, ["company"]))


def top_skills(spark, data_dir):
    return placements.top_skills(_placement_facts(spark, data_dir, ["skill"]))


def gender_placement(spark, data_dir):
    return placements.gender_placement(_placement_facts(spark, data_dir, ["gender"]))


def placement_department_extremes(spark, data_dir):
    return placements.department_extremes(_placement_facts(spark, data_dir, ["department"]))


def placement_label_audit(spark, data_dir):
    return placements.label_audit(clean_placement_table(spark, data_dir))


def placement_rate_all_rows(spark, data_dir):
    return placements.rate_all_rows(T.read_table(spark, data_dir, T.PLACEMENT_TABLE))


# Faculty reviews -------------------------------------------------------------

def review_overall_avg_rating(spark, data_dir):
    return faculty.overall_avg_rating(_review_facts(spark, data_dir, ["all"]))


def rating_distribution(spark, data_dir):
    return faculty.rating_distribution(_review_facts(spark, data_dir, ["bucket"]))


def modal_rating(spark, data_dir):
    return faculty.modal_rating(_review_facts(spark, data_dir, ["bucket"]))


def rating_by_department(spark, data_dir):
    return faculty.rating_by_department(_review_facts(spark, data_dir, ["department"]))


def rating_by_semester(spark, data_dir):
    return faculty.rating_by_semester(_review_facts(spark, data_dir, ["semester"]))


def rating_by_study_year(spark, data_dir):
    return faculty.rating_by_study_year(
        T.materialize(_review_facts(spark, data_dir, ["year_number", "year_text"]))
    )


def study_year_trend(spark, data_dir):
    return faculty.study_year_trend(
        T.materialize(_review_facts(spark, data_dir, ["year_number", "year_text"]))
    )


def rating_by_faculty(spark, data_dir):
    return faculty.rating_by_faculty(_review_facts(spark, data_dir, ["faculty"]))


def rating_by_course(spark, data_dir):
    return faculty.rating_by_course(_review_facts(spark, data_dir, ["course"]))


def top_faculty(spark, data_dir):
    return faculty.top_faculty(_review_facts(spark, data_dir, ["faculty"]))


def top_courses(spark, data_dir):
    return faculty.top_courses(_review_facts(spark, data_dir, ["course"]))


def review_department_extremes(spark, data_dir):
    return faculty.department_extremes(_review_facts(spark, data_dir, ["department"]))


def dropped_review_audit(spark, data_dir):
    return faculty.dropped_review_audit(T.read_table(spark, data_dir, T.FACULTY_TABLE))


# Cross-table views -----------------------------------------------------------

def _all_facts(spark, data_dir, exam_sets=exams.ALL_SETS, placement_sets=placements.ALL_SETS,
               review_sets=faculty.ALL_SETS):
    """The three fact summaries, computed once (one scan per table) and shared."""
    return _shared_facts(
        _exam_facts(spark, data_dir, exam_sets),
        _placement_facts(spark, data_dir, placement_sets),
        _review_facts(spark, data_dir, review_sets),
    )


def _shared_facts(e_fx, p_fx, r_fx):
    """Materialise the three summaries together and split them again."""
    return state.split(T.materialize(state.combine(e_fx, p_fx, r_fx)))


def _clean_all(spark, data_dir):
    return (
        clean_exam_table(spark, data_dir),
        clean_placement_table(spark, data_dir),
        clean_review_table(spark, data_dir),
    )


def department_list(spark, data_dir):
    return departments.department_list(*_clean_all(spark, data_dir))


def known_departments(spark, data_dir):
    return departments.known_departments(*_clean_all(spark, data_dir))


def student_outcomes(spark, data_dir):
    return outcomes.student_outcomes(clean_exam_table(spark, data_dir), clean_placement_table(spark, data_dir))


def department_scorecard(spark, data_dir):
    return departments.scorecard(*_all_facts(spark, data_dir, ["department"], ["department"],
                                             ["department"]))


def department_vs_overall(spark, data_dir):
    sets = ["all", "department"]
    return departments.versus_overall(*_all_facts(spark, data_dir, sets, sets, sets))


def exam_highlights(spark, data_dir):
    fx = T.materialize(_exam_facts(spark, data_dir, exams.ALL_SETS))
    return metric_table.exam_highlights(fx)


def placement_highlights(spark, data_dir):
    fx = T.materialize(_placement_facts(spark, data_dir, placements.ALL_SETS))
    return metric_table.placement_highlights(fx)


def faculty_highlights(spark, data_dir):
    fx = T.materialize(_review_facts(spark, data_dir, faculty.ALL_SETS))
    return metric_table.faculty_highlights(fx)


def metric_long_table(spark, data_dir):
    """The metric table, computed but not written."""
    return metric_table.metric_table(*_all_facts(spark, data_dir))


def build_metric_table(spark, data_dir):
    """Compute the metric table, write it and return it; it is then the latest ``metric_table``."""
    return T.write_result(spark, metric_long_table(spark, data_dir), "metric_table")


def dashboard_charts(spark, data_dir):
    return charts.dashboard_charts(*_all_facts(spark, data_dir))


# Questions -------------------------------------------------------------------

def _question_inputs(spark, data_dir):
    """Questions, known departments and the fact summaries that answers read.

    The summaries are computed in one scan per table and materialised; the
    known departments are read off their department sets.
    """
    qs = T.read_table(spark, data_dir, T.QUESTION_TABLE).select("question_id", "question", "asked_at")
    e, p, r = _clean_all(spark, data_dir)
    src = questions.Sources(*_shared_facts(
        exams.exam_facts(e, ["all", "department", "subject"]),
        placements.placement_facts(p, ["all", "department", "company", "skill"]),
        faculty.review_facts(r, ["all", "department", "faculty", "course"]),
    ))
    known = departments.known_from_facts(src.exam, src.placement, src.faculty)
    return qs, known, src


def classify_questions(spark, data_dir):
    qs = T.read_table(spark, data_dir, T.QUESTION_TABLE)
    return questions.classify(qs.select("question_id", "question"))


def tag_question_departments(spark, data_dir):
    qs = T.read_table(spark, data_dir, T.QUESTION_TABLE).select("question_id", "question")
    return questions.tag_departments(qs, known_departments(spark, data_dir))


def lookup_question_metrics(spark, data_dir):
    qs, known, src = _question_inputs(spark, data_dir)
    return questions.lookup_all(qs, known, src)


def answer_questions(spark, data_dir):
    """Answer every question and write the answers table; returns what was written."""
    qs, known, src = _question_inputs(spark, data_dir)
    answers = questions.answer_all(qs, known, src)
    return T.write_result(spark, answers, "answers")


def unanswered_questions(spark, data_dir):
    """The question texts that got no answer, with how often and when last they were asked."""
    return questions.unanswered(*_question_inputs(spark, data_dir))


# Loading, uploads and quality --------------------------------------------------

def _load(spark, data_dir, table, dataset, clean, name):
    raw = T.read_table(spark, data_dir, table)
    # The write itself counts the rows, so the raw table is scanned once.
    seen = Observation()
    written = T.write_result(spark, clean(raw.observe(seen, *cleaning.drop_measures(dataset))), f"clean/{name}")
    counts = spark.createDataFrame([(dataset, seen.get["n_rows"], seen.get["n_dropped"])],
                                   "dataset string, n_rows long, n_dropped long")
    T.write_result(spark, counts.coalesce(1), f"clean/{name}_load_report")
    return written


def load_exam_results(spark, data_dir):
    """Write the clean exam table (and its drop report); return the written table."""
    return _load(spark, data_dir, T.EXAM_TABLE, "exam", cleaning.clean_exams, "exam_results")


def load_placements(spark, data_dir):
    """Write the clean placement table (and its drop report); return the written table."""
    return _load(spark, data_dir, T.PLACEMENT_TABLE, "placement", cleaning.clean_placements,
                 "placements")


def load_faculty_reviews(spark, data_dir):
    """Write the clean review table (and its drop report); return the written table."""
    return _load(spark, data_dir, T.FACULTY_TABLE, "faculty", cleaning.clean_reviews,
                 "faculty_reviews")


def conform_names(spark, data_dir):
    """Write the clean tables with one name for all spellings; return the spellings and their names."""
    clean = dict(zip(names.NAME_COLUMNS, _clean_all(spark, data_dir), strict=True))
    found = T.write_result(spark, names.spellings(clean), "names")
    for dataset, table in clean.items():
        T.write_result(spark, names.with_names(table, dataset, found), f"conformed/{dataset}")
    return found


def upload_load_status(spark, data_dir):
    return uploads.load_status(T.read_table(spark, data_dir, T.UPLOAD_TABLE))


def conform_uploads(spark, data_dir):
    """Conform readable uploaded files, write the records per dataset and return them."""
    conformed = uploads.conform(T.read_table(spark, data_dir, T.UPLOAD_TABLE))
    return T.write_result(spark, conformed, "conformed_uploads", partition_by=["dataset"]).select(
        "file_name", "dataset", "row_no", "fields"
    )


def _metrics_of_records(records: dict[str, DataFrame]) -> DataFrame:
    """The metric table over raw record tables, given by dataset."""
    return metric_table.metric_table(*_shared_facts(
        exams.exam_facts(cleaning.clean_exams(records["exam"]), exams.ALL_SETS),
        placements.placement_facts(cleaning.clean_placements(records["placement"]), placements.ALL_SETS),
        faculty.review_facts(cleaning.clean_reviews(records["faculty"]), faculty.ALL_SETS),
    ))


def build_metrics_from_uploads(spark, data_dir):
    """Turn the usable uploaded files into the metric table; write it and return it.

    Files are parsed once. Every other file is listed with its status in the
    result ``uploads_set_aside``.
    """
    parsed = uploads.parse_files(T.read_table(spark, data_dir, T.UPLOAD_TABLE))
    parsed = T.write_result(spark, parsed.withColumn("status", uploads.status_of()), "parsed_uploads",
                            partition_by=["status", "dataset"])
    aside = parsed.filter(F.col("status") != "ok").select("file_name", "dataset", "status")
    T.write_result(spark, aside, "uploads_set_aside")
    records = uploads.records_of(parsed.filter(F.col("status") == "ok"))
    tables = {dataset: uploads.records_table(records, dataset, columns)
              for dataset, columns in csv_files.DATASET_COLUMNS.items()}
    return T.write_result(spark, _metrics_of_records(tables), "uploads_metric_table")


def build_metrics_from_files(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Turn the CSV files in storage into the metric table; write it and return it.

    ``folders`` names the folder of each dataset: exam, placement and faculty.
    Files may be of any size and are read in splits. Those that cannot be used are
    set aside whole and listed with their status in the result ``files_set_aside``.
    """
    work = T.fresh_output_dir(spark, "csv-work")
    found = {dataset: csv_files.read_files(spark, folders[dataset], dataset, f"{work}/{dataset}")
             for dataset in csv_files.DATASET_COLUMNS}
    status = reduce(DataFrame.unionByName, [files.status for files in found.values()])
    T.write_result(spark, status.where("status <> 'ok'").select("file_name", "dataset", "status"), "files_set_aside")
    metrics = T.write_result(spark, _metrics_of_records({d: files.records for d, files in found.items()}),
                             "files_metric_table")
    T.remove_folder(spark, work)
    return metrics


def load_shape_report(spark, data_dir):
    return quality.shape_report(*T.read_records(spark, data_dir))


def repeated_row_audit(spark, data_dir):
    e, p, r = T.read_records(spark, data_dir)
    return quality.repeated_rows(e, T.EXAM_TABLE).unionByName(
        quality.repeated_rows(p, T.PLACEMENT_TABLE)).unionByName(
        quality.repeated_rows(r, T.FACULTY_TABLE))


def validate_sections(spark, data_dir):
    return quality.validate_all(*T.read_records(spark, data_dir))


def build_report_document(spark, data_dir):
    """Compute the JSON report, write it as one text file and return it."""
    records = T.read_records(spark, data_dir)
    facts = _all_facts(spark, data_dir)
    doc = report.report_document(*facts, status=quality.validate_all(*records, facts),
                                 more=report.metrics_of_raw_tables(*records))
    path = T.fresh_output_dir(spark, "report")
    report.write_document(doc, path)
    return spark.read.text(path).withColumnRenamed("value", "document")


def approx_top_skills(spark, data_dir):
    placed = cleaning.placed_only(clean_placement_table(spark, data_dir))
    tokens = placed.select(F.explode(X.split_skills("skills")).alias("token"))
    return sketches.approx_top_tokens(tokens, 10, 0.001).select(
        "rank", F.col("token").alias("skill"), "n")
