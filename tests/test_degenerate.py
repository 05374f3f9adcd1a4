"""Empty and one-sided inputs: each metric gives the documented empty shape."""

from __future__ import annotations

from campus_analytics.operators import cleaning, exams, faculty, placements

EXAM_SCHEMA = ("prn string, subjects string, marks string, date string, department string, "
               "exam_type string")
PLACEMENT_SCHEMA = ("placement string, department string, cgpa string, package_lpa string, "
                    "gender string, company string, skills string")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_empty_exam_table(spark):
    raw = spark.createDataFrame([], EXAM_SCHEMA)
    fx = exams.exam_facts(cleaning.clean_exams(raw))
    assert rows(exams.overall_avg_mark(fx)) == []
    assert rows(exams.pass_rate(fx)) == [(0, 0, None)]
    assert sorted(rows(exams.grade_distribution(fx).select("grade", "n", "pct"))) == sorted(
        [(g, 0, 0.0) for g in ("A+", "A", "B", "C", "D", "F")])
    assert rows(exams.modal_grade(fx)) == []
    assert sorted(rows(exams.marks_by_exam_type(fx))) == [("External", None), ("Internal", None)]
    assert rows(exams.department_extremes(fx)) == []
    assert rows(exams.top_subjects(fx)) == []
    assert rows(exams.year_trend(fx)) == []
    assert rows(exams.exam_type_audit(cleaning.clean_exams(raw))) == []


def test_single_exam_year_has_no_trend(spark):
    # Made-up rows for the test.
    raw = spark.createDataFrame([("1", "Math", "50", "2023-01-01", "CSE", "mid"),
                                 ("2", "Math", "70", "5/6/2023", "CSE", "final")], EXAM_SCHEMA)
    fx = exams.exam_facts(cleaning.clean_exams(raw))
    assert rows(exams.marks_by_year(fx)) == [(2023, 60.0)]
    assert rows(exams.year_trend(fx)) == []
    assert rows(exams.exam_type_audit(cleaning.clean_exams(raw))) == []


def test_nobody_placed_and_one_gender(spark):
    # Made-up rows for the test.
    raw = spark.createDataFrame([("No", "CSE", "8.0", "0", "M", None, "sql"),
                                 ("pending", "ECE", "7.0", "0", "man", "Acme", "go")],
                                PLACEMENT_SCHEMA)
    clean = cleaning.clean_placements(raw)
    fx = placements.placement_facts(clean)
    assert rows(placements.overall_avg_package(fx)) == [(0.0,)]
    assert rows(placements.overall_rate(fx)) == [(2, 0, "0.0%")]
    assert rows(placements.package_by_department(fx)) == []
    assert rows(placements.company_counts(fx)) == [] and rows(placements.skill_counts(fx)) == []
    assert rows(placements.cgpa_extent(fx)) == []
    assert rows(placements.gender_placement(fx)) == []
    assert rows(placements.department_extremes(fx)) == [("CSE", 0.0, None, None)]
    assert rows(placements.label_audit(clean)) == [(1, ["pending"])]


def test_empty_placement_table(spark):
    raw = spark.createDataFrame([], PLACEMENT_SCHEMA)
    clean = cleaning.clean_placements(raw)
    fx = placements.placement_facts(clean)
    assert rows(placements.overall_rate(fx)) == []
    assert rows(placements.overall_avg_package(fx)) == []
    assert sorted(rows(placements.cgpa_distribution(fx))) == [
        ("7-8", 2, 0), ("8-9", 3, 0), ("9+", 4, 0), ("< 7", 1, 0)]
    assert rows(placements.department_extremes(fx)) == []
    assert rows(placements.label_audit(clean)) == [(0, [])]


def test_review_table_with_only_ratings(spark):
    raw = spark.createDataFrame([("4",), ("2.5",), ("x",)], "review string")
    fx = faculty.review_facts(cleaning.clean_reviews(raw))
    assert rows(faculty.overall_avg_rating(fx)) == [(3.25,)]
    assert sorted(rows(faculty.rating_distribution(fx))) == [(1, 0), (2, 1), (3, 0), (4, 1), (5, 0)]
    assert rows(faculty.modal_rating(fx)) == [(2, 1)]
    for metric in (faculty.rating_by_department, faculty.rating_by_semester,
                   faculty.rating_by_study_year, faculty.top_faculty, faculty.top_courses,
                   faculty.study_year_trend, faculty.department_extremes):
        assert rows(metric(fx)) == []


def test_study_years_without_numbers_group_by_text(spark):
    # Made-up rows for the test.
    raw = spark.createDataFrame([("4", "FE"), ("2", "FE"), ("5", "SE"), ("3", "")],
                                "review string, student_year string")
    fx = faculty.review_facts(cleaning.clean_reviews(raw))
    assert sorted(rows(faculty.rating_by_study_year(fx))) == [("FE", 3.0), ("SE", 5.0)]
    assert rows(faculty.study_year_trend(fx)) == [(1, "FE", 3.0), (2, "SE", 5.0)]
