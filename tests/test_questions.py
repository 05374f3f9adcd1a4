"""Question classification and department tagging against plain-Python versions."""

from __future__ import annotations

import re

import pytest

from campus_analytics.plans import jobs
from campus_analytics.plans import questions as Q


def python_classify(text):
    """The intent rules written directly in Python."""
    if text is None or text.strip() == "":
        return []
    low = text.lower()
    m = re.search(r"top\s+([0-9]+)", low)
    reduced = re.sub(r"top\s+[0-9]+", "top", low)
    out = []
    for domain in Q.DOMAINS:
        for it in (i for i in Q.INTENTS if i.domain == domain):
            hit = any(t in reduced for t in it.triggers)
            if it.also:
                hit = hit and any(t in reduced for t in it.also)
            if hit:
                n = None if it.default_n is None else (int(m.group(1)) if m else it.default_n)
                out.append((domain, it.name, n))
                break
    return out


def python_tag(text, names):
    if text is None:
        return None
    upper = text.upper()
    best = None
    for name in names:
        if re.search(r"\b" + re.escape(name) + r"\b", upper):
            if best is None or len(name) > len(best) or (len(name) == len(best) and name < best):
                best = name
    return best


@pytest.fixture(params=["medium", "odd"])
def qdir(request, medium_dir, odd_dir):
    return {"medium": medium_dir, "odd": odd_dir}[request.param]


def test_classify_matches_python(spark, qdir):
    qs = spark.read.parquet(f"{qdir}/questions.parquet").select("question_id", "question")
    got = {}
    for r in Q.classify(qs).collect():
        got.setdefault(r.question_id, []).append((r.domain, r.intent, r.n))
    for r in qs.collect():
        want = python_classify(r.question)
        assert sorted(got.get(r.question_id, [])) == sorted(want), r.question


def test_tags_match_python_regex(spark, qdir):
    qs, known, _ = jobs._question_inputs(spark, qdir)
    names = [r.department for r in known.collect()]
    got = {r.question_id: r.department for r in Q.tag_departments(qs, known).collect()}
    for r in qs.collect():
        assert got[r.question_id] == python_tag(r.question, names), r.question


def test_made_up_tag_cases(spark):
    # Made-up names and questions for the test: names that are words of other
    # names, names ending in symbols, padding and non-ASCII letters.
    names = ["IT", "C++", "CSE", " CSE", "COMPUTER ENGINEERING", "ENGINEERING", "É&TC"]
    texts = ["placement rate for it", "item count", "c++ rate", "c++x", "rate for CSE",
             "computer engineering marks", "é&tc rate", "ÉTUDE", None, "", "cse_1"]
    qs = spark.createDataFrame(list(enumerate(texts)), "question_id long, question string")
    deps = spark.createDataFrame([(n,) for n in names], "department string")
    got = {r.question_id: r.department for r in Q.tag_departments(qs, deps).collect()}
    assert got == {i: python_tag(t, names) for i, t in enumerate(texts)}
    assert got[0] == "IT" and got[1] is None and got[2] is None and got[3] == "C++"
    assert got[4] == " CSE" and got[5] == "COMPUTER ENGINEERING"


def test_long_and_wordless_names(spark):
    """Made-up names: one of 500 characters, some without any letter, and one that looks like a pattern."""
    names = ["X Y " * 125, "&&", "-", "X", "A\\E.B", "R&D", "D"]
    texts = ["x y z", "a&&b", "a && b", "a-b", "a\\e.b", "a.b", "r&d", "r & d", "x y " * 126, "x " * 3000]
    qs = spark.createDataFrame(list(enumerate(texts)), "question_id long, question string")
    deps = spark.createDataFrame([(n,) for n in names], "department string")
    got = {r.question_id: r.department for r in Q.tag_departments(qs, deps).collect()}
    assert got == {i: python_tag(t, names) for i, t in enumerate(texts)}
    assert [got[i] for i in (1, 4, 6)] == ["&&", "A\\E.B", "R&D"]


def test_subjects_keep_the_order_of_unrounded_means(spark):
    """Made-up marks: Zoo has a mean of 80.004 and Art one of 80.001, which round alike."""
    marks = [("Zoo", 80.004), ("Art", 80.001), ("Law", 70.0)]
    clean = jobs.cleaning.clean_exams(spark.createDataFrame(
        [("1", s, str(m), None, "CSE", "mid") for s, m in marks],
        "prn string, subjects string, marks string, date string, department string, exam_type string"))
    exam = jobs.exams.exam_facts(clean, ["all", "department", "subject"])
    none = jobs.placements.placement_facts(jobs.cleaning.clean_placements(spark.createDataFrame(
        [], "placement string, department string, package_lpa string, cgpa string, gender string")))
    reviews = jobs.faculty.review_facts(jobs.cleaning.clean_reviews(spark.createDataFrame([], "review string")))
    asked = spark.createDataFrame([(1, "top 2 subjects")], "question_id long, question string")
    departments = spark.createDataFrame([("CSE",)], "department string")
    src = Q.Sources(exam, none, reviews)
    found = Q.lookup_all(asked, departments, src).orderBy("rank").collect()
    assert [(r["rank"], r.key, r.value) for r in found] == [(1, "Zoo", 80.0), (2, "Art", 80.0)]
    assert Q.answer_all(asked, departments, src).first().answer == "top subjects: Zoo (80.0), Art (80.0)."


def test_repeated_texts_get_identical_answers(spark, medium_dir):
    answers = jobs.answer_questions(spark, medium_dir)
    qs = spark.read.parquet(f"{medium_dir}/questions.parquet")
    joined = qs.join(answers, "question_id")
    per_text = joined.groupBy("question").agg(
        {"answer": "count"}).count()
    distinct_pairs = joined.select("question", "status", "answer").distinct().count()
    assert per_text == distinct_pairs
    assert answers.count() == qs.count()
