"""Names brought together, placement odds and unanswered questions against plain-Python versions."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from campus_analytics.operators import names, odds
from campus_analytics.plans import jobs
from campus_analytics.sources import tables


@pytest.fixture(params=["medium", "odd"])
def data_dir(request, medium_dir, odd_dir):
    return {"medium": medium_dir, "odd": odd_dir}[request.param]


def test_spellings_get_one_name(spark, data_dir):
    got = {(r.kind, r.spelling): (r.n, r.name) for r in jobs.conform_names(spark, data_dir).collect()}
    clean = dict(zip(names.NAME_COLUMNS, jobs._clean_all(spark, data_dir), strict=True))
    counts = Counter()
    for dataset, columns in names.NAME_COLUMNS.items():
        for row in clean[dataset].select(*columns.values()).collect():
            counts.update((kind, row[c]) for kind, c in columns.items() if row[c] and row[c].strip())
    alike = defaultdict(list)
    for (kind, spelling), n in counts.items():
        alike[kind, " ".join(spelling.split()).lower()].append((-n, spelling))
    assert got == {(kind, s): (-n, " ".join(min(group)[1].split())) for (kind, _), group in alike.items() for n, s in group}
    # Every name stays as it is when the written tables are put through again.
    for dataset in clean:
        written = tables.latest_result(spark, f"conformed/{dataset}")
        assert written.columns == clean[dataset].columns and written.count() == clean[dataset].count()
        clean[dataset] = written
    assert names.spellings(clean).where("spelling <> name").isEmpty()


def _odds(rows):
    """Newton's method on all rows; rows hold department, internship, gender, cgpa and placed."""
    columns, found = [np.ones(len(rows)), np.array([r[3] for r in rows])], []
    for k, factor in enumerate(odds.FACTORS):
        counts = Counter(r[k] for r in rows)
        base = min(counts, key=lambda v: (-counts[v], v))
        found.append((factor, base, counts[base], None))
        for level in counts:
            if level != base:
                found.append((factor, level, counts[level], len(columns)))
                columns.append(np.array([r[k] == level for r in rows], float))
    x, y = np.stack(columns, axis=1), np.array([r[4] for r in rows], float)
    ridge, w = np.diag([0.0] + [1.0] * (x.shape[1] - 1)), np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w)
    return {("cgpa", None): (len(rows), np.exp(w[1]))} | {
        (f, level): (n, 1.0 if at is None else np.exp(w[at])) for f, level, n, at in found}


def test_placement_odds(spark, data_dir):
    got = {(r.factor, r.level): (r.n, r.odds_ratio) for r in jobs.placement_odds(spark, data_dir).collect()}
    clean = jobs.clean_placement_table(spark, data_dir).where("cgpa_band is not null")
    label = lambda text: "unknown" if text is None else text.strip().lower()
    expected = _odds([(label(r.department), label(r.internship), r.gender_label, r.cgpa, r.placed) for r in clean.collect()])
    assert set(got) == set(expected)
    for key, (n, ratio) in expected.items():
        assert got[key][0] == n and got[key][1] == pytest.approx(ratio, rel=1e-5), key


def test_no_odds_without_both_outcomes(spark, small_dir):
    clean = jobs.clean_placement_table(spark, small_dir)
    assert odds.placement_odds(clean.where("placed = 1")).count() == odds.placement_odds(clean.limit(0)).count() == 0
    alike = odds.placement_odds(clean.selectExpr("* except (department, internship, gender_label)", "'CSE' department",
                                                 "'no' internship", "'Male' gender_label")).collect()
    assert sorted((r.factor, r.level) for r in alike if r.factor != "cgpa") == [
        ("department", "cse"), ("gender", "Male"), ("internship", "no")]


def test_unanswered_questions(spark, data_dir):
    answers = {r.question_id: r.status for r in jobs.answer_questions(spark, data_dir).collect()}
    expected = {}
    for r in tables.read_table(spark, data_dir, tables.QUESTION_TABLE).collect():
        if r.question is None or not r.question.strip():
            continue
        row = expected.setdefault(" ".join(r.question.split()).lower(), [0, 0, 0, None])
        status = answers[r.question_id]
        row[0] += 1
        row[1] += status == "not_found"
        row[2] += status == "no_match"
        if status != "ok":
            row[3] = max(filter(None, (row[3], r.asked_at)), default=None)
    got = {r.question: list(r)[1:] for r in jobs.unanswered_questions(spark, data_dir).collect()}
    assert got == {q: row for q, row in expected.items() if row[1] + row[2]}
