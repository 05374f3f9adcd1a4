"""Approximate top skills: every reported count within the stated bound."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from campus_analytics.operators import sketches
from campus_analytics.plans import jobs


def check_bounds(result, exact, eps=0.001, n=10):
    total = sum(exact.values())
    assert len(result) == min(n, len(exact))
    ordered = sorted(exact.values(), reverse=True)
    tenth = ordered[min(n, len(ordered)) - 1]
    listed = {skill for _, skill, _ in result}
    for _, skill, reported in result:
        assert exact[skill] <= reported <= exact[skill] + eps * total
        assert exact[skill] >= tenth - 2 * eps * total
    for skill, c in exact.items():
        if c > tenth + 2 * eps * total:
            assert skill in listed
    ranks = [r for r, _, _ in result]
    assert ranks == sorted(ranks) and ranks == list(range(1, len(ranks) + 1))


def test_approx_top_skills_on_tables(spark, medium_dir, odd_dir):
    for d in (medium_dir, odd_dir):
        got = sorted(tuple(r) for r in jobs.approx_top_skills(spark, d).collect())
        exact = {r.skill: r.n for r in jobs.skill_counts(spark, d).collect()}
        check_bounds(got, exact)


def test_summaries_prune_and_stay_within_bound(spark):
    # Made-up tokens for the test: a long tail of rare tokens and a few hot
    # ones, spread over many tasks so that every summary has to prune.
    rows = [(f"t{i % 5000}",) for i in range(60000)] + [("hot",)] * 20000 + [("warm",)] * 5000
    df = spark.createDataFrame(rows, "token string").repartition(16)
    exact = Counter(r[0] for r in rows)
    got = [tuple(r) for r in sketches.approx_top_tokens(df, n=10, epsilon=0.01).collect()]
    check_bounds(got, exact, eps=0.01)
    assert got[0][1] == "hot" and got[1][1] == "warm"


def test_nulls_are_not_tokens(spark):
    df = spark.createDataFrame([("a",), (None,), ("a",), ("b",)], "token string")
    got = {r.token: r.n for r in sketches.approx_top_tokens(df).collect()}
    assert got == {"a": 2, "b": 1}
    assert df.filter(F.col("token").isNull()).count() == 1
