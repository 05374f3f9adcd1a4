"""Exact and near copies against plain-Python versions on small made-up texts."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from campus_analytics.llm import exact_dedup, near_dedup
from campus_analytics.llm.components import connected_components
from campus_analytics.llm.tables import stored

DOCS = "doc_id long, text string, kept string, digest string"


def _frame(spark, rows):
    """Documents with further columns whose names clash with those of the operators."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCS)


ROWS = [(1, "one text"), (2, "one text"), (3, None), (4, ""), (5, "other"), (5, "other"), (6, "one  text"), (7, "ab " * 90_000)]


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.length(text).cast("string")])
def test_exact_copies(spark, digest):
    """A digest that different texts share must not change the result."""
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept)
           for r in exact_dedup.find_copies(_frame(spark, ROWS), digest).collect()}
    groups = {}
    for i, t in set(ROWS):
        groups.setdefault(t or "", set()).add(i)
    assert got == {(i, max(g), len(g), i == max(g)) for g in groups.values() for i in g}


def test_later_batches_continue_the_state(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    for rows in ([(1, "a"), (2, "b")], [(9, "a"), (4, "c")], [(1, "a"), (2, "b"), (2, "b")]):
        exact_dedup.arrivals(_frame(spark, rows)).coalesce(1).write.mode("append").parquet(landing)
        last = exact_dedup.update_state(spark, landing, state)
    sizes = {r.digest: (r.keep_id, r.group_size) for r in last.collect()}
    assert sizes == {hashlib.sha256(t.encode()).hexdigest(): x
                     for t, x in {"a": (9, 2), "b": (2, 1), "c": (4, 1)}.items()}


def test_one_row_per_text_stays(spark):
    docs = _frame(spark, ROWS)
    left = exact_dedup.without_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [2, 4, 5, 6, 7]
    clashing = docs.selectExpr("*", "monotonically_increasing_id() kept_id", "1 id", "2 doc")
    assert sorted(r.doc_id for r in exact_dedup.without_copies(clashing).collect()) == [2, 4, 5, 6, 7]


def test_many_copies_are_compared_in_parts(spark, monkeypatch):
    """Texts of equal length share a digest here, so half of the copies differ from the kept text."""
    monkeypatch.setattr(exact_dedup, "COPIES_A_PART", 7)
    rows = [(i, "same" if i % 2 else "text") for i in range(100)] + [(None, "same")]
    got = {(r.doc_id, r.keep_id, r.group_size) for r in exact_dedup.find_copies(
        _frame(spark, rows), lambda text: F.length(text).cast("string")).collect()}
    assert got == {(i, 99 if t == "same" else 98, 51 if t == "same" else 50) for i, t in rows}


def test_texts_without_a_copy_are_dropped_before_the_shuffle(spark, tmp_path):
    rows = [(i, f"text {i}") for i in range(500)] + [(None, "text 7"), (None, None), (900, ""), (900, "")]
    docs = stored(_frame(spark, rows), str(tmp_path / "docs"))
    judged = stored(exact_dedup.arrivals(docs).selectExpr(
        "doc_id", "digest", "doc_id keep_id", "count(*) over (partition by digest) group_size"), str(tmp_path / "judged"))
    hits = judged.where("group_size > 1")
    settings = exact_dedup.filter_settings(hits.count()) | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with exact_dedup._settings(spark, settings):
        copies = exact_dedup.copies_with_texts(docs, hits)
        plan = copies._jdf.queryExecution().executedPlan().toString()
        got = sorted((r.doc_id or 0, r.text) for r in copies.collect())
    assert "might_contain" in plan[plan.index("Exchange hashpartitioning"):plan.index("FileScan")]
    assert got == [(0, ""), (0, "text 7"), (7, "text 7"), (900, ""), (900, "")]


def _brute_force(rows):
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    return {(i, len(s), label[i], label[i] == i) for i, s in sets.items()}


def test_near_copies(spark):
    rng = random.Random(3)
    rows = [(900, None), (901, ""), (902, "three short words"), (903, "Three short WORDS"), (904, "word " * 50_000)]
    for base in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice((8, 60, 300)))]
        for copy in range(12):
            changed = list(words)
            for _ in range(rng.choice((0, 1, len(words) // 40))):
                changed[rng.randrange(len(words))] = "new"
            rows.append((base * 20 + copy, " ".join(changed)))
    got = {tuple(r) for r in near_dedup.find_near_copies(_frame(spark, rows)).collect()}
    assert got == _brute_force(rows)
    left = near_dedup.without_near_copies(_frame(spark, rows))
    assert {r.doc_id for r in left.collect()} == {r[0] for r in got if r[3]}


@pytest.mark.parametrize("compared", [100, 4000])
def test_near_copies_among_texts_of_one_template(spark, monkeypatch, compared):
    """All made-up letters have a similarity of 0.73, but every twentieth and the next one have 0.775."""
    monkeypatch.setattr(near_dedup, "BAND_PART", compared)
    template = " ".join(f"t{k}" for k in range(304))
    rows = []
    for i in range(800):
        pair = i - 1 if i % 20 == 1 else i
        rows.append((i * 7919 % 100_003, " ".join([template, *(f"p{pair}-{k}" for k in range(10)), *(f"u{i}-{k}" for k in range(45))])))
    ids = [i for i, _ in rows]
    expected = {i: i for i in ids}
    for one, other in zip(ids[::20], ids[1::20], strict=True):
        expected[one] = expected[other] = min(one, other)
    sets = [near_dedup.shingles(text) for _, text in rows]
    for i in range(60):
        for j in range(i + 1, 60):
            both = len(set(sets[i].tolist()) & set(sets[j].tolist()))
            assert (both >= 0.75 * (len(sets[i]) + len(sets[j]) - both)) == (expected[ids[i]] == expected[ids[j]])
    got = {r.doc_id: r.component_id for r in near_dedup.find_near_copies(_frame(spark, rows)).collect()}
    assert got == expected


def test_empty_tables(spark):
    none = _frame(spark, [])
    assert exact_dedup.find_copies(none).count() == 0
    assert near_dedup.find_near_copies(none).count() == 0


def test_components_of_a_long_chain(spark, tmp_path):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100)], "a long, b long")
    got = {r.doc_id: r.component for r in connected_components(links, str(tmp_path / "c")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}
