"""CSV files in storage, header normalisation and ordering helpers."""

from __future__ import annotations

import os
import tempfile

from campus_analytics.operators import cleaning
from campus_analytics.operators.ranking import natural_order, order_breakdown
from campus_analytics.sources import tables as T


def test_normalize_headers_keeps_canonical(spark):
    df = spark.createDataFrame([("a", "b", "c")], ["Dept ", " department", "EXAM_TY"])
    out = cleaning.normalize_headers(df, "exam")
    assert out.columns == ["department", "exam_type"]
    assert tuple(out.first()) == ("b", "c")


def test_ordering_helpers(spark):
    df = spark.createDataFrame([("Sem 10", 1.0), ("Sem 2", 3.0), ("Summer", 2.0), ("sem 4 ", 3.0)],
                               "label string, v double")
    nat = [r.label for r in natural_order(df, "label").orderBy("ordinal").collect()]
    assert nat == ["Sem 2", "Sem 10", "Summer", "sem 4 "]
    by_value = [r.label for r in order_breakdown(df, "label", "v").orderBy("position").collect()]
    assert by_value == ["Sem 2", "sem 4 ", "Summer", "Sem 10"]
    by_key = [r.label for r in order_breakdown(df, "label", "v", by="key").orderBy("position")
              .collect()]
    assert by_key == sorted(nat)
