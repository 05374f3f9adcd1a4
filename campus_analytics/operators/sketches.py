"""Approximate heavy hitters with a deterministic error bound.

:func:`approx_top_tokens` keeps a Misra-Gries summary of at most ``k``
counters per task and merges the summaries with one small shuffle: each task
sends at most ``k`` rows instead of every distinct token it saw. For every
token the summary's lower bound ``l`` satisfies ``l <= c <= l + E``, where
``c`` is the exact count and ``E`` the sum of all decrements, which is at
most ``T / (k + 1)`` for ``T`` tokens in total (the summaries are mergeable:
Agarwal et al., "Mergeable Summaries", PODS 2012). Reporting ``l + E``
therefore overestimates by at most ``T / (k + 1)``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campus_analytics.operators.ranking import top_k
from campus_analytics.sources.tables import materialize

SUMMARY_SCHEMA = "token string, lower long, err long, total long"


def misra_gries(k: int, buffer: int = 4):
    """A ``mapInPandas`` function: one summary per task over a ``token`` column.

    Everything the tasks run is defined in this closure, so it travels to the
    Python workers by value.
    """

    def _prune(summary: pd.Series, k: int) -> tuple[pd.Series, int]:
        """Keep the ``k`` largest counters minus the (k+1)-th largest; return the decrement."""
        if len(summary) <= k:
            return summary, 0
        ordered = summary.sort_values(ascending=False, kind="stable")
        m = int(ordered.iloc[k])
        return (ordered.iloc[:k] - m), m

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        err = 0
        total = 0
        for batch in batches:
            counts = batch["token"].dropna().value_counts()
            total += int(counts.sum())
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > buffer * k:
                summary, m = _prune(summary, k)
                err += m
        summary, m = _prune(summary, k)
        err += m
        rows = pd.DataFrame({"token": summary.index.astype(object), "lower": summary.values,
                             "err": 0, "total": 0})
        tail = pd.DataFrame({"token": [None], "lower": [0], "err": [err], "total": [total]})
        yield pd.concat([rows, tail], ignore_index=True).astype(
            {"lower": "int64", "err": "int64", "total": "int64"})

    return summarise


def approx_top_tokens(tokens: DataFrame, n: int = 10, epsilon: float = 0.001) -> DataFrame:
    """(rank, token, n): the ``n`` most frequent tokens from mergeable summaries.

    ``tokens`` has one row per occurrence in a ``token`` column. Each reported
    count ``n`` lies in ``[c, c + epsilon * T]`` for exact count ``c`` and
    ``T`` occurrences in total.
    """
    k = max(math.ceil(1.0 / epsilon), n)
    # At most k + 1 rows per task; both the counts and their error are read from them.
    summaries = materialize(tokens.select("token").mapInPandas(misra_gries(k), SUMMARY_SCHEMA))
    merged = summaries.groupBy("token").agg(
        F.sum("lower").alias("lower"), F.sum("err").alias("err")
    )
    total_err = merged.filter(F.col("token").isNull()).agg(
        F.coalesce(F.sum("err"), F.lit(0))).scalar()
    counted = merged.filter(F.col("token").isNotNull()).select(
        "token", "lower", (F.col("lower") + total_err).alias("n")
    )
    ranked = top_k(counted, [F.col("lower").desc(), F.col("token").asc()], n)
    return ranked.select("rank", "token", F.col("n").cast("long").alias("n"))
