"""Long-form fact summaries: many group-bys over one table in a single pass.

A report needs a dozen breakdowns of the same clean table (per department,
per grade, per year, ...). Running one ``groupBy`` per breakdown would scan
the table a dozen times. Instead every row is expanded into one entry per
requested *fact set* (its key for that breakdown), and a single
``groupBy(set, key)`` computes all additive measures at once. The partial
aggregation runs map-side, so even a key holding a third of all rows
collapses to one row per task before the shuffle, and the shuffled data is
one row per (set, key) per task.

Every metric is then read off the small summary. Because the measures are
sums and counts, summaries of disjoint row sets add up, which is what the
incremental refresh job relies on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FactSet:
    """One breakdown: its name, its key per row, and which rows take part.

    ``key`` is a scalar column, or an array column when ``multi`` is set (one
    entry per element, as for skill tokens). ``where`` limits the rows;
    rows whose key is null are left out of keyed sets. A set whose ``key``
    is ``None`` is the whole-table total.
    """

    name: str
    key: Column | None = None
    where: Column | None = None
    multi: bool = False


def _entries(fs: FactSet) -> Column:
    """Array of (set, key) structs contributed by one row to one fact set."""
    if fs.multi:
        arr = F.transform(
            fs.key, lambda k: F.struct(F.lit(fs.name).alias("set"), k.cast("string").alias("key"))
        )
        cond = fs.where
        return arr if cond is None else F.when(cond, arr).otherwise(F.array())
    key = F.lit(None).cast("string") if fs.key is None else fs.key.cast("string")
    entry = F.struct(F.lit(fs.name).alias("set"), key.alias("key"))
    cond = F.lit(True) if fs.key is None else fs.key.isNotNull()
    if fs.where is not None:
        cond = cond & fs.where
    return F.when(cond, F.array(entry)).otherwise(F.array())


def facts(df: DataFrame, sets: list[FactSet], measures: dict[str, Column]) -> DataFrame:
    """Summary rows (set, key, <measures>) for every requested fact set.

    ``measures`` maps an output name to an aggregate expression over the
    rows of ``df`` (``count``, ``sum``, ``min``, ``max``); they are evaluated
    per (set, key) group.
    """
    aggs = [expr.alias(name) for name, expr in measures.items()]
    if len(sets) == 1 and not sets[0].multi:
        fs = sets[0]
        rows = df if fs.where is None else df.filter(fs.where)
        if fs.key is None:
            # A keyed group-by on a constant gives no row for empty input,
            # unlike a global aggregate.
            return (
                rows.groupBy(F.lit(fs.name).alias("set"), F.lit(None).cast("string").alias("key"))
                .agg(*aggs)
            )
        key = fs.key.cast("string")
        return (
            rows.filter(key.isNotNull())
            .groupBy(F.lit(fs.name).alias("set"), key.alias("key"))
            .agg(*aggs)
        )
    entries = F.concat(*[_entries(fs) for fs in sets])
    expanded = df.select(F.explode(entries).alias("_fact"), "*")
    return expanded.groupBy(
        F.col("_fact.set").alias("set"), F.col("_fact.key").alias("key")
    ).agg(*aggs)


def fact_set(summary: DataFrame, name: str) -> DataFrame:
    """Rows of one fact set."""
    return summary.filter(F.col("set") == name)
