"""Shared shapes of result: complete domains, top-k, extremes and ordered series."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campus_analytics.functions.expressions import trailing_number
from campus_analytics.sources.tables import materialize


def complete_domain(
    df: DataFrame,
    key: Column,
    labels: Sequence,
    measures: dict[str, Callable[[Column], Column]],
    key_name: str,
    ordinal_name: str | None = "ordinal",
) -> DataFrame:
    """One row per label of a fixed domain, in domain order, zeros included.

    ``measures`` maps an output column to a function that receives the
    condition "row belongs to this label" and returns an aggregate. All
    labels are computed in one global aggregate and unpivoted, so no join is
    needed and the output always has ``len(labels)`` rows.
    """
    aggs = []
    for i, label in enumerate(labels):
        cond = key == F.lit(label)
        for name, fn in measures.items():
            aggs.append(fn(cond).alias(f"{name}__{i}"))
    one = df.agg(*aggs)
    structs = []
    for i, label in enumerate(labels):
        fields = [F.lit(label).alias(key_name)]
        if ordinal_name:
            fields.append(F.lit(i + 1).alias(ordinal_name))
        fields += [F.col(f"{name}__{i}").alias(name) for name in measures]
        structs.append(F.struct(*fields))
    return one.select(F.inline(F.array(*structs)))


def top_k(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k in a ``rank`` column.

    ``orderBy(...).limit(k)`` plans as a top-k per task and one merge of at
    most ``k`` rows per task; only those survivors are numbered.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def best_and_worst(
    df: DataFrame, key: str, value: str, names: tuple[str, str, str, str]
) -> DataFrame:
    """One row with the keys of the highest and lowest value, ties to the smallest key.

    No row when ``df`` is empty.
    """
    best_key, best_val, worst_key, worst_val = names
    k, v = F.col(key), F.col(value)
    present = v.isNotNull()
    out = df.agg(
        F.min_by(F.when(present, k), F.when(present, F.struct(-v, k))).alias(best_key),
        F.max(v).alias(best_val),
        F.min_by(F.when(present, k), F.when(present, F.struct(v, k))).alias(worst_key),
        F.min(v).alias(worst_val),
    )
    return out.filter(F.col(best_key).isNotNull())


def numbered(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number the rows of a small aggregated result 1, 2, ... in ``order``.

    Only for results with few group keys (years); the
    unpartitioned window gathers them in one task.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def number_rows(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """Number the rows of a table of any size 1, 2, ... in ``order``, which must not leave ties.

    A range sort puts the rows in order over many tasks. Each task numbers its
    own rows, and only the row counts per task are summed up in one place.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row"))
    # The ranges come from a sample, so the numbered rows must not be computed twice.
    ranged = materialize(ranged)
    parts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("_part", (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return ranged.join(parts, "_part").withColumn(name, F.col("_row") + F.col("_shift")).drop("_part", "_row", "_shift")


def order_breakdown(df: DataFrame, key: str, value: str, by: str = "value") -> DataFrame:
    """Number a breakdown's rows: by value descending (ties by key) or by key ascending."""
    if by == "value":
        order = [F.col(value).desc_nulls_last(), F.col(key).asc()]
    else:
        order = [F.col(key).asc()]
    return numbered(df, order)


def natural_order(df: DataFrame, key: str, name: str = "ordinal") -> DataFrame:
    """Number rows by the integer that ends their label, unnumbered labels last, then by text.

    'Sem 2' comes before 'Sem 10'; 'Summer' follows all numbered labels.
    """
    rows = number_rows(df, trailing_number(key).asc_nulls_last(), F.col(key).asc(), name=name)
    return rows.withColumn(name, F.col(name).cast("int"))


def whole(df: DataFrame, name: str, agg: Column) -> DataFrame:
    """Add ``agg`` computed over all rows of a small aggregated result.

    An unpartitioned window gathers the rows in one task, so this is only for
    results with few group keys (genders, years); unlike a scalar subquery it does not
    compute ``df`` a second time.
    """
    return df.withColumn(name, agg.over(Window.partitionBy()))


def series_if_enough(df: DataFrame, value: str, minimum: int = 2) -> DataFrame:
    """``df`` when at least ``minimum`` rows have a non-null ``value``, else no rows."""
    counted = whole(df, "_points", F.count(value))
    return counted.filter(F.col("_points") >= minimum).drop("_points")
