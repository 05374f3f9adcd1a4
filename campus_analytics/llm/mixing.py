"""Mixing the sources of a corpus to target weights by entropy balancing.

Every document gets a rate, the expected number of its copies in the mix. Among
all rates that meet the token targets, entropy balancing takes those closest to
one. Their dual problem is convex, with one multiplier per constraint: a rate is
the exponential tilt ``cap * e^s / (cap - 1 + e^s)`` of one, where s is the sum
of the multipliers that apply to the document. It lies between 0 and ``cap``.
Newton steps find the multipliers; sums and curvatures come from grouped token
counts. Rates then become whole copies so that each source's tokens stay close
to its target.

Defined results for odd input: a null text has size 0 and is never taken; a null
source is a source of its own, last in order; repeated rows are rounded
independently; an empty table gives an empty result; further columns are kept by
``mixed_documents`` and ignored elsewhere.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from campus_analytics.llm.tables import documents, run_folder, stored
from campus_analytics.operators.ranking import number_rows

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)  # of the sources in order, repeating
VOLUME = 1.5               # tokens of the mix, as a share of all tokens
CAP = 2                    # most copies of a document

TOLERANCE = 1e-6           # distance from a target, as a share of it
STEPS = 6                  # Newton steps between two looks at the distance
SALTS = 1024               # parts that equal documents are dealt over


def text_size(text: Column) -> Column:
    """Words of a text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: Sequence[float] = WEIGHTS, volume: float = VOLUME,
                   cap: int = CAP) -> DataFrame:
    """Add ``target`` to rows of source and source_size.

    The weights share ``volume`` times all tokens. No target is above ``cap``
    times its source; what exceeds that is shared again by weight.
    """
    ordered = number_rows(totals, F.col("source").asc_nulls_last())
    place = (F.col("position") - 1) % len(weights)
    ordered = ordered.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")))
    most = cap * F.col("source_size").cast("double")
    everything, all_weights = ordered.agg(F.sum("source_size"), F.sum("weight")).first()
    wanted = volume * (everything or 0)
    level, n_full = wanted / (all_weights or 1.0), -1
    while True:
        full = F.col("weight") * level >= most
        n, taken, free = ordered.agg(
            F.count_if(full), F.sum(F.when(full, most).otherwise(0.0)),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if n == n_full or not free:
            break
        level, n_full = (wanted - taken) / free, n
    return ordered.withColumn("target", F.least(most, F.col("weight") * level)).drop("position", "weight")


def _rate(tilt: Column, cap: int) -> Column:
    return cap / (1 + (cap - 1) * F.exp(-tilt))


def balance(cells: DataFrame, constraints: dict[str, str], cap: int = CAP) -> DataFrame:
    """Add ``rate`` to ``cells`` so that every constraint's tokens meet their target.

    ``cells`` has a row per combination of the constrained columns, with its
    tokens in ``size``. ``constraints`` maps each constrained column to the
    column that holds the target of its value. Constraints on one column do not
    overlap, so their part of the Hessian is diagonal and a step for all of them
    is one window sum; several columns take turns.
    """
    folder = run_folder(cells.sparkSession, "entropy-balancing")
    state, last = cells.withColumn("tilt", F.lit(0.0)), math.inf
    for attempt in range(50):
        for _ in range(STEPS):
            for column, target in constraints.items():
                group = Window.partitionBy(column)
                rate = _rate(F.col("tilt"), cap)
                gap = F.col(target) - F.sum(F.col("size") * rate).over(group)
                slope = F.sum(F.col("size") * rate * (1 - rate / cap)).over(group)
                step = F.when(slope > 1e-9 * F.col(target), gap / slope).otherwise(0.0)
                state = state.withColumn("tilt", F.col("tilt") + F.greatest(F.lit(-4.0), F.least(F.lit(4.0), step)))
        state = stored(state, f"{folder}/step-{attempt}")
        gaps = []
        for column, target in constraints.items():
            sums = state.groupBy(column).agg(F.sum(F.col("size") * _rate(F.col("tilt"), cap)).alias("got"),
                                             F.first(target).alias("want"))
            gaps.append(sums.agg(F.max(F.abs(F.col("got") - F.col("want")) / F.greatest("want", F.lit(1.0)))).first()[0])
        worst = max(g or 0.0 for g in gaps)
        if worst <= TOLERANCE or worst > 0.999 * last:
            break
        last = worst
    return state.withColumn("rate", _rate(F.col("tilt"), cap)).drop("tilt")


def _round_copies(group: pd.DataFrame) -> pd.DataFrame:
    """Copies for each size class of one source: the source's tokens end close to their target.

    From the largest size down, each class gets the whole number of copies that
    brings the running total closest to what the rate asks for, so that smaller
    documents make up for what larger ones could not meet.
    """
    group = group.sort_values("size", ascending=False)
    owed, copies = 0.0, []
    for size, n, rate in zip(group["size"], group["n"], group["rate"], strict=True):
        owed += size * n * rate
        least, most = n * math.floor(rate), n * math.ceil(rate)
        k = min(max(round(owed / size), least), most) if size else 0
        owed -= k * size
        copies.append(k)
    return group.assign(copies=copies)[["source", "size", "copies", "n"]]


def document_copies(docs: DataFrame, weights: Sequence[float] = WEIGHTS, volume: float = VOLUME,
                    cap: int = CAP) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, copies."""
    folder = run_folder(docs.sparkSession, "mixing")
    sized = stored(docs.select("doc_id", "source", text_size(F.col("text")).alias("size")), f"{folder}/sizes")
    classes = stored(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), f"{folder}/classes")
    totals = classes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    cells = balance(source_targets(totals, weights, volume, cap).withColumn("size", F.col("source_size")),
                    {"source": "target"}, cap).drop("size")

    # One row per different size, whatever the number of documents.
    rates = cells.select(F.col("source").alias("of"), "rate")
    rounded = classes.join(rates, F.col("source").eqNullSafe(F.col("of"))).select("source", "size", "n", "rate")
    rounded = rounded.groupBy("source").applyInPandas(
        _round_copies, "source string, size long, copies long, n long")
    rounded = stored(rounded, f"{folder}/copies")

    # A class gives its copies to its documents in the order of a hash. Salts
    # split large classes; running counts share the copies out between them.
    salted = sized.withColumn("hash", F.xxhash64("doc_id")).withColumn("salt", F.pmod("hash", F.lit(SALTS)))
    key = ["source", "size", "salt"]
    parts = salted.groupBy(*key).agg(F.count(F.lit(1)).alias("m"))
    upto = Window.partitionBy("source", "size").orderBy("salt").rowsBetween(Window.unboundedPreceding, 0)
    r = rounded.select(F.col("source").alias("r_source"), F.col("size").alias("r_size"), "copies", "n")
    parts = parts.withColumn("upto", F.sum("m").over(upto)).join(
        r, F.col("source").eqNullSafe(F.col("r_source")) & (F.col("size") == F.col("r_size")))
    share = lambda rows: F.floor(F.col("copies") * rows / F.col("n"))
    parts = parts.select(F.col("source").alias("p_source"), F.col("size").alias("p_size"), F.col("salt").alias("p_salt"),
                         "m", (share(F.col("upto")) - share(F.col("upto") - F.col("m"))).alias("share"))
    ranked = salted.withColumn("place", F.row_number().over(Window.partitionBy(*key).orderBy("hash", "doc_id")))
    given = ranked.join(parts, F.col("source").eqNullSafe(F.col("p_source")) & (F.col("size") == F.col("p_size"))
                        & (F.col("salt") == F.col("p_salt")))
    every = F.floor(F.col("share") / F.col("m"))
    copies = every + F.when(F.col("place") <= F.col("share") - every * F.col("m"), 1).otherwise(0)
    known = cells.select(F.col("source").alias("of"), "source_size", "target")
    return given.withColumn("copies", copies).join(known, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", "copies")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix holds them: one row for each copy, none for documents left out."""
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    copies = document_copies(docs).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    joined = packed.join(copies, F.col("doc.doc_id").eqNullSafe(F.col("doc_id")))
    return joined.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its size, its source's size and target, and the words that the mix takes."""
    return document_copies(documents(spark, data_dir)).select(
        "doc_id", "size", F.col("source_size"), F.col("target"), (F.col("size") * F.col("copies")).alias("taken"))
