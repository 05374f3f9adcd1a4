"""Whitening of embeddings with distributed block matrices.

Whitening turns vectors so that their main directions of variance become axes,
and scales each axis to variance one. It is fitted on each different vector
once, so copies do not weigh more.

The centred rows are numbered and put into the blocks of an MLlib ``BlockMatrix``.
Its transpose times itself is the scatter matrix, as wide as a vector, which is
decomposed locally. A second multiplication, by the whitening matrix, projects
all rows. Blocks have a bounded size, and no task multiplies more than a few.

Defined results for odd input: rows whose vector is null or empty, or holds a
null, NaN or infinite entry, are left out, and so are those of another length
than most vectors have. Repeated rows each get a result. Directions without
variance have no component, so a table with fewer than two different vectors,
or with none, gives no component at all. Other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campus_analytics.llm.tables import run_folder, stored

BLOCK_ENTRIES = 1 << 18  # entries of a block, 2 MB
BLOCKS_A_TASK = 8


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening with the rows it was applied to.

    ``rows`` holds id, vector and whitened, an array with one entry per
    component. ``explained`` is each component's share of the variance.
    ``identity_error`` is the largest entry of the whitened vectors' covariance
    minus the identity matrix.
    """

    rows: DataFrame
    n: int
    sums: np.ndarray
    explained: np.ndarray
    identity_error: float


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Rows (id, vector) with finite entries and the commonest length."""
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_column).alias("id"), vector.alias("vector")).where((F.size("vector") > 0) & finite)
    commonest = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return rows.where(F.size("vector") == (commonest.width if commonest else 0))


def _numbered(rows: DataFrame, path: str) -> DataFrame:
    """``rows``, written to ``path``, with an ``index`` that counts from 0 without gaps."""
    rows = stored(rows.select("*", F.spark_partition_id().alias("part"),
                              F.monotonically_increasing_id().alias("place")), path)
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = rows.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first")).select(
        "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"))
    return rows.join(parts, "part").select("id", "vector", (F.col("place") + F.col("shift")).alias("index"))


def _blocks(rows: DataFrame, mean: np.ndarray, n_rows: int) -> BlockMatrix:
    """The rows less ``mean`` as a block matrix; an index without a row is a row of zeros."""
    centred = F.zip_with("vector", F.array(*map(F.lit, mean.tolist())), lambda x, m: x - m)
    indexed = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector(centred).alias("vector")), "vector")
    width = len(mean)
    return IndexedRowMatrix(indexed, n_rows, width).toBlockMatrix(max(1, BLOCK_ENTRIES // width), width)


def _scatter(tall: BlockMatrix) -> np.ndarray:
    """The transpose of a tall matrix times the matrix.

    The result is a single block. MLlib would bring all blocks to the one task
    that makes it, unless told to split the sum; only its Scala interface takes that number.
    """
    splits = -(-tall.numRowBlocks // BLOCKS_A_TASK)
    product = tall.transpose()._java_matrix_wrapper.call("multiply", tall._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, tall.colsPerBlock, tall.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, id_column: str, vector_column: str, components: int) -> Whitening:
    """Whiten all usable vectors; keeps the ``components`` directions with most variance."""
    spark = vectors.sparkSession
    folder = run_folder(spark, "whitening")
    rows = stored(_numbered(usable_vectors(vectors, id_column, vector_column), f"{folder}/rows"), f"{folder}/numbered")
    distinct = stored(rows.groupBy("vector").agg(F.min("index").alias("index")), f"{folder}/distinct")
    sums = distinct.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("sum"))
    sums = np.array([r["sum"] for r in sums.orderBy("at").collect()])
    n, n_rows = distinct.count(), rows.count()
    if n < 2:
        return Whitening(rows.select("id", "vector", F.array().cast("array<double>").alias("whitened")),
                         n, sums, np.empty(0), 0.0)

    centred = _blocks(distinct, sums / n, n_rows)
    variance, directions = np.linalg.eigh(_scatter(centred) / n)
    order = np.argsort(-variance)[:components]
    order = order[variance[order] > variance.max() * len(sums) * np.finfo(float).eps]
    whitening = directions[:, order] / np.sqrt(variance[order])
    matrix = BlockMatrix(spark.sparkContext.parallelize(
        [((0, 0), Matrices.dense(*whitening.shape, whitening.ravel(order="F")))], 1), *whitening.shape)

    error = np.abs(_scatter(centred.multiply(matrix)) / n - np.eye(len(order))).max()
    projected = _blocks(rows, sums / n, n_rows).multiply(matrix).toIndexedRowMatrix()
    projected = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model)
    whitened = projected.select("index", vector_to_array("vector").alias("whitened"))
    return Whitening(rows.join(whitened, "index").select("id", "vector", "whitened"), n, sums,
                     variance[order] / variance.sum(), float(error))
