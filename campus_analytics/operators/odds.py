"""How CGPA, department, gender and internship each go with being placed, the others held equal.

A logistic regression over all clean placement rows. Equal rows are counted first,
so the model is fitted on far fewer rows than the table has. Spark ML sums up
gradients in the tasks; the driver holds one coefficient per level.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campus_analytics.functions import expressions as X
from campus_analytics.sources.tables import materialize

FACTORS = ("department", "internship", "gender")
RESULT = "factor string, level string, n long, odds_ratio double"


def placement_odds(clean: DataFrame) -> DataFrame:
    """(factor, level, n, odds_ratio): one row per level of each factor, and one for a point of CGPA.

    The commonest level of a factor (ties: the smallest) is its baseline, with an
    odds ratio of 1. The model minimises the negative log-likelihood plus half the
    sum of squares of all coefficients but the constant, which keeps the odds of rare
    levels finite. Rows whose CGPA is outside the bands do not count. There is no
    result unless some rows are placed and some are not.
    """
    spark = clean.sparkSession
    rows = clean.where(F.col("cgpa_band").isNotNull()).select(
        X.normalize_label("department").alias("department"), X.normalize_label("internship").alias("internship"),
        F.col("gender_label").alias("gender"), "cgpa", F.col("placed").cast("double").alias("placed"))
    cells = materialize(rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).cast("double").alias("n")))
    total, outcomes = cells.agg(F.sum("n"), F.count_distinct("placed")).first()
    if outcomes < 2:
        return spark.createDataFrame([], RESULT)

    # Levels from rare to common; the last one of each factor is the baseline and gets no coefficient.
    levels = {factor: cells.groupBy(factor).agg(F.sum("n").alias("n")).orderBy("n", F.desc(factor)).collect()
              for factor in FACTORS}
    varied = [factor for factor in FACTORS if len(levels[factor]) > 1]
    for factor in varied:
        places = spark.createDataFrame([(r[factor], float(k)) for k, r in enumerate(levels[factor])],
                                       f"{factor} string, {factor}_at double")
        cells = cells.join(places, factor)
    if varied:
        encoder = OneHotEncoder(inputCols=[f"{f}_at" for f in varied], outputCols=[f"{f}_is" for f in varied], dropLast=True)
        cells = encoder.fit(cells).transform(cells)
    features = VectorAssembler(inputCols=["cgpa", *(f"{f}_is" for f in varied)], outputCol="features").transform(cells)
    model = LogisticRegression(labelCol="placed", weightCol="n", regParam=1 / total, standardization=False,
                               maxIter=200, tol=1e-12).fit(features.select("features", "placed", "n"))

    slope, *terms = model.coefficients.toArray().tolist()
    found = [("cgpa", None, int(total), math.exp(slope))]
    for factor in FACTORS:
        own, terms = terms[:len(levels[factor]) - 1], terms[len(levels[factor]) - 1:]
        found += [(factor, r[factor], int(r["n"]), math.exp(term)) for r, term in zip(levels[factor], [*own, 0.0], strict=True)]
    return spark.createDataFrame(found, RESULT)
