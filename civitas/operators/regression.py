"""Weighted linear regression with standard errors that allow for related observations."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scaled normal equations with a smaller eigenvalue have no unique solution.
SINGULAR = 1e-12
# The outcome's place among the terms.
OUTCOME = ""

RESULT = "term string, coefficient double, std_error double, n_obs long, n_districts long"


def _products(rows: DataFrame, weight: Column) -> dict[tuple[str, str], float]:
    """Weighted sum of ``x`` times ``x`` per pair of terms, from one array ``terms`` (term, x) a row."""
    pairs = rows.select(weight.alias("w"), "terms", F.explode("terms").alias("a")).select(
        "w", "a", F.explode("terms").alias("b"))
    sums = pairs.groupBy(F.col("a.term").alias("s"), F.col("b.term").alias("t")).agg(
        F.sum(F.col("w") * F.col("a.x") * F.col("b.x")).alias("v"))
    # One row per pair of terms, whatever the number of observations.
    return {(r.s, r.t): r.v for r in sums.collect()}


def clustered_regression(observations: DataFrame, cluster: str) -> DataFrame:
    """Least squares of ``y`` on the terms, weighted by ``weight``: coefficient and standard error per
    term, with the number of observations and of clusters (``n_districts``).

    ``terms`` is an array of (``term``, ``x``) without the terms that are 0 in a row, so indicators cost
    nothing where they don't apply.  Observations of one ``cluster`` may go together: their errors are
    summed before they are squared, without a correction for small samples.  Where the coefficients
    aren't unique, both values are null; without observations there are no rows.
    """
    spark = observations.sparkSession
    outcome = F.array(F.struct(F.lit(OUTCOME).alias("term"), F.col("y").alias("x")))
    sums = _products(observations.withColumn("terms", F.concat("terms", outcome)), F.col("weight"))
    names = sorted({s for s, _ in sums} - {OUTCOME})
    if not names:
        return spark.createDataFrame([], RESULT)

    def matrix(values: dict[tuple[str, str], float]) -> np.ndarray:
        return np.array([[values.get((s, t), 0.0) for t in names] for s in names])

    size = observations.agg(F.count(F.lit(1)), F.count_distinct(cluster)).first()
    normal = matrix(sums)
    scale = np.sqrt(np.diag(normal))
    if (scale == 0).any() or np.linalg.eigvalsh(normal / np.outer(scale, scale))[0] < SINGULAR:
        return spark.createDataFrame([(n, None, None, *size) for n in names], RESULT)
    inverse = np.linalg.inv(normal / np.outer(scale, scale)) / np.outer(scale, scale)
    found = inverse @ [sums.get((n, OUTCOME), 0.0) for n in names]

    factors = F.create_map(*[F.lit(v) for pair in zip(names, map(float, found)) for v in pair])
    predicted = F.aggregate("terms", F.lit(0.0), lambda total, t: total + t["x"] * factors[t["term"]])
    errors = observations.select(cluster, (F.col("weight") * (F.col("y") - predicted)).alias("e"),
                                 F.explode("terms").alias("t"))
    together = errors.groupBy(cluster, "t.term").agg(F.sum(F.col("e") * F.col("t.x")).alias("x")).groupBy(
        cluster).agg(F.collect_list(F.struct("term", "x")).alias("terms"))
    spread = inverse @ matrix(_products(together, F.lit(1.0))) @ inverse
    errors_of = np.sqrt(np.maximum(np.diag(spread), 0.0))
    return spark.createDataFrame(
        [(n, *[0.0 if abs(v) <= 1e-9 else float(v) for v in pair], *size)
         for n, *pair in zip(names, found, errors_of)], RESULT)
