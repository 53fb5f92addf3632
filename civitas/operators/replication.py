"""Replicate weights by successive differences, for samples that come without any.

Households in sample order are each given two successive rows of a Hadamard matrix.  A replicate
raises, keeps or lowers a household's weight by the difference of the two rows in its column.  Over all
replicates this measures how much each household differs from its neighbours in the order, which is
the sampling error of a systematic sample.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitas.operators.positions import numbered

# One less than the number of replicates: a prime that leaves 3 when divided by 4, from whose squares
# the Hadamard matrix follows (Paley's construction).
PRIME = 79
REPLICATES = PRIME + 1
SQUARES = sorted({k * k % PRIME for k in range(1, PRIME)})


def hadamard_sign(row: Column, column: Column) -> Column:
    """The entry (1 or -1) of the matrix at a row and a column, both from 0."""
    square = F.array_contains(F.array(*map(F.lit, SQUARES)), F.pmod(row - column, F.lit(PRIME)).cast("int"))
    return (F.when((row == 0) | (row == column), 1).when(column == 0, -1)
            .when(square, 1).otherwise(-1))


def household_factors(persons: DataFrame, household: str = "serial") -> DataFrame:
    """One row per household with its ``position`` by ascending id, from 1, and the ``factors`` of its
    replicate weights.

    With the scale 4/80, replicate variances of a total add up the squared differences of successive
    households.  Rows of the matrix come round again after 80 households.
    """
    places = numbered(persons.select(household).distinct(), [household])
    own, following = (F.pmod(F.col("place") + k, F.lit(REPLICATES)) for k in (0, 1))
    factors = F.transform(F.sequence(F.lit(0), F.lit(REPLICATES - 1)), lambda r: 1 + (
        hadamard_sign(own, r) - hadamard_sign(following, r)) / (2 * math.sqrt(2)))
    return places.select(household, (F.col("place") + 1).alias("position"), factors.alias("factors"))


def with_replicate_weights(persons: DataFrame, weight: str = "perwt", household: str = "serial",
                           out: str = "repwtp") -> DataFrame:
    """The persons with an array of replicate weights made from their household's factors."""
    weights = household_factors(persons, household).select(household, "factors")
    return persons.join(weights, household).withColumn(
        out, F.transform("factors", lambda f: f * F.col(weight))).drop("factors")
