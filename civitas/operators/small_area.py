"""Estimates for small areas: each area's own value, drawn towards the overall one.

The smaller an area's sample, the closer its estimate stays to the overall value.  How much areas truly
differ is found from the estimates themselves: it is the variance between areas at which their deviations
are as large as expected (the Fay-Herriot model, solved by moments).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Halvings of the interval that holds the solution: down to the precision of a double.
STEPS = 100


def variance_between(areas: Column) -> Column:
    """The variance between areas, from an array with ``deviation`` (of the area's value from the overall
    one) and ``variance`` (its sampling variance) of each; 0 if sampling explains all of it."""
    squares = F.transform(areas, lambda a: F.struct(
        (a["deviation"] * a["deviation"]).alias("square"), a["variance"].alias("variance")))

    def expected(between: Column) -> Column:
        return F.aggregate(squares, F.lit(0.0), lambda total, a: total + F.coalesce(
            a["square"] / F.nullif(between + a["variance"], F.lit(0.0)), F.lit(0.0)))

    most = F.aggregate(squares, F.lit(0.0), lambda total, a: total + a["square"]) / F.size(areas)

    def halve(interval: Column, _: Column) -> Column:
        middle = (interval["low"] + interval["high"]) / 2
        return F.when(expected(middle) > F.size(areas), F.struct(
            middle.alias("low"), interval["high"].alias("high"))).otherwise(F.struct(
                interval["low"].alias("low"), middle.alias("high")))

    start = F.struct(F.lit(0.0).alias("low"), most.alias("high"))
    return F.when(F.size(areas) > 0, F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, halve)["low"]
                  ).otherwise(0.0)


def shrunk(value: Column, variance: Column, overall: Column, overall_variance: Column, between: Column
           ) -> tuple[Column, Column]:
    """An area's estimate and its variance, from its own ``value`` (null without a sample), the
    ``overall`` one and the variance ``between`` areas."""
    own = F.when(value.isNull() | (between == 0), 0.0).otherwise(between / (between + variance))
    estimate = overall + own * (F.coalesce(value, overall) - overall)
    error = F.when(value.isNull(), between).otherwise(own * variance)
    return estimate, error + (1 - own) * (1 - own) * overall_variance
