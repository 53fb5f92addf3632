"""Row numbers over ordered tables of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civitas.session import stored


def numbered(rows: DataFrame, order: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """The rows with their ``place``, from 0 in the given order, and ``count``, the number of rows; both
    per group of the ``by`` columns, which must not be null.

    A window over all rows would order a whole group in one task.  Here rows are dealt out by ranges
    instead, and only one count per task and group is summed up.  Nulls come first.
    """
    keys = [*by, *order]
    placed = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "*", F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_at")),
        "ordered-rows")
    group = Window.partitionBy(*by)
    before = group.orderBy("_task").rowsBetween(Window.unboundedPreceding, 0)
    shifts = placed.groupBy(*by, "_task").agg(
        F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows")).select(
        *by, "_task", F.sum("_rows").over(group).alias("count"),
        (F.sum("_rows").over(before) - F.col("_rows") - F.col("_first")).alias("_shift"))
    return placed.join(shifts, [*by, "_task"]).withColumn(
        "place", F.col("_at") + F.col("_shift")).drop("_task", "_at", "_shift")
