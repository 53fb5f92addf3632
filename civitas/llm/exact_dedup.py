"""Exact deduplication: group documents by a 128-bit content hash and keep one of each group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, leaving every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 keep: str = "smallest", normalise: Callable[[Column], Column] = ascii_lower,
                 digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per input row with the group of equal texts it belongs to.

    Columns: the id, ``keep_id`` (the smallest or largest id of the group), ``group_size``,
    ``kept`` and ``text_sha256`` of the normalised text.

    Texts are grouped by their digest together with the text itself, so texts that merely share
    a digest stay apart: the grouping compares their bytes.  Copies combine before the
    shuffle, so a group of any size sends one row per task.  The rows then find their group by
    digest and SHA-256 without moving any text.

    A null text counts as empty.  Rows with a null id count in their group but are only its kept
    row when no row of the group has an id.  Repeated rows of one id share its decision.
    An empty table gives an empty result; other columns are ignored.
    """
    text = normalise(F.coalesce(F.col(text_col), F.lit("")))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("norm")).select(
        "id", "norm", digest("norm").alias("digest"), F.sha2("norm", 256).alias("sha"))
    pick = {"smallest": F.min, "largest": F.max}[keep]
    texts = rows.groupBy("digest", "sha", "norm").agg(
        pick("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = texts.groupBy("digest", "sha").agg(
        F.first("keep_id").alias("keep_id"),
        F.when(F.count(F.lit(1)) == 1, F.first("group_size")).otherwise(
            F.raise_error(F.lit("two different texts share both hashes"))).alias("group_size"))
    return rows.drop("norm").join(groups, ["digest", "sha"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("sha").alias("text_sha256"))
