"""How filters interact: what each removes in every order, and what it removes alone.

Which filters a row fails makes its mask, and rows are first counted per part and mask.  The subsets of
filters are then walked in Gray-code order, toggling one filter at a time: each mask keeps the number of
active filters that it fails, and the survivors change only by the masks whose number leaves or reaches
zero.  The survivors of every subset are stored; a step of any order is the difference of two of them.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitas.session import stored


def text_failures(text: Column) -> dict[str, Column]:
    """Filters by one text: too short (A), repetitive (B), mostly capitals (C), odd signs (D)."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {
        "A": F.size(words) < 100,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 80,
        "C": F.length(F.regexp_replace(text, "[^A-Z]+", "")) * 100 > F.length(text) * 10,
        "D": text.rlike("[#$%&*|]")}


def failure_cells(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "lang",
                  failures: Callable[[Column], dict[str, Column]] = text_failures) -> DataFrame:
    """Rows counted per part and mask: ``part``, ``mask`` (bit k: the k-th filter fails), ``rows``,
    and of these the ones labelled ``good`` and ``toxic``.

    The last filter fails texts that a smaller id has too, told by their SHA-256.  A null text is empty,
    and a null part is the empty one.  A row with a null id repeats no other, nor do rows of one id
    repeat each other.  Of repeated labels one suffices.
    """
    text = F.coalesce(text_col, F.lit(""))
    bits = [F.when(failed, F.lit(1 << k)).otherwise(0) for k, failed in enumerate(failures(text).values())]
    marks = stored(docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        sum(bits, F.lit(0)).alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest")), "filter-masks")
    firsts = marks.groupBy("digest").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    marked = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    repeated = F.when(F.col("id") > F.col("first_id"), F.lit(1 << len(bits))).otherwise(0)
    return marks.join(firsts, "digest", "left").join(marked, "id", "left").groupBy(
        "part", (F.col("mask") + repeated).alias("mask")).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
        F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))


def subset_survivors(masks: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """What survives each subset of filters (one row per subset, by its bits), from the counts of rows
    with each mask."""
    states = np.empty((1 << filters, counts.shape[1]), np.int64)
    failed = np.zeros(len(masks), np.int64)
    subset, alive = 0, counts.sum(0)
    states[0] = alive
    for step in range(1, 1 << filters):
        toggled = step & -step
        subset ^= toggled
        hit = masks & toggled > 0
        if subset & toggled:
            alive = alive - counts[hit & (failed == 0)].sum(0)
            failed[hit] += 1
        else:
            failed[hit] -= 1
            alive = alive + counts[hit & (failed == 0)].sum(0)
        states[subset] = alive
    return states


def order_steps(states: np.ndarray, filters: str) -> pd.DataFrame:
    """One row per order of the filters and step, from the survivors (rows, good, toxic) per subset."""
    full, out, total = len(states) - 1, [], dict.fromkeys(filters, 0)
    for order in permutations(filters):
        subset = 0
        for step, name in enumerate(order, 1):
            own = 1 << filters.index(name)
            lost = states[subset] - states[subset | own]
            subset |= own
            total[name] += lost[0]
            out.append(("".join(order), step, states[subset, 0], lost[0],
                        states[0, 0] - states[own, 0] - lost[0],
                        states[full ^ own, 0] - states[full, 0], lost[1], lost[2]))
    table = pd.DataFrame(out, columns=["filter_order", "step", "kept", "removed", "redundant",
                                       "unique_fails", "good_lost", "toxic_lost"])
    return table.assign(shapley=[total[o[s - 1]] for o, s in zip(table["filter_order"], table["step"])])


def audit_filters(cells: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """For each ``part``, order of the filters (one letter each) and step: rows ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failing its filter but removed earlier), ``unique_fails`` (failing
    no other filter), the good and toxic ones lost, and ``shapley``, what the filter removes summed over
    all orders.

    ``cells`` come from :func:`failure_cells`, at most one per part and mask; zero counts have rows too.
    An empty table gives an empty result.
    """
    def steps(part: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        table = order_steps(subset_survivors(
            pdf["mask"].to_numpy(), pdf[["rows", "good", "toxic"]].to_numpy(), len(filters)), filters)
        table.insert(0, "part", part[0])
        return table

    return cells.groupBy("part").applyInPandas(
        steps, "part string, filter_order string, step int, kept long, removed long, redundant long, "
               "unique_fails long, good_lost long, toxic_lost long, shapley long")
