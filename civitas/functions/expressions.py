"""Null-aware column expressions shared by every analysis.

Spark's ``sum`` skips nulls and ANSI division raises on a zero divisor; the estimates need
both behaviours spelled out: strict sums that become null when any input is null, and ratios
where ``x/0`` is infinite and ``0/0`` is null.  Everything here returns a ``Column`` and stays
inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

POS_INF = float("inf")
NEG_INF = float("-inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_of(data_type: str) -> Column:
    """A typed null literal."""
    return F.lit(None).cast(data_type)


def no_nan(c: Column | str) -> Column:
    """Map NaN to null, so that NaN never reaches an output (Spark orders it above numbers)."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` in double precision.

    ``x/0`` is +Infinity for ``x > 0`` and -Infinity for ``x < 0``; ``0/0`` and any null input
    give null; a NaN result (such as Infinity/Infinity) is null.
    """
    n = _col(num).cast("double")
    d = _col(den).cast("double")
    quotient = (F.when(d == 0, F.when(n > 0, F.lit(POS_INF)).when(n < 0, F.lit(NEG_INF)))
                .otherwise(n / d))
    return no_nan(quotient)


def product(a: Column | str, b: Column | str) -> Column:
    """``a * b`` in double precision with NaN (0 times infinity) mapped to null."""
    return no_nan(_col(a).cast("double") * _col(b).cast("double"))


def strict_sum(c: Column | str) -> Column:
    """Aggregate: the sum, or null as soon as one input is null (an empty group sums to null)."""
    c = _col(c)
    return F.when(F.count(F.lit(1)) == F.count(c), F.sum(c))


def sum_or_zero(c: Column | str) -> Column:
    """Aggregate: the sum skipping nulls, 0 when every input is null or the group is empty."""
    c = _col(c)
    return F.coalesce(F.sum(c), F.lit(0).cast("long"))


def row_sum(cols: Iterable[Column | str], skip_nulls: bool = True) -> Column:
    """Sum across columns of one row; skipping nulls gives 0 when all are null."""
    cols = [_col(c) for c in cols]
    if skip_nulls:
        cols = [F.coalesce(c, F.lit(0)) for c in cols]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def in_set(c: Column | str, values: Iterable) -> Column:
    """Membership that is never unknown: a null value is simply not in the set."""
    return F.coalesce(_col(c).isin(list(values)), F.lit(False))


def flag(cond: Column) -> Column:
    """Three-valued test as an int flag: 1 true, 0 false, null unknown."""
    return F.when(cond, F.lit(1)).when(~cond, F.lit(0))


def and_flag(a: Column, b: Column) -> Column:
    """Three-valued AND of two 0/1 flags: 0 wins over null, null over 1."""
    return (F.when((a == 0) | (b == 0), F.lit(0))
            .when((a == 1) & (b == 1), F.lit(1)))


def any_flag(flags: list[Column]) -> Column:
    """Three-valued OR of 0/1 flags: 1 if any is 1, else null if any is null, else 0."""
    any_one = F.lit(False)
    any_null = F.lit(False)
    for f in flags:
        any_one = any_one | F.coalesce(f == 1, F.lit(False))
        any_null = any_null | f.isNull()
    return F.when(any_one, F.lit(1)).when(any_null, null_of("int")).otherwise(F.lit(0))


def padded(c: Column | str, width: int) -> Column:
    """Zero-padded decimal text of an integer, null for null (never truncates)."""
    c = _col(c)
    return F.when(c.isNotNull(), F.format_string(f"%0{width}d", c))


def year_start_date(label: Column | str) -> Column:
    """1 January of the year that starts a school-year label such as ``2018-19``."""
    year = F.substring(_col(label), 1, 4).try_cast("int")
    return F.make_date(year, F.lit(1), F.lit(1))
