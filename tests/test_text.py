"""Text cleaning: white space, counts, names and null-aware arithmetic."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from civitas.functions.expressions import ratio, strict_sum, sum_or_zero
from civitas.functions.text import clean_name, parse_count, strip_suffix, trim_space


def test_trim_and_parse(spark):
    cells = ["  1,234\n", "*", "", "-", "12a", " 7 ", None, "  42", "+3"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(parse_count("c")).collect()]
    assert got == [1234, None, None, None, None, 7, None, 42, 3]
    trimmed = [r[0] for r in df.select(trim_space("c")).collect()]
    assert trimmed[0] == "1,234" and trimmed[7] == "42"


def test_names_are_trimmed_and_composed(spark):
    # "Peña" written with a combining tilde and padded with no-break spaces.
    df = spark.createDataFrame([("\u00a0Pen\u0303a County, Westmarch ",)], "label string")
    label = trim_space("label")
    got = df.select(clean_name(strip_suffix(label, F.lit(" County, Westmarch")))).first()[0]
    assert got == "Pe\u00f1a"


def test_ratio_and_strict_sums(spark):
    df = spark.createDataFrame([(1.0, 0.0), (0.0, 0.0), (-2.0, 0.0), (3.0, 2.0), (None, 1.0)],
                               "a double, b double")
    got = [r[0] for r in df.select(ratio("a", "b")).collect()]
    assert got[0] == math.inf and got[1] is None and got[2] == -math.inf
    assert got[3] == 1.5 and got[4] is None
    agg = df.agg(strict_sum("a").alias("s"), sum_or_zero("a").alias("z")).first()
    assert agg.s is None and agg.z == 2.0
