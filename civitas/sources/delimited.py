"""Yearly delimited extracts whose delimiter and headers drift from year to year.

Published yearly files change their delimiter (comma, tab, pipe) and their header spelling
(``AcademicYear``, ``Academic Year``, ``ACADEMIC_YEAR``).  Ingestion:

1. read each file's header line (one short read per file; the number of files is the number
   of yearly drops, not a function of their size) and pick the delimiter that splits it into
   the most fields;
2. normalise header names to snake case and patch known aliases to a common set;
3. group files by layout (delimiter and normalised header) and read each layout in one
   distributed CSV read, every column as text;
4. cast columns to the declared target types (text that does not parse becomes null) and
   stack the layouts by column name.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DELIMITERS = [",", "\t", "|", ";"]


def snake_case(name: str) -> str:
    """``AcademicYear`` / ``Academic Year`` / ``ACADEMIC-YEAR`` -> ``academic_year``;
    a number after letters is its own word (``Gr1`` -> ``gr_1``)."""
    s = name.strip().strip('"').replace("\ufeff", "")
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s)
    s = re.sub(r"([A-Za-z])([0-9])", r"\1_\2", s)
    s = re.sub(r"[^0-9A-Za-z]+", "_", s)
    return s.strip("_").lower()


def sniff_delimiter(header_line: str) -> str:
    """The candidate delimiter that splits the header line into the most fields."""
    return max(DELIMITERS, key=lambda d: len(header_line.split(d)))


def normalize_headers(names: Sequence[str], aliases: dict[str, str] | None = None) -> list[str]:
    """Snake-case names patched through ``aliases``; two columns mapping to one name is an
    error rather than a silent overwrite."""
    aliases = aliases or {}
    out = [aliases.get(snake_case(n), snake_case(n)) for n in names]
    dupes = {n for n in out if out.count(n) > 1}
    if dupes:
        raise ValueError(f"headers collide after normalisation: {sorted(dupes)}")
    return out


def _header_line(spark: SparkSession, path: str) -> str:
    # The header is the first line of the file (or of the single file in a year's folder).
    return spark.read.text(path).first()[0]


def file_layout(spark: SparkSession, path: str) -> tuple[str, list[str]]:
    """Delimiter and header names, as written, of a file or of a folder with one layout."""
    line = _header_line(spark, path)
    sep = sniff_delimiter(line)
    return sep, next(csv.reader([line], delimiter=sep))


def layouts(spark: SparkSession, paths: Sequence[str], aliases: dict[str, str] | None = None
            ) -> dict[tuple[str, tuple[str, ...]], list[str]]:
    """Files grouped by (delimiter, normalised header)."""
    groups: dict[tuple[str, tuple[str, ...]], list[str]] = {}
    for path in paths:
        sep, header = file_layout(spark, path)
        groups.setdefault((sep, tuple(normalize_headers(header, aliases))), []).append(path)
    return groups


def read_cells(spark: SparkSession, paths: Sequence[str], sep: str, names: Sequence[str],
               schema: T.StructType) -> DataFrame:
    """The cells of files of one layout as text, under the target schema's columns; those the layout
    lacks are null, columns the target does not know are dropped.

    Quoted cells may hold delimiters, line breaks and doubled quotes.  A record can then run over
    several lines, so each file is read by one task; large drops should come as several files.
    """
    text_schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    raw = (spark.read.schema(text_schema).option("header", True).option("sep", sep)
           .option("quote", '"').option("escape", '"').option("multiLine", True)
           .option("mode", "PERMISSIVE").csv(list(paths)))
    return raw.select(*[(F.col(f.name) if f.name in names else F.lit(None).cast("string")).alias(f.name)
                        for f in schema.fields])


def typed_cell(field: T.StructField) -> Column:
    """A text cell as its column's type; text that does not parse is null."""
    cell = F.col(field.name)
    return cell if isinstance(field.dataType, T.StringType) else F.trim(cell).try_cast(field.dataType)


def typed(cells: DataFrame, schema: T.StructType) -> DataFrame:
    """Text cells cast to the schema's types."""
    return cells.select(*[typed_cell(f).alias(f.name) for f in schema.fields])


def stack_drops(spark: SparkSession, drops: Mapping[str, str], schema: T.StructType,
                aliases: dict[str, str] | None = None, label: str = "year") -> DataFrame:
    """The text cells of all drops (label to path) under the schema's columns, with each drop's label."""
    frames = []
    for name, path in drops.items():
        sep, header = file_layout(spark, path)
        cells = read_cells(spark, [path], sep, normalize_headers(header, aliases), schema)
        frames.append(cells.withColumn(label, F.lit(name)))
    return reduce(DataFrame.unionByName, frames)


def control_totals(cells: DataFrame, schema: T.StructType, by: Sequence[str]) -> DataFrame:
    """Per group and column of the schema: ``n_rows``, ``n_values`` (cells with text), ``n_failed`` (those
    that do not parse as the column's type) and ``total``, the sum of an integer column.

    A column under a wrong header has no values, and a wrong type or delimiter shows as failed cells.
    All columns are summed up in one pass.
    """
    def account(field: T.StructField) -> Column:
        filled, value = F.col(field.name) != "", typed_cell(field)
        whole = isinstance(field.dataType, (T.ShortType, T.IntegerType, T.LongType))
        return F.struct(
            F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("n_rows"),
            F.count_if(filled).alias("n_values"), F.count_if(filled & value.isNull()).alias("n_failed"),
            (F.sum(value).cast("long") if whole else F.lit(None).cast("long")).alias("total"))

    return cells.groupBy(*by).agg(F.array(*map(account, schema.fields)).alias("accounts")).select(
        *by, F.inline("accounts"))


def ingest(spark: SparkSession, paths: Sequence[str], schema: T.StructType,
           aliases: dict[str, str] | None = None) -> tuple[DataFrame, dict]:
    """All files stacked into one typed table, and the per-layout tables.

    ``paths`` are files, or folders holding the files of one drop (all with one layout).
    """
    per_layout = {key: typed(read_cells(spark, files, *key, schema), schema)
                  for key, files in layouts(spark, paths, aliases).items()}
    return reduce(DataFrame.unionByName, per_layout.values()), per_layout


# Header spellings of the published absenteeism files mapped to the common names.
ABSENTEEISM_ALIASES = {
    "chronic_absenteeism_eligible_cumulative_enrollment": "eligible_cumulative_enrollment",
    "chronic_absenteeism_eligible_cumula": "eligible_cumulative_enrollment",
}
