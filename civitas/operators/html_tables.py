"""Extraction of identified HTML tables from stored pages.

Each page is parsed once, in a pandas UDF (Arrow batches of pages), with the standard
library's HTML parser; everything after that -- choosing pages, pivoting rows, parsing
counts -- runs on the JVM with higher-order array functions over the parsed cells, so no
second Python pass and no shuffle is needed to reshape a page.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CELL = T.StructType([
    T.StructField("table_id", T.StringType()),
    T.StructField("row_index", T.IntegerType()),
    T.StructField("col_index", T.IntegerType()),
    T.StructField("is_header", T.BooleanType()),
    T.StructField("text", T.StringType()),
    # True in tables whose id an earlier table of the page has.
    T.StructField("id_repeated", T.BooleanType()),
])

PARSED = T.StructType([
    T.StructField("table_ids", T.ArrayType(T.StringType())),
    T.StructField("cells", T.ArrayType(CELL)),
])


# Characters of HTML whose cells are held in Python at a time; a longer page is parsed alone.
SLICE_CHARS = 250_000


class _TableCells(HTMLParser):
    """Collects the cells of every table that carries an id attribute.

    Rows are numbered from 0 within their table (header row included), cells from 1 within
    their row; a cell's text is its whole text content (nested elements included) with
    character references decoded and outer white space removed.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables: list[dict] = []      # open tables, innermost last
        self.open_cells: list[dict] = []  # open cells, innermost last
        self.table_ids: list[str] = []
        self.cells: list[dict] = []

    def _close_cell(self, table: dict) -> None:
        while self.open_cells and self.open_cells[-1]["table"] is table:
            cell = self.open_cells.pop()
            if table["id"] is not None:
                self.cells.append({
                    "table_id": table["id"], "row_index": cell["row"],
                    "col_index": cell["col"], "is_header": cell["header"],
                    "text": "".join(cell["parts"]).strip(),
                    "id_repeated": table["id_repeated"]})

    def parse_marked_section(self, i, report=1):
        """Skip any ``<![...]>`` section to its closing bracket, as browsers do."""
        end = self.rawdata.find(">", i + 3)
        return end + 1 if end >= 0 else -1

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            tid = dict(attrs).get("id")
            repeated = tid in self.table_ids
            if tid is not None:
                self.table_ids.append(tid)
            self.tables.append({"id": tid, "id_repeated": repeated, "row": -1, "col": 0})
        elif not self.tables:
            return
        elif tag == "tr":
            table = self.tables[-1]
            self._close_cell(table)
            table["row"] += 1
            table["col"] = 0
        elif tag in ("td", "th"):
            table = self.tables[-1]
            self._close_cell(table)
            if table["row"] < 0:
                table["row"] = 0
            table["col"] += 1
            self.open_cells.append({"table": table, "row": table["row"], "col": table["col"],
                                    "header": tag == "th", "parts": []})

    def handle_endtag(self, tag):
        if not self.tables:
            return
        table = self.tables[-1]
        if tag in ("td", "th", "tr"):
            self._close_cell(table)
        elif tag == "table":
            self._close_cell(table)
            self.tables.pop()

    def handle_data(self, data):
        for cell in self.open_cells:
            cell["parts"].append(data)

    def finish(self) -> dict:
        self.close()
        while self.tables:
            self._close_cell(self.tables[-1])
            self.tables.pop()
        return {"table_ids": self.table_ids, "cells": self.cells}


def parse_html_tables(html: str | None) -> dict | None:
    """Table ids and identified cells of one HTML document (None for a missing page)."""
    if html is None:
        return None
    parser = _TableCells()
    parser.feed(html)
    return parser.finish()


def _parse_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """The parse of each page, handed back in slices: cells take many times the room of their HTML,
    so the memory needed must not depend on how many pages come in one batch."""
    for html in batches:
        ends = np.cumsum([len(h) if isinstance(h, str) else 0 for h in html])
        for _, pages in html.groupby(ends // SLICE_CHARS):
            parsed = [parse_html_tables(h) if isinstance(h, str) else None for h in pages]
            yield pd.DataFrame({
                "table_ids": [p["table_ids"] if p else None for p in parsed],
                "cells": [p["cells"] if p else None for p in parsed],
            })


# Column function: the parsed tables of each page (``table_ids`` and ``cells``).  The parse
# is pure; it is declared non-deterministic so that the optimizer evaluates it exactly once
# per page instead of copying it below a repartition to evaluate a filter inferred from its
# output, which would parse every page twice.
html_tables = F.pandas_udf(_parse_batches, PARSED).asNondeterministic()


def table_cells(cells: Column, table_id: str) -> Column:
    """Cells of one table, the first of the page with this id."""
    return F.filter(cells, lambda c: (c["table_id"] == F.lit(table_id)) & ~c["id_repeated"])


def first_data_cell(cells: Column, table_id: str) -> Column:
    """Text of the first non-header cell of a table in document order, or null."""
    data = F.filter(table_cells(cells, table_id), lambda c: ~c["is_header"])
    return F.try_element_at(data, F.lit(1))["text"]


def cell_text(cells: Column, row_index: Column, col_index: int) -> Column:
    """Text of the cell at (row, column) among ``cells``, or null when there is none."""
    hit = F.filter(cells, lambda c: (c["row_index"] == row_index)
                   & (c["col_index"] == F.lit(col_index)))
    return F.try_element_at(hit, F.lit(1))["text"]


def column_cells(cells: Column, col_index: int) -> Column:
    """Cells of one column (1-based), in document order."""
    return F.filter(cells, lambda c: c["col_index"] == F.lit(col_index))


def column_by_row(cells: Column, col_index: int) -> Column:
    """Map from row index to the text of that row's cell in one column (a table has one
    cell per row and column)."""
    return F.map_from_entries(F.transform(column_cells(cells, col_index),
                                          lambda c: F.struct(c["row_index"], c["text"])))


def lookup_by_label(labels: Column, rows: Column, values: Column, label: str) -> Column:
    """Value of the first row whose label is ``label``: ``labels`` and ``rows`` are the
    label texts and their row indexes (parallel arrays), ``values`` a map from row index to
    text.  Each lookup is one pass over the labels, not a nested scan of the cells."""
    pos = F.array_position(labels, F.lit(label))
    row = F.when(pos > 0, F.element_at(rows, pos.cast("int")))
    return F.try_element_at(values, row)


def data_rows(cells: Column) -> Column:
    """Distinct row indexes holding at least one non-header cell, in order."""
    return F.array_distinct(F.transform(F.filter(cells, lambda c: ~c["is_header"]),
                                        lambda c: c["row_index"]))


def cells_frame(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per cell of every identified table: page id, table_id, row_index, col_index,
    is_header, text."""
    parsed = pages.filter(F.col(html_col).isNotNull()).select(
        id_col, html_tables(F.col(html_col)).alias("_t"))
    return parsed.select(id_col, F.inline("_t.cells")).drop("id_repeated")
