"""Yearly delimited files: awkward cells, drifting headers, and totals that show what went wrong."""

from __future__ import annotations

from pyspark.sql import types as T

from civitas.sources import delimited

SCHEMA = T.StructType([T.StructField("school_name", T.StringType()), T.StructField("gr_1", T.LongType())])


def _drop(folder, name, text):
    path = folder / f"{name}.csv"
    path.write_bytes(text.encode())
    return str(path)


def test_quoted_cells_survive(spark, tmp_path):
    path = _drop(tmp_path, "a", '"School Name",Gr1\n"two\nlines",1\n"say ""hi"", then go",2\n"a,b", 3 \n'
                                '" padded ",4\n"back\\",5\n')
    rows, _ = delimited.ingest(spark, [path], SCHEMA)
    assert {tuple(r) for r in rows.collect()} == {
        ("two\nlines", 1), ('say "hi", then go', 2), ("a,b", 3), (" padded ", 4), ("back\\", 5)}


def test_control_totals_show_wrong_headers_and_cells(spark, tmp_path):
    drops = {"2019": _drop(tmp_path, "a", "SchoolName\tGR_1\nA\t5\n\t7\nB\t\n"),
             "2020": _drop(tmp_path, "b", "School Name|Gr1\nA|x1\nB|12\n"),
             "2021": _drop(tmp_path, "c", "School Name,First Grade\nA,3\n")}
    cells = delimited.stack_drops(spark, drops, SCHEMA)
    got = {tuple(r[:2]): tuple(r[2:]) for r in delimited.control_totals(cells, SCHEMA, ["year"]).collect()}
    assert got == {
        ("2019", "school_name"): (3, 2, 0, None), ("2019", "gr_1"): (3, 2, 0, 12),
        ("2020", "school_name"): (2, 2, 0, None), ("2020", "gr_1"): (2, 2, 1, 12),
        ("2021", "school_name"): (1, 1, 0, None), ("2021", "gr_1"): (1, 0, 0, None)}
