"""Page parsing against an independent extraction, and page rules on made-up pages."""

from __future__ import annotations

import datetime as dt
import html
import re

import pandas as pd
import pytest

from civitas.operators import html_tables
from civitas.plans import reports
from civitas.sources.tables import REPORT_PAGES, read_table
from tests.conftest import scale_dir


def _regex_cells(page):
    """Cells of id-carrying tables by regular expressions (tables here are not nested)."""
    out = []
    for tid, body in re.findall(r'<table[^>]*\bid="([^"]*)"[^>]*>(.*?)</table>', page, re.S):
        for ri, row in enumerate(re.findall(r"<tr[^>]*>(.*?)</tr>", body, re.S)):
            for ci, (tag, text) in enumerate(re.findall(r"<(td|th)[^>]*>(.*?)</t[dh]>", row, re.S)):
                out.append((tid, ri, ci + 1, tag == "th",
                            html.unescape(re.sub(r"<[^>]+>", "", text)).strip()))
    return out


def test_cells_match_independent_extraction(spark):
    pages = read_table(spark, scale_dir("odd"), "report_pages")
    got = reports.html_table_cells(pages).collect()
    got_set = sorted((r.page_id, r.table_id, r.row_index, r.col_index, r.is_header, r.text)
                     for r in got)
    expected = []
    for r in pages.select("page_id", "html").collect():
        if r.html is not None:
            expected += [(r.page_id, *c) for c in _regex_cells(r.html)]
    assert got_set == sorted(expected)


def test_a_batch_of_pages_is_parsed_in_small_slices(spark):
    # Made-up pages of 100,000 characters each, with missing ones between them.
    pages = [f'<table id="t{i}"><tr><td>{i}</td></tr></table>'.ljust(100_000) if i % 3 else None
             for i in range(30)]
    slices = list(html_tables.html_tables.func(iter([pd.Series(pages), pd.Series([None, None])])))
    cells = [c and c[0]["text"] for part in slices for c in part["cells"]]
    assert cells == [str(i) if i % 3 else None for i in range(30)] + [None, None]
    assert max(part["cells"].notna().sum() for part in slices) <= 3
    ids = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "i int, html string").select(
        "i", html_tables.html_tables("html")["table_ids"].alias("ids")).collect()
    assert {r.i: r.ids for r in ids} == {i: [f"t{i}"] if i % 3 else None for i in range(30)}


def _page(pid, cds, level, year, fetched, status, body):
    return (pid, f"https://example.test/{pid}", cds, level, year,
            dt.datetime(2024, 1, 1) + dt.timedelta(days=fetched), status, body)


# Made-up report pages for the test: counts with separators, a suppressed cell, an entity, a
# missing race row, an error page and a failed fetch.
GOOD = ('<html><body><table id="grdEnrByDwellingTotals"><tr><th>Name</th></tr>'
        '<tr><td> Pe&ntilde;a </td><td>9</td></tr></table>'
        '<table id="grdEnrByDwelling"><tr><th>Race</th><th>Enr</th><th>Homeless</th></tr>'
        '<tr><td>Asian</td><td>1,200</td><td> 1,034\n</td><td>5</td></tr>'
        '<tr><td>White</td><td>90</td><td>*</td><td>*</td></tr>'
        '<tr><td><b>Filipino</b></td><td>9</td><td>0</td></tr></table></body></html>')
NEWER = GOOD.replace("1,034", "2,000")


@pytest.fixture(scope="module")
def pages(spark):
    rows = [
        _page(1, "07", "county", "2022-23", 1, 200, GOOD),
        _page(2, "07", "county", "2022-23", 2, 200, NEWER),
        _page(3, "07", "county", "2022-23", 3, 503, None),
        _page(4, "07", "county", "2021-22", 1, 200, "<html><body><h1>Down</h1></body></html>"),
        _page(5, "08", "county", "2022-23", 1, 200,
              '<table id="grdEnrByDwelling"><tr><td>Asian</td></tr></table>'),
    ]
    return spark.createDataFrame(rows, REPORT_PAGES)


def test_quarantine_reasons(pages):
    got = {r.page_id: r.reason for r in reports.page_quarantine(pages).collect()}
    assert got == {3: "fetch_failed", 4: "no_table", 5: "no_place"}


def test_latest_usable_page_wins_and_counts_parse(spark, pages):
    codes = spark.createDataFrame([(1, 7, "Peña", 6, "Westmarch")],
                                  "countyfip int, county_number int, county_name string, "
                                  "statefip int, state_name string")
    rows = reports.homeless_counts_from_pages(pages, codes).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.cds, r.year, r.county) == ("07", "2022-23", "Peña")
    assert r.asian == 2000 and r.white is None and r.filipino == 0
    assert r.african_american is None


def test_dwelling_cells_beyond_row_end_are_null(spark, pages):
    codes = spark.createDataFrame([(1, 7, "x", 6, "Westmarch")],
                                  "countyfip int, county_number int, county_name string, "
                                  "statefip int, state_name string")
    rows = {r.label: r for r in reports.dwelling_counts_from_pages(pages, codes).collect()}
    assert rows["Asian"].doubled_up == "5"
    assert rows["White"].doubled_up == "*"
    assert rows["Filipino"].doubled_up is None


def test_manifest_statuses(pages):
    got = {(r.cds, r.year): (r.status, r.n_fetches, r.latest_page_id)
           for r in reports.report_manifest(pages).collect()}
    assert got[("07", "2022-23")] == ("ok", 3, 2)
    assert got[("07", "2021-22")] == ("failed", 1, None)
    assert got[("09", "2022-23")] == ("missing", 0, None)
    assert got[("00", "2021-22")] == ("missing", 0, None)


def test_page_without_data_rows_still_reports(spark):
    # Made-up page whose race table holds only its header row.
    empty = ('<table id="grdEnrByDwellingTotals"><tr><td>Somewhere</td></tr></table>'
             '<table id="grdEnrByDwelling"><tr><th>Race</th><th>Enr</th></tr></table>')
    pages = spark.createDataFrame([_page(9, "11", "county", "2022-23", 1, 200, empty),
                                   _page(10, "1100000000001", "school", "2022-23", 1, 200, empty)],
                                  REPORT_PAGES)
    codes = spark.createDataFrame([(1, 11, "x", 6, "Westmarch")],
                                  "countyfip int, county_number int, county_name string, "
                                  "statefip int, state_name string")
    shares = reports.dwelling_type_shares(pages, codes).collect()
    assert len(shares) == 5
    assert all(r.students == 0 and r.share is None and r.n_suppressed == 0 for r in shares)
    rate = reports.school_homeless_rate(pages).collect()
    assert [(r.enrollment, r.homeless, r.n_suppressed, r.rate) for r in rate] == [(0, 0, 0, None)]


def test_counts_match_brute_force_on_odd_tables(spark):
    root = scale_dir("odd")
    pages = read_table(spark, root, "report_pages")
    codes = read_table(spark, root, "county_codes")
    state = codes.agg({"state_name": "max"}).first()[0]
    best = {}
    for r in pages.collect():
        if r.level not in ("county", "state") or r.http_status != 200 or r.html is None:
            continue
        cells = _regex_cells(r.html)
        race = [c for c in cells if c[0] == "grdEnrByDwelling"]
        place = [c for c in cells if c[0] == "grdEnrByDwellingTotals" and not c[3]]
        if not any(c[0] == "grdEnrByDwelling" for c in cells) and 'id="grdEnrByDwelling"' not in r.html:
            continue
        if not place:
            continue
        key = (r.cds, r.year)
        if key not in best or (r.fetched_at, r.page_id) > best[key][0]:
            best[key] = ((r.fetched_at, r.page_id), race, place[0][4])
    expected = {}
    for (cds, year), (_, race, place) in best.items():
        row = []
        for label, _ in reports.RACE_LABELS:
            rows = [c[1] for c in race if c[2] == 1 and c[4] == label]
            text = next((c[4] for c in race if rows and c[1] == rows[0] and c[2] == 3), None)
            t = None if text is None else text.replace(",", "").strip()
            row.append(int(t) if t is not None and re.fullmatch(r"[+-]?[0-9]+", t) else None)
        expected[(cds, year)] = (state if cds == "00" else place, *row)
    got = {(r.cds, r.year): tuple(r)[2:]
           for r in reports.homeless_counts_from_pages(pages, codes).collect()}
    assert got == expected


def test_odd_markup_leaves_every_table_readable(spark):
    from civitas.operators.html_tables import html_tables, table_cells
    # Made-up pages: an unknown marked section, and an id that two tables share.
    pages = spark.createDataFrame([
        (1, "<![foo[x]]><table id=t><tr><td>a</table>"),
        (2, "<table id=t><tr><td>b</table><table id=t><tr><td>c</table>"),
        (3, "<table id=t><tr><td>d</table>")], "page_id long, html string")
    cells = pages.select("page_id", table_cells(html_tables("html")["cells"], "t")["text"].alias("x"))
    assert {r.page_id: r.x for r in cells.collect()} == {1: ["a"], 2: ["b"], 3: ["d"]}
