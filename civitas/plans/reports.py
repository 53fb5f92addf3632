"""Report pages on homeless students: parse landed pages into count tables.

Every page row is parsed once (see ``operators.html_tables``).  A page is *usable* when it was
fetched with status 200 and holds the race table (id ``grdEnrByDwelling``) and a place table
(id ``grdEnrByDwellingTotals``) with a data cell.  Pages are refetched over time; per page key
the latest usable fetch wins (greatest ``fetched_at``, then greatest ``page_id``).  The choice
is a ``max_by`` aggregation, which combines map-side, so a key fetched very many times never
gathers its fetches in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitas.functions.expressions import ratio, row_sum, sum_or_zero
from civitas.functions.text import parse_count
from civitas.operators.html_tables import (cell_text, cells_frame, column_by_row,
                                           column_cells, data_rows, first_data_cell,
                                           html_tables, lookup_by_label, table_cells)

RACE_TABLE = "grdEnrByDwelling"
PLACE_TABLE = "grdEnrByDwellingTotals"

# Race labels of the report's rows and the column names they become.
RACE_LABELS = [
    ("African American", "african_american"),
    ("American Indian or Alaska Native", "american_indian_or_alaska_native"),
    ("Asian", "asian"),
    ("Filipino", "filipino"),
    ("Hispanic or Latino", "hispanic_or_latino"),
    ("Pacific Islander", "pacific_islander"),
    ("White", "white"),
    ("Two or More Races", "two_or_more_races"),
    ("Not Reported", "not_reported"),
]
RACE_COLUMNS = [c for _, c in RACE_LABELS]

# Dwelling-type columns of the race table (1-based positions 4 to 8).
DWELLING_COLUMNS = [(4, "doubled_up"), (5, "shelters"), (6, "unsheltered"),
                    (7, "hotels_motels"), (8, "unknown")]

STATE_CDS = "00"
N_COUNTIES = 58


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Pages with their parse: ``cells``, ``race_cells`` and ``place``, plus ``reason``
    (null for a usable page, else why it cannot be used)."""
    p = pages.withColumn(
        "_t", F.when(F.col("html").isNotNull(), html_tables(F.col("html"))))
    cells = F.col("_t.cells")
    has_race = F.coalesce(F.array_contains(F.col("_t.table_ids"), RACE_TABLE), F.lit(False))
    place = first_data_cell(cells, PLACE_TABLE)
    reason = (F.when((F.col("http_status") != 200) | F.col("html").isNull(), F.lit("fetch_failed"))
              .when(~has_race, F.lit("no_table"))
              .when(place.isNull(), F.lit("no_place")))
    return p.select(
        "page_id", "cds", "level", "year", "fetched_at", "http_status",
        cells.alias("cells"), table_cells(cells, RACE_TABLE).alias("race_cells"),
        place.alias("place"), reason.alias("reason"))


def page_quarantine(pages: DataFrame) -> DataFrame:
    """Every fetch that cannot be parsed into counts, with the reason."""
    return parsed_pages(pages).filter(F.col("reason").isNotNull()).select(
        "page_id", "cds", "level", "year", "fetched_at", "reason")


def latest_usable(parsed: DataFrame, keys=("cds", "level", "year")) -> DataFrame:
    """The latest usable fetch per page key (greatest fetched_at, then page_id)."""
    usable = parsed.filter(F.col("reason").isNull())
    payload = F.struct("page_id", "fetched_at", "race_cells", "place")
    order = F.struct("fetched_at", "page_id")
    return (usable.groupBy(*keys).agg(F.max_by(payload, order).alias("_p"))
            .select(*keys, "_p.*"))


def _state_name(county_codes: DataFrame) -> Column:
    return county_codes.select(F.max("state_name")).scalar()


def _place_name(county_codes: DataFrame) -> Column:
    return F.when(F.col("cds") == STATE_CDS, _state_name(county_codes)).otherwise(F.col("place"))


def homeless_counts_with_source(pages: DataFrame, county_codes: DataFrame) -> DataFrame:
    """Wide homeless student counts per (cds, year) with the page_id and fetched_at of the
    page they were read from."""
    chosen = latest_usable(parsed_pages(pages.filter(F.col("level").isin("county", "state"))),
                           keys=("cds", "year"))
    cells = F.col("race_cells")
    # Label texts, their rows and the column-3 text by row, computed once per page.
    staged = chosen.select(
        "cds", "year", _place_name(county_codes).alias("county"), "page_id", "fetched_at",
        F.transform(column_cells(cells, 1), lambda c: c["text"]).alias("_labels"),
        F.transform(column_cells(cells, 1), lambda c: c["row_index"]).alias("_rows"),
        column_by_row(cells, 3).alias("_counts"))
    counts = {col: parse_count(lookup_by_label(F.col("_labels"), F.col("_rows"),
                                               F.col("_counts"), label))
              for label, col in RACE_LABELS}
    return staged.select("cds", "year", "county",
                         *[counts[c].alias(c) for c in RACE_COLUMNS], "page_id", "fetched_at")


def homeless_counts_from_pages(pages: DataFrame, county_codes: DataFrame) -> DataFrame:
    """One wide row of homeless student counts by race per place (state and counties) and
    year, from the latest usable page of each (cds, year)."""
    return homeless_counts_with_source(pages, county_codes).drop("page_id", "fetched_at")


def _chosen_place_pages(pages: DataFrame, county_codes: DataFrame) -> DataFrame:
    """Latest usable state and county page per (cds, year), with its place name."""
    chosen = latest_usable(parsed_pages(pages.filter(F.col("level").isin("county", "state"))),
                           keys=("cds", "year"))
    return chosen.select("cds", "year", _place_name(county_codes).alias("county"), "race_cells")


def dwelling_counts_from_pages(pages: DataFrame, county_codes: DataFrame) -> DataFrame:
    """The dwelling-type cells of each race row of the latest state and county pages,
    as published text."""
    rows = _chosen_place_pages(pages, county_codes).select(
        "cds", "year", "county", "race_cells",
        F.explode(data_rows(F.col("race_cells"))).alias("_row"))
    cells, r = F.col("race_cells"), F.col("_row")
    return rows.select("cds", "year", "county", cell_text(cells, r, 1).alias("label"),
                       *[cell_text(cells, r, i).alias(name) for i, name in DWELLING_COLUMNS])


def dwelling_type_shares(pages: DataFrame, county_codes: DataFrame) -> DataFrame:
    """Homeless students by dwelling type per place and year, with each type's share; five
    rows per chosen page, even when its race table has no data rows."""
    rows = _chosen_place_pages(pages, county_codes).select(
        "cds", "year", "county", "race_cells",
        F.explode_outer(data_rows(F.col("race_cells"))).alias("_row"))
    cells, r = F.col("race_cells"), F.col("_row")
    long = rows.select("cds", "year", "county", F.explode(F.array(*[
        F.struct(F.lit(name).alias("dwelling"), cell_text(cells, r, i).alias("cell"))
        for i, name in DWELLING_COLUMNS])).alias("_d")).select("cds", "year", "county", "_d.*")
    agg = long.groupBy("cds", "year", "county", "dwelling").agg(
        sum_or_zero(parse_count(F.col("cell"))).alias("students"),
        F.count(F.when(F.col("cell") == "*", 1)).cast("int").alias("n_suppressed"))
    page_total = F.sum("students").over(Window.partitionBy("cds", "year"))
    return agg.select("cds", "year", "county", "dwelling", "students",
                      F.when(page_total != 0, ratio(F.col("students"), page_total)).alias("share"),
                      "n_suppressed")


def school_homeless_rate(pages: DataFrame) -> DataFrame:
    """Share of each school's cumulative enrollment that was homeless, per year."""
    chosen = latest_usable(parsed_pages(pages.filter(F.col("level") == "school")),
                           keys=("cds", "year"))
    rows = chosen.select("cds", "year", "race_cells",
                         F.explode_outer(data_rows(F.col("race_cells"))).alias("_row"))
    cells, r = F.col("race_cells"), F.col("_row")
    c3 = cell_text(cells, r, 3)
    per_row = rows.select("cds", "year", parse_count(cell_text(cells, r, 2)).alias("enr"),
                          parse_count(c3).alias("hl"), (c3 == "*").alias("supp"))
    agg = per_row.groupBy("cds", "year").agg(
        sum_or_zero("enr").alias("enrollment"), sum_or_zero("hl").alias("homeless"),
        F.count(F.when(F.coalesce(F.col("supp"), F.lit(False)), 1)).cast("int").alias(
            "n_suppressed"))
    return agg.select("cds", "year", "enrollment", "homeless", "n_suppressed",
                      F.when(F.col("enrollment") != 0,
                             ratio("homeless", "enrollment")).alias("rate"))


def page_counts(pages: DataFrame) -> DataFrame:
    """Homeless students per label of every usable page, in one array ``counts`` (label, students)."""
    cells = F.col("race_cells")
    staged = parsed_pages(pages).filter(F.col("reason").isNull()).select(
        "page_id", "cds", "level", "year", "fetched_at", data_rows(cells).alias("_rows"),
        column_by_row(cells, 1).alias("_labels"), column_by_row(cells, 3).alias("_students"))
    return staged.select("page_id", "cds", "level", "year", "fetched_at", F.transform(
        "_rows", lambda r: F.struct(
            F.try_element_at("_labels", r).alias("label"),
            parse_count(F.try_element_at("_students", r)).alias("students"))).alias("counts"))


def latest_counts(counts: DataFrame) -> DataFrame:
    """Homeless students per page key and label, from the latest page of each key."""
    latest = counts.groupBy("cds", "level", "year").agg(F.max_by(
        F.struct("page_id", "fetched_at", "counts"), F.struct("fetched_at", "page_id")).alias("_p"))
    return latest.select("cds", "level", "year", "_p.page_id", "_p.fetched_at", F.inline("_p.counts"))


def count_revisions(counts: DataFrame) -> DataFrame:
    """Every count that differs between the first and the latest page of a key (cds, level, year).

    A suppressed or missing count is null, and differs from any number.
    """
    order = F.struct("fetched_at", "page_id")
    ends = counts.groupBy("cds", "level", "year").agg(
        F.min_by("counts", order).alias("_first"), F.max_by("counts", order).alias("_latest"),
        F.count(F.lit(1)).alias("n_fetches"))
    # A page has about ten labels.
    labels = F.array_distinct(F.transform(F.concat("_first", "_latest"), lambda c: c["label"]))

    def students(page: str) -> Column:
        return F.try_element_at(F.filter(page, lambda c: c["label"].eqNullSafe(F.col("label"))),
                                F.lit(1))["students"]

    both = ends.withColumn("label", F.explode(labels)).select(
        "cds", "level", "year", "label", students("_first").alias("first_students"),
        students("_latest").alias("latest_students"), "n_fetches")
    return both.filter(~F.col("first_students").eqNullSafe(F.col("latest_students"))).select(
        "cds", "level", "year", "label", "first_students", "latest_students",
        (F.col("latest_students") - F.col("first_students")).alias("change"), "n_fetches")


def report_manifest(pages: DataFrame) -> DataFrame:
    """Expected state and county pages per year against what has landed."""
    parsed = parsed_pages(pages.filter(F.col("level").isin("county", "state")))
    per_key = parsed.groupBy("cds", "level", "year").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.max_by(F.col("page_id"), F.when(F.col("reason").isNull(),
                                          F.struct("fetched_at", "page_id"))).alias("_latest"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("_n_usable"))
    years = pages.select("year").distinct()
    codes = [(STATE_CDS, "state")] + [(f"{i:02d}", "county") for i in range(1, N_COUNTIES + 1)]
    expected = years.select("year", F.explode(F.array(*[
        F.struct(F.lit(c).alias("cds"), F.lit(lv).alias("level")) for c, lv in codes
    ])).alias("_k")).select("_k.cds", "_k.level", "year")
    out = expected.join(per_key, ["cds", "level", "year"], "left")
    n = F.coalesce(F.col("n_fetches"), F.lit(0)).cast("long")
    latest = F.when(F.col("_n_usable") > 0, F.col("_latest"))
    status = (F.when(F.col("_n_usable") > 0, F.lit("ok"))
              .when(F.col("n_fetches") > 0, F.lit("failed")).otherwise(F.lit("missing")))
    return out.select("cds", "level", "year", n.alias("n_fetches"),
                      latest.alias("latest_page_id"), status.alias("status"))


def html_table_cells(pages: DataFrame) -> DataFrame:
    """Every cell of every identified HTML table in the pages, as positioned text."""
    return cells_frame(pages)


def _county_rows(counts: DataFrame) -> DataFrame:
    return counts.filter((F.length("cds") == 2) & (F.col("cds") != STATE_CDS))


def _race_total() -> Column:
    return row_sum(RACE_COLUMNS, skip_nulls=True)


def homeless_share_by_county(pages: DataFrame, county_codes: DataFrame) -> DataFrame:
    """Latino share of homeless students per county page and year."""
    c = _county_rows(homeless_counts_from_pages(pages, county_codes))
    total = _race_total()
    share = F.when(total != 0, ratio(F.col("hispanic_or_latino"), total))
    return c.select("cds", "year", "county", F.col("hispanic_or_latino").alias("latino"),
                    total.alias("total"), share.alias("latino_share"),
                    (share * 100).alias("latino_percent"))


def homeless_share_by_year(pages: DataFrame, county_codes: DataFrame) -> DataFrame:
    """Statewide Latino percentage of homeless students, pooled over county rows."""
    c = _county_rows(homeless_counts_from_pages(pages, county_codes))
    agg = c.groupBy("year").agg(sum_or_zero("hispanic_or_latino").alias("latino"),
                                sum_or_zero(_race_total()).alias("total"))
    return agg.select("year", "latino", "total",
                      F.when(F.col("total") != 0,
                             ratio(F.col("latino") * 100, F.col("total"))).alias("percentage"))


def homeless_count_index(pages: DataFrame, county_codes: DataFrame) -> DataFrame:
    """Homeless students per county relative to the county's earliest year."""
    c = _county_rows(homeless_counts_from_pages(pages, county_codes)).withColumn(
        "total", _race_total())
    w = Window.partitionBy("cds")
    first_year = F.min("year").over(w)
    base = F.min_by("total", "year").over(w)
    return c.select("cds", "year", "county", "total", first_year.alias("first_year"),
                    ratio(F.col("total"), base).alias("trend_index"))
