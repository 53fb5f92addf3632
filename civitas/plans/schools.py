"""School enrollment and chronic absenteeism panels and the analyses built on them.

Both sources are yearly files stacked into one table.  Exact repeats are removed by an
aggregate keyed on the columns that identify a row (repeats are identical), which Spark
combines map-side before the shuffle.  County names in the enrollment files drift in case,
white space and Unicode form; they are resolved through the *distinct* raw names only, so
the Python normalisation step touches a few hundred strings, never the panel's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitas.functions.expressions import padded, ratio, row_sum, sum_or_zero, year_start_date
from civitas.functions.text import nfc, trim_space
from civitas.operators.stats import histogram, share_of_group
from civitas.sources.tables import GRADE_COLUMNS

# Ethnic codes of the enrollment files and their labels (8 "None" is not part of the panel).
ETHNIC_LABELS = {0: "Unknown", 1: "AIAN", 2: "Asian", 3: "PI", 4: "Filipino", 5: "Latino",
                 6: "Black", 7: "White", 8: "None", 9: "Bi/Multiracial"}
PANEL_ETHNIC_LABELS = {k: v for k, v in ETHNIC_LABELS.items() if k != 8}

ENROLLMENT_KEYS = ["academic_year", "cds_code", "ethnic", "gender"]
ABSENTEEISM_KEYS = ["academic_year", "aggregate_level", "county_code", "district_code",
                    "reporting_category", "school_code"]

# Absenteeism reporting categories: the nine race and ethnicity groups, the five grade bands
# (kindergarten coded GRKN after recoding GRK) and the all-students total.
RACE_CATEGORIES = ["RB", "RI", "RA", "RF", "RH", "RD", "RP", "RT", "RW"]
GRADE_BANDS = ["GRKN", "GR13", "GR46", "GR78", "GR912"]
ALL_STUDENTS = "TA"
# Label of a school where no ethnic group holds more than half of the enrollment.
MIXED = "Mixed"

# Default school years of the one-year analyses, and the county size shown in the trend index.
MAJORITY_YEAR = "2021-22"
ABSENCE_HISTOGRAM_YEAR = "2018-19"
ABSENCE_LABEL_YEAR = "2020-21"
INDEX_MIN_COUNT = 10000


def code_label(code: Column | str, labels: dict[int, str]) -> Column:
    """Label of an integer code from a constant table; unlisted codes give null."""
    code = F.col(code) if isinstance(code, str) else code
    table = F.create_map(*[x for k, v in labels.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(table, code)


# ---------------------------------------------------------------------------------------
# Enrollment
# ---------------------------------------------------------------------------------------

def distinct_enrollment(enrollment: DataFrame) -> DataFrame:
    """One row per (year, school, ethnic code, gender); repeats are identical copies."""
    return enrollment.dropDuplicates(ENROLLMENT_KEYS)


def _name_key(c: Column) -> Column:
    return F.lower(nfc(trim_space(c)))


def county_resolution(enrollment: DataFrame, county_codes: DataFrame) -> DataFrame:
    """Raw county text of the enrollment files -> county_codes name (trim, NFC, case folded).

    Built from the distinct raw names, so its size is bounded by the spellings in use.
    """
    raw = enrollment.select(F.col("county").alias("raw_county")).distinct()
    raw = raw.withColumn("_key", _name_key(F.col("raw_county")))
    codes = county_codes.select(_name_key(F.col("county_name")).alias("_key"),
                                F.col("county_name").alias("resolved_county"),
                                "county_number")
    return raw.join(codes, "_key", "left").drop("_key")


def enrollment_panel(enrollment: DataFrame, county_codes: DataFrame) -> DataFrame:
    """One clean row per distinct enrollment row with year tag, county and ethnic label."""
    e = distinct_enrollment(enrollment)
    names = county_resolution(enrollment, county_codes)
    e = e.join(names, e["county"].eqNullSafe(names["raw_county"]), "left")
    return e.select(
        F.substring("academic_year", 1, 4).alias("year"), "academic_year", "cds_code",
        F.col("resolved_county").alias("county"), "district", "school", "ethnic",
        code_label("ethnic", PANEL_ETHNIC_LABELS).alias("ethnic_label"), "gender",
        *GRADE_COLUMNS, "enr_total")


def enrollment_panel_with_number(enrollment: DataFrame, county_codes: DataFrame) -> DataFrame:
    """Distinct enrollment rows with the resolved county number and ethnic label."""
    e = distinct_enrollment(enrollment)
    names = county_resolution(enrollment, county_codes)
    e = e.join(names, e["county"].eqNullSafe(names["raw_county"]), "left")
    return e.select("academic_year", "county_number", "ethnic",
                    code_label("ethnic", PANEL_ETHNIC_LABELS).alias("ethnic_label"),
                    "enr_total")


def school_ethnic_shares(enrollment: DataFrame, academic_year: str | None) -> DataFrame:
    """Per (academic_year, cds_code, school, ethnic): count and share of the school's total."""
    e = enrollment if academic_year is None else enrollment.filter(
        F.col("academic_year") == academic_year)
    e = distinct_enrollment(e)
    c = e.groupBy("academic_year", "cds_code", "school", "ethnic").agg(
        F.sum("enr_total").alias("count"))
    return c.withColumn("share", share_of_group("count", ["academic_year", "cds_code", "school"]))


def _majority(shares: DataFrame) -> DataFrame:
    label = code_label("ethnic", ETHNIC_LABELS)
    agg = shares.groupBy("academic_year", "cds_code", "school").agg(
        F.max(F.when(F.col("share") > 0.5, label)).alias("_major"))
    return agg.select("academic_year", "cds_code", "school",
                      F.coalesce("_major", F.lit(MIXED)).alias("major"))


def school_majority_label(enrollment: DataFrame, academic_year: str = MAJORITY_YEAR
                          ) -> DataFrame:
    """Each school's ethnic group holding strictly more than half its enrollment, else Mixed."""
    return _majority(school_ethnic_shares(enrollment, academic_year)).select(
        "cds_code", "school", "major")


def _label_frequency(labels: DataFrame, by: list[str]) -> DataFrame:
    c = labels.groupBy(*by, "major").agg(F.count(F.lit(1)).alias("n_schools"))
    return c.withColumn("share", ratio(F.col("n_schools"),
                                       F.sum("n_schools").over(Window.partitionBy(*by))))


def school_majority_frequency(enrollment: DataFrame, academic_year: str = MAJORITY_YEAR
                              ) -> DataFrame:
    """Share of schools carrying each majority label in one year."""
    return _label_frequency(school_majority_label(enrollment, academic_year), []).select(
        "major", "n_schools", "share")


def school_majority_by_year(enrollment: DataFrame) -> DataFrame:
    """Share of schools carrying each majority label, per year."""
    labels = _majority(school_ethnic_shares(enrollment, None))
    return _label_frequency(labels, ["academic_year"]).select(
        "academic_year", "major", "n_schools", "share")


def school_concentration_histogram(enrollment: DataFrame, academic_year: str = MAJORITY_YEAR
                                   ) -> DataFrame:
    """30-bin histogram over schools of the largest ethnic group's share."""
    shares = school_ethnic_shares(enrollment, academic_year)
    top = shares.groupBy("cds_code", "school").agg(F.max("share").alias("max_share"))
    return histogram(top, "max_share")


def school_share_histogram(enrollment: DataFrame, academic_year: str = MAJORITY_YEAR
                           ) -> DataFrame:
    """Per ethnic label, 30-bin histogram of that group's school shares, edges shared."""
    shares = school_ethnic_shares(enrollment, academic_year).withColumn(
        "ethnic_label", code_label("ethnic", ETHNIC_LABELS))
    return histogram(shares, "share", by=["ethnic_label"])


def enrollment_by_grade(enrollment: DataFrame) -> DataFrame:
    """Enrollment per year and grade column, without the ungraded counts."""
    e = distinct_enrollment(enrollment)
    grades = [g for g in GRADE_COLUMNS if not g.startswith("ungr")]
    sums = e.groupBy(F.substring("academic_year", 1, 4).alias("year")).agg(
        *[F.sum(g).alias(g) for g in grades])
    return sums.select("year", F.explode(F.array(*[
        F.struct(F.lit(g).alias("grade"), F.col(g).alias("count")) for g in grades])
    ).alias("_g")).select("year", "_g.grade", F.col("_g.count").cast("long").alias("count"))


def enrollment_by_race(enrollment: DataFrame) -> DataFrame:
    """Enrollment per year and ethnic label (unlabelled codes form one group)."""
    e = distinct_enrollment(enrollment)
    return e.groupBy(F.substring("academic_year", 1, 4).alias("year"),
                     code_label("ethnic", PANEL_ETHNIC_LABELS).alias("ethnic_label")).agg(
        F.sum("enr_total").alias("count"))


def _county_counts(enrollment: DataFrame, county_codes: DataFrame) -> DataFrame:
    """Enrollment per (year, resolved county) from a pre-aggregated panel.

    Rows are summed per raw county spelling first, so the name join sees one row per
    (year, spelling) rather than one per school row.
    """
    e = distinct_enrollment(enrollment)
    per_raw = e.groupBy(F.substring("academic_year", 1, 4).alias("year"),
                        F.col("county").alias("raw_county"), "ethnic").agg(
        F.sum("enr_total").alias("count"))
    names = county_resolution(enrollment, county_codes)
    j = per_raw.join(names, "raw_county", "left")
    return j.select("year", F.col("resolved_county").alias("county"),
                    code_label("ethnic", PANEL_ETHNIC_LABELS).alias("ethnic_label"), "count")


def grade_progression_by_county(enrollment: DataFrame, county_codes: DataFrame) -> DataFrame:
    """Students of each grade next to those of the following grade one year later, per county.

    Rows only exist for a county and year followed by the next calendar year; unresolved county
    names form one group.
    """
    grades = [g for g in GRADE_COLUMNS if not g.startswith("ungr")]
    per_raw = distinct_enrollment(enrollment).groupBy(
        F.substring("academic_year", 1, 4).alias("year"), F.col("county").alias("raw_county")).agg(
        *[F.sum(g).alias(g) for g in grades])
    names = county_resolution(enrollment, county_codes)
    sums = per_raw.join(names, "raw_county", "left").groupBy(
        "year", F.col("resolved_county").alias("county")).agg(*[F.sum(g).alias(g) for g in grades])
    later = F.lead(F.struct("year", *grades)).over(Window.partitionBy("county").orderBy("year"))
    both = sums.withColumn("later", later).filter(
        F.col("later.year").cast("int") == F.col("year").cast("int") + 1)
    steps = F.explode(F.array(*[F.struct(
        F.lit(g).alias("grade"), F.col(g).cast("long").alias("students"),
        F.col(f"later.{up}").cast("long").alias("next_students"))
        for g, up in zip(grades, grades[1:])]))
    return both.select("year", "county", steps.alias("s")).select("year", "county", "s.*").withColumn(
        "ratio", ratio("next_students", "students"))


def _county_index(enrollment: DataFrame, county_codes: DataFrame) -> DataFrame:
    c = _county_counts(enrollment, county_codes).groupBy("year", "county").agg(
        F.sum("count").alias("count"))
    w = Window.partitionBy("county")
    base = F.min_by("count", "year").over(w)
    return c.withColumn("prop", ratio(F.col("count"), base))


def county_enrollment_index(enrollment: DataFrame, county_codes: DataFrame) -> DataFrame:
    """County enrollment relative to the county's first panel year; counties above 10,000
    students that year (the filter comes after the index)."""
    return _county_index(enrollment, county_codes).filter(
        F.col("count") > INDEX_MIN_COUNT).select("year", "county", "count", "prop")


def _county_latino_share(enrollment: DataFrame, county_codes: DataFrame) -> DataFrame:
    c = _county_counts(enrollment, county_codes).groupBy("year", "county", "ethnic_label").agg(
        F.sum("count").alias("count"))
    c = c.withColumn("prop", ratio(F.col("count"),
                                   F.sum("count").over(Window.partitionBy("year", "county"))))
    return c.filter(F.col("ethnic_label") == "Latino").select(
        "year", "county", F.col("prop").alias("prop_latino"))


def county_group_share(enrollment: DataFrame, county_codes: DataFrame) -> DataFrame:
    """Latino share of enrollment per resolved county and year."""
    return _county_latino_share(enrollment, county_codes)


def county_index_with_share(enrollment: DataFrame, county_codes: DataFrame) -> DataFrame:
    """Unfiltered county enrollment index joined with the Latino share."""
    idx = _county_index(enrollment, county_codes).filter(F.col("county").isNotNull())
    share = _county_latino_share(enrollment, county_codes)
    return idx.join(share, ["year", "county"]).select("year", "county", "count", "prop",
                                                      "prop_latino")


def enrollment_total_check(enrollment: DataFrame, county_codes: DataFrame) -> DataFrame:
    """Per academic year: stored rows, repeats, total mismatches and unknown counties."""
    stored = enrollment.groupBy("academic_year").agg(F.count(F.lit(1)).alias("n_rows"))
    e = distinct_enrollment(enrollment)
    names = county_resolution(enrollment, county_codes)
    e = e.join(names, e["county"].eqNullSafe(names["raw_county"]), "left")
    grade_sum = row_sum(GRADE_COLUMNS, skip_nulls=False)
    d = e.groupBy("academic_year").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.count(F.when(~grade_sum.eqNullSafe(F.col("enr_total")), 1)).alias("n_mismatch"),
        F.count(F.when(F.col("resolved_county").isNull(), 1)).alias("n_unknown_county"))
    out = stored.join(d, "academic_year", "left")
    return out.select("academic_year", "n_rows",
                      (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"),
                      F.col("n_mismatch").cast("long"), F.col("n_unknown_county").cast("long"))


# ---------------------------------------------------------------------------------------
# Absenteeism
# ---------------------------------------------------------------------------------------

def school_cds(county: Column | str, district: Column | str, school: Column | str) -> Column:
    """14-digit school key: county (2) + district (5) + school (7), zero-padded; null if any
    part is null."""
    return F.concat(padded(county, 2), padded(district, 5), padded(school, 7))


# Values kept per level of a quantile sketch; ranks are then right to about 0.4 %.
SKETCH_SIZE = 800


def absenteeism_panel(absenteeism: DataFrame) -> DataFrame:
    """School-level rows, repeats once, with the 14-digit key and 'GRK' recoded to 'GRKN'."""
    s = absenteeism.filter(F.col("aggregate_level") == "S").dropDuplicates(ABSENTEEISM_KEYS)
    cat = F.col("reporting_category")
    return s.select(
        "academic_year", school_cds("county_code", "district_code", "school_code").alias(
            "cds_code"), "county_code", "district_code", "school_code", "county_name",
        "district_name", "school_name", "charter_school",
        F.when(cat == "GRK", F.lit("GRKN")).otherwise(cat).alias("reporting_category"),
        F.col("eligible_cumulative_enrollment").alias("eligible"),
        F.col("chronic_absenteeism_count").alias("chronic"))


def _pooled_rate(df: DataFrame, by: list[str], extra: list[Column] = ()) -> DataFrame:
    agg = df.groupBy(*by).agg(sum_or_zero("chronic").alias("chronic"),
                              sum_or_zero("eligible").alias("eligible"), *extra)
    return agg.withColumn("rate", ratio(F.col("chronic"), F.col("eligible")))


def absence_rate_summaries(absenteeism: DataFrame) -> DataFrame:
    """One summary per year and category of the schools' absence rates: their number ``n_rates`` and a
    quantile ``sketch``, a few kilobytes for any number of schools."""
    rates = absenteeism_panel(absenteeism).filter(F.col("chronic").isNotNull() & (F.col("eligible") > 0))
    return rates.groupBy("academic_year", "reporting_category").agg(
        F.count(F.lit(1)).alias("n_rates"),
        F.kll_sketch_agg_double(F.col("chronic") / F.col("eligible"), SKETCH_SIZE).alias("sketch"))


def extend_summaries(absenteeism: DataFrame, path: str) -> DataFrame:
    """Store the summaries of the given files' years below ``path``, and return those of all years.

    Years that were stored before are replaced; the others' files aren't needed again.
    """
    summaries = absence_rate_summaries(absenteeism)
    summaries.write.partitionBy("academic_year").option("partitionOverwriteMode", "dynamic").mode(
        "overwrite").parquet(path)
    return absenteeism.sparkSession.read.schema(summaries.schema).parquet(path)


def absence_rate_quantiles(summaries: DataFrame) -> DataFrame:
    """Quantiles of school absence rates per category, for each year and over all years (``all``), from
    stored summaries alone."""
    merged = summaries.groupBy("reporting_category").agg(
        F.sum("n_rates").alias("n_rates"), F.kll_merge_agg_double("sketch").alias("sketch"))
    columns = ["academic_year", "reporting_category", "n_rates", "sketch"]
    every = summaries.select(columns).union(merged.withColumn("academic_year", F.lit("all")).select(columns))
    return every.select(*columns[:3], *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100)).alias(f"p{p}")
        for p in (10, 25, 50, 75, 90)])


def absenteeism_by_race(absenteeism: DataFrame) -> DataFrame:
    """Pooled chronic absenteeism rate per year and race category."""
    p = absenteeism_panel(absenteeism).filter(F.col("reporting_category").isin(RACE_CATEGORIES))
    return _pooled_rate(p, ["academic_year", "reporting_category"]).select(
        "academic_year", "reporting_category", "chronic", "eligible", "rate")


def absenteeism_by_grade(absenteeism: DataFrame) -> DataFrame:
    """Pooled chronic absenteeism rate per year and grade band, with a date."""
    p = absenteeism_panel(absenteeism).filter(F.col("reporting_category").isin(GRADE_BANDS))
    r = _pooled_rate(p, ["academic_year", "reporting_category"])
    return r.select("academic_year", year_start_date("academic_year").alias("year_date"),
                    "reporting_category", "chronic", "eligible", "rate")


def absenteeism_by_county(absenteeism: DataFrame) -> DataFrame:
    """Pooled all-students chronic absenteeism rate per county name and year."""
    p = absenteeism_panel(absenteeism).filter(F.col("reporting_category") == ALL_STUDENTS)
    return _pooled_rate(p, ["academic_year", "county_name"]).select(
        "academic_year", "county_name", "chronic", "eligible", "rate")


def absenteeism_by_charter(absenteeism: DataFrame) -> DataFrame:
    """Pooled all-students chronic absenteeism rate per year of charter and other schools."""
    p = absenteeism_panel(absenteeism).filter(F.col("reporting_category") == ALL_STUDENTS)
    return _pooled_rate(p, ["academic_year", "charter_school"]).select(
        "academic_year", "charter_school", "chronic", "eligible", "rate")


def absenteeism_by_district(absenteeism: DataFrame) -> DataFrame:
    """Pooled all-students chronic absenteeism rate per district and year."""
    p = absenteeism_panel(absenteeism).filter(F.col("reporting_category") == ALL_STUDENTS)
    p = p.withColumn("cd_code", F.concat(padded("county_code", 2), padded("district_code", 5)))
    r = _pooled_rate(p, ["academic_year", "cd_code"],
                     [F.count_distinct("school_code").alias("n_schools")])
    return r.select("academic_year", "cd_code", "chronic", "eligible", "rate",
                    F.col("n_schools").cast("long"))


def school_absence_rate_histogram(absenteeism: DataFrame,
                                  academic_year: str = ABSENCE_HISTOGRAM_YEAR) -> DataFrame:
    """30-bin histogram of school chronic absenteeism rates in one year."""
    p = absenteeism_panel(absenteeism.filter(F.col("academic_year") == academic_year))
    p = p.filter((F.col("reporting_category") == ALL_STUDENTS) & F.col("chronic").isNotNull()
                 & (F.col("eligible") > 0))
    return histogram(p.select((F.col("chronic") / F.col("eligible")).alias("rate")), "rate")


def school_absence_by_majority_label(enrollment: DataFrame, absenteeism: DataFrame,
                                     academic_year: str = ABSENCE_LABEL_YEAR) -> DataFrame:
    """Pooled absenteeism of schools grouped by majority label, one year."""
    labels = school_majority_label(enrollment, academic_year)
    p = absenteeism_panel(absenteeism.filter(F.col("academic_year") == academic_year)).filter(
        F.col("reporting_category") == ALL_STUDENTS)
    per_school = p.groupBy("cds_code").agg(
        F.sum("chronic").alias("chronic"), F.sum("eligible").alias("eligible"))
    j = labels.join(per_school, "cds_code")
    return _pooled_rate(j, ["major"], [F.count(F.lit(1)).alias("n_schools")]).select(
        "major", F.col("n_schools").cast("long"), "chronic", "eligible", "rate")


def absenteeism_quality_check(absenteeism: DataFrame) -> DataFrame:
    """Stored and repeated rows, suppressed, impossible and GRK rows per year."""
    stored = absenteeism.groupBy("academic_year").agg(F.count(F.lit(1)).alias("n_rows"))
    d = absenteeism.dropDuplicates(ABSENTEEISM_KEYS)
    c, e = F.col("chronic_absenteeism_count"), F.col("eligible_cumulative_enrollment")
    agg = d.groupBy("academic_year").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.count(F.when(F.col("aggregate_level") == "S", 1)).alias("n_school_rows"),
        F.count(F.when(c.isNull() | e.isNull(), 1)).alias("n_suppressed"),
        F.count(F.when(c > e, 1)).alias("n_impossible"),
        F.count(F.when(F.col("reporting_category") == "GRK", 1)).alias("n_grk"))
    out = stored.join(agg, "academic_year", "left")
    return out.select("academic_year", "n_rows",
                      (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"),
                      *[F.col(c).cast("long") for c in ("n_school_rows", "n_suppressed",
                                                        "n_impossible", "n_grk")])


def county_year_profile(enrollment: DataFrame, absenteeism: DataFrame, pages: DataFrame,
                        county_codes: DataFrame) -> DataFrame:
    """One row per (county_number, academic_year) from enrollment, absenteeism and pages."""
    from civitas.plans.reports import RACE_COLUMNS, homeless_counts_from_pages
    e = enrollment_panel_with_number(enrollment, county_codes).filter(
        F.col("county_number").isNotNull())
    enr = e.groupBy("county_number", "academic_year").agg(
        F.sum("enr_total").alias("enrollment"),
        F.sum(F.when(F.col("ethnic_label") == "Latino", F.col("enr_total"))).alias("_lat"))
    enr = enr.select("county_number", "academic_year", "enrollment",
                     ratio(F.coalesce("_lat", F.lit(0)), F.col("enrollment")).alias(
                         "latino_share"))
    p = absenteeism_panel(absenteeism).filter(F.col("reporting_category") == ALL_STUDENTS)
    ab = _pooled_rate(p, ["county_code", "academic_year"]).select(
        F.col("county_code").alias("county_number"), "academic_year",
        F.col("rate").alias("absence_rate"))
    hc = homeless_counts_from_pages(pages, county_codes)
    hc = hc.filter((F.length("cds") == 2) & (F.col("cds") != "00")).select(
        F.col("cds").cast("int").alias("county_number"), F.col("year").alias("academic_year"),
        row_sum(RACE_COLUMNS).alias("homeless"))
    keys = ["county_number", "academic_year"]
    out = enr.join(ab, keys, "full").join(hc, keys, "full")
    names = county_codes.select("county_number", "county_name")
    out = out.join(names, "county_number")
    return out.select("county_number", "academic_year", "county_name", "enrollment",
                      "latino_share", "absence_rate", F.col("homeless").cast("long"))


def school_segregation_by_county(enrollment: DataFrame, county_codes: DataFrame) -> DataFrame:
    """How unevenly ethnic groups are spread over a county's schools each year, from 0 (all schools mirror
    the county) to 1 (no school is mixed), and how much of it lies between and within districts.

    A place with n students, n_g of them in group g, has diversity E with n·E = n·ln n - Σ n_g·ln n_g, so
    the weighted diversity of all schools or districts is a plain sum.
    """
    county = ["year", "county"]
    cells = enrollment_panel(enrollment, county_codes).groupBy(
        *county, F.substring("cds_code", 1, 7).alias("district"), "cds_code", "ethnic").agg(
        F.sum("enr_total").alias("n"))

    def spread(n: Column) -> Column:
        return F.when(n > 0, n * F.log(n)).otherwise(0.0)

    def diversity(level: str, place: list[str]) -> DataFrame:
        places = cells.groupBy(*county, *place, "ethnic").agg(F.sum("n").alias("n")).groupBy(
            *county, *place).agg(F.sum("n").alias("n"), F.sum(spread(F.col("n"))).alias("groups"))
        return places.groupBy(*county).agg(
            F.lit(level).alias("level"), F.sum("n").alias("n"), F.count(F.when(F.col("n") > 0, 1)).alias("places"),
            F.sum(spread(F.col("n")) - F.col("groups")).alias("diversity"))

    levels = diversity("county", []).union(diversity("district", ["district"])).union(
        diversity("school", ["cds_code"]))

    def of(level: str, column: str) -> Column:
        return F.max(F.when(F.col("level") == level, F.col(column)))

    def share(part: Column) -> Column:
        return F.when(F.col("total") > 0, F.when(F.abs(part) > 1e-9 * F.col("total"), part / F.col("total")).otherwise(0.0))

    by_county = levels.groupBy(*county).agg(
        F.coalesce(of("county", "n"), F.lit(0)).alias("students"), of("school", "places").alias("n_schools"),
        *[of(level, "diversity").alias(name) for level, name in (
            ("county", "total"), ("district", "districts"), ("school", "schools"))])
    total, districts, schools = map(F.col, ("total", "districts", "schools"))
    return by_county.select(
        *county, "students", "n_schools", share(total - schools).alias("segregation"),
        share(total - districts).alias("between_districts"), share(districts - schools).alias("within_districts"))


def school_register(enrollment: DataFrame, absenteeism: DataFrame, pages: DataFrame) -> DataFrame:
    """Every school in the enrollment, absenteeism or homeless report files, with its names and the number
    of years in each, to show which schools can be joined."""
    from civitas.plans.reports import school_homeless_rate

    def listed(rows: DataFrame, source: str, year: str, name: Column) -> DataFrame:
        return rows.select("cds_code", F.lit(source).alias("source"), F.col(year).alias("year"),
                           name.cast("string").alias("name")).distinct()

    rows = listed(enrollment, "enrollment", "academic_year", F.col("school")).union(
        listed(absenteeism_panel(absenteeism), "absenteeism", "academic_year", F.col("school_name"))).union(
        listed(school_homeless_rate(pages).withColumnRenamed("cds", "cds_code"), "page", "year", F.lit(None)))

    def years(source: str) -> Column:
        return F.size(F.collect_set(F.when(F.col("source") == source, F.col("year")))).alias(f"{source}_years")

    # Few spellings are left per school, so names are normalised after the grouping.
    schools = rows.filter("cds_code IS NOT NULL").groupBy("cds_code").agg(
        F.collect_set("name").alias("spellings"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        *map(years, ("enrollment", "absenteeism", "page")))
    names = schools.select("cds_code", F.explode("spellings").alias("name")).select(
        "cds_code", trim_space(nfc("name")).alias("name")).filter("name <> ''").groupBy("cds_code").agg(
        F.array_join(F.array_sort(F.collect_set("name")), " | ").alias("names"))
    return schools.join(names, "cds_code", "left").select(
        "cds_code", F.coalesce("names", F.lit("")).alias("names"), "first_year", "last_year",
        "enrollment_years", "absenteeism_years", "page_years")
