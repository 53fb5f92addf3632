"""County by race estimates of homeless people.

The estimate scales the homeless students counted in school reports by a survey multiplier:
doubled-up people per doubled-up school-age child, by race group.  Population and
doubled-up totals are attached for context, each with its within-county share.

The inputs of the final joins are small by construction (counties times seven race groups),
whatever the size of the microdata and page tables they are derived from; the heavy work is
the single classification pass over persons and the single parse of the pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitas.functions.expressions import product, ratio
from civitas.functions.text import clean_name, parse_count, strip_suffix, trim_space
from civitas.operators.stats import share_of_group
from civitas.plans import housing, reports
from civitas.session import stored

# Report year of the student counts behind the published estimate, and the population a
# county by race cell needs (strictly more) to be estimated.
REPORT_YEAR = "2022-23"
MIN_POPULATION = 1000
# Doubled-up persons in the sample that make a county's own multiplier reliable.
MIN_PERSONS = 30

# Census population columns and the race group each one feeds.
POPULATION_GROUPS = [("White", "white"), ("Black", "black"), ("AIAN", "aian"),
                     ("Other", "other_race"), ("Two or More", "two_or_more"),
                     ("Latino", "latino")]

# Student count columns and the race group each one feeds (AAPI is built from three).
STUDENT_GROUPS = [("Black", "african_american"), ("AIAN", "american_indian_or_alaska_native"),
                  ("Latino", "hispanic_or_latino"), ("White", "white"),
                  ("Two or More", "two_or_more_races"), ("Other", "not_reported")]
STUDENT_AAPI = ["asian", "filipino", "pacific_islander"]

ESTIMATE_COLUMNS = ["county", "race", "students", "total", "total_prop", "estimated_total",
                    "estimated_total_se", "estimated_prop", "doubledup", "doubledup_se",
                    "doubledup_prop"]
PUBLISHED_COLUMNS = [c for c in ESTIMATE_COLUMNS if not c.endswith("_se")]


def _unpivot(df: DataFrame, ids: list[str], groups: list[tuple[str, Column]], name: str,
             value: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(g).alias(name), v.alias(value)) for g, v in groups])
    return df.select(*ids, F.explode(pairs).alias("_p")).select(*ids, f"_p.{name}",
                                                                f"_p.{value}")


def population_long(census_population: DataFrame, county_codes: DataFrame) -> DataFrame:
    """Census population by county (state row included) and the seven race groups."""
    state = county_codes.select(F.max("state_name")).scalar()
    label = trim_space("label")
    county = clean_name(trim_space(strip_suffix(label, F.concat(F.lit(" County, "), state))))
    cells = {c: parse_count(c) for c in ("white", "black", "aian", "asian", "pacific_islander",
                                          "other_race", "two_or_more", "latino")}
    long = _unpivot(census_population.select(county.alias("county"), *[
        v.alias(k) for k, v in cells.items()]), ["county"],
        [(g, F.col(c)) for g, c in POPULATION_GROUPS]
        + [("AAPI", F.col("asian") + F.col("pacific_islander"))], "race", "total")
    return long.select("county", "race", F.col("total").cast("long").alias("total"))


def student_counts_long(pages: DataFrame, county_codes: DataFrame,
                        year: str = REPORT_YEAR) -> DataFrame:
    """Homeless student counts of one report year by place and the seven race groups."""
    wide = reports.homeless_counts_from_pages(pages.filter(F.col("year") == year), county_codes)
    return students_long_from_counts(wide.filter(F.col("year") == year), ["county"])


def students_long_from_counts(wide: DataFrame, ids: list[str]) -> DataFrame:
    """Wide student counts to long form over the seven race groups (AAPI from three columns)."""
    aapi_sum = F.aggregate(F.array(*[F.coalesce(F.col(c), F.lit(0)) for c in STUDENT_AAPI]),
                           F.lit(0).cast("long"), lambda acc, v: acc + v)
    aapi = F.when(aapi_sum != 0, aapi_sum)
    groups = [(g, F.col(c)) for g, c in STUDENT_GROUPS] + [("AAPI", aapi)]
    long = _unpivot(wide, ids, groups, "race", "students")
    return long.filter(F.col("students").isNotNull()).select(
        *ids, "race", F.col("students").cast("long").alias("students"))


def multiplier_expansion(pages: DataFrame, persons: DataFrame, county_codes: DataFrame,
                         year: str = REPORT_YEAR, sample_year: int = housing.SAMPLE_YEAR
                         ) -> DataFrame:
    """Observed homeless students scaled by the statewide multiplier of their race group."""
    s = student_counts_long(pages, county_codes, year)
    m = housing.student_multipliers(persons).filter(F.col("year") == sample_year)
    j = s.join(m.select(F.col("race_comb").alias("race"), "mult", "mult_se"), "race")
    return j.select("county", "race", "students", "mult",
                    product("students", "mult").alias("estimated_total"),
                    product("students", "mult_se").alias("estimated_total_se"))


def combine_estimates(students: DataFrame, population: DataFrame, multipliers: DataFrame,
                      doubled_up: DataFrame, by: tuple[str, ...] = (),
                      min_population: int = MIN_POPULATION,
                      key_values: DataFrame | None = None) -> DataFrame:
    """The final county by race table from its four inputs.

    ``students`` (county, race, students), ``population`` (county, race, total),
    ``multipliers`` (race, mult, mult_se) and ``doubled_up`` (county, race, count,
    count_se); names must already be in their join form.  ``by`` adds keys (such as the report
    year) present in ``students``; shares are then computed within (by, county).

    Order matters: ``total_prop`` is taken before the population filter, ``estimated_prop``
    after it, and rows only present in the doubled-up totals come back after both.
    """
    keys = [*by, "county"]
    if by:
        # Population and doubled-up totals do not vary with the extra keys: pair them with
        # every value of the keys that occurs in the student counts.
        # The few key values travel as one array from a scalar subquery and are exploded,
        # so this needs no join.
        source = students if key_values is None else key_values
        keys_array = source.select(F.array_sort(F.collect_set(F.struct(*by)))).scalar()
        population = population.withColumn("_k", F.explode(keys_array)).select("_k.*", "*")
        doubled_up = doubled_up.withColumn("_k", F.explode(keys_array)).select("_k.*", "*")
        population, doubled_up = population.drop("_k"), doubled_up.drop("_k")
    sp = students.join(population, [*keys, "race"], "full")
    sp = sp.withColumn("total_prop", share_of_group("total", keys))
    sp = sp.filter(F.col("total") > min_population)
    sp = sp.join(F.broadcast(multipliers), "race")
    sp = sp.withColumns({
        "estimated_total": F.when(F.col("students").isNull(), F.lit(0.0)).otherwise(
            product("students", "mult")),
        "estimated_total_se": F.when(F.col("students").isNull(), F.lit(0.0)).otherwise(
            product("students", "mult_se"))})
    sp = sp.withColumn("estimated_prop", share_of_group("estimated_total", keys))
    d = doubled_up.select(*keys, "race", F.col("count").alias("doubledup"),
                          F.col("count_se").alias("doubledup_se"))
    out = sp.join(d, [*keys, "race"], "full")
    out = out.withColumn("doubledup_prop", share_of_group("doubledup", keys, skip_nulls=True))
    return out.select(*by, *ESTIMATE_COLUMNS)


def estimate_inputs(persons: DataFrame, census_population: DataFrame, county_codes: DataFrame,
                    sample_year: int = housing.SAMPLE_YEAR):
    """Population, multipliers and doubled-up totals in join form."""
    population = population_long(census_population, county_codes)
    totals, multipliers = housing.totals_and_multipliers(persons, county_codes)
    mult = multipliers.filter(F.col("year") == sample_year).select(
        F.col("race_comb").alias("race"), "mult", "mult_se")
    du = totals.filter(
        F.col("year") == sample_year).select(
        clean_name("county").alias("county"), F.col("race_comb").alias("race"),
        "count", "count_se")
    return population, mult, du


def homeless_estimates(persons: DataFrame, pages: DataFrame, census_population: DataFrame,
                       county_codes: DataFrame, year: str = REPORT_YEAR,
                       sample_year: int = housing.SAMPLE_YEAR) -> DataFrame:
    """Estimated homeless people, population and doubled-up counts by county and race group,
    with within-county shares; the state is one more county."""
    population, mult, du = estimate_inputs(persons, census_population, county_codes,
                                           sample_year)
    s = student_counts_long(pages, county_codes, year).select(
        clean_name("county").alias("county"), "race", "students")
    return combine_estimates(s, population, mult, du)


def expand_by_county(cells: DataFrame, state: DataFrame, counties: DataFrame,
                     min_persons: int = MIN_PERSONS) -> DataFrame:
    """Estimated homeless people with the county's own multiplier where it is reliable.

    ``cells`` (county, race, students, total, is_county), ``state`` (race, mult, mult_se) and
    ``counties`` (county, race, mult, mult_se, n_persons).  A county multiplier is used when it is
    finite and rests on at least ``min_persons`` doubled-up persons; missing students estimate 0.
    """
    own = counties.select("county", "race", "n_persons", F.struct(
        F.lit("county").alias("source"), "mult", "mult_se").alias("own"))
    j = cells.join(own, ["county", "race"], "left").join(F.broadcast(state.select(
        "race", F.struct(F.lit("state").alias("source"), "mult", "mult_se").alias("whole"))), "race")
    reliable = (F.abs("own.mult") < F.lit(float("inf"))) & (F.col("n_persons") >= min_persons)
    j = j.withColumn("m", F.when(F.col("is_county") & reliable, F.col("own")).otherwise(
        F.col("whole")))

    def estimate(factor: str) -> Column:
        return F.when(F.col("students").isNull(), F.lit(0.0)).otherwise(product("students", factor))

    return j.select(
        "county", "race", "students", "total",
        F.when(F.col("is_county"), F.coalesce("n_persons", F.lit(0))).alias("n_persons"),
        F.col("m.source").alias("multiplier_source"), "m.mult", "m.mult_se",
        estimate("m.mult").alias("estimated_total"),
        estimate("m.mult_se").alias("estimated_total_se")).withColumn(
        "estimated_prop", share_of_group("estimated_total", ["county"]))


def homeless_estimates_county_multipliers(
        persons: DataFrame, pages: DataFrame, census_population: DataFrame,
        county_codes: DataFrame, year: str = REPORT_YEAR, sample_year: int = housing.SAMPLE_YEAR,
        min_persons: int = MIN_PERSONS) -> DataFrame:
    """The estimate with each county's own multiplier where the sample supports one, and the
    statewide one elsewhere; the state row always takes the statewide one."""
    state_name = county_codes.select(F.max("state_name")).scalar()
    cells = homeless_estimates(persons, pages, census_population, county_codes, year,
                               sample_year).filter(F.col("total").isNotNull()).select(
        "county", "race", "students", "total", (F.col("county") != state_name).alias("is_county"))
    state = housing.student_multipliers(persons).filter(F.col("year") == sample_year).select(
        F.col("race_comb").alias("race"), "mult", "mult_se")
    names = county_codes.select("countyfip", clean_name("county_name").alias("county"))
    counties = housing.doubled_up_persons_by_county(persons).filter(
        F.col("year") == sample_year).join(names, "countyfip").select(
        "county", F.col("race_comb").alias("race"), "mult", "mult_se", "n_persons")
    return expand_by_county(cells, state, counties, min_persons)


def doubled_up_identification_gap(persons: DataFrame, pages: DataFrame, county_codes: DataFrame,
                                  year: str = REPORT_YEAR, sample_year: int = housing.SAMPLE_YEAR
                                  ) -> DataFrame:
    """Doubled-up schoolchildren estimated from the survey next to those schools reported, by
    county and race group; a pair that one source lacks has nulls there."""
    cells = reports.dwelling_counts_from_pages(pages.filter(F.col("year") == year), county_codes)
    wide = cells.groupBy("county").agg(*[
        F.max(F.when(F.col("label") == label, parse_count("doubled_up"))).alias(column)
        for label, column in reports.RACE_LABELS])
    reported = students_long_from_counts(wide, ["county"]).select(
        clean_name("county").alias("county"), "race", F.col("students").alias("reported"))
    estimated = housing.doubled_up_students_by_county(persons, county_codes).filter(
        F.col("year") == sample_year).select(
        clean_name("county").alias("county"), F.col("race_comb").alias("race"),
        F.col("students").alias("estimated"), F.col("students_se").alias("estimated_se"))
    return reported.join(estimated, ["county", "race"], "full").select(
        "county", "race", "reported", "estimated", "estimated_se",
        (F.col("estimated") - F.col("reported")).alias("gap"),
        ratio("reported", "estimated").alias("reported_share"))


def homeless_estimates_by_year(persons: DataFrame, pages: DataFrame,
                               census_population: DataFrame, county_codes: DataFrame,
                               sample_year: int = housing.SAMPLE_YEAR) -> DataFrame:
    """The estimate for every report year on record, multipliers and totals held fixed."""
    population, mult, du = estimate_inputs(persons, census_population, county_codes,
                                           sample_year)
    wide = reports.homeless_counts_from_pages(pages, county_codes)
    s = students_long_from_counts(wide, ["year", "county"]).select(
        "year", clean_name("county").alias("county"), "race", "students")
    years = pages.filter(F.col("level").isin("county", "state")).select("year")
    return combine_estimates(s, population, mult, du, by=("year",), key_values=years)


def homeless_estimates_published(estimates: DataFrame) -> DataFrame:
    """The nine published columns, in (county, race) order with nulls last."""
    return estimates.select(*PUBLISHED_COLUMNS).orderBy(
        F.col("county").asc_nulls_last(), F.col("race").asc_nulls_last())


def estimate_state_reconciliation(estimates: DataFrame, county_codes: DataFrame) -> DataFrame:
    """The state row of the estimates against the sum of its county rows, per race and
    measure."""
    state = county_codes.select(F.max("state_name")).scalar()
    measures = ["students", "estimated_total", "doubledup"]
    long = estimates.select("county", "race", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
        for m in measures])).alias("_m")).select("county", "race", "_m.*")
    is_state = F.col("county") == state
    agg = long.groupBy("race", "measure").agg(
        F.max(F.when(is_state, F.col("value"))).alias("state_value"),
        F.sum(F.when(~is_state | F.col("county").isNull(), F.col("value"))).alias("county_sum"))
    return agg.select("race", "measure", "state_value", "county_sum",
                      (F.col("state_value") - F.col("county_sum")).alias("difference"))


def county_name_reconciliation(census_population: DataFrame, pages: DataFrame,
                               county_codes: DataFrame) -> DataFrame:
    """Which normalised place names occur in the population table, the pages and the lookup."""
    pop = population_long(census_population, county_codes).select("county").distinct()
    pg = reports.homeless_counts_from_pages(pages, county_codes).select("county").distinct()
    codes = county_codes.select(F.explode(F.array("county_name", "state_name")).alias("county"))
    tagged = (pop.select(clean_name("county").alias("county"), F.lit(1).alias("src"))
              .unionByName(pg.select(clean_name("county").alias("county"), F.lit(2).alias("src")))
              .unionByName(codes.select(clean_name("county").alias("county"),
                                        F.lit(3).alias("src"))))
    return tagged.filter(F.col("county").isNotNull()).groupBy("county").agg(
        F.max(F.col("src") == 1).alias("in_population"),
        F.max(F.col("src") == 2).alias("in_pages"),
        F.max(F.col("src") == 3).alias("in_codes"))


# Normal quantile for a two-sided 90 % interval, as census tables publish margins of error.
Z90 = 1.645


def homeless_estimates_moe(estimates: DataFrame) -> DataFrame:
    """Estimated homeless people and doubled-up counts with 90 % margins of error and
    bounds (lower bounds stop at zero; null where the value or its error is missing)."""
    def moe(se: str) -> Column:
        return F.lit(Z90) * F.col(se)

    def lower(value: Column, se: str) -> Column:
        bound = value - moe(se)
        return F.when(bound.isNotNull(), F.greatest(bound, F.lit(0.0)))

    est, du = F.col("estimated_total"), F.col("doubledup")
    return estimates.select(
        "county", "race", "estimated_total", moe("estimated_total_se").alias("estimated_moe"),
        lower(est, "estimated_total_se").alias("estimated_lower"),
        (est + moe("estimated_total_se")).alias("estimated_upper"),
        "doubledup", moe("doubledup_se").alias("doubledup_moe"),
        lower(du, "doubledup_se").alias("doubledup_lower"),
        (du + moe("doubledup_se")).alias("doubledup_upper"))


def doubled_up_totals_all_counties(persons: DataFrame, census_population: DataFrame,
                                   county_codes: DataFrame) -> DataFrame:
    """Doubled-up people by race group for every county, so that counties add up to the state.

    Counties that the sample identifies have their own total; the others share the people of unidentified
    counties by the race group's population.  A county without population figures has nulls.
    """
    cells = stored(housing.doubled_up_cells(persons), "doubled-up-cells")
    place, race = ["year", "statefip", "countyfip"], ["year", "race_comb"]
    population = population_long(census_population, county_codes).select(
        F.col("county").alias("_name"), F.col("race").alias("race_comb"), "total")
    groups = F.array(*[F.lit(g) for g, _ in POPULATION_GROUPS], F.lit("AAPI"))
    sampled_years = cells.select(F.collect_set("year")).scalar()
    counties = county_codes.select(
        "statefip", "countyfip", F.col("county_name").alias("county"), clean_name("county_name").alias("_name"),
        F.explode(sampled_years).alias("year")).withColumn("race_comb", F.explode(groups))
    known = cells.select(*place, F.lit(True).alias("known")).distinct()
    rest = cells.filter("countyfip = 0").groupBy(*race).agg(
        F.sum("count").alias("rest"), F.max("count_se").alias("rest_se"))
    rows = counties.join(known, place, "left").join(population, ["_name", "race_comb"], "left").join(
        cells, [*place, "race_comb"], "left").join(rest, race, "left")
    unknown = F.col("known").isNull()
    shared = F.sum(F.when(unknown, F.col("total"))).over(Window.partitionBy(*race))
    share = F.col("total") / F.nullif(shared, F.lit(0))

    def value(own: str, others: str) -> Column:
        return F.when(unknown, F.coalesce(others, F.lit(0.0)) * F.col("share")).otherwise(
            F.coalesce(own, F.lit(0.0))).alias(own)

    return rows.withColumn("share", share).select(
        "year", "county", "race_comb", F.when(unknown, "allocated").otherwise("survey").alias("source"),
        value("count", "rest"), value("count_se", "rest_se"))
