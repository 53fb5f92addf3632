"""Doubled-up classification of census persons and the survey estimates built on it.

A person is *doubled up* when their household income, adjusted for the local housing cost,
is low (at most 125 % of the poverty line for both the person and the household head) and
their living arrangement matches one of seven rules (an adult child with a family of their
own, a relative other than the head's family, a grandchild not in the head's care, ...).

Plan shape, whatever the data size:

* the persons table is read once with pruned columns; repeated (serial, pernum) rows are
  removed by an aggregate with map-side combine, so a household repeated many times sends at
  most one row per task through the shuffle;
* area median rents come from a second, filtered scan of household heads (a few percent of
  rows), reduced to one row per (area, rent) before a window over distinct rents;
* classification is a chain of column expressions in one stage; the rent lookup is an
  equi-join against one row per area, which adaptive execution broadcasts once its size is
  known;
* every estimate is finished from one table of additive moments per finest domain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitas.functions.expressions import and_flag, any_flag, flag, in_set, null_of, ratio
from civitas.operators import survey
from civitas.operators.small_area import shrunk, variance_between
from civitas.operators.stats import (weighted_median, weighted_median_bucketed,
                                     weighted_median_interval)
from civitas.session import stored

NATIONAL_RENT = 1150.0
# National rents to compare: an even range and the rents of two other samples.
NATIONAL_RENTS = (*range(1000, 1401, 50), 1086, 1294)
POOR_LINE = 125

# Tenure-specific share of the housing cost in the poverty threshold: (a, b) in a·r + b.
OWNER_FREE_AND_CLEAR = (0.402, 0.598)
OWNER_WITH_MORTGAGE = (0.504, 0.496)
RENTER = (0.514, 0.486)

RULES = [("du1", "middle_gen"), ("du2", "relative_rule"), ("du3", "grandchild"),
         ("du4", "married_child"), ("du5", "non_relative"), ("du6", "single_adult"),
         ("du7", "older_relative")]

# Sample year of the microdata behind the published multipliers and doubled-up totals.
SAMPLE_YEAR = 2021
# Variance scale of the 80 replicate weights (successive-difference replication).
REPLICATE_SCALE = 4 / 80


def distinct_persons(persons: DataFrame) -> DataFrame:
    """One row per (serial, pernum); repeated rows are identical copies, so the columns a query
    does not use are pruned before the shuffle."""
    return persons.dropDuplicates(["serial", "pernum"])


def area_key() -> Column:
    """Area key: statefip text followed by puma text, unpadded (6 and 1903 give '61903')."""
    return F.concat(F.col("statefip").cast("string"), F.col("puma").cast("string"))


def _standard_rental_heads(persons: DataFrame) -> DataFrame:
    """Household heads renting a standard unit: two bedrooms, kitchen and full plumbing.

    The filter runs before the de-duplication (copies are identical), so only qualifying
    rows are shuffled.
    """
    q = persons.filter((F.col("ownershp") == 2) & (F.col("bedrooms") == 3)
                       & (F.col("kitchen") == 4) & (F.col("plumbing") == 20)
                       & (F.col("pernum") == 1))
    return distinct_persons(q.select("serial", "pernum", "statefip", "puma", "hhwt", "rentgrs")
                            ).withColumn("geoid", area_key())


def area_median_rent(persons: DataFrame) -> DataFrame:
    """Household-weighted median gross rent of standard rental units per area.

    Columns: geoid, amgr, n_units.
    """
    heads = _standard_rental_heads(persons)
    return weighted_median(heads, ["geoid"], "rentgrs", "hhwt", out="amgr",
                           count_col="n_units").select(
        "geoid", "amgr", F.col("n_units").cast("long").alias("n_units"))


def area_median_rent_interval(persons: DataFrame) -> DataFrame:
    """Median rents per area with the bounds of their 90 % confidence interval, null for areas with too
    few units.

    Columns: geoid, amgr, lower, upper, n_units.
    """
    bounds = weighted_median_interval(_standard_rental_heads(persons), ["geoid"], "rentgrs", "hhwt")
    return area_median_rent(persons).join(bounds, "geoid").select(
        "geoid", "amgr", "lower", "upper", "n_units")


def area_median_rent_approx(persons: DataFrame, bucket_width: int = 64) -> DataFrame:
    """Median rent per area for very large samples, with windows of bounded size.

    Columns: geoid, amgr_approx, n_units.
    """
    heads = _standard_rental_heads(persons)
    return weighted_median_bucketed(heads, ["geoid"], "rentgrs", "hhwt", out="amgr_approx",
                                    count_col="n_units", bucket_width=bucket_width).select(
        "geoid", "amgr_approx", F.col("n_units").cast("long").alias("n_units"))


def housing_adjustment(amgr: Column, national_rent: float | Column = NATIONAL_RENT) -> Column:
    """Housing cost factor from the area rent relative to the national rent; first match wins.

    Mortgage codes 3 and 4 take the mortgage factor whatever the tenure code says.
    """
    r = amgr / F.lit(national_rent)
    own, mort = F.col("ownershp"), F.col("mortgage")

    def lin(ab):
        return F.lit(ab[0]) * r + F.lit(ab[1])

    return (F.when((own == 1) & (mort == 1), lin(OWNER_FREE_AND_CLEAR))
            .when(((own == 1) & (mort == 2)) | mort.isin(3, 4), lin(OWNER_WITH_MORTGAGE))
            .when((own == 2) & (mort == 0), lin(RENTER)))


def with_adjustment(persons_distinct: DataFrame, rents: DataFrame,
                    national_rent: float = NATIONAL_RENT) -> DataFrame:
    """Attach geoid, amgr and adjustment to distinct persons (left join on the area key).

    Rents are one row per area, so they go to the persons instead of dealing these out by area.
    """
    p = persons_distinct.withColumn("geoid", area_key())
    p = p.join(F.broadcast(rents.select("geoid", "amgr")), "geoid", "left")
    return p.withColumn("adjustment", housing_adjustment(F.col("amgr"), national_rent))


def poverty_columns() -> dict[str, Column]:
    """Adjusted poverty ratios (rounded half to even) and the low-income flag."""
    inv = F.lit(1.0) / F.col("adjustment")
    adj = F.bround(F.col("poverty").cast("double") * inv, 0).cast("int")
    adj_head = F.bround(F.col("poverty_head").cast("double") * inv, 0).cast("int")
    return {"adj_poverty": adj, "adj_poverty_head": adj_head}


def poor_flag() -> Column:
    """1 when both adjusted poverty ratios are at most 125 %, 0 when either exceeds it."""
    a, h = F.col("adj_poverty"), F.col("adj_poverty_head")
    return (F.when((a > POOR_LINE) | (h > POOR_LINE), F.lit(0))
            .when((a <= POOR_LINE) & (h <= POOR_LINE), F.lit(1)))


def relationship_flags() -> dict[str, Column]:
    """Overcrowding and the seven living-arrangement rules as 0/1 (grandchild may be null)."""
    c = F.col
    age, relate, sftype = c("age"), c("relate"), c("sftype")
    relative = in_set(relate, [5, 6, 7, 8, 10])
    child = in_set(relate, [3, 4])
    overcrowded = c("numprec").cast("double") / 2 > (c("bedrooms") - 1).cast("double")
    all_zero = ((c("sploc") == 0) & (c("nchild") == 0) & (c("momloc_head") == 0)
                & (c("poploc_head") == 0) & (c("sploc_head") == 0) & (c("nchild_head") == 0))
    sibling_exempt = ((relate == 7) & (c("momloc") == 0) & (c("poploc") == 0)
                      & ((age < 18) | all_zero))
    grandchild = (F.when(relate != 9, F.lit(0))
                  .when((c("gcrespon_head") == 2) & (age < 18), F.lit(0))
                  .when((sftype == 4) & c("age_mom").isNull(), null_of("int"))
                  .when((sftype == 4) & (c("age_mom") < 18), F.lit(0))
                  .when((sftype == 3) & c("age_pop").isNull(), null_of("int"))
                  .when((sftype == 3) & (c("age_pop") < 18), F.lit(0))
                  .otherwise(F.lit(1)))
    partner_parent = (F.coalesce(c("related_mom") == 1114, F.lit(False))
                      | F.coalesce(c("related_pop") == 1114, F.lit(False)))
    non_relative = F.when(c("related") != 1260, F.lit(0)).when(
        partner_parent & ((age < 18) | ~overcrowded), F.lit(0)).otherwise(F.lit(1))
    return {
        "overcrowded": flag(overcrowded),
        "middle_gen": flag(child & in_set(sftype, [3, 4]) & (age >= 18)),
        "relative_rule": flag(relative & (age < 65) & ~sibling_exempt),
        "grandchild": grandchild,
        "married_child": flag(child & in_set(sftype, [1, 2])),
        "non_relative": non_relative,
        "single_adult": flag(child & (sftype == 0) & (age > 17) & overcrowded),
        "older_relative": flag(relative & (age >= 65) & overcrowded),
    }


def race_group() -> Column:
    """Seven race groups with Hispanic origin taking precedence."""
    race = F.col("race")
    return (F.when(F.col("hispan") != 0, F.lit("Latino"))
            .when(race == 1, F.lit("White"))
            .when(race == 2, F.lit("Black"))
            .when(race == 3, F.lit("AIAN"))
            .when(race.isin(4, 5, 6), F.lit("AAPI"))
            .when(race.isin(8, 9), F.lit("Two or More"))
            .otherwise(F.lit("Other")))


def student_aged() -> Column:
    """1 for ages 5 to 17."""
    return F.col("age").between(5, 17).cast("int")


def classify(persons: DataFrame, national_rent: float = NATIONAL_RENT) -> DataFrame:
    """Distinct persons with every derived column of the classification.

    Keeps the input columns and adds geoid, amgr, adjustment, adj_poverty, adj_poverty_head,
    poor, the rule flags, du1-du7, doubledup, race_comb and student_aged.
    """
    return _classified(distinct_persons(persons), area_median_rent(persons), national_rent)


def _classified(rows: DataFrame, rents: DataFrame, national_rent: float) -> DataFrame:
    p = with_adjustment(rows, rents, national_rent)
    return _with_doubled_up(p.withColumns(relationship_flags())).withColumns(
        {"race_comb": race_group(), "student_aged": student_aged()})


def classify_with_replicates(persons: DataFrame, national_rent: float = NATIONAL_RENT) -> DataFrame:
    """Distinct persons with their domains, weight, doubledup, student_aged and ``repwtp``, stored
    for the several estimates that read them.

    Only doubled-up people keep their replicate weights, as others add nothing to a replicate.  Rows
    are classified before copies are dropped, so the weights of all others are never shuffled.
    """
    rows = _classified(persons, area_median_rent(persons), national_rent).select(
        *FINEST, "serial", "pernum", "perwt", "doubledup", "student_aged",
        F.when(F.col("doubledup") != 0, F.col("repwtp")).alias("repwtp"),
        # Stands for the columns left out: copies are equal in all of them.
        F.xxhash64(*persons.columns).alias("_row"))
    return stored(rows.distinct().drop("pernum", "_row"), "classified-persons")


def _with_doubled_up(p: DataFrame) -> DataFrame:
    """Adjusted poverty, du1-du7 and doubledup from the housing factor and the rule flags."""
    p = p.withColumns(poverty_columns()).withColumn("poor", poor_flag())
    p = p.withColumns({du: and_flag(F.col("poor"), F.col(rule)) for du, rule in RULES})
    return p.withColumn("doubledup", any_flag([F.col(du) for du, _ in RULES]))


# ---------------------------------------------------------------------------------------
# Per-person result tables
# ---------------------------------------------------------------------------------------

def housing_cost_adjustment(persons: DataFrame, national_rent: float = NATIONAL_RENT
                            ) -> DataFrame:
    """Area rent and housing cost factor per distinct person."""
    rents = area_median_rent(persons)
    p = with_adjustment(distinct_persons(persons), rents, national_rent)
    return p.select("serial", "pernum", "geoid", "amgr", "adjustment")


def adjusted_poverty(persons: DataFrame, national_rent: float = NATIONAL_RENT) -> DataFrame:
    """Adjusted poverty ratios and the low-income flag per distinct person."""
    rents = area_median_rent(persons)
    p = with_adjustment(distinct_persons(persons), rents, national_rent)
    p = p.withColumns(poverty_columns()).withColumn("poor", poor_flag())
    return p.select("serial", "pernum", "adjustment", "adj_poverty", "adj_poverty_head", "poor")


def household_relationship_flags(persons: DataFrame) -> DataFrame:
    """Overcrowding and the seven rule flags per distinct person."""
    p = distinct_persons(persons).withColumns(relationship_flags())
    return p.select("serial", "pernum", "overcrowded", "middle_gen", "relative_rule",
                    "grandchild", "married_child", "non_relative", "single_adult",
                    "older_relative")


def demographic_recode(persons: DataFrame) -> DataFrame:
    """Race group and school-age flag per distinct person."""
    return distinct_persons(persons).select(
        "serial", "pernum", race_group().alias("race_comb"), student_aged().alias("student_aged"))


def doubled_up_flags(persons: DataFrame, national_rent: float = NATIONAL_RENT) -> DataFrame:
    """One classified row per distinct person."""
    return classify(persons, national_rent).select(
        "serial", "pernum", "year", "countyfip", "perwt", "race_comb", "student_aged", "poor",
        *[du for du, _ in RULES], "doubledup")


# ---------------------------------------------------------------------------------------
# Survey estimates
# ---------------------------------------------------------------------------------------

STATE_KEYS = ["year", "race_comb"]


def _state_name(county_codes: DataFrame) -> Column:
    """The state's name from the county lookup (one state per lookup)."""
    return county_codes.select(F.max("state_name")).scalar()


def _county_and_state_rows(m: DataFrame, county_codes: DataFrame, value: str, se: str,
                           finish, state_extra: DataFrame | None = None) -> DataFrame:
    """County rows (identified counties found in the lookup, zero or null values dropped)
    stacked on state rows (all persons, whatever their county code; never dropped), from
    finest moments keyed by (year, statefip, countyfip, race_comb)."""
    m = survey.with_design_size(m)
    counties = m.filter(F.col("countyfip") != 0).join(
        county_codes.select("statefip", "countyfip", "county_name"), ["statefip", "countyfip"])
    c_val, c_se = finish(counties)
    county_rows = counties.select(
        "year", F.col("county_name").alias("county"), "race_comb",
        c_val.alias(value), c_se.alias(se)).filter(F.col(value) != 0)
    state = survey.rollup(m, STATE_KEYS, carry=("n",))
    if state_extra is not None:
        state = state.join(state_extra, STATE_KEYS)
    s_val, s_se = finish(state)
    state_rows = state.select("year", _state_name(county_codes).alias("county"), "race_comb",
                              s_val.alias(value), s_se.alias(se))
    return county_rows.unionByName(state_rows)


FINEST = ["year", "statefip", "countyfip", "race_comb"]


def _finest_moments(classified: DataFrame, y: Column, x: Column | None = None) -> DataFrame:
    return survey.moments(classified, FINEST, "perwt", y, x)


def totals_and_multipliers(persons: DataFrame, county_codes: DataFrame,
                           national_rent: float = NATIONAL_RENT
                           ) -> tuple[DataFrame, DataFrame]:
    """Doubled-up totals (county and state rows) and statewide multipliers from one
    aggregation of the classified persons: the ratio moments of
    (doubledup, doubledup·student_aged) contain the total moments of doubledup."""
    cl = classify(persons, national_rent)
    m = _multiplier_moments(cl, FINEST)

    def finish(df):
        return survey.finish_total(df, F.col("n"))

    totals = _county_and_state_rows(m, county_codes, "count", "count_se", finish)
    mm = survey.with_design_size(survey.rollup(m, ["year", "race_comb"]))
    mult, se = survey.finish_ratio(mm, F.col("n"))
    multipliers = mm.select("year", "race_comb", mult.alias("mult"), se.alias("mult_se"))
    return totals, multipliers


def doubled_up_totals(persons: DataFrame, county_codes: DataFrame,
                      national_rent: float = NATIONAL_RENT) -> DataFrame:
    """Weighted doubled-up people by county and race group, plus statewide rows."""
    cl = classify(persons, national_rent)
    m = _finest_moments(cl, F.col("doubledup"))

    def finish(df):
        return survey.finish_total(df, F.col("n"))

    return _county_and_state_rows(m, county_codes, "count", "count_se", finish)


def doubled_up_cells(persons: DataFrame, national_rent: float = NATIONAL_RENT) -> DataFrame:
    """Weighted doubled-up people with SE per county code and race group in the sample, zeros and
    unidentified counties (code 0) included."""
    m = survey.with_design_size(_finest_moments(classify(persons, national_rent), F.col("doubledup")))
    count, se = survey.finish_total(m, F.col("n"))
    return m.select(*FINEST, count.alias("count"), se.alias("count_se"))


def doubled_up_students_by_county(persons: DataFrame, county_codes: DataFrame,
                                  national_rent: float = NATIONAL_RENT) -> DataFrame:
    """Weighted doubled-up school-age children by county and race group, plus state rows."""
    cl = classify(persons, national_rent)
    m = _finest_moments(cl, F.col("doubledup") * F.col("student_aged"))

    def finish(df):
        return survey.finish_total(df, F.col("n"))

    return _county_and_state_rows(m, county_codes, "students", "students_se", finish)


def doubled_up_totals_replicate_se(persons: DataFrame, county_codes: DataFrame,
                                   national_rent: float = NATIONAL_RENT) -> DataFrame:
    """Doubled-up totals with replicate-weight standard errors."""
    return _replicate_totals(classify_with_replicates(persons, national_rent), county_codes)


def _replicate_totals(cl: DataFrame, county_codes: DataFrame) -> DataFrame:
    y = F.col("doubledup")
    m = _finest_moments(cl, y)
    reps = survey.replicate_moments(cl, FINEST, "repwtp", y)
    county_se = survey.total_replicate_se(m, reps, FINEST, REPLICATE_SCALE)
    state_se = survey.total_replicate_se(
        survey.rollup(m, STATE_KEYS),
        reps.groupBy(*STATE_KEYS, "rep").agg(F.sum("r_y").alias("r_y")), STATE_KEYS,
        REPLICATE_SCALE)
    m = m.join(county_se, FINEST)

    def finish(df):
        total, _ = survey.finish_total(df, F.col("n"))
        return total, F.col("se_rep")

    out = _county_and_state_rows(m, county_codes, "count", "count_se_rep", finish,
                                 state_extra=state_se)
    return out


def doubled_up_se_comparison(persons: DataFrame, county_codes: DataFrame,
                             national_rent: float = NATIONAL_RENT) -> DataFrame:
    """Doubled-up totals with three standard errors, taking persons, households or the survey's
    replicate weights as the source of variance, and the design effect of households.

    Persons are classified once and stored for the three estimates.
    """
    du, keys = F.col("doubledup"), ["year", "county", "race_comb"]
    cl = classify_with_replicates(persons, national_rent)
    households = cl.select(F.count_distinct("serial")).scalar()
    by_person = _county_and_state_rows(_finest_moments(cl, du), county_codes, "count", "se_person",
                                       lambda m: survey.finish_total(m, F.col("n")))
    # A household lies in one county, so its squares add up to the state's.
    by_household = _county_and_state_rows(
        survey.cluster_moments(cl, FINEST, "perwt", du, "serial"), county_codes, "_count", "se_household",
        lambda m: survey.finish_total(m, households))
    by_replicate = _replicate_totals(cl, county_codes).withColumnRenamed("count_se_rep", "se_replicate")
    effect = F.col("se_household") / F.nullif(F.col("se_person"), F.lit(0.0))
    return by_person.join(by_household.drop("_count"), keys).join(by_replicate.drop("count"), keys).select(
        *keys, "count", "se_person", "se_household", "se_replicate", (effect * effect).alias("design_effect"))


def _multiplier_moments(cl: DataFrame, keys: list[str]) -> DataFrame:
    y = F.col("doubledup")
    x = F.col("doubledup") * F.col("student_aged")
    return survey.moments(cl, keys, "perwt", y, x)


def student_multipliers(persons: DataFrame, national_rent: float = NATIONAL_RENT) -> DataFrame:
    """Doubled-up people per doubled-up school-age child, by year and race group."""
    cl = classify(persons, national_rent)
    m = survey.with_design_size(_multiplier_moments(cl, ["year", "race_comb"]))
    mult, se = survey.finish_ratio(m, F.col("n"))
    return m.select("year", "race_comb", mult.alias("mult"), se.alias("mult_se"))


def multiplier_sensitivity(persons: DataFrame, national_rents: Sequence[int] = NATIONAL_RENTS
                           ) -> DataFrame:
    """Statewide multipliers under each national rent, and relative to those of the rent in use.

    Persons are read and their living arrangements worked out once; only the poverty test is
    repeated per rent.  ``relative`` is null where either multiplier is missing or infinite.
    """
    p = with_adjustment(distinct_persons(persons), area_median_rent(persons))
    p = p.withColumns(relationship_flags()).withColumns(
        {"race_comb": race_group(), "student_aged": student_aged()})
    p = p.withColumn("national_rent", F.explode(F.array(*[F.lit(int(r)) for r in national_rents])))
    cl = _with_doubled_up(p.withColumn("adjustment", housing_adjustment(
        F.col("amgr"), F.col("national_rent"))))
    keys = ["national_rent", "year", "race_comb"]
    m = survey.with_design_size(_multiplier_moments(cl, keys), ["national_rent"])
    mult, se = survey.finish_ratio(m, F.col("n"))
    out = m.select(*keys, mult.alias("mult"), se.alias("mult_se"))
    finite = F.when(F.abs("mult") < F.lit(float("inf")), F.col("mult"))
    in_use = F.max(F.when(F.col("national_rent") == NATIONAL_RENT, finite)).over(
        Window.partitionBy("year", "race_comb"))
    return out.withColumn("relative", finite / in_use)


def student_multipliers_replicate_se(persons: DataFrame, national_rent: float = NATIONAL_RENT
                                     ) -> DataFrame:
    """Statewide multipliers with replicate-weight standard errors."""
    cl = classify_with_replicates(persons, national_rent)
    keys = ["year", "race_comb"]
    m = _multiplier_moments(cl, keys)
    reps = survey.replicate_moments(cl, keys, "repwtp", F.col("doubledup"),
                                    F.col("doubledup") * F.col("student_aged"))
    se = survey.ratio_replicate_se(m, reps, keys, REPLICATE_SCALE)
    mult = F.when(F.col("m_valid") == F.col("m_rows"), ratio("m_y", "m_x"))
    return m.join(se, keys).select("year", "race_comb", mult.alias("mult"),
                                   F.col("se_rep").alias("mult_se_rep"))


def county_multiplier_check(persons: DataFrame, national_rent: float = NATIONAL_RENT
                            ) -> DataFrame:
    """The multiplier per identified county and race group, infinite and null cells kept."""
    cl = classify(persons, national_rent)
    m = survey.with_design_size(_multiplier_moments(cl, ["year", "countyfip", "race_comb"]))
    mult, se = survey.finish_ratio(m, F.col("n"))
    return m.filter(F.col("countyfip") != 0).select(
        "year", "countyfip", "race_comb", mult.alias("mult"), se.alias("mult_se"))


def county_multipliers_small_area(persons: DataFrame, county_codes: DataFrame,
                                  national_rent: float = NATIONAL_RENT) -> DataFrame:
    """A multiplier with standard error for every county and race group whose statewide one is finite.

    The county's share of schoolchildren among its doubled-up people is drawn towards the state's share as
    far as its sampling error demands; the multiplier is the inverse of that share.  ``n_persons`` counts
    the doubled-up people in the county's sample.
    """
    keys = ["year", "race_comb"]
    cl = classify(persons, national_rent).withColumn("counted", F.coalesce(
        (F.col("doubledup") == 1) & (F.col("perwt") > 0), F.lit(False)))
    m = stored(_multiplier_moments(cl, [*FINEST, "counted"]).withColumn(
        "m_counted", F.when(F.col("counted"), F.col("m_rows")).otherwise(0)), "multiplier-moments")
    mult, se = survey.finish_ratio(m, F.col("n"))
    places = county_codes.select(F.collect_list(F.struct("statefip", "countyfip", "county_name"))).scalar()
    state = survey.with_design_size(survey.rollup(m, keys)).select(
        *keys, F.col("m_counted").alias("state_persons"), mult.alias("m"), se.alias("s")).filter(
        (F.col("m") < float("inf")) & F.col("s").isNotNull()).select(
        *keys, "state_persons", (1 / F.col("m")).alias("state_share"),
        F.pow(F.col("s") / (F.col("m") * F.col("m")), 2).alias("state_variance"), F.inline(places))
    own = survey.rollup(m, FINEST).filter("m_counted > 0").select(
        *FINEST, F.col("m_counted").alias("n_persons"), (F.col("m_x") / F.col("m_y")).alias("share"))
    areas = state.join(own, FINEST, "left").withColumn(
        "variance", F.col("state_variance") * F.col("state_persons") / F.col("n_persons"))
    sampled = F.when(F.col("share").isNotNull(), F.struct(
        (F.col("share") - F.col("state_share")).alias("deviation"), "variance"))
    # One entry per county: the array is as long as the county lookup at most.
    between = areas.groupBy(*keys).agg(F.collect_list(sampled).alias("areas")).select(
        *keys, variance_between(F.col("areas")).alias("between"))
    share, variance = shrunk(*map(F.col, ("share", "variance", "state_share", "state_variance", "between")))
    return areas.join(between, keys).select(
        "year", F.col("county_name").alias("county"), "race_comb",
        F.coalesce("n_persons", F.lit(0)).alias("n_persons"), share.alias("_share"),
        variance.alias("_variance")).select(
        "year", "county", "race_comb", "n_persons", ratio(F.lit(1.0), F.col("_share")).alias("mult"),
        ratio(F.sqrt("_variance"), F.col("_share") * F.col("_share")).alias("mult_se"))


def doubled_up_persons_by_county(persons: DataFrame, national_rent: float = NATIONAL_RENT
                                 ) -> DataFrame:
    """Multiplier and number of doubled-up persons in the sample (``n_persons``) per identified
    county and race group."""
    cl = classify(persons, national_rent)
    keys = ["year", "countyfip", "race_comb"]
    counts = cl.groupBy(*keys).agg(F.count_if(F.col("doubledup") == 1).alias("n_persons"))
    return county_multiplier_check(persons, national_rent).join(counts, keys)


def doubled_up_rule_totals(persons: DataFrame, national_rent: float = NATIONAL_RENT
                           ) -> DataFrame:
    """Weighted people counted under each rule, seven rows per year.

    The seven flags are unpivoted after the per-person stage into (rule, y), so a single
    aggregation computes every rule's moments.
    """
    cl = classify(persons, national_rent)
    stack = F.explode(F.array(*[
        F.struct(F.lit(du).alias("rule"), F.coalesce(F.col(du), F.lit(0)).alias("y"),
                 F.col(du).isNull().alias("is_null")) for du, _ in RULES]))
    long = cl.select("year", "perwt", stack.alias("r")).select("year", "perwt", "r.*")
    m = long.groupBy("year", "rule").agg(
        F.count(F.lit(1)).alias("m_rows"), F.count(F.lit(1)).alias("m_valid"),
        F.sum(F.col("perwt") * F.col("y")).alias("m_y"),
        F.sum((F.col("perwt") * F.col("y")) * (F.col("perwt") * F.col("y"))).alias("m_yy"),
        F.sum(F.when(F.col("is_null"), F.col("perwt")).otherwise(F.lit(0))).alias("null_weight"))
    total, se = survey.finish_total(m, F.col("m_rows"))
    return m.select("year", "rule", total.alias("total"), se.alias("total_se"),
                    F.col("null_weight").cast("long").alias("null_weight"))


def doubled_up_totals_by_area(persons: DataFrame, national_rent: float = NATIONAL_RENT
                              ) -> DataFrame:
    """Weighted doubled-up totals per sub-county area (statefip + puma), zero counts kept."""
    cl = classify(persons, national_rent)
    m = survey.with_design_size(
        survey.moments(cl, ["year", "geoid"], "perwt", F.col("doubledup")))
    total, se = survey.finish_total(m, F.col("n"))
    return m.select("year", "geoid", total.alias("count"), se.alias("count_se"),
                    F.col("m_rows").cast("long").alias("n_persons"))


def adjusted_poverty_rate_by_county(persons: DataFrame, national_rent: float = NATIONAL_RENT
                                    ) -> DataFrame:
    """Share of people below the housing-adjusted poverty line per county, with SE.

    Persons with an unknown flag are outside the domain; a county whose persons are all
    unknown keeps a row with null rate.
    """
    rents = area_median_rent(persons)
    p = with_adjustment(distinct_persons(persons), rents, national_rent)
    p = p.withColumns(poverty_columns()).withColumn("poor", poor_flag())
    return _rate_by_county(p, F.col("poor"), F.col("poor").isNotNull())


def _rate_by_county(p: DataFrame, y: Column, in_domain: Column,
                    keys: tuple[str, ...] = ("year", "countyfip")) -> DataFrame:
    """Person-weighted rate of a 0/1 flag per ``keys``: a ratio estimate with ``x = 1`` over
    the domain persons, ``n`` counting every distinct person.  Groups with no domain person
    keep a row with null rate."""
    p = p.withColumn("_in", in_domain)
    dom_y = F.when(F.col("_in"), y).otherwise(F.lit(0))
    dom_x = F.when(F.col("_in"), F.lit(1)).otherwise(F.lit(0))
    w = F.col("perwt")
    m = p.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("m_rows"),
        F.count(F.when(F.col("_in"), 1)).alias("n_persons"),
        F.sum(w * dom_y).alias("m_y"), F.sum(w * dom_x).alias("m_x"),
        F.sum((w * dom_y) * (w * dom_y)).alias("m_yy"),
        F.sum((w * dom_x) * (w * dom_y)).alias("m_xy"),
        F.sum((w * dom_x) * (w * dom_x)).alias("m_xx"))
    m = survey.with_design_size(m.withColumn("m_valid", F.col("m_rows")))
    rate, se = survey.finish_ratio(m, F.col("n"))
    empty = F.col("n_persons") == 0
    return m.select(*keys,
                    F.when(~empty, rate).alias("rate"), F.when(~empty, se).alias("rate_se"),
                    F.col("n_persons").cast("long").alias("n_persons"))


def doubled_up_rate_by_county(persons: DataFrame, national_rent: float = NATIONAL_RENT
                              ) -> DataFrame:
    """Person-weighted share of people doubled up per identified county and race group,
    with a linearization SE; persons whose flag is unknown are outside the domain."""
    cl = classify(persons, national_rent)
    out = _rate_by_county(cl, F.col("doubledup"), F.col("doubledup").isNotNull(),
                          keys=("year", "countyfip", "race_comb"))
    return out.filter(F.col("countyfip") != 0)


def overcrowding_rate_by_county(persons: DataFrame) -> DataFrame:
    """Share of people with more than two persons per bedroom, per county, with SE."""
    p = distinct_persons(persons).withColumns(
        {"overcrowded": relationship_flags()["overcrowded"]})
    out = _rate_by_county(p, F.col("overcrowded"), F.col("bedrooms") >= 1)
    return out.filter(F.col("n_persons") > 0)
