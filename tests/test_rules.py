"""Classification rules on hand-built persons (made up for the test), at the age limits and
with missing values."""

from __future__ import annotations

import pytest

from civitas.plans import housing
from civitas.sources.tables import PERSONS

BASE = dict(year=2021, sample=202103, statefip=6, countyfip=1, puma=100, hhwt=10, perwt=10,
            ownershp=2, mortgage=0, bedrooms=3, kitchen=4, plumbing=20, rentgrs=1150,
            numprec=2, poverty=100, poverty_head=100, age=30, relate=1, related=101, sftype=0,
            momloc=0, poploc=0, sploc=0, nchild=0, momloc_head=0, poploc_head=0, sploc_head=0,
            nchild_head=0, gcrespon_head=0, age_mom=None, age_pop=None, related_mom=None,
            related_pop=None, race=1, hispan=0, repwtp=[10] * 80)

# serial -> (overrides, expected flags); the head of household 1 (pernum 1) sets the area
# rent to the national rent, so the housing adjustment is exactly 1 for renters.
CASES = {
    2: (dict(relate=3, sftype=3, age=18), dict(middle_gen=1)),
    3: (dict(relate=3, sftype=3, age=17), dict(middle_gen=0)),
    4: (dict(relate=4, sftype=1, age=20), dict(married_child=1, middle_gen=0)),
    5: (dict(relate=5, age=64), dict(relative_rule=1)),
    6: (dict(relate=5, age=65), dict(relative_rule=0, older_relative=0)),
    7: (dict(relate=6, age=65, numprec=5), dict(older_relative=1, overcrowded=1)),
    8: (dict(relate=7, age=17), dict(relative_rule=0)),
    9: (dict(relate=7, age=30), dict(relative_rule=0)),
    10: (dict(relate=7, age=30, nchild=1), dict(relative_rule=1)),
    11: (dict(relate=7, age=10, momloc=2), dict(relative_rule=1)),
    12: (dict(relate=9, gcrespon_head=2, age=17), dict(grandchild=0)),
    13: (dict(relate=9, gcrespon_head=2, age=18), dict(grandchild=1)),
    14: (dict(relate=9, sftype=4, age_mom=None), dict(grandchild=None)),
    15: (dict(relate=9, sftype=4, age_mom=17), dict(grandchild=0)),
    16: (dict(relate=9, sftype=4, age_mom=18), dict(grandchild=1)),
    17: (dict(relate=9, sftype=3, age_pop=None), dict(grandchild=None)),
    18: (dict(relate=12, related=1260, related_mom=1114, age=17), dict(non_relative=0)),
    19: (dict(relate=12, related=1260, related_mom=1114, age=30), dict(non_relative=0)),
    20: (dict(relate=12, related=1260, related_pop=1114, age=30, numprec=5),
         dict(non_relative=1, overcrowded=1)),
    21: (dict(relate=12, related=1260), dict(non_relative=1)),
    22: (dict(relate=3, sftype=0, age=18, numprec=5), dict(single_adult=1)),
    23: (dict(relate=3, sftype=0, age=17, numprec=5), dict(single_adult=0)),
    24: (dict(numprec=4), dict(overcrowded=0)),
}


def _row(serial, pernum, **overrides):
    values = {**BASE, "serial": serial, "pernum": pernum, **overrides}
    return tuple(values[f.name] for f in PERSONS.fields)


@pytest.fixture(scope="module")
def persons(spark):
    rows = [_row(1, 1)]
    rows += [_row(s, 2, **o) for s, (o, _) in CASES.items()]
    # Poverty gate, demographic recodes and an unknown housing adjustment.
    rows += [
        _row(30, 2, relate=5, age=40, poverty=125, poverty_head=125, hispan=1),
        _row(31, 2, relate=5, age=40, poverty=126, race=4),
        _row(32, 2, relate=5, age=4, ownershp=0, race=7),
        _row(33, 2, relate=1, age=5, ownershp=0, race=8),
        _row(34, 2, relate=9, sftype=4, age=17, age_mom=None, race=9),
        _row(34, 2, relate=9, sftype=4, age=17, age_mom=None, race=9),  # a repeated row
    ]
    return spark.createDataFrame(rows, PERSONS)


def test_rule_flags(persons):
    got = {r.serial: r.asDict() for r in housing.household_relationship_flags(persons).collect()
           if r.pernum == 2}
    for serial, (_, expected) in CASES.items():
        for flag, value in expected.items():
            assert got[serial][flag] == value, (serial, flag)


def test_poverty_gate_recodes_and_unknowns(persons):
    got = {r.serial: r for r in housing.doubled_up_flags(persons).collect() if r.pernum == 2}
    assert len([r for r in housing.doubled_up_flags(persons).collect() if r.serial == 34]) == 1
    poor = got[30]
    assert (poor.poor, poor.du2, poor.doubledup, poor.race_comb) == (1, 1, 1, "Latino")
    rich = got[31]
    assert (rich.poor, rich.du2, rich.doubledup, rich.race_comb) == (0, 0, 0, "AAPI")
    unknown = got[32]  # no tenure branch: adjustment, poverty and the rule gate are unknown
    assert (unknown.poor, unknown.du2, unknown.doubledup, unknown.race_comb) == (
        None, None, None, "Other")
    assert unknown.student_aged == 0
    head = got[33]  # rules all 0: a 0 rule wins over an unknown poverty flag
    assert (head.poor, head.doubledup, head.race_comb, head.student_aged) == (
        None, 0, "Two or More", 1)
    grandchild = got[34]
    assert (grandchild.du3, grandchild.doubledup) == (None, None)


def test_adjustment_is_one_at_the_national_rent(persons):
    got = {r.serial: r for r in housing.adjusted_poverty(persons).collect()}
    assert got[30].adjustment == pytest.approx(1.0)
    assert (got[30].adj_poverty, got[31].adj_poverty) == (125, 126)
    assert got[32].adjustment is None and got[32].adj_poverty is None
