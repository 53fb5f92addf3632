"""Each result table with reference SQL equals the SQL's result on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from civitas import queries
from civitas.plans.reference import reference_sql
from tests.compare import compare, duckdb_views
from tests.conftest import scale_dir

SQL = reference_sql()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, scale):
    root = scale_dir(scale)
    con = duckdb_views(root)
    df = getattr(queries, name)(spark, root)
    problems = compare(df, con, SQL[name])
    assert not problems, "\n".join(problems)
