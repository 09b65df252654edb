"""Each job that has reference SQL agrees with it run in DuckDB, on the mid-size
tables and on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from quartet.jobs import catalog, energy, telemetry, voting
from quartet.plans.sql import all_sql

from helpers import assert_same_rows, duck

SQL = all_sql()
MODULES = [catalog, energy, telemetry, voting]


def _job(name):
    for mod in MODULES:
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    base = f"{data_root}/{folder}"
    expected = duck(base).execute(SQL[name]).df()
    assert_same_rows(_job(name)(spark, base), expected)
