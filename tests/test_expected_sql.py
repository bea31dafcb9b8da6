"""Every query with a DuckDB statement beside it returns what DuckDB computes."""

from __future__ import annotations

import os

import pytest

from frames import assert_same_rows
from orderflow.plans import approx, baskets, ingest, jobs, nightly, pricelists, prices, quality, reports, sales
from orderflow.plans.common import SQL_DIR, expected_sql

MODULES = [approx, baskets, ingest, jobs, nightly, pricelists, prices, quality, reports, sales]


def _cases():
    names = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
    cases = []
    for name in names:
        runner = next((getattr(m, f"run_{name}") for m in MODULES if hasattr(m, f"run_{name}")), None)
        cases.append(pytest.param(name, runner, id=name))
    return cases


@pytest.mark.parametrize("name,runner", _cases())
def test_matches_expected_sql(spark, tables_dir, duck, name, runner):
    assert runner is not None, f"no run_{name} for {name}.sql"
    assert_same_rows(runner(spark, tables_dir), duck, expected_sql(name))
