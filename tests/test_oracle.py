"""Every report with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from shelfwise.plans import jobs
from shelfwise.plans.oracle import oracle_queries

from compare import assert_same, duck
from conftest import data_root

ORACLES = oracle_queries()


@pytest.mark.parametrize("scale", ["odd", "sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, name, scale):
    root = data_root(scale)
    df = getattr(jobs, name)(spark, root)
    assert_same(df, duck(root), ORACLES[name])
