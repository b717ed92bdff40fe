"""Batch jobs agree row for row with their DuckDB reference SQL."""

import pytest

from geoforge.plans import batch, incremental
from geoforge.plans.reference_sql import BY_QUERY

import compare


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_reference_sql(spark, data_root, scale, name):
    base = f"{data_root}/{scale}"
    job = getattr(batch, name, None) or getattr(incremental, name)
    problems = compare.diff(job(spark, base), BY_QUERY[name], base)
    assert not problems, "\n".join(problems)
