"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import diff, duck
from riverflow.plans import archive_jobs, check_jobs, monthly_jobs, planning_jobs, raster_jobs, routing_jobs, status_jobs, yearly_jobs
from riverflow.plans.oracles import ORACLES
from riverflow.streaming import jobs as stream_jobs

MODULES = [archive_jobs, check_jobs, monthly_jobs, planning_jobs, raster_jobs, routing_jobs, status_jobs, stream_jobs, yearly_jobs]


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and fn.__module__ == module.__name__:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql(spark, sf001, name):
    rows = job(name)(spark, sf001).collect()
    expected = duck(sf001).execute(ORACLES[name]).fetchall()
    assert diff(rows, expected) is None, diff(rows, expected)
