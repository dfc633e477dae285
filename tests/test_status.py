"""Thresholds, repair, classes and colours on small hand-made inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from riverflow.operators import status


def test_quantiles_interpolate_at_p_times_n_minus_1(spark):
    flow = spark.createDataFrame(
        [(1, dt.date(1990 + i, 3, 1), float(v)) for i, v in enumerate([10, 20, 30, 40, 50])],
        "hybas_id long, month date, q double")
    row = status.climatology(flow).first()
    assert (row.p10, row.p25, row.p75, row.p90) == pytest.approx((14, 20, 40, 46))


@pytest.mark.parametrize("raw, repaired", [
    ((1, 2, 3, 4), (1, 2, 3, 4)),
    ((0, 0, 0, 0), (0, 0.001, 0.002, 0.003)),
    ((5, 5, 5.0005, 9), (5, 5.001, 5.002, 9)),
])
def test_repair_sees_previous_step(spark, raw, repaired):
    t = spark.createDataFrame([tuple(float(v) for v in raw)], "p10 double, p25 double, p75 double, p90 double")
    row = status.repair_thresholds(t).first()
    assert (row.p10, row.p25, row.p75, row.p90) == pytest.approx(repaired)


def test_basin_flow_counts_repeated_pairs_once_and_missing_as_zero(spark):
    monthly = spark.createDataFrame([
        (1, dt.date(2000, 1, 1), 1.0), (2, dt.date(2000, 1, 1), None), (3, dt.date(2000, 1, 1), None),
    ], "river_id long, month date, q double")
    # basin 10 has reach 1 twice (a repeated row) and reach 2; basin 20 has only a missing reach;
    # basin 30's only member is not in the archive at all.
    pairs = spark.createDataFrame([(1, 10), (1, 10), (2, 10), (3, 20), (99, 30)], "river_id long, hybas_id long")
    rows = {(r.hybas_id, r.q) for r in status.basin_flow(monthly, pairs).collect()}
    assert rows == {(10, 1.0), (20, 0.0), (30, 0.0)}


def test_dry_basin_is_tied_and_repair_fixes_it(spark):
    monthly = spark.createDataFrame(
        [(1, dt.date(1990 + i, 6, 1), 0.0) for i in range(30)], "river_id long, month date, q double")
    pairs = spark.createDataFrame([(1, 7)], "river_id long, hybas_id long")
    ties = status.threshold_ties(monthly, pairs).collect()
    assert len(ties) == 1 and ties[0].still_bad is False
    t = status.thresholds(monthly, pairs).first()
    assert (t.p10, t.p25, t.p75, t.p90) == pytest.approx((0, 0.001, 0.002, 0.003))


def test_pivot_months_names_columns_by_month(spark):
    flow = spark.createDataFrame([
        (1, dt.date(2024, 1, 1), 1.0), (1, dt.date(2024, 2, 1), 2.0), (2, dt.date(2024, 2, 1), 5.0),
    ], "hybas_id long, month date, q double")
    wide = status.pivot_months(flow, "hybas_id")
    assert wide.columns == ["hybas_id", "2024-01-01", "2024-02-01"]
    rows = {r.hybas_id: (r["2024-01-01"], r["2024-02-01"]) for r in wide.collect()}
    assert rows == {1: (1.0, 2.0), 2: (None, 5.0)}


def test_basin_flow_by_month_matches_long_flows(spark, sf001):
    from riverflow.plans import status_jobs
    wide = status_jobs.basin_flow_by_month(spark, sf001).toPandas().set_index("hybas_id")
    long = status_jobs.basin_status(spark, sf001).toPandas()
    for row in long.itertuples():
        assert wide.loc[row.hybas_id, row.month.strftime("%Y-%m-01")] == pytest.approx(row.q)
