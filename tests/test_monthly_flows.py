"""Droughts, gap estimates and connected components against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from statistics import median

import numpy as np
import pytest

from riverflow.operators import monthly_flows
from riverflow.operators.components import connected_components
from riverflow.plans import monthly_jobs
from riverflow.sources import tables


def groups(nodes, links):
    """Least node that each node is connected with."""
    top = {n: n for n in nodes}

    def find(n):
        while top[n] != n:
            n = top[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        top[high] = low
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("seed", range(3))
def test_components_equal_union_find(spark, seed):
    r = random.Random(seed)
    chain = [(i, i + 1) for i in range(1000, 1070)]
    star = [(2000, i) for i in range(1900, 2100)]
    links = chain + star + [(r.randrange(300), r.randrange(300)) for _ in range(130)] + [(7, 7), (1000, 1001)]
    r.shuffle(links)
    want = {n: low for n, low in groups({n for link in links for n in link}, links).items() if n != low}
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len(want) and {row.node: row.component for row in got} == want


def test_components_of_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def drought_rows(flows, downstream):
    """Events by union-find over single dry reach-months."""
    base = defaultdict(list)
    for (river, month), q in flows.items():
        if q is not None and 1990 <= month.year <= 2019:
            base[river, month.month].append(q)
    p10 = {key: float(np.quantile(values, 0.1)) for key, values in base.items()}
    dry = {(m, r): p10[r, m.month] - q for (r, m), q in flows.items()
           if q is not None and (r, m.month) in p10 and round(q, 6) < round(p10[r, m.month], 6)}

    def following(m):
        return dt.date(m.year + m.month // 12, m.month % 12 + 1, 1)

    links = [((m, r), other) for m, r in dry for other in ((following(m), r), (m, downstream.get(r))) if other in dry]
    events = defaultdict(list)
    for node, event in groups(dry, links).items():
        events[event].append(node)
    return {event: (max(m for m, _ in nodes), len({r for _, r in nodes}), len(nodes),
                    sum(dry[m, r] * (following(m) - m).days * 86400 for m, r in nodes)) for event, nodes in events.items()}


def check_droughts(rows, want):
    assert len(rows) == len(want) > 0
    for row in rows:
        last, reaches, months, deficit = want[row.first_month, row.river_id]
        assert (row.last_month, row.reaches, row.reach_months) == (last, reaches, months)
        assert row.deficit == pytest.approx(deficit, rel=1e-9)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_drought_events_equal_union_find(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    flows = {(r.river_id, r.month): r.q for r in tables.scan_discharge(spark, root, "monthly").collect()}
    downstream = {r.river_id: r.ds_river_id for r in tables.scan_network(spark, root).collect()}
    check_droughts(monthly_jobs.drought_events(spark, root).collect(), drought_rows(flows, downstream))


def test_drought_that_returns_along_the_river(spark):
    """Spells that meet only through a third one, repeated rows and missing flows; all flows are made up."""
    r = random.Random(1)
    downstream = {1: 3, 2: 3, 3: 4, 4: None, 9: None}
    flows = {(river, dt.date(y, m, 1)): r.choice([None, 1.0, 2.0, 2.0, 5.0, 0.5]) for river in downstream
             for y in range(2010, 2022) for m in range(1, 13)}
    rows = [(river, month, q) for (river, month), q in flows.items()] + [(1, month, q) for (river, month), q in flows.items() if river == 1]
    got = monthly_flows.drought_events(spark.createDataFrame(rows, "river_id long, month date, q double"),
                                       spark.createDataFrame(list(downstream.items()), "river_id long, ds_river_id long"))
    check_droughts(got.collect(), drought_rows(flows, downstream))


def test_gaps_are_all_filled(spark):
    """Absent rows, a reach without flows, one that is always dry and one outside the network; all made up."""
    months = [dt.date(2000 + i // 12, i % 12 + 1, 1) for i in range(24)]
    rows = [(1, m, 10.0 * m.month * (2 if m.year == 2001 else 1)) for m in months if m != months[13]]
    rows += [(2, m, 1.0 * m.month * (2 if m.year == 2001 else 1)) for m in months]
    rows += [(3, m, None) for m in months[:5]] + [(4, m, 0.0) for m in months[1:]] + [(5, months[0], 7.0), (5, months[0], 7.0)]
    labels = spark.createDataFrame([(1, 2), (2, 2), (3, 2), (4, 4)], "river_id long, outlet_id long")
    got = monthly_flows.fill_gaps(spark.createDataFrame(rows, "river_id long, month date, q double"), labels).collect()
    found = {(r.river_id, r.month): r.q for r in got}
    assert len(got) == len(found) == 1 + 24 + 1 + 23
    assert found[1, months[13]] > 20.0  # the tree was wetter than usual
    assert {q for (river, _), q in found.items() if river == 3} == {None}
    assert found[4, months[0]] == 0.0
    assert {q for (river, _), q in found.items() if river == 5} == {7.0}


def test_yields_of_a_partition_add_up_to_the_outlets(spark):
    """Every reach in exactly one basin: what the basins yield leaves at the outlets."""
    network = spark.createDataFrame([(1, 3), (2, 3), (3, 4), (4, None), (5, 4)], "river_id long, ds_river_id long")
    pairs = spark.createDataFrame([(1, 10), (2, 20), (3, 20), (4, 30), (5, 10), (5, 10)], "river_id long, hybas_id long")
    monthly = spark.createDataFrame([(r, dt.date(2001, 2, 1), float(r)) for r in range(1, 6)], "river_id long, month date, q double")
    rows = {r.hybas_id: r for r in monthly_flows.water_budget(monthly, network, pairs).collect()}
    second = 28 * 86400.0
    assert (rows[10].inflow, rows[10].outflow) == (0.0, 6 * second)
    assert (rows[20].inflow, rows[20].outflow) == (1 * second, 3 * second)
    assert sum(r.own_yield for r in rows.values()) == 4 * second
