"""Maintenance, route and fuel decisions equal direct computations over the same tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from fleetpulse.plans import fuel_effects, luck
from fleetpulse.sources.schemas import TRIPS_SCHEMA
from fleetpulse.sources.tables import read_table


def _trips(spark, rows):
    """Trips from (driver, truck, miles, gallons)."""
    amount = lambda x: None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))
    return spark.createDataFrame([(i, driver, truck, dt.date(2024, 1, 1), None, None, amount(miles), amount(gallons), None)
                                  for i, (driver, truck, miles, gallons) in enumerate(rows)], TRIPS_SCHEMA)


def _exact_parts(rows):
    """Adjusted burn of every node by numpy least squares, pool by pool."""
    rows = [(("driver", d), ("truck", t), 100 * float(g) / float(m)) for d, t, m, g in rows if None not in (d, t) and (m or 0) > 0 and (g or 0) > 0]
    pool = {}
    def root(x):
        while pool.setdefault(x, x) != x:
            x = pool[x]
        return x
    for d, t, _ in rows:
        pool[root(d)] = root(t)
    result = {}
    for top in {root(d) for d, _, _ in rows}:
        own = [r for r in rows if root(r[0]) == top]
        nodes = sorted({n for r in own for n in r[:2]})
        level = np.mean([r[2] for r in own])
        matrix = np.array([[n in r[:2] for n in nodes] for r in own], float)
        parts = dict(zip(nodes, np.linalg.lstsq(matrix, np.array([r[2] for r in own]) - level)[0], strict=True))
        shift = np.mean([parts[r[0]] for r in own])
        result |= {n: level + part + (-shift if n[0] == "driver" else shift) for n, part in parts.items()}
    return result


def _assert_fuel_effects(spark, rows):
    got = fuel_effects.driver_truck_fuel_effects(_trips(spark, rows)).collect()
    want = _exact_parts(rows)
    assert {(r.node_type, r.node_id) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        assert r.adjusted_burn == pytest.approx(want[r.node_type, r.node_id], rel=1e-5)


def test_fuel_effects_equal_exact_least_squares(spark, data_root):
    table = read_table(spark, f"{data_root}/sf0.001", "trips")
    _assert_fuel_effects(spark, [tuple(r) for r in table.select(
        "driver_id", "truck_id", "actual_distance_miles", "fuel_gallons_used").collect()])


def test_fuel_effects_in_several_pools_and_along_a_chain(spark):
    draw = np.random.default_rng(1)
    chain = [(i, i + j, 100, 15 + draw.integers(0, 9)) for i in range(25) for j in (0, 1)]
    others = [(100, 100, 50, 7), (101, 101, 80, 9), (101, 102, 80, 12), (102, 101, 75, 11), (102, 101, 75, 10)]
    unused = [(None, 1, 10, 1), (1, None, 10, 1), (1, 1, 0, 1), (1, 1, 10, 0), (200, 200, None, 4), (200, 200, 4, None)]
    _assert_fuel_effects(spark, chain + others + unused)
    assert fuel_effects.driver_truck_fuel_effects(_trips(spark, unused)).count() == 0


def test_chances_in_a_month_are_exact():
    # Drivers with 0, 1, 2, 2 and 3 known flags, of which some are true: all arrangements.
    own = [0, 1, 2, 2, 3]
    for on_time in range(9):
        for k in (1, 2, 3, 6):
            listed, arrangements = np.zeros(len(own)), list(combinations(range(8), on_time))
            for true in arrangements:
                ends = np.cumsum(own)
                rates = [sum(end - n <= f < end for f in true) / n if n else -1 for n, end in zip(own, ends, strict=True)]
                listed += [sum(other < rate for other in rates) < k for rate in rates]
            table = pa.Table.from_pylist([{"month_number": 1, "deal": 1, "on_time": on_time, "classes": [
                {"flagged": n, "drivers": own.count(n)} for n in sorted(set(own))]}])
            got = {r["flagged"]: r["chance"] for b in luck._listed_by_luck(k)(iter(table.to_batches())) for r in b.to_pylist()}
            assert [got[n] for n in own] == pytest.approx(listed / len(arrangements), abs=1e-9)


def test_dealing_agrees_with_exact_chances():
    sizes, drivers = np.array([0, 3, 40, 55]), np.array([1, 4, 30, 9])
    exact = luck._Month(sizes, drivers, 900, 5).chances()
    assert luck._dealt(sizes, drivers, 900, 5, np.random.default_rng(3)) == pytest.approx(exact, abs=0.05)


def test_months_are_spread_over_tasks(spark, data_root):
    trips, events = (read_table(spark, f"{data_root}/sf0.001", name) for name in ("trips", "delivery_events"))
    months = luck._chances(luck._driver_months(trips, events), 5)
    assert months.select(F.spark_partition_id().alias("task")).distinct().count() > 10
