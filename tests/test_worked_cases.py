"""Reports on small hand-built tables, checked against values worked out by hand."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

import pytest

from fleetpulse.plans import fuel, utilization
from tests.fleet_rows import worked_tables

NOV, DEC, JAN, FEB = dt.date(2023, 11, 1), dt.date(2023, 12, 1), dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def f(x):
    """Exact fraction as the double a correctly rounded division gives."""
    return None if x is None else float(Fraction(x))


@pytest.fixture(scope="module")
def tables(spark):
    return worked_tables(spark)


def by_key(rows, n=1):
    return {tuple(r[:n]) if n > 1 else r[0]: r for r in rows}


def test_utilization_company_monthly(tables):
    rows = by_key(utilization.utilization_company_monthly(tables.trips).collect())
    assert rows[None]["monthly_time_utilization"] == 0.5
    assert rows[NOV]["monthly_time_utilization"] == 0.8
    assert rows[NOV]["yearly_time_utilization"] == 0.7
    assert rows[DEC]["monthly_time_utilization"] == f("2/3")
    assert rows[JAN]["monthly_time_utilization"] is None
    assert rows[FEB]["yearly_time_utilization"] == 0.875


def test_mpg_company_and_truck(tables):
    company = by_key(fuel.mpg_company_monthly(tables.trips).collect())
    assert company[None]["monthly_mpg"] == 7.0
    assert company[NOV]["monthly_mpg"] == 8.0 and company[NOV]["year_mpg"] == 5.6
    assert company[DEC]["monthly_mpg"] == 5.0
    assert company[JAN]["year_mpg"] == 14.0 and company[FEB]["monthly_mpg"] is None
    truck = by_key(fuel.mpg_truck_monthly(tables.trips).collect(), 2)
    assert truck[(10, NOV)]["year_mpg"] == 5.6
    assert truck[(10, FEB)]["monthly_mpg"] is None and truck[(10, FEB)]["year_mpg"] is None
    assert truck[(20, None)]["monthly_mpg"] == 7.0 and truck[(20, DEC)]["year_mpg"] == 5.6


def test_years_working_counts_year_boundaries(tables):
    rows = utilization.utilization_driver_bottom5(tables.trips, tables.drivers,
                                                  as_of=dt.date(2024, 1, 1)).collect()
    assert {r["driver_id"]: r["years_working"] for r in rows}[1] == 1


def test_exact_ties_keep_every_driver(spark):
    # Seven drivers with one trip each in one month; 0.3/0.4 and 0.9/1.2 must tie.
    trips = [(i, i, 1, "2024-01-10", h, idle, 1, 1) for i, (h, idle) in
             enumerate([(1, None), (1, 9), (2, 8), (2, 8), (0.3, 0.1), (0.9, 0.3), (8, 2)], start=1)]
    tables = worked_tables(spark, trips=trips)
    listed = utilization.utilization_driver_listings(tables.trips).collect()
    assert sorted((r["driver_id"], r["rank"]) for r in listed) == [
        (1, 1), (2, 2), (3, 3), (4, 3), (5, 5), (6, 5)]


def test_event_delay_by_type_monthly(tables, spark):
    from fleetpulse.plans import events
    from fleetpulse.sources.schemas import DELIVERY_EVENTS_SCHEMA

    def at(hh, mm, ss=0, us=0):
        return dt.datetime(2024, 1, 1, hh, mm, ss, us)

    # Made-up messages: a repeated pickup, an early delivery, one without an actual
    # time, and stops of an unknown trip, of a null trip and of the undated trip 7.
    rows = [
        (1, 1, "Pickup", at(10, 0), at(10, 30), False),
        (1, 1, "Pickup", at(10, 0), at(10, 30), False),
        (2, 1, "Delivery", at(12, 0), at(11, 50), True),
        (3, 3, "Delivery", at(12, 0), None, None),
        (4, 99, "Stop", at(8, 0), at(8, 0, 59, 900_000), True),
        (5, None, "Stop", at(9, 0), at(9, 1), None),
        (6, 7, "Stop", at(7, 0, 0, 500_000), at(7, 0), False),
    ]
    ev = spark.createDataFrame([(i, trip, kind, "Reno", sched, actual, flag, at(23, 0))
                                for i, trip, kind, sched, actual, flag in rows], DELIVERY_EVENTS_SCHEMA)
    got = [tuple(r) for r in events.event_delay_by_type_monthly(tables.trips, ev).collect()]
    assert got == [
        (None, "Stop", 3, 1, 2, 50.0, 3, 119 / 180),
        (NOV, "Delivery", 1, 1, 1, 100.0, 1, -10.0),
        (NOV, "Pickup", 2, 0, 2, 0.0, 2, 30.0),
        (DEC, "Delivery", 1, 0, 0, None, 0, None),
    ]
