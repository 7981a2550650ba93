"""Small hand-built fleet tables with the awkward cases the reports must handle.

All rows are made up for the tests: seven trips (one undated, one without a
driver, one without a truck, one without events), events with null flags, an
orphan trip id and a null trip id, incidents with an orphan and null flags, and
a roster that lacks driver 3 and has driver 4 without trips.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fleetpulse.sources.schemas import (
    DELIVERY_EVENTS_SCHEMA,
    DRIVERS_SCHEMA,
    SAFETY_INCIDENTS_SCHEMA,
    TRIPS_SCHEMA,
)
from fleetpulse.sources.tables import FleetTables


def D(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def day(s):
    return None if s is None else dt.date.fromisoformat(s)


TRIPS = [
    # trip, driver, truck, dispatch, hours, idle, miles, gallons
    (1, 1, 10, "2023-11-05", 8, 2, 400, 50),
    (2, 1, 10, "2023-12-31", 6, 4, 300, 60),
    (3, 2, 20, "2023-12-31", 9, 1, 600, 100),
    (4, None, 20, "2023-12-01", 5, 5, 100, 40),
    (5, 2, None, "2024-01-01", 4, None, 200, 25),
    (6, 3, 10, "2024-02-29", 3, 1, 150, None),
    (7, 1, 20, None, 1, 1, 70, 10),
]

EVENTS = [(1, True), (1, False), (2, True), (2, True), (3, False), (3, None), (4, True),
          (5, None), (7, False), (99, True), (None, True)]

INCIDENTS = [
    # incident, trip, city, at fault, preventable, incident date
    (1, 1, "Reno", True, False, "2023-12-02"),
    (2, 1, "Reno", False, False, "2023-11-05"),
    (3, 3, None, None, True, "2024-01-01"),
    (4, 4, "Tulsa", True, True, "2023-12-01"),
    (5, 99, "Tulsa", False, True, "2024-03-01"),
]

DRIVERS = [(1, "2023-12-31", 4), (2, "2015-01-01", 12), (4, "2022-06-01", 1)]


def worked_tables(spark, trips=TRIPS) -> FleetTables:
    t = spark.createDataFrame(
        [(a, b, c, day(d), D(e), D(f), D(g), D(h), "Completed") for a, b, c, d, e, f, g, h in trips],
        TRIPS_SCHEMA)
    base = dt.datetime(2024, 1, 1, 12, 0)
    ev = spark.createDataFrame(
        [(i + 1, trip, "Delivery", "Reno", base, base, flag, base) for i, (trip, flag) in enumerate(EVENTS)],
        DELIVERY_EVENTS_SCHEMA)
    inc = spark.createDataFrame(
        [(a, b, day(f), "Jackknife", c, d, e, "made-up report", D(1), D(2), D(3))
         for a, b, c, d, e, f in INCIDENTS],
        SAFETY_INCIDENTS_SCHEMA)
    drv = spark.createDataFrame([(a, day(b), c, "Active", "Reno") for a, b, c in DRIVERS], DRIVERS_SCHEMA)
    return FleetTables(t, ev, inc, drv)
