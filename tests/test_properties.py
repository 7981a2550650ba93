"""Properties that must hold on any input, checked on the samples and on random dirty tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetpulse.plans import fuel, utilization
from fleetpulse.sources.schemas import (
    DELIVERY_EVENTS_SCHEMA,
    DRIVERS_SCHEMA,
    SAFETY_INCIDENTS_SCHEMA,
    TRIPS_SCHEMA,
)
from fleetpulse.sources.tables import FleetTables, load_fleet_tables


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return load_fleet_tables(spark, f"{data_root}/odd")


def test_monthly_values_add_up_to_yearly(sample):
    rows = fuel.mpg_truck_monthly(sample.trips).collect()
    per_year = defaultdict(lambda: [0, Decimal(0)])
    yearly = {}
    for r in rows:
        per_year[r["dispatch_year"]][0] += r["monthly_trip_completed"]
        per_year[r["dispatch_year"]][1] += r["monthly_miles"] or 0
        yearly[r["dispatch_year"]] = (r["yearly_trip_completed"], r["yearly_miles"])
    for year, (trips, miles) in per_year.items():
        assert yearly[year] == (trips, miles)
    own = fuel.mpg_truck_monthly_own_year(sample.trips).collect()
    per_truck_year = defaultdict(int)
    for r in own:
        per_truck_year[(r["truck_id"], r["dispatch_year"])] += r["monthly_trip_completed"]
    assert all(r["yearly_trip_completed"] == per_truck_year[(r["truck_id"], r["dispatch_year"])] for r in own)


def test_company_trips_are_driver_trips_plus_unassigned(sample):
    company = {r["dispatch_month"]: r["monthly_trip_completed"]
               for r in utilization.utilization_company_monthly(sample.trips).collect()}
    per_driver = defaultdict(int)
    for r in utilization.utilization_driver_monthly(sample.trips).collect():
        per_driver[r["dispatch_month"]] += r["monthly_trip_completed"]
    unassigned = {r["m"]: r["n"] for r in sample.trips.where(F.col("driver_id").isNull())
                  .groupBy(F.trunc("dispatch_date", "month").alias("m")).agg(F.count(F.lit(1)).alias("n")).collect()}
    for month, trips in company.items():
        assert trips == per_driver.get(month, 0) + unassigned.get(month, 0)


def _random_tables(spark, seed: int) -> FleetTables:
    """Small made-up tables with many nulls, zeros, ties, orphans and repeated rows."""
    rnd = random.Random(seed)

    def maybe(value, p=0.15):
        return None if rnd.random() < p else value

    def money(lo, hi, step):
        return Decimal(rnd.randrange(lo, hi)) * Decimal(step)

    trips = []
    for trip in range(1, 121):
        day = dt.date(2023, 11, 1) + dt.timedelta(days=rnd.randrange(0, 120))
        trips.append((trip, maybe(rnd.randrange(1, 7)), maybe(rnd.randrange(10, 14)), maybe(day, 0.05),
                      maybe(money(0, 4, "0.5")), maybe(money(0, 3, "0.5")), maybe(money(0, 6, "100")),
                      maybe(money(0, 4, "10")), rnd.choice(["Completed", "completed ", None])))
    base = dt.datetime(2024, 1, 1)
    events = []
    for i in range(400):
        t = base + dt.timedelta(hours=rnd.randrange(0, 2000))
        row = (rnd.randrange(1, 300), maybe(rnd.randrange(1, 135), 0.05), "Delivery", maybe("Reno"), t,
               maybe(t), maybe(rnd.random() < 0.5, 0.2), t + dt.timedelta(hours=rnd.choice([0, 1, 60])))
        events.append(row)
        if rnd.random() < 0.1:
            events.append(row)
    incidents = [(i, maybe(rnd.randrange(1, 135), 0.05), None, "Jackknife", maybe(rnd.choice(["Reno", "reno "])),
                  maybe(rnd.random() < 0.4), maybe(rnd.random() < 0.4), "made-up report",
                  maybe(money(0, 9, "100")), maybe(money(0, 9, "100")), maybe(money(0, 9, "100")))
                 for i in range(1, 41)]
    drivers = [(d, maybe(dt.date(2015 + d, 3, 1)), maybe(d * 2), "Active", None) for d in range(1, 6)]
    return FleetTables(spark.createDataFrame(trips, TRIPS_SCHEMA),
                       spark.createDataFrame(events, DELIVERY_EVENTS_SCHEMA),
                       spark.createDataFrame(incidents, SAFETY_INCIDENTS_SCHEMA),
                       spark.createDataFrame(drivers, DRIVERS_SCHEMA))
