"""Graph, regression and sketch-based reports checked against brute-force answers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetpulse.functions.dates import month_start
from fleetpulse.operators.graph import bipartite_components
from fleetpulse.plans import approx, fuel, pools, regression
from fleetpulse.sources.tables import read_table


def _union_find_pools(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for d, t in pairs:
        a, b = find(("driver", d)), find(("truck", t))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = set()
    for members in groups.values():
        drivers = [m[1] for m in members if m[0] == "driver"]
        trucks = [m for m in members if m[0] == "truck"]
        out |= {(kind, node, min(drivers), len(drivers), len(trucks)) for kind, node in members}
    return out


def test_components_on_a_long_chain(spark):
    # A chain d1-t1-d2-t2-...: the worst case for label propagation, plus a separate pair.
    n = 40
    edges = [(i, i) for i in range(1, n + 1)] + [(i + 1, i) for i in range(1, n)] + [(500, 900)]
    df = spark.createDataFrame(edges, "driver_id long, truck_id long")
    left, right = bipartite_components(df, "driver_id", "truck_id")
    labels = {r[0]: r[1] for r in left.collect()}
    assert {labels[i] for i in range(1, n + 1)} == {1} and labels[500] == 500
    assert {r[1] for r in right.collect() if r[0] != 900} == {1}


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_driver_truck_pools_match_union_find(spark, data_root, sample):
    trips = read_table(spark, f"{data_root}/{sample}", "trips")
    got = {tuple(r) for r in pools.driver_truck_pools(trips).collect()}
    pairs = {(r[0], r[1]) for r in trips.select("driver_id", "truck_id").dropna().collect()}
    assert got == _union_find_pools(pairs)


def test_trip_fuel_regression_matches_least_squares(spark, data_root):
    trips = read_table(spark, f"{data_root}/sf0.01", "trips")
    got = {r["term"]: r for r in regression.trip_fuel_regression(trips).collect()}
    rows = trips.select("fuel_gallons_used", "actual_distance_miles", "actual_duration_hours",
                        "idle_time_hours").dropna().collect()
    y = np.array([float(r[0]) for r in rows])
    x = np.array([[1.0, float(r[1]), float(r[2]), float(r[3])] for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
    for term, b in zip(["intercept", "miles", "duration_hours", "idle_hours"], beta):
        assert math.isclose(got[term]["coefficient"], b, rel_tol=1e-6, abs_tol=1e-9)
        assert got[term]["n"] == len(rows)
        assert math.isclose(got[term]["r_squared"], r2, rel_tol=1e-9)


def test_truck_mpg_trend_matches_polyfit(spark, data_root):
    trips = read_table(spark, f"{data_root}/sf0.01", "trips")
    got = {r["truck_id"]: r for r in fuel.truck_mpg_trend(trips).collect()}
    monthly = (trips.where(F.col("truck_id").isNotNull() & F.col("dispatch_date").isNotNull())
               .groupBy("truck_id", month_start("dispatch_date").alias("m"))
               .agg(F.sum("actual_distance_miles").alias("mi"), F.sum("fuel_gallons_used").alias("ga"))
               .collect())
    per_truck = {}
    for r in monthly:
        if r["mi"] is not None and r["ga"] is not None and r["ga"] != 0:
            idx = 12 * (r["m"].year - 2022) + r["m"].month - 1
            per_truck.setdefault(r["truck_id"], []).append((idx, float(r["mi"]) / float(r["ga"])))
    assert set(got) == set(per_truck)
    for truck, pts in per_truck.items():
        xs, ys = np.array([p[0] for p in pts], float), np.array([p[1] for p in pts])
        assert got[truck]["months"] == len(pts)
        assert math.isclose(got[truck]["mean_mpg"], ys.mean(), rel_tol=1e-9)
        if len(pts) >= 2:
            slope, intercept = np.polyfit(xs, ys, 1)
            assert math.isclose(got[truck]["mpg_slope"], slope, rel_tol=1e-6, abs_tol=1e-9)
            assert math.isclose(got[truck]["mpg_intercept"], intercept, rel_tol=1e-6, abs_tol=1e-9)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_approximate_reports_stay_within_bounds(spark, data_root, sample):
    folder = f"{data_root}/{sample}"
    trips = read_table(spark, folder, "trips")
    exact = {r["m"]: r for r in trips.where(F.col("dispatch_date").isNotNull())
             .groupBy(month_start("dispatch_date").alias("m"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("truck_id").alias("t"),
                  F.count_distinct("driver_id").alias("d")).collect()}
    for r in approx.approx_distinct_trucks_drivers_monthly(trips).collect():
        e = exact[r["dispatch_month"]]
        assert r["trips"] == e["n"]
        assert abs(r["trucks_est"] - e["t"]) <= 0.05 * e["t"]
        assert abs(r["drivers_est"] - e["d"]) <= 0.05 * e["d"]

    hours = {}
    for r in trips.where(F.col("dispatch_date").isNotNull() & F.col("actual_duration_hours").isNotNull()) \
            .select(month_start("dispatch_date").alias("m"), "actual_duration_hours").collect():
        hours.setdefault(r["m"], []).append(float(r["actual_duration_hours"]))
    for r in approx.approx_duration_quantiles_monthly(trips).collect():
        values = sorted(hours[r["dispatch_month"]])
        n = len(values)
        assert r["n"] == n and r["p50"] <= r["p90"] <= r["p99"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in values
            frac = sum(x <= v for x in values) / n
            assert q - 0.01 <= frac <= q + 0.01 or v == values[math.ceil(q * n) - 1]

    events = read_table(spark, folder, "delivery_events").where(F.col("location_city").isNotNull())
    counts = {r[0]: r[1] for r in events.groupBy("location_city").count().collect()}
    total = sum(counts.values())
    top = approx.approx_top_event_cities(events).collect()
    assert len(top) <= 10
    listed = {r["location_city"]: r["messages_est"] for r in top}
    assert all(c in listed for c, n in counts.items() if n >= 0.05 * total)
    assert all(counts[c] >= 0.01 * total and abs(est - counts[c]) <= 0.005 * total for c, est in listed.items())


@pytest.mark.parametrize("sample_name", ["sf0.01", "odd"])
def test_trip_fuel_outliers_match_least_squares(spark, data_root, sample_name):
    trips = read_table(spark, f"{data_root}/{sample_name}", "trips")
    got = {r["trip_id"]: r for r in regression.trip_fuel_outliers(trips, z=2.5).collect()}
    rows = trips.select("trip_id", "fuel_gallons_used", "actual_distance_miles", "actual_duration_hours",
                        "idle_time_hours").dropna(subset=["fuel_gallons_used", "actual_distance_miles",
                                                          "actual_duration_hours", "idle_time_hours"]).collect()
    ids = [r[0] for r in rows]
    y = np.array([float(r[1]) for r in rows])
    x = np.array([[1.0, float(r[2]), float(r[3]), float(r[4])] for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    z = resid / math.sqrt(resid @ resid / len(rows))
    # Trips within a hair of the threshold may fall either way; all others must agree.
    sure = {i for i, v in zip(ids, z) if abs(v) >= 2.5 + 1e-6}
    maybe = {i for i, v in zip(ids, z) if abs(abs(v) - 2.5) < 1e-6}
    assert sure <= set(got) <= sure | maybe
    assert sure, "the sample has trips far from the fitted line"
    for i, r_, zv in zip(ids, resid, z):
        if i in got:
            assert math.isclose(got[i]["residual_gallons"], r_, rel_tol=1e-6, abs_tol=1e-6)
            assert math.isclose(got[i]["z_score"], zv, rel_tol=1e-6, abs_tol=1e-6)
    zs = [abs(r["z_score"]) for r in regression.trip_fuel_outliers(trips, z=2.5).collect()]
    assert zs == sorted(zs, reverse=True)
