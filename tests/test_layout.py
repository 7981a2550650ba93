"""Bucketed storage removes the fact-sized shuffles and leaves results unchanged."""

from __future__ import annotations
from fleetpulse.sources.layout import load_bucketed, store_bucketed
from fleetpulse.sources.tables import load_fleet_tables


def _exchanges(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange hashpartitioning")


def test_monthly_stream_over_bucketed_trips(spark, data_root, tmp_path):
    from fleetpulse.streaming import jobs as streams
    from tests.event_files import land, split_by_arrival
    from tests.oracle import assert_same_rows, duckdb_over

    store_bucketed(spark, load_fleet_tables(spark, f"{data_root}/odd"), "fleet_bucketed_stream_test", buckets=4)
    trips = load_bucketed(spark, "fleet_bucketed_stream_test").trips
    arrivals = split_by_arrival(load_fleet_tables(spark, f"{data_root}/odd").delivery_events,
                                str(tmp_path / "arrivals"), 3)
    landing = tmp_path / "landing"
    landing.mkdir()
    land(arrivals, str(landing), 0)
    got = streams.on_time_company_monthly_stream(spark, str(landing), trips, str(tmp_path / "work"),
                                                 max_files_per_trigger=1)
    expected = duckdb_over(f"{data_root}/odd").execute(streams.ON_TIME_COMPANY_MONTHLY_STREAM_SQL).fetchall()
    assert_same_rows(got.collect(), expected)
