"""The standard reporting run: every standard report on one snapshot, each stored by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetpulse.plans import fuel, on_time, safety, utilization
from fleetpulse.sources.store import TableStore
from fleetpulse.sources.tables import FleetTables, load_fleet_tables

# Each report is built from the loaded tables and, as ``summary``, the stored
# per-trip event summary; the on-time reports use that stored summary rather
# than aggregating the event table again.
STANDARD_REPORTS: dict[str, Callable[[FleetTables, DataFrame | None], DataFrame]] = {
    "trip_event_summary": lambda t, summary: on_time.trip_event_summary(t.delivery_events),
    "on_time_company_monthly": lambda t, summary: on_time.on_time_company_monthly(t.trips, None, summary),
    "on_time_driver_monthly": lambda t, summary: on_time.on_time_driver_monthly(t.trips, None, summary),
    "on_time_driver_bottom5":
        lambda t, summary: on_time.on_time_driver_bottom5(t.trips, None, t.drivers, summary=summary),
    "utilization_company_monthly": lambda t, summary: utilization.utilization_company_monthly(t.trips),
    "utilization_driver_monthly": lambda t, summary: utilization.utilization_driver_monthly(t.trips),
    "utilization_driver_bottom5": lambda t, summary: utilization.utilization_driver_bottom5(t.trips, t.drivers),
    "incident_rate_company_monthly":
        lambda t, summary: safety.incident_rate_company_monthly(t.trips, t.safety_incidents),
    "incident_cause_company_monthly":
        lambda t, summary: safety.incident_cause_company_monthly(t.trips, t.safety_incidents),
    "incidents_by_city": lambda t, summary: safety.incidents_by_city(t.safety_incidents),
    "incident_rate_driver_monthly":
        lambda t, summary: safety.incident_rate_driver_monthly(t.trips, t.safety_incidents),
    "driver_safety_summary": lambda t, summary: safety.driver_safety_summary(t.trips, t.safety_incidents),
    "mpg_company_monthly": lambda t, summary: fuel.mpg_company_monthly(t.trips),
    "mpg_truck_monthly": lambda t, summary: fuel.mpg_truck_monthly(t.trips),
    "mpg_truck_bottom5": lambda t, summary: fuel.mpg_truck_bottom5(t.trips),
}

RUN_SCHEMA = T.StructType([T.StructField("report", T.StringType()),
                           T.StructField("row_count", T.LongType())])


def fleet_kpi_batch_run(spark: SparkSession, location: str, store: TableStore,
                        fmt: str = "parquet") -> DataFrame:
    """Produce and store all fifteen standard reports from the tables at ``location``.

    The tables are read with declared schemas; the per-trip event summary is
    published as the view ``events_agg``. Each report is stored as a new
    version under its own name, so a run stopped midway leaves every earlier
    version readable and a rerun completes the rest. The event summary is
    stored first and the other on-time reports read the stored copy, so the
    event table -- the largest -- is scanned once per run, and a lost executor
    recomputes from that stored table, not from the events. Returns one row
    per report with the number of rows stored.
    """
    tables = load_fleet_tables(spark, location, fmt)
    counts = []
    summary = None
    for name, build in STANDARD_REPORTS.items():
        path = store.replace(name, build(tables, summary))
        stored = spark.read.parquet(path)
        if name == "trip_event_summary":
            summary = stored
        counts.append((name, stored.count()))
    return spark.createDataFrame(counts, RUN_SCHEMA)
