"""Runnable jobs: each loads the fleet tables from a location and returns one report.

Every job takes ``(spark, location)``, where ``location`` is a folder (or any
Hadoop file system URI) holding ``trips.parquet``, ``delivery_events.parquet``,
``safety_incidents.parquet`` and ``drivers.parquet``. Jobs return lazy
DataFrames; the caller decides whether to show, collect or write them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.plans import (
    approx,
    batch,
    changes,
    events,
    fuel,
    fuel_effects,
    incremental,
    listings,
    luck,
    maintenance,
    on_time,
    pools,
    quality,
    regression,
    routes,
    safety,
    scorecards,
    utilization,
    workforce,
)
from fleetpulse.session import checkpoint_root, shared_work_dir, source_tag
from fleetpulse.sources import ingest
from fleetpulse.sources.current import LatestRows
from fleetpulse.sources.schemas import DELIVERY_EVENTS_SCHEMA
from fleetpulse.sources.store import TableStore
from fleetpulse.sources.tables import load_fleet_tables, read_table
from fleetpulse.streaming import jobs as streams

# Current events are merged into one version after so many deliveries.
DELIVERIES_PER_VERSION = 50


def _tables(spark: SparkSession, location: str):
    return load_fleet_tables(spark, location)


def trip_event_summary(spark: SparkSession, location: str) -> DataFrame:
    """Per-trip on-time summary, also published as the view ``events_agg``."""
    return on_time.trip_event_summary(read_table(spark, location, "delivery_events"))


def on_time_company_monthly(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return on_time.on_time_company_monthly(t.trips, t.delivery_events)


def on_time_driver_monthly(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return on_time.on_time_driver_monthly(t.trips, t.delivery_events)


def on_time_driver_bottom5(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return on_time.on_time_driver_bottom5(t.trips, t.delivery_events, t.drivers)


def utilization_company_monthly(spark: SparkSession, location: str) -> DataFrame:
    return utilization.utilization_company_monthly(read_table(spark, location, "trips"))


def utilization_driver_monthly(spark: SparkSession, location: str) -> DataFrame:
    return utilization.utilization_driver_monthly(read_table(spark, location, "trips"))


def utilization_driver_bottom5(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return utilization.utilization_driver_bottom5(t.trips, t.drivers)


def utilization_truck_monthly(spark: SparkSession, location: str) -> DataFrame:
    return utilization.utilization_truck_monthly(read_table(spark, location, "trips"))


def incident_rate_company_monthly(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return safety.incident_rate_company_monthly(t.trips, t.safety_incidents)


def incident_cause_company_monthly(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return safety.incident_cause_company_monthly(t.trips, t.safety_incidents)


def incidents_by_city(spark: SparkSession, location: str) -> DataFrame:
    return safety.incidents_by_city(read_table(spark, location, "safety_incidents"))


def incidents_by_city_normalized(spark: SparkSession, location: str) -> DataFrame:
    return safety.incidents_by_city_normalized(read_table(spark, location, "safety_incidents"))


def incident_rate_driver_monthly(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return safety.incident_rate_driver_monthly(t.trips, t.safety_incidents)


def driver_safety_summary(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return safety.driver_safety_summary(t.trips, t.safety_incidents)


def incident_costs_monthly(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return safety.incident_costs_monthly(t.trips, t.safety_incidents)


def incident_type_breakdown(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return safety.incident_type_breakdown(t.trips, t.safety_incidents)


def incident_rate_truck_monthly(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return safety.incident_rate_truck_monthly(t.trips, t.safety_incidents)


def mpg_company_monthly(spark: SparkSession, location: str) -> DataFrame:
    return fuel.mpg_company_monthly(read_table(spark, location, "trips"))


def mpg_truck_monthly(spark: SparkSession, location: str) -> DataFrame:
    return fuel.mpg_truck_monthly(read_table(spark, location, "trips"))


def mpg_truck_monthly_own_year(spark: SparkSession, location: str) -> DataFrame:
    return fuel.mpg_truck_monthly_own_year(read_table(spark, location, "trips"))


def mpg_truck_bottom5(spark: SparkSession, location: str) -> DataFrame:
    return fuel.mpg_truck_bottom5(read_table(spark, location, "trips"))


def mpg_driver_monthly(spark: SparkSession, location: str) -> DataFrame:
    return fuel.mpg_driver_monthly(read_table(spark, location, "trips"))


def truck_mpg_trend(spark: SparkSession, location: str) -> DataFrame:
    return fuel.truck_mpg_trend(read_table(spark, location, "trips"))


def company_monthly_scorecard(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return scorecards.company_monthly_scorecard(t.trips, t.delivery_events, t.safety_incidents)


def fleet_yearly_kpis(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return scorecards.fleet_yearly_kpis(t.trips, t.delivery_events, t.safety_incidents)


def fleet_headline_kpis(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return scorecards.fleet_headline_kpis(t.trips, t.delivery_events, t.safety_incidents)


def company_kpi_month_over_month(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return scorecards.company_kpi_month_over_month(t.trips, t.delivery_events)


def driver_monthly_scorecard(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return scorecards.driver_monthly_scorecard(t.trips, t.delivery_events, t.safety_incidents)


def driver_yearly_scorecard(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return scorecards.driver_yearly_scorecard(t.trips, t.delivery_events, t.safety_incidents, t.drivers)


def kpi_by_experience_years(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return scorecards.kpi_by_experience_years(t.trips, t.delivery_events, t.safety_incidents, t.drivers)


def driver_roster_activity(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return scorecards.driver_roster_activity(t.drivers, t.trips)


def low_performer_months(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return listings.low_performer_months(t.trips, t.delivery_events)


def on_time_driver_bottom5_yearly(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return listings.on_time_driver_bottom5_yearly(t.trips, t.delivery_events, t.drivers)


def on_time_bottom5_streaks(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return listings.on_time_bottom5_streaks(t.trips, t.delivery_events)


def driver_coaching_list(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return listings.driver_coaching_list(t.trips, t.delivery_events, t.safety_incidents, t.drivers)


def on_time_late_row_impact(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return events.on_time_late_row_impact(t.trips, t.delivery_events)


def trip_event_sessions(spark: SparkSession, location: str) -> DataFrame:
    return events.trip_event_sessions(read_table(spark, location, "delivery_events"))


def event_delay_by_type_monthly(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return events.event_delay_by_type_monthly(t.trips, t.delivery_events)


def trip_status_monthly(spark: SparkSession, location: str) -> DataFrame:
    return events.trip_status_monthly(read_table(spark, location, "trips"))


def delivery_events_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Merge the events at ``location`` into the stored table of current events and return that table."""
    delivery = read_table(spark, location, "delivery_events")
    current = _current_events(_store(spark, "current_events", location))
    current.merge(ingest.delivery_name(delivery), delivery)
    return current.read()


def _current_events(store: TableStore) -> LatestRows:
    return LatestRows(store, "delivery_events", "event_id", "received_at", DELIVERY_EVENTS_SCHEMA,
                      clean_every=DELIVERIES_PER_VERSION)


def delivery_events_store_cleanup(spark: SparkSession, location: str) -> DataFrame:
    """Store the events month by month in a new table, clean it up and count its rows per month of receipt."""
    store = TableStore(spark, shared_work_dir(spark, "tables", "monthly_events", uuid.uuid4().hex))
    return events.delivery_events_store_cleanup(read_table(spark, location, "delivery_events"), _current_events(store))


def data_quality_report(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return quality.data_quality_report(t.trips, t.delivery_events, t.safety_incidents, t.drivers)


def key_check(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return quality.key_check(t.trips, t.drivers, t.safety_incidents)


def approx_distinct_trucks_drivers_monthly(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_distinct_trucks_drivers_monthly(read_table(spark, location, "trips"))


def approx_duration_quantiles_monthly(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_duration_quantiles_monthly(read_table(spark, location, "trips"))


def approx_top_event_cities(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_top_event_cities(read_table(spark, location, "delivery_events"))


def trip_fuel_regression(spark: SparkSession, location: str) -> DataFrame:
    return regression.trip_fuel_regression(read_table(spark, location, "trips"))


def trip_fuel_outliers(spark: SparkSession, location: str) -> DataFrame:
    return regression.trip_fuel_outliers(read_table(spark, location, "trips"))


def _event_source(location: str) -> str:
    # File streams need a folder or a glob; this glob matches the events file or folder.
    return f"{location.rstrip('/')}/delivery_events.parquet*"


def _stream_dir(spark: SparkSession, name: str, location: str) -> str:
    return shared_work_dir(spark, "streams", name, source_tag(location))


def trip_event_summary_stream(spark: SparkSession, location: str) -> DataFrame:
    return streams.trip_event_summary_stream(
        spark, _event_source(location), _stream_dir(spark, "trip_event_summary", location))


def delivery_events_dedup_stream(spark: SparkSession, location: str) -> DataFrame:
    return streams.delivery_events_dedup_stream(
        spark, _event_source(location), _stream_dir(spark, "delivery_events_dedup", location))


def delivery_events_latest_stream(spark: SparkSession, location: str) -> DataFrame:
    return streams.delivery_events_latest_stream(
        spark, _event_source(location), _stream_dir(spark, "delivery_events_latest", location))


def on_time_city_hourly_stream(spark: SparkSession, location: str) -> DataFrame:
    return streams.on_time_city_hourly_stream(
        spark, _event_source(location), _stream_dir(spark, "on_time_city_hourly", location))


def late_event_monitor_stream(spark: SparkSession, location: str) -> DataFrame:
    return streams.late_event_monitor_stream(
        spark, _event_source(location), _stream_dir(spark, "late_event_monitor", location))


def on_time_company_monthly_stream(spark: SparkSession, location: str) -> DataFrame:
    return streams.on_time_company_monthly_stream(
        spark, _event_source(location), read_table(spark, location, "trips"),
        _stream_dir(spark, "on_time_company_monthly", location))


def _store(spark: SparkSession, name: str, location: str) -> TableStore:
    return TableStore(spark, shared_work_dir(spark, "tables", name, source_tag(location)))


def load_trips(spark: SparkSession, location: str) -> DataFrame:
    return ingest.load_trips(spark, location, _store(spark, "fleet", location))


def load_drivers(spark: SparkSession, location: str) -> DataFrame:
    return ingest.load_drivers(spark, location, _store(spark, "fleet", location))


def load_safety_incidents(spark: SparkSession, location: str) -> DataFrame:
    return ingest.load_safety_incidents(spark, location, _store(spark, "fleet", location))


def load_delivery_events(spark: SparkSession, location: str) -> DataFrame:
    return ingest.load_delivery_events(spark, location, _store(spark, "fleet", location))


def fleet_kpi_batch_run(spark: SparkSession, location: str) -> DataFrame:
    return batch.fleet_kpi_batch_run(spark, location, _store(spark, "reports", location))


def company_monthly_scorecard_incremental(spark: SparkSession, location: str) -> DataFrame:
    """Bring the stored monthly scorecard up to date with the tables at ``location`` and return it."""
    t = _tables(spark, location)
    maintainer = incremental.CompanyScorecardMaintainer(spark, _store(spark, "scorecard", location))
    incremental.apply_changed_years(maintainer, t.trips, t.delivery_events, t.safety_incidents)
    return maintainer.current()


def driver_truck_pools(spark: SparkSession, location: str) -> DataFrame:
    checkpoint_root(spark)
    return pools.driver_truck_pools(read_table(spark, location, "trips"))


def driver_cohort_clusters(spark: SparkSession, location: str) -> DataFrame:
    checkpoint_root(spark)
    t = _tables(spark, location)
    return workforce.driver_cohort_clusters(t.trips, t.delivery_events, t.safety_incidents, t.drivers)


def driver_truck_assignment(spark: SparkSession, location: str) -> DataFrame:
    checkpoint_root(spark)
    t = _tables(spark, location)
    return workforce.driver_truck_assignment(t.trips, t.delivery_events)


def on_time_forecast(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return workforce.on_time_forecast(t.trips, t.delivery_events)


def incident_risk_model(spark: SparkSession, location: str) -> DataFrame:
    checkpoint_root(spark)
    t = _tables(spark, location)
    return workforce.incident_risk_model(t.trips, t.delivery_events, t.safety_incidents, t.drivers,
                                         read_table(spark, location, "routes"), read_table(spark, location, "trip_routes"))


def service_mpg_effect(spark: SparkSession, location: str) -> DataFrame:
    return maintenance.service_mpg_effect(read_table(spark, location, "trips"), read_table(spark, location, "maintenance_records"))


def truck_maintenance_due(spark: SparkSession, location: str) -> DataFrame:
    return maintenance.truck_maintenance_due(read_table(spark, location, "trips"), read_table(spark, location, "maintenance_records"))


def truck_replacement_priority(spark: SparkSession, location: str) -> DataFrame:
    return maintenance.truck_replacement_priority(
        *(read_table(spark, location, name) for name in ("trips", "trucks", "maintenance_records")))


def driver_truck_fuel_effects(spark: SparkSession, location: str) -> DataFrame:
    return fuel_effects.driver_truck_fuel_effects(read_table(spark, location, "trips"))


def driver_route_assignment(spark: SparkSession, location: str) -> DataFrame:
    return routes.driver_route_assignment(
        *(read_table(spark, location, name) for name in ("trips", "delivery_events", "trip_routes", "routes")))


def preventable_incident_terms(spark: SparkSession, location: str) -> DataFrame:
    return safety.preventable_incident_terms(read_table(spark, location, "safety_incidents"))


def repair_lifetimes(spark: SparkSession, location: str) -> DataFrame:
    return maintenance.repair_lifetimes(read_table(spark, location, "trips"), read_table(spark, location, "maintenance_records"))


def route_schedule_review(spark: SparkSession, location: str) -> DataFrame:
    return routes.route_schedule_review(
        *(read_table(spark, location, name) for name in ("routes", "trip_routes", "trips", "delivery_events")))


def kpi_change_breakdown(spark: SparkSession, location: str) -> DataFrame:
    return changes.kpi_change_breakdown(read_table(spark, location, "trips"), read_table(spark, location, "delivery_events"))


def on_time_bottom5_chance(spark: SparkSession, location: str) -> DataFrame:
    return luck.on_time_bottom5_chance(read_table(spark, location, "trips"), read_table(spark, location, "delivery_events"))
