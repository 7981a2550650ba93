"""Declared schemas of the fleet tables.

Tables are always read with these schemas, never inferred. Ids are 64-bit
integers, flags are booleans, hours, miles, gallons and money are
``decimal(12,2)``, and event times are UTC timestamps.
"""

from __future__ import annotations

from pyspark.sql import types as T

MEASURE = T.DecimalType(12, 2)

TRIPS_SCHEMA = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("truck_id", T.LongType()),
    T.StructField("dispatch_date", T.DateType()),
    T.StructField("actual_duration_hours", MEASURE),
    T.StructField("idle_time_hours", MEASURE),
    T.StructField("actual_distance_miles", MEASURE),
    T.StructField("fuel_gallons_used", MEASURE),
    T.StructField("trip_status", T.StringType()),
])

DELIVERY_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("trip_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("location_city", T.StringType()),
    T.StructField("scheduled_time", T.TimestampType()),
    T.StructField("actual_time", T.TimestampType()),
    T.StructField("on_time_flag", T.BooleanType()),
    T.StructField("received_at", T.TimestampType()),
])

SAFETY_INCIDENTS_SCHEMA = T.StructType([
    T.StructField("incident_id", T.LongType()),
    T.StructField("trip_id", T.LongType()),
    T.StructField("incident_date", T.DateType()),
    T.StructField("incident_type", T.StringType()),
    T.StructField("location_city", T.StringType()),
    T.StructField("at_fault_flag", T.BooleanType()),
    T.StructField("preventable_flag", T.BooleanType()),
    T.StructField("description", T.StringType()),
    T.StructField("vehicle_damage_cost", MEASURE),
    T.StructField("cargo_damage_cost", MEASURE),
    T.StructField("claim_amount", MEASURE),
])

DRIVERS_SCHEMA = T.StructType([
    T.StructField("driver_id", T.LongType()),
    T.StructField("hire_date", T.DateType()),
    T.StructField("years_experience", T.IntegerType()),
    T.StructField("employment_status", T.StringType()),
    T.StructField("home_city", T.StringType()),
])

TRUCKS_SCHEMA = T.StructType([
    T.StructField("truck_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("model_year", T.IntegerType()),
    T.StructField("in_service_date", T.DateType()),
])

MAINTENANCE_RECORDS_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("truck_id", T.LongType()),
    T.StructField("service_date", T.DateType()),
    T.StructField("service_type", T.StringType()),
    T.StructField("labor_cost", MEASURE),
    T.StructField("parts_cost", MEASURE),
    T.StructField("downtime_hours", MEASURE),
])

ROUTES_SCHEMA = T.StructType([
    T.StructField("route_id", T.LongType()),
    T.StructField("origin_city", T.StringType()),
    T.StructField("destination_city", T.StringType()),
    T.StructField("typical_distance_miles", MEASURE),
    T.StructField("planned_transit_hours", MEASURE),
    T.StructField("terrain", T.StringType()),
    T.StructField("time_critical", T.BooleanType()),
])

TRIP_ROUTES_SCHEMA = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("route_id", T.LongType()),
])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "trips": TRIPS_SCHEMA,
    "delivery_events": DELIVERY_EVENTS_SCHEMA,
    "safety_incidents": SAFETY_INCIDENTS_SCHEMA,
    "drivers": DRIVERS_SCHEMA,
    "trucks": TRUCKS_SCHEMA,
    "maintenance_records": MAINTENANCE_RECORDS_SCHEMA,
    "routes": ROUTES_SCHEMA,
    "trip_routes": TRIP_ROUTES_SCHEMA,
}

# The key column of each table whose key must be unique and never null.
TABLE_KEYS: dict[str, str] = {
    "trips": "trip_id",
    "safety_incidents": "incident_id",
    "drivers": "driver_id",
}
