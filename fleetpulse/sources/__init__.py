"""Reading and ingesting the four fleet tables, and storing report outputs."""

from fleetpulse.sources.schemas import (
    DELIVERY_EVENTS_SCHEMA,
    DRIVERS_SCHEMA,
    SAFETY_INCIDENTS_SCHEMA,
    TABLE_SCHEMAS,
    TRIPS_SCHEMA,
)
from fleetpulse.sources.tables import FleetTables, load_fleet_tables, read_table

__all__ = [
    "DELIVERY_EVENTS_SCHEMA",
    "DRIVERS_SCHEMA",
    "FleetTables",
    "SAFETY_INCIDENTS_SCHEMA",
    "TABLE_SCHEMAS",
    "TRIPS_SCHEMA",
    "load_fleet_tables",
    "read_table",
]
