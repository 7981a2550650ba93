"""fleetpulse: fleet operations KPIs for trucking companies, computed with Spark.

From four tables -- trips, delivery events, safety incidents and drivers -- the
library computes on-time delivery, time utilization, incident rates and causes,
and fuel efficiency by month and year, for the whole company and for each driver
or truck, and finds the drivers and trucks that repeatedly rank among the worst.

Every report is a lazy DataFrame transformation: nothing is collected, cached or
configured inside a report, so Catalyst plans each one end to end.
"""

from fleetpulse.sources.tables import FleetTables, load_fleet_tables

__all__ = ["FleetTables", "load_fleet_tables"]
