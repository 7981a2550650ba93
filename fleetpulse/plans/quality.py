"""Data quality checks over the raw fleet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.rollup import keyed_union_rollup
from fleetpulse.sources.schemas import TABLE_KEYS


def _checks_row(df: DataFrame, counts: dict) -> DataFrame:
    """One global aggregate turned into (check_name, failing_rows) rows with ``stack``."""
    agg = df.agg(*[F.coalesce(e, F.lit(0)).cast("bigint").alias(n) for n, e in counts.items()])
    pairs = ", ".join(f"'{n}', `{n}`" for n in counts)
    return agg.selectExpr(f"stack({len(counts)}, {pairs}) AS (check_name, failing_rows)")


def _keyed_counts(key: str, tables: dict) -> DataFrame:
    """Per value of ``key``: the number of rows carrying it in each of ``tables``.

    ``tables`` maps a count name to a DataFrame with a ``key`` column; a count
    is null where the table has no row with that key.
    """
    parts = [df.select(F.col(key), F.lit(1).cast("bigint").alias(name)) for name, df in tables.items()]
    return keyed_union_rollup(key, parts, [F.sum(n).alias(n) for n in tables])


def data_quality_report(trips: DataFrame, delivery_events: DataFrame, safety_incidents: DataFrame,
                        drivers: DataFrame) -> DataFrame:
    """Counts of each known kind of dirt in the fleet tables, one row per check.

    Checks: trips with a null driver, truck or dispatch date; trips naming a
    driver missing from the roster; trips without any event; events with a
    null or unknown trip; repeated event rows (rows minus distinct rows); event
    ids with more than one distinct version; incidents with a null or unknown
    trip; roster drivers without trips.

    Links between tables are counted per key rather than joined row by row:
    trips, events and incidents are counted per trip id in one aggregation,
    trips and roster rows per driver id in another, so no task ever receives
    all rows of a hot key. Only the repeat checks group whole event rows, as
    finding exact copies requires.
    """
    null_checks = _checks_row(trips, {
        "trips_null_driver": F.count_if(F.col("driver_id").isNull()),
        "trips_null_truck": F.count_if(F.col("truck_id").isNull()),
        "trips_null_dispatch_date": F.count_if(F.col("dispatch_date").isNull()),
    })

    by_driver = _keyed_counts("driver_id", {"__trips": trips, "__roster": drivers})
    driver_checks = _checks_row(by_driver, {
        "trips_unknown_driver": F.sum(F.when(F.col("driver_id").isNotNull() & F.col("__roster").isNull(),
                                             F.col("__trips"))),
        "drivers_without_trips": F.sum(F.when(F.col("driver_id").isNull() | F.col("__trips").isNull(),
                                              F.col("__roster"))),
    })

    by_trip = _keyed_counts("trip_id", {"__trips": trips, "__events": delivery_events,
                                        "__incidents": safety_incidents})
    unknown_trip = F.col("trip_id").isNotNull() & F.col("__trips").isNull()
    link_checks = _checks_row(by_trip, {
        "trips_without_events": F.sum(F.when(F.col("trip_id").isNotNull() & F.col("__events").isNull(),
                                             F.col("__trips"))),
        "events_null_trip": F.sum(F.when(F.col("trip_id").isNull(), F.col("__events"))),
        "events_orphan": F.sum(F.when(unknown_trip, F.col("__events"))),
        "incidents_null_trip": F.sum(F.when(F.col("trip_id").isNull(), F.col("__incidents"))),
        "incidents_orphan": F.sum(F.when(unknown_trip, F.col("__incidents"))),
    })

    # Distinct rows with their copy counts, then per event id: its distinct
    # versions and its extra copies; both repeat checks come from this one chain.
    copies = delivery_events.groupBy(*delivery_events.columns).agg(F.count(F.lit(1)).alias("__n"))
    versions = copies.groupBy("event_id").agg(F.count(F.lit(1)).alias("__versions"),
                                              F.sum(F.col("__n") - 1).alias("__extra"))
    repeat_checks = _checks_row(versions, {"events_repeated_rows": F.sum("__extra"),
                                           "events_corrected_ids": F.count_if(F.col("__versions") > 1)})

    out = null_checks
    for part in (driver_checks, link_checks, repeat_checks):
        out = out.unionByName(part)
    return out


DATA_QUALITY_REPORT_SQL = """
SELECT 'trips_null_driver' AS check_name, COUNT(*) FILTER (WHERE driver_id IS NULL) AS failing_rows FROM trips
UNION ALL SELECT 'trips_null_truck', COUNT(*) FILTER (WHERE truck_id IS NULL) FROM trips
UNION ALL SELECT 'trips_null_dispatch_date', COUNT(*) FILTER (WHERE dispatch_date IS NULL) FROM trips
UNION ALL SELECT 'trips_unknown_driver', COUNT(*) FROM trips t
    WHERE t.driver_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM drivers d WHERE d.driver_id = t.driver_id)
UNION ALL SELECT 'trips_without_events', COUNT(*) FROM trips t
    WHERE NOT EXISTS (SELECT 1 FROM delivery_events e WHERE e.trip_id = t.trip_id)
UNION ALL SELECT 'events_null_trip', COUNT(*) FILTER (WHERE trip_id IS NULL) FROM delivery_events
UNION ALL SELECT 'events_orphan', COUNT(*) FROM delivery_events e
    WHERE e.trip_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM trips t WHERE t.trip_id = e.trip_id)
UNION ALL SELECT 'events_repeated_rows',
    (SELECT COUNT(*) FROM delivery_events) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM delivery_events))
UNION ALL SELECT 'events_corrected_ids', COUNT(*) FROM (
    SELECT event_id FROM (SELECT DISTINCT * FROM delivery_events) GROUP BY event_id HAVING COUNT(*) > 1)
UNION ALL SELECT 'incidents_null_trip', COUNT(*) FILTER (WHERE trip_id IS NULL) FROM safety_incidents
UNION ALL SELECT 'incidents_orphan', COUNT(*) FROM safety_incidents s
    WHERE s.trip_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM trips t WHERE t.trip_id = s.trip_id)
UNION ALL SELECT 'drivers_without_trips', COUNT(*) FROM drivers d
    WHERE NOT EXISTS (SELECT 1 FROM trips t WHERE t.driver_id = d.driver_id)
"""


def key_check(trips: DataFrame, drivers: DataFrame, safety_incidents: DataFrame) -> DataFrame:
    """Every key value that is null or repeated in trips, drivers or safety_incidents, with its copies.

    Clean tables give no rows. The count per key is combined on each map task,
    so a heavily repeated key costs one row per task.
    """
    parts = []
    for name, df in (("trips", trips), ("drivers", drivers), ("safety_incidents", safety_incidents)):
        key = TABLE_KEYS[name]
        bad = (df.groupBy(F.col(key).alias("key_value"))
               .agg(F.count(F.lit(1)).alias("copies"))
               .where(F.col("key_value").isNull() | (F.col("copies") > 1))
               .select(F.lit(name).alias("table_name"), "key_value", "copies"))
        parts.append(bad)
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


KEY_CHECK_SQL = """
SELECT 'trips' AS table_name, trip_id AS key_value, COUNT(*) AS copies FROM trips
    GROUP BY trip_id HAVING trip_id IS NULL OR COUNT(*) > 1
UNION ALL SELECT 'drivers', driver_id, COUNT(*) FROM drivers
    GROUP BY driver_id HAVING driver_id IS NULL OR COUNT(*) > 1
UNION ALL SELECT 'safety_incidents', incident_id, COUNT(*) FROM safety_incidents
    GROUP BY incident_id HAVING incident_id IS NULL OR COUNT(*) > 1
"""
