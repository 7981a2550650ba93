"""Storing the fleet tables bucketed by trip for repeated reporting runs.

Every standard report joins trips with per-trip summaries of events and
incidents. When the three tables are stored in the same number of buckets on
``trip_id``, Spark reads each bucket as a ready-made hash partition: the
per-trip aggregation and the joins then run without shuffling any
fact-sized data, and only the small monthly aggregates move between tasks.
Drivers are small and stay unbucketed.

A bucket holds every row of its trip ids, so this layout suits data where no
single trip carries a large share of the events. Where one trip id (or the
null trip id) holds a large share, read the tables unbucketed
(``load_fleet_tables``) or turn off ``spark.sql.sources.bucketing.enabled``:
the reports then combine each trip's rows on every map task before the
shuffle, so a hot trip id costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from fleetpulse.sources.tables import FleetTables, load_fleet_tables

BUCKETED_TABLES = ("trips", "delivery_events", "safety_incidents")


def store_bucketed(spark: SparkSession, tables: FleetTables, database: str, buckets: int,
                   mode: str = "overwrite") -> None:
    """Save the tables as catalog tables ``<database>.<name>``, fact tables bucketed by trip_id.

    Choose ``buckets`` so that one bucket of the largest table fits a task
    comfortably (a few hundred MB); the same count must be used for all three
    fact tables so their buckets line up.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in ("trips", "delivery_events", "safety_incidents", "drivers"):
        writer = getattr(tables, name).write.mode(mode).format("parquet")
        if name in BUCKETED_TABLES:
            writer = writer.bucketBy(buckets, "trip_id").sortBy("trip_id")
        writer.saveAsTable(f"{database}.{name}")


def load_bucketed(spark: SparkSession, database: str) -> FleetTables:
    """The tables saved by ``store_bucketed``, read through the catalog so bucketing is used."""
    return load_fleet_tables(spark, database, fmt="table")
