"""Ingesting raw fleet files into stored tables.

Each loader reads the raw table with its declared schema (no inference, extra
file columns ignored), separates bad rows into a quarantine table with the
reason, and stores the good rows. Key checks count copies per key (combined on
each map task), so a key repeated a million times is found without gathering its
rows in one task.
"""

from __future__ import annotations

import functools
import hashlib
import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.dates import utc_day
from fleetpulse.operators.versions import distinct_rows
from fleetpulse.sources.schemas import DELIVERY_EVENTS_SCHEMA, TABLE_KEYS
from fleetpulse.sources.store import TableStore
from fleetpulse.sources.tables import read_table

QUARANTINE_SUFFIX = "_quarantine"
REPEATED_SUFFIX = "_repeated_keys"


def _load_keyed(spark: SparkSession, source: str, name: str, store: TableStore,
                fmt: str = "parquet") -> DataFrame:
    """Store rows whose key is theirs alone; the others go to the quarantine table with a ``reason``.

    The keys that occur more than once are stored first, from a scan of the key
    column. As their number is then known, Spark sends a short list to the rows
    instead of shuffling the table, and with no such key skips the comparison.
    """
    raw = read_table(spark, source, name, fmt)
    key = TABLE_KEYS[name]
    keyed = raw.where(F.col(key).isNotNull())
    repeated = store.replace(name + REPEATED_SUFFIX, keyed.groupBy(key).count().where("count > 1").select(key))
    repeated = spark.read.schema(raw.select(key).schema).parquet(repeated)
    bad = (keyed.join(repeated, key, "left_semi").withColumn("reason", F.lit("duplicate_key"))
           .unionByName(raw.where(F.col(key).isNull()).withColumn("reason", F.lit("null_key"))))
    store.replace(name + QUARANTINE_SUFFIX, bad.select(*raw.columns, "reason"))
    path = store.replace(name, keyed.join(repeated, key, "left_anti").select(*raw.columns))
    return spark.read.schema(raw.schema).parquet(path)


def load_trips(spark: SparkSession, source: str, store: TableStore, fmt: str = "parquet") -> DataFrame:
    """Store the good raw trips (unique, non-null ``trip_id``) and quarantine the rest.

    Every column is kept as stored: no status or date filter applies. Returns
    the stored trips table.
    """
    return _load_keyed(spark, source, "trips", store, fmt)


def load_drivers(spark: SparkSession, source: str, store: TableStore, fmt: str = "parquet") -> DataFrame:
    """Store the good roster rows (unique, non-null ``driver_id``) and quarantine the rest."""
    return _load_keyed(spark, source, "drivers", store, fmt)


def load_safety_incidents(spark: SparkSession, source: str, store: TableStore,
                          fmt: str = "parquet") -> DataFrame:
    """Store the good incident reports (unique, non-null ``incident_id``) and quarantine the rest.

    Text, flags and money are kept exactly as stored.
    """
    return _load_keyed(spark, source, "safety_incidents", store, fmt)


def delivery_name(delivery: DataFrame) -> str:
    """A name for the files that a DataFrame reads, from their paths, sizes and times."""
    jvm, conf = delivery.sparkSession._jvm, delivery.sparkSession._jsc.hadoopConfiguration()
    files = []
    for name in sorted(delivery.inputFiles()):
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name))
        status = path.getFileSystem(conf).getFileStatus(path)
        files.append(f"{name} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join(files).encode()).hexdigest()[:16]


def _received_on_days_of(events: DataFrame) -> Column:
    """Whether ``received_at`` is on a UTC day that also occurs in ``events``; neighbouring days are one range."""
    days = sorted(r[0] for r in events.select(F.unix_date(utc_day("received_at"))).dropna().distinct().collect())
    first = [day for before, day in zip([None, *days], days, strict=False) if before is None or day != before + 1]
    last = [day for day, after in zip(days, [*days[1:], None], strict=True) if after is None or after != day + 1]
    start = lambda day: F.timestamp_micros(F.lit(day * 86_400_000_000))
    ranges = [(F.col("received_at") >= start(a)) & (F.col("received_at") < start(b + 1)) for a, b in zip(first, last, strict=True)]
    return functools.reduce(operator.or_, ranges, F.lit(False))


def append_new_events(store: TableStore, name: str, part: str, events: DataFrame) -> None:
    """Append distinct event messages as one part, without those that other parts hold.

    A stored copy has the same ``received_at``, so only stored rows of the days on
    which new rows were received are compared; that filter reaches the Parquet scan.
    One very old copy so adds one old day, not all history since.
    """
    others = [p for p in store.committed_parts(name) if not p.endswith(f"/part={part}")]
    if others:
        stored = (store.spark.read.schema(DELIVERY_EVENTS_SCHEMA).parquet(*others)
                  .where(_received_on_days_of(events)))
        events = events.join(stored, [events[c].eqNullSafe(stored[c]) for c in events.columns], "left_anti")
    store.append(name, part, events)


def load_delivery_events(spark: SparkSession, source: str, store: TableStore, batch: str | None = None,
                         fmt: str = "parquet") -> DataFrame:
    """Append the distinct good event messages of one delivery (``batch``) to the events table.

    Without a name, a delivery is named after its files, so new files at the same
    place are a new delivery and the same files are the same one.

    Rows without ``event_id`` or ``received_at`` are quarantined. Exact copies
    collapse to one row; corrections (rows differing in any column) are all
    kept. Rows already stored by earlier batches are not appended again, and
    re-running the same batch replaces its own part, so a rerun after a stop
    neither loses nor doubles rows. Returns the whole stored events table.
    """
    raw = read_table(spark, source, "delivery_events", fmt)
    batch = batch or delivery_name(raw)
    valid = F.col("event_id").isNotNull() & F.col("received_at").isNotNull()
    bad = raw.where(~valid).withColumn("reason", F.lit("missing_event_id_or_received_at"))
    good = distinct_rows(raw.where(valid))
    store.append("delivery_events" + QUARANTINE_SUFFIX, batch, bad)
    append_new_events(store, "delivery_events", batch, good)
    return store.read_parts("delivery_events", DELIVERY_EVENTS_SCHEMA)


LOAD_TRIPS_SQL = """
SELECT * FROM trips
WHERE trip_id IS NOT NULL AND trip_id IN (SELECT trip_id FROM trips GROUP BY trip_id HAVING COUNT(*) = 1)
"""

LOAD_DRIVERS_SQL = """
SELECT * FROM drivers
WHERE driver_id IS NOT NULL
  AND driver_id IN (SELECT driver_id FROM drivers GROUP BY driver_id HAVING COUNT(*) = 1)
"""

LOAD_SAFETY_INCIDENTS_SQL = """
SELECT * FROM safety_incidents
WHERE incident_id IS NOT NULL
  AND incident_id IN (SELECT incident_id FROM safety_incidents GROUP BY incident_id HAVING COUNT(*) = 1)
"""

LOAD_DELIVERY_EVENTS_SQL = """
SELECT DISTINCT * FROM delivery_events WHERE event_id IS NOT NULL AND received_at IS NOT NULL
"""
