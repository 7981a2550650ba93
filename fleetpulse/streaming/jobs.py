"""Streaming jobs over delivery event messages.

Every job reads event files as they land (a folder or a glob of Parquet files,
read in arrival order), keeps its progress and state in a checkpoint folder,
and maintains a sink table under ``work_dir``. Sinks are exactly once: their
parts are named by batch id, and a replayed batch replaces its own part. Each function runs the stream over everything available, waits
for it, and returns the sink table; calling it again later processes only the
files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.functions.dates import month_start, utc_day, utc_hour_start
from fleetpulse.functions.ratios import percent
from fleetpulse.operators.versions import distinct_rows, latest_version
from fleetpulse.plans.facts import event_summary
from fleetpulse.sources.ingest import append_new_events
from fleetpulse.sources.schemas import DELIVERY_EVENTS_SCHEMA
from fleetpulse.sources.store import TableStore
from fleetpulse.streaming.sinks import KeyedSink, event_stream, run_available

# The hourly city report uses rows received at most 48 hours after the event.
LATE_FOR_WINDOW_HOURS = 48
LATE_FOR_MONITOR_HOURS = 6

# Stored tables keyed by an id are kept in ranges of this many ids, some tens of megabytes each.
IDS_PER_RANGE = 1_000_000

SUMMARY_SCHEMA = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("on_time_flag", T.LongType()),
    T.StructField("total_flag", T.LongType()),
])

CITY_HOURLY_SCHEMA = T.StructType([
    T.StructField("location_city", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("messages", T.LongType()),
    T.StructField("on_time", T.LongType()),
    T.StructField("flagged", T.LongType()),
])

CLOCK_SCHEMA = T.StructType([
    T.StructField("received_at", T.TimestampType()),
    T.StructField("batch", T.LongType()),
])

LATE_MONITOR_SCHEMA = T.StructType([
    T.StructField("received_day", T.DateType()),
    T.StructField("messages", T.LongType()),
    T.StructField("late_messages", T.LongType()),
    T.StructField("max_lateness_minutes", T.LongType()),
])

MONTHLY_ON_TIME_COUNTS_SCHEMA = T.StructType([
    T.StructField("dispatch_month", T.DateType()),
    T.StructField("on_time", T.LongType()),
    T.StructField("flagged", T.LongType()),
])


def _checkpoint(work_dir: str, name: str) -> str:
    return f"{work_dir.rstrip('/')}/_checkpoints/{name}"


def _lateness_micros():
    return F.unix_micros("received_at") - F.unix_micros("actual_time")


def trip_event_summary_stream(spark: SparkSession, source: str, work_dir: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the per-trip on-time summary current as event messages arrive.

    A streaming aggregation holds the running counts per trip id; after each
    batch the changed trips are upserted into the sink. The final table equals
    the batch summary of all messages, whatever the batch sizes or restarts.
    """
    sink = KeyedSink(TableStore(spark, work_dir), "trip_event_summary", ["trip_id"], SUMMARY_SCHEMA,
                     key_range=F.floor(F.col("trip_id") / IDS_PER_RANGE))
    events = event_stream(spark, source, DELIVERY_EVENTS_SCHEMA, max_files_per_trigger)
    writer = event_summary(events).writeStream.outputMode("update").foreachBatch(sink.write_batch)
    run_available(writer, _checkpoint(work_dir, "trip_event_summary"))
    return sink.read()


def delivery_events_dedup_stream(spark: SparkSession, source: str, work_dir: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every distinct event message to a clean table, dropping exact re-deliveries.

    Each batch appends its distinct rows that no other batch has stored, so a
    copy is found however late it arrives, and no row is dropped for arriving
    out of order. A replayed batch replaces its own part.
    """
    store = TableStore(spark, work_dir)
    events = event_stream(spark, source, DELIVERY_EVENTS_SCHEMA, max_files_per_trigger)

    def append(batch: DataFrame, batch_id: int) -> None:
        append_new_events(store, "delivery_events_clean_parts", f"{batch_id:012d}", distinct_rows(batch))

    run_available(events.writeStream.foreachBatch(append), _checkpoint(work_dir, "delivery_events_clean_parts"))
    return store.read_parts("delivery_events_clean_parts", DELIVERY_EVENTS_SCHEMA)


def delivery_events_latest_stream(spark: SparkSession, source: str, work_dir: str,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the latest received version of every event id as messages arrive.

    Each batch is reduced to its latest version per event id and upserted by
    event id; a version never replaces one with a later ``received_at``.
    """
    sink = KeyedSink(TableStore(spark, work_dir), "delivery_events_latest", ["event_id"],
                     DELIVERY_EVENTS_SCHEMA, order="received_at", key_range=F.floor(F.col("event_id") / IDS_PER_RANGE))
    events = event_stream(spark, source, DELIVERY_EVENTS_SCHEMA, max_files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        sink.write_batch(latest_version(batch, "event_id", "received_at"), batch_id)

    run_available(events.writeStream.foreachBatch(upsert), _checkpoint(work_dir, "delivery_events_latest"))
    return sink.read()


def on_time_city_hourly_stream(spark: SparkSession, source: str, work_dir: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly on-time counts per event city, in one-hour windows of when the event happened.

    Messages received more than 48 hours after the event are left out, exact
    repeats count once, and corrections count as separate messages. Each batch
    stores the messages that are new and adds their counts, so neither the order
    of arrival nor a sender's wrong clock makes other messages late.

    Returns all windows, also those that are still open. A window can no longer change
    once messages received 48 hours after its end have come in; the batch that brings
    them publishes it, once, in the table that ``closed_city_hours`` reads. That counts on
    messages arriving in order of receipt, as they are logged.
    """
    store = TableStore(spark, work_dir)
    sink = KeyedSink(store, "on_time_city_hourly_counts", ["location_city", "window_start"], CITY_HOURLY_SCHEMA,
                     additive=True, key_range=F.year("window_start") * 12 + F.month("window_start"))
    events = event_stream(spark, source, DELIVERY_EVENTS_SCHEMA, max_files_per_trigger)
    used = events.where(F.col("location_city").isNotNull() & F.col("actual_time").isNotNull()
                        & (_lateness_micros() <= F.lit(LATE_FOR_WINDOW_HOURS * 3_600_000_000)))

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        part = f"{batch_id:012d}"
        append_new_events(store, "on_time_city_hourly_messages", part, distinct_rows(batch))
        new = store.read_part("on_time_city_hourly_messages", part, DELIVERY_EVENTS_SCHEMA)
        sink.write_batch(new.groupBy("location_city", utc_hour_start("actual_time").alias("window_start"))
                         .agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("on_time_flag")).alias("on_time"),
                              F.count("on_time_flag").alias("flagged")), batch_id)
        store.append("on_time_city_hourly_clock", part,
                     batch.agg(F.max("received_at").alias("received_at")).withColumn("batch", F.lit(batch_id).cast("long")))
        clock = store.read_parts("on_time_city_hourly_clock", CLOCK_SCHEMA).where(F.col("batch") <= batch_id)
        receipt = F.unix_micros("received_at")
        now, before = (x or 0 for x in clock.agg(F.max(receipt), F.max(F.when(F.col("batch") < batch_id, receipt))).first())
        closing = F.unix_micros("window_end") + LATE_FOR_WINDOW_HOURS * 3_600_000_000
        closed = (closing >= before) & (closing < now)
        store.append("on_time_city_hourly_closed", part, _city_hours(sink.read()).where(closed))

    run_available(used.writeStream.foreachBatch(add_batch), _checkpoint(work_dir, "on_time_city_hourly_counts"))
    return _city_hours(sink.read())


def _city_hours(counts: DataFrame) -> DataFrame:
    return counts.select("location_city", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                         "messages", "on_time", "flagged", percent("on_time", "flagged").alias("on_time_rate"))


def closed_city_hours(spark: SparkSession, work_dir: str) -> DataFrame:
    """The windows of ``on_time_city_hourly_stream`` that can no longer change, each as it was published."""
    schema = _city_hours(spark.createDataFrame([], CITY_HOURLY_SCHEMA)).schema
    return TableStore(spark, work_dir).read_parts("on_time_city_hourly_closed", schema)


def late_event_monitor_stream(spark: SparkSession, source: str, work_dir: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Per UTC day of receipt: messages, messages more than 6 hours late, and the worst lateness.

    Each batch adds its own counts to the stored ones, so every message counts,
    in whatever order the files arrive.
    """
    sink = KeyedSink(TableStore(spark, work_dir), "late_event_monitor_counts", ["received_day"],
                     LATE_MONITOR_SCHEMA, additive=True, maxima=["max_lateness_minutes"])
    events = event_stream(spark, source, DELIVERY_EVENTS_SCHEMA, max_files_per_trigger)
    late = F.col("actual_time").isNotNull() & (
        _lateness_micros() > F.lit(LATE_FOR_MONITOR_HOURS * 3_600_000_000))
    minutes = F.floor(_lateness_micros() / F.lit(60_000_000)).cast("bigint")

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        sink.write_batch(batch.groupBy(utc_day("received_at").alias("received_day"))
                         .agg(F.count(F.lit(1)).alias("messages"), F.count_if(late).alias("late_messages"),
                              F.max(minutes).alias("max_lateness_minutes")), batch_id)

    run_available(events.writeStream.foreachBatch(add_batch), _checkpoint(work_dir, "late_event_monitor_counts"))
    return sink.read().orderBy("received_day")


def on_time_company_monthly_stream(spark: SparkSession, source: str, trips: DataFrame, work_dir: str,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Company on-time counts per dispatch month, kept current as messages are matched to trips.

    Each message is matched to the trips table on ``trip_id`` (messages without
    a known trip are dropped) and counted in its trip's dispatch month. Every
    micro-batch is first reduced to one row per trip id, combined on each map
    task, and only those rows meet the trips table, so a hot trip id costs one
    row per task; the batch's per-month counts are stored as changes and
    summed on reading, so no streaming state has to be kept.

    For a large trips table pass trips read with ``sources.layout.load_bucketed``:
    each batch then reads trips bucket by bucket and only the batch's per-trip
    rows are shuffled, instead of the whole trips table once per batch.
    """
    sink = KeyedSink(TableStore(spark, work_dir), "on_time_company_monthly_counts", ["dispatch_month"],
                     MONTHLY_ON_TIME_COUNTS_SCHEMA, additive=True)
    months = trips.select("trip_id", month_start("dispatch_date").alias("dispatch_month"))
    events = event_stream(spark, source, DELIVERY_EVENTS_SCHEMA, max_files_per_trigger)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        per_trip = (batch.where(F.col("trip_id").isNotNull())
                    .groupBy("trip_id")
                    .agg(F.count_if(F.col("on_time_flag")).alias("on_time"),
                         F.count("on_time_flag").alias("flagged")))
        per_month = (per_trip.join(months, "trip_id", "inner")
                     .groupBy("dispatch_month")
                     .agg(F.sum("on_time").alias("on_time"), F.sum("flagged").alias("flagged")))
        sink.write_batch(per_month, batch_id)

    run_available(events.writeStream.foreachBatch(add_batch), _checkpoint(work_dir, "on_time_company_monthly_counts"))
    return (sink.read().withColumn("on_time_rate", percent("on_time", "flagged"))
            .orderBy("dispatch_month"))


TRIP_EVENT_SUMMARY_STREAM_SQL = """
SELECT trip_id,
       CAST(SUM(CAST(on_time_flag AS INTEGER)) AS BIGINT) AS on_time_flag,
       COUNT(on_time_flag) AS total_flag
FROM delivery_events
GROUP BY trip_id
"""

DELIVERY_EVENTS_DEDUP_STREAM_SQL = """
SELECT DISTINCT event_id, trip_id, event_type, location_city, scheduled_time, actual_time, on_time_flag,
       received_at
FROM delivery_events
"""

DELIVERY_EVENTS_LATEST_STREAM_SQL = """
SELECT event_id, trip_id, event_type, location_city, scheduled_time, actual_time, on_time_flag, received_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY received_at DESC) AS rn FROM delivery_events)
WHERE rn = 1
"""

ON_TIME_CITY_HOURLY_STREAM_SQL = """
WITH used AS (
    SELECT DISTINCT * FROM delivery_events
    WHERE location_city IS NOT NULL AND actual_time IS NOT NULL
      AND received_at <= actual_time + INTERVAL 48 HOUR
), hourly AS (
    SELECT location_city, date_trunc('hour', actual_time) AS window_start,
           COUNT(*) AS messages, COUNT(*) FILTER (WHERE on_time_flag) AS on_time,
           COUNT(on_time_flag) AS flagged
    FROM used GROUP BY 1, 2
)
SELECT location_city, window_start, window_start + INTERVAL 1 HOUR AS window_end, messages, on_time, flagged,
       100.0::DOUBLE * on_time / NULLIF(flagged, 0) AS on_time_rate
FROM hourly
"""

LATE_EVENT_MONITOR_STREAM_SQL = """
SELECT CAST(received_at AS DATE) AS received_day, COUNT(*) AS messages,
       COUNT(*) FILTER (WHERE actual_time IS NOT NULL AND received_at > actual_time + INTERVAL 6 HOUR)
           AS late_messages,
       CAST(MAX(FLOOR((epoch_us(received_at) - epoch_us(actual_time)) / 60000000.0)) AS BIGINT)
           AS max_lateness_minutes
FROM delivery_events
GROUP BY 1
ORDER BY 1
"""

ON_TIME_COMPANY_MONTHLY_STREAM_SQL = """
SELECT CAST(date_trunc('month', t.dispatch_date) AS DATE) AS dispatch_month,
       COUNT(*) FILTER (WHERE e.on_time_flag) AS on_time, COUNT(e.on_time_flag) AS flagged,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE e.on_time_flag) / NULLIF(COUNT(e.on_time_flag), 0) AS on_time_rate
FROM delivery_events e JOIN trips t ON e.trip_id = t.trip_id
GROUP BY 1
ORDER BY dispatch_month NULLS FIRST
"""
