"""Reports over delivery event messages: versions, lateness, sessions and trip status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.dates import month_start, utc_day
from fleetpulse.functions.flags import flag_as_int
from fleetpulse.functions.ratios import percent
from fleetpulse.functions.text import folded_key
from fleetpulse.operators.sessions import session_summaries
from fleetpulse.operators.versions import latest_version
from fleetpulse.sources.current import LatestRows

LATE_AFTER_HOURS = 48
SESSION_GAP_HOURS = 4
ROWS_PER_FILE = 200_000


def late_message(actual_time: str = "actual_time", received_at: str = "received_at",
                 hours: int = LATE_AFTER_HOURS):
    """True when the message arrived more than ``hours`` after the event happened."""
    return F.col(actual_time).isNotNull() & (
        F.unix_micros(received_at) - F.unix_micros(actual_time) > F.lit(hours * 3_600_000_000))


def delivery_events_upsert(delivery_events: DataFrame) -> DataFrame:
    """Current state of every event id: its row with the greatest ``received_at``.

    All eight columns come from that row, nulls included, so a later correction
    with a null flag still wins. The result does not depend on row order.
    """
    return latest_version(delivery_events, "event_id", "received_at")


def delivery_events_store_cleanup(delivery_events: DataFrame, current: LatestRows) -> DataFrame:
    """Events and on-time events per month of receipt, read from a stored table after its clean-up.

    The events are merged into ``current`` in one delivery per calendar month of
    ``received_at`` (UTC). The clean-up then removes the older versions and merged
    parts that this leaves in storage.
    """
    month = month_start(utc_day("received_at")).alias("received_month")
    # One pass over the events sorts them into months; each delivery then reads its own month only.
    # Files of limited length let many tasks share a month.
    by_month = delivery_events.withColumn("received_month", month)
    staged = current.store.replace("events_by_month", by_month, partition_by="received_month", rows_per_file=ROWS_PER_FILE)
    months, _ = current.store.latest_partitions("events_by_month", "received_month")
    reader = delivery_events.sparkSession.read.schema(delivery_events.schema)
    current.merge_all({name: reader.parquet(path) for name, path in sorted(months.items())})
    current.store.discard("events_by_month", {staged})
    current.clean_up()
    return (current.read().groupBy(month)
            .agg(F.count(F.lit(1)).alias("events"), F.count_if("on_time_flag").alias("on_time"))
            .orderBy("received_month"))


DELIVERY_EVENTS_STORE_CLEANUP_SQL = """
SELECT CAST(date_trunc('month', received_at) AS DATE) AS received_month,
       COUNT(*) AS events, COUNT(*) FILTER (WHERE on_time_flag) AS on_time
FROM (SELECT * FROM delivery_events
      QUALIFY ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY received_at DESC) = 1)
GROUP BY 1 ORDER BY 1
"""


def on_time_late_row_impact(trips: DataFrame, delivery_events: DataFrame,
                            late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per dispatch month, the company on-time rate with and without late-arriving messages.

    Only messages of known trips count (repeats included). A message is late
    when it arrived more than ``late_after_hours`` after its ``actual_time``.
    Events are reduced to per-trip counts before meeting the trips.
    """
    late = late_message(hours=late_after_hours)
    flag = flag_as_int("on_time_flag")
    per_trip = (delivery_events.where(F.col("trip_id").isNotNull())
                .groupBy("trip_id")
                .agg(F.sum(flag).alias("on_all"), F.count("on_time_flag").alias("flagged_all"),
                     F.sum(F.when(~late, flag)).alias("on_timely"),
                     F.count(F.when(~late, F.col("on_time_flag"))).alias("flagged_timely"),
                     F.count_if(late).alias("late_rows")))
    joined = trips.select("trip_id", "dispatch_date").join(per_trip, "trip_id", "inner")
    monthly = (joined.groupBy(month_start("dispatch_date").alias("dispatch_month"))
               .agg(*[F.sum(c).alias(c) for c in
                      ("on_all", "flagged_all", "on_timely", "flagged_timely", "late_rows")]))
    return (monthly.select("dispatch_month",
                           percent("on_all", "flagged_all").alias("rate_all"),
                           percent("on_timely", "flagged_timely").alias("rate_timely"),
                           "late_rows")
            .withColumn("change", F.col("rate_all") - F.col("rate_timely"))
            .orderBy("dispatch_month"))


ON_TIME_LATE_ROW_IMPACT_SQL = """
WITH matched AS (
    SELECT CAST(date_trunc('month', t.dispatch_date) AS DATE) AS dispatch_month, e.on_time_flag,
           (e.actual_time IS NOT NULL AND e.received_at > e.actual_time + INTERVAL 48 HOUR) AS late
    FROM delivery_events e JOIN trips t ON e.trip_id = t.trip_id
), monthly AS (
    SELECT dispatch_month,
           100.0::DOUBLE * COUNT(*) FILTER (WHERE on_time_flag) / NULLIF(COUNT(on_time_flag), 0) AS rate_all,
           100.0::DOUBLE * COUNT(*) FILTER (WHERE on_time_flag AND NOT late)
               / NULLIF(COUNT(on_time_flag) FILTER (WHERE NOT late), 0) AS rate_timely,
           COUNT(*) FILTER (WHERE late) AS late_rows
    FROM matched GROUP BY 1
)
SELECT dispatch_month, rate_all, rate_timely, late_rows, rate_all - rate_timely AS change
FROM monthly ORDER BY dispatch_month NULLS FIRST
"""


def trip_event_sessions(delivery_events: DataFrame, gap_hours: int = SESSION_GAP_HOURS) -> DataFrame:
    """Sessions of each trip's events separated by gaps of more than ``gap_hours``.

    Only the latest version of each event id is used, and only events with a
    trip and an actual time. Per (trip, session start): last event time, events
    and on-time events. A trip with a huge share of events is first folded into
    one summary per gap-wide time chunk, so it does not land in one task whole.
    """
    current = (delivery_events_upsert(delivery_events)
               .where(F.col("trip_id").isNotNull() & F.col("actual_time").isNotNull())
               .select("trip_id", "actual_time", "on_time_flag"))
    on_time = F.when(F.col("on_time_flag"), F.lit(1)).otherwise(F.lit(0))
    return session_summaries(current, "trip_id", "actual_time", gap_hours * 3600,
                             {"on_time": on_time})


TRIP_EVENT_SESSIONS_SQL = """
WITH latest AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY received_at DESC) AS rn
        FROM delivery_events) WHERE rn = 1
), used AS (
    SELECT trip_id, actual_time, on_time_flag,
           CASE WHEN LAG(actual_time) OVER w IS NULL
                  OR actual_time - LAG(actual_time) OVER w > INTERVAL 4 HOUR THEN 1 ELSE 0 END AS opens
    FROM latest WHERE trip_id IS NOT NULL AND actual_time IS NOT NULL
    WINDOW w AS (PARTITION BY trip_id ORDER BY actual_time)
), numbered AS (
    SELECT *, SUM(opens) OVER (PARTITION BY trip_id ORDER BY actual_time
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM used
)
SELECT trip_id, MIN(actual_time) AS session_start, MAX(actual_time) AS session_end,
       COUNT(*) AS events, COUNT(*) FILTER (WHERE on_time_flag) AS on_time
FROM numbered GROUP BY trip_id, session_no
"""


def event_delay_by_type_monthly(trips: DataFrame, delivery_events: DataFrame) -> DataFrame:
    """On-time rate and mean delay per event type and dispatch month: where on the road lateness arises.

    Every event message counts, repeats and corrections included, in the
    dispatch month of its trip; events of unknown or null trips and of undated
    trips fall in the null month. ``delay`` is actual minus scheduled time in
    whole seconds (each time taken down to its second); ``avg_delay_minutes``
    averages it over the messages with an actual time (negative when early).
    Events are first reduced per (trip, event type), combined on each map task,
    so the join with trips sees at most one row per trip and type.
    """
    delay_seconds = F.unix_seconds("actual_time") - F.unix_seconds("scheduled_time")
    per_trip = (delivery_events.groupBy("trip_id", "event_type")
                .agg(F.count(F.lit(1)).alias("events"),
                     F.count_if(F.col("on_time_flag")).alias("on_time"),
                     F.count("on_time_flag").alias("flagged"),
                     F.count("actual_time").alias("timed"),
                     F.sum(delay_seconds).alias("delay_seconds")))
    t = trips.select(F.col("trip_id").alias("__trip"), "dispatch_date")
    joined = per_trip.join(t, per_trip["trip_id"] == t["__trip"], "left")
    counts = ("events", "on_time", "flagged", "timed", "delay_seconds")
    monthly = (joined.groupBy(month_start("dispatch_date").alias("dispatch_month"), "event_type")
               .agg(*[F.sum(c).alias(c) for c in counts]))
    return (monthly.select(
        "dispatch_month", "event_type", "events", "on_time", "flagged",
        percent("on_time", "flagged").alias("on_time_rate"), "timed",
        F.try_divide(F.col("delay_seconds").cast("double"), (F.col("timed") * 60).cast("double"))
        .alias("avg_delay_minutes"))
        .orderBy("dispatch_month", "event_type"))


EVENT_DELAY_BY_TYPE_MONTHLY_SQL = """
WITH per_event AS (
    SELECT CAST(date_trunc('month', t.dispatch_date) AS DATE) AS dispatch_month, e.event_type,
           e.on_time_flag, e.actual_time,
           epoch_us(e.actual_time) // 1000000 - epoch_us(e.scheduled_time) // 1000000 AS delay_seconds
    FROM delivery_events e LEFT JOIN trips t ON e.trip_id = t.trip_id
)
SELECT dispatch_month, event_type, COUNT(*) AS events, COUNT(*) FILTER (WHERE on_time_flag) AS on_time,
       COUNT(on_time_flag) AS flagged,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE on_time_flag) / NULLIF(COUNT(on_time_flag), 0) AS on_time_rate,
       COUNT(actual_time) AS timed,
       CAST(SUM(delay_seconds) AS DOUBLE) / NULLIF(CAST(60 * COUNT(actual_time) AS DOUBLE), 0)
           AS avg_delay_minutes
FROM per_event
GROUP BY 1, 2
ORDER BY dispatch_month NULLS FIRST, event_type
"""


def trip_status_monthly(trips: DataFrame) -> DataFrame:
    """Trips per dispatch month and status, merging spellings that differ in case or outer spaces.

    ``share`` is the status's percentage of the month's trips; a null status is
    its own group.
    """
    counts = (trips.groupBy(month_start("dispatch_date").alias("dispatch_month"),
                            folded_key("trip_status").alias("status"))
              .agg(F.count(F.lit(1)).alias("trips")))
    # A month holds one row per distinct status, so the per-month window stays small.
    month_trips = F.sum("trips").over(Window.partitionBy("dispatch_month"))
    return (counts.select("dispatch_month", "status", "trips",
                          percent(F.col("trips"), month_trips).alias("share"))
            .orderBy("dispatch_month", F.col("trips").desc(), "status"))


TRIP_STATUS_MONTHLY_SQL = r"""
WITH counted AS (
    SELECT CAST(date_trunc('month', dispatch_date) AS DATE) AS dispatch_month,
           lower(regexp_replace(trip_status, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS status,
           COUNT(*) AS trips
    FROM trips GROUP BY 1, 2
)
SELECT dispatch_month, status, trips,
       100.0::DOUBLE * trips / SUM(trips) OVER (PARTITION BY dispatch_month) AS share
FROM counted
ORDER BY dispatch_month NULLS FIRST, trips DESC, status NULLS FIRST
"""

DELIVERY_EVENTS_UPSERT_SQL = """
SELECT event_id, trip_id, event_type, location_city, scheduled_time, actual_time, on_time_flag, received_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY received_at DESC) AS rn FROM delivery_events)
WHERE rn = 1
"""
