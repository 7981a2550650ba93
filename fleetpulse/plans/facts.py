"""Per-trip and per-entity building blocks shared by several reports.

Child tables are always reduced to one row per trip before they meet the trip
table: the aggregation is combined on each map task, so the join shuffles one
row per trip instead of every event message, and a hot or null trip id cannot
overload a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.dates import month_start
from fleetpulse.functions.flags import true_count
from fleetpulse.functions.ratios import exact_ratio, percent, share
from fleetpulse.operators.facts import attach_facts
from fleetpulse.operators.rollup import flag_rollup, keyed_union_rollup, ratio_of_sums


def event_summary(delivery_events: DataFrame) -> DataFrame:
    """Per trip id: ``on_time_flag`` = true flags (null if none known), ``total_flag`` = known flags.

    Every event row counts, repeated messages and corrections included; null
    trip ids form one row.
    """
    return flag_rollup(delivery_events, "trip_id", "on_time_flag",
                       true_name="on_time_flag", known_name="total_flag")


def events_or_summary(delivery_events: DataFrame | None, summary: DataFrame | None) -> DataFrame:
    """``summary`` when given (a stored ``event_summary``), else the summary of ``delivery_events``."""
    if summary is not None:
        return summary.select("trip_id", "on_time_flag", "total_flag")
    if delivery_events is None:
        raise ValueError("give delivery_events or their per-trip summary")
    return event_summary(delivery_events)


def incident_summary(safety_incidents: DataFrame) -> DataFrame:
    """Per trip id: incident rows, and at-fault and preventable counts (null if no flag known)."""
    return safety_incidents.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("incidents"),
        true_count("at_fault_flag").alias("at_fault"),
        true_count("preventable_flag").alias("preventable"),
    )


def joined_trip_rows(trip_key: str = "trip_id", incidents: str = "incidents"):
    """Rows a trip contributes when incidents are joined to trips without pre-aggregation.

    A trip with n incidents gives n joined rows and one without incidents gives
    one; a row without a trip gives none. Summing this over per-trip incident
    counts reproduces the joined row count without materialising the fan-out.
    """
    return (F.when(F.col(trip_key).isNull(), F.lit(0))
            .otherwise(F.coalesce(F.col(incidents), F.lit(1))).cast("bigint"))


def driver_trips(trips: DataFrame, *cols: str) -> DataFrame:
    """Trips with a known driver, projected to ``driver_id`` and ``cols``."""
    return trips.where(F.col("driver_id").isNotNull()).select("driver_id", *cols)


def truck_trips(trips: DataFrame, *cols: str) -> DataFrame:
    """Trips with a known truck, projected to ``truck_id`` and ``cols``."""
    return trips.where(F.col("truck_id").isNotNull()).select("truck_id", *cols)


def driver_month_on_time(trips: DataFrame, delivery_events: DataFrame | None,
                         summary: DataFrame | None = None) -> DataFrame:
    """Per (driver, dispatch month): on-time and known flags and ``value`` = 100 * on-time / known."""
    facts = attach_facts(driver_trips(trips, "trip_id", "dispatch_date"),
                         events_or_summary(delivery_events, summary), "trip_id", "left")
    return ratio_of_sums(
        facts, ["driver_id", month_start("dispatch_date").alias("dispatch_month")],
        {"on_time": F.sum("on_time_flag"), "flagged": F.sum("total_flag")},
        {"value": percent("on_time", "flagged")})


def driver_month_utilization(trips: DataFrame) -> DataFrame:
    """Per (driver, dispatch month): working and idle hours and ``value`` = working share."""
    return ratio_of_sums(
        driver_trips(trips, "dispatch_date", "actual_duration_hours", "idle_time_hours"),
        ["driver_id", month_start("dispatch_date").alias("dispatch_month")],
        {"actual_hours": F.sum("actual_duration_hours"), "idle_hours": F.sum("idle_time_hours")},
        {"value": share("actual_hours", "idle_hours")})


def truck_month_mpg(trips: DataFrame) -> DataFrame:
    """Per (truck, dispatch month): miles, gallons and ``value`` = miles per gallon."""
    return ratio_of_sums(
        truck_trips(trips, "dispatch_date", "actual_distance_miles", "fuel_gallons_used"),
        ["truck_id", month_start("dispatch_date").alias("dispatch_month")],
        {"miles": F.sum("actual_distance_miles"), "gallons": F.sum("fuel_gallons_used")},
        {"value": exact_ratio("miles", "gallons")})


def trip_facts(trips: DataFrame, delivery_events: DataFrame | None = None,
               safety_incidents: DataFrame | None = None, keep_orphans: bool = False) -> DataFrame:
    """Trips with their per-trip event and incident summaries attached.

    Adds ``on_time_flag``/``total_flag`` when events are given and
    ``incidents``/``at_fault``/``preventable`` when incidents are given. With
    ``keep_orphans`` the summaries of trip ids missing from ``trips`` (and of
    null trip ids) are kept as rows whose trip columns are all null.
    """
    if keep_orphans:
        return _keyed_union_facts(trips, delivery_events, safety_incidents)
    summaries = []
    if delivery_events is not None:
        summaries.append(event_summary(delivery_events))
    if safety_incidents is not None:
        summaries.append(incident_summary(safety_incidents))
    return facts_from_summaries(trips, summaries)


def _keyed_union_facts(trips: DataFrame, delivery_events: DataFrame | None,
                       safety_incidents: DataFrame | None) -> DataFrame:
    """Per-trip facts with orphans, from one aggregation over trips and child rows together.

    Trip rows and the child tables' rows are unioned and grouped once by
    ``trip_id``: child rows are combined on each map task, so every table is
    scanned once and the only shuffle carries one trip row or one partial sum
    per trip id and task. Trip ids are unique in ``trips``, so each group holds
    at most one trip row and a maximum over the group returns its value.
    Groups without a trip row are orphans (null trip ids included) and come
    out with a null ``trip_id``. A child value is null on rows of the other
    tables, so the sums below count each child's own rows only, and stay null
    for a trip without any, as a left join would leave them.
    """
    is_trip, is_event, is_incident = "__is_trip", "__is_event", "__is_incident"
    trip_cols = [c for c in trips.columns if c != "trip_id"]
    parts = [trips.withColumn(is_trip, F.lit(1))]
    aggs = [F.max(c).alias(c) for c in trip_cols] + [F.max(is_trip).alias(is_trip)]
    if delivery_events is not None:
        parts.append(delivery_events.select("trip_id", F.col("on_time_flag").alias("__event_flag"),
                                            F.lit(1).alias(is_event)))
        aggs += [true_count("__event_flag").alias("on_time_flag"),
                 F.sum(F.when(F.col(is_event).isNotNull(), F.col("__event_flag").isNotNull().cast("bigint")))
                 .alias("total_flag")]
    if safety_incidents is not None:
        parts.append(safety_incidents.select("trip_id", F.col("at_fault_flag").alias("__at_fault"),
                                             F.col("preventable_flag").alias("__preventable"),
                                             F.lit(1).alias(is_incident)))
        aggs += [F.sum(F.col(is_incident).cast("bigint")).alias("incidents"),
                 true_count("__at_fault").alias("at_fault"),
                 true_count("__preventable").alias("preventable")]
    grouped = keyed_union_rollup("trip_id", parts, aggs)
    return grouped.select(F.when(F.col(is_trip).isNotNull(), F.col("trip_id")).alias("trip_id"),
                          *[c for c in grouped.columns if c not in ("trip_id", is_trip)])


def facts_from_summaries(trips: DataFrame, summaries) -> DataFrame:
    """Attach per-trip summaries (one row per ``trip_id`` each) to trips.

    The summaries are joined with left joins, which keep the trips' hash
    partitioning, so trips are shuffled once however many summaries are
    attached.
    """
    facts = trips
    for summary in summaries:
        facts = attach_facts(facts, summary, "trip_id", "left")
    return facts


def kpi_sums() -> dict:
    """Additive per-group sums from which every headline ratio is derived."""
    return {
        "trips": F.count("trip_id"),
        "on_time": F.sum("on_time_flag"),
        "flagged": F.sum("total_flag"),
        "actual_hours": F.sum("actual_duration_hours"),
        "idle_hours": F.sum("idle_time_hours"),
        "miles": F.sum("actual_distance_miles"),
        "gallons": F.sum("fuel_gallons_used"),
        "incidents": F.sum(F.coalesce(F.col("incidents"), F.lit(0))),
        "matched_incidents": F.sum(F.when(F.col("trip_id").isNotNull(),
                                          F.coalesce(F.col("incidents"), F.lit(0)))),
        "joined_rows": F.sum(joined_trip_rows()),
        "at_fault": F.sum("at_fault"),
        "preventable": F.sum("preventable"),
    }


def kpi_ratios() -> dict:
    """Ratios over the columns of ``kpi_sums``; null for a null or zero divisor."""
    return {
        "on_time_rate": percent("on_time", "flagged"),
        "time_utilization": share("actual_hours", "idle_hours"),
        "mpg": exact_ratio("miles", "gallons"),
    }
