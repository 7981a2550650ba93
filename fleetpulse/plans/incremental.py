"""Keeping the stored company monthly scorecard current as new data arrives.

The maintainer keeps additive state per trip -- the trips received so far and
per-batch partial sums of each trip's events and incidents -- and after each
batch recomputes only the months the batch can change: the months of its new
trips, the months of the trips its events and incidents belong to, and the
null month (orphans move out of it when their trip arrives). Every other stored
month keeps its row.

Batches are identified by the caller. A ledger of applied batches and their
content makes a restart skip finished batches and repeat none; every write is
idempotent, so re-running a batch that stopped halfway gives the same table. A
batch that comes again with other content replaces its earlier form.

``apply_changed_years`` feeds the maintainer from whole tables: each year of rows
is a batch, and only years whose rows changed since the last run are read again.
"""

from __future__ import annotations

import hashlib
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.functions.dates import month_start, utc_day
from fleetpulse.operators.rollup import keyed_union_rollup
from fleetpulse.plans.facts import event_summary, incident_summary
from fleetpulse.plans.scorecards import company_kpis_from_facts, company_scorecard_columns
from fleetpulse.sources.schemas import TRIPS_SCHEMA
from fleetpulse.sources.store import TableStore

SCORECARD_SCHEMA = T.StructType([
    T.StructField("dispatch_month", T.DateType()),
    T.StructField("trips", T.LongType()),
    T.StructField("on_time_rate", T.DoubleType()),
    T.StructField("time_utilization", T.DoubleType()),
    T.StructField("incident_rate", T.DoubleType()),
    T.StructField("at_fault_pct", T.DoubleType()),
    T.StructField("preventable_pct", T.DoubleType()),
    T.StructField("mpg", T.DoubleType()),
])
EVENT_SUMS_SCHEMA = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("on_time_flag", T.LongType()),
    T.StructField("total_flag", T.LongType()),
])
INCIDENT_SUMS_SCHEMA = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("incidents", T.LongType()),
    T.StructField("at_fault", T.LongType()),
    T.StructField("preventable", T.LongType()),
])
LEDGER_SCHEMA = T.StructType([T.StructField("batch_id", T.StringType()), T.StructField("content", T.StringType())])
MONTHS_SCHEMA = T.StructType([T.StructField("dispatch_month", T.DateType())])

_TRIP_COLS = ("trip_id", "dispatch_date", "actual_duration_hours", "idle_time_hours",
              "actual_distance_miles", "fuel_gallons_used")


class CompanyScorecardMaintainer:
    """Applies batches of trips, events and incidents to a stored company monthly scorecard."""

    def __init__(self, spark: SparkSession, store: TableStore):
        self.spark = spark
        self.store = store

    def is_applied(self, batch_id: str, content: str = "") -> bool:
        if not self.store.has_part("applied_batches", batch_id):
            return False
        return self.store.read_part("applied_batches", batch_id, LEDGER_SCHEMA).first().content == content

    def current(self) -> DataFrame:
        """The stored scorecard, sorted by month with the null month first."""
        return self.store.read_latest("scorecard", SCORECARD_SCHEMA).orderBy("dispatch_month")

    def _facts(self) -> DataFrame:
        """Per-trip facts over everything received, orphans included (with a null trip id).

        Stored trips and the stored per-batch partial sums of events and
        incidents are grouped once by trip id: partial sums of one trip simply
        add up, and a trip id without a stored trip is an orphan.
        """
        trips = self.store.read_parts("trips", TRIPS_SCHEMA).select(*_TRIP_COLS)
        event_sums = self.store.read_parts("event_sums", EVENT_SUMS_SCHEMA)
        incident_sums = self.store.read_parts("incident_sums", INCIDENT_SUMS_SCHEMA)
        sums = ("on_time_flag", "total_flag", "incidents", "at_fault", "preventable")
        grouped = keyed_union_rollup(
            "trip_id", [trips.withColumn("__is_trip", F.lit(1)), event_sums, incident_sums],
            [*[F.max(c).alias(c) for c in _TRIP_COLS if c != "trip_id"], F.max("__is_trip").alias("__is_trip"),
             *[F.sum(c).alias(c) for c in sums]])
        return grouped.select(F.when(F.col("__is_trip").isNotNull(), F.col("trip_id")).alias("trip_id"),
                              *[c for c in _TRIP_COLS if c != "trip_id"], *sums)

    def _months_touched_before(self, batch_id: str) -> set[date | None]:
        """Months that earlier forms of the batch changed, stored before those are replaced."""
        if not self.store.has_part("trips", batch_id):
            return set()
        months = self._months_of_batch(batch_id)
        if self.store.has_part("touched_months", batch_id):
            months |= {r[0] for r in self.store.read_part("touched_months", batch_id, MONTHS_SCHEMA).collect()}
        self.store.append("touched_months", batch_id, self.spark.createDataFrame([(m,) for m in months], MONTHS_SCHEMA))
        return months

    def _months_of_batch(self, batch_id: str) -> set[date | None]:
        """Dispatch months of all stored trips that the stored batch names: one value per calendar month."""
        ids = [self.store.read_part(name, batch_id, schema).select("trip_id")
               for name, schema in (("trips", TRIPS_SCHEMA), ("event_sums", EVENT_SUMS_SCHEMA), ("incident_sums", INCIDENT_SUMS_SCHEMA))
               if self.store.has_part(name, batch_id)]
        named = reduce(DataFrame.unionByName, ids).where(F.col("trip_id").isNotNull()).distinct()
        months = (self.store.read_parts("trips", TRIPS_SCHEMA).join(named, "trip_id", "left_semi")
                  .select(month_start("dispatch_date")).distinct())
        return {row[0] for row in months.collect()}

    def apply_batch(self, batch_id: str, trips: DataFrame, delivery_events: DataFrame,
                    safety_incidents: DataFrame, content: str = "") -> bool:
        """Apply one batch; returns False when the batch was applied before with the same ``content``."""
        if self.is_applied(batch_id, content):
            return False
        touched_before = self._months_touched_before(batch_id)
        self.store.append("trips", batch_id, trips.select(*[f.name for f in TRIPS_SCHEMA.fields]))
        self.store.append("event_sums", batch_id, event_summary(delivery_events))
        self.store.append("incident_sums", batch_id, incident_summary(safety_incidents))

        months = (touched_before | self._months_of_batch(batch_id)) - {None}

        # Orphans have no dispatch date, so the null month is always affected.
        def affected(month):
            return month.isNull() | month.isin(*months) if months else month.isNull()

        scoped = self._facts().where(affected(month_start("dispatch_date")))
        fresh = (company_kpis_from_facts(scoped, "month")
                 .select(*company_scorecard_columns("dispatch_month")))
        kept = self.store.read_latest("scorecard", SCORECARD_SCHEMA).where(~affected(F.col("dispatch_month")))
        self.store.replace("scorecard", kept.unionByName(fresh))
        self.store.append("applied_batches", batch_id,
                          self.spark.createDataFrame([(batch_id, content)], LEDGER_SCHEMA))
        return True


def apply_changed_years(maintainer: CompanyScorecardMaintainer, trips: DataFrame, delivery_events: DataFrame,
                        safety_incidents: DataFrame) -> None:
    """Apply each year of rows that is new or changed since it was last applied.

    Trips go by dispatch date, events by time of receipt (UTC) and incidents by
    their date; rows without a date form a batch of their own. A year's content is
    known by the number and the summed hashes of its rows.
    """
    tables = [(trips, F.col("dispatch_date"), _TRIP_COLS),
              (delivery_events, utc_day("received_at"), ("trip_id", "on_time_flag")),
              (safety_incidents, F.col("incident_date"), ("trip_id", "at_fault_flag", "preventable_flag"))]
    contents: dict[int | None, list[str]] = {}
    for number, (table, day, columns) in enumerate(tables):
        sums = table.groupBy(F.year(day).alias("year")).agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*columns).cast("decimal(20,0)")).alias("hashes"))
        for row in sums.collect():  # one row per calendar year
            contents.setdefault(row.year, []).append(f"{number} {row.n} {row.hashes}")
    for year in sorted(contents, key=lambda y: (y is not None, y)):
        content = hashlib.sha1("\n".join(contents[year]).encode()).hexdigest()
        rows = [table.where(day.isNull() if year is None else day.between(date(year, 1, 1), date(year, 12, 31)))
                for table, day, _ in tables]
        maintainer.apply_batch("undated" if year is None else str(year), *rows, content=content)
