"""Why a company KPI changed from one year to the next.

A ratio over all drivers moves when drivers themselves change, and when work shifts
to better or worse ones. The first calls for coaching, the second for planning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.dates import year_start
from fleetpulse.plans.facts import trip_facts


def kpi_change_breakdown(trips: DataFrame, delivery_events: DataFrame) -> DataFrame:
    """Yearly on-time rate, utilization and mpg, with each change split in two.

    ``own_change`` is what drivers (for mpg, trucks) present in both years changed
    themselves, weighted by their mean share of the work; ``shift_change`` is the rest.
    """
    facts = trip_facts(trips.where("dispatch_date is not null").select(
        "trip_id", "driver_id", "truck_id", year_start("dispatch_date").alias("year"), "actual_duration_hours", "idle_time_hours",
        "actual_distance_miles", "fuel_gallons_used"), delivery_events)
    amount = lambda column: F.coalesce(F.col(column).cast("decimal(22,2)"), F.lit(0).cast("decimal(22,2)"))
    measures = {"on_time": ("driver_id", 100 * amount("on_time_flag"), amount("total_flag")),
                "utilization": ("driver_id", amount("actual_duration_hours"), amount("actual_duration_hours") + amount("idle_time_hours")),
                "mpg": ("truck_id", amount("actual_distance_miles"), amount("fuel_gallons_used"))}
    # One row per trip and measure, combined on each map task before the shuffle.
    rows = F.inline(F.array(*(F.struct(F.lit(name).alias("measure"), F.col(entity).alias("entity"), part.cast("decimal(24,2)").alias("part"),
                                       whole.cast("decimal(24,2)").alias("whole")) for name, (entity, part, whole) in measures.items())))
    sums = (facts.select("year", rows).where("entity is not null").groupBy("measure", "entity", "year")
            .agg(F.sum("part").cast("double").alias("part"), F.sum("whole").cast("double").alias("whole")).where("whole != 0"))
    total = sums.groupBy("measure", "year").agg(F.sum("part").alias("all_part"), F.sum("whole").alias("all_whole"))
    shares = sums.join(total, ["measure", "year"]).select(
        "measure", "entity", "year", (F.col("part") / F.col("whole")).alias("value"), (F.col("whole") / F.col("all_whole")).alias("share"))
    before = shares.select("measure", "entity", F.add_months("year", 12).alias("year"), F.col("value").alias("old_value"),
                           F.col("share").alias("old_share"))
    own = (shares.join(before, ["measure", "entity", "year"]).groupBy("measure", "year")
           .agg(F.sum((F.col("value") - F.col("old_value")) * (F.col("share") + F.col("old_share")) / 2).alias("own")))
    values = total.select("measure", "year", (F.col("all_part") / F.col("all_whole")).alias("value"))
    old = values.select("measure", F.add_months("year", 12).alias("year"), F.col("value").alias("old_value"))
    known = F.col("old_value").isNotNull()
    return (values.join(old, ["measure", "year"], "left").join(own, ["measure", "year"], "left")
            .withColumn("change", F.col("value") - F.col("old_value"))
            .withColumn("own_change", F.when(known, F.coalesce("own", F.lit(0.0))))
            .select("measure", F.col("year").alias("dispatch_year"), "value", "change", "own_change",
                    (F.col("change") - F.col("own_change")).alias("shift_change"))
            .orderBy("measure", "dispatch_year"))


KPI_CHANGE_BREAKDOWN_SQL = """
WITH flags AS (SELECT trip_id, count(*) FILTER (on_time_flag) AS good, count(on_time_flag) AS known FROM delivery_events GROUP BY 1),
parts AS (
    SELECT 'on_time' AS measure, driver_id AS entity, dispatch_date, 100.0 * good AS n, known AS d FROM trips JOIN flags USING (trip_id)
    UNION ALL SELECT 'utilization', driver_id, dispatch_date, coalesce(actual_duration_hours, 0),
                     coalesce(actual_duration_hours, 0) + coalesce(idle_time_hours, 0) FROM trips
    UNION ALL SELECT 'mpg', truck_id, dispatch_date, coalesce(actual_distance_miles, 0), coalesce(fuel_gallons_used, 0) FROM trips),
work AS (
    SELECT measure, entity, year(dispatch_date) AS y, sum(n)::DOUBLE AS n, sum(d)::DOUBLE AS d
    FROM parts WHERE entity IS NOT NULL AND dispatch_date IS NOT NULL GROUP BY ALL HAVING sum(d) <> 0),
years AS (SELECT measure, y, sum(n) / sum(d) AS value, sum(d) AS d FROM work GROUP BY ALL),
own AS (
    SELECT measure, b.y, sum((b.n / b.d - a.n / a.d) * (b.d / yb.d + a.d / ya.d) / 2) AS own
    FROM work a JOIN work b USING (measure, entity) JOIN years ya USING (measure) JOIN years yb USING (measure)
    WHERE b.y = a.y + 1 AND ya.y = a.y AND yb.y = b.y GROUP BY ALL)
SELECT c.measure, make_date(c.y, 1, 1) AS dispatch_year, c.value, c.value - p.value AS change,
       CASE WHEN p.y IS NOT NULL THEN coalesce(own, 0) END AS own_change, c.value - p.value - coalesce(own, 0) AS shift_change
FROM years c LEFT JOIN years p ON p.measure = c.measure AND p.y = c.y - 1
             LEFT JOIN own o ON o.measure = c.measure AND o.y = c.y
ORDER BY c.measure, dispatch_year
"""
