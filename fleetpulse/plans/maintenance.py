"""Maintenance reports: what a service does to fuel efficiency, what is due, and which trucks to replace.

Services are matched with the miles of their truck's trips through running totals per
truck and day, so no trip is joined to every service near it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.ratios import exact_ratio
from fleetpulse.functions.text import folded_key
from fleetpulse.operators.ranking import overall_rank
from fleetpulse.operators.rollup import keyed_union_rollup
from fleetpulse.operators.running import totals_in_order, totals_up_to

EFFECT_DAYS = 90
CURRENT_YEAR = 2024
TOTAL = "decimal(22,2)"


def _hundredths(measure: str) -> Column:
    """A measure with two decimals as a whole number, which adds up exactly."""
    return (F.col(measure) * 100).cast("long")


def known_services(maintenance_records: DataFrame) -> DataFrame:
    """Per truck, kind of service (spellings merged) and date: the number of records."""
    return (maintenance_records.dropna(subset=["truck_id", "service_date", "service_type"])
            .groupBy("truck_id", folded_key("service_type").alias("service_type"), "service_date")
            .agg(F.count("*").alias("services")))


def service_mpg_effect(trips: DataFrame, maintenance_records: DataFrame, days: int = EFFECT_DAYS) -> DataFrame:
    """Miles per gallon in the ``days`` days before and after each kind of service.

    Trips of the day of service count on neither side, and trips without miles or
    gallons not at all. A service counts if fuel was burnt on both sides.
    """
    amounts = (trips.dropna(subset=["actual_distance_miles", "fuel_gallons_used"])
               .select("truck_id", F.col("dispatch_date").alias("day"), _hundredths("actual_distance_miles").alias("miles"),
                       _hundredths("fuel_gallons_used").alias("gallons")))
    # Totals up to these days, taken from each other, are the amounts of both sides.
    edges = F.array(*(F.struct(F.lit(shift).alias("shift"), F.lit(before).alias("before"), F.lit(after).alias("after"))
                      for shift, before, after in ((-days - 1, -1, 0), (-1, 1, 0), (0, 0, -1), (days, 0, 1))))
    points = (known_services(maintenance_records).withColumn("edge", F.explode(edges))
              .withColumn("day", F.date_add("service_date", F.col("edge.shift"))))
    sides = (totals_up_to(amounts, points, "truck_id", "day", ["miles", "gallons"])
             .groupBy("truck_id", "service_type", "service_date", "services")
             .agg(*(F.sum(F.col(m) * F.col(f"edge.{side}")).alias(f"{m}_{side}")
                    for m in ("miles", "gallons") for side in ("before", "after"))))
    return (sides.where("gallons_before > 0 and gallons_after > 0").groupBy("service_type")
            .agg(F.sum("services").alias("services"),
                 *(exact_ratio(F.sum(F.col(f"miles_{side}") * F.col("services")),
                               F.sum(F.col(f"gallons_{side}") * F.col("services")), 0).alias(f"mpg_{side}")
                   for side in ("before", "after")))
            .orderBy("service_type"))


SERVICE_MPG_EFFECT_SQL = """
WITH used AS (
    SELECT record_id, truck_id, service_date, lower(trim(service_type)) AS service_type
    FROM maintenance_records
    WHERE truck_id IS NOT NULL AND service_date IS NOT NULL AND service_type IS NOT NULL),
near AS (
    SELECT u.record_id, u.service_type, t.dispatch_date > u.service_date AS later,
           t.actual_distance_miles AS miles, t.fuel_gallons_used AS gallons
    FROM used u JOIN trips t ON t.truck_id = u.truck_id AND abs(t.dispatch_date - u.service_date) BETWEEN 1 AND 90
    WHERE t.actual_distance_miles IS NOT NULL AND t.fuel_gallons_used IS NOT NULL),
sides AS (
    SELECT record_id, service_type, sum(miles) FILTER (NOT later) AS mb, sum(gallons) FILTER (NOT later) AS gb,
           sum(miles) FILTER (later) AS ma, sum(gallons) FILTER (later) AS ga
    FROM near GROUP BY ALL)
SELECT service_type, count(*) AS services, sum(mb)::DOUBLE / sum(gb)::DOUBLE AS mpg_before,
       sum(ma)::DOUBLE / sum(ga)::DOUBLE AS mpg_after
FROM sides WHERE gb > 0 AND ga > 0 GROUP BY service_type ORDER BY service_type
"""


def service_spans(trips: DataFrame, maintenance_records: DataFrame) -> DataFrame:
    """Per service: ``driven``, the truck's hundredths of miles until its next of that kind, or so far if ``open``.

    Services of one kind on one day count once. Trips without date or miles add nothing.
    """
    miles = trips.select("truck_id", F.col("dispatch_date").alias("service_date"), _hundredths("actual_distance_miles").alias("miles"))
    services = known_services(maintenance_records).drop("services")
    # A last point after all trips gives each truck's mileage today.
    ends = services.select("truck_id", "service_type").distinct().withColumn("service_date", F.lit("9999-12-31").cast("date"))
    own = Window.partitionBy("truck_id", "service_type").orderBy("service_date")
    return (totals_up_to(miles, services.unionByName(ends), "truck_id", "service_date", ["miles"])
            .select("truck_id", "service_type", F.lag("service_date").over(own).alias("since"),
                    (F.col("miles") - F.lag("miles").over(own)).alias("driven"), F.lead("miles").over(own).isNull().alias("open"))
            .where("since is not null"))


def truck_maintenance_due(trips: DataFrame, maintenance_records: DataFrame) -> DataFrame:
    """Per truck and kind of service: miles since the last one, and whether the next is due.

    It is due when the truck has driven more than the usual interval: the mean miles
    between two successive services of that kind, over all trucks.
    """
    spans = service_spans(trips, maintenance_records)
    usual = (spans.groupBy("service_type")
             .agg(F.sum(F.when(~F.col("open"), F.col("driven"))).alias("total"), F.count_if(~F.col("open")).alias("intervals"))
             .select("service_type", exact_ratio("total", F.col("intervals") * 100, 0).alias("usual_miles")))
    return (spans.where("open").join(usual, "service_type")
            .select("truck_id", "service_type", F.col("since").alias("last_service"),
                    (F.col("driven").cast("decimal(24,0)") / 100).cast(TOTAL).alias("miles_since"), "usual_miles")
            .withColumn("due", F.col("miles_since").cast("double") > F.col("usual_miles"))
            .orderBy("truck_id", "service_type"))


TRUCK_MAINTENANCE_DUE_SQL = """
WITH services AS (
    SELECT DISTINCT truck_id, lower(trim(service_type)) AS service_type, service_date
    FROM maintenance_records
    WHERE truck_id IS NOT NULL AND service_date IS NOT NULL AND service_type IS NOT NULL),
spans AS (
    SELECT *, lead(service_date) OVER (PARTITION BY truck_id, service_type ORDER BY service_date) AS upto FROM services),
driven AS (
    SELECT s.truck_id, s.service_type, s.service_date, s.upto, coalesce(sum(t.actual_distance_miles), 0) AS miles
    FROM spans s LEFT JOIN trips t ON t.truck_id = s.truck_id AND t.dispatch_date > s.service_date
                                  AND (s.upto IS NULL OR t.dispatch_date <= s.upto)
    GROUP BY ALL),
usual AS (
    SELECT service_type, sum(miles)::DOUBLE / count(*) AS usual_miles FROM driven WHERE upto IS NOT NULL GROUP BY 1)
SELECT truck_id, service_type, service_date AS last_service, miles::DECIMAL(22,2) AS miles_since, usual_miles,
       miles::DOUBLE > usual_miles AS due
FROM driven LEFT JOIN usual USING (service_type) WHERE upto IS NULL ORDER BY truck_id, service_type
"""


def truck_replacement_priority(trips: DataFrame, trucks: DataFrame, maintenance_records: DataFrame,
                               year: int = CURRENT_YEAR) -> DataFrame:
    """Rank trucks for replacement: low miles per gallon and high maintenance cost per mile come first.

    A truck's priority follows the sum of its places in both lists; equal sums share
    a priority. Trucks for which one of the figures is unknown have none.
    """
    cost = F.coalesce("labor_cost", F.lit(0)) + F.coalesce("parts_cost", F.lit(0))
    parts = [trips.select("truck_id", F.lit(True).alias("listed"), "actual_distance_miles", "fuel_gallons_used"),
             trucks.select("truck_id", F.lit(True).alias("listed"), "model", "model_year"),
             maintenance_records.select("truck_id", cost.alias("cost"), "downtime_hours")]
    none = F.lit(0).cast(TOTAL)
    figures = (keyed_union_rollup("truck_id", [part.where("truck_id is not null") for part in parts], [
        F.max("listed").alias("listed"), F.max("model").alias("model"), F.max(year - F.col("model_year")).alias("age_years"),
        F.sum("actual_distance_miles").cast(TOTAL).alias("miles"), F.sum("fuel_gallons_used").alias("gallons"),
        F.coalesce(F.sum("cost").cast(TOTAL), none).alias("maintenance_cost"),
        F.coalesce(F.sum("downtime_hours").cast(TOTAL), none).alias("downtime_hours")])
        .where("listed").withColumns({"mpg": exact_ratio("miles", "gallons"), "cost_per_mile": exact_ratio("maintenance_cost", "miles")})
        .select("truck_id", "model", "age_years", "miles", "mpg", "maintenance_cost", "downtime_hours", "cost_per_mile"))
    known = figures.where("mpg is not null and cost_per_mile is not null").select("truck_id", "mpg", (-F.col("cost_per_mile")).alias("cheap"))
    places = overall_rank(overall_rank(known, "mpg", "mpg_place"), "cheap", "cost_place")
    ranked = overall_rank(places.select("truck_id", (F.col("mpg_place") + F.col("cost_place")).alias("places")), "places", "priority")
    return (figures.join(ranked.select("truck_id", "priority"), "truck_id", "left")
            .orderBy(F.asc_nulls_last("priority"), "truck_id"))


TRUCK_REPLACEMENT_PRIORITY_SQL = """
WITH driven AS (
    SELECT truck_id, sum(actual_distance_miles) AS miles, sum(fuel_gallons_used) AS gallons FROM trips GROUP BY 1),
upkeep AS (
    SELECT truck_id, sum(coalesce(labor_cost, 0) + coalesce(parts_cost, 0)) AS cost, sum(downtime_hours) AS hours
    FROM maintenance_records GROUP BY 1),
figures AS (
    SELECT truck_id, model, 2024 - model_year AS age_years, miles,
           (miles * 100)::DOUBLE / nullif((gallons * 100)::DOUBLE, 0) AS mpg,
           coalesce(cost, 0) AS maintenance_cost, coalesce(hours, 0) AS downtime_hours,
           (coalesce(cost, 0) * 100)::DOUBLE / nullif((miles * 100)::DOUBLE, 0) AS cost_per_mile
    FROM (SELECT truck_id FROM trucks UNION SELECT truck_id FROM trips)
    LEFT JOIN trucks USING (truck_id) LEFT JOIN driven USING (truck_id) LEFT JOIN upkeep USING (truck_id)
    WHERE truck_id IS NOT NULL),
ranked AS (SELECT * FROM figures WHERE mpg IS NOT NULL AND cost_per_mile IS NOT NULL),
places AS (
    SELECT r.truck_id, (SELECT count(*) FROM ranked o WHERE o.mpg < r.mpg)
                       + (SELECT count(*) FROM ranked o WHERE o.cost_per_mile > r.cost_per_mile) AS total FROM ranked r)
SELECT f.truck_id, model, age_years, miles::DECIMAL(22,2), mpg, maintenance_cost::DECIMAL(22,2),
       downtime_hours::DECIMAL(22,2), cost_per_mile,
       CASE WHEN p.total IS NOT NULL THEN 1 + (SELECT count(*) FROM places o WHERE o.total < p.total) END AS priority
FROM figures f LEFT JOIN places p USING (truck_id) ORDER BY priority NULLS LAST, f.truck_id
"""


def repair_lifetimes(trips: DataFrame, maintenance_records: DataFrame) -> DataFrame:
    """Per kind of service: the share of trucks still running without another after so many miles.

    Trucks whose next service is still to come count as running for the miles they have
    driven (the Kaplan-Meier estimate), so long-lived repairs are not underrated.
    """
    spans = (service_spans(trips, maintenance_records).groupBy("service_type", "driven")
             .agg(F.count("*").alias("services"), F.count_if(~F.col("open")).alias("returned")))
    # From the longest span down, the running total is the number of services that lasted as long.
    at_risk = totals_in_order(spans.withColumn("down", -F.col("driven")), "service_type", "down", "services", "at_risk")
    factor = F.when(F.col("returned") < F.col("at_risk"), F.log(1 - F.col("returned") / F.col("at_risk"))).otherwise(F.lit(0.0))
    curve = totals_in_order(at_risk.where("returned > 0").withColumn("factor", factor), "service_type", "driven", "factor", "sum")
    return (curve.select("service_type", (F.col("driven").cast("decimal(24,0)") / 100).cast(TOTAL).alias("miles"), "at_risk", "returned",
                         F.when(F.col("returned") < F.col("at_risk"), F.exp("sum")).otherwise(0.0).alias("share_running"))
            .orderBy("service_type", "miles"))


REPAIR_LIFETIMES_SQL = """
WITH services AS (
    SELECT DISTINCT truck_id, lower(trim(service_type)) AS service_type, service_date AS since
    FROM maintenance_records
    WHERE truck_id IS NOT NULL AND service_date IS NOT NULL AND service_type IS NOT NULL),
spans AS (SELECT *, lead(since) OVER (PARTITION BY truck_id, service_type ORDER BY since) AS upto FROM services),
lives AS (
    SELECT s.truck_id, s.service_type, s.since, s.upto, coalesce(sum(t.actual_distance_miles), 0)::DECIMAL(22,2) AS miles
    FROM spans s LEFT JOIN trips t ON t.truck_id = s.truck_id AND t.dispatch_date > s.since
                                  AND (s.upto IS NULL OR t.dispatch_date <= s.upto)
    GROUP BY ALL),
steps AS (
    SELECT l.service_type, l.miles, count(*) AS returned,
           (SELECT count(*) FROM lives o WHERE o.service_type = l.service_type AND o.miles >= l.miles) AS at_risk
    FROM lives l WHERE upto IS NOT NULL GROUP BY 1, 2)
SELECT service_type, miles, at_risk, returned,
       (SELECT product(1 - o.returned::DOUBLE / o.at_risk) FROM steps o
        WHERE o.service_type = s.service_type AND o.miles <= s.miles) AS share_running
FROM steps s ORDER BY service_type, miles
"""
