"""Fuel efficiency reports.

Miles per gallon is sum(actual_distance_miles) / sum(fuel_gallons_used). Each
sum skips nulls on its own, so a trip with miles but no gallons still adds its
miles; the ratio is null when either sum is null or gallons total 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.dates import month_index
from fleetpulse.functions.ratios import exact_ratio
from fleetpulse.operators.periods import month_year_kpi
from fleetpulse.operators.ranking import appearance_counts, bottom_k_per_period
from fleetpulse.plans.facts import driver_trips, truck_month_mpg, truck_trips



def _monthly() -> dict:
    return {
        "monthly_trip_completed": F.count("trip_id"),
        "monthly_miles": F.sum("actual_distance_miles"),
        "monthly_gallons": F.sum("fuel_gallons_used"),
    }

_YEARLY = {
    "yearly_trip_completed": "monthly_trip_completed",
    "yearly_miles": "monthly_miles",
    "yearly_gallons": "monthly_gallons",
}
_COLUMNS = ("dispatch_month", "monthly_trip_completed", "monthly_miles", "monthly_gallons")


def _mpg_select(kpi: DataFrame, entity: str | None) -> DataFrame:
    keys = [entity] if entity else []
    return kpi.select(
        *keys, *_COLUMNS,
        exact_ratio("monthly_miles", "monthly_gallons").alias("monthly_mpg"),
        "dispatch_year", "yearly_trip_completed", "yearly_miles", "yearly_gallons",
        exact_ratio("yearly_miles", "yearly_gallons").alias("year_mpg"),
    ).orderBy(*keys, "dispatch_month")


def mpg_company_monthly(trips: DataFrame) -> DataFrame:
    """Company miles per gallon per dispatch month, beside the month's whole-year figures."""
    cols = ("trip_id", "dispatch_date", "actual_distance_miles", "fuel_gallons_used")
    kpi = month_year_kpi(trips.select(*cols), "dispatch_date", _monthly(), _YEARLY)
    return _mpg_select(kpi, None)


MPG_COMPANY_MONTHLY_SQL = """
WITH monthly AS (
    SELECT CAST(date_trunc('month', dispatch_date) AS DATE) AS dispatch_month,
           COUNT(trip_id) AS monthly_trip_completed,
           CAST(SUM(actual_distance_miles) AS DECIMAL(22,2)) AS monthly_miles,
           CAST(SUM(fuel_gallons_used) AS DECIMAL(22,2)) AS monthly_gallons
    FROM trips GROUP BY 1
), yearly AS (
    SELECT *, CAST(date_trunc('year', dispatch_month) AS DATE) AS dispatch_year,
           CAST(SUM(monthly_trip_completed) OVER y AS BIGINT) AS yearly_trip_completed,
           CAST(SUM(monthly_miles) OVER y AS DECIMAL(22,2)) AS yearly_miles,
           CAST(SUM(monthly_gallons) OVER y AS DECIMAL(22,2)) AS yearly_gallons
    FROM monthly
    WINDOW y AS (PARTITION BY date_trunc('year', dispatch_month))
)
SELECT dispatch_month, monthly_trip_completed, monthly_miles, monthly_gallons,
       CAST(monthly_miles * 100 AS DOUBLE) / NULLIF(CAST(monthly_gallons * 100 AS DOUBLE), 0) AS monthly_mpg,
       dispatch_year, yearly_trip_completed, yearly_miles, yearly_gallons,
       CAST(yearly_miles * 100 AS DOUBLE) / NULLIF(CAST(yearly_gallons * 100 AS DOUBLE), 0) AS year_mpg
FROM yearly
ORDER BY dispatch_month NULLS FIRST
"""


def mpg_truck_monthly(trips: DataFrame) -> DataFrame:
    """Miles per gallon per truck and dispatch month, beside the whole truck fleet's year.

    The yearly columns total every trip with a known truck in that year, so all
    trucks show the same yearly values within a year; they can differ from the
    company report, which also counts trips without a truck. For each truck's
    own year see ``mpg_truck_monthly_own_year``.
    """
    cols = ("truck_id", "trip_id", "dispatch_date", "actual_distance_miles", "fuel_gallons_used")
    kpi = month_year_kpi(truck_trips(trips, *cols[1:]), "dispatch_date", _monthly(), _YEARLY,
                         entity="truck_id", year_scope="all")
    return _mpg_select(kpi, "truck_id")


_TRUCK_MONTHS_BESIDE_YEARS_SQL = """
WITH driven AS (
    SELECT truck_id, dispatch_date - CAST(day(dispatch_date) - 1 AS INTEGER) AS month, year(dispatch_date) AS year,
           actual_distance_miles AS miles, fuel_gallons_used AS gallons
    FROM trips WHERE truck_id IS NOT NULL),
years AS (SELECT {year_key}, count(*) AS trips, sum(miles) AS miles, sum(gallons) AS gallons FROM driven GROUP BY ALL)
SELECT m.truck_id, m.month AS dispatch_month, count(*) AS monthly_trip_completed,
       sum(m.miles)::DECIMAL(22,2) AS monthly_miles, sum(m.gallons)::DECIMAL(22,2) AS monthly_gallons,
       (sum(m.miles) * 100)::DOUBLE / nullif((sum(m.gallons) * 100)::DOUBLE, 0) AS monthly_mpg,
       make_date(m.year, 1, 1) AS dispatch_year, any_value(y.trips) AS yearly_trip_completed,
       any_value(y.miles)::DECIMAL(22,2) AS yearly_miles, any_value(y.gallons)::DECIMAL(22,2) AS yearly_gallons,
       (any_value(y.miles) * 100)::DOUBLE / nullif((any_value(y.gallons) * 100)::DOUBLE, 0) AS year_mpg
FROM driven m JOIN years y ON {same_year}
GROUP BY m.truck_id, m.month, m.year ORDER BY m.truck_id, m.month NULLS FIRST
"""
"""Each truck's months beside a year's totals: of all trucks, or of the truck alone."""

MPG_TRUCK_MONTHLY_SQL = _TRUCK_MONTHS_BESIDE_YEARS_SQL.format(
    year_key="year", same_year="m.year IS NOT DISTINCT FROM y.year")


def mpg_truck_monthly_own_year(trips: DataFrame) -> DataFrame:
    """Miles per gallon per truck and dispatch month, beside that truck's own whole-year figures."""
    cols = ("trip_id", "dispatch_date", "actual_distance_miles", "fuel_gallons_used")
    kpi = month_year_kpi(truck_trips(trips, *cols), "dispatch_date", _monthly(), _YEARLY,
                         entity="truck_id", year_scope="entity")
    return _mpg_select(kpi, "truck_id")


MPG_TRUCK_MONTHLY_OWN_YEAR_SQL = _TRUCK_MONTHS_BESIDE_YEARS_SQL.format(
    year_key="truck_id, year", same_year="m.truck_id = y.truck_id AND m.year IS NOT DISTINCT FROM y.year")


def mpg_truck_listings(trips: DataFrame, k: int = 5) -> DataFrame:
    """Every (truck, dispatch month) ranked within the month's k lowest miles per gallon."""
    return bottom_k_per_period(truck_month_mpg(trips), "dispatch_month", "value", k)


def mpg_truck_bottom5(trips: DataFrame, k: int = 5) -> DataFrame:
    """Trucks listed among a month's k lowest miles per gallon, and how often."""
    return (appearance_counts(mpg_truck_listings(trips, k), "truck_id", "in_bottom_5")
            .orderBy(F.col("in_bottom_5").desc(), "truck_id"))


MPG_TRUCK_BOTTOM5_SQL = """
WITH figures AS (
    SELECT truck_id, strftime(dispatch_date, '%Y-%m') AS month,
           -- An unknown figure is lower than every known one.
           coalesce((sum(actual_distance_miles) * 100)::DOUBLE / nullif((sum(fuel_gallons_used) * 100)::DOUBLE, 0), -1) AS mpg
    FROM trips WHERE truck_id IS NOT NULL GROUP BY ALL)
SELECT truck_id, count(*) AS in_bottom_5
FROM figures f
WHERE (SELECT count(*) FROM figures o WHERE o.month IS NOT DISTINCT FROM f.month AND o.mpg < f.mpg) < 5
GROUP BY truck_id ORDER BY count(*) DESC, truck_id
"""


def mpg_driver_monthly(trips: DataFrame) -> DataFrame:
    """Miles per gallon per driver and dispatch month, beside the driver's own whole-year figures."""
    cols = ("trip_id", "dispatch_date", "actual_distance_miles", "fuel_gallons_used")
    kpi = month_year_kpi(
        driver_trips(trips, *cols), "dispatch_date",
        {"trips": F.count("trip_id"),
         "miles": F.sum("actual_distance_miles"),
         "gallons": F.sum("fuel_gallons_used")},
        {"yearly_miles": "miles", "yearly_gallons": "gallons"},
        entity="driver_id")
    return kpi.select(
        "driver_id", "dispatch_month", "trips", "miles", "gallons",
        exact_ratio("miles", "gallons").alias("mpg"),
        "dispatch_year", "yearly_miles", "yearly_gallons",
        exact_ratio("yearly_miles", "yearly_gallons").alias("yearly_mpg"),
    ).orderBy("driver_id", "dispatch_month")


MPG_DRIVER_MONTHLY_SQL = """
WITH monthly AS (
    SELECT driver_id, CAST(date_trunc('month', dispatch_date) AS DATE) AS dispatch_month,
           COUNT(*) AS trips,
           CAST(SUM(actual_distance_miles) AS DECIMAL(22,2)) AS miles,
           CAST(SUM(fuel_gallons_used) AS DECIMAL(22,2)) AS gallons
    FROM trips WHERE driver_id IS NOT NULL GROUP BY 1, 2
), yearly AS (
    SELECT *, CAST(date_trunc('year', dispatch_month) AS DATE) AS dispatch_year,
           CAST(SUM(miles) OVER y AS DECIMAL(22,2)) AS yearly_miles,
           CAST(SUM(gallons) OVER y AS DECIMAL(22,2)) AS yearly_gallons
    FROM monthly
    WINDOW y AS (PARTITION BY driver_id, date_trunc('year', dispatch_month))
)
SELECT driver_id, dispatch_month, trips, miles, gallons,
       CAST(miles * 100 AS DOUBLE) / NULLIF(CAST(gallons * 100 AS DOUBLE), 0) AS mpg,
       dispatch_year, yearly_miles, yearly_gallons,
       CAST(yearly_miles * 100 AS DOUBLE) / NULLIF(CAST(yearly_gallons * 100 AS DOUBLE), 0) AS yearly_mpg
FROM yearly
ORDER BY driver_id NULLS FIRST, dispatch_month NULLS FIRST
"""

TREND_BASE_YEAR = 2022


def truck_mpg_trend(trips: DataFrame, base_year: int = TREND_BASE_YEAR) -> DataFrame:
    """Per truck, the least-squares line of monthly miles per gallon over month index.

    Months with a null or zero-gallon mpg, and null months, are skipped.
    ``month_index`` counts months from January of ``base_year``. Slope and
    intercept are null for a truck with fewer than two usable months. The line
    is fitted from per-truck sums (a closed form of simple regression), so each
    truck costs one small aggregate row, never a collected group.
    """
    monthly = (truck_month_mpg(trips)
               .where(F.col("dispatch_month").isNotNull() & F.col("value").isNotNull())
               .select("truck_id", F.col("value").alias("y"),
                       month_index("dispatch_month", base_year).cast("double").alias("x")))
    sums = monthly.groupBy("truck_id").agg(
        F.count(F.lit(1)).alias("months"),
        F.avg("y").alias("mean_mpg"),
        F.avg("x").alias("mx"),
        F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("x").alias("vx"))
    slope = F.when(F.col("months") >= 2, F.try_divide(F.col("cxy"), F.col("vx")))
    return (sums.withColumn("mpg_slope", slope)
            .withColumn("mpg_intercept", F.col("mean_mpg") - F.col("mpg_slope") * F.col("mx"))
            .select("truck_id", "months", "mean_mpg", "mpg_slope", "mpg_intercept")
            .orderBy("truck_id"))


TRUCK_MPG_TREND_SQL = """
WITH monthly AS (
    SELECT truck_id, CAST(date_trunc('month', dispatch_date) AS DATE) AS m,
           CAST(SUM(actual_distance_miles) * 100 AS DOUBLE)
               / NULLIF(CAST(SUM(fuel_gallons_used) * 100 AS DOUBLE), 0) AS y
    FROM trips WHERE truck_id IS NOT NULL AND dispatch_date IS NOT NULL GROUP BY 1, 2
), used AS (
    SELECT truck_id, y, CAST(12 * (YEAR(m) - 2022) + MONTH(m) - 1 AS DOUBLE) AS x
    FROM monthly WHERE y IS NOT NULL
)
SELECT truck_id, COUNT(*) AS months, AVG(y) AS mean_mpg,
       CASE WHEN COUNT(*) >= 2 THEN REGR_SLOPE(y, x) END AS mpg_slope,
       CASE WHEN COUNT(*) >= 2 THEN REGR_INTERCEPT(y, x) END AS mpg_intercept
FROM used GROUP BY truck_id
ORDER BY truck_id
"""
