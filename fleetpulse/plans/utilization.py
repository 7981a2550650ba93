"""Time utilization reports.

Time utilization is working hours over working plus idle hours, a 0-1 fraction:
sum(actual_duration_hours) / (sum(actual_duration_hours) + sum(idle_time_hours)).
Each sum skips nulls on its own; the ratio is null when either sum is null or the
denominator is 0. Trip status is not tested.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.dates import years_crossed
from fleetpulse.functions.ratios import share
from fleetpulse.operators.periods import month_year_kpi
from fleetpulse.operators.ranking import appearance_counts, bottom_k_per_period
from fleetpulse.plans.facts import driver_month_utilization, driver_trips, truck_trips

DEFAULT_AS_OF = dt.date(2024, 12, 31)


def utilization_company_monthly(trips: DataFrame) -> DataFrame:
    """Company time utilization per dispatch month, beside the month's whole-year figures.

    All trips count; undated trips form one null month. The yearly columns have
    no trip count.
    """
    kpi = month_year_kpi(
        trips.select("trip_id", "dispatch_date", "actual_duration_hours", "idle_time_hours"),
        "dispatch_date",
        {"monthly_trip_completed": F.count("trip_id"),
         "monthly_actual_hours": F.sum("actual_duration_hours"),
         "monthly_idle_hours": F.sum("idle_time_hours")},
        {"yearly_actual_hours": "monthly_actual_hours", "yearly_idle_hours": "monthly_idle_hours"})
    return kpi.select(
        "dispatch_month", "monthly_trip_completed", "monthly_actual_hours", "monthly_idle_hours",
        share("monthly_actual_hours", "monthly_idle_hours").alias("monthly_time_utilization"),
        "dispatch_year", "yearly_actual_hours", "yearly_idle_hours",
        share("yearly_actual_hours", "yearly_idle_hours").alias("yearly_time_utilization"),
    ).orderBy("dispatch_month")


UTILIZATION_COMPANY_MONTHLY_SQL = """
WITH monthly AS (
    SELECT CAST(date_trunc('month', dispatch_date) AS DATE) AS dispatch_month,
           COUNT(trip_id) AS monthly_trip_completed,
           CAST(SUM(actual_duration_hours) AS DECIMAL(22,2)) AS monthly_actual_hours,
           CAST(SUM(idle_time_hours) AS DECIMAL(22,2)) AS monthly_idle_hours
    FROM trips GROUP BY 1
), yearly AS (
    SELECT *, CAST(date_trunc('year', dispatch_month) AS DATE) AS dispatch_year,
           CAST(SUM(monthly_actual_hours) OVER y AS DECIMAL(22,2)) AS yearly_actual_hours,
           CAST(SUM(monthly_idle_hours) OVER y AS DECIMAL(22,2)) AS yearly_idle_hours
    FROM monthly
    WINDOW y AS (PARTITION BY date_trunc('year', dispatch_month))
)
SELECT dispatch_month, monthly_trip_completed, monthly_actual_hours, monthly_idle_hours,
       CAST(monthly_actual_hours * 100 AS DOUBLE)
           / NULLIF(CAST((monthly_actual_hours + monthly_idle_hours) * 100 AS DOUBLE), 0)
           AS monthly_time_utilization,
       dispatch_year, yearly_actual_hours, yearly_idle_hours,
       CAST(yearly_actual_hours * 100 AS DOUBLE)
           / NULLIF(CAST((yearly_actual_hours + yearly_idle_hours) * 100 AS DOUBLE), 0)
           AS yearly_time_utilization
FROM yearly
ORDER BY dispatch_month NULLS FIRST
"""


def utilization_driver_monthly(trips: DataFrame) -> DataFrame:
    """Time utilization per driver and dispatch month, beside the driver's whole-year figures."""
    kpi = month_year_kpi(
        driver_trips(trips, "trip_id", "dispatch_date", "actual_duration_hours", "idle_time_hours"),
        "dispatch_date",
        {"monthly_trip_completed": F.count("trip_id"),
         "monthly_actual_duration_hours": F.sum("actual_duration_hours"),
         "monthly_idle_time_hours": F.sum("idle_time_hours")},
        {"yearly_actual_duration_hours": "monthly_actual_duration_hours",
         "yearly_idle_time_hours": "monthly_idle_time_hours"},
        entity="driver_id")
    return kpi.select(
        "driver_id", "dispatch_month", "monthly_trip_completed", "monthly_actual_duration_hours",
        "monthly_idle_time_hours",
        share("monthly_actual_duration_hours", "monthly_idle_time_hours").alias("monthly_time_utilization"),
        "dispatch_year", "yearly_actual_duration_hours", "yearly_idle_time_hours",
        share("yearly_actual_duration_hours", "yearly_idle_time_hours").alias("yearly_time_utilization"),
    ).orderBy("driver_id", "dispatch_month")


UTILIZATION_DRIVER_MONTHLY_SQL = """
WITH monthly AS (
    SELECT driver_id, CAST(date_trunc('month', dispatch_date) AS DATE) AS dispatch_month,
           COUNT(trip_id) AS monthly_trip_completed,
           CAST(SUM(actual_duration_hours) AS DECIMAL(22,2)) AS monthly_actual_duration_hours,
           CAST(SUM(idle_time_hours) AS DECIMAL(22,2)) AS monthly_idle_time_hours
    FROM trips WHERE driver_id IS NOT NULL GROUP BY 1, 2
), yearly AS (
    SELECT *, CAST(date_trunc('year', dispatch_month) AS DATE) AS dispatch_year,
           CAST(SUM(monthly_actual_duration_hours) OVER y AS DECIMAL(22,2)) AS yearly_actual_duration_hours,
           CAST(SUM(monthly_idle_time_hours) OVER y AS DECIMAL(22,2)) AS yearly_idle_time_hours
    FROM monthly
    WINDOW y AS (PARTITION BY driver_id, date_trunc('year', dispatch_month))
)
SELECT driver_id, dispatch_month, monthly_trip_completed, monthly_actual_duration_hours,
       monthly_idle_time_hours,
       CAST(monthly_actual_duration_hours * 100 AS DOUBLE)
           / NULLIF(CAST((monthly_actual_duration_hours + monthly_idle_time_hours) * 100 AS DOUBLE), 0)
           AS monthly_time_utilization,
       dispatch_year, yearly_actual_duration_hours, yearly_idle_time_hours,
       CAST(yearly_actual_duration_hours * 100 AS DOUBLE)
           / NULLIF(CAST((yearly_actual_duration_hours + yearly_idle_time_hours) * 100 AS DOUBLE), 0)
           AS yearly_time_utilization
FROM yearly
ORDER BY driver_id NULLS FIRST, dispatch_month NULLS FIRST
"""


def utilization_driver_listings(trips: DataFrame, k: int = 5) -> DataFrame:
    """Every (driver, dispatch month) ranked within the month's k lowest utilizations."""
    return bottom_k_per_period(driver_month_utilization(trips), "dispatch_month", "value", k)


def utilization_driver_bottom5(trips: DataFrame, drivers: DataFrame, k: int = 5,
                               as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Drivers listed among a month's k lowest utilizations, how often, and years since hire.

    ``years_working`` counts calendar-year boundaries from ``hire_date`` to
    ``as_of``; it is null for drivers missing from the roster or without a hire
    date.
    """
    listed = utilization_driver_listings(trips, k)
    roster = drivers.select(
        "driver_id", years_crossed("hire_date", F.lit(as_of)).alias("years_working"))
    return (appearance_counts(listed, "driver_id", "in_bottom_5", roster, ["years_working"])
            .select("driver_id", "in_bottom_5", "years_working")
            .orderBy(F.col("in_bottom_5").desc(), "driver_id"))


UTILIZATION_DRIVER_BOTTOM5_SQL = """
WITH hours AS (
    SELECT driver_id, strftime(dispatch_date, '%Y-%m') AS month,
           sum(actual_duration_hours) * 100 AS working, sum(idle_time_hours) * 100 AS idle
    FROM trips WHERE driver_id IS NOT NULL GROUP BY ALL),
-- An unknown share is lower than every known one.
figures AS (SELECT driver_id, month, coalesce(working::DOUBLE / nullif((working + idle)::DOUBLE, 0), -1) AS used FROM hours)
SELECT driver_id, count(*) AS in_bottom_5, (2024 - any_value(year(hire_date)))::INTEGER AS years_working
FROM figures f LEFT JOIN drivers USING (driver_id)
WHERE (SELECT count(*) FROM figures o WHERE o.month IS NOT DISTINCT FROM f.month AND o.used < f.used) < 5
GROUP BY driver_id ORDER BY count(*) DESC, driver_id
"""


def utilization_truck_monthly(trips: DataFrame) -> DataFrame:
    """Time utilization per truck and dispatch month, beside the truck's own whole-year figures."""
    kpi = month_year_kpi(
        truck_trips(trips, "trip_id", "dispatch_date", "actual_duration_hours", "idle_time_hours"),
        "dispatch_date",
        {"trips": F.count("trip_id"),
         "actual_hours": F.sum("actual_duration_hours"),
         "idle_hours": F.sum("idle_time_hours")},
        {"yearly_actual_hours": "actual_hours", "yearly_idle_hours": "idle_hours"},
        entity="truck_id")
    return kpi.select(
        "truck_id", "dispatch_month", "trips", "actual_hours", "idle_hours",
        share("actual_hours", "idle_hours").alias("time_utilization"),
        "dispatch_year", "yearly_actual_hours", "yearly_idle_hours",
        share("yearly_actual_hours", "yearly_idle_hours").alias("yearly_time_utilization"),
    ).orderBy("truck_id", "dispatch_month")


UTILIZATION_TRUCK_MONTHLY_SQL = """
WITH monthly AS (
    SELECT truck_id, CAST(date_trunc('month', dispatch_date) AS DATE) AS dispatch_month,
           COUNT(*) AS trips,
           CAST(SUM(actual_duration_hours) AS DECIMAL(22,2)) AS actual_hours,
           CAST(SUM(idle_time_hours) AS DECIMAL(22,2)) AS idle_hours
    FROM trips WHERE truck_id IS NOT NULL GROUP BY 1, 2
), yearly AS (
    SELECT *, CAST(date_trunc('year', dispatch_month) AS DATE) AS dispatch_year,
           CAST(SUM(actual_hours) OVER y AS DECIMAL(22,2)) AS yearly_actual_hours,
           CAST(SUM(idle_hours) OVER y AS DECIMAL(22,2)) AS yearly_idle_hours
    FROM monthly
    WINDOW y AS (PARTITION BY truck_id, date_trunc('year', dispatch_month))
)
SELECT truck_id, dispatch_month, trips, actual_hours, idle_hours,
       CAST(actual_hours * 100 AS DOUBLE)
           / NULLIF(CAST((actual_hours + idle_hours) * 100 AS DOUBLE), 0) AS time_utilization,
       dispatch_year, yearly_actual_hours, yearly_idle_hours,
       CAST(yearly_actual_hours * 100 AS DOUBLE)
           / NULLIF(CAST((yearly_actual_hours + yearly_idle_hours) * 100 AS DOUBLE), 0)
           AS yearly_time_utilization
FROM yearly
ORDER BY truck_id NULLS FIRST, dispatch_month NULLS FIRST
"""
