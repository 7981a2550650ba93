"""Scorecards: several KPIs side by side at one grain.

All scorecards are computed from one table of per-trip facts (trips with their
event and incident summaries), aggregated once at the requested grain; ratios
are always ratios of sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.dates import month_start, year_start, years_crossed
from fleetpulse.functions.ratios import percent
from fleetpulse.plans.facts import driver_trips, kpi_ratios, kpi_sums, trip_facts

DEFAULT_AS_OF = dt.date(2024, 12, 31)

_TRIP_COLS = ("trip_id", "dispatch_date", "actual_duration_hours", "idle_time_hours",
              "actual_distance_miles", "fuel_gallons_used")


def _company_kpis(trips: DataFrame, delivery_events: DataFrame, safety_incidents: DataFrame,
                  period: str | None) -> DataFrame:
    facts = trip_facts(trips.select(*_TRIP_COLS), delivery_events, safety_incidents, keep_orphans=True)
    return company_kpis_from_facts(facts, period)


def company_kpis_from_facts(facts: DataFrame, period: str | None) -> DataFrame:
    """Company KPI sums and ratios per ``period`` ('month', 'year' or None) from per-trip facts."""
    keys = []
    if period == "month":
        keys = [month_start("dispatch_date").alias("dispatch_month")]
    elif period == "year":
        keys = [year_start("dispatch_date").alias("dispatch_year")]
    sums = kpi_sums()
    return (facts.groupBy(*keys).agg(*[e.alias(n) for n, e in sums.items()])
            .withColumns(kpi_ratios()))


def company_scorecard_columns(period_col: str) -> list:
    """The scorecard's output columns over ``company_kpis_from_facts``."""
    return _company_columns(period_col)


def _company_columns(period_col: str) -> list:
    return [
        period_col,
        F.when(F.col("trips") > 0, F.col("trips")).alias("trips"),
        "on_time_rate", "time_utilization",
        percent("incidents", "joined_rows").alias("incident_rate"),
        percent("at_fault", "incidents").alias("at_fault_pct"),
        percent("preventable", "incidents").alias("preventable_pct"),
        "mpg",
    ]


def company_monthly_scorecard(trips: DataFrame, delivery_events: DataFrame,
                              safety_incidents: DataFrame) -> DataFrame:
    """All company KPIs per dispatch month in one row, null month included.

    The values are those of the single-KPI company reports: trips counted once,
    on-time over event messages, incident rate over joined trip rows, fault and
    preventable shares of incidents, and miles per gallon. Event and incident
    rows without a trip fall in the null month; a KPI with no data for a month
    is null (the trip count is null for a month that has only orphans).
    """
    kpis = _company_kpis(trips, delivery_events, safety_incidents, "month")
    return kpis.select(*_company_columns("dispatch_month")).orderBy("dispatch_month")


def fleet_yearly_kpis(trips: DataFrame, delivery_events: DataFrame,
                      safety_incidents: DataFrame) -> DataFrame:
    """Company headline KPIs per dispatch year; orphans and undated trips form the null year."""
    kpis = _company_kpis(trips, delivery_events, safety_incidents, "year")
    return kpis.select(*_company_columns("dispatch_year")).orderBy("dispatch_year")


def fleet_headline_kpis(trips: DataFrame, delivery_events: DataFrame,
                        safety_incidents: DataFrame) -> DataFrame:
    """One row of whole-period company figures over every row of every table.

    The on-time rate counts every event message, orphans included; the
    incident rate divides incidents matched to a trip by joined trip rows; the
    fault and preventable shares are over all incidents.
    """
    kpis = _company_kpis(trips, delivery_events, safety_incidents, None)
    return kpis.select(
        "trips", "on_time_rate", "time_utilization", "incidents",
        percent("matched_incidents", "joined_rows").alias("incident_rate"),
        percent(F.coalesce("at_fault", F.lit(0)), "incidents").alias("at_fault_pct"),
        percent(F.coalesce("preventable", F.lit(0)), "incidents").alias("preventable_pct"),
        "mpg")


def company_kpi_month_over_month(trips: DataFrame, delivery_events: DataFrame) -> DataFrame:
    """Company on-time rate, utilization and mpg per month, with the change from the previous month.

    Only dated trips and their own events count. A change is null when the
    previous calendar month has no row or either value is null; gaps are not
    bridged. One task holds the monthly rows, one per calendar month.
    """
    facts = trip_facts(trips.where(F.col("dispatch_date").isNotNull()).select(*_TRIP_COLS),
                       delivery_events)
    sums = {k: v for k, v in kpi_sums().items()
            if k in ("on_time", "flagged", "actual_hours", "idle_hours", "miles", "gallons")}
    monthly = (facts.groupBy(month_start("dispatch_date").alias("dispatch_month"))
               .agg(*[e.alias(n) for n, e in sums.items()])
               .select("dispatch_month", *[e.alias(n) for n, e in kpi_ratios().items()]))
    earlier = lambda name: F.lag(name).over(Window.orderBy("dispatch_month"))
    adjoins = F.add_months(earlier("dispatch_month"), 1) == F.col("dispatch_month")
    change = lambda name: F.when(adjoins, F.col(name) - earlier(name)).alias(f"{name}_change")
    return monthly.select(
        "dispatch_month", "on_time_rate", change("on_time_rate"), "time_utilization", change("time_utilization"),
        "mpg", change("mpg")).orderBy("dispatch_month")


def _driver_kpis(trips: DataFrame, delivery_events: DataFrame, safety_incidents: DataFrame,
                 period_col) -> DataFrame:
    facts = trip_facts(driver_trips(trips, *_TRIP_COLS), delivery_events, safety_incidents)
    sums = kpi_sums()
    return (facts.groupBy("driver_id", period_col)
            .agg(*[e.alias(n) for n, e in sums.items()])
            .withColumns(kpi_ratios())
            .withColumn("incident_rate", percent("incidents", "trips")))


def driver_monthly_scorecard(trips: DataFrame, delivery_events: DataFrame,
                             safety_incidents: DataFrame) -> DataFrame:
    """Per driver and dispatch month: trips, on-time rate, utilization, incidents, incident rate, mpg.

    Each trip counts once; the incident rate is incidents per hundred trips.
    """
    kpis = _driver_kpis(trips, delivery_events, safety_incidents,
                        month_start("dispatch_date").alias("dispatch_month"))
    return kpis.select("driver_id", "dispatch_month", "trips", "on_time_rate", "time_utilization",
                       "incidents", "incident_rate", "mpg").orderBy("driver_id", "dispatch_month")


def driver_yearly_scorecard(trips: DataFrame, delivery_events: DataFrame, safety_incidents: DataFrame,
                            drivers: DataFrame) -> DataFrame:
    """Per driver and dispatch year: the monthly scorecard's KPIs plus fault and preventable counts."""
    kpis = _driver_kpis(trips, delivery_events, safety_incidents,
                        year_start("dispatch_date").alias("dispatch_year"))
    out = kpis.select("driver_id", "dispatch_year", "trips", "on_time_rate", "time_utilization",
                      "incidents",
                      F.coalesce("at_fault", F.lit(0)).cast("bigint").alias("at_fault"),
                      F.coalesce("preventable", F.lit(0)).cast("bigint").alias("preventable"),
                      "incident_rate", "mpg")
    return (out.join(drivers.select("driver_id", "years_experience"), "driver_id", "left")
            .orderBy("driver_id", "dispatch_year"))


def kpi_by_experience_years(trips: DataFrame, delivery_events: DataFrame, safety_incidents: DataFrame,
                            drivers: DataFrame) -> DataFrame:
    """Company KPIs per stated years of experience; unknown drivers form the null group.

    The KPI sums are taken per driver first, so the roster lookup sees one row
    per driver however many trips a driver has; every sum adds up again
    unchanged at the experience grain.
    """
    facts = trip_facts(driver_trips(trips, *_TRIP_COLS), delivery_events, safety_incidents)
    sums = kpi_sums()
    per_driver = (facts.groupBy("driver_id").agg(*[e.alias(n) for n, e in sums.items()])
                  .join(drivers.select("driver_id", "years_experience"), "driver_id", "left"))
    return (per_driver.groupBy("years_experience")
            .agg(F.count(F.lit(1)).alias("drivers"), *[F.sum(n).alias(n) for n in sums])
            .withColumns(kpi_ratios())
            .select("years_experience", "drivers", "trips", "on_time_rate", "time_utilization",
                    "incidents", percent("incidents", "trips").alias("incident_rate"), "mpg")
            .orderBy("years_experience"))


def driver_roster_activity(drivers: DataFrame, trips: DataFrame,
                           as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every roster driver with calendar years since hire and trip activity, idle drivers included."""
    activity = (driver_trips(trips, "dispatch_date").groupBy("driver_id")
                .agg(F.count(F.lit(1)).alias("trips"),
                     F.min("dispatch_date").alias("first_dispatch"),
                     F.max("dispatch_date").alias("last_dispatch")))
    roster = drivers.select("driver_id", "hire_date", "years_experience",
                            years_crossed("hire_date", F.lit(as_of)).alias("years_working"))
    return (roster.join(activity, "driver_id", "left")
            .select("driver_id", "hire_date", "years_experience", "years_working",
                    F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
                    "first_dispatch", "last_dispatch")
            .orderBy("driver_id"))


_EVENTS_AGG_SQL = """events_agg AS (
    SELECT trip_id, SUM(CAST(on_time_flag AS INTEGER)) AS on_time_flag, COUNT(on_time_flag) AS total_flag
    FROM delivery_events GROUP BY trip_id
)"""

_INCIDENTS_AGG_SQL = """incidents_agg AS (
    SELECT trip_id, COUNT(*) AS incidents, SUM(CAST(at_fault_flag AS INTEGER)) AS at_fault,
           SUM(CAST(preventable_flag AS INTEGER)) AS preventable
    FROM safety_incidents GROUP BY trip_id
)"""

DRIVER_MONTHLY_SCORECARD_SQL = f"""
WITH {_EVENTS_AGG_SQL}, {_INCIDENTS_AGG_SQL}
SELECT t.driver_id, CAST(date_trunc('month', t.dispatch_date) AS DATE) AS dispatch_month,
       COUNT(*) AS trips,
       100.0::DOUBLE * SUM(e.on_time_flag) / NULLIF(SUM(e.total_flag), 0) AS on_time_rate,
       CAST(SUM(t.actual_duration_hours) * 100 AS DOUBLE)
           / NULLIF(CAST((SUM(t.actual_duration_hours) + SUM(t.idle_time_hours)) * 100 AS DOUBLE), 0)
           AS time_utilization,
       CAST(COALESCE(SUM(i.incidents), 0) AS BIGINT) AS incidents,
       100.0::DOUBLE * COALESCE(SUM(i.incidents), 0) / COUNT(*) AS incident_rate,
       CAST(SUM(t.actual_distance_miles) * 100 AS DOUBLE)
           / NULLIF(CAST(SUM(t.fuel_gallons_used) * 100 AS DOUBLE), 0) AS mpg
FROM trips t
LEFT JOIN events_agg e ON t.trip_id = e.trip_id
LEFT JOIN incidents_agg i ON t.trip_id = i.trip_id
WHERE t.driver_id IS NOT NULL
GROUP BY 1, 2
ORDER BY driver_id NULLS FIRST, dispatch_month NULLS FIRST
"""

DRIVER_YEARLY_SCORECARD_SQL = f"""
WITH {_EVENTS_AGG_SQL}, {_INCIDENTS_AGG_SQL}, yearly AS (
    SELECT t.driver_id, CAST(date_trunc('year', t.dispatch_date) AS DATE) AS dispatch_year,
           COUNT(*) AS trips,
           100.0::DOUBLE * SUM(e.on_time_flag) / NULLIF(SUM(e.total_flag), 0) AS on_time_rate,
           CAST(SUM(t.actual_duration_hours) * 100 AS DOUBLE)
               / NULLIF(CAST((SUM(t.actual_duration_hours) + SUM(t.idle_time_hours)) * 100 AS DOUBLE), 0)
               AS time_utilization,
           CAST(COALESCE(SUM(i.incidents), 0) AS BIGINT) AS incidents,
           CAST(COALESCE(SUM(i.at_fault), 0) AS BIGINT) AS at_fault,
           CAST(COALESCE(SUM(i.preventable), 0) AS BIGINT) AS preventable,
           100.0::DOUBLE * COALESCE(SUM(i.incidents), 0) / COUNT(*) AS incident_rate,
           CAST(SUM(t.actual_distance_miles) * 100 AS DOUBLE)
               / NULLIF(CAST(SUM(t.fuel_gallons_used) * 100 AS DOUBLE), 0) AS mpg
    FROM trips t
    LEFT JOIN events_agg e ON t.trip_id = e.trip_id
    LEFT JOIN incidents_agg i ON t.trip_id = i.trip_id
    WHERE t.driver_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT y.*, d.years_experience
FROM yearly y LEFT JOIN drivers d ON y.driver_id = d.driver_id
ORDER BY y.driver_id NULLS FIRST, y.dispatch_year NULLS FIRST
"""

KPI_BY_EXPERIENCE_YEARS_SQL = f"""
WITH {_EVENTS_AGG_SQL}, {_INCIDENTS_AGG_SQL}
SELECT d.years_experience, COUNT(DISTINCT t.driver_id) AS drivers, COUNT(*) AS trips,
       100.0::DOUBLE * SUM(e.on_time_flag) / NULLIF(SUM(e.total_flag), 0) AS on_time_rate,
       CAST(SUM(t.actual_duration_hours) * 100 AS DOUBLE)
           / NULLIF(CAST((SUM(t.actual_duration_hours) + SUM(t.idle_time_hours)) * 100 AS DOUBLE), 0)
           AS time_utilization,
       CAST(COALESCE(SUM(i.incidents), 0) AS BIGINT) AS incidents,
       100.0::DOUBLE * COALESCE(SUM(i.incidents), 0) / COUNT(*) AS incident_rate,
       CAST(SUM(t.actual_distance_miles) * 100 AS DOUBLE)
           / NULLIF(CAST(SUM(t.fuel_gallons_used) * 100 AS DOUBLE), 0) AS mpg
FROM trips t
LEFT JOIN drivers d ON t.driver_id = d.driver_id
LEFT JOIN events_agg e ON t.trip_id = e.trip_id
LEFT JOIN incidents_agg i ON t.trip_id = i.trip_id
WHERE t.driver_id IS NOT NULL
GROUP BY 1
ORDER BY years_experience NULLS FIRST
"""

DRIVER_ROSTER_ACTIVITY_SQL = """
SELECT d.driver_id, d.hire_date, d.years_experience,
       CAST(2024 - YEAR(d.hire_date) AS INTEGER) AS years_working,
       COUNT(t.trip_id) AS trips, MIN(t.dispatch_date) AS first_dispatch, MAX(t.dispatch_date) AS last_dispatch
FROM drivers d LEFT JOIN trips t ON t.driver_id = d.driver_id
GROUP BY 1, 2, 3, 4
ORDER BY d.driver_id
"""

_COMPANY_MONTHLY_PARTS_SQL = f"""
WITH {_EVENTS_AGG_SQL}, {_INCIDENTS_AGG_SQL},
ot AS (
    SELECT CAST(date_trunc('month', t.dispatch_date) AS DATE) AS m,
           100.0::DOUBLE * SUM(e.on_time_flag) / NULLIF(SUM(e.total_flag), 0) AS on_time_rate
    FROM trips t FULL JOIN events_agg e ON t.trip_id = e.trip_id GROUP BY 1
), tu AS (
    SELECT CAST(date_trunc('month', dispatch_date) AS DATE) AS m, COUNT(*) AS trips,
           CAST(SUM(actual_duration_hours) * 100 AS DOUBLE)
               / NULLIF(CAST((SUM(actual_duration_hours) + SUM(idle_time_hours)) * 100 AS DOUBLE), 0)
               AS time_utilization,
           CAST(SUM(actual_distance_miles) * 100 AS DOUBLE)
               / NULLIF(CAST(SUM(fuel_gallons_used) * 100 AS DOUBLE), 0) AS mpg
    FROM trips GROUP BY 1
), si AS (
    SELECT CAST(date_trunc('month', t.dispatch_date) AS DATE) AS m,
           100.0::DOUBLE * COUNT(s.incident_id) / NULLIF(COUNT(t.trip_id), 0) AS incident_rate,
           100.0::DOUBLE * SUM(CAST(s.at_fault_flag AS INTEGER)) / NULLIF(COUNT(s.incident_id), 0) AS at_fault_pct,
           100.0::DOUBLE * SUM(CAST(s.preventable_flag AS INTEGER)) / NULLIF(COUNT(s.incident_id), 0)
               AS preventable_pct
    FROM trips t FULL JOIN safety_incidents s ON t.trip_id = s.trip_id GROUP BY 1
), months AS (
    SELECT m FROM ot UNION SELECT m FROM tu UNION SELECT m FROM si
)"""

COMPANY_MONTHLY_SCORECARD_SQL = _COMPANY_MONTHLY_PARTS_SQL + """
SELECT months.m AS dispatch_month, tu.trips, ot.on_time_rate, tu.time_utilization, si.incident_rate,
       si.at_fault_pct, si.preventable_pct, tu.mpg
FROM months
LEFT JOIN ot ON ot.m IS NOT DISTINCT FROM months.m
LEFT JOIN tu ON tu.m IS NOT DISTINCT FROM months.m
LEFT JOIN si ON si.m IS NOT DISTINCT FROM months.m
ORDER BY dispatch_month NULLS FIRST
"""

FLEET_YEARLY_KPIS_SQL = (_COMPANY_MONTHLY_PARTS_SQL.replace("'month'", "'year'") + """
SELECT months.m AS dispatch_year, tu.trips, ot.on_time_rate, tu.time_utilization, si.incident_rate,
       si.at_fault_pct, si.preventable_pct, tu.mpg
FROM months
LEFT JOIN ot ON ot.m IS NOT DISTINCT FROM months.m
LEFT JOIN tu ON tu.m IS NOT DISTINCT FROM months.m
LEFT JOIN si ON si.m IS NOT DISTINCT FROM months.m
ORDER BY dispatch_year NULLS FIRST
""")

FLEET_HEADLINE_KPIS_SQL = """
WITH ev AS (
    SELECT 100.0::DOUBLE * COUNT(*) FILTER (WHERE on_time_flag) / NULLIF(COUNT(on_time_flag), 0) AS on_time_rate
    FROM delivery_events
), tr AS (
    SELECT COUNT(*) AS trips,
           CAST(SUM(actual_duration_hours) * 100 AS DOUBLE)
               / NULLIF(CAST((SUM(actual_duration_hours) + SUM(idle_time_hours)) * 100 AS DOUBLE), 0)
               AS time_utilization,
           CAST(SUM(actual_distance_miles) * 100 AS DOUBLE)
               / NULLIF(CAST(SUM(fuel_gallons_used) * 100 AS DOUBLE), 0) AS mpg
    FROM trips
), inc AS (
    SELECT COUNT(*) AS incidents,
           100.0::DOUBLE * COUNT(*) FILTER (WHERE at_fault_flag) / NULLIF(COUNT(*), 0) AS at_fault_pct,
           100.0::DOUBLE * COUNT(*) FILTER (WHERE preventable_flag) / NULLIF(COUNT(*), 0) AS preventable_pct
    FROM safety_incidents
), rate AS (
    SELECT 100.0::DOUBLE * COUNT(s.incident_id) / NULLIF(COUNT(*), 0) AS incident_rate
    FROM trips t LEFT JOIN safety_incidents s ON t.trip_id = s.trip_id
)
SELECT tr.trips, ev.on_time_rate, tr.time_utilization, inc.incidents, rate.incident_rate,
       inc.at_fault_pct, inc.preventable_pct, tr.mpg
FROM tr, ev, inc, rate
"""

COMPANY_KPI_MONTH_OVER_MONTH_SQL = f"""
WITH {_EVENTS_AGG_SQL}, monthly AS (
    SELECT CAST(date_trunc('month', t.dispatch_date) AS DATE) AS dispatch_month,
           100.0::DOUBLE * SUM(e.on_time_flag) / NULLIF(SUM(e.total_flag), 0) AS on_time_rate,
           CAST(SUM(t.actual_duration_hours) * 100 AS DOUBLE)
               / NULLIF(CAST((SUM(t.actual_duration_hours) + SUM(t.idle_time_hours)) * 100 AS DOUBLE), 0)
               AS time_utilization,
           CAST(SUM(t.actual_distance_miles) * 100 AS DOUBLE)
               / NULLIF(CAST(SUM(t.fuel_gallons_used) * 100 AS DOUBLE), 0) AS mpg
    FROM trips t LEFT JOIN events_agg e ON t.trip_id = e.trip_id
    WHERE t.dispatch_date IS NOT NULL
    GROUP BY 1
)
SELECT m.dispatch_month, m.on_time_rate, m.on_time_rate - p.on_time_rate AS on_time_rate_change,
       m.time_utilization, m.time_utilization - p.time_utilization AS time_utilization_change,
       m.mpg, m.mpg - p.mpg AS mpg_change
FROM monthly m LEFT JOIN monthly p ON p.dispatch_month = CAST(m.dispatch_month - INTERVAL 1 MONTH AS DATE)
ORDER BY m.dispatch_month
"""
