"""Physical plans stay on the JVM, prune columns, and cut rankings before the shuffle."""

from __future__ import annotations

from fleetpulse.plans import scorecards, utilization
from fleetpulse.sources.tables import load_fleet_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, data_root):
    t = load_fleet_tables(spark, f"{data_root}/sf0.001")
    plan = _plan(utilization.utilization_company_monthly(t.trips))
    assert "trip_status" not in plan and "actual_distance_miles" not in plan


def _scans(plan: str, table: str) -> int:
    return plan.count(f"{table}.parquet]")


def test_orphan_keeping_scorecard_reads_each_table_once_without_joins(spark, data_root):
    t = load_fleet_tables(spark, f"{data_root}/sf0.001")
    for df in (scorecards.company_monthly_scorecard(t.trips, t.delivery_events, t.safety_incidents),
               scorecards.fleet_headline_kpis(t.trips, t.delivery_events, t.safety_incidents)):
        plan = _plan(df)
        assert "Join" not in plan
        for table in ("trips", "delivery_events", "safety_incidents"):
            assert _scans(plan, table) == 1, table


def test_quality_report_counts_links_without_joins(spark, data_root):
    from fleetpulse.plans import quality

    t = load_fleet_tables(spark, f"{data_root}/sf0.001")
    df = quality.data_quality_report(t.trips, t.delivery_events, t.safety_incidents, t.drivers)
    df.collect()
    plan = _plan(df).split("== Initial Plan ==")[0]
    assert "== Final Plan ==" in plan and "Join" not in plan
    # Once for the links per trip id, once for whole-row copies.
    assert _scans(plan, "delivery_events") == 2


def test_month_over_month_reads_each_table_once(spark, data_root):
    t = load_fleet_tables(spark, f"{data_root}/sf0.001")
    plan = _plan(scorecards.company_kpi_month_over_month(t.trips, t.delivery_events))
    assert _scans(plan, "trips") == 1 and _scans(plan, "delivery_events") == 1
