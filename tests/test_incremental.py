"""The incrementally maintained scorecard equals the scorecard of everything received."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetpulse.plans.incremental import CompanyScorecardMaintainer
from fleetpulse.plans.scorecards import company_monthly_scorecard
from fleetpulse.sources.store import TableStore
from fleetpulse.sources.tables import load_fleet_tables
from tests.oracle import assert_same_rows


def test_batches_in_any_order_of_arrival(spark, data_root, scratch_dir):
    t = load_fleet_tables(spark, f"{data_root}/odd")
    store = TableStore(spark, f"{scratch_dir}/state")
    m = CompanyScorecardMaintainer(spark, store)
    trip_cut = t.trips.agg(F.percentile_approx("trip_id", 0.5)).first()[0]
    inc_cut = t.safety_incidents.agg(F.percentile_approx("incident_id", 0.5)).first()[0]
    ev_cut = t.delivery_events.agg(F.percentile_approx(F.unix_micros("received_at"), 0.5)).first()[0]
    early_events = t.delivery_events.where(F.unix_micros("received_at") <= ev_cut)
    late_events = t.delivery_events.where(F.unix_micros("received_at") > ev_cut)
    none = t.trips.limit(0)
    # Events and incidents first, their trips later: orphans must move to their months.
    assert m.apply_batch("1", none, early_events, t.safety_incidents.where(F.col("incident_id") <= inc_cut))
    assert m.apply_batch("2", t.trips.where(F.col("trip_id") <= trip_cut), late_events,
                         t.safety_incidents.where(F.col("incident_id") > inc_cut))
    before = m.current().collect()
    assert not m.apply_batch("2", t.trips, late_events, t.safety_incidents)
    assert m.current().collect() == before
    # A fresh maintainer on the same folder, as after a restart, skips finished batches.
    restarted = CompanyScorecardMaintainer(spark, store)
    assert restarted.is_applied("1") and restarted.is_applied("2")
    assert restarted.apply_batch("3", t.trips.where(F.col("trip_id") > trip_cut),
                                 t.delivery_events.limit(0), t.safety_incidents.limit(0))
    full = company_monthly_scorecard(t.trips, t.delivery_events, t.safety_incidents).collect()
    assert_same_rows(restarted.current().collect(), full, ordered=True)
