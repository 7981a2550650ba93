"""The stored tables of current events and monthly figures take in what arrives later."""

from __future__ import annotations

import datetime as dt
import os

from fleetpulse import jobs
from fleetpulse.plans import events, scorecards
from fleetpulse.sources.current import LatestRows
from fleetpulse.sources.schemas import DELIVERY_EVENTS_SCHEMA
from fleetpulse.sources.store import TableStore
from fleetpulse.sources.tables import load_fleet_tables
from fleetpulse.streaming.jobs import SUMMARY_SCHEMA
from tests.oracle import assert_same_rows, duckdb_over


def _current(spark, folder):
    return LatestRows(TableStore(spark, folder), "events", "event_id", "received_at", DELIVERY_EVENTS_SCHEMA)


def test_deliveries_in_any_order_repeated_and_cleaned(spark, data_root, scratch_dir):
    messages = load_fleet_tables(spark, f"{data_root}/odd").delivery_events
    want = duckdb_over(f"{data_root}/odd").execute(events.DELIVERY_EVENTS_UPSERT_SQL).fetchall()
    parts = {str(i): messages.where(f"pmod(hash(event_id, received_at), 3) = {i}") for i in range(3)}
    current = _current(spark, scratch_dir)
    for name in ("2", "0", "2", "1", "0"):
        current.merge(name, parts[name])
    assert_same_rows(current.read().collect(), want)
    for _ in range(2):
        current.clean_up()
        assert_same_rows(current.read().collect(), want)
    assert not current.store.committed_parts("events")
    assert len(current.store.committed_parts("events__merged")) == 1
    # After a restart, an old delivery that comes again changes nothing, and what
    # the earlier run wrote is not deleted.
    restarted = _current(spark, scratch_dir)
    restarted.merge("1", parts["1"])
    restarted.clean_up()
    assert_same_rows(restarted.read().collect(), want)
    assert len(restarted.store.committed_parts("events__merged")) == 2


def test_later_processes_read_only_what_the_merged_version_lacks(spark, scratch_dir):
    def rows(*pairs):
        return spark.createDataFrame([(i, None, text, None, None, None, None, dt.datetime(2024, 1, day))
                                      for i, text, day in pairs], DELIVERY_EVENTS_SCHEMA)

    def stored(table):
        return sorted((r.event_id, r.event_type) for r in table.read().collect())

    first = _current(spark, scratch_dir)
    first.merge("a", rows((1, "old", 1), (2, "old", 1)))
    first.merge("b", rows((1, "new", 2)))
    # Another process merges them, but may not delete files that it did not write.
    second = _current(spark, scratch_dir)
    second.clean_up()
    assert stored(second) == [(1, "new"), (2, "old")]
    assert [p.rsplit("/", 1)[-1] for p in second.superseded()] == ["part=a", "part=b"]
    assert not any("/part=" in f for f in second.read().inputFiles())
    # A delivery that is written anew counts again; the others stay out.
    second.merge("a", rows((2, "new", 3), (3, "new", 3)))
    assert {f.rsplit("/", 2)[-2] for f in second.read().inputFiles() if "/part=" in f} == {"part=a"}
    assert stored(_current(spark, scratch_dir)) == [(1, "new"), (2, "new"), (3, "new")]
    # The process that wrote the files finishes the clean-up.
    second.clean_up()
    assert {p.rsplit("/", 1)[-1] for p in second.superseded()} == {"part=b"}
    first.clean_up()
    assert not first.superseded() and stored(first) == [(1, "new"), (2, "new"), (3, "new")]


def test_clean_up_starts_after_a_number_of_deliveries(spark, scratch_dir):
    table = LatestRows(TableStore(spark, scratch_dir), "t", "trip_id", "total_flag", SUMMARY_SCHEMA, clean_every=3)
    left = []
    for i in range(7):
        table.merge(str(i), spark.createDataFrame([(1, i, i), (i, 0, 0)], SUMMARY_SCHEMA))
        left.append(len(table.store.committed_parts("t")))
        assert table.read().where("trip_id = 1").first().on_time_flag == i
    assert left == [1, 2, 0, 1, 2, 0, 1]


def test_deliveries_merged_at_the_same_time(spark, scratch_dir):
    table = LatestRows(TableStore(spark, scratch_dir), "t", "trip_id", "total_flag", SUMMARY_SCHEMA, clean_every=3)
    table.merge_all({str(i): spark.createDataFrame([(1, i, i), (i + 2, 0, 0)], SUMMARY_SCHEMA) for i in range(8)})
    assert sorted(map(tuple, table.read().collect())) == [(1, 7, 7), *((i + 2, 0, 0) for i in range(8))]
    assert len(table.store.committed_parts("t")) < 3


def test_a_stored_month_is_read_by_many_tasks(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.replace("t", spark.range(1000).coalesce(1).selectExpr("id", "1 AS month"), partition_by="month", rows_per_file=100)
    assert len(store.read_latest("t").inputFiles()) == 10


def test_monthly_deliveries_leave_one_version(spark, data_root):
    for folder in ("odd", "sf0.001"):
        got = jobs.delivery_events_store_cleanup(spark, f"{data_root}/{folder}").collect()
        assert_same_rows(got, duckdb_over(f"{data_root}/{folder}").execute(events.DELIVERY_EVENTS_STORE_CLEANUP_SQL).fetchall(),
                         ordered=True)


def test_stored_results_take_in_rows_added_at_the_same_place(spark, data_root, scratch_dir):
    t = load_fleet_tables(spark, f"{data_root}/sf0.001")
    spark.read.parquet(f"{data_root}/sf0.001/drivers.parquet").write.parquet(f"{scratch_dir}/drivers.parquet")
    for kept in (2, 3):
        for name, key in (("trips", "trip_id"), ("delivery_events", "event_id"), ("safety_incidents", "incident_id")):
            getattr(t, name).where(f"{key} % 3 < {kept}").write.mode("overwrite").parquet(os.path.join(scratch_dir, f"{name}.parquet"))
        now = load_fleet_tables(spark, scratch_dir)
        want = scorecards.company_monthly_scorecard(now.trips, now.delivery_events, now.safety_incidents).collect()
        for _ in range(2):
            assert_same_rows(jobs.company_monthly_scorecard_incremental(spark, scratch_dir).collect(), want, ordered=True)
        assert_same_rows(jobs.delivery_events_upsert(spark, scratch_dir).collect(),
                         events.delivery_events_upsert(now.delivery_events).collect())
