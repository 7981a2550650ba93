"""Streaming jobs give the batch result whatever the batch sizes, and survive restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetpulse.plans import events as event_reports
from fleetpulse.sources.store import TableStore
from fleetpulse.sources.tables import read_table
from fleetpulse.streaming import jobs as streams
from fleetpulse.streaming.sinks import KeyedSink
from tests.event_files import land, split_by_arrival
from tests.oracle import assert_same_rows, duckdb_over


@pytest.fixture(scope="module")
def arrivals(spark, data_root, tmp_path_factory):
    """The odd sample's events (repeats and corrections included) as six arrival files."""
    folder = str(tmp_path_factory.mktemp("arrivals"))
    events = read_table(spark, f"{data_root}/odd", "delivery_events")
    return split_by_arrival(events, folder, 6)


def _run_in_two_parts(job, arrivals, tmp_path, **kwargs):
    landing = tmp_path / "landing"
    landing.mkdir()
    work = str(tmp_path / "work")
    land(arrivals[:2], str(landing), 0)
    job(source=str(landing), work_dir=work, max_files_per_trigger=1, **kwargs)
    # A restart on the same checkpoint picks up only the files that arrived since.
    land(arrivals[2:], str(landing), 2)
    return job(source=str(landing), work_dir=work, max_files_per_trigger=2, **kwargs)


def _last_receipt(spark, folder):
    """Receipt of the last message that the city windows use."""
    used = spark.read.parquet(folder).where(
        "location_city is not null and actual_time is not null and received_at <= actual_time + interval 48 hours")
    return used.selectExpr("max(received_at)").first()[0]


def _sql(data_root, sql):
    return duckdb_over(f"{data_root}/odd").execute(sql).fetchall()


def test_dedup_stream(spark, data_root, arrivals, tmp_path):
    got = _run_in_two_parts(lambda **kw: streams.delivery_events_dedup_stream(spark, **kw), arrivals, tmp_path)
    assert_same_rows(got.collect(), _sql(data_root, streams.DELIVERY_EVENTS_DEDUP_STREAM_SQL))


def test_latest_stream_equals_upsert(spark, data_root, arrivals, tmp_path):
    got = _run_in_two_parts(lambda **kw: streams.delivery_events_latest_stream(spark, **kw), arrivals, tmp_path)
    assert_same_rows(got.collect(), _sql(data_root, event_reports.DELIVERY_EVENTS_UPSERT_SQL))


def test_city_hourly_stream(spark, data_root, arrivals, tmp_path):
    got = _run_in_two_parts(lambda **kw: streams.on_time_city_hourly_stream(spark, **kw), arrivals, tmp_path)
    assert_same_rows(got.collect(), _sql(data_root, streams.ON_TIME_CITY_HOURLY_STREAM_SQL))


def test_city_hours_are_published_once_when_they_are_closed(spark, arrivals, tmp_path):
    landing, work = tmp_path / "landing", str(tmp_path / "work")
    landing.mkdir()
    published = []
    for i, file in enumerate(arrivals):
        land([file], str(landing), i)
        final = {tuple(r) for r in streams.on_time_city_hourly_stream(spark, str(landing), work).collect()}
        published.append([tuple(r) for r in streams.closed_city_hours(spark, work).collect()])
    assert all(set(a) < set(b) for a, b in zip(published, published[1:], strict=False))
    assert len(published[-1]) == len(set(published[-1])) and set(published[-1]) < final
    clock = _last_receipt(spark, str(landing))
    assert set(published[-1]) == {r for r in final if r[2] + dt.timedelta(hours=48) < clock}


def test_late_event_monitor_stream(spark, data_root, arrivals, tmp_path):
    got = _run_in_two_parts(lambda **kw: streams.late_event_monitor_stream(spark, **kw), arrivals, tmp_path)
    assert_same_rows(got.collect(), _sql(data_root, streams.LATE_EVENT_MONITOR_STREAM_SQL))


def test_company_monthly_stream(spark, data_root, arrivals, tmp_path):
    trips = read_table(spark, f"{data_root}/odd", "trips")
    got = _run_in_two_parts(
        lambda **kw: streams.on_time_company_monthly_stream(spark, trips=trips, **kw), arrivals, tmp_path)
    assert_same_rows(got.collect(), _sql(data_root, streams.ON_TIME_COMPANY_MONTHLY_STREAM_SQL))


def test_rerun_without_new_files_changes_nothing(spark, arrivals, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    land(arrivals, str(landing), 0)
    work = str(tmp_path / "work")
    first = streams.trip_event_summary_stream(spark, str(landing), work).collect()
    second = streams.trip_event_summary_stream(spark, str(landing), work).collect()
    assert sorted(first, key=str) == sorted(second, key=str)
    assert os.path.isdir(os.path.join(work, "_checkpoints"))


def test_keyed_sink_compaction_keeps_the_merge(spark, tmp_path):
    schema = streams.SUMMARY_SCHEMA
    sink = KeyedSink(TableStore(spark, str(tmp_path)), "t", ["trip_id"], schema, compact_every=2)
    batches = [[(1, 1, 1), (2, 0, 1)], [(1, 2, 2), (None, 5, 5)], [(2, 3, 3)], [(3, 1, 1), (None, 6, 6)]]
    for i, rows in enumerate(batches):
        sink.write_batch(spark.createDataFrame(rows, schema), i)
    assert sink.store.latest_version("t__ranges")[1] == f"{2:012d}"
    got = sorted((tuple(r) for r in sink.read().collect()), key=str)
    assert got == sorted([(1, 2, 2), (2, 3, 3), (3, 1, 1), (None, 6, 6)], key=str)


def test_additive_sink_sums_batches_across_compaction_and_replay(spark, tmp_path):
    schema = streams.MONTHLY_ON_TIME_COUNTS_SCHEMA
    sink = KeyedSink(TableStore(spark, str(tmp_path)), "t", ["dispatch_month"], schema,
                     compact_every=2, additive=True)
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    batches = [[(jan, 1, 2)], [(jan, 3, 3), (None, 1, 1)], [(feb, 0, 4)], [(jan, 2, 2), (None, 0, 2)]]
    for i, rows in enumerate(batches):
        sink.write_batch(spark.createDataFrame(rows, schema), i)
    # A replayed batch rewrites its own part and is not counted twice.
    sink.write_batch(spark.createDataFrame(batches[3], schema), 3)
    got = sorted((tuple(r) for r in sink.read().collect()), key=str)
    assert got == sorted([(jan, 6, 7), (feb, 0, 4), (None, 1, 3)], key=str)


def _files(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f))
            for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


@pytest.mark.parametrize("additive", [False, True])
def test_keyed_sink_rewrites_only_the_key_ranges_that_batches_touch(spark, tmp_path, additive):
    sink = KeyedSink(TableStore(spark, str(tmp_path)), "t", ["trip_id"], streams.SUMMARY_SCHEMA, compact_every=2,
                     additive=additive, key_range=F.floor(F.col("trip_id") / 100))
    want: dict = {}

    def write(batch_id, ids):
        rows = [(i, batch_id, 1) for i in ids]
        sink.write_batch(spark.createDataFrame(rows, streams.SUMMARY_SCHEMA), batch_id)
        for i, *new in rows:
            want[i] = tuple(a + b for a, b in zip(want.get(i, (0, 0)), new, strict=True)) if additive else tuple(new)
        assert {r[0]: tuple(r[1:]) for r in sink.read().collect()} == want
        assert sink.read().count() == len(want)

    write(0, [*range(0, 2000, 7), None])
    write(1, range(0, 2000, 50))
    write(2, range(-5, 5))
    before, _ = sink.store.latest_partitions("t__ranges", "__range")
    assert len(before) == 21
    write(3, [1950, 1951, None])
    # Only the ranges that batch 3 touches are merged again on reading.
    merged = sink.read()._jdf.queryExecution().optimizedPlan().toString()
    assert merged.count("Aggregate") == 1
    write(4, [1999, 2000])
    after, tag = sink.store.latest_partitions("t__ranges", "__range")
    assert tag == f"{4:012d}"
    assert {r for r in after if after[r] != before.get(r)} == {"-1", "19", "20"}
    # A batch without rows moves no range; one that is replayed after its compaction is not added twice.
    files = _files(tmp_path / "t__ranges")
    write(5, [])
    write(6, [])
    assert {f for f in _files(tmp_path / "t__ranges") if "__range=" in f} == {f for f in files if "__range=" in f}
    sink.write_batch(spark.createDataFrame([(1999, 4, 1), (2000, 4, 1)], streams.SUMMARY_SCHEMA), 4)
    assert {r[0]: tuple(r[1:]) for r in sink.read().collect()} == want
