"""Streams and loads keep every message, whatever the order of files and the senders' clocks."""

from __future__ import annotations

import os
import random
import shutil
from datetime import timedelta

from pyspark.sql import functions as F

from fleetpulse import jobs
from fleetpulse.operators.graph import connected_components
from fleetpulse.sources.schemas import DELIVERY_EVENTS_SCHEMA
from fleetpulse.streaming import jobs as streams
from tests.event_files import land, split_by_arrival
from tests.oracle import assert_same_rows, duckdb_over


def _one_clock_ahead(events):
    """The events, one of them with a clock a month ahead (made up for the test)."""
    first = events.agg(F.min("event_id")).first()[0]
    return events.withColumn("actual_time", F.when(F.col("event_id") == first, F.col("received_at") + timedelta(days=30))
                             .otherwise(F.col("actual_time")))


def test_streams_keep_rows_of_files_out_of_order(spark, data_root, scratch_dir):
    events = _one_clock_ahead(spark.read.parquet(f"{data_root}/sf0.001/delivery_events.parquet")).checkpoint()
    files = split_by_arrival(events, f"{scratch_dir}/made", 5)
    random.Random(4).shuffle(files)
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    results = {}
    for start in (0, 3):
        land(files[start:start + 3], landing, start)
        for job in (streams.delivery_events_dedup_stream, streams.on_time_city_hourly_stream, streams.late_event_monitor_stream):
            results[job.__name__] = job(spark, landing, f"{scratch_dir}/work", max_files_per_trigger=1)
    events.coalesce(1).write.parquet(f"{scratch_dir}/all/delivery_events")
    part = next(f for f in os.listdir(f"{scratch_dir}/all/delivery_events") if f.endswith(".parquet"))
    shutil.copytree(f"{data_root}/sf0.001", f"{scratch_dir}/tables", copy_function=shutil.copyfile,
                    ignore=lambda _, names: [n for n in names if n.startswith("delivery_events")])
    os.chmod(f"{scratch_dir}/tables", 0o755)
    shutil.copyfile(f"{scratch_dir}/all/delivery_events/{part}", f"{scratch_dir}/tables/delivery_events.parquet")
    for name, sql in (("delivery_events_dedup_stream", streams.DELIVERY_EVENTS_DEDUP_STREAM_SQL),
                      ("on_time_city_hourly_stream", streams.ON_TIME_CITY_HOURLY_STREAM_SQL),
                      ("late_event_monitor_stream", streams.LATE_EVENT_MONITOR_STREAM_SQL)):
        assert_same_rows(results[name].collect(), duckdb_over(f"{scratch_dir}/tables").execute(sql).fetchall())


def test_second_delivery_is_added_to_the_first(spark, data_root, scratch_dir):
    events = spark.read.schema(DELIVERY_EVENTS_SCHEMA).parquet(f"{data_root}/sf0.001/delivery_events.parquet")
    place = f"{scratch_dir}/delivery_events.parquet"
    events.where("event_id % 3 < 2").write.parquet(place)
    jobs.load_delivery_events(spark, scratch_dir)
    events.where("event_id % 3 > 0").write.mode("overwrite").parquet(place)
    for _ in range(2):
        stored = jobs.load_delivery_events(spark, scratch_dir)
        assert stored.count() == events.distinct().count() == stored.distinct().count()


def test_long_chain_needs_few_rounds(spark, monkeypatch):
    order = [1, *range(300, 1, -1)]
    links = spark.createDataFrame(list(zip(order, order[1:], strict=False)), "a long, b long")
    rounds, state = [], connected_components.__globals__["_round_state"]
    monkeypatch.setitem(connected_components.__globals__, "_round_state", lambda tree: rounds.append(1) or state(tree))
    found = connected_components(links, "a", "b").collect()
    assert {r.component for r in found} == {1} and len(found) == 300
    assert len(rounds) <= 15
