"""Loaders split good and bad rows, stored tables survive stopped writes, CSV loads like Parquet."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from fleetpulse.plans import fuel
from fleetpulse import jobs
from fleetpulse.plans.batch import STANDARD_REPORTS, fleet_kpi_batch_run
from fleetpulse.sources import ingest
from fleetpulse.sources.schemas import TRIPS_SCHEMA
from fleetpulse.sources.store import TableStore
from fleetpulse.sources.tables import load_fleet_tables, read_table


def _made_up_trips(spark, folder):
    # Made-up trips: key 2 appears twice, one key is null, status spellings vary.
    rows = [(1, 7, 70, dt.date(2024, 1, 3), Decimal("5.00"), Decimal("1.00"), Decimal("100.00"),
             Decimal("20.00"), "Completed"),
            (2, 7, 70, dt.date(2024, 1, 4), None, None, None, None, "completed "),
            (2, 8, 71, dt.date(2024, 1, 5), Decimal("1.00"), Decimal("0.00"), Decimal("10.00"),
             Decimal("0.00"), None),
            (None, 8, 71, None, None, None, None, None, "Cancelled"),
            (3, None, None, dt.date(2024, 2, 1), Decimal("2.50"), Decimal("0.50"), Decimal("50.00"),
             Decimal("5.00"), "In Transit")]
    df = spark.createDataFrame(rows, TRIPS_SCHEMA).withColumn("extra_column", F.lit("ignored"))
    df.write.parquet(f"{folder}/trips.parquet")
    return rows


def test_load_trips_quarantines_null_and_repeated_keys(spark, scratch_dir):
    rows = _made_up_trips(spark, scratch_dir)
    store = TableStore(spark, f"{scratch_dir}/store")
    good = ingest.load_trips(spark, scratch_dir, store)
    assert good.columns == [f.name for f in TRIPS_SCHEMA.fields]
    assert sorted(r["trip_id"] for r in good.collect()) == [1, 3]
    bad = store.read_latest("trips_quarantine").collect()
    assert sorted((r["trip_id"] is None, r["reason"]) for r in bad) == [
        (False, "duplicate_key"), (False, "duplicate_key"), (True, "null_key")]
    assert good.count() + len(bad) == len(rows)


def test_load_delivery_events_rerun_adds_no_copies(spark, data_root, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/store")
    source = f"{data_root}/odd"
    first = ingest.load_delivery_events(spark, source, store, batch="b1").count()
    again = ingest.load_delivery_events(spark, source, store, batch="b1").count()
    other = ingest.load_delivery_events(spark, source, store, batch="b2").count()
    distinct = read_table(spark, source, "delivery_events").distinct().count()
    assert first == again == other == distinct


def test_store_ignores_uncommitted_versions(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/store")
    store.replace("t", spark.range(3))
    # A version folder without a commit marker stands for a write that was stopped.
    os.makedirs(f"{scratch_dir}/store/t/v=99999999999999999999-stopped")
    assert store.read_latest("t").count() == 3
    store.replace("t", spark.range(5))
    assert store.read_latest("t").count() == 5


def test_csv_tables_load_like_parquet(spark, data_root, scratch_dir):
    parquet = load_fleet_tables(spark, f"{data_root}/sf0.001")
    for name in ("trips", "delivery_events", "safety_incidents", "drivers"):
        df = getattr(parquet, name)
        # Flags are written as 1/0, the way many exports spell booleans.
        out = df.select([F.col(c).cast("int").alias(c) if t == "boolean" else F.col(c) for c, t in df.dtypes])
        out.write.option("header", True).csv(f"{scratch_dir}/{name}.csv")
    csv = load_fleet_tables(spark, scratch_dir, fmt="csv")
    a = fuel.mpg_company_monthly(parquet.trips).collect()
    b = fuel.mpg_company_monthly(csv.trips).collect()
    assert a == b
    assert csv.delivery_events.where(F.col("on_time_flag")).count() == \
        parquet.delivery_events.where(F.col("on_time_flag")).count()


def test_batch_run_stores_every_report(spark, data_root, scratch_dir):
    location = f"{data_root}/sf0.001"
    store = TableStore(spark, f"{scratch_dir}/reports")
    counts = {r["report"]: r["row_count"] for r in fleet_kpi_batch_run(spark, location, store).collect()}
    assert set(counts) == set(STANDARD_REPORTS)
    # Each stored report equals its standalone job, which reads the tables itself.
    for name in STANDARD_REPORTS:
        direct = getattr(jobs, name)(spark, location)
        stored = store.read_latest(name)
        assert [(f.name, f.dataType) for f in stored.schema] == [(f.name, f.dataType) for f in direct.schema]
        assert sorted(stored.collect(), key=str) == sorted(direct.collect(), key=str)
        assert counts[name] == direct.count()
    assert spark.table("events_agg").count() == counts["trip_event_summary"]
    again = {r["report"]: r["row_count"] for r in fleet_kpi_batch_run(spark, location, store).collect()}
    assert again == counts
