"""Loading the fleet tables with their declared schemas.

``load_fleet_tables`` returns lazy DataFrames over Parquet (the default), CSV or
catalog tables. Parquet is read with the declared schema, so column pruning and
filter pushdown reach the scan and extra file columns are ignored. CSV flags are
read as text and cast, because the CSV parser does not read ``1``/``0`` as
booleans while a cast accepts ``1``, ``0``, ``true`` and ``false``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.sources.schemas import TABLE_SCHEMAS

TABLE_NAMES = ("trips", "delivery_events", "safety_incidents", "drivers")


@dataclass(frozen=True)
class FleetTables:
    """The four fleet tables as lazy DataFrames."""

    trips: DataFrame
    delivery_events: DataFrame
    safety_incidents: DataFrame
    drivers: DataFrame

    def register_views(self, prefix: str = "") -> None:
        """Publish each table as a temporary view named after it."""
        for name in TABLE_NAMES:
            getattr(self, name).createOrReplaceTempView(prefix + name)


def _path(location: str, name: str, fmt: str) -> str:
    base = location.rstrip("/")
    if fmt == "parquet":
        return f"{base}/{name}.parquet"
    if fmt == "csv":
        return f"{base}/{name}.csv"
    raise ValueError(f"unsupported format: {fmt}")


def _read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    # Every column is read as text by header name, then cast to its declared type.
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}")
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one fleet table with its declared schema.

    ``fmt`` is ``parquet`` (``<location>/<name>.parquet``, a file or a folder of
    files), ``csv`` (``<location>/<name>.csv`` with a header row) or ``table``
    (a catalog table ``<location>.<name>``; pass ``location=""`` for the
    current database). Only declared columns are returned, in declared order.
    """
    schema = TABLE_SCHEMAS[name]
    if fmt == "table":
        qualified = f"{location}.{name}" if location else name
        df = spark.table(qualified)
        return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    path = _path(location, name, fmt)
    if fmt == "csv":
        return _read_csv(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def load_fleet_tables(spark: SparkSession, location: str, fmt: str = "parquet") -> FleetTables:
    """Load trips, delivery_events, safety_incidents and drivers from ``location``."""
    return FleetTables(*(read_table(spark, location, name, fmt) for name in TABLE_NAMES))
