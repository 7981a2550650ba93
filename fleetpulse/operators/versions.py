"""Versioned rows: the latest version per key, and exact-copy removal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value, all columns unchanged.

    Takes the maximum of a struct that leads with ``order``, an aggregate that
    Spark combines on each map task, so a key with many versions costs one row
    per task and never gathers its versions in one place. Rows tied on
    ``order`` must be identical copies. A null ``order`` sorts lowest, so such
    a row is chosen only when its key has no other row.
    """
    others = [c for c in df.columns if c not in (key, order)]
    picked = df.groupBy(key).agg(F.max(F.struct(F.col(order), *[F.col(c) for c in others])).alias("__row"))
    return picked.select(key, *[F.col("__row." + c).alias(c) for c in [order, *others]]).select(*df.columns)


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact copies collapsed to one row (nulls compare equal), partial-aggregated before the shuffle."""
    return df.dropDuplicates(list(columns) if columns else None)
