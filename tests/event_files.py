"""Landing an events table as a sequence of Parquet files, in arrival order."""

from __future__ import annotations

import glob
import shutil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def split_by_arrival(events: DataFrame, folder: str, files: int) -> list[str]:
    """Write ``events`` as ``files`` single Parquet files cut by ``received_at``, oldest first."""
    ranked = events.withColumn("__slice", F.ntile(files).over(Window.orderBy("received_at", "event_id")))
    out = []
    for i in range(1, files + 1):
        staging = f"{folder}/staging-{i:03d}"
        ranked.where(F.col("__slice") == i).drop("__slice").coalesce(1).write.parquet(staging)
        out.append(glob.glob(f"{staging}/part-*.parquet")[0])
    return out


def land(files: list[str], landing: str, start: int) -> None:
    """Copy files into the landing folder under increasing names, as new arrivals."""
    for i, path in enumerate(files, start=start):
        shutil.copy(path, f"{landing}/events-{i:03d}.parquet")
