"""Splitting ordered activity into sessions separated by idle gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def session_summaries(df: DataFrame, key: str, ts: str, gap_seconds: int,
                      sums: dict[str, Column] | None = None) -> DataFrame:
    """One row per session of ``key``: session_start, session_end, events and ``sums``.

    Rows of a key are ordered by ``ts``; a row starts a new session when it is
    more than ``gap_seconds`` after the previous row (exactly the gap stays in
    the session). Rows with a null ``ts`` are ignored.

    Time is cut into chunks exactly one gap wide. Two rows of one chunk are
    less than a gap apart, so a session can only open at a chunk's first row.
    The rows are therefore first folded into one summary per (key, chunk) --
    a map-side combined aggregation that spreads a hot key over many tasks --
    and only those summaries are ordered per key. A key has at most one
    summary per gap of its time span, so the per-key window is bounded by
    time, not by how many rows the key holds.
    """
    sums = sums or {}
    gap_micros = F.lit(gap_seconds * 1_000_000)
    micros = F.unix_micros(F.col(ts))
    # The chunk is named by its first microsecond, found with integer arithmetic only.
    chunk = micros - F.pmod(micros, gap_micros)
    chunks = (df.where(F.col(ts).isNotNull())
              .groupBy(F.col(key), chunk.alias("__chunk"))
              .agg(F.min(ts).alias("__first"), F.max(ts).alias("__last"),
                   F.count(F.lit(1)).alias("__rows"),
                   *[F.sum(expr).alias(f"__sum_{name}") for name, expr in sums.items()]))
    w = Window.partitionBy(key).orderBy("__chunk")
    prev_last = F.lag("__last").over(w)
    opens = prev_last.isNull() | (
        (F.unix_micros(F.col("__first")) - F.unix_micros(prev_last)) > gap_micros)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tagged = chunks.withColumn(
        "session_start", F.max(F.when(opens, F.col("__first"))).over(running))
    return (tagged.groupBy(key, "session_start")
            .agg(F.max("__last").alias("session_end"),
                 F.sum("__rows").alias("events"),
                 *[F.sum(f"__sum_{name}").alias(name) for name in sums]))
