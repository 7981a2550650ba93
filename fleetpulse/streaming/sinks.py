"""A keyed table maintained from micro-batches, exactly once across restarts.

Each micro-batch writes its changed rows as one part named by the batch id
(``foreachBatch``). Spark replays an unfinished batch with the same id and
data after a restart, and rewriting a part replaces it, so no row is lost or
doubled. Reading merges the parts: per key, the row from the newest batch, or
the row with the greatest value of an ordering column; or, for an additive
sink whose batches hold changes rather than new values, the sum over batches.

Merged rows are stored by key range. Every ``compact_every`` batches the ranges
that later parts touch are merged and written as a new version, tagged with the
last batch it covers; all other ranges stay in the files they are in. Readers take
the newest files of every range and merge only those ranges that parts have touched
since. Where new batches mostly bring recent keys, neither compaction nor reading
slows down as the table grows. Superseded files stay on storage for the owner's
retention policy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.sources.store import TableStore

BATCH_COL = "__batch"
RANGE_COL = "__range"


class KeyedSink:
    """Upserts micro-batch rows into table ``name`` of ``store`` by ``keys``.

    With ``additive=True`` every value column holds a per-batch change (a
    count or a sum) and the table holds, per key, the sum of all batches, or the
    greatest value for the columns in ``maxima``.

    ``key_range`` numbers the range that a row's keys belong to, such as
    ``floor(trip_id / 1000000)``; it may use key columns only. Choose it so that one
    range makes a few files. Without it the whole table is one range.
    """

    def __init__(self, store: TableStore, name: str, keys: Sequence[str], schema: T.StructType,
                 order: str | None = None, compact_every: int = 50, additive: bool = False,
                 maxima: Sequence[str] = (), key_range: Column | None = None):
        if additive and order:
            raise ValueError("an additive sink sums its batches and takes no ordering column")
        self.additive = additive
        self.maxima = {BATCH_COL, *maxima}
        self.store = store
        self.name = name
        self.keys = list(keys)
        self.schema = schema
        self.order = order
        self.compact_every = compact_every
        self.key_range = F.coalesce((F.lit(0) if key_range is None else key_range).cast("long"), F.lit(-1)).alias(RANGE_COL)
        self.stored_schema = T.StructType(schema.fields + [T.StructField(BATCH_COL, T.LongType())])

    @property
    def _ranges_name(self) -> str:
        return self.name + "__ranges"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*[f.name for f in self.schema.fields]).withColumn(BATCH_COL, F.lit(batch_id))
        self.store.append(self.name, f"{batch_id:012d}", rows)
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact()

    def _stored(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.store.spark.createDataFrame([], self.stored_schema)
        return self.store.spark.read.schema(self.stored_schema).parquet(*paths)

    def _current(self) -> tuple[DataFrame, DataFrame, str]:
        """Rows of untouched ranges as stored, merged rows of the others, and the last part not yet compacted."""
        ranges, covered = self.store.latest_partitions(self._ranges_name, RANGE_COL)
        later = {p.rsplit("=", 1)[-1]: p for p in self.store.committed_parts(self.name)
                 if p.rsplit("/", 1)[-1].startswith("part=") and p.rsplit("=", 1)[-1] > covered}
        new = self._stored(list(later.values()))
        # One number per range, not per key, comes to the driver.
        touched = {str(r[0]) for r in new.select(self.key_range).distinct().collect()} if later else set()
        rest = self._stored([path for number, path in ranges.items() if number not in touched])
        old = self._stored([path for number, path in ranges.items() if number in touched])
        return rest, self._merge(old.unionByName(new)), max(later, default="")

    def _merge(self, stored: DataFrame) -> DataFrame:
        names = self.stored_schema.names
        values = [name for name in names if name not in self.keys]
        if self.additive:
            return stored.groupBy(*self.keys).agg(
                *[(F.max if v in self.maxima else F.sum)(v).alias(v) for v in values]).select(*names)
        leading = [self.order, BATCH_COL] if self.order else [BATCH_COL]
        # The greatest struct leads with the ordering column (if any), then the batch id.
        row = F.struct(*[F.col(c).alias(f"__lead{i}") for i, c in enumerate(leading)], *[F.col(v) for v in values])
        picked = stored.groupBy(*self.keys).agg(F.max(row).alias("__row"))
        return picked.select(*self.keys, *[F.col("__row." + v).alias(v) for v in values]).select(*names)

    def compact(self) -> None:
        """Write the ranges that parts have touched since the last compaction; other ranges keep their files."""
        _, merged, last = self._current()
        if last:
            # Rebalancing gathers a range in few files, and splits one that is too large for a task.
            by_range = merged.withColumn(RANGE_COL, self.key_range).hint("rebalance", RANGE_COL)
            self.store.replace(self._ranges_name, by_range, tag=last, partition_by=RANGE_COL)

    def read(self) -> DataFrame:
        """The current table: one row per key, from the newest batch (or greatest ``order``)."""
        rest, merged, _ = self._current()
        return rest.unionByName(merged).drop(BATCH_COL)


def run_available(query_builder, checkpoint: str):
    """Start a stream that processes everything available now, wait for it, return the query."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def event_stream(spark: SparkSession, source: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet event messages landing under ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)
