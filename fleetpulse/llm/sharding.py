"""Shards of near equal bytes through fixed virtual slots.

Every record belongs for good to one of thousands of slots, by a hash of its id.
A small table says which shard owns each slot. Balancing works on the bytes per
slot and edits that table only, so records move between shards slot by slot, and
each version of the table is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 8192


def slot_of(record_id: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record."""
    return F.pmod(F.xxhash64(record_id), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Bytes and rows per slot, empty slots included. ``records`` has ``virtual_slot`` and ``size``."""
    every = records.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    used = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n_rows"))
    return every.join(used, "virtual_slot", "left").fillna(0)


def plan_slots(sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """Give every slot a shard: ``virtual_slot``, ``shard``, ``bytes``, ``n_rows``.

    Slots are dealt largest first, each to the shard with the fewest bytes. With
    a ``current`` table (``virtual_slot``, ``shard``) a shard keeps its slots,
    smallest first, up to its fair share of all bytes; only the few large ones
    beyond it are dealt again.
    """
    if current is None:
        kept = sizes.withColumn("shard", F.lit(None).cast("int"))
    else:
        fair = sizes.agg((F.sum("bytes") / shards).alias("fair"))
        upto = F.sum("bytes").over(Window.partitionBy("shard").orderBy("bytes", "virtual_slot"))
        kept = (sizes.join(current.select("virtual_slot", "shard"), "virtual_slot", "left").crossJoin(F.broadcast(fair))
                .withColumn("upto", upto)
                .withColumn("shard", F.when((F.col("upto") <= F.col("fair")) & (F.col("shard") < shards), F.col("shard"))))
    # One row holds all slots; their number is fixed, whatever the records' number.
    slots = kept.agg(F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot", "n_rows", "shard")), asc=False).alias("slots"))
    held = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda shard: F.aggregate(
        F.filter("slots", lambda s: s.shard == shard), F.lit(0).cast("long"), lambda total, s: total + s.bytes))
    no_slots = F.expr("cast(array() as array<struct<virtual_slot:int,shard:int,bytes:bigint,n_rows:bigint>>)")

    def deal(state: Column, slot: Column) -> Column:
        lightest = F.coalesce(slot.shard, (F.array_position(state.loads, F.array_min(state.loads)) - 1).cast("int"))
        added = F.when(slot.shard.isNull(), slot.bytes).otherwise(0)
        loads = F.transform(state.loads, lambda load, i: F.when(i == lightest, load + added).otherwise(load))
        owned = F.struct(slot.virtual_slot.alias("virtual_slot"), lightest.alias("shard"), slot.bytes.alias("bytes"),
                         slot.n_rows.alias("n_rows"))
        return F.struct(loads.alias("loads"), F.concat(state.owners, F.array(owned)).alias("owners"))

    dealt = F.aggregate("slots", F.struct(held.alias("loads"), no_slots.alias("owners")), deal, lambda s: s.owners)
    return slots.select(F.inline(dealt))


def save_slot_map(slot_map: DataFrame, folder: str, version: int) -> DataFrame:
    """Store a version of the table, which must be new, and return it as stored."""
    path = f"{folder}/version={version}"
    slot_map.coalesce(1).write.mode("errorifexists").parquet(path)
    return slot_map.sparkSession.read.parquet(path)


def load_slot_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """A stored version of the table, the latest by default."""
    stored = spark.read.parquet(folder)
    version = stored.agg(F.max("version")).first()[0] if version is None else version
    return stored.where(F.col("version") == version).drop("version")


def assign_shards(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add each record's ``shard`` and its ``slot``, its place in the shard, from 0 without gaps.

    ``records`` has ``doc_id`` and ``virtual_slot``; ``slot_map`` is made from
    the same records. Places are counted per virtual slot and moved up by what
    the shard's earlier slots hold, so no task orders a whole shard.
    """
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    first = slot_map.select("virtual_slot", "shard", F.coalesce(F.sum("n_rows").over(earlier), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id"))
    return (records.withColumn("place", place).join(first, "virtual_slot")
            .withColumn("slot", F.col("first") + F.col("place") - 1).drop("first", "place"))


def shard_documents(documents: DataFrame, folder: str, shards: int = 16, slots: int = SLOTS) -> DataFrame:
    """Put documents into shards of near equal bytes; a document's size is its text's UTF-8 bytes plus 1.

    ``documents`` has ``doc_id`` and ``text`` (null: no bytes); other columns are
    ignored. The slot table is stored as version 1 in ``folder``, which must not
    have one. Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and
    ``slot``. Repeated rows each get a place. An empty table gives an empty
    result.
    """
    text = F.coalesce("text", F.lit(""))
    records = documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                               F.crc32(text).alias("text_crc32"), slot_of(F.col("doc_id"), slots).alias("virtual_slot"))
    slot_map = save_slot_map(plan_slots(slot_sizes(records, slots), shards), folder, 1)
    return assign_shards(records, slot_map).select("doc_id", "size", "text_crc32", "shard", "slot")
