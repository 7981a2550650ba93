"""Join of documents whose sets of word n-grams have a high Jaccard similarity.

Every document's n-gram hashes are put in one order, the same for all
documents. If two sets of sizes a and b must share at least t n-grams, then
their first ``size - t + m`` n-grams share at least m. So each document shows
only a prefix. Where the prefix holds n-grams that many documents share, which
would pair it with all of them, it is lengthened by one n-gram for each costly
one, and a partner must then share one n-gram more: at least one of the shared
ones is cheap, and only cheap ones have to make pairs. Pairs that share enough
of their prefixes are verified on the whole sets.

Members of large groups of near copies share nothing but costly n-grams. They
are first compared with the most central holder of each n-gram, which joins most
of the group. Only those that stay apart then meet the rest of their group, in
blocks of bounded size, so no link between components is lost and no list of
pairs is ever written. Equal sets count as one throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.words import mix, shingle_sets
from fleetpulse.operators.graph import connected_components
from fleetpulse.session import checkpoint_root

COSTLY = 16
"""An n-gram that more distinct prefixes than this hold makes no pairs by itself."""
ROWS_AT_ONCE = 250
"""Texts that a task holds as words at a time."""
BLOCK_NGRAMS = 1 << 20
"""Blocks of a large group hold about this many n-grams, or one set if it is larger."""


def _least_shared(size, percent: int):
    """The n-grams that a set must share with any partner at ``percent`` similarity."""
    return (size * percent + 99) // 100


def _set_key(shingles: np.ndarray) -> int:
    if not len(shingles):
        return 0
    total = np.add.reduce(mix(shingles)) + np.uint64(len(shingles))
    return int(mix(np.array([total ^ np.bitwise_xor.reduce(shingles)], np.uint64)).view(np.int64)[0])


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                sets = shingle_sets(part.column("text").to_pylist(), width)
                yield pa.record_batch([part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                                       pa.array([_set_key(s) for s in sets], pa.int64())],
                                      ["doc_id", "size", "set_key"])
    return run


def _prefixes(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                sets = [s for s in shingle_sets(batch.column("text").slice(start, ROWS_AT_ONCE).to_pylist(), width) if len(s)]
                if not sets:
                    continue
                sizes = np.array([len(s) for s in sets])
                needed = sizes - _least_shared(sizes, percent) + 1
                shown = np.minimum(sizes, needed + (needed + 3) // 4)
                yield pa.record_batch([
                    pa.array(np.concatenate([s[:n] for s, n in zip(sets, shown, strict=True)]).view(np.int64)),
                    pa.array(np.repeat(np.array([_set_key(s) for s in sets], np.int64), shown)),
                    pa.array(np.repeat(sizes, shown)),
                    pa.array(np.concatenate([np.arange(n) for n in shown]))], ["ngram", "set_key", "size", "place"])
    return run


def _packed_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                sets = shingle_sets(part.column("text").to_pylist(), width)
                yield pa.record_batch([part.column("doc_id"),
                                       pa.array([s.tobytes() for s in sets], pa.large_binary())
                                       .cast(pa.binary())], ["doc_id", "ngrams"])
    return run


def _similar(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for i, (left, right) in enumerate(zip(batch.column("left_ngrams"), batch.column("right_ngrams"),
                                                  strict=True)):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                shared = len(np.intersect1d(a, b, assume_unique=True))
                if 100 * shared >= percent * (len(a) + len(b) - shared):
                    kept.append(i)
            yield batch.select(["left", "right"]).take(pa.array(kept, pa.int64()))
    return run


def near_duplicate_components(documents: DataFrame, ngram_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose n-gram sets have a Jaccard similarity of ``percent`` or more.

    ``documents`` has ``doc_id`` (not null, distinct) and ``text``; other columns
    are ignored. A document's set holds its distinct runs of ``ngram_words``
    words, or its whole word sequence if it has fewer words. Returns one row per
    document: ``doc_id``, ``n_shingles`` (size of the set) and ``component_id``,
    the smallest doc_id that a chain of similar pairs reaches. Null, empty and
    blank texts have an empty set and are alone; equal texts are together. An
    empty table gives an empty result.

    Sets are told apart by size and a 64-bit hash.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select("doc_id", "text")
    signatures = (texts.mapInArrow(_signatures(ngram_words), "doc_id long, size long, set_key long").checkpoint())
    classes = signatures.where("size > 0").groupBy("set_key", "size").agg(F.min("doc_id").alias("first_id"))
    shown = _shared_prefixes(texts, classes, ngram_words, percent)
    links = _links(texts, shown, ngram_words, percent).checkpoint()
    linked = connected_components(links, "left", "right")
    labels = (classes.join(linked, classes.first_id == linked.node, "left")
              .select("set_key", "size", F.coalesce("component", "first_id").alias("component")))
    return (signatures.join(labels, ["set_key", "size"], "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.coalesce("component", "doc_id").alias("component_id")))


def _shared_prefixes(texts: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """The prefix n-grams that several distinct sets show, with each set's own requirements.

    Per (set, n-gram): ``holders`` (sets that show the n-gram), ``costly``,
    ``matches`` (prefix n-grams a partner must share) and ``dense`` (the prefix
    ran out of cheap n-grams).
    """
    prefixes = texts.mapInArrow(_prefixes(width, percent), "ngram long, set_key long, size long, place long")
    repeated = prefixes.groupBy("ngram").agg(F.count("*").alias("n")).where("n > 1").select("ngram")
    rows = prefixes.join(repeated, "ngram").distinct().join(classes, ["set_key", "size"]).drop("set_key")
    rows = rows.checkpoint()
    holders = rows.groupBy("ngram").agg(F.count("*").alias("holders")).where("holders > 1")
    needed = F.expr(f"size - (size * {percent} + 99) div 100 + 1")
    room = F.expr("least(size, needed + (needed + 3) div 4)")
    own = Window.partitionBy("first_id")
    before = own.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    flag = F.col("costly").cast("long")
    rows = (rows.join(holders, "ngram").withColumn("costly", F.col("holders") > COSTLY)
            .withColumn("needed", needed).withColumn("room", room)
            .withColumn("costly_before", F.coalesce(F.sum(flag).over(before), F.lit(0)))
            .withColumn("dense", F.col("room") - F.sum(flag).over(own) < F.col("needed"))
            .where("dense or place - costly_before < needed"))
    return (rows.withColumn("matches", F.when(F.col("dense"), F.col("room") - F.col("needed") + 1)
                            .otherwise(1 + F.sum(flag).over(own)))
            .select("ngram", "first_id", "size", "holders", "costly", "dense", "matches")).checkpoint()


def _links(texts: DataFrame, shown: DataFrame, width: int, percent: int) -> DataFrame:
    """Verified pairs of representatives that connect all that is similar."""
    sets = shown.groupBy("first_id").agg(
        F.first("size").alias("size"), F.first("matches").alias("matches"), F.collect_list("ngram").alias("shown"))
    side = lambda name: sets.select(*(F.col(c).alias(f"{name}_{c}" if c != "first_id" else name)
                                      for c in sets.columns))
    cheap = shown.where("not costly").select("ngram", "first_id")
    pairs = (cheap.withColumnRenamed("first_id", "left").join(cheap.withColumnRenamed("first_id", "right"), "ngram")
             .where("left < right").select("left", "right"))
    members = _hub_groups(shown).checkpoint()
    spokes = members.where("first_id != hub").select(F.least("first_id", "hub").alias("left"),
                                                     F.greatest("first_id", "hub").alias("right"))
    likely = (pairs.unionByName(spokes).distinct().join(side("left"), "left").join(side("right"), "right")
              .where(f"100 * least(left_size, right_size) >= {percent} * greatest(left_size, right_size)")
              .where(F.size(F.array_intersect("left_shown", "right_shown")) >= F.least("left_matches", "right_matches"))
              .select("left", "right").checkpoint())
    needed = (likely.select(F.explode(F.array("left", "right")).alias("doc_id"))
              .unionByName(members.select(F.col("first_id").alias("doc_id"))).distinct())
    packed = (texts.join(needed, "doc_id", "left_semi")
              .mapInArrow(_packed_sets(width), "doc_id long, ngrams binary").checkpoint())
    whole = lambda name: packed.select(F.col("doc_id").alias(name), F.col("ngrams").alias(f"{name}_ngrams"))
    links = (likely.join(whole("left"), "left").join(whole("right"), "right")
             .mapInArrow(_similar(percent), "left long, right long").checkpoint())
    return links.unionByName(_links_within_groups(members, links, packed, percent))


def _hub_groups(shown: DataFrame) -> DataFrame:
    """Groups of sets without cheap n-grams: each costly one gathers its holders around the most central.

    Any two that share a costly n-gram are in one group. Returns (hub, first_id, size).
    """
    dense = shown.where("costly and dense").select("ngram", "first_id", "size", "holders")
    central = dense.groupBy("first_id").agg(F.sum("holders").alias("weight"))
    hubs = (dense.join(central, "first_id").groupBy("ngram")
            .agg(F.max(F.struct("weight", "first_id")).alias("hub")).select("ngram", "hub.first_id")
            .withColumnRenamed("first_id", "hub"))
    return dense.join(hubs, "ngram").select("hub", "first_id", "size").distinct()


def _links_within_groups(members: DataFrame, links: DataFrame, packed: DataFrame, percent: int) -> DataFrame:
    """Links between members of a group that the links to its hub leave unconnected.

    Members outside the group's largest component meet all other members; two
    of the largest component have no need to. They meet in blocks of about
    ``BLOCK_NGRAMS`` n-grams, each pair of blocks in a task of its own, which
    returns links only and never the pairs that it looked at.
    """
    known = connected_components(links, "left", "right")
    rows = (members.join(known, members.first_id == known.node, "left")
            .select("hub", "first_id", "size", F.coalesce("component", "first_id").alias("component")))
    parts = rows.groupBy("hub", "component").agg(F.count("*").alias("n"), F.sum("size").alias("ngrams"))
    groups = (parts.groupBy("hub").agg(F.max(F.struct("n", "component", "ngrams")).alias("largest"),
                                       F.sum("ngrams").alias("total"), F.count("*").alias("parts"))
              .where("parts > 1")
              .select("hub", F.col("largest.component").alias("largest"),
                      F.expr(f"total div {BLOCK_NGRAMS} + 1").alias("blocks"),
                      F.expr(f"(total - largest.ngrams) div {BLOCK_NGRAMS} + 1").alias("apart_blocks")))
    rows = rows.join(groups, "hub").withColumn("spread", F.xxhash64("first_id")).checkpoint()
    own = lambda blocks: F.pmod("spread", blocks)
    each = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    apart = (rows.where("component != largest")
             .select("hub", "first_id", "component", own("apart_blocks").alias("row"), each("blocks").alias("col"),
                     F.lit(True).alias("apart")))
    others = rows.select("hub", "first_id", "component", own("blocks").alias("col"), each("apart_blocks").alias("row"),
                         F.lit(False).alias("apart"))
    return (apart.unionByName(others).join(packed, F.col("first_id") == packed.doc_id)
            .select("hub", "row", "col", "apart", "first_id", "component", "ngrams")
            .groupBy("hub", "row", "col").applyInArrow(_block_links(percent), "left long, right long"))


def _block_links(percent: int):
    """Per set of the one block, a link to each component that it is similar to in the other block."""
    def run(table: pa.Table) -> pa.Table:
        apart = table.column("apart").to_numpy()
        ids, components = table.column("first_id").to_numpy(), table.column("component").to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("ngrams")]
        others = np.flatnonzero(~apart)
        sizes = np.array([len(sets[i]) for i in others], np.int64)
        left, right = [], []
        if len(others) and apart.any():
            ngrams, owners = np.concatenate([sets[i] for i in others]), np.repeat(np.arange(len(others)), sizes)
            order = np.argsort(ngrams, kind="stable")
            ngrams, owners = ngrams[order], owners[order]
            for i in np.flatnonzero(apart):
                first, last = np.searchsorted(ngrams, sets[i]), np.searchsorted(ngrams, sets[i], "right")
                counts = last - first
                at = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                shared = np.bincount(owners[at], minlength=len(others))
                similar = 100 * shared >= percent * (len(sets[i]) + sizes - shared)
                found = others[similar & (components[others] != components[i])]
                _, one_each = np.unique(components[found], return_index=True)
                left += [ids[i]] * len(one_each)
                right += list(ids[found[one_each]])
        return pa.table({"left": pa.array(left, pa.int64()), "right": pa.array(right, pa.int64())})
    return run
