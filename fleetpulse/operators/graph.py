"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import checkpoint_root


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Label every linked node with the smallest node of its connected component.

    ``links`` holds pairs of nodes of one ordered type; pairs with a null are
    ignored. Returns ``(node, component)`` with one row per node that occurs in
    a pair. Each round hangs every node's larger neighbours, and then every
    node's parents, under the smallest node known to be connected with them.
    That shrinks even a long chain to a star in about log(length) rounds, so
    there is no limit on rounds; it ends when a round changes nothing. A node
    with many links costs grouped minimums and joins that Spark can split,
    never a collected list. Every round is checkpointed in the session's
    checkpoint folder, so a lost executor repeats one round at most.
    """
    checkpoint_root(links.sparkSession)
    pairs = links.select(F.col(left).alias("a"), F.col(right).alias("b")).dropna()
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    tree, state = _round_state(_hang(pairs))
    while True:
        shorter, new_state = _round_state(_hang_parents(_hang_larger_neighbours(tree)))
        tree, old_state, state = shorter, state, new_state
        if state == old_state:
            break
    lone = nodes.join(tree, F.col("node") == F.col("child"), "left_anti").distinct()
    return (tree.select(F.col("child").alias("node"), F.col("parent").alias("component"))
            .unionByName(lone.withColumn("component", F.col("node"))))


def _hang(pairs: DataFrame) -> DataFrame:
    """Pairs as distinct (child, parent) with the smaller node as the parent."""
    return (pairs.where("a != b")
            .select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")).distinct())


def _hang_larger_neighbours(tree: DataFrame) -> DataFrame:
    both = tree.select(F.explode(F.array(F.struct(F.col("child").alias("a"), F.col("parent").alias("b")),
                                         F.struct(F.col("parent").alias("a"), F.col("child").alias("b"))))
                       .alias("link")).select("link.*")
    lowest = both.groupBy("a").agg(F.min("b").alias("low"))
    hung = both.where("b > a").join(lowest, "a")
    return _hang(hung.select(F.col("b").alias("a"), F.least("a", "low").alias("b")))


def _hang_parents(tree: DataFrame) -> DataFrame:
    lowest = tree.groupBy("child").agg(F.min("parent").alias("low"))
    parents = tree.join(lowest, "child").select(F.col("parent").alias("a"), F.col("low").alias("b"))
    return _hang(parents.unionByName(lowest.select(F.col("child").alias("a"), F.col("low").alias("b"))))


def _round_state(tree: DataFrame) -> tuple[DataFrame, tuple]:
    """The links, saved, and a fingerprint that tells whether a round changed them."""
    saved = tree.checkpoint()
    row = saved.agg(F.count("*"), F.bit_xor(F.xxhash64("child", "parent")),
                    F.bit_xor(F.xxhash64("parent", "child"))).first()
    return saved, tuple(row)


def bipartite_components(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Label every node with the smallest ``left`` id of its connected component.

    ``edges`` holds (left, right) pairs, whose ids are separate id spaces; pairs
    with a null are ignored. Returns ``(left, label)`` and ``(right, label)``.
    """
    side = lambda kind, name: F.struct(F.lit(kind).alias("side"), F.col(name).alias("id"))
    pairs = (edges.select(left, right).dropna().distinct()
             .select(side(0, left).alias("a"), side(1, right).alias("b")))
    found = connected_components(pairs, "a", "b").checkpoint()
    labels = lambda kind, name: (found.where(F.col("node.side") == kind)
                                 .select(F.col("node.id").alias(name), F.col("component.id").alias("label")))
    return labels(0, left), labels(1, right)
