"""Reusable operators on small built tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetpulse.operators import keyed_union_rollup


def test_keyed_union_rollup_counts_each_table_per_key(spark):
    left = spark.createDataFrame([(1, 10), (2, 20), (None, 30)], "k bigint, a bigint")
    right = spark.createDataFrame([(1, "x"), (1, "y"), (3, "z"), (None, "n"), (None, None)], "k bigint, b string")
    got = keyed_union_rollup("k", [left, right], [
        F.sum("a").alias("a_sum"),
        F.count("b").alias("b_known"),
        F.sum(F.when(F.col("a").isNull(), F.lit(1))).alias("right_rows"),
    ])
    rows = {r["k"]: (r["a_sum"], r["b_known"], r["right_rows"]) for r in got.collect()}
    assert rows == {1: (10, 2, 2), 2: (20, 0, None), 3: (None, 1, 1), None: (30, 1, 2)}
