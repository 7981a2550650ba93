"""Running totals: per entity at any date, and along an order too long for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.session import checkpoint_root


def totals_up_to(amounts: DataFrame, points: DataFrame, entity: str, date: str, measures: Sequence[str]) -> DataFrame:
    """``points`` with each measure's total over the entity's ``amounts`` up to and including the date.

    Both tables have ``entity`` and ``date``; ``amounts`` has the integer ``measures``.
    Amounts are added up per day first, so a busy entity brings at most one row per day,
    and points and days are read in one pass in order of date. A point before all
    amounts has totals of 0. Rows of ``amounts`` without entity or date are left out.
    """
    daily = (amounts.dropna(subset=[entity, date]).groupBy(entity, date)
             .agg(*(F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures)))
    rows = (daily.withColumn("__point", F.lit(False))
            .unionByName(points.withColumn("__point", F.lit(True)), allowMissingColumns=True))
    until = Window.partitionBy(entity).orderBy(date).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumns({m: F.coalesce(F.sum(m).over(until), F.lit(0)) for m in measures})
            .where("__point").select(*points.columns, *measures))


def totals_in_order(df: DataFrame, group: str, order: str, measure: str, name: str) -> DataFrame:
    """Add the total of ``measure`` over the group's rows up to and including the row's ``order``.

    Rows are dealt by ranges of both columns, so a group that holds most rows is spread
    over many tasks. Each task adds up its own range, on top of the ranges before it.
    """
    checkpoint_root(df.sparkSession)
    ranges = df.repartitionByRange(group, order).withColumn("__range", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(group).orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranges.groupBy(group, "__range").agg(F.sum(measure).alias("total"), F.min(order).alias("first"))
              .select(group, "__range", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("__before")))
    within = F.sum(measure).over(Window.partitionBy("__range", group).orderBy(order))
    return (ranges.withColumn(name, within).join(before, [group, "__range"])
            .withColumn(name, F.col(name) + F.col("__before")).select(*df.columns, name))
