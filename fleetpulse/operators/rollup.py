"""Aggregations that reduce rows to counts and sums before any join or ratio."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.flags import known_count, true_count


def flag_rollup(df: DataFrame, key: str, flag: str,
                true_name: str | None = None, known_name: str = "known") -> DataFrame:
    """Per ``key``: the number of true ``flag`` values and of non-null ones.

    The true count is null when every flag of the key is null; the known count
    is then 0. Null keys form one group. The aggregate is computed partially on
    each map task before the shuffle, so a hot key costs one row per task.
    """
    return df.groupBy(key).agg(
        true_count(flag).alias(true_name or flag),
        known_count(flag).alias(known_name),
    )


def ratio_of_sums(df: DataFrame, keys: Sequence[Column | str],
                  sums: Mapping[str, Column], ratios: Mapping[str, Column] | None = None) -> DataFrame:
    """Aggregate ``sums`` at the grain of ``keys``, then derive ``ratios`` from them.

    Ratios divide sums; they never average finer ratios. With no keys the result
    is one row of whole-table figures.
    """
    out = df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in sums.items()])
    if ratios:
        out = out.withColumns(dict(ratios))
    return out


def keyed_union_rollup(key: str, parts: Sequence[DataFrame], aggregates: Sequence[Column]) -> DataFrame:
    """Rows of several tables unioned by column name and aggregated once per ``key``.

    Every part has a ``key`` column; columns missing from a part are null on its
    rows, so an aggregate over a column counts only the rows of the parts that
    carry it. This replaces a chain of per-table aggregations and joins on the
    key: every table is scanned once, the rows of all tables are combined on
    each map task before one shuffle, and a hot or null key costs one row per
    task and table. Null keys form one group, as in ``groupBy``.
    """
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows.groupBy(F.col(key)).agg(*aggregates)
