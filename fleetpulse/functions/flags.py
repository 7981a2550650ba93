"""Boolean flag arithmetic.

A flag column is a nullable boolean. Summing ``flag_as_int`` counts the true
values and stays null when every value is null (unlike ``count_if``, which gives
0); ``known_count`` counts the non-null values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag_as_int(flag: Column | str) -> Column:
    """1 for true, 0 for false, null for null."""
    return _col(flag).cast("int")


def true_count(flag: Column | str) -> Column:
    """Aggregate: number of true values, null when no value is known."""
    return F.sum(flag_as_int(flag))


def known_count(flag: Column | str) -> Column:
    """Aggregate: number of non-null values (0 when all are null)."""
    return F.count(_col(flag))
