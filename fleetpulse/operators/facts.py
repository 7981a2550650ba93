"""Attaching per-key child facts to a parent table."""

from __future__ import annotations

from pyspark.sql import DataFrame

_CHILD_KEY = "__child_key"


def attach_facts(parent: DataFrame, child: DataFrame, key: str, how: str = "full") -> DataFrame:
    """Join ``child`` to ``parent`` on ``key`` and keep the parent's key only.

    With ``how='full'`` parents without children and children without a parent
    (orphans, including null keys) are both kept; an orphan row has a null
    parent key, so counting the key counts parents only. ``how='left'`` keeps
    parents only. Child columns other than the key must not clash with parent
    columns.
    """
    renamed = child.withColumnRenamed(key, _CHILD_KEY)
    joined = parent.join(renamed, parent[key] == renamed[_CHILD_KEY], how)
    return joined.drop(_CHILD_KEY)
