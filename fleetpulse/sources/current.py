"""A stored table of the latest version of every row, merged from deliveries.

Each delivery is one part that holds its own latest row per key. Reading takes the
row with the greatest ordering value over all parts, so the order of deliveries,
repeats of one, and parts that a merged version already covers make no difference.
That also makes the clean-up safe to stop at any point: it writes the merged
version first and only then deletes what that version covers.

A merged version comes with a list of the deliveries it covers. Readers, also those
of later processes, leave these out, so a read costs the merged version and the few
deliveries since, even where old files could not be deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from fleetpulse.operators.versions import latest_version
from fleetpulse.sources.store import TableStore

COVERED_SCHEMA = T.StructType([T.StructField("folder", T.StringType()), T.StructField("committed", T.LongType())])
MERGES_AT_ONCE = 4


class LatestRows:
    """Table ``name`` of ``store`` with one row per ``key``: the one with the greatest ``order``.

    With ``clean_every``, the delivery that makes so many since the last merged version
    starts a clean-up.
    """

    def __init__(self, store: TableStore, name: str, key: str, order: str, schema: T.StructType,
                 clean_every: int | None = None):
        self.store = store
        self.name = name
        self.key = key
        self.order = order
        self.schema = schema
        self.clean_every = clean_every
        self._cleaning = Lock()

    @property
    def _merged_name(self) -> str:
        return self.name + "__merged"

    @property
    def _covered_name(self) -> str:
        return self.name + "__covered"

    def merge(self, delivery: str, rows: DataFrame) -> None:
        """Add a delivery; one with the same name is replaced."""
        self.store.append(self.name, delivery, latest_version(rows.select(self.schema.names), self.key, self.order))
        if self.clean_every:
            with self._cleaning:
                if len(self._pending()) >= self.clean_every:
                    self.clean_up()

    def merge_all(self, deliveries: Mapping[str, DataFrame]) -> None:
        """Add several deliveries, by name; some are merged at the same time, so that the last tasks of one don't hold up the next."""
        merge = inheritable_thread_target(self.store.spark)(self.merge)
        with ThreadPoolExecutor(MERGES_AT_ONCE) as pool:
            list(pool.map(merge, deliveries.keys(), deliveries.values()))

    def _covered(self) -> set[tuple[str, int]]:
        """Folder and time of commit of the deliveries in the merged version; one written anew since is not among them."""
        merged = self.store.latest_version(self._merged_name)
        if not merged or not merged[1]:
            return set()
        return {tuple(r) for r in self.store.read_part(self._covered_name, merged[1], COVERED_SCHEMA).collect()}

    def _pending(self) -> dict[str, tuple[str, int]]:
        """Deliveries that the merged version does not cover, by path."""
        covered = self._covered()
        return {path: commit for path, commit in self.store.commits(self.name).items() if commit not in covered}

    def _rows(self, pending: dict[str, tuple[str, int]]) -> DataFrame:
        merged = self.store.read_latest(self._merged_name, self.schema)
        if not pending:
            return merged
        new = self.store.spark.read.schema(self.schema).parquet(*pending)
        return latest_version(new.unionByName(merged), self.key, self.order)

    def read(self) -> DataFrame:
        return self._rows(self._pending())

    def clean_up(self) -> None:
        """Write one merged version and delete the parts and versions that it replaces.

        Only what this object's store wrote is deleted; ``superseded`` lists what is
        left of earlier processes. A query planned before the clean-up has to be
        planned again, as its files may be gone.
        """
        pending = self._pending()
        if pending:
            listed = uuid.uuid4().hex
            commits = {*self._covered(), *pending.values()} & set(self.store.commits(self.name).values())
            self.store.append(self._covered_name, listed, self.store.spark.createDataFrame(sorted(commits), COVERED_SCHEMA))
            self.store.replace(self._merged_name, self._rows(pending), tag=listed)
        unused = set(self.superseded())
        for name in (self.name, self._merged_name, self._covered_name):
            self.store.discard(name, unused)

    def superseded(self) -> list[str]:
        """Folders that no reader needs any more, such as those a stopped clean-up left, for their owner to delete."""
        merged = self.store.latest_version(self._merged_name)
        if not merged:
            return []
        deliveries = set(self.store.commits(self.name)) - set(self._pending())
        versions = {p for p in self.store.committed_parts(self._merged_name) if p != merged[0]}
        lists = {p for p in self.store.committed_parts(self._covered_name) if not p.endswith("/part=" + merged[1])}
        return sorted(deliveries | versions | lists)
