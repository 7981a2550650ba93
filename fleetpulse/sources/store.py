"""Stored tables on any Hadoop file system, safe against stopped runs.

A stored table is a folder of Parquet *parts*, each written by one Spark job
into its own sub-folder. Spark writes ``_SUCCESS`` only when the job commits,
so readers take committed parts only and a stopped write is never seen.

* ``replace`` adds a new version; readers see the newest committed version,
  so the previous version stays readable until the new one is complete.
* ``append`` adds a part named by the caller (a batch id); writing the same
  part again replaces it, which makes a retried batch idempotent.

``discard`` deletes parts and versions that the same store object wrote; what
earlier runs left is for the user's retention policy.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SUCCESS = "_SUCCESS"


class TableStore:
    """Versioned and appendable Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, set[str]] = {}

    def _path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def committed_parts(self, name: str) -> list[str]:
        """Paths of the committed parts of table ``name``, in name order."""
        p, fs = self._fs(self._path(name))
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            if status.isDirectory():
                child = status.getPath()
                if fs.exists(self.spark._jvm.org.apache.hadoop.fs.Path(child, SUCCESS)):
                    out.append(child.toString())
        return sorted(out)

    def commits(self, name: str) -> dict[str, tuple[str, int]]:
        """Folder name and time of commit of every committed part of ``name``, by path."""
        out = {}
        for path in self.committed_parts(name):
            mark, fs = self._fs(f"{path}/{SUCCESS}")
            out[path] = (path.rsplit("/", 1)[-1], fs.getFileStatus(mark).getModificationTime())
        return out

    def replace(self, name: str, df: DataFrame, tag: str = "", partition_by: str | None = None,
                rows_per_file: int = 0) -> str:
        """Store ``df`` as the newest version of ``name``; returns its path.

        ``tag`` is kept in the version's folder name, for readers that need to
        know what the version covers (see ``latest_version``). With ``partition_by``
        a version may hold some values of that column only (see ``latest_partitions``).
        ``rows_per_file`` limits the length of a file, if given.
        """
        version = f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        if tag:
            version += f"-{tag}"
        return self._write(name, version, df, partition_by, rows_per_file)

    def _write(self, name: str, folder: str, df: DataFrame, partition_by: str | None = None, rows_per_file: int = 0) -> str:
        p, fs = self._fs(self._path(name, folder))
        path = fs.makeQualified(p).toString()
        df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(path, partitionBy=partition_by)
        self._written.setdefault(name, set()).add(path)
        return path

    def discard(self, name: str, paths: set[str]) -> None:
        """Delete those of ``paths`` that this object wrote for ``name``; any other path stays."""
        for path in paths & self._written.get(name, set()):
            p, fs = self._fs(path)
            fs.delete(p, True)
            self._written[name].remove(path)

    def latest_version(self, name: str) -> tuple[str, str] | None:
        """(path, tag) of the newest committed version of ``name``, or None."""
        versions = self._versions(name)
        return versions[-1] if versions else None

    def _versions(self, name: str) -> list[tuple[str, str]]:
        """(path, tag) of every committed version, oldest first."""
        paths = [p for p in self.committed_parts(name) if p.rsplit("/", 1)[-1].startswith("v=")]
        return [(p, "".join(p.rsplit("/", 1)[-1].split("-", 2)[2:])) for p in paths]

    def latest_partitions(self, name: str, column: str) -> tuple[dict[str, str], str]:
        """The newest committed folder of each value of ``column``, and the newest version's tag.

        For tables written with ``partition_by``: a value that a version does not
        hold keeps the folder of an earlier one.
        """
        folders, tag = {}, ""
        for path, tag in self._versions(name):
            p, fs = self._fs(path)
            for status in fs.listStatus(p):
                folder = status.getPath()
                if folder.getName().startswith(column + "="):
                    folders[folder.getName().split("=", 1)[1]] = folder.toString()
        return folders, tag

    def append(self, name: str, part: str, df: DataFrame) -> str:
        """Store ``df`` as part ``part`` of ``name``, replacing an earlier write of that part."""
        return self._write(name, f"part={part}", df)

    def has_part(self, name: str, part: str) -> bool:
        return any(p.endswith(f"/part={part}") for p in self.committed_parts(name))

    def read_part(self, name: str, part: str, schema: T.StructType) -> DataFrame:
        """One part of an appended table."""
        return self.spark.read.schema(schema).parquet(self._path(name, f"part={part}"))

    def read_latest(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The newest committed version of a replaced table."""
        parts = [p for p in self.committed_parts(name) if p.rsplit("/", 1)[-1].startswith("v=")]
        if not parts:
            return self._empty(name, schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(parts[-1])

    def read_parts(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """All committed parts of an appended table, as one DataFrame."""
        parts = [p for p in self.committed_parts(name) if p.rsplit("/", 1)[-1].startswith("part=")]
        if not parts:
            return self._empty(name, schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*parts)

    def _empty(self, name: str, schema: T.StructType | None) -> DataFrame:
        if schema is None:
            raise FileNotFoundError(f"no committed data for table {name} under {self.root}")
        return self.spark.createDataFrame([], schema)
