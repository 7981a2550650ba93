"""Session settings and the shared work folder.

Jobs that store tables or keep streaming checkpoints work under the folder the
cluster names in ``spark.checkpoint.dir`` -- shared storage that every executor
and a restarted driver can reach. A local session without that setting (a
laptop or a test) gets a fresh temporary folder; a cluster session without it
is an error, because a machine-local folder would not survive a lost node.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def recommended_session(app_name: str = "fleetpulse", master: str | None = None,
                        shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured for the reports: adaptive execution, skew handling and UTC."""
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


_LOCAL_ROOTS: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set to a fresh local folder only for local sessions."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if id(sc) in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[id(sc)]
    if sc.getCheckpointDir():
        raise RuntimeError(f"set {CHECKPOINT_CONF} so jobs can find their state again after a restart")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for this cluster")
    root = tempfile.mkdtemp(prefix="fleetpulse-")
    sc.setCheckpointDir(root)
    _LOCAL_ROOTS[id(sc)] = root
    return root


def shared_work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder path under the shared checkpoint folder (not created)."""
    return "/".join([checkpoint_root(spark), "fleetpulse", *parts])


def source_tag(location: str) -> str:
    """A short stable tag for an input location, to keep outputs of different inputs apart."""
    return hashlib.sha1(location.encode()).hexdigest()[:12]
