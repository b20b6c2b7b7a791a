"""Session helpers shared by jobs, the command line and tests."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC instants, AQE for runtime re-planning
# (coalescing small shuffles, splitting skewed join partitions, switching to a
# broadcast join only once a side's real size is known).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "mediaseam",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the engine's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the SparkContext checkpoint dir).
    When neither is set, a session running in local mode (one machine, where
    a local folder is shared by construction) gets a fresh folder of its own;
    any other session must be configured: intermediate data has to land on
    storage every executor can reach.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; configure a shared folder for "
                "checkpoints and intermediate tables")
        path = tempfile.mkdtemp(prefix="mediaseam-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, local_default: str) -> str:
    """Set ``spark.checkpoint.dir`` to ``local_default`` only when it is unset.

    Meant for tests and single-machine runs; on a cluster the setting comes
    from the deployment and is left untouched.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not current:
        os.makedirs(local_default, exist_ok=True)
        spark.conf.set("spark.checkpoint.dir", local_default)
        spark.sparkContext.setCheckpointDir(local_default)
        current = local_default
    else:
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, run-unique folder under the shared folder for ``purpose``."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
