"""Session settings and the shared work folder.

Jobs that need scratch space (a landing run, a table that is written and read
back) take it under the cluster's shared checkpoint folder, the setting
``spark.checkpoint.dir``, so every executor sees the same files. A folder is
made only when that setting is unset and Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for the pipeline's joins and aggregations: adaptive execution
# re-plans joins from measured sizes (broadcasting a side only once its real
# size is known to be small) and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    When it is unset, a fresh local folder is used in local mode; on a
    cluster the setting is required, because a machine-local folder would
    not be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job's work files")
    folder = tempfile.mkdtemp(prefix="assayer-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_work_root(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint folder for one run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/assayer-{purpose}-{uuid.uuid4().hex[:12]}"
