"""Where jobs put the tables they write.

Output folders live under the shared checkpoint folder the cluster names in
`spark.checkpoint.dir`, so every executor can read what another wrote.  The
setting is read from the session and never invented here.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for the session.

    Without the setting, a session on a local master (one machine, where a
    local folder is shared by every executor thread) gets a fresh folder of
    its own; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if path and not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    if not path:
        path = sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
        path = tempfile.mkdtemp(prefix="lophoc-")
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex}"


# Session settings the jobs are designed for.  AQE re-plans joins from
# runtime sizes (broadcasting only sides it has measured), splits skewed
# partitions of plain shuffle joins, and coalesces small
# shuffle partitions; timestamps are shown in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(builder):
    """Add the recommended settings to a SparkSession builder and return it."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder
