"""Session settings and the shared work folder.

Jobs that store intermediate or final tables (clean sets, result tables,
stream checkpoints) write under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage every executor can
reach. On a local master with no such setting, a private temporary folder is
made and registered as the checkpoint folder, which is what tests and
single-machine runs need; on a cluster an unset folder is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for the review jobs: AQE re-plans shuffles at run time (coalescing
# small partitions, splitting skewed ones) and session times are UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "reviewlens", **conf
) -> SparkSession:
    """A local session with the job settings, for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables and stream checkpoints."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for stored tables"
        )
    folder = tempfile.mkdtemp(prefix="reviewlens-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the work folder that no earlier run has used."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
