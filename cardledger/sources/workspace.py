"""Where jobs put the tables and checkpoints they write.

Everything goes under the shared folder the cluster names in
`spark.checkpoint.dir`, never under a machine-local temporary folder. When that
setting is missing, a folder inside the session's warehouse directory (shared
storage on a cluster) is named as the checkpoint folder instead. Each run gets a
fresh sub-folder, so runs never overwrite one another.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from the warehouse directory if missing."""
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        log.warning("spark.checkpoint.dir is not set; using %s", path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/cardledger/{label}-{uuid.uuid4().hex[:12]}"
