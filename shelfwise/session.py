"""Session settings and the shared work folder.

Jobs that persist state (histories, landed files, published marts, stream
checkpoints) write under the shared folder the cluster names in
``spark.checkpoint.dir``; they never fall back to a machine-local folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Processing clock used when a caller gives none, so rebuilding the same raw
# tables always yields the same staged ``loaded_at`` and freshness ages.
DEFAULT_RUN_TIME = dt.datetime(2024, 7, 1, 0, 0, 0)

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "shelfwise", master: str | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution and skew-join splitting switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach "
            "(for example on HDFS or object storage) before running jobs that persist state"
        )
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of ``name``."""
    return f"{shared_dir(spark)}/shelfwise/{name}-{uuid.uuid4().hex}"


@contextmanager
def temporary_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder under the shared folder that is removed, with what was written to it, at the end of the block.

    For intermediates of a job that returns or stores its result before the
    block ends; nothing read later may depend on the folder.
    """
    folder = fresh_dir(spark, name)
    try:
        yield folder
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
