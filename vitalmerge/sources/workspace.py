"""Where jobs keep the tables they write.

On a cluster every job writes below the shared folder named by ``spark.checkpoint.dir``; the
library never falls back to a machine-local folder there. Only a local-mode session without
that setting (tests, a laptop) gets a fresh private folder, which is then recorded as the
session's checkpoint folder so that ``DataFrame.checkpoint`` uses it too.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared work folder (``spark.checkpoint.dir``)."""
    configured = spark.conf.get(_CONF, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors before running jobs that write"
        )
    folder = tempfile.mkdtemp(prefix="vitalmerge-")
    spark.conf.set(_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared work folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path or glob pattern meets any file or folder in its store; other errors are raised."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(place.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(place))
