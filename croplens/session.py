"""Where a job keeps the data it writes for itself.

Intermediate tables and streaming checkpoints must live in a folder every executor
can reach.  The cluster names that folder in ``spark.checkpoint.dir``; this module
reads it from the session.  Only a local-mode session without the setting (a test or
a laptop run) gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="croplens-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder all executors share"
    )


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one run of ``label``."""
    return f"{shared_root(spark)}/croplens/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def work_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """A new folder for tables that only the steps inside the ``with`` block read; it is
    removed after them, also when one fails."""
    folder = new_run_folder(spark, label)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def join_path(root: str, *parts: str) -> str:
    """Join path parts with '/', also for URIs such as hdfs:// or s3a://."""
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])
