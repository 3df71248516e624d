"""Output folders that a job replaces in one step.

Every run of a job writes to a new folder under the job's output folder and marks it when
all of it is written.  Readers take the latest marked run: a rerun replaces the output at
once, a run that stops half-way leaves the old one in place, and readers of the old one can
finish.  Runs that are no longer wanted can be deleted by whoever owns the folder.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

PUBLISHED = "_PUBLISHED"


def _hadoop_path(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folders_with(spark: SparkSession, pattern: str, marker: str) -> list[str]:
    """Names of the folders that match ``pattern`` and hold a file ``marker``, in order."""
    path, files = _hadoop_path(spark, f"{pattern}/{marker}")
    return sorted(status.getPath().getParent().getName() for status in files.globStatus(path) or [])


def new_run(out_dir: str) -> str:
    """A new folder for one run; later runs sort after earlier ones."""
    started = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S.%f")
    return f"{out_dir.rstrip('/')}/run-{started}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, run: str) -> None:
    """Make ``run`` the output that readers see."""
    path, files = _hadoop_path(spark, f"{run}/{PUBLISHED}")
    files.create(path, False).close()


def latest_run(spark: SparkSession, out_dir: str) -> str | None:
    """The folder of the latest complete run, if there is one."""
    names = folders_with(spark, f"{out_dir.rstrip('/')}/run-*", PUBLISHED)
    return f"{out_dir.rstrip('/')}/{names[-1]}" if names else None
