"""Scratch space on storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from linklore.sources.folders import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_run_folders: dict[tuple[str, str], str] = {}


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path that is cleaned up when the application exits."""
    return f"{_run_folder(spark, shared_folder(spark))}/{prefix}-{uuid.uuid4().hex}"


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    Falls back to a temporary directory only in local mode, where all tasks share a file system.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors can reach."
        )
    temp_dir = Folder(spark, tempfile.mkdtemp(prefix="linklore-"))
    temp_dir.remove_on_exit()
    sc.setCheckpointDir(temp_dir.path)
    return sc.getCheckpointDir()


def _run_folder(spark: SparkSession, parent: str) -> str:
    """Return this run's folder under ``parent``, created on first use and deleted on exit."""
    key = (spark.sparkContext.applicationId, parent)
    if key not in _run_folders:
        folder = Folder(spark, parent).child(f"linklore-{uuid.uuid4().hex}")
        folder.create()
        folder.remove_on_exit()
        _run_folders[key] = folder.path
    return _run_folders[key]
