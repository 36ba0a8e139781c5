"""Directory operations and atomic output publishing on any Hadoop-compatible file system."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

SaveMode = Literal["error", "overwrite"]

log = logging.getLogger(__name__)


class Folder:
    """A path on a local disk, HDFS or an object store, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(self._location).toString()

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def child(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def sibling(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path.rpartition('/')[0]}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._location)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob ``pattern``."""
        statuses = self._fs.globStatus(self.child(pattern)._location) or []
        return sorted(status.getPath().getName() for status in statuses)

    def size_bytes(self) -> int:
        """Return the total size of all files at or below this path."""
        return self._fs.getContentSummary(self._location).getLength()

    def create(self) -> None:
        self._fs.mkdirs(self._location)

    def move_to(self, target: Folder) -> None:
        """Rename to ``target``, which must not exist. If two writers race, exactly one succeeds."""
        if target.exists():
            raise FileExistsError(f"{target.path} already exists.")
        if not self._fs.rename(self._location, target._location):
            raise OSError(f"Could not move {self.path} to {target.path}.")
        # If the target was created after the check, the rename has moved this folder inside it.
        nested = target.child(self.name)
        if nested.exists():
            self._fs.rename(nested._location, self._location)
            raise FileExistsError(f"{target.path} already exists.")

    def remove(self) -> None:
        """Delete the folder recursively. Use only on uniquely named folders created by this run."""
        self._fs.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._fs.deleteOnExit(self._location)


@contextmanager
def publishing(
    spark: SparkSession, path: str, mode: SaveMode = "error"
) -> Iterator[str]:
    """Yield a unique staging path that is renamed to ``path`` if the ``with`` block succeeds.

    An interrupted run leaves no partial output at ``path``, and concurrent runs never mix their files.
    If the output exists, the call fails before any work is done, unless ``mode`` is ``overwrite``. In
    that case the old output is kept as a hidden sibling, ``.<name>.replaced-<id>``. This backup is
    restored if the new output cannot be moved into place.
    """
    if mode not in ("error", "overwrite"):
        raise ValueError(f"mode must be 'error' or 'overwrite', not {mode!r}.")
    target = Folder(spark, path)
    if mode == "error" and target.exists():
        raise FileExistsError(f"{target.path} already exists.")
    run_id = uuid.uuid4().hex
    staging = target.sibling(f".{target.name}.draft-{run_id}")
    backup = target.sibling(f".{target.name}.replaced-{run_id}")
    try:
        yield staging.path
        if mode == "overwrite" and target.exists():
            target.move_to(backup)
            log.info("Kept the previous output as %s", backup.path)
        staging.move_to(target)
    except BaseException:
        if backup.exists() and not target.exists():
            backup.move_to(target)
        staging.remove()
        raise


def write_table(df: DataFrame, path: str, mode: SaveMode = "error") -> DataFrame:
    """Write ``df`` atomically as a Parquet table and read it back."""
    with publishing(df.sparkSession, path, mode) as staging_path:
        df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
