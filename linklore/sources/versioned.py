"""A versioned Parquet table that commits each update atomically as a new directory."""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, max_by, struct

from linklore.sources.folders import Folder, publishing

KINDS = SNAPSHOTS, DELTAS = "snapshots", "deltas"
# Every COMPACTION_INTERVAL versions, compact if the deltas have reached COMPACTION_RATIO of the
# snapshot size. This bounds write amplification to a constant factor.
COMPACTION_INTERVAL = 16
COMPACTION_RATIO = 0.25


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table stored under ``path`` as numbered full snapshots and deltas.

    The cost of writing a delta is independent of the table size; reads merge the deltas into the
    latest snapshot. Among rows with the same ``keys``, the one with the greatest values in the ``newer``
    columns is kept, with ties going to the later write. Deletes are tombstone rows that readers must
    filter out. Without ``keys``, deltas are append-only. Versions are immutable and committed by a
    single rename.

    Only one writer at a time is supported. It lists the directories once and then checks only for the
    next version. If ``retained`` is set, that many recent versions stay readable, and older directories
    are deleted if this instance wrote them.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    newer: Sequence[str] = ()
    retained: int | None = None
    _known: dict[str, list[int]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _sizes: dict[tuple[str, int], int] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _written: deque[tuple[str, int]] = field(
        default_factory=deque, init=False, repr=False, compare=False
    )

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        if not any(self._known.values()):
            self._list_versions()
        while True:
            latest = max(
                (versions[-1] for versions in self._known.values() if versions),
                default=-1,
            )
            found_kinds = [
                kind for kind in KINDS if self._folder(kind, latest + 1).exists()
            ]
            if not found_kinds:
                return latest
            for kind in found_kinds:
                self._known[kind].append(latest + 1)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest."""
        if version is None or version > self.latest_version():
            self._list_versions()
        latest = self.latest_version()
        snapshot_versions, delta_versions = self._parts(
            latest if version is None else version
        )
        df = self._scan(SNAPSHOTS, snapshot_versions)
        if delta_versions:
            df = self._merged(df, self._scan(DELTAS, delta_versions))
        return df.drop("version")

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Commit ``df`` (one row per key) as a full snapshot at ``version``, by default the next."""
        self._write(SNAPSHOTS, df, version)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Commit ``df`` as a delta at ``version``, by default the next."""
        version = self._write(DELTAS, df, version)
        if (version + 1) % COMPACTION_INTERVAL == 0:
            snapshot_versions, delta_versions = self._parts(version)
            if self._size(DELTAS, delta_versions) >= COMPACTION_RATIO * self._size(
                SNAPSHOTS, snapshot_versions
            ):
                self.compact()

    def compact(self) -> None:
        """Rewrite the latest version as a snapshot so it can be read without a merge."""
        self._list_versions()
        version = self.latest_version()
        if version not in (-1, *self._base(version)):
            self._write(SNAPSHOTS, self.read(version), version)

    def _merged(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        """Merge the latest change for each key into the snapshot, scanning the snapshot once."""
        keys = list(self.keys)
        if not keys:
            return snapshot.unionByName(changes)
        recency = struct(*self.newer, "version")
        entry = struct(recency.alias("recency"), struct(*snapshot.columns).alias("row"))
        latest_changes = changes.groupBy(*keys).agg(max_by(entry, recency).alias("new"))
        if not self.newer:
            return latest_changes.select("new.row.*").unionByName(
                snapshot.join(changes, keys, "left_anti")
            )
        joined_df = snapshot.select(*keys, entry.alias("old")).join(
            latest_changes, keys, "full"
        )
        latest_row = expr(
            "if(new IS NULL OR old.recency > new.recency, old.row, new.row)"
        )
        return joined_df.select(latest_row.alias("row")).select("row.*")

    def _parts(self, version: int) -> tuple[list[int], list[int]]:
        """Return the base snapshot version, if any, and the delta versions needed to read ``version``."""
        snapshot_versions = self._base(version)
        delta_versions = self._known[DELTAS]
        return (
            snapshot_versions,
            delta_versions[
                bisect_right(
                    delta_versions, max(snapshot_versions, default=-1)
                ) : bisect_right(delta_versions, version)
            ],
        )

    def _base(self, version: int) -> list[int]:
        end = bisect_right(self._known[SNAPSHOTS], version)
        return self._known[SNAPSHOTS][max(end - 1, 0) : end]

    def _list_versions(self) -> None:
        for kind in KINDS:
            names = Folder(self.spark, f"{self.path}/{kind}").names("version=*")
            self._known[kind] = sorted(
                int(name.removeprefix("version=")) for name in names
            )

    def _folder(self, kind: str, version: int) -> Folder:
        return Folder(self.spark, self._version_path(kind, version))

    def _version_path(self, kind: str, version: int) -> str:
        return f"{self.path}/{kind}/version={version}"

    def _size(self, kind: str, versions: list[int]) -> int:
        for version in versions:
            if (kind, version) not in self._sizes:
                self._sizes[kind, version] = self._folder(kind, version).size_bytes()
        return sum(self._sizes[kind, version] for version in versions)

    def _scan(self, kind: str, versions: list[int]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, version bigint")
        if not versions:
            return reader.parquet().limit(0)
        paths = [self._version_path(kind, version) for version in versions]
        return reader.option("basePath", f"{self.path}/{kind}").parquet(*paths)

    def _write(self, kind: str, df: DataFrame, version: int | None) -> int:
        latest = self.latest_version()
        version = latest + 1 if version is None else version
        with publishing(self.spark, self._version_path(kind, version)) as staging_path:
            df.write.parquet(staging_path)
        if version not in self._known[kind][-1:]:
            insort(self._known[kind], version)
        if self.retained:
            self._written.append((kind, version))
            self._free_before(max(self._base(version - self.retained + 1), default=-1))
        return version

    def _free_before(self, snapshot_version: int) -> None:
        while self._written and self._written[0][1] < snapshot_version:
            kind, version = self._written.popleft()
            self._known[kind].remove(version)
            self._sizes.pop((kind, version), None)
            self._folder(kind, version).remove()
