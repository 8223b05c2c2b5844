"""Parquet tables with atomic, idempotent writes.

Plain Parquet has no transactions, so each write goes to its own folder, ``write=<name>/dt=<day>``, and is
committed only when a new manifest version lists it. Readers use the latest manifest, so they never see a
partial write, and an interrupted job leaves only unreferenced folders. Nothing is ever deleted;
:meth:`Table.obsolete` lists the paths a retention job may remove.

Concurrent writers, such as a streaming job and a backfill, are safe on file systems where a rename never
overwrites a file, such as HDFS. On other file systems, simultaneous commits could lose a write.
"""

import json
from collections.abc import Callable, Iterable, Mapping
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillhouse.sources.folders import Location, unique_name

# Tables without a dt column use a single partition, rows=all, because an unpartitioned write leaves empty files.
_DEFAULT_PARTITION = "all"


@dataclass(frozen=True)
class Commit:
    """Identifies a write so that retries can be detected. Commit numbers increase monotonically per writer."""

    writer: str
    number: int = 0


@dataclass
class Manifest:
    """Metadata for one table version. ``writes`` maps each partition to its writes (oldest first) and their byte sizes."""

    schema: dict
    properties: dict = field(default_factory=dict)
    version: int = 0
    commits: dict[str, int] = field(default_factory=dict)
    writes: dict[str, dict[str, int]] = field(default_factory=dict)

    def has(self, commit: Commit | None) -> bool:
        return (
            commit is not None
            and self.commits.get(commit.writer, commit.number - 1) >= commit.number
        )


@dataclass(frozen=True)
class Table:
    """A Parquet table, partitioned by day if it has a ``dt`` column.

    If ``fold`` is set, an append is a merge. The function must reduce rows to one per key and give the same
    result however the rows are batched. It is applied on write, read and compaction, so the cost of a merge
    scales with the size of the change rather than the size of the table.

    A partition, or an unpartitioned table, is compacted when it has more than ``max_writes`` writes.
    """

    root: Location
    fold: Callable[[DataFrame], DataFrame] | None = None
    max_writes: int = 16

    def manifest(self) -> Manifest | None:
        """Return the latest manifest, or None if the table does not exist."""
        folder = self.root / "_manifests"
        latest_filename = folder.last_name()
        return (
            Manifest(**json.loads((folder / latest_filename).read_text()))
            if latest_filename
            else None
        )

    def create(self, schema: StructType, properties: Mapping | None = None) -> "Table":
        """Create an empty table if it does not already exist."""
        if self.manifest() is None:
            self._publish(Manifest(schema.jsonValue(), dict(properties or {})))
        return self

    def read(
        self, days: Iterable[date] | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current version. ``days`` prunes partitions before listing; ``keys`` filters rows before merging."""
        manifest = self._existing_manifest()
        partitions = (
            manifest.writes.keys()
            if days is None
            else manifest.writes.keys() & set(map(str, days))
        )
        return self._read(
            manifest,
            {day: list(manifest.writes[day]) for day in sorted(partitions)},
            keys,
        )

    def has(self, commit: Commit) -> bool:
        """Return whether this commit, or a later one from the same writer, has been applied."""
        manifest = self.manifest()
        return manifest is not None and manifest.has(commit)

    def days(self) -> list[date]:
        """Return the sorted dates of all non-empty partitions."""
        return sorted(
            date.fromisoformat(day) for day in self._existing_manifest().writes
        )

    def append(self, rows: DataFrame, commit: Commit | None = None) -> "Table":
        """Append rows, unless this commit has already been applied."""
        return self._write(
            self._folded(rows), commit, replaces=lambda day, new_writes: False
        )

    def replace(
        self, rows: DataFrame, commit: Commit | None = None, clear: Iterable[date] = ()
    ) -> "Table":
        """Overwrite the partitions present in ``rows`` or listed in ``clear``, or the whole table if unpartitioned."""
        days_to_clear = {_DEFAULT_PARTITION, *map(str, clear)}
        rows = _repartition_for_write(self._folded(rows))
        return self._write(
            rows,
            commit,
            replaces=lambda day, new_writes: day in new_writes or day in days_to_clear,
        )

    def obsolete(self) -> list[str]:
        """Return paths not referenced by the current version. This includes in-progress writes until they commit."""
        manifest = self._existing_manifest()
        manifest_folder = self.root / "_manifests"
        unused = [
            manifest_folder / name
            for name in manifest_folder.names()
            if name < _get_manifest_filename(manifest)
        ]
        for write in (name for name in self.root.names() if name.startswith("write=")):
            active_days = {
                day for day, writes in manifest.writes.items() if write in writes
            }
            replaced = [
                self._folder(write, day)
                for day in self._days_in(write)
                if day not in active_days
            ]
            unused += replaced if active_days else [self.root / write]
        return [location.path for location in unused]

    def _folded(self, rows: DataFrame) -> DataFrame:
        return self.fold(rows) if self.fold else rows

    def _write(
        self,
        rows: DataFrame,
        commit: Commit | None,
        replaces: Callable[[str, Mapping], bool],
    ) -> "Table":
        def get_latest_manifest() -> Manifest:
            return self.manifest() or Manifest(rows.schema.jsonValue())

        manifest = get_latest_manifest()
        if manifest.has(commit):
            return self
        new_writes = self._store(manifest, rows)
        while not (manifest := get_latest_manifest()).has(commit):
            manifest.writes = {
                day: writes
                for day, writes in manifest.writes.items()
                if not replaces(day, new_writes)
            }
            for day, write in new_writes.items():
                manifest.writes.setdefault(day, {}).update(write)
            self._compact(manifest)
            if commit:
                manifest.commits[commit.writer] = commit.number
            # Optimistic concurrency: if another writer committed this version first, retry on top of its manifest.
            with suppress(FileExistsError):
                self._publish(manifest)
                break
        return self

    def _store(self, manifest: Manifest, rows: DataFrame) -> dict[str, dict[str, int]]:
        """Write rows to a new, uncommitted folder and return their manifest entries."""
        schema = StructType.fromJson(manifest.schema)
        if dict(rows.dtypes) != {
            column.name: column.dataType.simpleString() for column in schema
        }:
            raise ValueError(
                f"{self.root.path} holds {schema.simpleString()}, not {rows.schema.simpleString()}"
            )
        write = f"write={unique_name()}"
        rows, partition_column = (
            (rows, "dt")
            if _get_partition_columns(rows)
            else (rows.withColumn("rows", lit(_DEFAULT_PARTITION)), "rows")
        )
        rows.write.partitionBy(partition_column).parquet((self.root / write).path)
        return {
            day: {write: self._folder(write, day).size()}
            for day in self._days_in(write)
        }

    def _compact(self, manifest: Manifest) -> None:
        """Compact the small writes in each partition that exceeds ``max_writes`` and replace their manifest entries."""
        to_compact = {
            day: _select_writes_to_compact(sizes)
            for day, sizes in manifest.writes.items()
            if len(sizes) > self.max_writes
        }
        if to_compact:
            compacted_writes = self._store(
                manifest, _repartition_for_write(self._read(manifest, to_compact))
            )
            for day, names in to_compact.items():
                retained_writes = {
                    name: size
                    for name, size in manifest.writes[day].items()
                    if name not in names
                }
                manifest.writes[day] = retained_writes | compacted_writes.get(day, {})

    def _read(
        self,
        manifest: Manifest,
        writes: Mapping[str, list[str]],
        keys: DataFrame | None = None,
    ) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        paths = [
            self._folder(write, day).path
            for day, names in writes.items()
            for write in names
        ]
        if not paths:
            return create_empty_df(self.root.spark, schema)
        df = (
            self.root.spark.read.schema(schema)
            .option("basePath", self.root.path)
            .parquet(*paths)
        )
        df = (df if keys is None else df.join(keys, keys.columns, "left_semi")).select(
            *schema.names
        )
        return self._folded(df) if len(paths) > len(writes) else df

    def _folder(self, write: str, day: str) -> Location:
        return (
            self.root
            / write
            / (f"rows={day}" if day == _DEFAULT_PARTITION else f"dt={day}")
        )

    def _days_in(self, write: str) -> list[str]:
        return [
            folder.path.rpartition("=")[2] for folder in (self.root / write).glob("*=*")
        ]

    def _existing_manifest(self) -> Manifest:
        manifest = self.manifest()
        if manifest is None:
            raise FileNotFoundError(f"no table at {self.root.path}")
        return manifest

    def _publish(self, manifest: Manifest) -> None:
        manifest.version += 1
        (self.root / "_manifests").publish_text(
            _get_manifest_filename(manifest), json.dumps(asdict(manifest))
        )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *[lit(None).cast(column.dataType).alias(column.name) for column in schema]
    )


def _get_partition_columns(rows: DataFrame) -> list[str]:
    return ["dt"] if "dt" in rows.columns else []


def _repartition_for_write(rows: DataFrame) -> DataFrame:
    """Rebalance rows so that each partition is written by as few tasks as its size allows."""
    return rows.hint("rebalance", *_get_partition_columns(rows))


def _get_manifest_filename(manifest: Manifest) -> str:
    return f"{manifest.version:012d}.json"


def _select_writes_to_compact(writes: Mapping[str, int]) -> list[str]:
    """Select writes to compact, skipping the oldest ones that are each larger than all later writes combined."""
    names, sizes = list(writes), list(writes.values())
    start = 0
    while start < len(names) - 2 and sizes[start] > sum(sizes[start + 1 :]):
        start += 1
    return names[start:]
