"""Versioned Parquet tables that remain readable during writes.

Each write goes to its own numbered folder and is committed once Spark writes the success marker. An
interrupted write is invisible to readers and is overwritten by the next attempt. Streaming jobs
pass the batch id as the version and read the state ``before`` it, which makes replays idempotent.

A table supports one writer at a time. Superseded folders are retained for active readers until
``retire`` is called, which deletes only those written by the same instance and returns the rest.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.session import concurrently, create_local_dataframe
from starloom.sources import filesystem
from starloom.sources.filesystem import join_path
from starloom.sources.parquet import SUCCESS_MARKER, write_table

TARGET_FILE_BYTES = 128 * 1024 * 1024


class _VersionedTable:
    """Base class for versioned tables. Folder names in its methods are relative to ``path``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._partition_by = [partition_by] if partition_by else []
        # Partition discovery only works across folders that are themselves named like partitions.
        self._prefix = "write_id=" if partition_by else ""
        self._written: set[str] = set()

    def versions(self, before: int | None = None) -> list[int]:
        """Return the committed version numbers in ascending order."""
        markers = self._find(f"{self._prefix}v[0-9]*", SUCCESS_MARKER)
        versions = sorted(
            int(marker.split("/")[0][len(self._prefix) + 1 :]) for marker in markers
        )
        return [version for version in versions if before is None or version < before]

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        return self._read([*map(self._folder, versions)])

    def stored_bytes(self, versions: Sequence[int]) -> int:
        return sum(self._file_sizes(map(self._folder, versions)))

    def retire_before(self, version: int) -> list[str]:
        """Delete earlier versions written by this instance and return the paths of the rest."""
        return self._remove_own(map(self._folder, self.versions(version)))

    def _write(self, df: DataFrame, version: int | None) -> DataFrame:
        committed_versions = self.versions()
        if version is None:
            version = max(committed_versions, default=-1) + 1
        if version in committed_versions:
            return self.read_versions([version])
        folder = self._folder(version)
        self._written.add(folder)
        return write_table(
            df.to(self.schema), join_path(self.path, folder), self._partition_by
        )

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_local_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema)
        if self._partition_by:
            reader = reader.option("basePath", self.path)
        paths = (join_path(self.path, folder) for folder in folders)
        return reader.parquet(*paths).select(self.schema.names)

    def _folder(self, version: int) -> str:
        return f"{self._prefix}v{version:08d}"

    def _find(self, *pattern: str) -> list[str]:
        matches = filesystem.glob(self.spark, join_path(self.path, *pattern))
        return ["/".join(path.split("/")[-len(pattern) :]) for path in matches]

    def _file_sizes(self, folders: Iterable[str]) -> list[int]:
        patterns = (join_path(self.path, folder, "*.parquet") for folder in folders)
        return [
            size
            for pattern in patterns
            for size in filesystem.file_sizes(self.spark, pattern)
        ]

    def _remove_own(self, folders: Iterable[str]) -> list[str]:
        skipped_paths = []
        for folder in folders:
            if folder.partition("/")[0] in self._written:
                fs, hadoop_path = filesystem.resolve_hadoop_path(
                    self.spark, join_path(self.path, folder)
                )
                fs.delete(hadoop_path, True)
            else:
                skipped_paths.append(join_path(self.path, folder))
        return skipped_paths


class AppendTable(_VersionedTable):
    """An append-only table, optionally partitioned by one column.

    A compaction is committed by a journal entry that records the last compacted version and the
    folders that now hold the data up to that version.
    """

    def append(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Append ``df`` atomically and return the stored rows, or no rows if already compacted."""
        last_compacted, _ = self._compacted()
        version = (
            max([last_compacted, *self.versions()]) + 1 if version is None else version
        )
        return self._write(df, version) if version > last_compacted else self._read([])

    def read(self, before: int | None = None) -> DataFrame:
        return self._read(self._live(before))

    def last_append(self) -> DataFrame:
        return self.read_versions(self.versions()[-1:])

    def file_sizes(self) -> dict[str, list[int]]:
        """Return the sizes in bytes of the live files, keyed by partition folder name, if any."""
        return {
            name: self._file_sizes(folders)
            for name, folders in self._partitions().items()
        }

    def compact(
        self, target_bytes: int = TARGET_FILE_BYTES, keep_latest: bool = False
    ) -> int:
        """Compact small files in each partition and return the number of partitions rewritten.

        A partition is skipped if its file count is at most one more than its size divided by half
        of ``target_bytes``. ``keep_latest`` excludes the last append so that a job can replay it.
        """
        last_compacted, _ = self._compacted()
        last_version = max(
            [last_compacted, *self.versions()[: -1 if keep_latest else None]]
        )
        partitions = self._partitions(before=last_version + 1)
        merged = concurrently(
            self.spark,
            lambda name: self._merge(name, partitions[name], target_bytes),
            partitions,
        )
        if num_rewritten := sum(
            merged[name] != partitions[name] for name in partitions
        ):
            folders = [folder for name in merged for folder in merged[name]]
            self._compactions().record({"through": last_version, "folders": folders})
        return num_rewritten

    def retire(self) -> list[str]:
        """Delete superseded folders written by this instance and return the paths of the rest."""
        last_compacted, live_folders = self._compacted()
        merged_folders = self._find(f"{self._prefix}merged-*")
        candidates = [
            *map(self._folder, self.versions(last_compacted + 1)),
            *merged_folders,
        ]
        live_roots = {folder.partition("/")[0] for folder in live_folders}
        stale_partitions = set(self._parts(sorted(live_roots))) - set(live_folders)
        return self._remove_own(sorted(set(candidates) - live_roots | stale_partitions))

    def _merge(
        self, partition: str, folders: list[str], target_bytes: int
    ) -> list[str]:
        """Merge a partition's small files, recursing in case the merged files are still too small."""
        min_bytes = max(1, target_bytes // 2)
        sizes = {folder: self._file_sizes([folder]) for folder in folders}
        if (
            sum(map(len, sizes.values()))
            <= 1 + sum(map(sum, sizes.values())) // min_bytes
        ):
            return folders
        undersized = [
            folder
            for folder in folders
            if sum(sizes[folder]) < min_bytes * len(sizes[folder])
        ]
        num_files = max(
            1, sum(sum(sizes[folder]) for folder in undersized) // target_bytes
        )
        df = self._read(undersized).drop(*self._partition_by).coalesce(num_files)
        self._written.add(merged_folder := f"{self._prefix}merged-{uuid4().hex}")
        merged_folder = join_path(merged_folder, partition).rstrip("/")
        write_table(df, join_path(self.path, merged_folder))
        return self._merge(
            partition, [*sorted(sizes.keys() - undersized), merged_folder], target_bytes
        )

    def _partitions(self, before: int | None = None) -> dict[str, list[str]]:
        partitions = defaultdict(list)
        for folder in self._live(before):
            partitions[folder.partition("/")[2]].append(folder)
        return partitions

    def _live(self, before: int | None) -> list[str]:
        last_compacted, folders = self._compacted()
        if before is not None and before <= last_compacted:
            raise ValueError(
                f"version {before} of {self.path} is merged with earlier ones"
            )
        uncompacted = [
            self._folder(version)
            for version in self.versions(before)
            if version > last_compacted
        ]
        return [*folders, *self._parts(uncompacted)]

    def _parts(self, folders: list[str]) -> list[str]:
        if not self._partition_by:
            return folders
        return [
            partition for folder in folders for partition in self._find(folder, "*=*")
        ]

    def _compacted(self) -> tuple[int, list[str]]:
        entry = self._compactions().latest()
        return entry.get("through", -1), entry.get("folders", [])

    def _compactions(self) -> Journal:
        return Journal(self.spark, join_path(self.path, "compactions"))


class SnapshotTable(_VersionedTable):
    """A table where each write is a full snapshot and reads return the latest one."""

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as the new snapshot. It may be derived from the current snapshot."""
        return self._write(df, version)

    def read(self, before: int | None = None) -> DataFrame:
        return self.read_versions(self.versions(before)[-1:])

    def retire(self) -> list[str]:
        """Like ``AppendTable.retire``, but retain the previous version for batch replay."""
        return self.retire_before(min(self.versions()[-2:], default=0))


class UpsertTable:
    """A merge-on-read table with one row per key. Upsert cost scales with the batch, not the table.

    ``merge`` reduces rows to one per key and must give the same result whether applied all at once
    or incrementally. Upserts are stored as deltas that readers merge with the base. Deltas are
    compacted into a new base once they reach its size or their count reaches ``max_deltas``.

    ``overlay`` optionally applies deltas to the base more cheaply than a full merge. ``arrange``
    optionally sorts the rows before writing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
        max_deltas: int = 100,
        overlay: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
        arrange: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._base = SnapshotTable(spark, join_path(path, "base"), schema)
        self._deltas = AppendTable(spark, join_path(path, "deltas"), schema)
        self._merge = merge
        self._max_deltas = max_deltas
        self._overlay = overlay or (
            lambda base, deltas: merge(base.unionByName(deltas))
        )
        self._arrange = arrange

    def reset(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents with ``df``, without merging."""
        if (version := self._unused(version)) is not None:
            self._base.replace(self._arrange(df), version)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        if (version := self._unused(version)) is None:
            return
        base, deltas = self._current()
        size_limit_reached = self._deltas.stored_bytes(
            deltas
        ) >= self._base.stored_bytes(base)
        if size_limit_reached or len(deltas) >= self._max_deltas:
            pending_df = self._deltas.read_versions(deltas).unionByName(df)
            self.reset(
                self._overlay(self._base.read_versions(base), pending_df), version
            )
        else:
            self._deltas.append(self._arrange(self._merge(df)), version)

    def read(self) -> DataFrame:
        base, deltas = self._current()
        base_df = self._base.read_versions(base)
        return (
            self._overlay(base_df, self._deltas.read_versions(deltas))
            if deltas
            else base_df
        )

    def read_unmerged(self, before: int | None = None) -> DataFrame:
        """Return the union of the base and deltas, so callers can filter by key before merging."""
        base, deltas = self._current(before)
        return self._base.read_versions(base).unionByName(
            self._deltas.read_versions(deltas)
        )

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max([-1, *self._base.versions(), *self._deltas.versions()])

    def retire(self) -> list[str]:
        """Like ``AppendTable.retire``, but retain the versions needed to replay the last write."""
        min_version = max(self._base.versions(before=self.latest_version()), default=0)
        return self._base.retire_before(min_version) + self._deltas.retire_before(
            min_version
        )

    def _unused(self, version: int | None) -> int | None:
        latest = self.latest_version()
        if version is None:
            return latest + 1
        return version if version > latest else None

    def _current(self, before: int | None = None) -> tuple[list[int], list[int]]:
        base = self._base.versions(before)[-1:]
        deltas = self._deltas.versions(before)
        return base, [delta for delta in deltas if delta > max(base, default=-1)]


Table = AppendTable | SnapshotTable | UpsertTable


class Journal:
    """A log of numbered JSON entries that track a job's progress. Each is written atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def record(self, entry: dict, number: int | None = None) -> None:
        """Write an entry, unless one with the same number already exists."""
        numbers = self._numbers()
        number = max(numbers, default=-1) + 1 if number is None else number
        if number not in numbers:
            temp_path = f"{self._file(number)}.draft"
            filesystem.write_text(self._spark, temp_path, json.dumps(entry))
            filesystem.move(self._spark, temp_path, self._file(number))

    def latest(self, before: int | None = None) -> dict:
        """Return the latest entry, or an empty dict if there is none."""
        numbers = [
            number for number in self._numbers() if before is None or number < before
        ]
        if not numbers:
            return {}
        return json.loads(filesystem.read_text(self._spark, self._file(max(numbers))))

    def _numbers(self) -> list[int]:
        files = filesystem.glob(self._spark, join_path(self._path, "[0-9]*.json"))
        return [int(file.split("/")[-1].removesuffix(".json")) for file in files]

    def _file(self, number: int) -> str:
        return join_path(self._path, f"{number:08d}.json")
