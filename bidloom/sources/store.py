"""Versioned storage for job outputs, with atomic manifest-based commits.

Spark's overwrite mode deletes the old files before the new ones are complete, so a failure mid-write loses the
table. Here every write goes to a new directory and becomes visible only once a manifest references it::

    <store>/tables/<name>/manifests/00000007.json    the latest manifest lists the current data directories
    <store>/tables/<name>/data/00000007-5c1e9a02/    plain Parquet, or CSV under <store>/reports

Readers therefore see either the old snapshot or the new one, never a mix. Nothing is deleted: a retention job
can expire the directories listed by :meth:`Table.superseded_folders`, but must keep the manifests. Only one
application may write to a given name at a time, and a table is owned either by one stream or by the batch jobs.
"""

from __future__ import annotations

import threading
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Container, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from bidloom.session import run_concurrently
from bidloom.sources import csv_files, files

_WRITE_OPTIONS = {"parquet": {}, "csv": csv_files.WRITE_OPTIONS}
_READ_OPTIONS = {"parquet": {}, "csv": csv_files.READ_OPTIONS}
_DAY_PARTITION_PREFIX = "day="

STREAM_PREFIX = "stream:"
_BATCH_SOURCE = "batch jobs"

_commit_lock = threading.Lock()
# Latest version this process has seen per path, used as the starting point when searching for a newer one.
_seen_versions: dict[str, int] = {}


class LoadId(NamedTuple):
    """Idempotency key that lets a table detect whether a load has already been committed.

    Loads from one ``source``, such as a stream's micro-batches, must have increasing ``sequence`` numbers.
    ``origin`` distinguishes inputs that share a source name: a stream's checkpoints, or versions of a delivery.
    """

    source: str
    sequence: int = 0
    origin: str = ""


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date = date.min
    last: date = date.max

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last


@dataclass(frozen=True)
class VersionedDirectory:
    """A directory whose current contents are defined by its latest manifest."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._version() > 0

    def manifest(self, version: int | None = None) -> dict[str, Any]:
        """Read the manifest for ``version`` (default: latest). Raises ``FileNotFoundError`` if there is none."""
        path = self._manifest_path(version or self._version())
        if not files.exists(self.spark, path):
            raise FileNotFoundError(
                f"Nothing is stored at {self.path}; run the job that writes it first."
            )
        return files.read_json(self.spark, path)

    def fresh_folder(self) -> str:
        """Return a unique data directory for the next version, relative to :attr:`path`."""
        return f"data/{self._version() + 1:08d}-{uuid.uuid4().hex[:8]}"

    def commit(self, manifest: dict[str, Any]) -> int:
        """Commit ``manifest`` as the latest version and return the version number."""
        version = self._version() + 1
        files.write_json(self.spark, self._manifest_path(version), manifest)
        return version

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/manifests/{version:08d}.json"

    def _version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return version > 0 and not files.exists(
                self.spark, self._manifest_path(version)
            )

        cached_version = _seen_versions.get(self.path, 0)
        step = 1
        latest = 0 if is_missing(cached_version) else cached_version
        while not is_missing(latest + step):
            latest, step = latest + step, 2 * step
        latest += bisect_left(range(latest + 1, latest + step), True, key=is_missing)
        _seen_versions[self.path] = latest
        return latest


@dataclass(frozen=True)
class Table(VersionedDirectory):
    """A versioned table. Writes are partitioned by day when given a ``day`` expression."""

    format: str = "parquet"

    def read(self, days: Container[date] | None = None) -> DataFrame:
        """Read the current snapshot. If ``days`` is given, other partitions are pruned before file listing."""
        manifest = self.manifest()
        return self._load(
            manifest,
            [
                name
                for name in manifest["folders"]
                if days is None or _parse_partition_date(name) in days
            ],
        )

    def loads(self) -> dict[str, LoadId]:
        """Return the latest committed load ID for each source."""
        return {
            source: LoadId(source, *marker)
            for source, marker in self._current()["loads"].items()
        }

    def holds(self, load_id: LoadId) -> bool:
        """Return whether this load, or a later one from the same source, has been committed.

        Raises ``ValueError`` if the committed load has a different origin, as their sequences are not comparable.
        """
        committed = self.loads().get(load_id.source)
        if committed and committed.origin != load_id.origin:
            raise ValueError(
                f"{self.path} was filled by {load_id.source} from another checkpoint. "
                "Restore that checkpoint, or start again in a new store."
            )
        return committed is not None and committed.sequence >= load_id.sequence

    def replace(
        self, df: DataFrame, day: Column | None = None, loads: Iterable[LoadId] = ()
    ) -> None:
        """Overwrite the whole table with ``df``."""
        self._write(df, day, loads, keeps=lambda folder: False)

    def replace_days(
        self,
        df: DataFrame,
        day: Column,
        days: Collection[date],
        loads: Iterable[LoadId] = (),
    ) -> None:
        """Overwrite the partitions for ``days`` with ``df``, leaving the files of other partitions untouched."""
        self._write(
            df,
            day,
            loads,
            keeps=lambda folder: _parse_partition_date(folder) not in days,
        )

    def append(
        self, df: DataFrame, day: Column | None = None, loads: Iterable[LoadId] = ()
    ) -> None:
        """Append ``df`` to the table."""
        self._write(df, day, loads, keeps=lambda folder: True)

    def compact(self) -> int:
        """Compact data fragmented by appends into a single directory, or one per day for a partitioned table.

        Rows, load IDs and owner are preserved, so a stream can resume. Returns the number of directories replaced.
        """
        manifest = self.manifest()
        folders_per_day = Counter(map(_parse_partition_date, manifest["folders"]))
        fragmented = {
            name
            for name in manifest["folders"]
            if folders_per_day[_parse_partition_date(name)] > 1
        }
        if fragmented:
            df = self._load(manifest, sorted(fragmented))
            day = None
            if None in folders_per_day:
                df = df.hint("rebalance")
            else:
                day = regexp_extract(
                    "_metadata.file_path", r"(\d{4}-\d\d-\d\d)/[^/]*$", 1
                )
            self._write(
                df,
                day,
                (),
                keeps=lambda folder: folder not in fragmented,
                owner=manifest["owner"],
            )
        return len(fragmented)

    def superseded_folders(self) -> list[str]:
        """List directories from earlier or uncommitted writes that the latest manifest does not reference."""
        referenced = {folder.split("/")[1] for folder in self._current()["folders"]}
        all_folders = files.names_in(self.spark, f"{self.path}/data")
        return [
            f"{self.path}/data/{name}" for name in all_folders if name not in referenced
        ]

    def _current(self) -> dict[str, Any]:
        try:
            return self.manifest()
        except FileNotFoundError:
            return {"folders": [], "loads": {}}

    def _load(self, manifest: dict[str, Any], folders: Iterable[str]) -> DataFrame:
        reader = self.spark.read.format(self.format).schema(manifest["schema"])
        return reader.options(**_READ_OPTIONS[self.format]).load(
            [f"{self.path}/{name}" for name in folders]
        )

    def _write(
        self,
        df: DataFrame,
        day: Column | None,
        loads: Iterable[LoadId],
        keeps: Callable[[str], bool],
        owner: str = "",
    ) -> None:
        load_markers = {source: marker for source, *marker in loads}
        owner = owner or next(
            (source for source in load_markers if source.startswith(STREAM_PREFIX)),
            _BATCH_SOURCE,
        )
        if (current_owner := self._current().get("owner", owner)) != owner:
            raise ValueError(
                f"{self.path} belongs to {current_owner}; give {owner} another store."
            )

        folder = self.fresh_folder()
        # Rebalance by day so the file count scales with partition size, not task count. Spark splits skewed days.
        output_df = (
            df if day is None else df.withColumn("day", day).hint("rebalance", "day")
        )
        writer = output_df.write if day is None else output_df.write.partitionBy("day")
        writer.format(self.format).options(**_WRITE_OPTIONS[self.format]).save(
            f"{self.path}/{folder}"
        )
        new_folders = [folder]
        if day is not None:
            names = files.names_in(self.spark, f"{self.path}/{folder}")
            new_folders = [
                f"{folder}/{name}"
                for name in names
                if name.startswith(_DAY_PARTITION_PREFIX)
            ]
        with _commit_lock:
            current = self._current()
            folders = [*filter(keeps, current["folders"]), *new_folders]
            all_markers = current["loads"] | load_markers
            self.commit(
                {
                    "folders": folders,
                    "loads": all_markers,
                    "owner": owner,
                    "schema": df.schema.toDDL(),
                }
            )


def _parse_partition_date(folder: str) -> date | None:
    _, prefix, day = folder.rpartition(_DAY_PARTITION_PREFIX)
    return date.fromisoformat(day) if prefix else None


@dataclass(frozen=True)
class Store:
    """An output directory shared by a set of jobs. Set ``models_root`` to share models across stores."""

    spark: SparkSession
    root: str
    models_root: str | None = None

    def table(self, name: str) -> Table:
        """Return a Parquet table for use by downstream jobs."""
        return Table(self.spark, f"{self.root}/tables/{name}")

    def report(self, name: str) -> Table:
        """Return a human-readable report table, stored as CSV with a header."""
        return Table(self.spark, f"{self.root}/reports/{name}", "csv")

    def replace_reports(self, reports: Mapping[str, DataFrame]) -> None:
        """Overwrite several reports concurrently, since a single small write leaves most of the cluster idle."""
        run_concurrently(
            self.spark,
            *(partial(self.report(name).replace, df) for name, df in reports.items()),
        )

    def models(self, name: str) -> VersionedDirectory:
        """Return the versioned directory for a set of click models and their feature state."""
        return VersionedDirectory(
            self.spark, f"{self.models_root or self.root}/models/{name}"
        )

    def progress(self, name: str) -> VersionedDirectory:
        """Return the versioned directory that tracks a pipeline's progress."""
        return VersionedDirectory(self.spark, f"{self.root}/progress/{name}")
