"""A day-partitioned Parquet table with compaction for the small files appended by ingestion.

Compaction never modifies ingested files. It writes each day's compacted files to a hidden
directory, then commits a versioned manifest listing the files they replace. Compaction is therefore
atomic per day, a failed run exposes no partial data, and files ingested concurrently stay active.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from logwarden import files
from logwarden.functions.frames import empty

DAY_COLUMN = "arrival_day"

_COMPACTED_DIR = "_compacted"


@dataclass(frozen=True)
class DayFiles:
    """A snapshot of one day partition's files, with paths relative to the table root.

    ``merged`` (compacted) and ``loaded`` (ingested) map active files to their sizes. ``replaced``
    lists the ingested files superseded by compaction.
    """

    day: str
    version: int
    merged: Mapping[str, int]
    loaded: Mapping[str, int]
    replaced: Sequence[str]

    @property
    def in_use(self) -> dict[str, int]:
        """The partition's active data files and their sizes."""
        return {**self.merged, **self.loaded}


class LoadedTable:
    """A table at ``path`` partitioned by ``arrival_day``. Compactions must not run concurrently."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = str(path).rstrip("/")
        self._schema = schema

    @property
    def was_compacted(self) -> bool:
        """Whether the table has compaction output that a plain Parquet read would miss."""
        return files.exists(self._spark, f"{self._path}/{_COMPACTED_DIR}")

    def days(self) -> list[DayFiles]:
        """List the current files of each day partition."""
        roots = self._path, f"{self._path}/{_COMPACTED_DIR}"
        days = {
            day
            for root in roots
            for day in files.list_partition_values(self._spark, root, DAY_COLUMN)
        }
        return [self._files_of(day) for day in sorted(days)]

    def read(self, days: Sequence[DayFiles] | None = None) -> DataFrame:
        """Read the active files of ``days`` (all by default), adding the partition column."""
        days = self.days() if days is None else days
        paths = [f"{self._path}/{name}" for day in days for name in day.in_use]
        if not paths:
            return empty(self._spark, f"{self._schema}, {DAY_COLUMN} date")
        day = regexp_extract("_metadata.file_path", rf"{DAY_COLUMN}=([^/]+)/[^/]+$", 1)
        df = self._spark.read.schema(self._schema).parquet(*paths)
        return df.withColumn(DAY_COLUMN, day.try_cast("date"))

    def replace(self, days: Sequence[DayFiles], df: DataFrame) -> None:
        """Supersede the files of ``days`` with ``df``. Each task writes one file per day."""
        folder = files.NewFolder(self._spark, f"{self._path}/{_COMPACTED_DIR}", "data")
        df.write.mode("append").partitionBy(DAY_COLUMN).parquet(folder.path)
        for day in days:
            manifest = {
                "folder": folder.name,
                "replaced": sorted({*day.replaced, *day.loaded}),
            }
            self._records(day.day).write(day.version + 1, manifest)

    def superseded_files(self) -> list[str]:
        """List the ingested files superseded by compaction, which the table owner can delete."""
        return [f"{self._path}/{name}" for day in self.days() for name in day.replaced]

    def _files_of(self, day: str) -> DayFiles:
        journal = self._records(day)
        ingested = self._sizes(f"{DAY_COLUMN}={day}")
        if (version := journal.latest()) < 0:
            return DayFiles(day, version, {}, ingested, [])
        manifest = journal.read(version)
        replaced = [
            name
            for name in manifest["replaced"]
            if ingested.pop(name, None) is not None
        ]
        compacted = self._sizes(
            f"{_COMPACTED_DIR}/{manifest['folder']}/{DAY_COLUMN}={day}"
        )
        return DayFiles(day, version, compacted, ingested, replaced)

    def _sizes(self, folder: str) -> dict[str, int]:
        sizes = files.get_data_file_sizes(self._spark, f"{self._path}/{folder}")
        return {f"{folder}/{name}": size for name, size in sizes.items()}

    def _records(self, day: str) -> files.Journal:
        return files.Journal(
            self._spark, f"{self._path}/{_COMPACTED_DIR}/{DAY_COLUMN}={day}"
        )
