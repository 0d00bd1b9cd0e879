"""A Parquet table supporting upserts and deletes, for clusters without a MERGE-capable format.

Data files are immutable. A writer adds a directory, then commits a versioned manifest listing the
directories in the table. Readers use the latest manifest, so commits are atomic. An upsert writes
only its own rows as a delta; once enough deltas accumulate, they are compacted into the affected
partitions. A writer deletes only directories it created, once no retained version references them.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from logwarden import files, settings
from logwarden.functions.frames import empty
from logwarden.functions.times import HOUR, TimeRange, in_time_ranges
from logwarden.scratch import save_with_metrics

# Tombstone column: true for change rows that delete their key.
DELETED = "_deleted"

# Hourly partitions wrap around after this many hours, which bounds the manifest size.
HOUR_SLOTS = 1024

# Filters a table's rows. Must give the same result for every version of a row.
RowFilter = Callable[[DataFrame], DataFrame]

# Commits a staged change.
Commit = Callable[[], None]

_PART = "part"


@dataclass(frozen=True)
class _Version:
    """A manifest: partition directories, ``unmerged`` deltas and the partitions they ``touch``.

    ``spans`` holds min/max statistics for each time column in each directory.
    """

    partitions: Mapping[str, str] = field(default_factory=dict)
    unmerged: Sequence[str] = ()
    touch: Sequence[str] = ()
    spans: Mapping[str, Mapping[str, TimeRange]] = field(default_factory=dict)
    marks: Mapping[str, int] = field(default_factory=dict)
    batch: int = -1

    @property
    def folders(self) -> list[str]:
        return [*self.partitions.values(), *self.unmerged]

    @property
    def untouched(self) -> dict[str, str]:
        return {
            part: path
            for part, path in self.partitions.items()
            if part not in self.touch
        }


def hash_buckets(key: str, num_buckets: int = 8) -> Column:
    """Return a hash partition expression, for tables whose key has no useful ordering."""
    return pmod(xxhash64(key), lit(num_buckets))


def hour_slots(time: str) -> Column:
    """Return an hourly partition expression, for tables whose updates cluster in time."""
    return expr(f"pmod({time} DIV {HOUR}, {HOUR_SLOTS})")


def _all(rows: DataFrame) -> DataFrame:
    return rows


class KeyedTable:
    """A single-writer table with primary key ``keys``; without keys it is append-only.

    ``times`` are epoch-ms columns used for data skipping. ``partition`` is an integer expression
    with bounded cardinality, defaulting to the hour slot of the first time column. Both must be the
    same for all versions of a row. A new row replaces the existing one, unless a ``combine``
    function is provided to merge them.

    A write may include a streaming ``batch_id``. Batches already applied are skipped, which makes
    micro-batch replays idempotent. A write may also set ``marks``, named integers in the manifest.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        partition: Column | None = None,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        times: Sequence[str] = (),
    ):
        self.spark = spark
        self.times = list(times)
        self._path = str(path).rstrip("/")
        self._schema = schema
        self._empty = empty(spark, schema)
        self._keys = list(keys)
        self._partition = hour_slots(times[0]) if partition is None else partition
        self._combine = combine
        self._versions = files.Journal(spark, f"{self._path}/_versions")
        self._known = -1, _Version()
        self._last_used: dict[files.NewFolder, int] = {}

    @property
    def is_blank(self) -> bool:
        """Whether the table has no data files."""
        return not self._newest().folders

    @property
    def marks(self) -> Mapping[str, int]:
        """The latest committed value of each named marker."""
        return self._newest().marks

    def has_applied(self, batch_id: int | None) -> bool:
        """Return whether this micro-batch has already been committed."""
        return batch_id is not None and batch_id <= self._newest().batch

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        return self._rows(self._newest())

    def during(
        self, *ranges: TimeRange, time: str | None = None, keep: RowFilter = _all
    ) -> DataFrame:
        """Read rows whose ``time`` column (by default the first) falls in any of ``ranges``.

        ``keep`` is an extra filter applied before row versions are merged, so before any shuffle.
        """
        version, time = self._newest(), time or self.times[0]

        def overlaps(folder: str) -> bool:
            min_time, max_time = version.spans[folder][time]
            return any(
                max(start, min_time) <= min(end, max_time) for start, end in ranges
            )

        partitions = {
            part: path for part, path in version.partitions.items() if overlaps(path)
        }
        unmerged = list(filter(overlaps, version.unmerged))
        pruned = replace(version, partitions=partitions, unmerged=unmerged)
        return self._rows(
            pruned, lambda rows: keep(rows.filter(in_time_ranges(time, ranges)))
        )

    def differences(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return the upserts and deletes that turn ``old_df`` into ``new_df``."""
        columns = self._empty.columns
        before_df = old_df.select(*self._keys, struct(*columns).alias("_old"))
        after_df = new_df.select(*self._keys, struct(*columns).alias("_new"))
        return (
            after_df.join(before_df, self._keys, "full")
            .filter("_old IS DISTINCT FROM _new")
            .selectExpr("coalesce(_new, _old) AS _row", f"_new IS NULL AS {DELETED}")
            .select("_row.*", DELETED)
        )

    def start_from(self, rows: DataFrame) -> "KeyedTable":
        """Initialize the table with ``rows`` if it has no committed version."""
        if self._versions.latest() < 0:
            self.rewrite(lambda _: rows)
        return self

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame], batch_id: int | None = None
    ) -> None:
        """Overwrite the table with the result of applying ``transform`` to its rows."""
        self._prepare(
            lambda old: self._with_rows(old, {}, transform(self._rows(old))),
            batch_id,
            {},
        )()

    def upsert(
        self,
        changes: DataFrame | None,
        delete: Column | None = None,
        batch_id: int | None = None,
        **marks: int,
    ) -> None:
        """Upsert ``changes``, if provided, which must have one row per key.

        Rows matching ``delete`` (by default the :data:`DELETED` column) delete their key instead.
        """
        self.stage(changes, delete, batch_id, **marks)()

    def stage(
        self,
        changes: DataFrame | None,
        delete: Column | None = None,
        batch_id: int | None = None,
        **marks: int,
    ) -> Commit:
        """Write the data files for an :meth:`upsert` and return a callback that commits it."""

        def apply_changes(old: _Version) -> _Version:
            if changes is None:
                return old
            is_deleted = col(DELETED) if DELETED in changes.columns else lit(False)
            new = self._with_unmerged(
                old, changes, is_deleted if delete is None else delete
            )
            if len(new.unmerged) <= settings.MAX_UNMERGED_UPSERTS.of(self.spark):
                return new
            return self._with_rows(new, new.untouched, self._merged(new))

        return self._prepare(apply_changes, batch_id, marks)

    def _rows(self, version: _Version, keep: RowFilter = _all) -> DataFrame:
        if not version.unmerged:
            return self._scan(version.folders, self._schema, keep)
        untouched_df = self._scan(version.untouched.values(), self._schema, keep)
        return untouched_df.unionByName(self._merged(version, keep))

    def _merged(self, version: _Version, keep: RowFilter = _all) -> DataFrame:
        """Return the current rows of the partitions affected by unmerged deltas."""
        base_dirs = [
            folder
            for part, folder in version.partitions.items()
            if part in version.touch
        ]
        base_df = self._scan(base_dirs, self._schema, keep)
        has_multiple_deltas = len(version.unmerged) > 1
        delta_df = self._scan(
            version.unmerged, f"{self._schema}, {DELETED} boolean, _turn int", keep
        )
        if self._combine or not self._keys:
            df = base_df.unionByName(delta_df.select(*base_df.columns))
            return (
                self._combine(df)
                if self._combine and (base_dirs or has_multiple_deltas)
                else df
            )
        unchanged_df = base_df.join(delta_df, self._keys, "left_anti")
        if has_multiple_deltas:
            row_num = row_number().over(
                Window.partitionBy(*self._keys).orderBy(desc("_turn"))
            )
            delta_df = delta_df.withColumn("_age", row_num).filter("_age = 1")
        return (
            delta_df.filter(f"NOT {DELETED}")
            .select(*base_df.columns)
            .unionByName(unchanged_df)
        )

    def _with_unmerged(
        self, old: _Version, changes: DataFrame, delete: Column
    ) -> _Version:
        typed_columns = [
            col(name).cast(data_type) for name, data_type in self._empty.dtypes
        ]
        sequence_num = lit(len(old.unmerged)).alias("_turn")
        folder = self._new_folder()
        _, metrics = save_with_metrics(
            changes.select(*typed_columns, delete.alias(DELETED), sequence_num),
            folder.path,
            parts=collect_set(self._partition),
            **{time: _time_range(time) for time in self.times},
        )
        if not metrics["parts"]:
            self._discard(folder)
            return old
        return replace(
            old,
            unmerged=[*old.unmerged, folder.name],
            touch=sorted({*old.touch, *map(str, metrics["parts"])}),
            spans={
                **old.spans,
                folder.name: {time: metrics[time] for time in self.times},
            },
        )

    def _with_rows(
        self, old: _Version, retained: Mapping[str, str], rows: DataFrame
    ) -> _Version:
        """Write ``rows`` to new partitions and return a version with those plus ``retained``."""
        folder = self._new_folder()
        partitioned_df = rows.to(self._empty.schema).withColumn(_PART, self._partition)
        sorted_df = partitioned_df.hint("rebalance", _PART).sortWithinPartitions(
            _PART, *self.times
        )
        sorted_df.write.mode("append").partitionBy(_PART).parquet(folder.path)
        parts = files.list_partition_values(self.spark, folder.path, _PART)
        written = {part: f"{folder.name}/{_PART}={part}" for part in parts}
        stats = {path: old.spans.get(path, {}) for path in retained.values()}
        if self.times and parts:
            grouped = self._scan(
                [folder.name], f"{self._schema}, {_PART} string"
            ).groupBy(_PART)
            for part, *ranges in grouped.agg(*map(_time_range, self.times)).collect():
                stats[written[part]] = dict(zip(self.times, ranges))
        return replace(
            old, partitions={**retained, **written}, unmerged=(), touch=(), spans=stats
        )

    def _scan(
        self, folders: Iterable[str], schema: str, keep: RowFilter = _all
    ) -> DataFrame:
        paths = [f"{self._path}/{folder}" for folder in folders]
        return (
            keep(self.spark.read.schema(schema).parquet(*paths))
            if paths
            else self._empty
        )

    def _new_folder(self) -> files.NewFolder:
        folder = files.NewFolder(self.spark, self._path, "data")
        self._last_used[folder] = -1
        return folder

    def _newest(self) -> _Version:
        if (version_id := self._versions.latest()) != self._known[0]:
            self._known = version_id, _Version(**self._versions.read(version_id))
        return self._known[1]

    def _prepare(
        self,
        update: Callable[[_Version], _Version],
        batch_id: int | None,
        marks: Mapping[str, int],
    ) -> Commit:
        new = old = self._newest()
        version_id = self._known[0] + 1
        if not self.has_applied(batch_id):
            last_batch_id = old.batch if batch_id is None else batch_id
            new = replace(
                update(old), batch=last_batch_id, marks={**old.marks, **marks}
            )

        def commit() -> None:
            if new != old:
                self._versions.write(version_id, asdict(new))
                self._discard_superseded(version_id, new.folders)

        return commit

    def _discard_superseded(self, version_id: int, folders: Iterable[str]) -> None:
        in_use = {folder.partition("/")[0] for folder in folders}
        min_retained_version = version_id - settings.RETAINED_VERSIONS.of(self.spark)
        for owned_folder, last_used in list(self._last_used.items()):
            if owned_folder.name in in_use:
                self._last_used[owned_folder] = version_id
            elif last_used < min_retained_version:
                self._discard(owned_folder)

    def _discard(self, folder: files.NewFolder) -> None:
        folder.discard()
        del self._last_used[folder]


def _time_range(time: str) -> Column:
    return array(F.min(time), F.max(time))
