"""Skew-tolerant window functions that avoid sorting a large group in a single task.

``Window.partitionBy(user)`` sends all of a user's rows to one task, and an account under attack can
make up a third of the log. A timeline samples the data first and range-partitions every large group
into slices of roughly equal size. Each slice is an ordinary window partition, prefixed with a few
*context* rows that represent everything before it, so the result is exact for any choice of
boundaries. If no group is large, the plan is a plain window.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    expr,
    get,
    lit,
    try_element_at,
    when,
)

from logwarden import settings
from logwarden.functions.frames import literal_array, union_by_name
from logwarden.schemas import ROW_IDENTITY
from logwarden.scratch import materialize

MAX_SLICES = 16_384
_SLICES_PER_PARTITION = 8
_SAMPLES_PER_SLICE = 32
_SPANS_PER_BOUND = 16

SLICE = "_slice"
_GROUP = "_group"
_LANE = "_lane"
_IS_OWN_ROW = "_own"

WindowTransform = Callable[[DataFrame, WindowSpec], DataFrame]
AggregateSpec = tuple[Callable[[str], Column], Column]


class SortKey(NamedTuple):
    """A row's sort position: its group hash, its two order values, and a tie-breaking hash."""

    group: int
    major: int
    minor: int
    lot: int


_SORT_KEY_TYPE = "struct<group bigint, major bigint, minor bigint, lot bigint>"


def so_far(window: WindowSpec) -> WindowSpec:
    """Return the window frame from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows preceding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Timeline:
    """A plan for windows partitioned by ``keys`` and sorted by ``order``, two non-null BIGINT columns.

    ``large`` holds a sorted sample of each large group. A timeline works on any DataFrame with its
    key and order columns; using one planned for other data affects performance, not correctness.
    """

    keys: tuple[str, ...]
    order: tuple[str, str]
    large: tuple[tuple[SortKey, ...], ...] = ()

    @classmethod
    def plan(
        cls, df: DataFrame, keys: Sequence[str], order: tuple[str, str]
    ) -> "Timeline":
        """Find the groups that would fill at least two slices, using a sample of bounded size.

        Rows are sampled by a hash of their identity columns. Catalyst pushes that filter down to the
        scan, so only sampled rows are parsed or joined.
        """
        num_partitions = settings.SHUFFLE_PARTITIONS.of(df.sparkSession)
        num_buckets = _SAMPLES_PER_SLICE * min(
            MAX_SLICES, _SLICES_PER_PARTITION * num_partitions
        )
        fraction = min(
            1.0, _SAMPLES_PER_SLICE / settings.MIN_SLICE_ROWS.of(df.sparkSession)
        )
        normalized_hash = (
            f"xxhash64({_identity_columns(df, keys, order)}, 1) / pow(2, 64) + 0.5"
        )
        # Cap the sample size by hashing into a fixed number of buckets and keeping one row of each.
        sample = (
            df.filter(f"{normalized_hash} <= {fraction}D")
            .selectExpr(f"{_place(df, _group_hash(keys), keys, order)} AS place")
            .groupBy(expr(f"pmod(hash(place), {num_buckets})"))
            .agg(expr("min_by(place, xxhash64(place)) AS place"))
            .collect()
        )
        sort_keys = sorted(SortKey(*row.place) for row in sample)
        min_samples = 2 * _SAMPLES_PER_SLICE if keys else 2
        groups = [
            tuple(members)
            for _, members in groupby(sort_keys, key=lambda sort_key: sort_key.group)
        ]
        return cls(
            tuple(keys),
            order,
            tuple(group for group in groups if len(group) >= min_samples),
        )

    @classmethod
    def look_back(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: tuple[str, str],
        max_lag: int,
        transform: WindowTransform,
    ) -> DataFrame:
        """Apply window functions that look at most ``max_lag`` rows back, in one pass over ``df``.

        Sampled rows are actual input rows, so the range starting ``max_lag`` samples before a slice
        boundary provides enough context. Rows in that overlap are sent to both slices.
        """
        timeline = cls.plan(df, keys, order)
        bounds = [
            sample[index - offset]
            for sample in timeline.large
            for index in _split_indexes(sample, max_lag)
            for offset in (max_lag, 0)
        ]
        if not bounds:
            return timeline._walk_whole(df, transform)
        own_row_flags = expr(f"IF({SLICE} % 2 = 1, array(true, false), array(true))")
        replicated_df = (
            timeline._count_passed(df, bounds)
            .withColumn(_IS_OWN_ROW, explode(own_row_flags))
            .withColumn(SLICE, expr(f"{SLICE} DIV 2 + IF({_IS_OWN_ROW}, 0, 1)"))
        )
        return timeline._walk_with_context(replicated_df, transform)

    def running(
        self, df: DataFrame, *, inclusive: bool = True, **aggs: AggregateSpec
    ) -> DataFrame:
        """Add running aggregates, each given as ``name=(F.sum | F.min | F.max, value)``.

        Each slice gets one context row holding the aggregates of all preceding slices.
        """

        def accumulate(
            input_df: DataFrame, window: WindowSpec, include_current: bool = inclusive
        ) -> DataFrame:
            frame = so_far(window) if include_current else before(window)
            return input_df.withColumns(
                {name: agg_fn(name).over(frame) for name, (agg_fn, _) in aggs.items()}
            )

        values_df = df.withColumns({name: value for name, (_, value) in aggs.items()})
        if not self.large:
            return self._walk_whole(values_df, accumulate)
        sliced_df = self._count_passed(values_df, self._cuts())
        subtotals = (
            sliced_df.filter(self._is_large())
            .groupBy(_GROUP, *self.keys, SLICE)
            .agg(*[agg_fn(name).alias(name) for name, (agg_fn, _) in aggs.items()])
        )
        cross_slice_window = Window.partitionBy(_GROUP, *self.keys).orderBy(SLICE)
        context_df = accumulate(subtotals, cross_slice_window, include_current=False)
        combined_df = union_by_name(
            sliced_df.withColumn(_IS_OWN_ROW, lit(True)), context_df
        )
        return self._walk_with_context(combined_df, accumulate)

    def per_slice(self, df: DataFrame, transform: WindowTransform) -> DataFrame:
        """Apply window functions to each slice independently; the caller must handle the boundaries.

        The :data:`SLICE` column increases in sort order within a large group and is null elsewhere.
        """
        if not self.large:
            return self._walk_whole(
                df.withColumn(SLICE, lit(None).cast("int")), transform
            )
        return self._walk_slices(self._count_passed(df, self._cuts()), transform)

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by the keys if no group is large, so that later steps share one shuffle."""
        return df.repartition(*self.keys) if self.keys and not self.large else df

    def pin(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive ``df`` if there are large groups, since it is then read twice."""
        return materialize(df) if self.large else df

    def _is_large(self) -> Column:
        group_hashes = ", ".join(f"{sample[0].group}L" for sample in self.large)
        return expr(f"{_GROUP} IN ({group_hashes})")

    def _cuts(self) -> list[SortKey]:
        return [
            sample[index] for sample in self.large for index in _split_indexes(sample)
        ]

    def _walk_whole(self, df: DataFrame, transform: WindowTransform) -> DataFrame:
        partitioned_df = self.gather(df).selectExpr(
            "*", f"{_group_hash(self.keys)} AS {_LANE}"
        )
        return transform(partitioned_df, self._window()).drop(_LANE)

    def _walk_slices(
        self, df: DataFrame, transform: WindowTransform, *tie_breakers: str
    ) -> DataFrame:
        # Hashes do not compress, so recompute the partition hash after the shuffle.
        partition_hash = expr(f"{_group_hash(self.keys)} ^ coalesce({SLICE}, 0)")
        partitioned_df = df.repartition(partition_hash).withColumn(
            _LANE, partition_hash
        )
        return transform(partitioned_df, self._window(*tie_breakers)).drop(
            _GROUP, _LANE
        )

    def _walk_with_context(
        self, df: DataFrame, transform: WindowTransform
    ) -> DataFrame:
        return (
            self._walk_slices(df, transform, _IS_OWN_ROW)
            .filter(_IS_OWN_ROW)
            .drop(SLICE, _IS_OWN_ROW)
        )

    def _window(self, *tie_breakers: str) -> WindowSpec:
        """Return the ordered window over each slice.

        ``_LANE``, a hash of group and slice, comes first as Spark sorts fastest on a numeric prefix.
        """
        return Window.partitionBy(_LANE, *self.keys).orderBy(*self.order, *tie_breakers)

    def _count_passed(self, df: DataFrame, bounds: Sequence[SortKey]) -> DataFrame:
        """Assign each row of a large group a slice index: the number of ``bounds`` at or before it.

        A binary search covers the range left by :meth:`_head_start`. It is unrolled into one
        projection per step, because a lambda would break code generation.
        """
        bounds_array = literal_array(
            [bound._asdict() for bound in bounds], _SORT_KEY_TYPE
        )
        sort_key = expr(_place(df, _GROUP, self.keys, self.order)).cast(_SORT_KEY_TYPE)
        start_index, search_width = self._head_start(bounds)
        is_large = self._is_large()
        slice_index = col(SLICE)
        df = df.withColumn(_GROUP, expr(_group_hash(self.keys))).withColumns(
            {"_place": when(is_large, sort_key), SLICE: when(is_large, start_index)}
        )
        for power in reversed(range(search_width.bit_length())):
            probe_index = slice_index + 2**power
            at_or_after_bound = col("_place") >= try_element_at(
                bounds_array, probe_index
            )
            df = df.withColumn(
                SLICE, when(at_or_after_bound, probe_index).otherwise(slice_index)
            )
        return df.drop("_place")

    def _head_start(self, bounds: Sequence[SortKey]) -> tuple[Column, int]:
        """Return each row's minimum slice index and the maximum number of ``bounds`` left to search.

        Each group's ``order[0]`` range is divided into equal-width buckets, and a lookup table holds
        the number of bounds before each bucket.
        """
        group_indexes = {
            sample[0].group: index for index, sample in enumerate(self.large)
        }
        num_buckets = _SPANS_PER_BOUND * len(bounds) // len(group_indexes) + 1
        first = min(bound.major for bound in bounds)
        last = max(bound.major for bound in bounds)
        width = (last - first) // num_buckets + 1
        bound_buckets = [
            group_indexes[bound.group] * num_buckets + (bound.major - first) // width
            for bound in bounds
        ]
        offsets = [
            bisect_left(bound_buckets, bucket)
            for bucket in range(len(group_indexes) * num_buckets)
        ]
        group_index = (
            array_position(literal_array(list(group_indexes), "bigint"), col(_GROUP))
            - 1
        )
        bucket = expr(
            f"(least(greatest({self.order[0]}, {first}), {last}) - {first}) DIV {width}"
        )
        start_index = get(
            literal_array(offsets, "int"),
            (group_index * num_buckets + bucket).cast("int"),
        )
        return start_index, max(Counter(bound_buckets).values())


def _group_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})" if keys else "0L"


def _identity_columns(
    df: DataFrame, keys: Sequence[str], order: tuple[str, str]
) -> str:
    """Return a comma-separated list of the columns that best identify a row."""
    return ", ".join(
        [name for name in ROW_IDENTITY if name in df.columns] or [*keys, *order]
    )


def _place(
    df: DataFrame, group_expr: str, keys: Sequence[str], order: tuple[str, str]
) -> str:
    values = (group_expr, *order, f"xxhash64({_identity_columns(df, keys, order)})")
    fields = [f"{value} AS {name}" for value, name in zip(values, SortKey._fields)]
    return f"struct({', '.join(fields)})"


def _split_indexes(sample: Sequence[SortKey], min_rows: int = 1) -> list[int]:
    """Return the indexes that split a group's sample evenly into parts of at least ``min_rows``."""
    num_parts = min(max(2, len(sample) // _SAMPLES_PER_SLICE), len(sample) // min_rows)
    return [len(sample) * part // num_parts for part in range(1, num_parts)]
