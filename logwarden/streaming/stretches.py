"""Pruning table reads to the keys and time ranges affected by a micro-batch."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode

from logwarden.functions.times import TimeRange, floor_to
from logwarden.sinks.keyed_table import KeyedTable, hour_slots


def collect_time_spans(df: DataFrame, time_col: str) -> list[TimeRange]:
    """Collect the min and max of ``time_col`` per hour slot, which bounds the result size."""
    slot_bounds = df.groupBy(hour_slots(time_col)).agg(F.min(time_col), F.max(time_col))
    return [(min_time, max_time) for _, min_time, max_time in slot_bounds.collect()]


@dataclass(frozen=True)
class AffectedPeriods:
    """The aligned periods of length ``width`` that contain ``rows``, per group of ``keys``.

    In both methods, ``before`` and ``after`` are the numbers of adjacent periods to include.
    """

    rows: DataFrame
    keys: Sequence[str]
    time: str
    width: int

    def read(self, table: KeyedTable, before: int = 0, after: int = 0) -> DataFrame:
        """Read the rows of ``table`` in these periods, skipping files for other time ranges."""
        if table.is_blank:
            return table.read()
        spans = [
            (min_time - (before + 1) * self.width, max_time + (after + 1) * self.width)
            for min_time, max_time in self._spans
        ]
        return table.during(
            *spans, keep=lambda df: self.keep(df, table.times[0], before, after)
        )

    def keep(
        self, df: DataFrame, time_col: str, before: int = 0, after: int = 0
    ) -> DataFrame:
        """Filter ``df`` to the rows whose key and ``time_col`` match one of these periods."""
        start = floor_to(self.time, self.width)
        starts = array(
            *[start + offset * self.width for offset in range(-before, after + 1)]
        )
        periods = self.rows.select(
            *self.keys, explode(starts).alias("_period")
        ).distinct()
        with_period = df.withColumn("_period", floor_to(time_col, self.width))
        return with_period.join(periods, [*self.keys, "_period"], "left_semi").select(
            *df.columns
        )

    @cached_property
    def _spans(self) -> list[TimeRange]:
        return collect_time_spans(self.rows, self.time)
