"""State snapshots for resuming each group's runs of consecutive failures from any time.

Time is divided into ten-second steps. When a run stays open across a step boundary, its latest
failure is stored with the run length and ``until``, the time of the group's next login. A group's
state at the start of any step is therefore at most one row, regardless of run length. New logins,
whether on time or late, only require their own groups' stored logins from their own step onward.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from logwarden.functions.frames import union_by_name
from logwarden.functions.times import MIN_TIME, MAX_TIME, SECOND, floor_to
from logwarden.operators.joins import skew_join
from logwarden.operators.runs import FOREVER, FailRuns
from logwarden.scratch import materialize_with_metrics
from logwarden.sinks.keyed_table import KeyedTable, hash_buckets, hour_slots

STEP = 10 * SECOND


@dataclass(frozen=True)
class Revision:
    """Groups to recompute, each from its own ``since`` time; ``first`` is the earliest of these.

    If ``starts`` is None, all groups are computed in full, as for a job's first batch of logins.
    """

    keys: Sequence[str]
    starts: DataFrame | None = None
    first: int = MIN_TIME

    @classmethod
    def of(cls, keys: Sequence[str], *affected_dfs: DataFrame) -> "Revision":
        """Build a revision that starts each group at the step of its earliest ``event_time``."""
        events = union_by_name(*[df.select(*keys, "event_time") for df in affected_dfs])
        starts, metrics = materialize_with_metrics(
            events.groupBy(*keys).agg(
                floor_to(F.min("event_time"), STEP).alias("since")
            ),
            first=coalesce(F.min("since"), lit(MAX_TIME)),
        )
        return cls(keys, starts, metrics["first"])

    def keep(self, df: DataFrame, time_col: str) -> DataFrame:
        """Filter ``df`` to these groups' rows with ``time_col`` at or after the group's start."""
        if self.starts is None:
            return df
        filtered = skew_join(df, self.starts, self.keys).filter(f"{time_col} >= since")
        return filtered.select(*df.columns)

    def read(
        self, table: KeyedTable, time_col: str, end_time: int = FOREVER
    ) -> DataFrame:
        """Read ``table`` up to ``end_time``, filtered by :meth:`keep`."""
        return table.during(
            (self.first, end_time),
            time=time_col,
            keep=lambda df: self.keep(df, time_col),
        )


class RunHistory:
    """A job's ``run_states`` table. ``schema`` describes its :class:`FailRuns` segments."""

    def __init__(
        self, spark: SparkSession, folder: str, keys: Sequence[str], schema: str
    ):
        is_open = col("until") == FOREVER
        self._table = KeyedTable(
            spark,
            f"{folder}/run_states",
            f"{schema}, until bigint",
            [*keys, "until"],
            when(is_open, -1 - hash_buckets(keys[-1])).otherwise(hour_slots("until")),
            times=["until"],
        )

    def follow(
        self, revision: Revision, runs: FailRuns, *conditions: Column
    ) -> tuple[list[DataFrame], Callable[[], None]]:
        """Resume the revision's groups from their stored state.

        ``runs`` must contain all logins from each group's start time. Returns one DataFrame of
        matching annotated logins per condition, and a callback that upserts the new states.
        """
        old_states = revision.read(self._table, "until")
        if revision.starts is not None:
            initial_states = skew_join(
                old_states, revision.starts, revision.keys
            ).filter("event_time < since")
            runs = runs.resuming(initial_states.select(*runs.pieces.columns))
        spans_steps = col("in_run") & (floor_to("until", STEP) > col("event_time"))
        flags = {
            f"use_{i}": condition
            for i, condition in enumerate([spans_steps, *conditions])
        }
        annotated = runs.marked(reduce(or_, flags.values()), reused=True, **flags)
        new_states, *matched_dfs = [
            annotated.filter(name).drop(*flags) for name in flags
        ]
        changes = self._table.differences(old_states, new_states)
        return matched_dfs, lambda: self._table.upsert(changes)
