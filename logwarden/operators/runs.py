"""Detect runs of consecutive failed logins.

A run is a sequence of consecutive logins in a group with status ``fail``; any other login ends it.
Runs are unbounded in duration and length, so they are tracked with running aggregates and never
collected.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    first,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from logwarden.functions.fields import FAIL, has_status
from logwarden.operators.sequences import EVENT_ORDER
from logwarden.operators.timeline import SLICE, Timeline, so_far
from logwarden.scratch import materialize

# Sentinel ``until`` value for the last login in a group.
FOREVER = 2**63 - 1

# Matches rows whose run annotations may depend on another slice.
_AT_SLICE_BOUNDARY = f"{SLICE} IS NOT NULL AND (_leading OR until = {FOREVER})"


@dataclass(frozen=True)
class FailRuns:
    """Runs of consecutive failures in a DataFrame of logins.

    Each login starts as a partial run made of its ``kept`` columns and a ``run`` struct. The struct
    mostly duplicates the login's own columns, so it is built only after the shuffle.
    """

    timeline: Timeline
    logins: DataFrame
    kept: Sequence[str]
    run: Column

    @classmethod
    def of(
        cls,
        logins: DataFrame,
        keys: Sequence[str],
        note: Mapping[str, Column] | None = None,
        keep: Sequence[str] = (),
        order: tuple[str, str] = EVENT_ORDER,
    ) -> "FailRuns":
        """Build runs grouped by ``keys``; ``note`` gives values to capture from a run's first login."""
        run_fields = [value.alias(name) for name, value in (note or {}).items()]
        run = struct(col("event_time").alias("first_fail_time"), *run_fields)
        return cls(
            Timeline.plan(logins, keys, order),
            logins.withColumn("fails", has_status(FAIL).cast("bigint")),
            list(dict.fromkeys([*keys, *order, "event_time", *keep, "fails"])),
            when(col("fails") > 0, run),
        )

    @property
    def pieces(self) -> DataFrame:
        """One partial run per login: a run of length one for a failure, otherwise a null ``run``."""
        return self.logins.select(*self.kept, self.run.alias("run"))

    def resuming(self, open_runs: DataFrame) -> "FailRuns":
        """Resume open runs, each given by the ``pieces`` columns of its last annotated login."""
        return replace(self, logins=self.pieces.unionByName(open_runs), run=col("run"))

    def marked(
        self, wanted: Column, *, reused: bool = False, **flags: Column
    ) -> DataFrame:
        """Annotate logins with the following columns and return those matching ``wanted``:

        * ``in_run``, ``opens_run``, ``ends_run``: whether the login is a failure, the first failure
          of a run, or the login that ends one;
        * ``run``: the run's ``first_fail_time`` and captured ``note`` values;
        * ``fails``: the run's length up to this login;
        * ``until``: the ``order[0]`` value of the group's next login, or :data:`FOREVER`;
        * ``leftovers_until``: if runs capture a ``deadline``, an upper bound on it for earlier runs.

        Set ``reused`` to materialize a result that is read more than once. ``flags`` are extra
        predicates added as boolean columns; filtering on one skips the other materialized logins.
        """
        df = self.timeline.per_slice(self.logins, self._mark)
        flags = {name: flag.eqNullSafe(True) for name, flag in flags.items()}
        if not self.timeline.large:
            df = df.filter(wanted).withColumns(flags).drop(SLICE, "_leading", "_start")
            return materialize(df, split_by=list(flags)) if reused else df
        # Boundary rows may match any flag once slices are merged, so set all their flags for now.
        at_boundary = expr(_AT_SLICE_BOUNDARY)
        provisional_flags = {name: flag | at_boundary for name, flag in flags.items()}
        final_flags = {name: col(name) & flag for name, flag in flags.items()}
        # ``leftovers_until`` is always FOREVER within a slice, so it need not be materialized.
        df = (
            df.filter(wanted | at_boundary)
            .withColumns(provisional_flags)
            .drop("leftovers_until")
        )
        df = materialize(df, split_by=list(flags)).withColumn(
            "leftovers_until", lit(FOREVER)
        )
        merged_df = self._stitch(df, reused).withColumns(final_flags)
        return merged_df.filter(wanted).drop(SLICE, "_leading", "_start")

    def _mark(self, logins: DataFrame, window: WindowSpec) -> DataFrame:
        """Annotate a slice in isolation. ``_leading`` flags rows preceded only by failures."""
        unused_cols = set(self.logins.columns) - {*self.kept, "run"}
        partial_runs = logins.withColumn("run", self.run).drop(*unused_cols)
        order_col = self.timeline.order[0]
        has_deadline = "deadline" in partial_runs.schema["run"].dataType.names
        deadline = col("run.deadline") if has_deadline else lit(None).cast("bigint")
        running_window = so_far(window)
        is_break = expr("IF(fails = 0, 1, 0)")
        df = partial_runs.withColumns(
            {
                **_run_counters(window),
                "until": lead(order_col, 1, FOREVER).over(window),
                "_start": first(order_col).over(running_window),
                "_leading": F.sum(is_break).over(running_window) == is_break,
                "leftovers_until": F.max(deadline).over(running_window),
            }
        )
        deadline_at_last_break = F.max(
            expr("IF(fails = 0, leftovers_until, NULL)")
        ).over(running_window)
        prior_deadline_bound = when(
            col(SLICE).isNull(), deadline_at_last_break
        ).otherwise(FOREVER)
        return _merge_partial_runs(
            df, window, continues="_after_fail", leftovers_until=prior_deadline_bound
        )

    def _stitch(self, df: DataFrame, reused: bool) -> DataFrame:
        """Correct the run annotations at slice boundaries.

        The last row of a slice summarizes it, so merging the last rows gives the run that is open at
        each boundary. With one row per slice, at most ``MAX_SLICES`` rows are broadcast.
        """
        keys = self.timeline.keys
        cross_slice_window = Window.partitionBy(*keys).orderBy(SLICE)
        df = df.withColumn(
            "_part", when(expr(_AT_SLICE_BOUNDARY), struct(*keys, SLICE))
        )
        last_rows = (
            df.filter(f"{SLICE} IS NOT NULL AND until = {FOREVER}")
            .withColumn("fails", expr("IF(in_run, fails, 0)"))
            .withColumns(_run_counters(cross_slice_window))
        )
        boundaries = _merge_partial_runs(
            last_rows, cross_slice_window, continues="_after_fail AND _leading"
        ).select(
            "_part",
            lag(expr("IF(in_run, struct(run, fails), NULL)"))
            .over(cross_slice_window)
            .alias("_open"),
            lead("_start").over(cross_slice_window).alias("_next_start"),
        )
        continues_run = "_leading AND _open IS NOT NULL"
        corrections = {
            "run": f"IF({continues_run}, _open.run, run)",
            "fails": f"fails + IF({continues_run}, _open.fails, 0)",
            "opens_run": f"opens_run AND NOT ({continues_run})",
            "ends_run": f"ends_run OR ({continues_run} AND NOT in_run)",
            "until": "least(until, _next_start)",
        }
        return (
            df.join(
                broadcast(materialize(boundaries) if reused else boundaries),
                "_part",
                "left",
            )
            .withColumns(
                {name: expr(sql_expr) for name, sql_expr in corrections.items()}
            )
            .drop("_part", "_open", "_next_start")
        )


def open_at(time: str) -> Column:
    """Return whether an annotated login is the latest failure of a run open at ``time`` (SQL)."""
    return expr(f"in_run AND event_time <= {time} AND {time} < until")


def _run_counters(window: WindowSpec) -> dict[str, Column]:
    return {
        "_total": F.sum("fails").over(so_far(window)),
        "_after_fail": lag("fails", 1, 0).over(window) > 0,
    }


def _merge_partial_runs(
    partial_runs: DataFrame, window: WindowSpec, continues: str, **extra_cols: Column
) -> DataFrame:
    """Replace each row's ``run`` and ``fails`` with those of the full run it belongs to or ends.

    Requires the :func:`_run_counters` columns. ``extra_cols`` are computed in the same pass.
    """

    def value_at_run_start(sql_expr: str) -> Column:
        start_value = expr(f"IF(opens_run, {sql_expr}, NULL)")
        return last(start_value, ignorenulls=True).over(so_far(window))

    flagged_df = partial_runs.withColumns(
        {
            "in_run": expr("fails > 0"),
            "opens_run": expr(f"fails > 0 AND NOT ({continues})"),
            "ends_run": expr("fails = 0 AND _after_fail"),
        }
    )
    return flagged_df.withColumns(
        {
            "run": value_at_run_start("run"),
            "fails": zeroifnull(col("_total") - value_at_run_start("_total - fails")),
            **extra_cols,
        }
    ).drop("_total", "_after_fail")
