"""Raise alerts for runs of failed logins at their deadlines.

The first failure in a run sets its deadline and failure limit. All functions here expect runs that
capture :func:`snapshot_rule_params`. An alert contains its group keys, the values captured by its
run, and ``fire_time, last_fail_time, n_fails``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, struct, when, xxhash64

from logwarden.functions.frames import explode_alternatives, union_by_name
from logwarden.functions.times import SECOND
from logwarden.operators.rules import unmerged
from logwarden.operators.runs import FailRuns, open_at
from logwarden.operators.timeline import Timeline
from logwarden.schemas import ROW_NO

# Alert message prefix; the run's failure count is appended.
ALERT_MESSAGE = "loginfail times:"


def snapshot_rule_params(
    *extra_cols: str, start: str = "event_time"
) -> dict[str, Column]:
    """Return the columns a run captures from its first login and rule, ignoring later updates."""
    return {
        "max_times": col("max_times"),
        "deadline": col(start) + col("duration_s") * SECOND,
        **{name: col(name) for name in extra_cols},
    }


def alert_message() -> Column:
    """Build the alert message from ``n_fails``."""
    return concat(lit(ALERT_MESSAGE), col("n_fails").cast("string"))


def is_over_limit(timeline: Timeline) -> Column:
    """Return whether a login's run exceeds its limit and a check can fire before the next login."""
    return expr(f"in_run AND fails > run.max_times AND {timeline.order[0]} < until")


def is_deadline_candidate() -> Column:
    """Return whether a marked login is its run's last before a deadline that can raise an alert.

    Either the run is still open and over the limit at the deadline, or it has ended and more logins
    arrive by the deadline.
    """
    return _should_alert_at_own_deadline() | expr("ends_run AND until <= run.deadline")


def own_deadline_alerts(
    runs: FailRuns, merged_from: DataFrame | None = None
) -> DataFrame:
    """Return one alert for each run that is still open and over the limit at its own deadline.

    If the runs use merged rules, each original rule in ``merged_from`` is evaluated with its own
    parameters. Such runs must also capture ``shortest_s``.
    """
    if merged_from is None:
        triggered = runs.marked(_should_alert_at_own_deadline())
    else:
        earliest_deadline = f"run.first_fail_time + run.shortest_s * {SECOND}"
        near_deadline = expr(
            f"{earliest_deadline} < until AND event_time <= run.deadline"
        )
        candidates = runs.marked(is_over_limit(runs.timeline) & near_deadline)
        run = col("run")
        for name, value in snapshot_rule_params(start="run.first_fail_time").items():
            run = run.withField(name, value)
        per_rule = unmerged(candidates, merged_from).withColumn("run", run)
        triggered = per_rule.filter(_should_alert_at_own_deadline())
    return triggered.selectExpr(
        *runs.timeline.keys,
        "run.*",
        "run.deadline AS fire_time",
        "event_time AS last_fail_time",
        "fails AS n_fails",
    )


def deadline_alerts(runs: FailRuns) -> DataFrame:
    """Check every deadline against the run that is open in its group at that time.

    A deadline stays active after its run ends, so it can trigger an alert for a later run. Equal
    deadlines within a group are deduplicated.
    """
    may_alert = is_over_limit(runs.timeline) & expr("event_time <= leftovers_until")
    return check_deadlines(
        runs.timeline, runs.marked(is_deadline_candidate() | may_alert)
    )


def check_deadlines(
    timeline: Timeline,
    logins: DataFrame,
    checks: DataFrame | None = None,
    *,
    own: bool = True,
) -> DataFrame:
    """Evaluate marked ``logins`` at their own deadlines (if ``own``) and at any extra ``checks``.

    ``checks`` has the group keys, ``fire_time`` and ``due``, the sort position after which the
    check applies. This is an as-of join: logins and checks are sorted together, and each check
    matches the latest login that satisfies :func:`is_over_limit`.
    """
    keys, null = timeline.keys, lit(None)

    def make_event(
        position: Column, tiebreak: int, state=null, fire_time=null
    ) -> dict[str, Column]:
        return {
            "_at": position,
            "_turn": expr(f"{tiebreak}L"),
            "state": state,
            "fire_time": fire_time,
        }

    state = when(is_over_limit(timeline), struct("until", "fails", "event_time", "run"))
    event_specs = [make_event(col(timeline.order[0]), 0, state=state)]
    if own:
        deadline = when(is_deadline_candidate(), col("run.deadline"))
        event_specs.append(make_event(deadline, 1, fire_time=deadline))
    events = logins.select(
        *keys,
        xxhash64(*timeline.order).alias(ROW_NO),
        explode_alternatives(*event_specs),
    )
    if checks is not None:
        check_cols = make_event(col("due"), 1, fire_time=col("fire_time"))
        events = union_by_name(
            events,
            checks.withColumns({**check_cols, ROW_NO: xxhash64(*checks.columns)}),
        )
    events = events.filter("state IS NOT NULL OR fire_time IS NOT NULL")
    # Deadlines sort after the logins that set them, so large groups need new partition boundaries.
    order = ("_at", "_turn")
    event_timeline = (
        Timeline.plan(events, keys, order) if timeline.large else Timeline(keys, order)
    )
    return (
        event_timeline.running(events, state=(F.max, col("state")))
        .filter("fire_time IS NOT NULL AND _at < state.until")
        .selectExpr(
            *keys,
            "state.run.*",
            "fire_time",
            "state.event_time AS last_fail_time",
            "state.fails AS n_fails",
        )
        .distinct()
    )


def _should_alert_at_own_deadline() -> Column:
    return open_at("run.deadline") & expr("fails > run.max_times")
