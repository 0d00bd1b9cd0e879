"""Batch evaluation of alert rules over the stored logins.

A rule groups logins by its key fields. The first failure of a run sets a deadline ``duration_s``
later. A run that is open at a deadline with more than ``max_times`` failures raises an alert.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from logwarden.functions.fields import FAIL, has_status
from logwarden.functions.frames import union_by_name
from logwarden.functions.times import MAX_TIME, SECOND, utc_date
from logwarden.operators.deadlines import (
    alert_message,
    check_deadlines,
    deadline_alerts,
    is_over_limit,
    own_deadline_alerts,
    snapshot_rule_params,
)
from logwarden.operators.intervals import rolling_counts
from logwarden.operators.lateness import LOGIN_WATERMARK_DELAY, with_high_watermark
from logwarden.operators.rules import (
    RULE_KEYS,
    change_rejection_reason,
    fan_out,
    fan_out_as_of_arrival,
    merge_rules_by_keys,
    build_rule_versions,
)
from logwarden.operators.runs import FailRuns
from logwarden.operators.timeline import Timeline
from logwarden.plans.rule_log import active_rules
from logwarden.scratch import materialize, resolve_output_folder, save_with_metrics
from logwarden.sinks.day_table import overwrite_table
from logwarden.sources.formats import parse_rules, filter_readable
from logwarden.sources.tables import Source, read_login_lines, read_history, read_table

log = logging.getLogger(__name__)

ALERT_COLUMNS = (
    *RULE_KEYS,
    "fire_time",
    "user_id",
    "first_fail_time",
    "last_fail_time",
    "n_fails",
)


def dynamic_rule_backfill(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Recompute all rule alerts, evaluating each login against the rules in effect on arrival.

    Overwrites and returns ``alerts``, which is partitioned by ``fire_day``. Rejected rule changes
    are written to ``invalid_changes``.
    """
    folder = resolve_output_folder(spark, output)
    changes = read_table(spark, source, "rule_changes")
    invalid = changes.withColumn("reason", change_rejection_reason()).filter(
        "reason IS NOT NULL"
    )
    _, metrics = save_with_metrics(
        invalid, f"{folder}/invalid_changes", count=count("*")
    )
    if metrics["count"]:
        log.warning(
            "%d invalid rule changes; see %s/invalid_changes", metrics["count"], folder
        )
    alerts = deadline_alerts(_runs_under_effective_rules(spark, source)).select(
        *ALERT_COLUMNS
    )
    alerts_with_day = alerts.withColumn("fire_day", utc_date("fire_time"))
    return overwrite_table(alerts_with_day, f"{folder}/alerts", "fire_day").drop(
        "fire_day"
    )


def rule_alerts_per_run(spark: SparkSession, source: Source) -> DataFrame:
    """Emit at most one alert per run, at its own deadline, using the rule version at its start."""
    alerts = own_deadline_alerts(
        _runs_under_effective_rules(spark, source, "version_id")
    )
    run_cols = ("first_fail_time", "version_id", "user_id", "last_fail_time", "n_fails")
    return alerts.select(*RULE_KEYS, *run_cols, "fire_time")


def rule_backtest_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest the active rules on all logins, flagging alerts from an earlier run's deadline."""
    alerts = deadline_alerts(runs_under_current_rules(spark, source))
    return alerts.selectExpr(*ALERT_COLUMNS, "deadline = fire_time AS own_deadline")


def rule_rolling_fail_peaks(spark: SparkSession, source: Source) -> DataFrame:
    """Apply active rules as rolling limits, which attackers cannot reset with a successful login."""
    failures = read_history(spark, source, "logins", "event_time").filter(
        has_status(FAIL)
    )
    keyed_failures = fan_out(failures, active_rules(spark, source))
    counts = rolling_counts(
        keyed_failures,
        [*RULE_KEYS, "max_times"],
        "event_time",
        col("duration_s") * SECOND,
    )
    return (
        counts.filter("rolling > max_times")
        .groupBy(*RULE_KEYS, "max_times")
        .agg(
            F.min("event_time").alias("first_breach_time"),
            F.max("rolling").alias("peak_count"),
            F.min(struct(-col("rolling"), "event_time"))["event_time"].alias(
                "peak_time"
            ),
            F.sum("n_rows").alias("n_breaching"),
        )
        .drop("max_times")
    )


def dynamic_rule_arrival_replay(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the rule job with record-at-a-time semantics to validate a migration.

    This differs from the streaming job in three ways:

    - Logins are processed in arrival order, regardless of lateness.
    - Rules with the same key names share one run, and each rule adds every failure to it. The
      lowest rule id determines the run's parameters.
    - A deadline is checked right after the first login whose event time is five seconds past it,
      or at the end of the log, so logins after the deadline can still affect the result.
    """
    logins = read_login_lines(spark, source)
    numbered_logins = materialize(
        with_high_watermark(logins, "event_time", position=(F.sum, lit(1))).selectExpr(
            *logins.columns,
            "coalesce(position, 0) AS position",
            "mark IS NULL OR event_time > mark AS raises_mark",
        )
    )
    versions = build_rule_versions(
        filter_readable(parse_rules(read_table(spark, source, "login_rule")))
    )
    keyed_logins = fan_out_as_of_arrival(numbered_logins, versions).selectExpr(
        "*", "bigint(rule_id) AS copy"
    )
    rule_params = snapshot_rule_params("user_id", "rule_id")
    runs = FailRuns.of(
        keyed_logins, ["group_key"], note=rule_params, order=("position", "copy")
    )
    run_events = runs.marked(
        col("opens_run") | is_over_limit(runs.timeline), reused=True
    )
    deadlines = run_events.filter("opens_run").selectExpr(
        "group_key", "position AS set_at", "run.deadline AS fire_time"
    )
    checks = runs.timeline.pin(_add_due_position(deadlines, numbered_logins))
    alerts = check_deadlines(runs.timeline, run_events, checks, own=False)
    return alerts.select(*ALERT_COLUMNS, alert_message().alias("msg"))


def runs_under_current_rules(
    spark: SparkSession, source: Source, *, merged: bool = False
) -> FailRuns:
    """Build failure runs from all stored logins for each active rule.

    With ``merged``, rules that share the same keys are merged first.
    """
    logins = read_history(spark, source, "logins", "event_time")
    rules = active_rules(spark, source)
    keyed_logins = fan_out(
        logins, merge_rules_by_keys(rules) if merged else rules, for_runs=True
    )
    extra_cols = ["user_id", "shortest_s"] if merged else ["user_id"]
    return FailRuns.of(keyed_logins, RULE_KEYS, note=snapshot_rule_params(*extra_cols))


def _runs_under_effective_rules(
    spark: SparkSession, source: Source, *extra_cols: str
) -> FailRuns:
    versions = build_rule_versions(read_table(spark, source, "rule_changes"))
    keyed_logins = fan_out_as_of_arrival(
        read_history(spark, source, "logins", "event_time"), versions
    )
    return FailRuns.of(
        keyed_logins, RULE_KEYS, note=snapshot_rule_params("user_id", *extra_cols)
    )


def _add_due_position(deadlines: DataFrame, numbered_logins: DataFrame) -> DataFrame:
    """Add ``due``, the first position from ``set_at`` where the watermark has reached ``fire_time``.

    In descending watermark order, the running minimum position is the first to reach each value.
    """
    watermark_advances = numbered_logins.filter("raises_mark").selectExpr(
        f"{LOGIN_WATERMARK_DELAY} - event_time AS depth", "0L AS turn", "position"
    )
    events = union_by_name(
        watermark_advances,
        deadlines.selectExpr("*", "-fire_time AS depth", "1 + set_at AS turn"),
    )
    with_min_position = Timeline.plan(events, (), ("depth", "turn")).running(
        events, position=(F.min, col("position"))
    )
    return with_min_position.filter("turn > 0").selectExpr(
        "group_key",
        "fire_time",
        f"greatest(set_at, coalesce(position, {MAX_TIME})) AS due",
    )
