"""Batch reports on failed logins: sequences, runs and failure rates."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    size,
    when,
)

from logwarden.functions.fields import FAIL, has_status
from logwarden.functions.frames import union_by_name
from logwarden.functions.times import HOUR, MINUTE, SECOND, floor_to, utc_date
from logwarden.operators.deadlines import own_deadline_alerts, snapshot_rule_params
from logwarden.operators.lateness import ARRIVAL_ORDER, with_arrival_time
from logwarden.operators.runs import FailRuns
from logwarden.operators.sequences import (
    EVENT_ORDER,
    CONSECUTIVE_FAILURES,
    SEQUENCE_SPAN,
    detect_consecutive_failures,
    match_sequence,
)
from logwarden.operators.timeline import Timeline
from logwarden.plans.ingest import quarantine_and_select
from logwarden.scratch import resolve_output_folder
from logwarden.sinks.day_table import ALL_DAYS, DayRange, overwrite_owned_days
from logwarden.sources.formats import LOGIN_COLUMNS, parse_logins
from logwarden.sources.tables import (
    Source,
    read_history,
    read_table,
    get_topic,
    read_user_logins,
)

ADDRESS_CONSECUTIVE_FAILS = 5

_MICROSECONDS_PER_MS = 1000


def login_fail_backfill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Recompute consecutive-failure warnings from the stored log, including late records.

    Overwrites the given ``days`` of ``warnings``, which is partitioned by the date of the third
    failure, and returns that table. Without explicit start and end dates, an existing partition is
    preserved if the log has only outlier records for that day. Malformed lines are written to
    ``quarantine``.
    """
    folder = resolve_output_folder(spark, output)
    parsed = parse_logins(read_table(spark, source, "login_log"))
    in_range = days.hold(col("event_time"), lead_in=SEQUENCE_SPAN)
    logins = quarantine_and_select(parsed, folder, in_range, *LOGIN_COLUMNS)
    warnings = (
        detect_consecutive_failures(logins)
        .filter(days.hold(col("last_fail_time")))
        .withColumn("event_day", utc_date("last_fail_time"))
    )
    owned_days = days.owned(
        logins, "event_time", get_topic(source, "login_log").has_arrivals
    )
    return overwrite_owned_days(warnings, f"{folder}/warnings", owned_days, "msg_id")


def fail_sequences_arrival_order(spark: SparkSession, source: Source) -> DataFrame:
    """Find three consecutive failures by broker order and timestamp, ignoring producer clocks."""
    matches = match_sequence(
        with_arrival_time(read_history(spark, source, "logins", "user_id")),
        ["user_id"],
        ARRIVAL_ORDER,
        [has_status(FAIL)] * CONSECUTIVE_FAILURES,
        SEQUENCE_SPAN * _MICROSECONDS_PER_MS,
    )
    return matches.selectExpr(
        "msg_id",
        "user_id",
        "arrived_at",
        "ip AS fail_ip",
        "event_time AS last_fail_time",
    )


def fail_sequences_by_address(spark: SparkSession, source: Source) -> DataFrame:
    """Find five consecutive failures from one IP address within thirty seconds, across accounts."""
    matches = match_sequence(
        read_history(spark, source, "logins", "ip", "event_time"),
        ["ip"],
        EVENT_ORDER,
        [has_status(FAIL)] * ADDRESS_CONSECUTIVE_FAILS,
        SEQUENCE_SPAN,
        recall=["user_id"],
    )
    users = array(
        "user_id", *[f"user_id_{step}" for step in range(1, ADDRESS_CONSECUTIVE_FAILS)]
    )
    return matches.select(
        "ip",
        "msg_id",
        col("event_time_1").alias("first_fail_time"),
        col("event_time").alias("last_fail_time"),
        size(array_except(users, array(lit(None)))).alias("n_users"),
    )


def fail_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each user's runs of consecutive failures: span, length, IP count and outcome."""
    logins = read_user_logins(spark, source).withColumn("failed", has_status(FAIL))
    timeline = Timeline.plan(logins, ["user_id"], EVENT_ORDER)
    # A run's failures and the login that ends it share the same count of preceding non-failures.
    runs = (
        timeline.running(
            logins, inclusive=False, breaks=(F.sum, expr("IF(failed, NULL, 1)"))
        )
        .groupBy(
            "user_id", "breaks", "failed", expr("IF(failed, ip, event_type) AS detail")
        )
        .agg(
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
            count("*").alias("n"),
        )
        .groupBy("user_id", "breaks")
        .agg(
            expr("min(first) AS first_fail_time"),
            expr("max(last) FILTER (WHERE failed) AS last_fail_time"),
            expr("sum(n) FILTER (WHERE failed) AS n_fails"),
            expr("count(detail) FILTER (WHERE failed) AS n_addresses"),
            expr("bool_and(failed) AS is_open"),
            expr("max(detail) FILTER (WHERE NOT failed) AS ended_by"),
        )
        .filter("n_fails > 0")
        .fillna({"breaks": 0})
    )
    numbered_runs = replace(timeline, order=("first_fail_time", "breaks")).running(
        timeline.pin(runs), run_no=(F.sum, lit(1))
    )
    return numbered_runs.select(
        "user_id", "run_no", *runs.drop("user_id", "breaks").columns
    )


def detector_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare per-user detections from the three-failure pattern and the closest deadline rule.

    That rule allows two failures and evaluates a run thirty seconds after it starts.
    """
    logins = read_user_logins(spark, source)
    logins_with_rule = logins.withColumns(
        {
            "max_times": lit(CONSECUTIVE_FAILURES - 1),
            "duration_s": lit(SEQUENCE_SPAN // SECOND),
        }
    )
    rule_alerts = own_deadline_alerts(
        FailRuns.of(logins_with_rule, ["user_id"], note=snapshot_rule_params())
    )
    return (
        union_by_name(
            detect_consecutive_failures(logins).selectExpr(
                "user_id", "true AS by_pattern"
            ),
            rule_alerts.selectExpr("user_id", "true AS by_rule"),
        )
        .groupBy("user_id")
        .agg(count("by_pattern").alias("n_pattern"), count("by_rule").alias("n_rule"))
        .withColumn(
            "caught_by",
            when(col("n_rule") == 0, "pattern_only")
            .when(col("n_pattern") == 0, "rule_only")
            .otherwise("both"),
        )
    )


def login_fail_share(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each minute's site-wide login failure rate with the rate over the preceding hour.

    A spike distinguishes a mass attack or an outage from individual users' failures.
    """
    is_failure = has_status(FAIL)
    minute_counts = (
        read_table(spark, source, "logins", "event_time")
        .groupBy(floor_to("event_time", MINUTE).alias("minute_start"))
        .agg(
            count("*").alias("n_logins"),
            count_if(is_failure).alias("n_fails"),
            count_distinct(when(is_failure, col("user_id"))).alias("n_failing_users"),
        )
    )
    # Replicate each minute into the next hour as lookback, so the window can partition by hour.
    hour_start = floor_to("minute_start", HOUR)
    lookback = (
        Window.partitionBy("hour").orderBy("minute_start").rangeBetween(-HOUR, -1)
    )
    return (
        minute_counts.withColumn("hour", explode(array(hour_start, hour_start + HOUR)))
        .withColumn("fail_share", col("n_fails") / col("n_logins"))
        .withColumn(
            "prior_share",
            F.sum("n_fails").over(lookback) / F.sum("n_logins").over(lookback),
        )
        .filter(col("hour") == hour_start)
        .drop("hour")
    )
