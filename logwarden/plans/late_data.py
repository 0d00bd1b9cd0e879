"""Audits of how late data affects the streaming jobs, and corrections to their output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr, inline, lit, when

from logwarden.functions.frames import explode_alternatives, union_by_name
from logwarden.functions.times import MAX_TIME, MINUTE, SECOND
from logwarden.operators.joins import skew_join
from logwarden.operators.lateness import (
    ARRIVAL_ORDER,
    LOGIN_WATERMARK_DELAY,
    REQUEST_WATERMARK_DELAY,
    WINDOW_GRACE_PERIOD,
    is_within_grace_period,
    late_rejection_reason,
    with_high_watermark,
)
from logwarden.operators.timeline import Timeline
from logwarden.operators.windows import HOT_WINDOWS, rankings
from logwarden.schemas import EVENT_TIME_COLUMNS
from logwarden.scratch import materialize, resolve_output_folder, save
from logwarden.sinks.keyed_table import DELETED
from logwarden.sinks.store import Publisher, Store
from logwarden.sinks.warnings import update_flags, warning_rows, warning_table
from logwarden.sources.tables import (
    Source,
    read_login_lines,
    read_table,
    read_request_lines,
)

DISORDER_BOUNDS = (0, SECOND, 2 * SECOND, 5 * SECOND, 30 * SECOND, 5 * MINUTE)

# A window's counts are emitted at window_end - 1 ms and ranked at window_end + 1 ms.
RANKING_DELAY = 2


def page_counts_with_lateness(spark: SparkSession, source: Source) -> DataFrame:
    """Split each window's page counts into on time, late but accepted, and dropped.

    Records are replayed in arrival order against the high watermark: the maximum request time
    seen before each record.
    """
    is_emitted = _watermark_passed(REQUEST_WATERMARK_DELAY)
    is_closed = _watermark_passed(WINDOW_GRACE_PERIOD)
    return (
        _replay_request_windows(spark, source)
        .groupBy("window_end", "url")
        .agg(
            count_if(~is_emitted).alias("n_on_time"),
            count_if(is_emitted & ~is_closed).alias("n_late"),
            count_if(is_closed).alias("n_dropped"),
        )
    )


def late_count_updates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the updated page count for each late record accepted after its window was emitted."""
    _, updates = _initial_counts_and_late_updates(spark, source)
    return updates.select("msg_id", "window_end", "url", "cnt")


def hot_pages_arrival_replay(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the hot-page job with record-at-a-time semantics to validate a migration.

    Such a job ranks a window's counts two milliseconds after emitting them, then clears its state.
    Later updates are ranked only against each other whenever the high watermark advances past
    ``late_at_mark``. That partial ranking overwrites the complete one, whose ``late_at_mark`` is
    null.
    """
    initial_counts, updates = _initial_counts_and_late_updates(spark, source)
    late_watermark = when(
        _watermark_passed(REQUEST_WATERMARK_DELAY + RANKING_DELAY), col("mark")
    )
    counts = union_by_name(
        initial_counts, updates.withColumn("late_at_mark", late_watermark)
    )
    return rankings(counts, per=["window_end", "late_at_mark"])


def late_logins(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write logins more than five seconds behind the high watermark to ``late_logins``.

    The table retains all columns so that the records can be reprocessed.
    """
    logins = read_login_lines(spark, source)
    late_records = (
        with_high_watermark(logins, "event_time")
        .selectExpr(*logins.columns, "mark - event_time AS behind_ms")
        .filter(col("behind_ms") > LOGIN_WATERMARK_DELAY)
    )
    stored = save(late_records, f"{resolve_output_folder(spark, output)}/late_logins")
    return stored.select("msg_id", "user_id", "event_type", "event_time", "behind_ms")


def disorder_bound_sweep(spark: SparkSession, source: Source) -> DataFrame:
    """Count the late messages in each log under several candidate watermark delays."""

    def count_late_messages(name: str, time_col: str) -> DataFrame:
        messages = read_table(spark, source, name, time_col).select(
            "msg_id", "arrived_at", time_col
        )
        late_count_exprs = [
            expr(
                f"struct({bound}L AS bound_ms, count_if(mark - {time_col} > {bound}) AS n_late)"
            )
            for bound in DISORDER_BOUNDS
        ]
        return (
            with_high_watermark(messages.distinct(), time_col)
            .agg(
                count("*").alias("n_messages"),
                array(*late_count_exprs).alias("outcomes"),
            )
            .select(lit(name).alias("log_name"), "n_messages", inline("outcomes"))
        )

    return union_by_name(
        *[
            count_late_messages(name, time_col)
            for name, time_col in EVENT_TIME_COLUMNS.items()
        ]
    ).selectExpr(
        "log_name",
        "bound_ms",
        "n_messages",
        "n_late",
        "try_divide(n_late, n_messages) AS late_share",
    )


def late_ranking_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Return the streaming and complete rankings of windows where they differ due to late data."""
    counts = (
        HOT_WINDOWS.assign(read_request_lines(spark, source), "timest")
        .groupBy("window_end", "url")
        .agg(
            count("*").alias("n_full"),
            count_if(is_within_grace_period()).alias("n_live"),
        )
    )
    unpivoted_counts = counts.select(
        "window_end",
        "url",
        explode_alternatives(
            {"live": lit(True), "cnt": col("n_live")},
            {"live": lit(False), "cnt": col("n_full")},
        ),
    )
    ranked = rankings(unpivoted_counts.filter("cnt > 0"), per=["window_end", "live"])
    missed_counts = counts.groupBy("window_end").agg(
        expr("sum(n_full - n_live) AS n_missed")
    )
    return (
        union_by_name(ranked, missed_counts)
        .groupBy("window_end")
        .agg(
            expr("max(ranking) FILTER (WHERE live) AS live_ranking"),
            expr("max(ranking) FILTER (WHERE NOT live) AS full_ranking"),
            expr("max(n_missed) AS n_missed"),
        )
        .filter("live_ranking IS DISTINCT FROM full_ranking")
    )


def late_warning_corrections(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    publisher: Publisher | None = None,
) -> DataFrame:
    """Add warnings the streaming job missed due to late data and retract its false positives.

    Returns the corrections. If ``output`` is the streaming job's folder, that job must be stopped;
    its ``warnings`` and the flags in its ``store`` are reconciled with the full log. A new folder
    is first seeded with the warnings the streaming job would emit. The operation is idempotent.
    """
    folder = resolve_output_folder(spark, output)
    logins = read_login_lines(spark, source)
    live_warnings = materialize(
        warning_rows(logins.filter(late_rejection_reason("event_time").isNull()))
    )
    full_warnings = materialize(warning_rows(logins))
    table = warning_table(spark, folder)
    if table.is_blank:
        table.upsert(live_warnings)
    # Preserve warnings for logins that are no longer in the log.
    warnings_in_log = table.read().join(logins, "msg_id", "left_semi")
    changes = materialize(table.differences(warnings_in_log, full_warnings))
    update_flags(Store(spark, f"{folder}/store", publisher), table, changes, MAX_TIME)
    table.upsert(changes)
    return table.differences(live_warnings, full_warnings).selectExpr(
        "msg_id",
        f"IF({DELETED}, 'retract', 'add') AS correction",
        *["user_id", "fail_ip", "last_fail_time"],
    )


def _replay_request_windows(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per valid request and window, with the high watermark in ``mark``."""
    # Computing the watermark scans twice; materializing these columns is cheaper than reparsing.
    requests = read_request_lines(spark, source).select(
        "msg_id", "arrived_at", "timest", "url"
    )
    return HOT_WINDOWS.assign(
        with_high_watermark(materialize(requests), "timest"), "timest"
    )


def _initial_counts_and_late_updates(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    """Return each page's ``cnt`` when its window is emitted and after each accepted late record.

    The watermark is monotonic, so a window's late records follow all of its on-time records. The
    updated count is the initial count plus the running count of late records.
    """
    keys = ["window_end", "url"]
    is_late = _watermark_passed(REQUEST_WATERMARK_DELAY)
    # On-time records get null arrival columns, so they aggregate into one row per window and page.
    late_cols = [
        when(is_late, col(name)).alias(name) for name in (*ARRIVAL_ORDER, "mark")
    ]
    accepted = _replay_request_windows(spark, source).filter(
        ~_watermark_passed(WINDOW_GRACE_PERIOD)
    )
    counts = materialize(accepted.groupBy(*keys, *late_cols).count())
    initial_counts = counts.filter("msg_id IS NULL").selectExpr(*keys, "count AS cnt")
    late_records = counts.filter("msg_id IS NOT NULL")
    running_counts = Timeline.plan(late_records, keys, ARRIVAL_ORDER).running(
        late_records, place=(F.sum, col("count"))
    )
    updates = skew_join(running_counts, initial_counts, keys, "left").selectExpr(
        "msg_id", "mark", *keys, "coalesce(cnt, 0) + place AS cnt"
    )
    return initial_counts, updates


def _watermark_passed(delay_ms: int) -> Column:
    """Check if the high watermark is at least ``delay_ms`` past the window's last millisecond."""
    return expr(f"coalesce(mark >= window_end - 1 + {delay_ms}, false)")
