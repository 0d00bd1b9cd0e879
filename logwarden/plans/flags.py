"""Jobs that maintain failed-login flags in the store and reconstruct when they were active."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from logwarden.functions.fields import FAIL, SUCCESS, has_status
from logwarden.functions.frames import union_by_name
from logwarden.functions.times import MINUTE, arrival_ms
from logwarden.operators.cooldown import apply_cooldown
from logwarden.operators.flags import (
    filter_previously_flagged,
    get_flagged_periods,
    bucket_warnings,
)
from logwarden.operators.sequences import detect_consecutive_failures
from logwarden.operators.windows import Windows
from logwarden.scratch import materialize, resolve_output_folder
from logwarden.sinks.store import FLAG_TTL, Store, flag_key
from logwarden.sources.tables import (
    Source,
    read_login_lines,
    read_table,
    read_user_logins,
)


def open_seeded_store(spark: SparkSession, source: Source, folder: str) -> Store:
    """Open the ``store`` in an output folder, seeding it from ``kv_store`` on first use."""
    return Store(spark, f"{folder}/store").start_from(
        read_table(spark, source, "kv_store")
    )


def fail_flag_store_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert a flag for each warned user, expiring two minutes after their latest warning.

    Returns the full store. The write is atomic and idempotent.
    """
    store = open_seeded_store(spark, source, resolve_output_folder(spark, output))
    store.put_flags(detect_consecutive_failures(read_login_lines(spark, source)))
    return store.read()


def store_expiry_sweep(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Delete expired store entries and set a two-minute TTL on flags that have no expiry.

    Uses the earliest arrival time in the login log as the current time. Returns the full store.
    """
    store = open_seeded_store(spark, source, resolve_output_folder(spark, output))
    (now,) = read_table(spark, source, "login_log").agg(F.min(arrival_ms())).first()
    if now is not None:
        store.sweep(now)
    return store.read()


def fail_alerts_with_cooldown(spark: SparkSession, source: Source) -> DataFrame:
    """Throttle warnings to one alert per user every two minutes, counting those suppressed."""
    return apply_cooldown(
        detect_consecutive_failures(read_user_logins(spark, source)), FLAG_TTL
    )


def flag_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Reconstruct each user's flagged periods. Every warning resets an active flag's TTL."""
    return get_flagged_periods(
        detect_consecutive_failures(read_user_logins(spark, source))
    )


def active_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return the flags active at each minute boundary, with their remaining TTL."""
    warnings = detect_consecutive_failures(read_user_logins(spark, source))
    # Subtract 1 ms: a flag is active at its warning's timestamp, but window ends are exclusive.
    windowed_warnings = Windows(size=FLAG_TTL, slide=MINUTE).assign(
        warnings, col("last_fail_time") - 1
    )
    return (
        windowed_warnings.groupBy(col("window_end").alias("as_of"), "user_id")
        .agg(F.max("last_fail_time").alias("renewed_at"))
        .select(
            "as_of",
            flag_key(col("user_id")).alias("flag_key"),
            (col("renewed_at") + FLAG_TTL - col("as_of")).alias("ttl_ms"),
        )
    )


def logins_while_flagged(spark: SparkSession, source: Source) -> DataFrame:
    """Count, for every warned user, the logins that enforcing the flags would have blocked."""
    logins = read_user_logins(spark, source)
    buckets = materialize(bucket_warnings(detect_consecutive_failures(logins)))
    blocked_logins = filter_previously_flagged(logins, "event_time", buckets)
    return (
        union_by_name(blocked_logins, buckets.select("user_id", "n_rows"))
        .groupBy("user_id")
        .agg(
            F.sum("n_rows").alias("n_alerts"),
            count("event_time").alias("n_blocked"),
            count_if(has_status(FAIL)).alias("n_blocked_fails"),
            count_if(has_status(SUCCESS)).alias("n_blocked_successes"),
        )
    )
