"""User flags that are set by warnings and expire after a TTL, and filters for flagged activity.

``warnings`` must always have ``msg_id``, ``user_id`` and ``last_fail_time``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from logwarden.functions.frames import explode_alternatives, union_by_name
from logwarden.functions.times import floor_to
from logwarden.operators.intervals import activity_buckets, with_session_start
from logwarden.operators.joins import skew_join
from logwarden.operators.timeline import Timeline
from logwarden.scratch import materialize
from logwarden.sinks.store import FLAG_TTL


def bucket_warnings(warnings: DataFrame, ttl: int = FLAG_TTL) -> DataFrame:
    """Aggregate warnings per user and ``ttl``-wide bucket, which is sufficient to derive flags."""
    return activity_buckets(warnings, ["user_id"], "last_fail_time", ttl)


def get_flagged_periods(warnings: DataFrame, ttl: int = FLAG_TTL) -> DataFrame:
    """Return ``user_id, start_time, expire_time, n_alerts`` for each period a user was flagged."""
    return (
        with_session_start(bucket_warnings(warnings, ttl), ["user_id"], ttl)
        .groupBy("user_id", "start_time")
        .agg(
            (F.max("last") + ttl).alias("expire_time"),
            F.sum("n_rows").alias("n_alerts"),
        )
    )


def filter_previously_flagged(
    df: DataFrame, time_col: str, buckets: DataFrame, ttl: int = FLAG_TTL
) -> DataFrame:
    """Keep rows whose user has an unexpired flag that was set strictly before ``time_col``.

    Only the first warning in the row's bucket and the last in the previous bucket need checking.
    """
    bucket, null = col("bucket"), lit(None)
    flag_bounds = (
        buckets.select(
            "user_id",
            explode_alternatives(
                {"bucket": bucket, "set_at": col("first"), "lapses_at": null},
                {
                    "bucket": bucket + ttl,
                    "set_at": null,
                    "lapses_at": col("last") + ttl,
                },
            ),
        )
        .groupBy("user_id", "bucket")
        .agg(F.max("set_at").alias("set_at"), F.max("lapses_at").alias("lapses_at"))
    )
    joined = skew_join(
        df.withColumn("bucket", floor_to(time_col, ttl)),
        flag_bounds,
        ["user_id", "bucket"],
    )
    return joined.filter(f"set_at < {time_col} OR {time_col} < lapses_at").select(
        *df.columns
    )


def filter_currently_flagged(
    df: DataFrame, time_col: str, warnings: DataFrame, ttl: int = FLAG_TTL
) -> DataFrame:
    """Keep rows whose user is flagged at ``time_col``, adding the latest ``alert_time``."""
    alerts = materialize(
        warnings.selectExpr("msg_id", "user_id", "last_fail_time AS alert_time")
    )
    events = union_by_name(
        alerts.selectExpr("*", f"alert_time AS {time_col}", "0L AS _turn"),
        df.selectExpr("*", "1L AS _turn"),
    )
    with_latest_alert = Timeline.plan(events, ["user_id"], (time_col, "_turn")).running(
        events, alert_time=(F.max, col("alert_time"))
    )
    flagged = with_latest_alert.filter(f"_turn = 1 AND {time_col} < alert_time + {ttl}")
    return flagged.select(*df.columns, "alert_time")
