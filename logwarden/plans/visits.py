"""Sessionization of user requests into visits separated by inactivity gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lag, struct

from logwarden import settings
from logwarden.functions.times import floor_to, utc_date
from logwarden.operators.intervals import activity_buckets, with_session_start
from logwarden.operators.joins import skew_join
from logwarden.plans.traffic import VISIT_GAP
from logwarden.scratch import materialize, resolve_output_folder
from logwarden.sinks.day_table import overwrite_table
from logwarden.sources.tables import Source, read_table

# A user is skewed if their request count exceeds this fraction of an average shuffle partition.
_SKEW_SHARE_THRESHOLD = 1 / 8

# Deduplication key and sort order for a user's requests.
_REQUEST_COLUMNS = ("timest", "msg_id", "req_uri")


def visit_sessions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    gap_ms: int = VISIT_GAP,
) -> DataFrame:
    """Sessionize each user's requests into visits, with their length and entry and exit pages.

    A gap of ``gap_ms`` or more starts a new visit, and replayed messages are deduplicated.
    Overwrites and returns the ``visits`` table, partitioned by visit start day.
    """
    if gap_ms < 1:
        raise ValueError(f"the gap must be positive, not {gap_ms}")
    requests = read_table(spark, source, "requests", "user_id", "timest")
    is_skewed = col("user_id").isin(_find_skewed_users(requests))
    messages = requests.select("user_id", "timest", "msg_id", "req_uri")
    non_skewed = _sessionize_by_user(messages.filter(~is_skewed), gap_ms)
    skewed = _sessionize_by_bucket(messages.filter(is_skewed), gap_ms)
    visits = _aggregate_visits(non_skewed).unionByName(_aggregate_visits(skewed))
    return overwrite_table(
        visits, f"{resolve_output_folder(spark, output)}/visits", "event_day"
    )


def _find_skewed_users(requests: DataFrame) -> list[int]:
    """Return the users that would skew a task: at most a few per partition, at any input size."""
    num_partitions = settings.SHUFFLE_PARTITIONS.of(requests.sparkSession)
    user_counts = requests.groupBy("user_id").count()
    total = user_counts.agg(F.sum("count")).scalar()
    skewed = user_counts.filter(
        col("count") > _SKEW_SHARE_THRESHOLD * total / num_partitions
    )
    return [row.user_id for row in skewed.collect()]


def _sessionize_by_user(messages: DataFrame, gap_ms: int) -> DataFrame:
    """Deduplicate ``messages`` and add the visit ``start_time``, with a single shuffle by user.

    Each request is treated as its own bucket. Aggregating the visits needs no further shuffle.
    """
    window = Window.partitionBy("user_id").orderBy(*_REQUEST_COLUMNS)
    prev_request = struct(
        *[lag(name).over(window).alias(name) for name in _REQUEST_COLUMNS]
    )
    deduplicated = (
        messages.withColumn(
            "is_replay", struct(*_REQUEST_COLUMNS).eqNullSafe(prev_request)
        )
        .filter("NOT is_replay")
        .selectExpr(
            *messages.columns, "timest AS bucket", "timest AS first", "timest AS last"
        )
    )
    return with_session_start(deduplicated, ["user_id"], gap_ms)


def _sessionize_by_bucket(messages: DataFrame, gap_ms: int) -> DataFrame:
    """Deduplicate and sessionize by time bucket, so no task sorts all of a skewed user's rows."""
    deduplicated = materialize(messages.distinct())
    buckets = activity_buckets(deduplicated, ["user_id"], "timest", gap_ms)
    session_starts = with_session_start(buckets, ["user_id"], gap_ms)
    bucket = floor_to("timest", gap_ms).alias("bucket")
    return skew_join(
        deduplicated.select("*", bucket), session_starts, ["user_id", "bucket"]
    )


def _aggregate_visits(sessionized: DataFrame) -> DataFrame:
    request = struct(*_REQUEST_COLUMNS)
    return (
        sessionized.groupBy("user_id", "start_time")
        .agg(
            F.max("timest").alias("end_time"),
            count("*").alias("n_requests"),
            count_distinct("req_uri").alias("n_pages"),
            F.min(request)["req_uri"].alias("entry_uri"),
            F.max(request)["req_uri"].alias("exit_uri"),
        )
        .withColumn("event_day", utc_date("start_time"))
    )
