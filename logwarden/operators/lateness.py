"""Measure message lateness against broker arrival time or the event-time high watermark.

The streaming jobs define lateness as broker arrival time minus event time. This depends only on the
message, so it is independent of micro-batch boundaries. The audits also reconstruct the high
watermark (``mark``), the maximum event time seen so far, which a streaming watermark tracks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros, when

from logwarden.functions.times import SECOND, arrival_ms
from logwarden.operators.timeline import Timeline, AggregateSpec

# Tolerances for out-of-order events. Requests also get an allowed lateness on top of the delay.
LOGIN_WATERMARK_DELAY = 5 * SECOND
REQUEST_WATERMARK_DELAY = 1 * SECOND
REQUEST_ALLOWED_LATENESS = 1 * SECOND
WINDOW_GRACE_PERIOD = REQUEST_WATERMARK_DELAY + REQUEST_ALLOWED_LATENESS

LATE = "late"

ARRIVAL_ORDER = ("arrival_us", "msg_id")


def late_rejection_reason(
    time_col: str, max_delay_ms: int = LOGIN_WATERMARK_DELAY
) -> Column:
    """Return :data:`LATE` if a message arrived over ``max_delay_ms`` after ``time_col``, else null."""
    return when(arrival_ms() - max_delay_ms > col(time_col), LATE)


def is_within_grace_period() -> Column:
    """Return whether a request arrived before the grace period after its ``window_end`` expired."""
    return arrival_ms() < col("window_end") + WINDOW_GRACE_PERIOD


def with_arrival_time(messages: DataFrame) -> DataFrame:
    """Add the ``arrival_us`` column required by :data:`ARRIVAL_ORDER`."""
    return messages.withColumn("arrival_us", unix_micros("arrived_at"))


def with_high_watermark(
    messages: DataFrame, time_col: str, **extra_aggs: AggregateSpec
) -> DataFrame:
    """Add ``mark``, the maximum ``time_col`` over all earlier arrivals (null for the first message).

    ``extra_aggs`` adds further running aggregates over the same earlier messages.
    """
    df = with_arrival_time(messages)
    return Timeline.plan(df, (), ARRIVAL_ORDER).running(
        df, inclusive=False, mark=(F.max, col(time_col)), **extra_aggs
    )
