"""Time-range aggregations and filters that avoid pairwise row comparisons.

A range join or sliding ``RANGE`` frame processes every pair of nearby rows, which is quadratic for
hot keys. These operators use a sweep line instead: each row adds its weight at the start of its
interval and subtracts it at the end, so one running sum gives the result at every timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    lag,
    lit,
    struct,
    when,
    zeroifnull,
)

from logwarden.functions.frames import explode_alternatives, union_by_name
from logwarden.functions.times import floor_to
from logwarden.operators.joins import skew_join
from logwarden.operators.timeline import Timeline, so_far
from logwarden.schemas import ROW_IDENTITY
from logwarden.scratch import materialize


def _turn(rank: int) -> Column:
    """Return a tiebreaker that orders different event types with the same timestamp."""
    return expr(f"{rank}L")


def rolling_counts(
    df: DataFrame, keys: Sequence[str], time_col: str, duration: Column
) -> DataFrame:
    """Count rows per group at each timestamp (``n_rows``) and in a trailing window (``rolling``).

    Both window bounds are inclusive. The window ``duration`` must be constant within a group.
    """
    timeline = Timeline.plan(
        df.withColumn("_turn", _turn(0)), keys, (time_col, "_turn")
    )
    timestamp = col(time_col)
    n_rows = col("n_rows")
    deltas = (
        timeline.gather(df.withColumn("_span", duration))
        .groupBy(*keys, time_col, "_span")
        .agg(count("*").alias("n_rows"))
        .select(
            *keys,
            explode_alternatives(
                {time_col: timestamp, "_turn": _turn(0), "n_rows": n_rows},
                {
                    time_col: timestamp + col("_span"),
                    "_turn": _turn(1),
                    "n_rows": -n_rows,
                },
            ),
        )
    )
    return (
        timeline.running(deltas, rolling=(F.sum, n_rows))
        .filter("_turn = 0")
        .drop("_turn")
    )


def activity_buckets(
    df: DataFrame, keys: Sequence[str], time_col: str, width: int
) -> DataFrame:
    """Compute ``first``, ``last`` and ``n_rows`` per group and time ``bucket`` of size ``width``.

    Gaps within a bucket are shorter than ``width``, so its first and last timestamps suffice for
    any state that lasts ``width`` after each row. Even hot keys produce only one row per bucket.
    """
    return df.groupBy(*keys, floor_to(time_col, width).alias("bucket")).agg(
        F.min(time_col).alias("first"),
        F.max(time_col).alias("last"),
        count("*").alias("n_rows"),
    )


def with_session_start(buckets: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Add a session ``start_time`` to :func:`activity_buckets`, splitting on gaps >= ``gap``."""
    window = Window.partitionBy(*keys).orderBy("bucket")
    same_session = col("first") < lag("last").over(window) + gap
    starts = buckets.withColumn(
        "start_time", when(same_session, None).otherwise(col("first"))
    )
    return starts.withColumn("start_time", F.max("start_time").over(so_far(window)))


def prefilter_by_time_range(
    df: DataFrame,
    time_col: str,
    starts: DataFrame,
    start_col: str,
    keys: Sequence[str],
    duration: int,
) -> DataFrame:
    """Keep rows whose ``time_col`` may fall within ``duration`` after a row of ``starts``.

    The result may include false positives, but never drops a matching row or adds duplicates.
    """
    bucket = floor_to(start_col, duration)
    candidates = starts.select(
        *keys, explode(array(bucket, bucket + duration)).alias("_bucket")
    )
    bucketed = df.withColumn("_bucket", floor_to(time_col, duration))
    return skew_join(
        bucketed, candidates.distinct(), [*keys, "_bucket"], "left_semi"
    ).drop("_bucket")


def with_subsequent_request_stats(
    starts: DataFrame,
    start_col: str,
    requests: DataFrame,
    keys: Sequence[str],
    duration: int,
) -> DataFrame:
    """Add ``n_requests``, ``n_pages`` and ``first_uri`` for the ``duration`` following each start.

    The sweep runs in reverse time order. A request is active from its timestamp back to
    ``duration`` earlier, and a page is counted once while any request for it is active.
    """
    id_cols = [name for name in ROW_IDENTITY if name in requests.columns]
    requests = requests.select(*keys, *id_cols, "timest", "req_uri")
    candidates = materialize(
        prefilter_by_time_range(requests, "timest", starts, start_col, keys, duration)
    )
    timestamp = col("timest")
    request = struct("timest", "msg_id", "req_uri")
    request_deltas = candidates.select(
        *keys,
        *id_cols,
        explode_alternatives(
            {"_back": -timestamp, "n_requests": lit(1), "_first": request},
            {"_back": duration - timestamp, "n_requests": lit(-1), "_first": lit(None)},
        ),
    )
    page_keys = [*keys, "req_uri"]
    previous_visit = lag("last").over(Window.partitionBy(*page_keys).orderBy("bucket"))
    page_deltas = (
        activity_buckets(
            candidates.filter("req_uri IS NOT NULL"), page_keys, "timest", duration
        )
        .withColumn("until", greatest(col("first") - duration, previous_visit))
        .select(
            *keys,
            explode_alternatives(
                {"_back": -col("last"), "n_pages": lit(1)},
                {"_back": -col("until"), "n_pages": lit(-1)},
            ),
        )
    )
    probes = starts.withColumns({"_back": -col(start_col), "_turn": _turn(1)})

    def build_events(*deltas: DataFrame) -> DataFrame:
        return union_by_name(
            union_by_name(*deltas).withColumn("_turn", _turn(0)), probes
        )

    running_stats = Timeline.plan(
        build_events(request_deltas), keys, ("_back", "_turn")
    ).running(
        build_events(request_deltas, page_deltas),
        n_requests=(F.sum, zeroifnull("n_requests")),
        n_pages=(F.sum, zeroifnull("n_pages")),
        _first=(F.min, col("_first")),
    )
    return running_stats.filter("_turn = 1").select(
        *starts.columns,
        "n_requests",
        "n_pages",
        expr("IF(n_requests > 0, _first.req_uri, NULL) AS first_uri"),
    )
