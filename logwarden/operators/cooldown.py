"""Throttle warnings into notices separated by a minimum cooldown.

A gap of at least one cooldown resets the throttle, so a user's warnings split into independent
sessions. Nearly all sessions are shorter than the cooldown and produce exactly one notice.

In longer sessions each notice depends on the previous one, which a window function cannot express.
These sessions are split into time buckets (the ``piece`` column) spanning a few cooldowns. A
transition table, computed per bucket in parallel, maps each possible first notice to the resulting
last notice. A short sequential pass over the tables resolves the cooldown carried into each bucket,
and then all buckets select their notices in parallel.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    sort_array,
    struct,
)

from logwarden.functions.times import MIN_TIME, floor_to
from logwarden.operators.intervals import activity_buckets, with_session_start
from logwarden.operators.joins import skew_join
from logwarden.scratch import materialize, materialize_with_metrics
from logwarden.workers import ship_library

COOLDOWNS_PER_BUCKET = 4


def apply_cooldown(warnings: DataFrame, cooldown: int) -> DataFrame:
    """Select the earliest notices for each user that are at least ``cooldown`` apart.

    ``warnings`` must have ``msg_id, user_id, fail_ip, last_fail_time``. Returns
    ``user_id, notice_time, fail_ip, n_held``, where ``n_held`` counts the suppressed warnings.
    """
    if cooldown <= 0:
        raise ValueError("the wait between notices must be positive")
    join_keys = ["user_id", "bucket"]
    warnings = materialize(
        warnings.select("msg_id", "user_id", "fail_ip", "last_fail_time")
    )
    buckets = activity_buckets(warnings, ["user_id"], "last_fail_time", cooldown)
    end_time = F.max("last").over(Window.partitionBy("user_id", "start_time"))
    sessions, metrics = materialize_with_metrics(
        with_session_start(buckets, ["user_id"], cooldown).select(
            *join_keys,
            "start_time",
            (end_time - col("start_time") >= cooldown).alias("is_long"),
        ),
        has_long=F.max("is_long"),
    )
    bucketed = warnings.withColumn("bucket", floor_to("last_fail_time", cooldown))
    bucket_notices = sessions.filter("NOT is_long").selectExpr(
        *join_keys, "start_time AS notice_time"
    )
    if metrics["has_long"]:
        notices = _chain_notices(
            skew_join(bucketed, sessions.filter("is_long"), join_keys), cooldown
        )
        # A bucket one cooldown wide matches at most two notices, which bounds the join fan-out.
        first_bucket = floor_to("notice_time", cooldown)
        bucket_notices = bucket_notices.unionByName(
            notices.withColumn(
                "bucket", explode(array(first_bucket, first_bucket + cooldown))
            )
        )
    return (
        skew_join(bucketed, bucket_notices, join_keys)
        .filter(f"last_fail_time - notice_time BETWEEN 0 AND {cooldown - 1}")
        .groupBy("user_id", "notice_time")
        .agg(
            F.min(struct("last_fail_time", "msg_id", "fail_ip"))["fail_ip"].alias(
                "fail_ip"
            ),
            (count("*") - 1).alias("n_held"),
        )
    )


def _chain_notices(warnings: DataFrame, cooldown: int) -> DataFrame:
    # Even for a hot key, the collected set is bounded by the bucket width in milliseconds.
    bucket = floor_to("last_fail_time", COOLDOWNS_PER_BUCKET * cooldown).alias("piece")
    times = sort_array(collect_set("last_fail_time")).alias("times")
    buckets = materialize(warnings.groupBy("user_id", bucket).agg(times))
    ship_library(warnings.sparkSession)
    carried_cooldowns = (
        buckets.mapInArrow(
            lambda batches: (
                _compute_bucket_transitions(batch, cooldown) for batch in batches
            ),
            "user_id bigint, piece bigint, entry bigint, exit bigint",
        )
        .repartition("user_id")
        .sortWithinPartitions("user_id", "entry")
        .mapInArrow(
            lambda batches: _propagate_cooldowns(batches, cooldown),
            "user_id bigint, piece bigint, free bigint",
        )
    )
    return (
        buckets.join(carried_cooldowns, ["user_id", "piece"], "left")
        .withColumn("free", coalesce("free", "piece"))
        .mapInArrow(
            lambda batches: (_emit_notices(batch, cooldown) for batch in batches),
            "user_id bigint, notice_time bigint",
        )
    )


class _TimeBuckets:
    """Time buckets flattened into one sorted array, spaced so one binary search covers them all."""

    def __init__(self, batch: pa.RecordBatch, cooldown: int):
        lengths = batch["times"].value_lengths().to_numpy()
        self.users = batch["user_id"].to_numpy()
        self.starts = batch["piece"].to_numpy()
        self.times = batch["times"].flatten().to_numpy()
        self.row = np.repeat(np.arange(len(lengths)), lengths)
        self.ends = np.cumsum(lengths)
        self._shift = (
            2 * COOLDOWNS_PER_BUCKET * cooldown * np.arange(len(lengths)) - self.starts
        )
        self._line = self.times + self._shift[self.row]
        self.following = np.searchsorted(self._line, self._line + cooldown)
        self.is_last = self.following >= self.ends[self.row]

    def first_from(self, min_times: np.ndarray) -> np.ndarray:
        """Return each bucket's first index at or after ``min_times``, or its end offset if none."""
        return np.searchsorted(self._line, min_times + self._shift)


def _compute_bucket_transitions(batch: pa.RecordBatch, cooldown: int) -> pa.RecordBatch:
    """Map each bucket's possible first notices (``entry``) to the resulting last one (``exit``).

    A cooldown only overlaps the start of the next bucket, so later timestamps cannot be entries.
    Consecutive entries with the same exit collapse into the row of the latest one, so most buckets
    need a single row.
    """
    buckets = _TimeBuckets(batch, cooldown)
    idx = np.arange(len(buckets.times))
    exits = np.where(buckets.is_last, idx, buckets.following)
    while not np.array_equal(next_exits := exits[exits], exits):
        exits = next_exits
    entries = idx[idx <= buckets.first_from(buckets.starts + cooldown)[buckets.row]]
    entries = entries[np.diff(exits[entries], append=-1) != 0]
    bucket_idx = buckets.row[entries]
    return pa.record_batch(
        {
            "user_id": buckets.users[bucket_idx],
            "piece": buckets.starts[bucket_idx],
            "entry": buckets.times[entries],
            "exit": buckets.times[exits[entries]],
        }
    )


def _propagate_cooldowns(
    batches: Iterator[pa.RecordBatch], cooldown: int
) -> Iterator[pa.RecordBatch]:
    """Yield the buckets that start during an active cooldown, with its expiry time (``free``)."""
    current_user = current_bucket = resolved_bucket = expiry = None
    for batch in batches:
        carried_cooldowns = []
        rows = zip(*[column.to_numpy().tolist() for column in batch.columns])
        for user, bucket, entry_time, exit_time in rows:
            if user != current_user:
                current_user = user
                current_bucket = None
                resolved_bucket = None
                expiry = MIN_TIME
            if bucket != current_bucket and expiry > bucket:
                carried_cooldowns.append((user, bucket, expiry))
            current_bucket = bucket
            if bucket != resolved_bucket and entry_time >= expiry:
                resolved_bucket = bucket
                expiry = exit_time + cooldown
        columns = np.array(carried_cooldowns, dtype=np.int64).reshape(-1, 3).T
        yield pa.record_batch(dict(zip(("user_id", "piece", "free"), columns)))


def _emit_notices(batch: pa.RecordBatch, cooldown: int) -> pa.RecordBatch:
    """Select the notices in each bucket, starting from its earliest allowed time (``free``)."""
    buckets = _TimeBuckets(batch, cooldown)
    is_notice = np.zeros(len(buckets.times), dtype=bool)
    cursors = buckets.first_from(batch["free"].to_numpy())
    cursors = cursors[cursors < buckets.ends]
    while len(cursors):
        is_notice[cursors] = True
        cursors = buckets.following[cursors[~buckets.is_last[cursors]]]
    return pa.record_batch(
        {
            "user_id": buckets.users[buckets.row[is_notice]],
            "notice_time": buckets.times[is_notice],
        }
    )
