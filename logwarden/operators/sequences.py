"""Pattern matching with strict contiguity: consecutive rows in a group each match one condition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import col, expr, lag

from logwarden.functions.fields import FAIL, SUCCESS, has_status
from logwarden.functions.times import SECOND
from logwarden.operators.timeline import Timeline

# This many consecutive failures within this time span are considered suspicious.
CONSECUTIVE_FAILURES = 3
SEQUENCE_SPAN = 30 * SECOND

EVENT_ORDER = ("event_time", "msg_id")


def match_sequence(
    df: DataFrame,
    keys: Sequence[str],
    order: tuple[str, str],
    steps: Sequence[Column],
    within: int,
    recall: Sequence[str] = (),
) -> DataFrame:
    """Return the rows that complete a match of ``steps`` in under ``within`` units of ``order[0]``.

    Any intervening row breaks a match, so do not pre-filter the input by the step conditions.
    Matches may overlap. For every earlier step ``i`` (1-based), the result has ``<column>_<i>`` for
    the time column and the ``recall`` columns.
    """
    time_col = order[0]
    max_lag = len(steps) - 1
    match_cols = [f"_meets_{step_num}" for step_num in range(1, len(steps) + 1)]

    def add_lag_columns(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        lag_cols = {}
        for step_num, name in enumerate(match_cols, start=1):
            offset = len(steps) - step_num
            if offset:
                lag_cols[name] = lag(name, offset).over(window)
                for column in (time_col, *recall):
                    lag_cols[f"{column}_{step_num}"] = lag(column, offset).over(window)
        return input_df.withColumns(lag_cols)

    flagged_df = df.withColumns(dict(zip(match_cols, steps)))
    if max_lag:
        flagged_df = Timeline.look_back(
            flagged_df, keys, order, max_lag, add_lag_columns
        )
        flagged_df = flagged_df.filter(col(time_col) - col(f"{time_col}_1") < within)
    return flagged_df.filter(" AND ".join(match_cols)).drop(*match_cols)


def detect_consecutive_failures(
    logins: DataFrame,
    num_failures: int = CONSECUTIVE_FAILURES,
    within: int = SEQUENCE_SPAN,
) -> DataFrame:
    """Return a warning for each login that completes ``num_failures`` consecutive failures.

    The failures must belong to the same user and span less than ``within`` ms.

    Columns: ``msg_id, user_id, fail_ip, first_fail_time, last_fail_time``.
    """
    matches = match_sequence(
        logins, ["user_id"], EVENT_ORDER, [has_status(FAIL)] * num_failures, within
    )
    return matches.select(
        "msg_id",
        "user_id",
        col("ip").alias("fail_ip"),
        col("event_time_1" if num_failures > 1 else "event_time").alias(
            "first_fail_time"
        ),
        col("event_time").alias("last_fail_time"),
    )


def guessed_passwords(logins: DataFrame, within: int = SEQUENCE_SPAN) -> DataFrame:
    """Return successful logins that directly follow three failures by the same user.

    The whole sequence must span less than ``within`` ms.

    Columns: ``msg_id, user_id, success_ip, success_time, first_fail_time, same_ip``.
    """
    steps = [has_status(FAIL)] * CONSECUTIVE_FAILURES + [has_status(SUCCESS)]
    matches = match_sequence(
        logins, ["user_id"], EVENT_ORDER, steps, within, recall=["ip"]
    )
    return matches.select(
        "msg_id",
        "user_id",
        col("ip").alias("success_ip"),
        col("event_time").alias("success_time"),
        col("event_time_1").alias("first_fail_time"),
        expr("ip = ip_1 AND ip = ip_2 AND ip = ip_3").alias("same_ip"),
    )
