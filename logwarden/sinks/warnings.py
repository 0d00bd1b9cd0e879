"""The login-failure warnings table and the flags derived from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from logwarden.functions.frames import union_by_name
from logwarden.functions.times import MIN_TIME, MAX_TIME, in_time_ranges
from logwarden.operators.sequences import detect_consecutive_failures
from logwarden.sinks.keyed_table import DELETED, KeyedTable
from logwarden.sinks.store import FLAG_TTL, Store, flag_key

# Warning text displayed on the website: "too many failed logins".
WARNING_MESSAGE = "登陆失败次数过多"

WARNINGS_SCHEMA = (
    "msg_id bigint, user_id bigint, fail_ip string, last_fail_time bigint, msg string, "
    "flag_key string, expire_time bigint"
)


def warning_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Open the ``warnings`` table, written by the streaming job and updated by corrections."""
    return KeyedTable(
        spark,
        f"{output_dir}/warnings",
        WARNINGS_SCHEMA,
        ["msg_id"],
        times=["last_fail_time"],
    )


def warning_rows(logins: DataFrame) -> DataFrame:
    """Detect consecutive failures in ``logins`` and return them as warnings table rows."""
    return (
        detect_consecutive_failures(logins)
        .drop("first_fail_time")
        .withColumns(
            {
                "msg": lit(WARNING_MESSAGE),
                "flag_key": flag_key(col("user_id")),
                "expire_time": col("last_fail_time") + FLAG_TTL,
            }
        )
    )


def update_flags(
    store: Store, warnings: KeyedTable, changes: DataFrame, before: int
) -> None:
    """Sync flags with the warnings earlier than ``before``, including pending ``changes``.

    Newly due warnings only set or refresh flags. A user's full warning history is reread only if an
    already processed warning is retracted. Commit ``changes`` after this call, so that they are
    detected again if the job fails between the two writes.
    """
    processed_until = store.flagged_before
    before = max(before, processed_until)

    def read_due_warnings(start: int) -> DataFrame:
        time_range = start, before - 1
        upserts_df = changes.filter(
            in_time_ranges("last_fail_time", [time_range]) & ~col(DELETED)
        )
        return union_by_name(
            warnings.during(time_range).join(changes, "msg_id", "left_anti"), upserts_df
        )

    due_df = read_due_warnings(processed_until)
    reprocess_from = None
    revised_df = changes.filter(col("last_fail_time") < processed_until)
    if processed_until > MIN_TIME:
        (reprocess_from,) = revised_df.selectExpr(
            f"min(IF({DELETED}, {MIN_TIME}, last_fail_time))"
        ).first()
    if reprocess_from is not None:
        users = revised_df.select("user_id").distinct()
        due_df = union_by_name(
            due_df,
            read_due_warnings(reprocess_from).join(users, "user_id", "left_semi"),
            users,
        )
    if before == MAX_TIME:
        # Don't persist MAX_TIME: more input may still arrive, and its warnings must wait until due.
        (before,) = due_df.selectExpr(
            f"greatest(max(last_fail_time) + 1, {processed_until})"
        ).first()
    store.put_flags(due_df, all_new=reprocess_from is None, flagged_before=before)
