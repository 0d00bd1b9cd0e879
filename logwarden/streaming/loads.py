"""Streaming ingestion of raw log lines into typed tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, timestamp_millis, when

from logwarden import schemas
from logwarden.functions.times import arrival_ms, utc_date
from logwarden.scratch import materialize, resolve_output_folder
from logwarden.sinks.keyed_table import KeyedTable
from logwarden.sources.formats import (
    LOGIN_COLUMNS,
    REQUEST_COLUMNS,
    parse_logins,
    parse_requests,
)
from logwarden.sources.tables import Source, stream_table
from logwarden.streaming.runner import (
    RUN_TO_COMPLETION,
    RunMode,
    for_each_batch,
    run_query,
)
from logwarden.streaming.stretches import collect_time_spans


def request_log_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: RunMode = RUN_TO_COMPLETION,
) -> DataFrame:
    """Stream parsed request lines into ``requests``, partitioned by day, and return the valid rows.

    Malformed lines are stored unchanged in the ``status=quarantined`` partition, each with a reason.
    """
    parsed_df = parse_requests(stream_table(spark, source, "req_log"))
    return _load(
        parsed_df,
        REQUEST_COLUMNS,
        "timest",
        resolve_output_folder(spark, output),
        "requests",
        run,
    )


def login_log_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: RunMode = RUN_TO_COMPLETION,
) -> DataFrame:
    """Stream parsed login lines into ``logins``, partitioned by day, and return the valid rows.

    Malformed lines are stored unchanged in the ``status=quarantined`` partition, each with a reason.
    """
    parsed_df = parse_logins(stream_table(spark, source, "login_log"))
    return _load(
        parsed_df,
        LOGIN_COLUMNS,
        "event_time",
        resolve_output_folder(spark, output),
        "logins",
        run,
    )


def login_dedup_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: RunMode = RUN_TO_COMPLETION,
) -> DataFrame:
    """Deduplicate logins so that one attempt cannot count twice in an alert.

    Duplicates may arrive arbitrarily far apart, so each micro-batch is checked against the
    :func:`distinct_logins` table. The record with the earliest arrival time is kept, replacing the
    stored one if they are delivered out of order.
    """
    folder = resolve_output_folder(spark, output)
    table = distinct_logins(spark, folder)
    fallback_id = when(col("event_time").isNull(), col("msg_id")).alias("timeless_id")
    dedup_key = struct(*LOGIN_COLUMNS, "login_time", fallback_id)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_df = table.read()
        if not table.is_blank:
            batch_df = materialize(batch_df)
            batch_keys_df = batch_df.select(dedup_key.alias("login")).distinct()
            stored_df = table.during(
                *collect_time_spans(batch_df, "login_time"),
                keep=lambda df: df.join(
                    batch_keys_df, dedup_key == col("login"), "left_semi"
                ),
            )
        deduped_df = (
            batch_df.unionByName(stored_df)
            .groupBy(*LOGIN_COLUMNS, "login_time", fallback_id)
            .agg(F.min(struct("arrived_at", "msg_id")).alias("first"))
        )
        table.upsert(
            table.differences(stored_df, deduped_df.select("*", "first.*")),
            batch_id=batch_id,
        )

    login_time = coalesce("event_time", arrival_ms())
    logins_df = stream_table(spark, source, "logins").withColumn(
        "login_time", login_time
    )
    for_each_batch(logins_df, upsert_batch, folder, run)
    return table.read().drop("login_time")


def distinct_logins(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by :func:`login_dedup_stream`, with one row per login.

    ``login_time`` is the event time, falling back to the arrival time, and is the same for all
    duplicates of a login.
    """
    schema = f"{schemas.LOGINS_SCHEMA}, login_time bigint"
    return KeyedTable(
        spark, f"{output}/logins", schema, ["msg_id"], times=["login_time"]
    )


def _load(
    parsed_df: DataFrame,
    columns: Sequence[str],
    time_col: str,
    folder: str,
    table_name: str,
    run: RunMode,
) -> DataFrame:
    """Load parsed lines into a partitioned Parquet table and return the valid rows.

    Valid and malformed lines share one file sink, so each is parsed once and committed exactly once.
    """
    is_valid = col("fault").isNull()
    typed_cols = {
        **{name: col(name) for name in columns},
        "ts": timestamp_millis(time_col),
        "event_day": utc_date(time_col),
    }
    output_df = parsed_df.select(
        "msg_id",
        "arrived_at",
        *[when(is_valid, value).alias(name) for name, value in typed_cols.items()],
        when(~is_valid, col("line")).alias("line"),
        col("fault").alias("reason"),
        when(is_valid, "loaded").otherwise("quarantined").alias("status"),
    )
    path = f"{folder}/{table_name}"
    writer = output_df.writeStream.format("parquet").partitionBy("status", "event_day")
    run_query(writer.option("path", path), folder, run)
    stored_df = parsed_df.sparkSession.read.schema(output_df.schema).parquet(path)
    return stored_df.filter("status = 'loaded'").select("msg_id", *typed_cols)
