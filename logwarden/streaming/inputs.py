"""Parsed streams for the three input topics. Rejected lines have their reason in ``fault``."""

from pyspark.sql import DataFrame, SparkSession

from logwarden import schemas
from logwarden.operators.lateness import late_rejection_reason
from logwarden.operators.rules import change_rejection_reason
from logwarden.sinks.keyed_table import KeyedTable
from logwarden.sources.formats import (
    LOGIN_COLUMNS,
    RULE_COLUMNS,
    parse_logins,
    parse_requests,
    parse_rules,
    project_for_storage,
    with_fault,
)
from logwarden.sources.tables import Source, stream_table


def request_stream(
    spark: SparkSession, source: Source, *extra_cols: str, punctual: bool = False
) -> DataFrame:
    """Stream requests with their time, URI and ``extra_cols``; ``punctual`` rejects late ones."""
    parsed_df = parse_requests(stream_table(spark, source, "req_log"))
    if punctual:
        parsed_df = with_fault(parsed_df, late_rejection_reason("timest"))
    return project_for_storage(parsed_df, "timest", "req_uri", *extra_cols)


def login_stream(
    spark: SparkSession, source: Source, *, punctual: bool = True
) -> DataFrame:
    """Stream logins, marking late ones as rejected if ``punctual`` is set."""
    parsed_df = parse_logins(stream_table(spark, source, "login_log"))
    if punctual:
        parsed_df = with_fault(parsed_df, late_rejection_reason("event_time"))
    return project_for_storage(parsed_df, *LOGIN_COLUMNS)


def login_history(spark: SparkSession, folder: str) -> KeyedTable:
    """Return a job's table of processed ``logins``, used as context for later arrivals."""
    return KeyedTable(
        spark, f"{folder}/logins", schemas.LOGINS_SCHEMA, times=["event_time"]
    )


def rule_stream(spark: SparkSession, source: Source) -> DataFrame:
    """Stream rule changes, marking invalid ones as rejected."""
    parsed_df = parse_rules(stream_table(spark, source, "login_rule"))
    return project_for_storage(
        with_fault(parsed_df, change_rejection_reason()), *RULE_COLUMNS
    )
