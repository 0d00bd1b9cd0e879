"""Readers for the jobs' named input tables.

Every job takes a ``source``: either a data directory with one ``<name>.parquet`` file or directory
per table, or a mapping from table names to topics.
"""

from collections.abc import Mapping
from dataclasses import replace
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from logwarden import schemas
from logwarden.functions.fields import FAIL, has_status
from logwarden.sinks.loaded_table import LoadedTable
from logwarden.sources.formats import parse_logins, parse_requests, filter_readable
from logwarden.sources.topics import Topic

Source = str | PathLike | Mapping[str, Topic]


class MissingInputError(ValueError):
    """Raised when a job reads a table that is not configured in its source."""


def get_topic(source: Source, name: str) -> Topic:
    """Resolve the table ``name`` to its topic in ``source``."""
    if not isinstance(source, Mapping):
        return Topic(f"{str(source).rstrip('/')}/{name}.parquet")
    if name not in source:
        raise MissingInputError(
            f"this job reads {name}, but no location was given for it"
        )
    return replace(source[name], timed=name != "login_rule")


def read_table(
    spark: SparkSession, source: Source, name: str, *required_cols: str
) -> DataFrame:
    """Read a table with its declared schema, dropping rows with nulls in ``required_cols``."""
    topic = get_topic(source, name)
    schema = schemas.TABLE_SCHEMAS[name]
    table = LoadedTable(spark, topic.location, schema)
    df = (
        table.read()
        if name == "requests" and table.was_compacted
        else topic.read(spark, schema)
    )
    if required_cols:
        df = df.filter(
            " AND ".join(f"{column} IS NOT NULL" for column in required_cols)
        )
    return df


def read_history(
    spark: SparkSession, source: Source, name: str, *required_cols: str
) -> DataFrame:
    """Read a table like :func:`read_table`, adding ``row_no`` to split skewed duplicate groups."""
    df = read_table(spark, source, name, *required_cols)
    return df.selectExpr("*", f"_metadata.row_index AS {schemas.ROW_NO}")


def stream_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a table as a stream with its declared schema."""
    return get_topic(source, name).stream(spark, schemas.TABLE_SCHEMAS[name])


def read_request_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the request topic and return the valid rows, with ``req_uri`` renamed to ``url``."""
    requests = filter_readable(parse_requests(read_table(spark, source, "req_log")))
    return requests.withColumnRenamed("req_uri", "url")


def read_login_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the login topic and return the valid rows."""
    return filter_readable(parse_logins(read_table(spark, source, "login_log")))


def read_page_views(
    spark: SparkSession, source: Source, *required_cols: str
) -> DataFrame:
    """Read stored requests with a non-null timestamp and URI, renaming ``req_uri`` to ``url``."""
    requests = read_table(
        spark, source, "requests", "timest", "req_uri", *required_cols
    )
    return requests.withColumnRenamed("req_uri", "url")


def read_user_logins(spark: SparkSession, source: Source) -> DataFrame:
    """Read stored logins that have the user ID and event time needed for per-user ordering."""
    return read_history(spark, source, "logins", "user_id", "event_time")


def read_failed_logins(
    spark: SparkSession, source: Source, *required_cols: str
) -> DataFrame:
    """Read stored failed logins with non-null ``user_id``, ``ip`` and ``required_cols``."""
    return read_table(spark, source, "logins", "user_id", "ip", *required_cols).filter(
        has_status(FAIL)
    )
