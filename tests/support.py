"""Helpers for writing small test tables and comparing results with reference SQL."""

import os
import uuid
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from logwarden import schemas

# 2020-09-14 00:00:00 UTC, in epoch milliseconds.
MIDNIGHT = 1_600_041_600_000

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def create_session(spark: SparkSession, options: dict) -> SparkSession:
    session = spark.newSession()
    for name, value in options.items():
        session.conf.set(name, str(value))
    return session


def measure_shuffle_bytes(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Run ``action`` and return the shuffle bytes written by each stage."""
    return [stage.shuffleWriteBytes() for stage in collect_stage_metrics(spark, action)]


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the Spark metrics for each stage."""
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    jvm_context = context._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty(120_000)
    jobs = map(
        context.statusTracker().getJobInfo,
        jvm_context.statusTracker().getJobIdsForTag(tag),
    )
    # Adaptive query execution runs each shuffle as the final stage of a separate job.
    stage_ids = sorted({max(job.stageIds) for job in jobs if len(job.stageIds)})
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    """Write rows to Parquet using the table's schema. Pass timestamps as epoch milliseconds."""
    columns = {}
    for position, column in enumerate(schemas.TABLE_SCHEMAS[table].split(", ")):
        name, data_type = column.split()
        values = [row[position] for row in rows]
        if data_type == "timestamp":
            values = [int(value * 1000) for value in values]
        columns[name] = pa.array(values, _ARROW_TYPES[data_type])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_tables(folder: Path, **tables: list[tuple]) -> Path:
    """Write every table to ``folder`` and return it. Unspecified tables are written empty."""
    for table in schemas.TABLE_SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return folder


def append_stream_files(folder: Path, **tables: list[tuple]) -> Path:
    """Append a file to each given table, with increasing mtimes so streams read them in order."""
    for table, rows in tables.items():
        table_path = folder / f"{table}.parquet"
        file_index = len(list(table_path.glob("*")))
        staging_path = table_path / "_incoming"
        write_rows(staging_path, table, rows)
        os.utime(staging_path, (0, MIDNIGHT / 1000 + file_index))
        staging_path.rename(table_path / f"{file_index}.parquet")
    return folder


def make_request_line(
    timestamp_ms: int, url: str, user: int = 1, ip: str = "10.0.0.1"
) -> str:
    return f"{timestamp_ms},event:view,reqUri:{url},ip:{ip},userId:{user}"


def make_login_line(
    timestamp_ms: int, user: int, status: str, ip: str = "10.0.0.1"
) -> str:
    return (
        f"{timestamp_ms},event:login,requestUri:/login,ip:{ip},username:{user},{status}"
    )


def logins(*attempts: tuple) -> list[tuple]:
    """Build on-time login messages from (ms after midnight, user, status) tuples."""
    return [
        (
            10 * offset_ms + fields[0],
            MIDNIGHT + offset_ms,
            make_login_line(MIDNIGHT + offset_ms, *fields),
        )
        for offset_ms, *fields in attempts
    ]


def requests(*views: tuple) -> list[tuple]:
    """Build on-time request messages from (ms after midnight, url[, user]) tuples."""
    return [
        (
            offset_ms,
            MIDNIGHT + offset_ms,
            make_request_line(MIDNIGHT + offset_ms, *fields),
        )
        for offset_ms, *fields in views
    ]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def connect_duckdb(folder: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect()
    for table in schemas.TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    return connection


def load_reference_sql(job: Callable) -> str | None:
    """Return the job's reference SQL from its sibling ``_sql`` module, or None if undefined."""
    module = f"{job.__module__}_sql"
    return (
        getattr(import_module(module), job.__name__.upper(), None)
        if find_spec(module)
        else None
    )


def assert_matches_sql(result: DataFrame, sql: str, folder: Path) -> int:
    """Assert schema and rows match ``sql`` (doubles to nine digits) and return the row count."""
    connection = connect_duckdb(folder)
    actual = result.toArrow()
    connection.register("actual", actual)
    connection.execute(f"CREATE TABLE expected AS {sql}")

    def get_schema(table: str) -> list[tuple]:
        return [
            column[:2] for column in connection.execute(f"DESCRIBE {table}").fetchall()
        ]

    assert get_schema("actual") == get_schema("expected")
    select_list = ", ".join(
        f"printf('%.8e', \"{name}\")" if data_type == "DOUBLE" else f'"{name}"::VARCHAR'
        for name, data_type in get_schema("actual")
    )

    def except_all(table: str, other: str) -> list[tuple]:
        query = f"SELECT {select_list} FROM {table} EXCEPT ALL SELECT {select_list} FROM {other}"
        return connection.execute(query).fetchall()

    unexpected = except_all("actual", "expected")
    missing = except_all("expected", "actual")
    assert not (
        unexpected or missing
    ), f"surplus: {unexpected[:3]}, missing: {missing[:3]}"
    return actual.num_rows
