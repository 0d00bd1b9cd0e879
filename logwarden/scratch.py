"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table truncates lineage, survives executor loss and gives the optimizer accurate
size statistics.
"""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from logwarden.files import NewFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"

# Divide Parquet's default buffer sizes for one file among a task's concurrent writers.
_MAX_OPEN_FILES = 8
_SHARED_BUFFERS = {
    "parquet.block.size": 128 * 2**20 // _MAX_OPEN_FILES,
    "parquet.page.size": 2**20 // _MAX_OPEN_FILES,
    "parquet.dictionary.page.size": 2**20 // _MAX_OPEN_FILES,
}

_scoped_folders: ContextVar[list[NewFolder] | None] = ContextVar(
    "scratch", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``; only a local session may go without one."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new folder that is deleted on application exit."""
    if output is not None:
        return str(output).rstrip("/")
    return NewFolder(spark, shared_folder(spark), "logwarden-output").until_exit().path


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Let a task write to several table partitions concurrently, to avoid sorting its rows.

    The setting persists for the session, so it is meant for an isolated one, such as a stream's.
    """
    spark.conf.set(_OPEN_FILES, _MAX_OPEN_FILES)


def save(rows: DataFrame, path: str, split_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back.

    After :func:`enable_concurrent_writers`, the table is partitioned by the ``split_by`` columns to
    allow partition pruning. There should be fewer than eight partitions.
    """
    writer = rows.write.mode("overwrite")
    if split_by and int(rows.sparkSession.conf.get(_OPEN_FILES)) >= _MAX_OPEN_FILES:
        writer = writer.partitionBy(*split_by).options(**_SHARED_BUFFERS)
    writer.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_with_metrics(
    rows: DataFrame, path: str, split_by: Sequence[str] = (), **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`save`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    observed = rows.observe(
        observation, *[expr.alias(name) for name, expr in metrics.items()]
    )
    return save(observed, path, split_by), observation.get


def materialize(rows: DataFrame, split_by: Sequence[str] = ()) -> DataFrame:
    """Compute ``rows`` once into a scratch table, kept until the scope or application exits."""
    return save(rows, _scratch_path(rows.sparkSession), split_by)


def materialize_with_metrics(
    rows: DataFrame, split_by: Sequence[str] = (), **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    return save_with_metrics(
        rows, _scratch_path(rows.sparkSession), split_by, **metrics
    )


def materialize_compactly(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, for steps that shuffle roughly the full input volume.

    The table uses stronger compression (zstd), and Spark deletes the step's shuffle files right
    after the write, so peak disk usage is that of the largest step rather than of all steps.
    """
    spark = rows.sparkSession
    path = _scratch_path(spark)
    previous_setting = spark.conf.get(_RELEASE_SHUFFLES)
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        if previous_setting != "true":
            spark.conf.set(_RELEASE_SHUFFLES, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables materialized in this scope, so streams do not accumulate them."""
    created_folders: list[NewFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.discard()


@contextmanager
def working_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a :func:`scratch_scope` and yield a function to materialize results that outlive it.

    The function runs :func:`materialize_compactly` in the enclosing scope.
    """
    materialize_in_outer_scope = partial(copy_context().run, materialize_compactly)
    with scratch_scope():
        yield materialize_in_outer_scope


def _scratch_path(spark: SparkSession) -> str:
    folder = NewFolder(spark, shared_folder(spark), "logwarden-scratch").until_exit()
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append(folder)
    return f"{folder.path}/rows"
