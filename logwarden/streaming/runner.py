"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from logwarden.scratch import scratch_scope

# Called with the progress of each non-empty micro-batch.
ProgressCallback = Callable[[StreamingQueryProgress], None]

_REPORT_INTERVAL_SECONDS = 5


@dataclass(frozen=True)
class RunMode:
    """Trigger and termination settings for a streaming job.

    By default the job processes all available data, treats the input as complete and flushes the
    results held back for late data. With ``more_to_come`` it stops at the same point but leaves
    them pending. With a trigger interval in ``every``, such as ``"5 seconds"``, it runs until it is
    stopped. ``echo`` is the maximum number of result rows to print per micro-batch.
    """

    every: str | None = None
    more_to_come: bool = False
    echo: int = 0

    @property
    def ends_input(self) -> bool:
        """Whether the input is considered complete after this run."""
        return self.every is None and not self.more_to_come

    def show(self, title: str, df: DataFrame) -> None:
        """Print new results if ``echo`` is set."""
        if self.echo:
            print(f"{title}>")
            df.show(self.echo, truncate=False)


RUN_TO_COMPLETION = RunMode()
RUN_INCREMENTALLY = RunMode(more_to_come=True)


@contextmanager
def running(
    writer: DataStreamWriter, checkpoint: str, run: RunMode
) -> Iterator[StreamingQuery]:
    """Start a query and stop it on exit, letting an ``availableNow`` query finish first."""
    trigger = {"processingTime": run.every} if run.every else {"availableNow": True}
    query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    try:
        yield query
        if not run.every or query.exception():
            query.awaitTermination()
    finally:
        query.stop()


def run_query(
    writer: DataStreamWriter,
    folder: str,
    run: RunMode,
    on_progress: ProgressCallback | None = None,
) -> None:
    """Run a query in the given ``run`` mode, checkpointing under the job's ``folder``."""
    with running(writer, f"{folder}/checkpoint", run) as query:
        last_reported_id, terminated = -1, False
        while not terminated:
            terminated = query.awaitTermination(_REPORT_INTERVAL_SECONDS)
            for progress in query.recentProgress if on_progress else ():
                if progress.numInputRows and progress.batchId > last_reported_id:
                    on_progress(progress)
                    last_reported_id = progress.batchId


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    folder: str,
    run: RunMode,
    on_progress: ProgressCallback | None = None,
) -> None:
    """Call ``handler`` at least once per micro-batch, re-raising its exceptions unwrapped."""
    errors = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            with scratch_scope():
                handler(batch_df, batch_id)
        except Exception as error:
            errors.append(error)
            raise

    try:
        run_query(
            stream.writeStream.foreachBatch(process_batch), folder, run, on_progress
        )
    except StreamingQueryException:
        if errors:
            raise errors[0] from None
        raise


def run_concurrently(*tasks: Callable[[], object]) -> list:
    """Run tasks concurrently in the caller's job group and scratch scope; return their results."""
    inherit_properties = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(task)) for task in tasks
        ]
        return [future.result() for future in futures]
