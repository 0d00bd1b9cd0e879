"""Micro-batch processing of parsed messages, for jobs that store results in keyed tables.

Spark's keyed state would skew all logins for an attacked account onto one task, and its watermark
drops late data depending on batch boundaries. These jobs use the batch operators instead: each
micro-batch recomputes the affected keys and time ranges from its own messages and the surrounding
history. Late data needs no special handling, and results never depend on batch boundaries.

Spark's checkpoint is the only record of progress. A job commits a batch's messages last, and all
earlier steps are idempotent.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, expr, lit, when

from logwarden import settings
from logwarden.functions.frames import empty, union_by_name
from logwarden.functions.times import MIN_TIME, MAX_TIME, arrival_ms, now_ms
from logwarden.operators.lateness import LATE
from logwarden.scratch import enable_concurrent_writers, materialize_with_metrics, save
from logwarden.sinks.keyed_table import KeyedTable
from logwarden.sources.formats import filter_readable, raise_on_unreadable, unreadable
from logwarden.sources.tables import Source, get_topic
from logwarden.streaming.runner import RunMode, for_each_batch, run_concurrently

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Batch:
    """A micro-batch with the valid messages, message count and latest arrival time per topic."""

    number: int | None
    messages: Mapping[str, DataFrame]
    sizes: Mapping[str, int]
    newest: Mapping[str, int]
    ends_input: bool

    def new_to(self, table: KeyedTable) -> "Batch":
        """Return this batch, or a copy without messages if ``table`` has already applied it."""
        if not table.has_applied(self.number):
            return self
        empty_dfs = {name: df.limit(0) for name, df in self.messages.items()}
        return replace(
            self, number=None, messages=empty_dfs, sizes=dict.fromkeys(empty_dfs, 0)
        )

    def store(
        self,
        topic: str,
        table: KeyedTable,
        after: Callable[[], None] = lambda: None,
        **marks: int,
    ) -> None:
        """Append a topic's messages to ``table`` exactly once.

        The files are staged concurrently with ``after`` and committed only once it succeeds.
        """
        messages_df = self.messages[topic] if self.sizes[topic] else None
        commit, _ = run_concurrently(
            lambda: table.stage(messages_df, batch_id=self.number, **marks), after
        )
        commit()


def consume(
    source: Source,
    topics: Mapping[str, DataFrame],
    process_batch: Callable[[Batch], None],
    folder: str,
    run: RunMode,
    strict: bool = False,
) -> None:
    """Call ``process_batch`` for each micro-batch of the parsed streams in ``topics``.

    Rejected lines are quarantined in ``set_aside``; with ``strict``, a malformed line fails the job.
    If ``run.ends_input`` is set, the last batch is marked as the end of input. When the last batch
    is not known in advance, an extra empty batch carries that marker.
    """
    tagged_df = union_by_name(
        *[stream.withColumn("topic", lit(name)) for name, stream in topics.items()]
    )
    empty_dfs = {
        name: empty(tagged_df.sparkSession, filter_readable(topics[name]).schema)
        for name in topics
    }
    is_single_batch = run.ends_input and not any(
        get_topic(source, name).is_paced for name in topics
    )
    input_ended = False

    def handle_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal input_ended
        # Ignore future arrival times, which can occur in lines read from text files.
        arrival_time = when(arrival_ms() <= now_ms(), arrival_ms())
        metric_exprs = {
            name: array(
                expr(f"count_if(topic = '{name}' AND fault IS NULL)"),
                coalesce(
                    F.max(when(col("topic") == name, arrival_time)), lit(MIN_TIME)
                ),
            )
            for name in topics
        }
        enable_concurrent_writers(batch_df.sparkSession)
        lines_df, metrics = materialize_with_metrics(
            batch_df.withColumn("usable", col("fault").isNull()),
            split_by=["topic", "usable"],
            faults=count("fault"),
            **metric_exprs,
        )
        counts, latest_arrivals = (
            {name: metrics[name][i] for name in topics} for i in range(2)
        )
        log.info(
            "batch %d: %s messages, %d set aside", batch_id, counts, metrics["faults"]
        )
        rejected_df = unreadable(lines_df.filter("NOT usable"), "topic")
        if strict:
            raise_on_unreadable(rejected_df.filter(col("reason") != LATE))
        messages = {
            name: lines_df.filter(
                f"{counts[name] > 0} AND topic = '{name}' AND usable"
            ).select(*empty_dfs[name].columns)
            for name in topics
        }
        tasks = [
            lambda: process_batch(
                Batch(batch_id, messages, counts, latest_arrivals, is_single_batch)
            )
        ]
        if metrics["faults"] or not batch_id:
            tasks.append(
                lambda: save(rejected_df, f"{folder}/set_aside/batch={batch_id}")
            )
        run_concurrently(*tasks)
        input_ended = is_single_batch

    for_each_batch(tagged_df, handle_micro_batch, folder, run)
    if run.ends_input and not input_ended:
        process_batch(
            Batch(
                None,
                empty_dfs,
                dict.fromkeys(topics, 0),
                dict.fromkeys(topics, MIN_TIME),
                True,
            )
        )


@dataclass(frozen=True)
class PendingResults:
    """A table of results that are buffered until they are *due*.

    An arrival-time watermark tracks the slowest of ``topics``, and a result is due once the
    watermark is more than ``wait`` past its timestamp. After that, only a message from a lagging
    partition can change it.
    """

    name: str
    table: KeyedTable
    topics: Sequence[str]
    wait: int
    run: RunMode

    def due_before(self, batch: Batch | None = None) -> int:
        """Return the exclusive cutoff time for due results, accounting for ``batch`` if given."""
        if batch and batch.ends_input:
            return MAX_TIME
        slack_ms = settings.ARRIVAL_SLACK_MS.of(self.table.spark)
        return min(self._newest(batch).values()) - slack_ms - self.wait

    def update(
        self,
        batch: Batch,
        changes_df: DataFrame | None,
        after: Callable[[], None] = lambda: None,
    ) -> None:
        """Commit a batch's changes and advance the watermark once ``after`` succeeds."""
        newly_due_range = self.due_before(), self.due_before(batch) - 1
        commit, _ = run_concurrently(
            lambda: self.table.stage(changes_df, **self._newest(batch)), after
        )
        commit()
        if self.run.echo:
            self.run.show(self.name, self.table.during(newly_due_range))

    def read(self) -> DataFrame:
        """Return the results that are due, or all results if ``run.ends_input`` is set."""
        if self.run.ends_input:
            return self.table.read()
        return self.table.during((MIN_TIME, self.due_before() - 1))

    def _newest(self, batch: Batch | None) -> dict[str, int]:
        arrival_maps = [self.table.marks, batch.newest if batch else {}]
        return {
            name: max(arrivals.get(name, MIN_TIME) for arrivals in arrival_maps)
            for name in self.topics
        }
