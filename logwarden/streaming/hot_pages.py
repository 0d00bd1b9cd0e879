"""Streaming jobs that count and rank the most requested pages."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    least,
    lit,
    timestamp_millis,
    unix_millis,
    when,
)
from pyspark.sql.streaming.listener import StreamingQueryProgress

from logwarden.functions.frames import literal_rows
from logwarden.functions.times import DAY, HOUR, MINUTE, arrival_ms, floor_to
from logwarden.operators.lateness import WINDOW_GRACE_PERIOD, is_within_grace_period
from logwarden.operators.sketches import find_frequent_pages, merge_summaries, summarize
from logwarden.operators.windows import HOT_WINDOWS, rankings
from logwarden.plans.flags import open_seeded_store
from logwarden.scratch import materialize, resolve_output_folder, save
from logwarden.sinks.keyed_table import HOUR_SLOTS, KeyedTable, hash_buckets
from logwarden.sinks.store import Publisher, Store
from logwarden.sources.formats import (
    parse_requests,
    filter_readable,
    unreadable,
    with_fault,
)
from logwarden.sources.tables import Source, stream_table
from logwarden.streaming.batches import Batch, PendingResults, consume
from logwarden.streaming.inputs import request_stream
from logwarden.streaming.runner import (
    RUN_TO_COMPLETION,
    RunMode,
    for_each_batch,
    running,
)
from logwarden.streaming.stretches import AffectedPeriods

log = logging.getLogger(__name__)

PAGE_COUNTS_SCHEMA = "window_end bigint, url string, cnt bigint"
RANKINGS_SCHEMA = "window_end bigint, ranking string, top_count bigint"
MINUTE_COUNTS_SCHEMA = (
    "minute_start bigint, url string, cnt bigint, last_arrived_at timestamp"
)

# A heavy hitter gets at least 1/N of an hour's requests. The count error is at most half of that.
HEAVY_HITTER_DIVISOR = 200
HEAVY_HITTER_COUNTERS = 2 * HEAVY_HITTER_DIVISOR

# Maximum forward clock skew expected from a healthy producer.
MAX_CLOCK_LEAD = MINUTE


class HotPages:
    """Incrementally maintains ``page_counts``, ``rankings`` and the ranking in the store.

    Counts are additive and order-independent, so each micro-batch adds its counts and re-ranks only
    the affected windows.
    """

    def __init__(self, spark: SparkSession, folder: str, store: Store, run: RunMode):
        keys = ["window_end", "url"]
        time_cols = ["window_end"]
        path = f"{folder}/page_counts"
        self.counts = KeyedTable(
            spark,
            path,
            PAGE_COUNTS_SCHEMA,
            keys,
            combine=_sum_page_counts,
            times=time_cols,
        )
        self._rankings = KeyedTable(
            spark, f"{folder}/rankings", RANKINGS_SCHEMA, time_cols, times=time_cols
        )
        self._store = store
        self.results = PendingResults(
            "rankings", self._rankings, ["req_log"], WINDOW_GRACE_PERIOD - 1, run
        )

    def apply(self, batch: Batch) -> None:
        """Process one micro-batch."""
        self.results.update(
            batch, rankings(self._recounted(batch)) if batch.sizes["req_log"] else None
        )
        closed_range = self._store.ranked_window, self.results.due_before(batch) - 1
        self._store.put_newest_ranking(self._rankings.during(closed_range))

    def _recounted(self, batch: Batch) -> DataFrame:
        views_df = (
            HOT_WINDOWS.assign(batch.messages["req_log"], "timest")
            .filter(is_within_grace_period())
            .selectExpr("window_end", "req_uri AS url", "1L AS cnt")
        )
        is_initial_load = self.counts.is_blank
        self.counts.upsert(_sum_page_counts(views_df), batch_id=batch.number)
        affected_periods = AffectedPeriods(
            views_df, [], "window_end", HOT_WINDOWS.slide
        )
        return (
            self.counts.read()
            if is_initial_load
            else affected_periods.read(self.counts)
        )


def hot_pages_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: RunMode = RUN_TO_COMPLETION,
    publisher: Publisher | None = None,
) -> DataFrame:
    """Rank the two most requested pages in each ten-second window and publish the latest ranking.

    A window closes two seconds after its end in broker time and excludes lines that arrive later.
    Writes ``page_counts`` and ``rankings``, updates ``hoturl`` in ``store``, and returns the
    rankings. Malformed lines are quarantined in ``set_aside``.
    """
    folder = resolve_output_folder(spark, output)
    hot_pages = HotPages(spark, folder, Store(spark, f"{folder}/store", publisher), run)
    consume(
        source, {"req_log": request_stream(spark, source)}, hot_pages.apply, folder, run
    )
    return hot_pages.results.read()


def hot_pages_watermarked(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: RunMode = RUN_TO_COMPLETION,
) -> DataFrame:
    """Rank hot pages using an event-time watermark, for sources with no useful arrival time.

    A window closes once a request two seconds past its end has been seen, so the last windows stay
    open until more data arrives, and which late lines are counted depends on batch boundaries.
    Writes and returns ``rankings``, and updates ``hoturl`` in ``store``.

    Malformed lines are quarantined in ``set_aside``, as are lines timestamped over a minute after
    their arrival or the current time, which would close all windows. ``dropped`` records, per
    micro-batch, the number of page counts that Spark dropped because their window had closed.
    """
    folder = resolve_output_folder(spark, output)
    store = Store(spark, f"{folder}/store")
    table = KeyedTable(
        spark,
        f"{folder}/rankings",
        RANKINGS_SCHEMA,
        ["window_end"],
        times=["window_end"],
    )
    max_allowed_time = (
        least(arrival_ms(), unix_millis(current_timestamp())) + MAX_CLOCK_LEAD
    )
    parsed_df = with_fault(
        parse_requests(stream_table(spark, source, "req_log")),
        when(col("timest") > max_allowed_time, "dated_ahead"),
    )
    window = F.window(
        "ts", f"{HOT_WINDOWS.size} milliseconds", f"{HOT_WINDOWS.slide} milliseconds"
    )
    counts_df = (
        filter_readable(parsed_df)
        .withColumn("ts", timestamp_millis("timest"))
        .withWatermark("ts", f"{WINDOW_GRACE_PERIOD} milliseconds")
        .groupBy(window, "req_uri")
        .count()
        .selectExpr(
            "unix_millis(window.end) AS window_end", "req_uri AS url", "count AS cnt"
        )
    )

    def publish_rankings(closed_windows_df: DataFrame, batch_id: int) -> None:
        rankings_df = materialize(rankings(closed_windows_df))
        table.upsert(rankings_df)
        run.show("rankings", rankings_df)
        store.put_newest_ranking(rankings_df)

    def report_dropped_rows(progress: StreamingQueryProgress) -> None:
        if num_dropped := sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        ):
            log.warning(
                "batch %d: %d page counts came too late", progress.batchId, num_dropped
            )
            metrics_df = literal_rows(
                spark, [{"page_counts": num_dropped}], "page_counts bigint"
            )
            save(metrics_df, f"{folder}/dropped/batch={progress.batchId}")

    quarantine_writer = unreadable(parsed_df).writeStream.option(
        "path", f"{folder}/set_aside"
    )
    with running(
        quarantine_writer.format("parquet"), f"{folder}/set_aside_checkpoint", run
    ):
        for_each_batch(counts_df, publish_rankings, folder, run, report_dropped_rows)
    return table.read()


def hot_url_store_upsert(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: RunMode = RUN_TO_COMPLETION,
) -> DataFrame:
    """Upsert the latest window's ranking into the store as ``hoturl``, even if the window is open.

    Only that window's counts are retained, so a line for an older window cannot overwrite the
    ranking, regardless of when it arrives. Returns all store entries.
    """
    folder = resolve_output_folder(spark, output)
    store = open_seeded_store(spark, source, folder)
    latest_counts = KeyedTable(
        spark,
        f"{folder}/newest_counts",
        PAGE_COUNTS_SCHEMA,
        ["url"],
        hash_buckets("url"),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        def merge_latest_window(stored_df: DataFrame) -> DataFrame:
            combined_df = stored_df.unionByName(batch_df)
            (max_window_end,) = combined_df.agg(F.max("window_end")).first()
            return _sum_page_counts(
                combined_df.filter(col("window_end") == max_window_end)
            )

        latest_counts.rewrite(merge_latest_window, batch_id)
        store.put_newest_ranking(rankings(latest_counts.read()))

    last_window_end = (floor_to("timest", HOT_WINDOWS.slide) + HOT_WINDOWS.size).alias(
        "window_end"
    )
    views_df = _page_view_stream(spark, source).select(
        last_window_end, "url", lit(1).alias("cnt")
    )
    for_each_batch(views_df, upsert_batch, folder, run)
    return store.read()


def page_minute_counts_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: RunMode = RUN_TO_COMPLETION,
) -> DataFrame:
    """Maintain request counts per page and minute in ``minute_counts``, including all late data."""
    folder = resolve_output_folder(spark, output)
    keys = ["minute_start", "url"]

    def aggregate_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*keys).agg(
            F.sum("cnt").alias("cnt"), F.max("last_arrived_at").alias("last_arrived_at")
        )

    path = f"{folder}/minute_counts"
    table = KeyedTable(
        spark,
        path,
        MINUTE_COUNTS_SCHEMA,
        keys,
        combine=aggregate_counts,
        times=["minute_start"],
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(aggregate_counts(batch_df), batch_id=batch_id)

    views_df = _page_view_stream(spark, source).select(
        floor_to("timest", MINUTE).alias("minute_start"),
        "url",
        lit(1).alias("cnt"),
        col("arrived_at").alias("last_arrived_at"),
    )
    for_each_batch(views_df, upsert_batch, folder, run)
    return table.read()


def approx_hot_pages_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: RunMode = RUN_TO_COMPLETION,
) -> DataFrame:
    """Track each hour's heavy hitters with 400 counters, regardless of page cardinality.

    Every page with at least 0.75% of an hour's requests is reported, and none with under 0.5%.
    Counts are never overestimated, and are underestimated by at most 0.25% of the hourly total.
    """
    folder = resolve_output_folder(spark, output)
    summaries = KeyedTable(
        spark,
        f"{folder}/hour_summaries",
        "hour_start bigint, url string, cnt bigint",
        ["hour_start", "url"],
        expr(f"pmod(hour_start DIV {DAY}, {HOUR_SLOTS})"),
        combine=lambda df: merge_summaries(df, "hour_start", HEAVY_HITTER_COUNTERS),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        summaries.upsert(
            summarize(batch_df, "hour_start", HEAVY_HITTER_COUNTERS), batch_id=batch_id
        )

    hour_start = floor_to("timest", HOUR).alias("hour_start")
    views_df = _page_view_stream(spark, source).select(
        hour_start, "url", lit(1).alias("cnt")
    )
    for_each_batch(views_df, upsert_batch, folder, run)
    heavy_hitters_df = find_frequent_pages(
        summaries.read(), "hour_start", HEAVY_HITTER_DIVISOR
    )
    return heavy_hitters_df.selectExpr(
        "hour_start", "url", "cnt AS approx_cnt", "total AS hour_total"
    )


def _sum_page_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_end", "url").agg(F.sum("cnt").alias("cnt"))


def _page_view_stream(spark: SparkSession, source: Source) -> DataFrame:
    return filter_readable(request_stream(spark, source)).withColumnRenamed(
        "req_uri", "url"
    )
