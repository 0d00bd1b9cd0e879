"""Batch reports on the most requested pages in the stored request logs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lag, when

from logwarden.functions.times import HOUR, MINUTE, floor_to, utc_date
from logwarden.operators.timeline import so_far
from logwarden.operators.windows import (
    HOT_PAGES,
    HOT_WINDOWS,
    Windows,
    page_window_spec,
    top_pages,
    top_pages_with_pruning,
)
from logwarden.plans.ingest import quarantine_and_select
from logwarden.scratch import resolve_output_folder
from logwarden.sinks.day_table import ALL_DAYS, DayRange, overwrite_owned_days
from logwarden.sources.formats import parse_requests
from logwarden.sources.tables import Source, read_page_views, read_table, get_topic

TRAILING_HOUR = Windows(size=HOUR, slide=5 * MINUTE)
FIVE_MINUTES = Windows(size=5 * MINUTE, slide=5 * MINUTE)

LEADERBOARD_PAGES = 10


def hot_pages_backfill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Recompute the top two pages per window from the stored log, including late records.

    Overwrites the given ``days`` of ``rankings``, which is partitioned by window end date, and
    returns that table. Without explicit start and end dates, an existing partition is preserved if
    the log has only outlier records for that day. Malformed lines are written to ``quarantine``.
    """
    folder = resolve_output_folder(spark, output)
    parsed = parse_requests(read_table(spark, source, "req_log"))
    in_range = days.hold(col("timest"), lead_in=HOT_WINDOWS.size)
    requests = quarantine_and_select(
        parsed, folder, in_range, "timest", "req_uri AS url"
    )
    top_counts = top_pages(
        HOT_WINDOWS.count(requests, "timest", ["url"]), HOT_PAGES, ["window_end"]
    )
    totals = HOT_WINDOWS.count(requests, "timest", []).withColumnRenamed(
        "cnt", "window_total"
    )
    ranked = (
        top_counts.join(totals, "window_end")
        .filter(days.hold(col("window_end")))
        .select("window_end", "page_rank", "url", "cnt", "window_total")
        .withColumn("event_day", utc_date("window_end"))
    )
    owned_days = days.owned(
        requests, "timest", get_topic(source, "req_log").has_arrivals
    )
    return overwrite_owned_days(ranked, f"{folder}/rankings", owned_days, "window_end")


def sliding_page_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count requests per page in ten-second windows with a five-second slide."""
    counts = HOT_WINDOWS.count(read_page_views(spark, source), "timest", ["url"])
    window_start = (col("window_end") - HOT_WINDOWS.size).alias("window_start")
    return counts.select("window_end", "url", window_start, "cnt")


def hot_pages_last_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the ten most requested pages of the trailing hour, every five minutes."""
    views = read_page_views(spark, source)
    ranked = top_pages_with_pruning(views, "timest", TRAILING_HOUR, LEADERBOARD_PAGES)
    return ranked.select("window_end", "page_rank", "url", "cnt")


def top_pages_by_visitors(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the top ten pages per hour by distinct users, so one client cannot inflate a rank."""
    visitor_counts = (
        read_page_views(spark, source, "user_id")
        .groupBy(floor_to("timest", HOUR).alias("hour_start"), "url")
        .agg(count_distinct("user_id").alias("n_users"), count("*").alias("n_requests"))
    )
    ranked = top_pages(visitor_counts, LEADERBOARD_PAGES, ["hour_start"], by="n_users")
    return ranked.select("hour_start", "page_rank", "url", "n_users", "n_requests")


def hot_page_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Return each streak of consecutive windows in which a page ranked in the top two.

    Streaks are computed within each hour, then merged across hour boundaries.
    """
    counts = HOT_WINDOWS.count(read_page_views(spark, source), "timest", ["url"])
    single_windows = top_pages(counts, HOT_PAGES, ["window_end"]).selectExpr(
        "url",
        "window_end AS first_window_end",
        "window_end AS last_window_end",
        "1L AS n_windows",
        "IF(page_rank = 1, 1L, 0L) AS n_first",
        "cnt AS peak_count",
    )
    hour = floor_to("first_window_end", HOUR)
    inside_hour = (hour < col("first_window_end")) & (
        col("last_window_end") + HOT_WINDOWS.slide < hour + HOUR
    )
    hourly_streaks = _merge_adjacent_streaks(single_windows, among=hour)
    return _merge_adjacent_streaks(hourly_streaks, among=when(inside_hour, hour))


def rising_pages(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the top two pages by request count increase between consecutive five-minute windows."""
    page_window = page_window_spec().orderBy("window_end")
    is_adjacent = (
        lag("window_end").over(page_window) == col("window_end") - FIVE_MINUTES.size
    )
    gains = (
        FIVE_MINUTES.count(read_page_views(spark, source), "timest", ["url"])
        .withColumn(
            "previous_cnt", when(is_adjacent, lag("cnt").over(page_window)).otherwise(0)
        )
        .withColumn("gain", col("cnt") - col("previous_cnt"))
        .filter("gain > 0")
    )
    ranked = top_pages(gains, HOT_PAGES, ["window_end"], by="gain")
    return ranked.select(
        "window_end", "page_rank", "url", "cnt", "previous_cnt", "gain"
    )


def _merge_adjacent_streaks(streaks: DataFrame, among: Column) -> DataFrame:
    """Merge each page's contiguous streaks within each ``among`` partition (gaps and islands)."""
    streak_window = Window.partitionBy("among", "url").orderBy("first_window_end")
    cumulative_duration = (
        F.sum("n_windows").over(so_far(streak_window)) * HOT_WINDOWS.slide
    )
    return (
        streaks.withColumn("among", among)
        .withColumn("gaps", col("last_window_end") - cumulative_duration)
        .groupBy("among", "url", "gaps")
        .agg(
            F.min("first_window_end").alias("first_window_end"),
            F.max("last_window_end").alias("last_window_end"),
            F.sum("n_windows").alias("n_windows"),
            F.sum("n_first").alias("n_first"),
            F.max("peak_count").alias("peak_count"),
        )
        .drop("among", "gaps")
    )
