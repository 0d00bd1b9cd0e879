"""Traffic reports over the stored requests: totals, peaks, spikes and navigation."""

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lag,
    lit,
    struct,
    when,
    zeroifnull,
)

from logwarden.functions.frames import union_by_name
from logwarden.functions.times import DAY, HOUR, MINUTE, floor_to, utc_date
from logwarden.operators.graphs import page_rank
from logwarden.operators.joins import skew_join
from logwarden.operators.sequences import SEQUENCE_SPAN, match_sequence
from logwarden.operators.timeline import Timeline
from logwarden.operators.windows import HOT_WINDOWS, page_window_spec
from logwarden.plans.hot_pages import FIVE_MINUTES
from logwarden.scratch import materialize, resolve_output_folder
from logwarden.sinks.day_table import (
    arrival_day,
    overwrite_days,
    overwrite_arrival_partitions,
)
from logwarden.sources.tables import Source, read_page_views, read_history, read_table

REQUEST_ORDER = ("timest", "msg_id")

# Spike detection: minimum request count, standard deviations above the mean, and baseline length.
SPIKE_MIN_COUNT = 10
SPIKE_DEVIATIONS = 3
BASELINE_WINDOWS = 12

# Session timeout: a gap of at least this long between two requests starts a new visit.
VISIT_GAP = 30 * MINUTE


def page_traffic_rollup(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Report each page's request count and traffic share by hour and by day.

    Overwrites the affected day partitions of ``page_traffic`` and returns that table. A run can be
    incremental as long as its input covers complete arrival days: late-arriving requests are added
    to their event day through ``delivered_counts``.
    """

    def roll_up(counts: DataFrame, grain: str, period_ms: int) -> DataFrame:
        period_start = floor_to("period_start", period_ms).alias("period_start")
        aggregated = counts.groupBy(period_start, "url").agg(F.sum("cnt").alias("cnt"))
        return aggregated.withColumn("grain", lit(grain))

    folder = resolve_output_folder(spark, output)
    hourly = overwrite_arrival_partitions(
        read_page_views(spark, source)
        .groupBy(floor_to("timest", HOUR).alias("period_start"), "url", arrival_day())
        .agg(count("*").alias("cnt"))
        .withColumn("event_day", utc_date("period_start")),
        f"{folder}/delivered_counts",
    )
    counts = union_by_name(roll_up(hourly, "hour", HOUR), roll_up(hourly, "day", DAY))
    hourly_totals = roll_up(hourly.withColumn("url", lit("")), "hour", HOUR)
    totals = union_by_name(
        hourly_totals, roll_up(hourly_totals, "day", DAY)
    ).selectExpr("grain", "period_start", "cnt AS total")
    report = (
        skew_join(counts, totals, ["grain", "period_start"])
        .selectExpr(
            "grain", "period_start", "url", "cnt", "cnt / total AS traffic_share"
        )
        .withColumn("event_day", utc_date("period_start"))
    )
    return overwrite_days(report, f"{folder}/page_traffic").drop("event_day")


def address_request_peaks(spark: SparkSession, source: Source) -> DataFrame:
    """Find each client IP's peak ten-second window, to detect floods and choose rate limits."""
    requests = read_table(spark, source, "requests", "timest", "ip")
    ranking_key = struct("cnt", (-col("window_end")).alias("earliness"), "pages")
    return (
        HOT_WINDOWS.assign(requests, "timest")
        .groupBy("ip", "window_end")
        .agg(count("*").alias("cnt"), count_distinct("req_uri").alias("pages"))
        .groupBy("ip")
        .agg(F.max(ranking_key).alias("peak"), F.sum("cnt").alias("counted"))
        .selectExpr(
            "ip",
            "peak.cnt AS peak_count",
            "-peak.earliness AS peak_window_end",
            "peak.pages AS peak_pages",
            f"counted DIV {HOT_WINDOWS.overlap} AS n_requests",
        )
    )


def page_traffic_spikes(spark: SparkSession, source: Source) -> DataFrame:
    """Find five-minute windows where a page's traffic spikes above its trailing one-hour baseline.

    The comparison is rearranged to use integer arithmetic, avoiding floating-point errors.
    """
    by_page = page_window_spec()
    baseline = by_page.orderBy("window_end").rangeBetween(
        -BASELINE_WINDOWS * FIVE_MINUTES.size, -1
    )

    def square(expr: str) -> str:
        return f"CAST({expr} AS DECIMAL(15)) * CAST({expr} AS DECIMAL(15))"

    return (
        FIVE_MINUTES.count(read_page_views(spark, source), "timest", ["url"])
        .repartition("url")
        .withColumn("most", F.max("cnt").over(by_page))
        .filter(col("most") >= SPIKE_MIN_COUNT)
        .select(
            "window_end",
            "url",
            "cnt",
            zeroifnull(F.sum("cnt").over(baseline)).alias("total"),
            zeroifnull(F.sum(F.expr(square("cnt"))).over(baseline)).alias("squares"),
        )
        .selectExpr(
            "*",
            f"{BASELINE_WINDOWS} * cnt - total AS excess",
            f"{BASELINE_WINDOWS} * squares - {square('total')} AS spread",
        )
        .filter(f"cnt >= {SPIKE_MIN_COUNT} AND excess > 0")
        .filter(f"{square('excess')} > {SPIKE_DEVIATIONS**2} * spread")
        .selectExpr(
            "window_end",
            "url",
            "cnt",
            f"total / {BASELINE_WINDOWS} AS base_mean",
            f"sqrt(spread) / {BASELINE_WINDOWS} AS base_sd",
        )
    )


def request_sequences(spark: SparkSession, source: Source) -> DataFrame:
    """Find consecutive search, view and post events by the same user within 30 seconds."""
    matches = match_sequence(
        read_history(spark, source, "requests", "user_id", "timest"),
        ["user_id"],
        REQUEST_ORDER,
        [col("event") == event for event in ("search", "view", "post")],
        SEQUENCE_SPAN,
        recall=["req_uri"],
    )
    return matches.selectExpr(
        "msg_id",
        "user_id",
        "timest_1 AS search_time",
        "timest AS post_time",
        "req_uri_1 AS search_uri",
        "req_uri_2 AS view_uri",
        "req_uri AS post_uri",
    )


def page_importance(spark: SparkSession, source: Source) -> DataFrame:
    """Score pages by PageRank over page transitions, a more stable metric than hot-page counts."""

    def with_source_page(df: DataFrame, window: WindowSpec) -> DataFrame:
        prev_url = lag("url").over(window)
        is_same_visit = col("timest") - lag("timest").over(window) < VISIT_GAP
        return df.withColumn(
            "src", when(is_same_visit & (prev_url != col("url")), prev_url)
        )

    requests = read_history(spark, source, "requests", "user_id", "timest", "req_uri")
    views = requests.withColumnRenamed("req_uri", "url")
    # Requests that are not transitions are kept with a null source, so their pages remain nodes.
    transitions = materialize(
        Timeline.look_back(views, ["user_id"], REQUEST_ORDER, 1, with_source_page)
        .groupBy("src", col("url").alias("dst"))
        .agg(count("src").alias("weight"))
    )
    pages = transitions.groupBy(col("dst").alias("node")).agg(
        F.sum("weight").alias("moves_in")
    )
    scores = page_rank(pages, transitions.filter("src IS NOT NULL"))
    return scores.selectExpr("node AS url", "score", "moves_in")
