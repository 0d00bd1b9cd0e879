"""Approximate reports using sketches, which need small, bounded memory regardless of group size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    trunc,
)

from logwarden.functions.frames import union_by_name
from logwarden.functions.times import DAY, HOUR, arrival_ms, floor_to, utc_date
from logwarden.operators.windows import Windows
from logwarden.schemas import EVENT_TIME_COLUMNS
from logwarden.scratch import resolve_output_folder
from logwarden.sinks.day_table import (
    arrival_day,
    overwrite_days,
    overwrite_arrival_partitions,
)
from logwarden.sources.tables import (
    Source,
    read_failed_logins,
    read_page_views,
    read_table,
)

# 2^13 HyperLogLog registers: about 1% standard error, at most 8 kB, exact for a few dozen users.
SKETCH_BITS = 13

# Quantiles to report. The rank error is 1 / QUANTILE_ACCURACY of a day's row count.
QUANTILES_PER_MILLE = (500, 900, 990, 999)
QUANTILE_ACCURACY = 10_000

TRAILING_DAY = Windows(size=DAY, slide=6 * HOUR)
MIN_SPRAYED_ACCOUNTS = 10


def approx_page_visitors(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Estimate each page's distinct visitors by day and by week.

    Maintains ``visitor_sketches``, with one sketch per page and day. Weekly estimates are rolled up
    from that table alone, so a run can process any subset of complete arrival days. Late-arriving
    requests are merged into their event day via ``delivered_sketches``, where a rerun overwrites
    the partitions it wrote before.
    """
    folder = resolve_output_folder(spark, output)
    merge_aggs = F.sum("n_requests").alias("n_requests"), hll_union_agg("users").alias(
        "users"
    )
    arrival_sketches = overwrite_arrival_partitions(
        read_page_views(spark, source, "user_id")
        .groupBy("url", utc_date("timest").alias("event_day"), arrival_day())
        .agg(count("*").alias("n_requests"), _user_sketch()),
        f"{folder}/delivered_sketches",
    )
    merged_sketches = arrival_sketches.groupBy("url", "event_day").agg(*merge_aggs)
    stored_sketches = overwrite_days(merged_sketches, f"{folder}/visitor_sketches")
    daily = stored_sketches.withColumnRenamed("event_day", "period_start")
    weekly = stored_sketches.groupBy(
        "url", trunc("event_day", "week").alias("period_start")
    ).agg(*merge_aggs)
    return union_by_name(
        daily.withColumn("grain", lit("day")), weekly.withColumn("grain", lit("week"))
    ).selectExpr(
        "grain",
        "period_start",
        "url",
        "n_requests",
        "hll_sketch_estimate(users) AS approx_users",
    )


def approx_accounts_per_address(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate how many accounts an address failed on in the trailing day, to catch slow sprays."""
    failed_logins = read_failed_logins(spark, source, "event_time")
    slide_sketches = failed_logins.groupBy(
        "ip", floor_to("event_time", TRAILING_DAY.slide).alias("slide")
    ).agg(count("*").alias("n_fails"), _user_sketch())
    return (
        TRAILING_DAY.assign(slide_sketches, "slide")
        .groupBy("window_end", "ip")
        .agg(
            F.sum("n_fails").alias("n_fails"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        )
        .filter(col("approx_users") >= MIN_SPRAYED_ACCOUNTS)
    )


def approx_delay_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate ingestion delay quantiles per log and day, to check the jobs' allowed lateness."""
    delays = [
        read_table(spark, source, table_name, time_col).select(
            lit(table_name).alias("log_name"),
            utc_date(arrival_ms()).alias("arrival_day"),
            (arrival_ms() - col(time_col)).alias("delay"),
        )
        for table_name, time_col in EVENT_TIME_COLUMNS.items()
    ]
    quantiles = percentile_approx(
        "delay",
        [per_mille / 1000 for per_mille in QUANTILES_PER_MILLE],
        QUANTILE_ACCURACY,
    )
    return (
        union_by_name(*delays)
        .groupBy("log_name", "arrival_day")
        .agg(count("*").alias("n_rows"), quantiles.alias("delay_ms"))
        .withColumn("per_mille", lit(list(QUANTILES_PER_MILLE)))
        .selectExpr(
            "log_name",
            "arrival_day",
            "n_rows",
            "inline(arrays_zip(per_mille, delay_ms))",
        )
        .select("log_name", "arrival_day", "per_mille", "n_rows", "delay_ms")
    )


def _user_sketch() -> Column:
    return hll_sketch_agg("user_id", SKETCH_BITS).alias("users")
