"""A heavy-hitters sketch of the most requested pages, with size independent of the number of pages.

This is the Misra-Gries summary in its mergeable form (Agarwal et al., "Mergeable summaries", PODS
2012). A summary is a set of rows ``period, url, cnt``, where the row with a null ``url`` holds the
period's exact total. With ``k`` counters, ``cnt`` never overestimates a page's count and
underestimates it by at most ``total / (k + 1)``, regardless of merge order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from logwarden.operators.windows import top_pages


def summarize(counts: DataFrame, period_col: str, num_counters: int) -> DataFrame:
    """Build a summary per period from rows with a non-null ``url`` and a weight ``cnt``."""
    grouped = counts.groupingSets(
        [[period_col, "url"], [period_col]], period_col, "url"
    )
    return _prune_counters(
        grouped.agg(F.sum("cnt").alias("cnt")), period_col, num_counters
    )


def merge_summaries(
    summaries: DataFrame, period_col: str, num_counters: int
) -> DataFrame:
    """Merge any number of summaries into one per period."""
    summed_df = summaries.groupBy(period_col, "url").agg(F.sum("cnt").alias("cnt"))
    return _prune_counters(summed_df, period_col, num_counters)


def find_frequent_pages(
    summary: DataFrame, period_col: str, share_denominator: int
) -> DataFrame:
    """Return pages whose ``cnt`` is at least ``1 / share_denominator`` of the period's ``total``."""
    with_total_df = summary.withColumn(
        "total", F.max("cnt").over(Window.partitionBy(period_col))
    )
    return with_total_df.filter(
        f"url IS NOT NULL AND cnt * {share_denominator} >= total"
    )


def _prune_counters(counts: DataFrame, period_col: str, num_counters: int) -> DataFrame:
    """Keep at most ``num_counters`` pages, subtracting the largest evicted count from each.

    The total row ranks first, so page ranks are offset by one.
    """
    first_evicted_rank = num_counters + 2
    decrement = F.max(
        when(col("page_rank") == first_evicted_rank, col("cnt")).otherwise(0)
    )
    return (
        top_pages(counts, first_evicted_rank, [period_col])
        .withColumn("surplus", decrement.over(Window.partitionBy(period_col)))
        .selectExpr(period_col, "url", "cnt - IF(url IS NULL, 0, surplus) AS cnt")
        .filter("cnt > 0")
    )
