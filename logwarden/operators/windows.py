"""Counts and top-k rankings over event-time windows.

A window is identified by its exclusive end, ``window_end``, in epoch milliseconds.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from logwarden.functions.times import SECOND, floor_to
from logwarden.operators.joins import skew_join

# Appended to every page in a published ranking, including the last.
RANKING_SEPARATOR = "#-#"


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``size`` ms ending at each multiple of ``slide``; tumbling if equal."""

    size: int
    slide: int

    def __post_init__(self) -> None:
        if self.slide <= 0 or self.size <= 0 or self.size % self.slide:
            raise ValueError("a window's size must be a positive multiple of its slide")

    @property
    def overlap(self) -> int:
        """The number of windows that contain any given timestamp."""
        return self.size // self.slide

    def first_end(self, time_col: Column | str) -> Column:
        """Return the end of the earliest window that contains ``time_col``."""
        return floor_to(time_col, self.slide) + self.slide

    def assign(self, df: DataFrame, time_col: Column | str) -> DataFrame:
        """Explode each row into one per window containing its ``time_col``, adding ``window_end``."""
        first_end = self.first_end(time_col)
        window_ends = array(
            *[first_end + step * self.slide for step in range(self.overlap)]
        )
        return df.withColumn("window_end", explode(window_ends))

    def count(self, df: DataFrame, time_col: str, keys: Sequence[str]) -> DataFrame:
        """Count rows per window and key, returning ``window_end, keys, cnt`` for non-empty groups."""
        return (
            self.assign(df, time_col)
            .groupBy("window_end", *keys)
            .agg(F.count("*").alias("cnt"))
        )


# The windows used to rank pages, and the number of top pages published as hot.
HOT_WINDOWS = Windows(size=10 * SECOND, slide=5 * SECOND)
HOT_PAGES = 2


def page_window_spec() -> WindowSpec:
    """Return a window spec over each page's counts.

    A partition has at most one row per time window, however popular the page is. URLs often share a
    prefix, which makes them slow to sort, so a hash comes first.
    """
    return Window.partitionBy(xxhash64("url"), "url")


def top_pages(
    scores: DataFrame, k: int, per: Sequence[str], by: str = "cnt"
) -> DataFrame:
    """Return the top ``k`` ``url`` values in each ``per`` group, with their ``page_rank``.

    Ties are broken by URL in code point order. Spark keeps only ``k`` rows per group in each task
    before the shuffle, so this scales to groups with millions of pages.
    """
    rank_window = Window.partitionBy(*per).orderBy(desc(by), "url")
    return scores.withColumn("page_rank", row_number().over(rank_window)).filter(
        col("page_rank") <= k
    )


def top_pages_with_pruning(
    views: DataFrame, time_col: str, windows: Windows, k: int
) -> DataFrame:
    """Compute exact :func:`top_pages` for heavily overlapping windows without exploding the long tail.

    Requests are counted per slide. The top pages of each slide give a lower bound on each window's
    ``k``-th count. A page that cannot reach the bound of any window containing a slide is pruned
    from that slide (based on Cao and Wang, "Efficient top-k query calculation", PODC 2004).
    """

    def get_window_top_pages(counts: DataFrame) -> DataFrame:
        grouped = windows.assign(counts, "slide").groupBy("window_end", "url")
        return top_pages(grouped.agg(F.sum("cnt").alias("cnt")), k, ["window_end"])

    slide_counts = views.groupBy(
        floor_to(time_col, windows.slide).alias("slide"), "url"
    ).agg(F.count("*").alias("cnt"))
    window_slides_sql = (
        f"sequence(window_end - {windows.size}, window_end - 1, {windows.slide})"
    )
    lower_bounds = (
        get_window_top_pages(top_pages(slide_counts, k, ["slide"]))
        .filter(col("page_rank") == k)
        .selectExpr(f"explode({window_slides_sql}) AS slide", "cnt")
        .groupBy("slide")
        .agg(expr(f"IF(count(*) = {windows.overlap}, min(cnt), 0) AS floor"))
    )
    max_offset = windows.size - windows.slide
    neighbor_window = (
        page_window_spec().orderBy("slide").rangeBetween(-max_offset, max_offset)
    )
    return get_window_top_pages(
        skew_join(slide_counts, lower_bounds, ["slide"], "left")
        .repartition("url")
        .withColumn("at_most", F.sum("cnt").over(neighbor_window))
        .filter("at_most >= coalesce(floor, 0)")
    )


def rankings(
    counts: DataFrame, k: int = HOT_PAGES, per: Sequence[str] = ("window_end",)
) -> DataFrame:
    """Return each group's top ``k`` pages as a delimited ``ranking`` string, plus its ``top_count``."""
    ranked_pages = sort_array(collect_list(struct("page_rank", "url")))
    ranking = concat(
        array_join(ranked_pages["url"], RANKING_SEPARATOR), lit(RANKING_SEPARATOR)
    )
    return (
        top_pages(counts, k, per)
        .groupBy(*per)
        .agg(ranking.alias("ranking"), F.max("cnt").alias("top_count"))
    )
