"""Plain Parquet tables partitioned by UTC day, where a rerun overwrites only its own partitions.

A day's input also contains a few rows for other days, due to late arrivals, clock skew and windows
that cross midnight. Such partial data must never overwrite a complete partition.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit

from logwarden import files
from logwarden.functions.frames import empty, union_by_name
from logwarden.functions.times import DAY, arrival_ms, day_start_ms, utc_date
from logwarden.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of UTC days. Omitting a bound leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"the days end ({self.last}) before they start ({self.first})"
            )

    def hold(self, time_ms: Column, lead_in: int = 0) -> Column:
        """Check whether an epoch-ms time is in the range, or at most ``lead_in`` ms before it."""
        in_range = lit(True)
        if self.first:
            in_range &= time_ms >= day_start_ms(self.first) - lead_in
        if self.last:
            in_range &= time_ms < day_start_ms(self.last) + DAY
        return in_range

    def owned(
        self, messages: DataFrame, time_col: str, has_arrivals: bool
    ) -> DataFrame:
        """Return the days that a run over ``messages`` is responsible for writing.

        A bounded range owns all of its days. Otherwise, a day in the range is owned if it is both
        the event day and the arrival day of some message. Without real arrival times, late or
        clock-skewed rows cannot be detected, so an unbounded range owns no days.
        """
        if self.first and self.last:
            first_ms = day_start_ms(self.first)
            last_ms = day_start_ms(self.last)
            return messages.sparkSession.range(first_ms, last_ms + 1, DAY).select(
                utc_date("id")
            )
        is_owned = (
            self.hold(col(time_col))
            & (utc_date(time_col) == arrival_day())
            & has_arrivals
        )
        return messages.filter(is_owned).select(utc_date(time_col))


ALL_DAYS = DayRange()


def arrival_day() -> Column:
    """Return the UTC date on which a message arrived."""
    return utc_date(arrival_ms()).alias("arrival_day")


def overwrite_days(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the ``event_day`` partitions present in ``df`` and return the table.

    ``df`` must contain the complete data for each of those days.
    """
    _write(df.hint("rebalance", "event_day"), path, ["event_day"], "dynamic")
    return _read(df, path)


def overwrite_owned_days(
    df: DataFrame, path: str, owned_df: DataFrame, key: str
) -> DataFrame:
    """Like :func:`overwrite_days`, for a ``df`` that is complete only for the days in ``owned_df``.

    An owned day with no new rows is truncated. Any other existing partition is overwritten only if
    the new data has more rows (so the stored data was partial) or includes every stored ``key``.
    """
    spark = df.sparkSession
    stored_days = set(files.list_partition_values(spark, path, "event_day"))
    if not stored_days:
        return overwrite_days(df, path)
    df = materialize(df)
    owned_days = _collect_distinct_days(owned_df)
    day = col("event_day").cast("string")
    incoming_days = _collect_distinct_days(df.select(day))
    existing = _read(df, path).filter(
        day.isin(sorted((stored_days & incoming_days) - owned_days))
    )
    preserved_df = (
        union_by_name(
            existing.withColumn("gain", lit(-1)), df.withColumn("gain", lit(1))
        )
        .groupBy("event_day", key)
        .agg(F.sum("gain").alias("gain"), (F.max("gain") < 0).alias("is_lost"))
        .groupBy("event_day")
        .agg(expr("sum(gain) <= 0 AND any(is_lost) AS stays"))
        .filter("stays")
    )
    if preserved_days := sorted(_collect_distinct_days(preserved_df)):
        log.warning(
            "the input has only parts of %s; name these days to redo them",
            ", ".join(preserved_days),
        )
    for stale_day in (stored_days & owned_days) - incoming_days:
        empty_df = empty(spark, df.drop("event_day").schema)
        empty_df.write.mode("overwrite").parquet(f"{path}/event_day={stale_day}")
    return overwrite_days(df.filter(~day.isin(preserved_days)), path)


def upsert_into_days(df: DataFrame, path: str, key: str) -> DataFrame:
    """Upsert ``df`` into its day partitions by ``key`` and return the table."""
    if stored_days := set(
        files.list_partition_values(df.sparkSession, path, "event_day")
    ):
        df = materialize(df)
        day = col("event_day").cast("string")
        existing = _read(df, path).filter(
            day.isin(sorted(stored_days & _collect_distinct_days(df.select(day))))
        )
        df = df.unionByName(materialize(existing.join(df, key, "left_anti")))
    return overwrite_days(df, path)


def overwrite_arrival_partitions(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the partitions that match ``df`` on ``event_day`` and :func:`arrival_day`.

    This adds late-arriving rows to their event day while keeping reruns idempotent. Returns all
    stored rows for the affected event days.
    """
    partition_by = ["event_day", "arrival_day"]
    observation = Observation()
    days = collect_set("event_day").cast("array<string>").alias("days")
    _write(
        df.hint("rebalance", *partition_by).observe(observation, days),
        path,
        partition_by,
        "dynamic",
    )
    return _read(df, path).filter(
        col("event_day").cast("string").isin(observation.get["days"])
    )


def overwrite_table(df: DataFrame, path: str, day_col: str) -> DataFrame:
    """Overwrite the entire table at ``path`` with ``df`` and return it."""
    _write(df.hint("rebalance", day_col), path, [day_col], "static")
    return _read(df, path)


def _collect_distinct_days(days: DataFrame) -> set[str]:
    return {day for (day,) in days.select(days[0].cast("string")).distinct().collect()}


def _write(
    df: DataFrame, path: str, partition_by: Sequence[str], overwrite_mode: str
) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", overwrite_mode)
    writer.partitionBy(*partition_by).parquet(path)


def _read(template_df: DataFrame, path: str) -> DataFrame:
    spark = template_df.sparkSession
    if not files.exists(spark, path):
        return empty(spark, template_df.schema)
    return (
        spark.read.schema(template_df.schema).parquet(path).select(*template_df.columns)
    )
