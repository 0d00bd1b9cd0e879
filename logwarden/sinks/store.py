"""Key-value sink for the latest ranking and expiring login-failure flags."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, desc, expr, lit, when

from logwarden import schemas
from logwarden.functions.frames import literal_rows
from logwarden.functions.times import MIN_TIME, SECOND
from logwarden.scratch import materialize
from logwarden.sinks.keyed_table import KeyedTable, hash_buckets
from logwarden.workers import ship_library

# Keys and values that the website looks up, and the flag TTL.
HOT_URL_KEY = "hoturl"
FLAG_PREFIX = "logfail"
FLAG_VALUE = "yes"
FLAG_TTL = 120 * SECOND

# Writes changed (key, value, expiry) entries to an external store. A null value means a delete.
# Runs on the executors, once per partition, and may receive the same entries more than once.
Publisher = Callable[[Iterable[tuple[str, str | None, int | None]]], None]


def flag_key(user_id: Column) -> Column:
    """Build the store key for a user's login-failure flag."""
    return concat(lit(FLAG_PREFIX), user_id.cast("string"))


class Store:
    """A table of ``store_key, store_value, expire_time`` entries; a null expiry means no TTL.

    A value and its expiry share a row, so they are updated atomically. If a ``publisher`` is set,
    rankings and flags are published before they are committed.
    """

    def __init__(
        self, spark: SparkSession, path: str, publisher: Publisher | None = None
    ):
        # The ranking is updated frequently, so it gets a dedicated partition.
        is_ranking = col("store_key") == HOT_URL_KEY
        partition = when(is_ranking, -1).otherwise(hash_buckets("store_key"))
        self._table = KeyedTable(
            spark, path, schemas.STORE_ENTRIES_SCHEMA, ["store_key"], partition
        )
        self._publisher = publisher

    @property
    def ranked_window(self) -> int:
        """The window end time of the stored ranking."""
        return self._table.marks.get("ranked_window", MIN_TIME)

    @property
    def flagged_before(self) -> int:
        """The time before which the streaming job has converted all warnings to flags."""
        return self._table.marks.get("flagged_before", MIN_TIME)

    def start_from(self, entries: DataFrame) -> "Store":
        """Initialize from a previous store's entries, unless this store was already written."""
        self._table.start_from(entries)
        return self

    def read(self) -> DataFrame:
        """Read all entries, including expired ones."""
        return self._table.read()

    def read_live(self, now: int) -> DataFrame:
        """Read the entries that have not expired as of ``now``."""
        return self.read().filter(_is_unexpired(now))

    def put_newest_ranking(self, rankings: DataFrame) -> None:
        """Publish the ``ranking`` with the latest ``window_end``, unless a newer one is stored."""
        latest = rankings.orderBy(desc("window_end")).first()
        if latest and latest.window_end >= self.ranked_window:
            entry = {"store_key": HOT_URL_KEY, "store_value": latest.ranking}
            entries = literal_rows(
                self._table.spark, [entry], schemas.STORE_ENTRIES_SCHEMA
            )
            existing_df = self.read().filter(col("store_key") == HOT_URL_KEY)
            self._put(entries, existing_df, ranked_window=latest.window_end)

    def put_flags(
        self, warnings: DataFrame, all_new: bool = False, **marks: int
    ) -> None:
        """Upsert a flag per ``user_id``, expiring one TTL after their latest ``last_fail_time``.

        The flag is deleted if the user's ``last_fail_time`` values are all null. Set ``all_new``
        when every flag is new, to skip the comparison with stored entries.
        """
        latest_df = warnings.groupBy("user_id").agg(
            F.max("last_fail_time").alias("warned_at")
        )
        entries = latest_df.select(
            flag_key(col("user_id")).alias("store_key"),
            when(col("warned_at").isNotNull(), FLAG_VALUE).alias("store_value"),
            (col("warned_at") + FLAG_TTL).alias("expire_time"),
        )
        self._put(entries, self.read().filter(lit(not all_new)), **marks)

    def sweep(self, now: int) -> None:
        """Delete entries expired as of ``now`` and set a full TTL on flags without an expiry."""
        is_flag = col("store_key").rlike(rf"\A{FLAG_PREFIX}-?[0-9]+\z")
        expiry = coalesce("expire_time", when(is_flag, lit(now + FLAG_TTL)))
        self._table.rewrite(
            lambda entries: entries.filter(_is_unexpired(now)).withColumn(
                "expire_time", expiry
            )
        )

    def _put(self, entries: DataFrame, existing_df: DataFrame, **marks: int) -> None:
        if self._publisher:
            old_df = existing_df.toDF("store_key", "old_value", "old_expiry")
            is_unchanged = expr(
                "store_value <=> old_value AND expire_time <=> old_expiry"
            )
            changed_df = entries.join(old_df, "store_key", "left").filter(~is_unchanged)
            entries = materialize(changed_df.select(*entries.columns))
            ship_library(self._table.spark)
            entries.foreachPartition(self._publisher)
        self._table.upsert(entries, delete=col("store_value").isNull(), **marks)


def _is_unexpired(now: int) -> Column:
    return col("expire_time").isNull() | (col("expire_time") > now)
