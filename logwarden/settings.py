"""Session settings read by the library. They affect how work is partitioned, never the results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark setting with a default and a minimum value."""

    name: str
    default: int
    least: int = 0

    def of(self, spark: SparkSession) -> int:
        """Return the effective value for this session."""
        value = int(spark.conf.get(self.name, str(self.default)))
        if value < self.least:
            raise ValueError(f"{self.name} must be at least {self.least}, not {value}")
        return value


SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)

# A group is split into slices once it has at least twice this many rows.
MIN_SLICE_ROWS = Setting("spark.logwarden.minSliceRows", 20_000, least=1)

# Up to this many rules are inlined as literals in the plan; larger rule sets are joined.
MAX_INLINE_RULES = Setting("spark.logwarden.maxInlineRules", 32)

# Up to this many rule rows are broadcast; larger rule sets use a shuffle join.
MAX_BROADCAST_RULES = Setting("spark.logwarden.maxBroadcastRules", 250_000)

# How far a stream's clock lags behind the latest arrival, to let slower partitions catch up.
ARRIVAL_SLACK_MS = Setting("spark.logwarden.arrivalSlackMs", 1000)

# Number of superseded versions of a keyed table, or of streaming state, that a running job retains.
RETAINED_VERSIONS = Setting("spark.logwarden.keptVersions", 100, least=1)

# Number of upserts a keyed table accumulates before compacting them into its partitions.
MAX_UNMERGED_UPSERTS = Setting("spark.logwarden.maxUnmergedUpserts", 30)
