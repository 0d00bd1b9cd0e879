"""Small-file compaction for the requests table."""

import logging
import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, expr

from logwarden import schemas
from logwarden.functions.frames import literal_rows
from logwarden.sinks.loaded_table import DAY_COLUMN, DayFiles, LoadedTable
from logwarden.sources.tables import Source, get_topic

log = logging.getLogger(__name__)

TARGET_FILE_SIZE_MB = 256

_COMPACTION_STATS_SCHEMA = (
    f"{DAY_COLUMN} date, rows_before bigint, files_before bigint, files_after bigint"
)


def request_table_compaction(
    spark: SparkSession, source: Source, file_mb: float = TARGET_FILE_SIZE_MB
) -> DataFrame:
    """Deduplicate each daily partition and compact it into files of about ``file_mb`` MB.

    The ``requests`` table must be partitioned by ``arrival_day``. Ingestion may run concurrently.
    Partitions with no duplicates and no excess files are skipped. Returns each partition's row and
    file counts before and after compaction, plus its current distinct page count and time range.
    """
    if file_mb <= 0:
        raise ValueError(f"the file size must be positive, not {file_mb}")
    table = LoadedTable(
        spark, get_topic(source, "requests").location, schemas.REQUESTS_SCHEMA
    )
    partitions_before = [part for part in table.days() if part.in_use]
    target_file_counts = {
        part.day: math.ceil(sum(part.in_use.values()) / 2**20 / file_mb)
        for part in partitions_before
    }
    rows_before = _count_rows_per_day(table.read(partitions_before))
    dedup_candidates = [
        part
        for part in partitions_before
        if part.loaded and len(part.in_use) <= target_file_counts[part.day]
    ]
    distinct_counts = _count_rows_per_day(
        table.read(dedup_candidates).select(DAY_COLUMN, "msg_id").distinct()
    )
    to_compact = [
        part
        for part in partitions_before
        if part.loaded and distinct_counts.get(part.day) != rows_before.get(part.day)
    ]
    if to_compact:
        table.replace(
            to_compact,
            _repartition_for_output(
                table.read(to_compact).distinct(), to_compact, target_file_counts
            ),
        )

    partitions_after = table.days()
    files_before = {part.day: len(part.in_use) for part in partitions_before}
    compaction_stats = [
        {
            DAY_COLUMN: part.day,
            "rows_before": rows_before.get(part.day, 0),
            "files_before": files_before.get(part.day, 0),
            "files_after": len(part.in_use),
        }
        for part in partitions_after
    ]
    for stats in compaction_stats:
        log.info(
            "%(arrival_day)s: %(files_before)d files before, %(files_after)d after",
            stats,
        )
    content_stats = (
        table.read(partitions_after)
        .groupBy(DAY_COLUMN)
        .agg(
            count("*").alias("rows_after"),
            count_distinct("req_uri").alias("n_pages"),
            F.min("timest").alias("first_time"),
            F.max("timest").alias("last_time"),
        )
    )
    return content_stats.join(
        literal_rows(spark, compaction_stats, _COMPACTION_STATS_SCHEMA), DAY_COLUMN
    ).select(
        DAY_COLUMN,
        "rows_before",
        *content_stats.columns[1:],
        "files_before",
        "files_after",
    )


def _count_rows_per_day(df: DataFrame) -> dict[str, int]:
    return dict(df.groupBy(col(DAY_COLUMN).cast("string")).count().collect())


def _repartition_for_output(
    df: DataFrame, partitions: Sequence[DayFiles], target_file_counts: Mapping[str, int]
) -> DataFrame:
    """Create one Spark partition per output file, sorted by arrival time for better compression."""
    *offsets, total_files = accumulate(
        (target_file_counts[part.day] for part in partitions), initial=0
    )
    file_ranges = [
        {DAY_COLUMN: part.day, "first": offset, "files": target_file_counts[part.day]}
        for part, offset in zip(partitions, offsets)
    ]
    file_ranges_df = literal_rows(
        df.sparkSession, file_ranges, f"{DAY_COLUMN} date, first int, files int"
    )
    return (
        df.join(broadcast(file_ranges_df), DAY_COLUMN)
        .repartitionById(total_files, expr("first + pmod(hash(msg_id), files)"))
        .sortWithinPartitions(DAY_COLUMN, "arrived_at")
        .select(*df.columns)
    )
