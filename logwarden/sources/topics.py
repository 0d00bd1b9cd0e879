"""Batch and streaming readers for message topics.

Every format is normalized to ``msg_id, arrived_at, line``, so the same parsers and jobs work with
a broker, its Parquet archive and plain log files.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    raise_error,
    regexp_extract,
    shiftrightunsigned,
    substring_index,
    timestamp_micros,
    timestamp_millis,
    unix_millis,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from logwarden import files, schemas
from logwarden.functions.text import is_valid_epoch_ms, parse_padded_integer
from logwarden.workers import ship_library

FORMATS = ("parquet", "text", "kafka")

# A Kafka message ID encodes the offset in the high digits and the partition in the low digits.
_MAX_KAFKA_PARTITIONS = 100_000

# Kafka ``timestampType`` value for broker-assigned timestamps (LogAppendTime).
_LOG_APPEND_TIME = 1

# Matches the optional effective time (epoch ms) in the name of a rule file or directory.
_DATED_PATH_PATTERN = r"/since=(\d{1,15})"

# Offset that places undated rule changes years before 1970. Each millisecond of file modification
# time maps to one microsecond, which preserves their order.
_BEFORE_ALL_LOGINS = -(2**48)


@dataclass(frozen=True)
class Topic:
    """A source of messages.

    ``location`` is a file, directory or Kafka topic name. ``options`` are passed to the Spark
    reader, for example ``maxFilesPerTrigger`` or ``kafka.bootstrap.servers``. ``timed`` indicates
    whether each line starts with its event time.
    """

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    timed: bool = True

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise ValueError(
                f"unknown topic format {self.format!r}; choose from {FORMATS}"
            )

    @property
    def has_arrivals(self) -> bool:
        """Whether ``arrived_at`` is a broker timestamp rather than derived from the line."""
        return self.format != "text"

    @property
    def is_paced(self) -> bool:
        """Whether a per-trigger rate limit caps the micro-batch size."""
        return any(option.lower().endswith("pertrigger") for option in self.options)

    def read(
        self, spark: SparkSession, schema: str = schemas.MESSAGES_SCHEMA
    ) -> DataFrame:
        """Read the topic as a batch. Only Parquet supports a custom ``schema``."""
        return self._load(spark.read, self.location, schema)

    def stream(
        self, spark: SparkSession, schema: str = schemas.MESSAGES_SCHEMA
    ) -> DataFrame:
        """Read the topic as a streaming DataFrame."""
        location = self.location
        if self.format != "kafka" and files.is_file(spark, location):
            # File streams accept only directories and globs, so match a single file with a glob.
            folder, slash, name = location.rpartition("/")
            location = f"{folder}{slash}{{{name}}}"
        return self._load(spark.readStream, location, schema)

    def _load(
        self, reader: DataFrameReader | DataStreamReader, location: str, schema: str
    ) -> DataFrame:
        reader = reader.format(self.format).options(**self.options)
        if self.format == "parquet":
            return reader.schema(schema).load(location)
        if schema != schemas.MESSAGES_SCHEMA:
            raise ValueError(
                f"{self.format} carries raw lines only; a typed table must be Parquet"
            )
        if self.format == "kafka":
            return from_kafka(reader.option("subscribe", location).load())
        return from_text(reader.load(location), self.timed)


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, decoding values as UTF-8. Invalid bytes become U+FFFD.

    Lateness is measured in broker time, so a record with a producer timestamp fails the job.
    """
    timestamp_error = raise_error(
        lit(
            "Kafka records must carry the broker's time: set message.timestamp.type=LogAppendTime"
        )
    )
    arrival_time = when(col("timestampType") == _LOG_APPEND_TIME, col("timestamp"))
    return records.select(
        (col("offset") * _MAX_KAFKA_PARTITIONS + col("partition")).alias("msg_id"),
        arrival_time.otherwise(timestamp_error).alias("arrived_at"),
        make_valid_utf8(col("value").cast("string")).alias("line"),
    )


def from_text(lines: DataFrame, has_event_time: bool = True) -> DataFrame:
    """Convert lines from UTF-8 text files to messages, preserving partition columns.

    IDs start at a hash of the file path and increase with each line. Files have no arrival times,
    so with ``has_event_time`` the event time is used regardless of file age, and lines are never
    late. Lines without a valid event time fall back to the file modification time.

    Rule changes have no event time. They take effect at the ``since=<epoch ms>`` time in their
    path. Without one, they cover all logins and are applied in file modification order.
    """
    fallback_time = col("_metadata.file_modification_time")
    if has_event_time:
        time = parse_padded_integer(substring_index("value", ",", 1), "bigint")
    else:
        time = regexp_extract("_metadata.file_path", _DATED_PATH_PATTERN, 1).try_cast(
            "bigint"
        )
        fallback_time = timestamp_micros(
            unix_millis(fallback_time) + _BEFORE_ALL_LOGINS
        )
    arrival_time = when(is_valid_epoch_ms(time), timestamp_millis(time)).otherwise(
        fallback_time
    )
    # ID ranges don't overlap: a file split has at most one line per byte, plus one in the first.
    split_offset = col("_metadata.file_block_start")
    file_id = shiftrightunsigned(xxhash64("_metadata.file_path"), 2)
    first_id = file_id + split_offset + (split_offset > 0).cast("int")
    messages = lines.select(
        first_id.alias("msg_id"),
        arrival_time.alias("arrived_at"),
        make_valid_utf8("value").alias("line"),
        *[column for column in lines.columns if column != "value"],
    )
    ship_library(lines.sparkSession)
    return messages.mapInArrow(_assign_message_ids, messages.schema)


def _assign_message_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign sequential IDs within each file split, as Spark's text source has no line numbers."""
    row_counts = Counter()
    for batch in batches:
        ids = batch["msg_id"].to_numpy().copy()
        for first_id, start, size in zip(
            *np.unique(ids, return_index=True, return_counts=True)
        ):
            ids[start : start + size] += row_counts[first_id] + np.arange(size)
            row_counts[first_id] += size
        yield batch.set_column(0, batch.schema.field(0), pa.array(ids))
