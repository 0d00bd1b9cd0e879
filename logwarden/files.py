"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import json
import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_partition_values(
    spark: SparkSession, table_path: str, column: str
) -> list[str]:
    """List the values of ``column`` found in a table's partition directory names."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, table_path)
    if not file_system.exists(hadoop_path):
        return []
    names = [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]
    return [
        name.removeprefix(f"{column}=")
        for name in names
        if name.startswith(f"{column}=")
    ]


def get_data_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map file name to size in bytes for each file in ``folder`` that Spark would read."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return {}
    file_statuses = [
        status for status in file_system.listStatus(hadoop_path) if status.isFile()
    ]
    sizes = {status.getPath().getName(): status.getLen() for status in file_statuses}
    return {name: size for name, size in sizes.items() if size and name[0] not in "._"}


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI, independent of working directory and default file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


class NewFolder:
    """A randomly named directory, created eagerly. No other directories are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._file_system, self._made = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._made)

    def until_exit(self) -> "NewFolder":
        """Mark the directory for deletion when the application exits."""
        self._file_system.deleteOnExit(self._made)
        return self

    def discard(self) -> None:
        """Delete the directory immediately."""
        self._file_system.delete(self._made, True)
        self._file_system.cancelDeleteOnExit(self._made)


class Journal:
    """An append-only log of small JSON records, written atomically and numbered 0, 1, 2, ..."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._known = -1

    def latest(self) -> int:
        """Return the highest sequence number, or -1 if the journal is empty.

        Uses exponential search from the last number seen, because a directory listing would grow
        as the job runs. Sequence numbers must have no gaps.
        """
        last_seen, stride = self._known, 1
        while stride:
            if exists(self._spark, f"{self._folder}/{last_seen + stride}"):
                last_seen += stride
                stride *= 2
            else:
                stride //= 2
        self._known = last_seen
        return last_seen

    def read(self, seq_num: int) -> dict:
        """Read the record with the given sequence number."""
        file_system, hadoop_path = _resolve_hadoop_path(
            self._spark, f"{self._folder}/{seq_num}"
        )
        stream = file_system.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, seq_num: int, record: dict) -> None:
        """Append a record; raise ``FileExistsError`` if another writer already used ``seq_num``."""
        path = f"{self._folder}/draft-{uuid.uuid4().hex}"
        create(self._spark, path, json.dumps(record).encode())
        file_system, temp_path = _resolve_hadoop_path(self._spark, path)
        _, target_path = _resolve_hadoop_path(self._spark, f"{self._folder}/{seq_num}")
        if file_system.exists(target_path) or not file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{self._folder}/{seq_num} was written by someone else"
            )
