"""Access shared storage from plain Python, where Spark's file system APIs are unavailable."""

import os
import re

from pyarrow.fs import FileSystem, LocalFileSystem


def resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a local path or Hadoop URI to a PyArrow file system and path."""
    if not re.match(r"\w+:/", str(location)):
        return LocalFileSystem(), os.path.abspath(location)
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", location))
