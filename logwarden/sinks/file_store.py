"""An external file-backed key-value store that a website can query by key without Spark."""

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import quote

from pyarrow.fs import FileSystem

from logwarden.addresses import resolve_filesystem


@dataclass(frozen=True)
class FileStore:
    """A store with one small JSON file per key under ``address``, a local path or a URI.

    Each entry is written to a temporary file and renamed into place, so readers always see a value
    together with its expiry. A deleted entry remains as a tombstone with a null value.
    """

    address: str

    def publish(self, entries: Iterable[tuple[str, str | None, int | None]]) -> None:
        """Upsert each (key, value, expiry) entry, skipping those that are unchanged."""
        file_system, folder = resolve_filesystem(self.address)
        file_system.create_dir(folder)
        for key, value, expiry in entries:
            entry = {"store_key": key, "store_value": value, "expire_time": expiry}
            if _read(file_system, _path(folder, key)) != entry:
                temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(json.dumps(entry).encode())
                file_system.move(temp_path, _path(folder, key))

    def get(self, key: str, now_ms: int) -> str | None:
        """Return the value of ``key``, or None if missing or expired at epoch time ``now_ms``."""
        file_system, folder = resolve_filesystem(self.address)
        entry = _read(file_system, _path(folder, key))
        is_unexpired = entry and (
            entry["expire_time"] is None or now_ms < entry["expire_time"]
        )
        return entry["store_value"] if is_unexpired else None


def _path(folder: str, key: str) -> str:
    return f"{folder}/key-{quote(key, safe='')}.json"


def _read(file_system: FileSystem, path: str) -> dict | None:
    try:
        with file_system.open_input_stream(path) as stream:
            return json.loads(stream.read())
    except FileNotFoundError:
        return None
