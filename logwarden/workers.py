"""Making the library importable in the Python workers of the executors."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from logwarden import files
from logwarden.scratch import shared_folder

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library's source to all current and future executors, once per application."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _lock:
        # If the library was imported from an archive, that archive was already submitted to Spark.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        folder = files.NewFolder(
            spark, shared_folder(spark), "logwarden-code"
        ).until_exit()
        path = f"{folder.path}/{folder.name}.zip"
        files.create(spark, path, buffer.getvalue())
        sc.addPyFile(files.get_qualified_uri(spark, path))
        _shipped_app_ids.add(sc.applicationId)
