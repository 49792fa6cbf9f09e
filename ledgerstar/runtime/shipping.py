"""Make the library importable in executors' Python workers without installing it there."""

from __future__ import annotations

import io
import threading
import zipfile
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from ledgerstar.runtime.files import Folder
from ledgerstar.runtime.scratch import new_scratch_path

_PACKAGE = __name__.partition(".")[0]
_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, path: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{path}/{entry.name}", entry.read_bytes())


def ship_library(spark: SparkSession) -> None:
    """Zip the library's sources and distribute them to executors via the shared directory, once per application."""
    with _lock:
        if spark.sparkContext.applicationId in _shipped_app_ids:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            _add_sources(archive, files(_PACKAGE), _PACKAGE)
        folder = Folder(spark, new_scratch_path(spark, "code"))
        zip_name = f"{_PACKAGE}-sources.zip"
        folder.write(zip_name, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(folder.path(zip_name))
        _shipped_app_ids.add(spark.sparkContext.applicationId)
