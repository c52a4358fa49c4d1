"""Distribute this package to executors so that Python workers can import it."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tabflow.session import get_shared_dir
from tabflow.sources.files import Location

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package source and ship it to the executors, once per application.

    Does nothing if the package was imported from an archive, since `--py-files` has already distributed it.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source_file in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    source_file.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source_file.read_bytes(),
                )
        zip_location = (
            Location(spark, get_shared_dir(spark)) / f"{_PACKAGE_DIR.name}-source.zip"
        )
        zip_location.write_bytes(buffer.getvalue())
        sc.addPyFile(zip_location.path)
        _shipped_app_ids.add(sc.applicationId)
