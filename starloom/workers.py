"""Make the library importable on Python workers, regardless of how the job was launched."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from starloom.sources.filesystem import qualify_path, join_path, write_bytes
from starloom.sources.scratch import get_checkpoint_dir

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the package to executors via the shared checkpoint directory, once per application."""
    with _ship_lock:
        if spark.sparkContext not in _shipped_contexts:
            zip_path = qualify_path(
                spark,
                join_path(get_checkpoint_dir(spark), f"starloom-{uuid4().hex}.zip"),
            )
            write_bytes(spark, zip_path, _zip_library())
            spark.sparkContext.addPyFile(zip_path)
            _shipped_contexts.add(spark.sparkContext)


def _zip_library() -> bytes:
    """Return a zip archive of the package's modules.

    The archive is empty if the package was itself imported from a zip, in which case the workers
    already have it.
    """
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    return buffer.getvalue()
