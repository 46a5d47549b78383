"""Distribute this package to the executors so that Python workers can import it."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from footfall.sources.files import Location
from footfall.sources.scratch import scratch_folder

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = Lock()


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Ship the package to the executors once per application, so it need not be installed there."""
    with _shipping_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        staging_dir = Location(spark, scratch_folder(spark, "code"))
        zip_location = staging_dir / f"{__package__}-code.zip"
        zip_location.publish(_zip_package(Path(__file__).parent))
        staging_dir.remove_on_exit_if_own()
        spark.sparkContext.addPyFile(zip_location.uri())
        _shipped_contexts.add(spark.sparkContext)
