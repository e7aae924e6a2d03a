"""Distribute the library to executors so that their Python workers can import it."""

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from rodante.session import new_scratch_path
from rodante.sources.files import Location

_shipped_to = weakref.WeakSet()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the package and distribute it with `addPyFile`, once per SparkContext.

    Does nothing if the package was imported from an archive.
    """
    package_dir = Path(__file__).parent
    with _lock:
        if spark.sparkContext in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        archive_location = Location(spark, new_scratch_path(spark, "library") + ".zip")
        archive_location.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(archive_location.path)
        _shipped_to.add(spark.sparkContext)
