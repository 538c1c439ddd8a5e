"""Make this library importable in Spark's Python workers."""

from __future__ import annotations

import tempfile
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession

from lakelevel.scratch import unique_name

_shipped_to = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this library as a zip file so Python workers can import it even where it is not installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    if sc in _shipped_to or not package_dir.is_dir():
        return
    # Spark serves the archive from its own directory on the driver and deletes both on shutdown.
    archive_path = Path(
        tempfile.mkdtemp(dir=SparkFiles.getRootDirectory()),
        f"{unique_name('lakelevel')}.zip",
    )
    with zipfile.ZipFile(archive_path, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    sc.addPyFile(str(archive_path))
    _shipped_to.add(sc)
