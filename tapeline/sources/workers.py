"""Distribute the tapeline package to the executors' Python workers."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

import tapeline
from tapeline.sources import files
from tapeline.sources.workspace import work_folder

_contexts_with_package: WeakSet = WeakSet()


def ship_package_to_executors(spark: SparkSession) -> None:
    """Make the package importable on executors, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    package_dir = Path(tapeline.__file__).parent
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                str(source_file.relative_to(package_dir.parent)),
                source_file.read_bytes(),
            )
    zip_path = f"{work_folder(spark, 'library')}.zip"
    files.write_bytes(spark, zip_path, buffer.getvalue())
    sc.addPyFile(files.qualify_path(spark, zip_path))
    _contexts_with_package.add(sc)
