"""Make this package importable in the Python workers of a session."""

import io
import zipfile
from importlib.resources import files
from importlib.resources.abc import Traversable
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from sendledger.sources.filesystem import TemporaryFolder, write_bytes
from sendledger.sources.scratch import shared_folder

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package's modules to the executors, once per application.

    Jobs that run package code inside tasks call this, so executors don't need it installed.
    """
    sc = spark.sparkContext
    if sc in _shipped_contexts:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        _add_modules(archive, files(__package__), __package__)
    zip_path = f"{TemporaryFolder(spark, shared_folder(spark)).location}/{__package__}-tasks.zip"
    write_bytes(spark, zip_path, zip_buffer.getvalue())
    sc.addPyFile(zip_path)
    _shipped_contexts.add(sc)


def _add_modules(archive: zipfile.ZipFile, directory: Traversable, prefix: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
