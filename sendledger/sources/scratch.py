"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from sendledger.sources.filesystem import TemporaryFolder, escape_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty temporary folder that is accessible to all executors.

    It is deleted when the enclosing ``scratch_scope`` exits or, without one, when the application does.
    """
    folder = TemporaryFolder(spark, shared_folder(spark))
    _scoped_folders.get([]).append(folder)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this context on exit, so streams don't accumulate them."""
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back.

    This truncates the lineage, freezes non-deterministic values, and gives the optimizer
    accurate size statistics.
    """
    spark = df.sparkSession
    location = f"{scratch_folder(spark)}/rows"
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(escape_glob(location))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the context. Lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def shared_folder(spark: SparkSession) -> str:
    """Return the configured scratch root. Local sessions fall back to the system temp folder."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.startswith("local"):
        return Path(tempfile.gettempdir()).as_uri()
    raise ValueError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )
