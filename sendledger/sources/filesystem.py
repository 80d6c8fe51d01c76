"""File and directory operations that the DataFrame API lacks, for any Hadoop file system."""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager, suppress
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Defaults for reading many small files. Values set on the session take precedence.
_SMALL_FILE_SETTINGS = {
    # The default 4 MB open cost results in one task and one output file per 32 reports.
    "spark.sql.files.openCostInBytes": "512k",
    # A stream lists each micro-batch's files, by default with one task per file up to 10,000.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "128",
}


def escape_glob(location: str) -> str:
    """Escape a path so that Spark's readers don't expand it as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def stream_options(max_files_per_batch: int | None) -> dict[str, str]:
    """Return file stream options that include every file, regardless of age."""
    # By default a stream skips files over a week older than the newest one it has seen.
    options = {"maxFileAge": "36500d"}
    if max_files_per_batch:
        options["maxFilesPerTrigger"] = str(max_files_per_batch)
    return options


@contextmanager
def packing_small_files(spark: SparkSession) -> Iterator[None]:
    """Configure scans executed in this context to pack hundreds of small files into each task."""
    unset_keys = [
        key for key in _SMALL_FILE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _SMALL_FILE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def small_file_stream(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Create the stream defined by ``read_fn``, packing many small files per task in every batch.

    A source reads config from its defining session while it runs, so it gets a dedicated session.
    The returned DataFrame is bound to ``spark``, as are the queries started from it.
    """
    source_session = spark.newSession()
    view_name = f"sendledger_{uuid.uuid4().hex}"
    inherited_conf = source_session.conf.getAll
    for key, value in (_SMALL_FILE_SETTINGS | spark.conf.getAll).items():
        if inherited_conf.get(key) != value:
            # A builder can leave application-level configs on a session; Spark rejects setting them.
            with suppress(AnalysisException):
                source_session.conf.set(key, value)
    read_fn(source_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"`{spark.conf.get('spark.sql.globalTempDatabase')}`.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def qualified_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of a location, in the form Spark's readers accept."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the absolute, percent-encoded URI of a location."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toUri().toString()


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List the paths under ``directory`` that match a glob; empty if the directory is missing."""
    file_system, path = _resolve(spark, f"{escape_glob(directory)}/{pattern}")
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def input_files(df: DataFrame) -> DataFrame:
    """Return ``df.inputFiles()`` as a ``file_path`` DataFrame, avoiding a Py4J call per file."""
    spark = df.sparkSession
    paths = spark._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toList()
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    paths_jdf = spark._jsparkSession.createDataset(paths, string_encoder).toDF()
    return DataFrame(paths_jdf, spark).toDF("file_path")


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a small file. Fails if it exists."""
    file_system, path = _resolve(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file into memory."""
    file_system, path = _resolve(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes())


def get_size_and_mtime(spark: SparkSession, uri: str) -> tuple[int, int]:
    """Return a file's size in bytes and mtime in milliseconds, given its percent-encoded URI."""
    file_system, path = _resolve(spark, spark._jvm.java.net.URI(uri))
    status = file_system.getFileStatus(path)
    return status.getLen(), status.getModificationTime()


def resolve_task_filesystem(
    spark: SparkSession, directory: str
) -> tuple[FileSystem, str]:
    """Resolve a directory to a PyArrow file system and path for use in Python tasks."""
    uri = quote(qualified_uri(spark, directory), safe="%/:@")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class TemporaryFolder:
    """A uniquely named temporary directory, deleted on application exit if not removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.location = f"{parent.rstrip('/')}/sendledger-{uuid.uuid4().hex}"
        self._file_system, self._path = _resolve(spark, self.location)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._file_system.cancelDeleteOnExit(self._path)
        self._file_system.delete(self._path, True)


def _resolve(
    spark: SparkSession, location: str | JavaObject
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
