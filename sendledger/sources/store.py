"""The folder of Parquet tables that the jobs write to. Concurrent writers are not supported."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from sendledger.schema import (
    ERRORS,
    FACTS,
    QUARANTINE_SCHEMA,
    RUN_LOG,
    STORED_TABLES,
    TABLE_SCHEMAS,
    TEXT,
    VISITORS,
    TableSpec,
    struct_of,
)
from sendledger.sources.filesystem import escape_glob, qualified_path
from sendledger.sources.table import STORED_FILE, Table, with_stored_file

_FIRST_USE = "first-use"


class Store:
    """A collection of tables under one root folder.

    ``history_dir`` is a data folder with previously loaded data for the four core tables. It
    provides the store's initial contents, which are read in place and never copied or modified.
    """

    def __init__(
        self, spark: SparkSession, folder: str, history_dir: str | None = None
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.history_dir = history_dir

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, history_dir: str | None = None
    ) -> "Store":
        """Open a persistent store. ``history_dir`` is recorded on first use and cannot change."""
        requested_dir = qualified_path(spark, history_dir) if history_dir else None
        origin_df = spark.range(0, 1, 1, 1).select(
            lit(requested_dir).cast(TEXT).alias("history_dir")
        )
        recorded_dir = (
            _origin_table(spark, folder)
            .append(_FIRST_USE, origin_df)
            .first()["history_dir"]
        )
        if requested_dir and requested_dir != recorded_dir:
            raise ValueError(
                f"The history of {folder} is {recorded_dir}, not {requested_dir}"
            )
        return cls(spark, folder, recorded_dir)

    def table(
        self, name: str, schema: StructType | None = None, key: Sequence[str] = ()
    ) -> Table:
        """Return a table with no historical data, such as a quarantine or a dashboard feed."""
        return Table(self.spark, f"{self.folder}/{name}", schema, key=key)

    def stored(self, spec: TableSpec) -> Table:
        """Return one of the four core tables populated by the load, including any history."""
        history_df = (
            _with_files(self.spark, self.history_dir, spec)
            if self.history_dir
            else None
        )
        folder = f"{self.folder}/{spec.name}"
        return Table(self.spark, folder, spec.schema, history_df, key=[spec.id_column])

    @property
    def facts(self) -> Table:
        """The fact table, with one row per loaded report row."""
        return self.stored(FACTS)

    @property
    def visitors(self) -> Table:
        """The visitor table, with one row per valid email address."""
        return self.stored(VISITORS)

    @property
    def errors(self) -> Table:
        """The error log, with one row per failed file check or invalid value."""
        return self.stored(ERRORS)

    @property
    def run_log(self) -> Table:
        """The run log, with one row per completed load."""
        return self.stored(RUN_LOG)

    @property
    def quarantine(self) -> Table:
        """Raw rows rejected from the fact table, with the invalid columns listed in ``reason``."""
        return self.table("quarantine", QUARANTINE_SCHEMA)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data folder using its declared schema.

    A data folder contains one ``<name>.parquet`` per table. The folder of a persistent store is
    also accepted and exposes the current contents of its four core tables.
    """
    for spec in STORED_TABLES:
        if spec.name == name:
            return _with_files(spark, data_dir, spec).drop(STORED_FILE)
    return _scan(spark, data_dir, name)


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` with the schema inferred from its files."""
    return spark.read.parquet(_parquet_location(data_dir, name))


def _with_files(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    origin = _origin_table(spark, data_dir)
    if origin.has_run(_FIRST_USE):
        store = Store(spark, data_dir, origin.read().first()["history_dir"])
        return store.stored(spec).read_with_files()
    return with_stored_file(_scan(spark, data_dir, spec.name), spec.name)


def _scan(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        _parquet_location(data_dir, name)
    )


def _parquet_location(data_dir: str, name: str) -> str:
    return escape_glob(f"{data_dir}/{name}.parquet")


def _origin_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/origin", struct_of(history_dir=TEXT))
