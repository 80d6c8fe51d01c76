"""A Parquet table stored as a sequence of immutable folders.

Each write goes to a new subfolder, ``<sequence>-<mode>-<run id>``, and is committed once Spark adds
its ``_SUCCESS`` marker. This makes writes atomic and retries idempotent, even on object stores,
without ever overwriting or deleting data. Concurrent writers are not supported. The write modes
are:

- ``append`` adds rows, and ``replace`` supersedes all earlier data.
- ``upsert`` stores new row versions, which readers merge with older ones by key (merge-on-read).
  It suits changes scattered across a table.
- ``rewrite`` supersedes only the files containing changed rows (copy-on-write), so reads remain
  plain scans. It suits localized changes to a very large table.
"""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    max_by,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import BooleanType, StructField, StructType

from sendledger.sources.conforming import empty_table
from sendledger.sources.filesystem import (
    escape_glob,
    glob_paths,
    read_bytes,
    write_bytes,
)
from sendledger.sources.scratch import materialize

STORED_FILE = "stored_file"
UPSERTS_BEFORE_COMPACTION = 48

_RUN_ID = re.compile(r"[\w.-]+")
_WRITE_PREFIX_GLOB = "????????-{append,replace,upsert,rewrite}-"
_SUPERSEDED = "_superseded"
_REMOVED = StructField("is_removed", BooleanType())
_union = partial(DataFrame.unionByName, allowMissingColumns=True)


class _Write(NamedTuple):
    sequence: int
    mode: str
    run_id: str

    @classmethod
    def parse(cls, folder_name: str) -> "_Write":
        sequence, mode, run_id = folder_name.split("-", 2)
        return cls(int(sequence), mode, run_id)

    @property
    def name(self) -> str:
        return f"{self.sequence:08d}-{self.mode}-{self.run_id}"


def with_stored_file(scan_df: DataFrame, table_name: str) -> DataFrame:
    """Add each row's source file path, relative to the table so it stays valid if the table moves."""
    relative_path = substring_index("_metadata.file_path", f"/{table_name}", -1)
    return scan_df.withColumn(STORED_FILE, relative_path)


@dataclass(frozen=True)
class Table:
    """A table made up of a base snapshot (the latest ``replace``, else ``history``) and later writes.

    ``history`` must have a ``stored_file`` column. Upserts and rewrites match rows on ``key``.
    """

    spark: SparkSession
    folder: str
    schema: StructType | None = None
    history: DataFrame | None = None
    key: Sequence[str] = ()

    def read(self, before_run: str | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot just before the given run."""
        return self.read_with_files(before_run).drop(STORED_FILE)

    def read_with_files(self, before_run: str | None = None) -> DataFrame:
        """Read the same snapshot as ``read``, including the ``stored_file`` column."""
        return self._content(self._writes_before(before_run))

    def read_after(self, run_id: str, **defaults: object) -> DataFrame:
        """Read the snapshot just after the given run.

        ``defaults`` names the columns that record how the run changed a row, and gives their
        values for rows that the run did not write.
        """
        (run_write,) = self._completed(escape_glob(run_id))
        is_from_run = col(STORED_FILE).startswith(f"/{run_write.name}/")
        return (
            self._content([*self._writes_before(run_id), run_write])
            .withColumns(
                {
                    name: coalesce(when(is_from_run, col(name)), lit(value))
                    for name, value in defaults.items()
                }
            )
            .drop(STORED_FILE)
        )

    def run_ids(self, mode: str | None = None) -> list[str]:
        """List the run ids of committed writes, oldest first, optionally filtered by mode."""
        return [
            write.run_id for write in self._completed() if mode in (None, write.mode)
        ]

    def has_run(self, run_id: str) -> bool:
        """Return whether the run has a committed write."""
        return bool(self._completed(escape_glob(run_id)))

    def read_run(self, run_id: str, schema: StructType | None = None) -> DataFrame:
        """Read the rows written by one run. Pass ``schema`` to read columns not in the table schema."""
        writes = self._completed(escape_glob(run_id))
        if not writes:
            raise FileNotFoundError(
                f"Run {run_id} has written nothing to {self.folder}"
            )
        return self._scan(writes, schema)

    def read_runs(self, run_ids: Collection[str]) -> DataFrame:
        """Read the rows written by the given runs. The result is empty if they have no writes."""
        writes = [write for write in self._completed() if write.run_id in run_ids]
        return self._scan(writes) if writes else empty_table(self.spark, self.schema)

    def last_id(self, id_column: str) -> int:
        """Return the maximum id since the last ``replace``, including deleted rows, or 0 if none.

        Appended ids always increase, so data older than the latest non-empty append is not read.
        """

        def get_max_id(dfs: list[DataFrame]) -> int | None:
            return reduce(_union, dfs).agg(F.max(id_column)).first()[0] if dfs else None

        writes, history_dfs = self._since_replacement(self._completed())
        newer_dfs = []
        for write in reversed(writes):
            if write.mode != "append":
                newer_dfs.append(self._scan([write]))
            elif (max_appended_id := get_max_id([self._scan([write])])) is not None:
                return max(max_appended_id, get_max_id(newer_dfs) or max_appended_id)
        return get_max_id(newer_dfs + history_dfs) or 0

    def append(self, run_id: str, df: DataFrame) -> DataFrame:
        """Append ``df`` and return the run's stored rows. Idempotent per run."""
        return self._write("append", run_id, df)

    def replace(self, run_id: str, df: DataFrame) -> DataFrame:
        """Replace the table with ``df`` and return the run's stored rows. Idempotent per run."""
        return self._write("replace", run_id, df)

    def upsert(
        self, run_id: str, df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and delete the ``removed`` keys, which must not be in it. Idempotent per run."""
        writes, _ = self._since_replacement(self._writes_before(run_id))
        if sum(write.mode == "upsert" for write in writes) >= UPSERTS_BEFORE_COMPACTION:
            self.compact(run_id)
        if removed is not None:
            df = _union(df, removed.select(*self.key, lit(True).alias(_REMOVED.name)))
        self._write("upsert", run_id, df)

    def rewrite(
        self, run_id: str, deletes_df: DataFrame, incoming: DataFrame | None = None
    ) -> None:
        """Delete rows selected from ``read_with_files`` and insert ``incoming``. Idempotent per run."""
        if self.has_run(run_id):
            return
        # Safe to collect: at most the table's file listing, which the driver also holds to plan a scan.
        files = [
            file for (file,) in deletes_df.select(STORED_FILE).distinct().collect()
        ]
        affected_df = (
            self.read_with_files().filter(_is_in_files(files)).drop(STORED_FILE)
        )
        retained_df = affected_df.join(deletes_df, list(self.key), "left_anti")
        self._write(
            "rewrite",
            run_id,
            _union(retained_df, incoming) if incoming else retained_df,
            files,
        )

    def remove_groups(
        self, run_id: str, deletes_df: DataFrame, group_columns: Sequence[str]
    ) -> None:
        """Delete whole groups of rows via ``rewrite``. ``group_columns`` must not contain nulls.

        Anti-joining against the small set of groups avoids shuffling the retained rows by key.
        """
        groups_df = materialize(
            deletes_df.select(STORED_FILE, *group_columns).distinct()
        )
        Table(
            self.spark, self.folder, self.schema, self.history, group_columns
        ).rewrite(run_id, groups_df)

    def compact(self, run_id: str) -> None:
        """Compact all writes into one, so readers don't have to merge them."""
        self.replace(f"compact-{run_id}", self.read())

    def superseded_folders(self) -> list[str]:
        """List the folders that the current snapshot doesn't need, for a retention policy to expire."""
        writes = self._completed()
        active_writes, _ = self._since_replacement(writes)
        return [
            f"{self.folder}/{write.name}"
            for write in writes[: len(writes) - len(active_writes)]
        ]

    def _write(
        self,
        mode: str,
        run_id: str,
        df: DataFrame,
        superseded_files: Sequence[str] = (),
    ) -> DataFrame:
        if not _RUN_ID.fullmatch(run_id):
            raise ValueError(
                f"A run id may hold letters, digits, '_', '.' and '-': {run_id!r}"
            )
        if not self.has_run(run_id):
            write_paths = glob_paths(self.spark, self.folder, f"{_WRITE_PREFIX_GLOB}*")
            last_seq = max(
                (_Write.parse(path.split("/")[-1]).sequence for path in write_paths),
                default=0,
            )
            folder = f"{self.folder}/{_Write(last_seq + 1, mode, run_id).name}"
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            if mode == "rewrite":
                write_bytes(
                    self.spark,
                    f"{folder}/{_SUPERSEDED}",
                    "\n".join(superseded_files).encode(),
                )
                writer = writer.mode("append")
            writer.parquet(folder)
        return self.read_run(run_id, df.schema)

    def _completed(self, run_glob: str = "*") -> list[_Write]:
        pattern = f"{_WRITE_PREFIX_GLOB}{run_glob}/_SUCCESS"
        markers = glob_paths(self.spark, self.folder, pattern)
        return sorted(_Write.parse(marker.split("/")[-2]) for marker in markers)

    def _writes_before(self, run_id: str | None) -> list[_Write]:
        return list(takewhile(lambda write: write.run_id != run_id, self._completed()))

    def _since_replacement(
        self, writes: list[_Write]
    ) -> tuple[list[_Write], list[DataFrame]]:
        replace_indices = [
            index for index, write in enumerate(writes) if write.mode == "replace"
        ]
        if replace_indices:
            return writes[replace_indices[-1] :], []
        return writes, [self.history] if self.history else []

    def _content(self, writes: list[_Write]) -> DataFrame:
        writes, dfs = self._since_replacement(writes)
        if base_writes := [write for write in writes if write.mode != "upsert"]:
            dfs = [self._with_files(self._scan(base_writes)), *dfs]
        if not dfs and self.schema is None:
            raise FileNotFoundError(f"Nothing has been written to {self.folder}")
        if not dfs:
            dfs = [
                empty_table(self.spark, self.schema).withColumn(STORED_FILE, lit(""))
            ]
        base_df = reduce(_union, dfs)
        if superseded_files := [
            file for write in writes for file in self._superseded_by(write)
        ]:
            base_df = base_df.filter(~_is_in_files(superseded_files))
        upserts = [write for write in writes if write.mode == "upsert"]
        return self._overlay(base_df, upserts) if upserts else base_df

    def _overlay(self, base_df: DataFrame, upserts: list[_Write]) -> DataFrame:
        schema = StructType([*self.schema, _REMOVED])
        latest_df = versions_df = self._with_files(self._scan(upserts, schema))
        if len(upserts) > 1:
            latest_version = max_by(struct("*"), STORED_FILE).alias("newest")
            latest_df = (
                versions_df.groupBy(*self.key).agg(latest_version).select("newest.*")
            )
        unchanged_df = base_df.join(versions_df, list(self.key), "left_anti").select(
            *base_df.columns
        )
        return unchanged_df.unionByName(
            latest_df.filter(isnull(_REMOVED.name)).drop(_REMOVED.name)
        )

    def _superseded_by(self, write: _Write) -> list[str]:
        if write.mode != "rewrite":
            return []
        return (
            read_bytes(self.spark, f"{self.folder}/{write.name}/{_SUPERSEDED}")
            .decode()
            .split()
        )

    def _scan(
        self, writes: list[_Write], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or self.schema
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(
            *(escape_glob(f"{self.folder}/{write.name}") for write in writes)
        )

    def _with_files(self, scan_df: DataFrame) -> DataFrame:
        return with_stored_file(scan_df, self.folder.rpartition("/")[2])


def _is_in_files(files: Sequence[str]) -> Column:
    """Build a source file predicate. Spark pushes it down to the file listing to prune other files."""
    return col(STORED_FILE).isin(list(files))
