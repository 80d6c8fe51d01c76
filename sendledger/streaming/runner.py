"""Shared utilities for streaming jobs: sources, scheduling and micro-batch execution."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sendledger.plans.run import Run, current_stamp
from sendledger.schema import ERRORS, TABLE_SCHEMAS
from sendledger.sources.filesystem import escape_glob, read_bytes, stream_options
from sendledger.sources.scratch import scratch_scope
from sendledger.sources.store import Store

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Schedule:
    """The trigger interval and the clock used to timestamp micro-batches.

    ``every`` is an interval such as ``"10 minutes"``. If it is unset, the stream processes all
    available data and stops, which suits an external scheduler.
    """

    every: str | None = None
    clock: Callable[[], datetime] = current_stamp


AVAILABLE_NOW = Schedule()


def stream_report_rows(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw report rows from the Parquet files that land in a folder."""
    return _parquet_stream(
        spark, folder, TABLE_SCHEMAS["report_rows"], max_files_per_batch
    )


def stream_errors(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream logged errors from the Parquet files that land in a folder."""
    return _parquet_stream(spark, folder, ERRORS.schema, max_files_per_batch)


def start(
    job_name: str,
    stream_df: DataFrame,
    store: Store,
    batch_handler: Callable[[DataFrame, Run], object],
    schedule: Schedule,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``batch_handler`` as a separate run.

    Spark may replay a batch after a failure, but store writes are idempotent per run.
    The checkpoint is kept in the store, so batch numbers and tables stay in sync.
    """

    def run_batch(batch_df: DataFrame, batch_no: int) -> None:
        with scratch_scope():
            batch_handler(batch_df, Run(job_name, schedule.clock(), batch_no))

    trigger = (
        {"processingTime": schedule.every} if schedule.every else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", _checkpoint_path(store, job_name))
        .trigger(**trigger)
        .foreachBatch(run_batch)
        .start()
    )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Override the session's state store with RocksDB for streams started in this context."""
    previous_conf = {key: spark.conf.get(key, None) for key in _ROCKSDB_STATE_SETTINGS}
    for key, value in _ROCKSDB_STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def read_batch_file_paths(store: Store, run: Run) -> DataFrame:
    """Read the ``file_path`` of each input file in a micro-batch from the stream's checkpoint.

    Unlike the batch's rows, this includes empty files. It also avoids listing the source folder.
    """
    checkpoint = _checkpoint_path(store, run.job)

    def read_log_offset(batch_no: int) -> int:
        offsets = read_bytes(store.spark, f"{checkpoint}/offsets/{batch_no}")
        return json.loads(offsets.splitlines()[-1])["logOffset"]

    first_offset = read_log_offset(run.batch_no - 1) + 1 if run.batch_no else 0
    last_offset = read_log_offset(run.batch_no)
    log_files = ",".join(
        f"{offset},{offset}.compact" for offset in range(first_offset, last_offset + 1)
    )
    reader = store.spark.read.schema("path string, batchId long")
    entries_df = reader.json(f"{escape_glob(checkpoint)}/sources/0/{{{log_files}}}")
    batch_entries_df = entries_df.filter(
        col("batchId").between(first_offset, last_offset)
    )
    return batch_entries_df.selectExpr("path AS file_path").distinct()


def _checkpoint_path(store: Store, job_name: str) -> str:
    return f"{store.folder}/checkpoints/{job_name}"


def _parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_files_per_batch: int | None,
) -> DataFrame:
    reader = spark.readStream.schema(schema).options(
        **stream_options(max_files_per_batch)
    )
    return reader.parquet(escape_glob(folder))
