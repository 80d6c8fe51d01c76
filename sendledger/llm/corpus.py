"""Shared conventions and helpers for operators on document DataFrames."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from sendledger.llm.arrays import chunk_batches
from sendledger.shipping import ship_package

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that tasks expect."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def extract_words(text: Column) -> Column:
    """Split text into an array of words. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def row_key(*columns: str) -> Column:
    """Build a key for joining results back to rows, even if ``doc_id`` is null or duplicated."""
    content_hash = xxhash64(*(col(name).cast("string") for name in columns))
    # Match the type read back from Parquet so that joins need no cast and can reuse the shuffle.
    return struct("doc_id", content_hash).cast("struct<doc_id: long, content: long>")


def with_row_key(docs: DataFrame, *columns: str) -> DataFrame:
    """Add ``row_key`` and nest the input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(row_key(*columns).alias("row_key"), struct("*").alias("row"))


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str | StructType,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of whole rows containing about ``chunk_bytes`` of ``text``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(func, chunk_batches(batches, chunk_bytes))
        pa.default_memory_pool().release_unused()

    configure_workers(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def configure_workers(spark: SparkSession) -> None:
    """Ship the package to executors and cap the Arrow batch size unless it is already configured.

    Text rows are large, and the JVM and Python each hold several copies of a batch.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)
