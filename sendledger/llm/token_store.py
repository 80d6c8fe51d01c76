"""Store token ids in ORC files that support parallel training reads and per-document lookups.

Files hold ascending, disjoint ranges of ``doc_id``. ORC stores the ids and the list lengths with
integer run-length encoding, in independently readable stripes. Each stripe has a row index with
min/max ``doc_id`` statistics and a Bloom filter for every row group.
"""

import os
import zlib
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from sendledger.llm.arrays import lengths_to_offsets
from sendledger.llm.corpus import map_chunks, configure_workers, select_texts
from sendledger.llm.encoding import encoder_for
from sendledger.operators.ordering import with_offsets
from sendledger.sources.filesystem import escape_glob
from sendledger.sources.scratch import materialize

TOKENS_SCHEMA = "doc_id long, n_tokens long, ids array<int>"
_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class OrcLayout:
    """Stripe size (parallel reads), index stride (pruning) and Bloom filter false positive rate."""

    stripe_bytes: int = 16 << 20
    rows_per_index_entry: int = 1_000
    bloom_error_rate: float = 0.01

    def options(self) -> dict[str, str]:
        """Return the ORC writer options for this layout."""
        return {
            "compression": "zstd",
            # This format version encodes integers with RLE v2.
            "orc.write.format": "0.12",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": "1000",
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.rows_per_index_entry),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_error_rate),
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: Path,
    eos_id: int = 0,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each full text, append ``eos_id``, and write a new directory sorted by ``doc_id``.

    ``tokenizer_path`` is a byte-level BPE file for the ``tokenizers`` library. A null or empty text
    produces only ``eos_id``. Duplicate rows are all written, ties on ``doc_id`` are ordered by
    text, and null ids sort first. Empty input produces a directory with no rows.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        tokenizer_path.read_text(encoding="utf-8")
    )

    def tokenize_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        ids = encoder_for(tokenizer_json.value).encode(chunk["text"], eos_id)
        n_tokens = ids.value_lengths().cast(pa.int64())
        return pa.record_batch(
            {"doc_id": chunk["doc_id"], "n_tokens": n_tokens, "ids": ids}
        )

    # Shuffle and sort before tokenizing, because texts are smaller than their token ids.
    sorted_texts = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    tokens = map_chunks(sorted_texts, tokenize_chunk, TOKENS_SCHEMA, _CHUNK_BYTES)
    tokens.write.options(**layout.options()).orc(path)


def read_tokens(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read the stored ``doc_id``, ``n_tokens`` and ``ids``, optionally filtered to ``doc_ids``.

    Tasks are assigned whole stripes. Lookups use the indexes to skip row groups that can't match.
    """
    tokens = spark.read.schema(TOKENS_SCHEMA).orc(escape_glob(path))
    return (
        tokens if doc_ids is None else tokens.filter(col("doc_id").isin(list(doc_ids)))
    )


def build_token_manifest(tokens: DataFrame) -> DataFrame:
    """Return each document's ``start`` in the global token stream, ``n_tokens`` and ``ids_crc32``.

    The checksum is computed over little-endian 32-bit ids. Rows with the same ``doc_id`` are
    ordered by checksum.
    """
    configure_workers(tokens.sparkSession)
    checksums = tokens.mapInArrow(
        _compute_checksums, "doc_id long, n_tokens long, ids_crc32 long"
    )
    checksums = materialize(checksums.withColumn("copy", monotonically_increasing_id()))
    manifest = with_offsets(checksums, ["doc_id", "ids_crc32", "copy"], col("n_tokens"))
    return manifest.select(
        "doc_id", col("offset").alias("start"), "n_tokens", "ids_crc32"
    )


def _compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["ids"].flatten().to_numpy().astype("<i4", copy=False)
        offsets = lengths_to_offsets(batch["ids"].value_lengths().to_numpy())
        checksums = [
            zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())
        ]
        yield batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )
