"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from xxhash import xxh64_intdigest

from sendledger.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    to_space_delimited_words,
    sum_segments,
)
from sendledger.llm.corpus import map_chunks, row_key, select_texts, with_row_key
from sendledger.llm.gray_index import find_hamming_edges
from sendledger.operators.components import connected_components
from sendledger.operators.joins import join_lookup
from sendledger.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
_BITS_PER_PASS = 8
_LOWEST_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
_UINT8_MAX = 255


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and group ``component_id``.

    A fingerprint bit is set if it is set in over half of the text's word shingle hashes, after
    ASCII lowercasing. A text shorter than ``shingle_words`` is a single shingle. A text with no
    words has fingerprint 0 and is matched like any other. Fingerprints within Hamming distance
    ``max_distance`` are linked, and each connected component is labelled with its minimum
    ``doc_id``. Duplicate rows each get a result, ``component_id`` is null only if all ids in the
    component are null, and empty input returns no rows.
    """

    def fingerprint_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        fingerprints = _compute_fingerprints(chunk["text"], shingle_words)
        return pa.record_batch({"row_key": chunk["row_key"], "code": fingerprints})

    keyed_texts = select_texts(docs).select(row_key("text").alias("row_key"), "text")
    schema = keyed_texts.drop("text").schema.add("code", "long")
    hashed_docs = materialize(map_chunks(keyed_texts, fingerprint_chunk, schema))
    # Deduplicate fingerprints so that the index and the graph process each one only once.
    fingerprints = materialize(
        hashed_docs.groupBy("code").agg(F.min("row_key.doc_id").alias("first_id"))
    )
    components = connected_components(
        find_hamming_edges(fingerprints.select("code"), max_distance)
    )
    members = fingerprints.join(
        components.withColumnRenamed("node", "code"), "code", "left"
    ).withColumn("leader", coalesce("leader", "code"))
    component_ids = members.groupBy("leader").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = join_lookup(
        members, component_ids, ["leader"], spread_by=["code"]
    )
    component_lookup = materialize(component_lookup.select("code", "component_id"))
    return join_lookup(
        hashed_docs, component_lookup, ["code"], spread_by=["row_key"]
    ).select(
        "row_key.doc_id", col("code").alias("fingerprint"), "component_id", "row_key"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, the one with the lowest ``doc_id``, with all its columns."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    representatives = groups.filter(col("doc_id").eqNullSafe(col("component_id")))
    retained_docs = with_row_key(docs, "text").join(
        representatives, "row_key", "left_semi"
    )
    return retained_docs.dropDuplicates(["row_key"]).select("row.*")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    data, word_offsets, text_offsets = to_space_delimited_words(pc.ascii_lower(texts))
    word_counts = np.diff(text_offsets)
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    starts = expand_ranges(text_offsets[:-1], shingle_counts)
    ends = starts + np.repeat(np.minimum(word_counts, shingle_words), shingle_counts)
    content = data.tobytes()
    spans = zip(memoryview(word_offsets[starts]), memoryview(word_offsets[ends] - 1))
    hashes = (xxh64_intdigest(content[start:end], HASH_SEED) for start, end in spans)
    bit_counts = _count_bits(
        np.fromiter(hashes, "<u8", len(starts)), lengths_to_offsets(shingle_counts)
    )
    return np.packbits(
        2 * bit_counts > shingle_counts[:, None], bitorder="little"
    ).view("<i8")


def _count_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count how often each of the 64 bits is set in each segment delimited by ``offsets``.

    Each addition updates eight packed one-byte counters. Runs are kept short to avoid overflow.
    """
    run_offsets = np.union1d(offsets, np.arange(0, len(hashes), _UINT8_MAX))
    counts = [
        sum_segments((hashes >> bit) & _LOWEST_BIT_OF_EACH_BYTE, run_offsets).view(
            np.uint8
        )
        for bit in range(_BITS_PER_PASS)
    ]
    counts_per_run = np.stack(counts, axis=1).reshape(-1, 64)
    return sum_segments(counts_per_run, np.searchsorted(run_offsets, offsets), np.int64)
