"""Remove substrings that already occur in an earlier document, using suffix arrays.

``repeats`` partitions the corpus so that identical windows land in the same block. Each block's
suffixes are ordered by two-stage sorting (Itoh and Tanaka, 1999), and adjacent suffixes with a
long enough common prefix are occurrences of the same substring.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sendledger.llm.anchors import GRAM_SIZE
from sendledger.llm.arrays import (
    lengths_to_offsets,
    sliding_uint64_view,
    flatten_to_bytes,
    gather,
    expand_ranges,
)
from sendledger.llm.passages import Passages, SymbolSequence, WindowSearch
from sendledger.llm.repeats import TaskSizing, remove_repeats

MIN_BYTES = 50


def remove_seen_bytes(
    docs: DataFrame, min_bytes: int = MIN_BYTES, sizing: TaskSizing = TaskSizing()
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a lower id.

    Returns per row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and the ``kept`` bytes,
    which may begin or end inside a UTF-8 character. Substrings never cross document boundaries and
    are matched against the original input. A null text is treated as empty, and a text shorter
    than ``min_bytes`` is unchanged. Rows with the same id are not deduplicated against each other,
    null ids sort last, and empty input returns no rows.
    """
    # An anchor of about half a window minimizes the number of anchors needed to cover a text.
    anchor_size = min(min_bytes, (min_bytes + GRAM_SIZE) // 2)
    search = WindowSearch(
        min_bytes, anchor_size, _to_byte_symbols, _has_earlier_occurrence
    )
    return remove_repeats(docs, search, sizing).withColumnRenamed("length", "n_bytes")


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first ``depth`` bytes."""
    is_s_type = _classify_suffixes(text)
    return _induced_sort(
        text, is_s_type, _sort_directly(text, np.flatnonzero(is_s_type), depth)
    )


def compute_lcp_array(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return adjacent suffixes' common prefix lengths, up to ``depth``. The text is zero-padded."""
    words = sliding_uint64_view(text, padding=depth)
    lengths = np.zeros(len(suffixes) - 1, np.int64)
    matching = np.arange(len(lengths))
    for offset in range(0, depth, 8):
        difference = (
            words[suffixes[matching] + offset] ^ words[suffixes[matching + 1] + offset]
        )
        lengths[matching] += np.bitwise_count((difference - 1) & ~difference) >> 3
        matching = matching[difference == 0]
    return np.minimum(lengths, depth)


def _to_byte_symbols(texts: pa.Array) -> SymbolSequence:
    data, offsets = flatten_to_bytes(texts)
    return SymbolSequence(data, offsets, data)


def _has_earlier_occurrence(block: Passages, min_bytes: int) -> np.ndarray:
    distinct, inverse_indices = block.distinct()
    text, offsets = flatten_to_bytes(distinct.content)
    starts = expand_ranges(offsets[:-1], distinct.windows)
    window_by_offset = np.full(len(text), -1, np.int32)
    window_by_offset[starts] = np.arange(len(starts))

    # Skip suffixes whose window would extend past the end of their passage.
    windows = window_by_offset[build_suffix_array(text, min_bytes)]
    windows = windows[windows >= 0]
    is_boundary = compute_lcp_array(text, starts[windows], min_bytes) < min_bytes
    group_offsets = np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))
    owners = np.repeat(distinct.owners, distinct.windows)
    owners[windows] = np.repeat(
        np.minimum.reduceat(owners[windows], group_offsets[:-1]), np.diff(group_offsets)
    )
    earliest_owners = gather(
        owners, lengths_to_offsets(distinct.windows)[inverse_indices], block.windows
    )
    return earliest_owners < np.repeat(block.owners, block.windows)


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes, whose first byte is less than the next differing byte."""
    run_ends = np.flatnonzero(text[1:] != text[:-1])
    is_s_type_run = np.append(text[run_ends] < text[run_ends + 1], False)
    return np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1, append=len(text) - 1))


def _sort_directly(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes a few bytes at a time, refining only those that are still tied."""
    words = sliding_uint64_view(text, padding=depth, dtype=">u8")
    tied = np.arange(len(suffixes))
    group_ids = np.zeros(len(suffixes), np.uint64)
    offset = 0
    while len(tied) and offset < depth:
        # Pack the tie group id and as many of the next bytes as fit into one 64-bit sort key.
        step = (64 - int(group_ids[-1]).bit_length()) // 8
        keys = group_ids << 8 * step | words[suffixes[tied] + offset] >> 64 - 8 * step
        order = np.argsort(keys)
        suffixes[tied], keys = suffixes[tied[order]], keys[order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        still_tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        tied = tied[still_tied]
        group_ids = np.cumsum(is_group_start[still_tied], dtype=np.uint64)
        offset += step
    return suffixes


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_s_type: np.ndarray
) -> np.ndarray:
    """Scan buckets in ascending order, appending each suffix's L-type predecessor to its bucket."""
    bucket_offsets = lengths_to_offsets(np.bincount(text, minlength=256))
    s_type_counts = np.bincount(text[sorted_s_type], minlength=256)
    s_type_starts = bucket_offsets[1:] - s_type_counts
    suffixes = np.empty(len(text), np.int64)
    suffixes[expand_ranges(s_type_starts, s_type_counts)] = sorted_s_type
    follows_l_type = np.concatenate([[False], ~is_s_type])
    next_free = bucket_offsets[:-1].copy()

    def insert_predecessors(scanned_suffixes: np.ndarray) -> None:
        l_type = scanned_suffixes[follows_l_type[scanned_suffixes]] - 1
        first_bytes = text[l_type]
        counts = np.bincount(first_bytes, minlength=256)
        suffixes[expand_ranges(next_free, counts)] = l_type[
            np.argsort(first_bytes, kind="stable")
        ]
        next_free[:] += counts

    insert_predecessors(np.array([len(text)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        scan_start = bucket_offsets[byte]
        while scan_start < (scan_end := next_free[byte]):
            insert_predecessors(suffixes[scan_start:scan_end])
            scan_start = scan_end
        insert_predecessors(suffixes[s_type_starts[byte] : bucket_offsets[byte + 1]])
    return suffixes
