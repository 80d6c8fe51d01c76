"""Vectorized text helpers based on flat NumPy arrays and offsets. These run on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio, the standard odd multiplier for Fibonacci hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ITEMS_PER_COPY = 1 << 15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into slices whose total weight, excluding the last item, is at most ``limit``."""
    starts = find_run_starts(lengths_to_offsets(weights)[:-1] // limit).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(weights)]))


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``chunk_bytes`` of ``text``."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (
            batch[row_slice] for row_slice in slice_by_weight(lengths, chunk_bytes)
        )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array. This is the inverse of ``flatten_to_bytes``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return a flat word array with each text's offsets into it."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_word),
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


def sliding_uint64_view(
    data: np.ndarray, padding: int = 0, dtype: str = "<u8"
) -> np.ndarray:
    """Return the 8-byte window at each position as an integer, zero-padding the end of the data."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, dtype, padded, strides=(1,))


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum the rows between consecutive offsets. Empty segments sum to zero."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], axis=0, dtype=dtype)
    return sums


def to_space_delimited_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return space-terminated words as bytes, with per-word byte and per-text word offsets."""
    words, text_offsets = split_words(texts)
    empty, space = (pa.scalar(text, words.type) for text in ("", " "))
    return (
        *flatten_to_bytes(pc.binary_join_element_wise(words, empty, space)),
        text_offsets,
    )


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the given ranges of ``data``, copying in small batches for cache locality."""
    parts = (
        data.take(expand_ranges(starts[batch_slice], lengths[batch_slice]))
        for batch_slice in slice_by_weight(lengths, _ITEMS_PER_COPY)
    )
    return np.concatenate([data[:0], *parts])
