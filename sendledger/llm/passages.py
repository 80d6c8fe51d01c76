"""Split a shard's texts into candidate duplicate passages, and map duplicate flags back to them.

A *passage* is the span of text covered by a run of windows that share an anchor. Every window of
every text belongs to exactly one passage.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sendledger.llm.anchors import MAX_WINDOW_SIZE, WindowAnchors
from sendledger.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    gather,
    to_list_array,
    expand_ranges,
    slice_by_weight,
)

UNIQUE, SHARED, CROWDED = range(3)
MAX_DOC_ID = np.iinfo(np.int64).max
_PASSAGE_BATCH_BYTES = 32 << 20
_RUN_DTYPE = np.dtype(
    [
        ("start", "i8"),
        ("windows", "i8"),
        ("address", "i8"),
        ("owner", "i8"),
        ("copies", "i8"),
    ]
)


class SymbolSequence(NamedTuple):
    """Texts concatenated into one sequence of symbols, such as bytes or words.

    ``codes`` has one byte per symbol, equal for equal symbols. ``data`` holds the symbols' raw
    bytes, and ``byte_bounds`` their offsets in it. Without these offsets, symbols are single bytes.
    """

    codes: np.ndarray
    text_bounds: np.ndarray
    data: np.ndarray
    byte_bounds: np.ndarray | None = None

    def byte_at(self, positions: np.ndarray) -> np.ndarray:
        """Convert symbol positions to byte offsets in ``data``."""
        return positions if self.byte_bounds is None else self.byte_bounds[positions]


class Passages(NamedTuple):
    """Passages with their window counts, owners (minimum ``doc_id``) and occurrence counts."""

    content: pa.Array
    windows: np.ndarray
    owners: np.ndarray
    copies: np.ndarray

    def distinct(self) -> tuple["Passages", np.ndarray]:
        """Deduplicate by content, returning the distinct passages and the inverse indices."""
        encoded = self.content.dictionary_encode()
        inverse = encoded.indices.to_numpy()
        count = len(encoded.dictionary)
        window_counts = np.zeros(count, np.int64)
        owners = np.full(count, MAX_DOC_ID)
        window_counts[inverse] = self.windows
        np.minimum.at(owners, inverse, np.ascontiguousarray(self.owners))
        copies = np.bincount(inverse, self.copies, count).astype(np.int64)
        return Passages(encoded.dictionary, window_counts, owners, copies), inverse


@dataclass(frozen=True)
class WindowSearch:
    """Duplicate search settings: window and anchor sizes in symbols, a reader and a detector.

    ``judge`` receives a block containing all passages for a set of anchors. It returns a flag for
    each window of each passage: whether that window is a duplicate in the passage's owner document.
    In later documents it always is.
    """

    window: int
    anchor: int
    read: Callable[[pa.Array], SymbolSequence]
    judge: Callable[[Passages, int], np.ndarray]

    def __post_init__(self) -> None:
        if not 2 <= self.window <= MAX_WINDOW_SIZE:
            raise ValueError(
                f"A window has 2 to {MAX_WINDOW_SIZE} symbols, not {self.window}"
            )


class _DedupMapping(NamedTuple):
    runs: np.ndarray
    distinct: np.ndarray
    places: np.ndarray


class PassageBatch(NamedTuple):
    """Distinct passages of a shard, sorted by address, with mappings back to the original runs."""

    passages: Passages
    addresses: np.ndarray
    folds: list[_DedupMapping]

    def repeated_starts(self, is_duplicate: np.ndarray) -> np.ndarray:
        """Return the shard positions of duplicate windows, given a flag per window in this batch."""
        for runs, distinct, inverse in reversed(self.folds):
            is_duplicate = gather(
                is_duplicate,
                lengths_to_offsets(distinct["windows"])[inverse],
                runs["windows"],
            )
            is_duplicate |= np.repeat(
                runs["owner"] > distinct["owner"][inverse], runs["windows"]
            )
        runs = self.folds[0].runs
        return expand_ranges(runs["start"], runs["windows"])[is_duplicate]


class Shard:
    """A group of whole documents. Everything derived from them is deterministic across retries.

    An *address* packs an anchor's bucket into its high half and 32 bits of its hash into the low.
    """

    def __init__(self, docs: pa.Table, search: WindowSearch, num_buckets: int):
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self._doc_ids = docs["doc_id"].combine_chunks()
        self._symbols = symbols = search.read(docs["text"].combine_chunks())
        self._window = search.window
        self._buckets = num_buckets
        self._anchors = WindowAnchors(
            symbols.codes, symbols.text_bounds, search.window, search.anchor
        )
        self._starts, self._windows, hashes = self._anchors.runs()
        self.addresses = self._address(hashes)

    def bundles(self, classes: np.ndarray) -> Iterator[PassageBatch]:
        """Yield batches of candidate passages, given the class of each distinct address in order.

        Windows with a ``CROWDED`` anchor (a hot key) are routed individually, by their own hash.
        """
        classes = classes[np.unique(self.addresses, return_inverse=True)[1]]
        for anchor_class in (SHARED, CROWDED):
            run_indices = np.flatnonzero(classes == anchor_class)
            _, sizes = self._extent(
                self._starts[run_indices], self._windows[run_indices]
            )
            weights = (
                sizes * self._windows[run_indices] if anchor_class == CROWDED else sizes
            )
            for batch_slice in slice_by_weight(weights, _PASSAGE_BATCH_BYTES):
                batch = self._fold(self._runs(run_indices[batch_slice]), [])
                if anchor_class == CROWDED:
                    batch = self._fold(
                        self._one_by_one(batch.folds[0].distinct), batch.folds
                    )
                yield batch

    def without(self, duplicate_starts: Iterator[np.ndarray]) -> pa.Table:
        """Remove the duplicate windows that start at the given positions.

        Returns each document's ``length`` and removed ``spans`` in symbols, and its ``kept`` bytes.
        """
        symbols = self._symbols
        bounds = self._symbols.text_bounds
        is_duplicate = np.zeros(bounds[-1] + 2, bool)
        for starts in duplicate_starts:
            is_duplicate[starts + 1] = True
        edges = np.flatnonzero(is_duplicate[1:] != is_duplicate[:-1])
        starts = edges[::2]
        ends = edges[1::2] + self._window - 1
        doc_indices = np.searchsorted(bounds, starts, "right") - 1
        is_gap = np.ones(len(starts) + 1, bool)
        is_gap[1:-1] = (starts[1:] > ends[:-1]) | (doc_indices[1:] != doc_indices[:-1])
        starts = starts[is_gap[:-1]]
        doc_indices = doc_indices[is_gap[:-1]]
        ends = ends[is_gap[1:]]

        span_bounds = np.searchsorted(doc_indices, np.arange(len(bounds)))
        spans = pa.StructArray.from_arrays(
            [starts - bounds[doc_indices], ends - bounds[doc_indices]], ["start", "end"]
        )
        starts = symbols.byte_at(starts)
        ends = symbols.byte_at(ends)
        split_offsets = np.column_stack([starts, ends]).ravel()
        segment_lengths = np.diff(split_offsets, prepend=0, append=len(symbols.data))
        retained_bytes = symbols.data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        retained_bounds = (
            symbols.byte_at(bounds) - lengths_to_offsets(ends - starts)[span_bounds]
        )
        return pa.table(
            {
                "doc_id": self._doc_ids,
                "length": np.diff(bounds),
                "spans": to_list_array(spans, span_bounds),
                "kept": to_binary_array(retained_bytes, retained_bounds).cast(
                    pa.binary()
                ),
            }
        )

    def _address(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) % self._buckets << 32 | hashes & 0xFFFFFFFF).view(
            np.int64
        )

    def _extent(
        self, starts: np.ndarray, window_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        byte_starts = self._symbols.byte_at(starts)
        return (
            byte_starts,
            self._symbols.byte_at(starts + window_counts + self._window - 1)
            - byte_starts,
        )

    def _runs(self, run_indices: np.ndarray) -> np.ndarray:
        runs = np.ones(len(run_indices), _RUN_DTYPE)
        runs["start"], runs["windows"] = (
            self._starts[run_indices],
            self._windows[run_indices],
        )
        runs["address"] = self.addresses[run_indices]
        doc_indices = (
            np.searchsorted(self._symbols.text_bounds, runs["start"], "right") - 1
        )
        runs["owner"] = self._doc_ids.fill_null(MAX_DOC_ID).to_numpy()[doc_indices]
        return runs

    def _one_by_one(self, runs: np.ndarray) -> np.ndarray:
        exploded = np.repeat(runs, runs["windows"])
        exploded["start"], exploded["windows"] = (
            expand_ranges(runs["start"], runs["windows"]),
            1,
        )
        exploded["address"] = self._address(
            self._anchors.hashes(exploded["start"], self._window)
        )
        return exploded

    def _fold(
        self, runs: np.ndarray, prior_mappings: list[_DedupMapping]
    ) -> PassageBatch:
        order = np.argsort(runs["address"], kind="stable")
        sorted_runs = runs.take(order)
        byte_starts, sizes = self._extent(sorted_runs["start"], sorted_runs["windows"])
        content = to_binary_array(
            gather(self._symbols.data, byte_starts, sizes), lengths_to_offsets(sizes)
        )
        all_passages = Passages(
            content, sorted_runs["windows"], sorted_runs["owner"], sorted_runs["copies"]
        )
        inverse = np.empty_like(order)
        passages, inverse[order] = all_passages.distinct()
        distinct = np.empty(len(passages.windows), _RUN_DTYPE)
        distinct[inverse] = runs
        distinct["owner"], distinct["copies"] = passages.owners, passages.copies
        return PassageBatch(
            passages,
            distinct["address"],
            [*prior_mappings, _DedupMapping(runs, distinct, inverse)],
        )
