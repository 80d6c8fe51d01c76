"""Subword segmentation lattices over a fixed vocabulary, scored with the forward algorithm."""

import base64
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd

from sendledger.llm.arrays import lengths_to_offsets, sum_segments


class Vocabulary:
    """Byte-level pieces stored in a reversed trie, to find all pieces ending at a given position.

    Every single byte is a piece, so any text can be segmented. A space is only allowed as the
    first byte of a piece.
    """

    def __init__(self, pieces: list[bytes]):
        single_bytes = (bytes([byte]) for byte in range(256))
        self.pieces = sorted(
            {*single_bytes, *(piece for piece in pieces if b" " not in piece[1:])}
        )
        transitions: dict[int, int] = {}
        terminal_states = []
        for piece in self.pieces:
            state = 0
            for byte in reversed(piece):
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            terminal_states.append(state)
        self._steps = pd.Index(np.fromiter(transitions, np.int64))
        self._piece_at = np.full(len(transitions) + 1, -1)
        self._piece_at[terminal_states] = np.arange(len(terminal_states))

    @classmethod
    def from_ranks(cls, path: Path) -> "Vocabulary":
        """Load a tiktoken file, which has a Base64-encoded piece and its rank on each line."""
        lines = path.read_bytes().splitlines()
        return cls([base64.b64decode(line.split()[0]) for line in lines if line])

    def matches(self, data: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the last-byte indices and ids of matching pieces for each length, from 1 up."""
        end_idx = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        by_length = []
        while len(end_idx):
            states = (
                self._steps.get_indexer(states << 8 | data[end_idx - len(by_length)])
                + 1
            )
            active_idx = np.flatnonzero(states)
            end_idx = end_idx[active_idx]
            states = states[active_idx]
            piece_ids = self._piece_at[states]
            match_idx = np.flatnonzero(piece_ids >= 0)
            by_length.append((end_idx[match_idx], piece_ids[match_idx]))
        return by_length


class Lattice:
    """Segmentation lattice for a sequence of space-prefixed words.

    The input is split into independent spans whose boundaries no piece crosses. There is one node
    after each byte. Nodes are numbered by depth within their span, so each vectorized step
    advances all spans at once.
    """

    def __init__(
        self, vocabulary: Vocabulary, data: np.ndarray, word_offsets: np.ndarray
    ):
        matches = vocabulary.matches(data)
        num_bytes = len(data)
        positions = np.arange(num_bytes)
        earliest_start = positions.copy()
        in_degree = np.zeros(num_bytes, np.int64)
        for lookback, (end_idx, _) in enumerate(matches):
            earliest_start[end_idx] = end_idx - lookback
            in_degree[end_idx] += 1
        is_span_start = np.minimum.accumulate(earliest_start[::-1])[::-1] == positions
        span_offsets = np.append(np.flatnonzero(is_span_start), num_bytes)
        depths = positions - np.repeat(span_offsets[:-1], np.diff(span_offsets))
        depth_dtype = np.min_scalar_type(depths.max(initial=0))
        depth_order = np.argsort(depths.astype(depth_dtype), kind="stable")
        node_after = np.empty_like(positions)
        node_after[depth_order] = positions
        # All spans share one sentinel start node, which has the last index.
        node_before = np.where(is_span_start, num_bytes, np.roll(node_after, 1))

        self._levels = list(pairwise(lengths_to_offsets(np.bincount(depths)).tolist()))
        self._edge_bounds = lengths_to_offsets(in_degree[depth_order])
        self._targets = np.repeat(positions, in_degree[depth_order])
        self._sources, self._pieces = np.empty((2, len(self._targets)), np.int64)
        next_edge = self._edge_bounds[node_after]
        for lookback, (end_idx, piece_ids) in enumerate(matches):
            edges = next_edge[end_idx]
            self._sources[edges], self._pieces[edges] = (
                node_before[end_idx - lookback],
                piece_ids,
            )
            next_edge[end_idx] = edges + 1
        self._finals = node_after[span_offsets[1:] - 1]
        self._stretch_bounds = np.searchsorted(span_offsets, word_offsets)

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return a (words, models) array of log likelihoods, marginalised over segmentations."""
        return sum_segments(
            self._forward(log_probs)[self._finals], self._stretch_bounds
        )

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute the expected count of each piece under one model using forward-backward."""
        forward = self._forward(log_probs[:, None])[:, 0]
        flows = np.exp(
            forward[self._sources] + log_probs[self._pieces] - forward[self._targets]
        )
        node_counts = np.zeros(len(forward))
        node_counts[self._finals] = np.repeat(
            word_counts, np.diff(self._stretch_bounds)
        )
        for start, end in reversed(self._levels):
            edges = slice(self._edge_bounds[start], self._edge_bounds[end])
            flows[edges] *= node_counts[self._targets[edges]]
            node_counts[self._sources[edges]] += flows[edges]
        return np.bincount(self._pieces, flows, len(log_probs))

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        forward = np.zeros((len(self._edge_bounds), log_probs.shape[1]))
        for start, end in self._levels:
            offsets = self._edge_bounds[start : end + 1]
            edges = slice(offsets[0], offsets[-1])
            first_edges = offsets[:-1] - offsets[0]
            scores = forward.take(self._sources[edges], 0) + log_probs.take(
                self._pieces[edges], 0
            )
            # Shift by each node's first (single-byte) edge to keep log-sum-exp numerically stable.
            shift = scores.take(first_edges, 0)
            scores -= shift.take(self._targets[edges] - start, 0)
            forward[start:end] = shift + np.log(
                np.add.reduceat(np.exp(scores), first_edges)
            )
        return forward
