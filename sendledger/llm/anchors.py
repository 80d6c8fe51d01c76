"""Select a content-defined anchor within each sliding window of a text.

Identical windows get the same anchor regardless of position, and adjacent windows usually share
one. Selection uses mod-sampling (Groot Koerkamp and Pibiri, 2024): take the position of the
window's minimum-hash n-gram, modulo the number of possible anchor positions.
"""

import numpy as np

from sendledger.llm.arrays import HASH_MULTIPLIER, sliding_uint64_view

GRAM_SIZE = 8
MAX_WINDOW_SIZE = 1 << 15
_WINDOWS_PER_BATCH = 1 << 15


class WindowAnchors:
    """Anchor selector for the sliding windows of a batch of texts, encoded one byte per symbol."""

    def __init__(
        self,
        codes: np.ndarray,
        text_bounds: np.ndarray,
        window_size: int,
        anchor_size: int,
    ):
        self._grams = sliding_uint64_view(codes, padding=window_size)
        self._text_bounds = text_bounds
        self._window = window_size
        self._anchor = anchor_size

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, window count and anchor hash of each run of windows sharing an anchor."""
        bounds = self._text_bounds
        offsets = self._anchor_offsets(bounds[-1])
        start_limits = np.maximum(bounds[:-1], bounds[1:] - self._window + 1)
        is_split = np.ones(bounds[-1] + 1, bool)
        is_split[1:-1] = offsets[1:] + 1 != offsets[:-1]
        is_split[bounds] = is_split[start_limits] = True
        splits = np.flatnonzero(is_split)
        in_bounds = splits[:-1] < np.repeat(
            start_limits, np.diff(np.searchsorted(splits, bounds))
        )
        starts = splits[:-1][in_bounds]
        return (
            starts,
            np.diff(splits)[in_bounds],
            self.hashes(starts + offsets[starts], self._anchor),
        )

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Compute a 64-bit hash of the ``length`` symbols at each start offset."""
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(0, length, GRAM_SIZE):
            hashes ^= _truncate_grams(self._grams[starts + offset], length - offset)
            hashes ^= hashes >> 32
            hashes *= HASH_MULTIPLIER
        return hashes ^ (hashes >> 32)

    def _anchor_offsets(self, n_windows: int) -> np.ndarray:
        grams_per_window = self._window - min(GRAM_SIZE, self._anchor) + 1
        n_anchor_positions = self._window - self._anchor + 1
        positions = np.arange(
            _WINDOWS_PER_BATCH + grams_per_window - 1, dtype=np.uint32
        )
        offsets = np.empty(n_windows, np.uint16)
        for start in range(0, n_windows, _WINDOWS_PER_BATCH):
            end = min(n_windows, start + _WINDOWS_PER_BATCH)
            hashes = (
                _truncate_grams(
                    self._grams[start : end + grams_per_window - 1], self._anchor
                )
                * HASH_MULTIPLIER
            )
            # Pack the position into the low 16 bits so the minimum also gives the argmin.
            hashes = (hashes >> 48).astype(np.uint32) << 16 | positions[: len(hashes)]
            argmin = (
                _sliding_minimum(hashes, grams_per_window) - positions[: end - start]
            ).astype(np.uint16)
            offsets[start:end] = (
                argmin - argmin // n_anchor_positions * n_anchor_positions
            )
        return offsets


def _truncate_grams(grams: np.ndarray, n_symbols: int) -> np.ndarray:
    return grams if n_symbols >= GRAM_SIZE else grams & np.uint64(256**n_symbols - 1)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
