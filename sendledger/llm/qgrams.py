"""Find approximate matches of benchmark passages in texts using the q-gram lemma.

A passage of ``n`` characters that occurs with at most ``k`` edits shares at least
``n + 1 - q * (k + 1)`` of its q-grams with that occurrence, all on ``k + 1`` neighbouring
diagonals. Shared q-grams are therefore counted in overlapping bands of diagonals (Rasmussen, Stoye
and Myers, 2006), and only bands that meet the bound are aligned. There are no false negatives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from sendledger.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    find_run_starts,
    slice_by_weight,
)

_SEPARATOR = "\n"
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARS_PER_BATCH = 1 << 16
_HITS_PER_BATCH = 1 << 20
_ALIGNMENTS_PER_BATCH = 1 << 12


@dataclass(frozen=True)
class MatchTolerance:
    """Match thresholds: ``passage_chars`` of an item with at most ``error_rate`` edits per character.

    Passages start every ``stride`` characters, and the last is aligned to the end of the item. A
    shorter item is a single passage. Items under ``min_chars`` would match by chance and are skipped.
    """

    passage_chars: int = 100
    stride: int = 20
    error_rate: float = 0.08
    q: int = 9
    min_chars: int = 30

    def __post_init__(self) -> None:
        if (
            self.shared_grams(np.arange(self.min_chars, self.passage_chars + 1)).min()
            < 1
        ):
            raise ValueError(
                "With so many edits a passage may share no q-gram; lower q"
            )

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        return (lengths * self.error_rate + 1e-9).astype(np.int64)

    def shared_grams(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of q-grams a match must share, for each passage length."""
        return lengths + 1 - self.q * (self.edits(lengths) + 1)


def normalise(text: str | None) -> str:
    """Lowercase and collapse whitespace, so that case and formatting do not count as edits."""
    return " ".join(text.lower().split()) if text else ""


class QGramIndex:
    """A hash index from q-grams to their positions in a set of benchmark items."""

    def __init__(self, items: Sequence[str | None], tolerance: MatchTolerance):
        self._tolerance = tolerance
        self._chars, self._starts, self._lengths = _concat_code_points(items, gap=0)
        self._passage_lengths = np.minimum(self._lengths, tolerance.passage_chars)
        self._step = int(tolerance.edits(np.array(tolerance.passage_chars))) + 1

        gram_counts = np.where(
            self._lengths >= tolerance.min_chars, self._lengths - tolerance.q + 1, 0
        )
        positions = expand_ranges(self._starts, gram_counts)
        items = np.repeat(np.arange(len(gram_counts)), gram_counts)
        hashes = _hash_qgrams(self._chars, tolerance.q)[positions]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._items = items[order].astype(np.int32)
        self._offsets = (positions - self._starts[items])[order].astype(np.int32)
        self._shift = 32 - min(len(positions).bit_length() + 3, 22)
        counts = np.bincount(
            self._hashes >> self._shift, minlength=1 << 32 - self._shift
        )
        self._in_use = counts > 0
        self._slot_bounds = lengths_to_offsets(counts).astype(np.int32)

    def search(self, texts: Sequence[str | None]) -> np.ndarray:
        """Return a (text index, item index, edits) row for each passage match in each band."""
        # The gap is wider than the maximum edit distance, so no match spans two texts.
        chars, starts, _ = _concat_code_points(texts, gap=self._step)
        matches = [np.empty((0, 3), np.int64)]
        for items, offsets, min_diagonals in self._passages_in(
            *self._dense_bands(chars)
        ):
            passage_starts = self._starts[items] + offsets
            lengths = self._passage_lengths[items]
            edits, ends = self._align(
                chars, passage_starts, lengths, min_diagonals + offsets
            )
            texts = np.searchsorted(starts, ends - lengths // 2, "right") - 1
            is_match = edits <= self._tolerance.edits(lengths)
            matches.append(np.column_stack([texts, items, edits])[is_match])
        return np.vstack(matches)

    def _hits(self, chars: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the items and diagonals of all shared q-grams in bounded batches."""
        q = self._tolerance.q
        for start in range(0, len(chars) - q + 1, _CHARS_PER_BATCH):
            hashes = _hash_qgrams(chars[start : start + _CHARS_PER_BATCH + q - 1], q)
            candidates = np.flatnonzero(self._in_use.take(hashes >> self._shift))
            slots = hashes[candidates] >> self._shift
            slot_starts = self._slot_bounds.take(slots)
            counts = self._slot_bounds.take(slots + 1) - slot_starts
            for batch in slice_by_weight(counts, _HITS_PER_BATCH):
                entries = expand_ranges(slot_starts[batch], counts[batch])
                positions = np.repeat(candidates[batch], counts[batch])
                hit_indices = np.flatnonzero(self._hashes[entries] == hashes[positions])
                entries = entries[hit_indices]
                yield self._items[entries], start + positions[
                    hit_indices
                ] - self._offsets[entries]

    def _dense_bands(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the item and lowest diagonal of each band that meets the q-gram lemma's bound.

        Bands are two steps wide and start at every step, so any alignment fits within one of them.
        """
        num_items = len(self._lengths)
        batch_counts = [np.empty((2, 0), np.int64)]
        for items, diagonals in self._hits(chars):
            batch_counts.append(
                np.unique(
                    diagonals // self._step * num_items + items, return_counts=True
                )
            )
        half_bands, counts = np.hstack(batch_counts)
        order = np.argsort(
            np.concatenate([half_bands - num_items, half_bands]), kind="stable"
        )
        bands = np.concatenate([half_bands - num_items, half_bands])[order]
        counts = np.tile(counts, 2)[order]
        bounds = np.append(find_run_starts(bands), len(bands))
        hit_counts = np.diff(lengths_to_offsets(counts)[bounds])
        min_hits = self._tolerance.shared_grams(self._passage_lengths)
        steps, items = np.divmod(bands[bounds[:-1]], num_items)
        is_dense = hit_counts >= min_hits[items]
        return items[is_dense], steps[is_dense] * self._step

    def _passages_in(
        self, items: np.ndarray, min_diagonals: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches that pair each band with the offset of every passage of its item."""
        last_offsets = (self._lengths - self._passage_lengths)[items]
        counts = -(-last_offsets // self._tolerance.stride) + 1
        for batch in slice_by_weight(counts, _ALIGNMENTS_PER_BATCH):
            bands = np.repeat(np.arange(batch.start, batch.stop), counts[batch])
            offsets = (
                expand_ranges(np.zeros_like(counts[batch]), counts[batch])
                * self._tolerance.stride
            )
            yield items[bands], np.minimum(offsets, last_offsets[bands]), min_diagonals[
                bands
            ]

    def _align(
        self,
        chars: np.ndarray,
        passage_starts: np.ndarray,
        lengths: np.ndarray,
        band_starts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's minimum edit distance within its band, and the match's end offset."""
        band_offsets = np.arange(2 * self._step, dtype=np.int32)[:, None]
        text = chars.take(
            band_starts + np.arange(lengths.max() + len(band_offsets))[:, None],
            mode="clip",
        )
        costs = np.zeros((len(band_offsets), len(passage_starts)), np.int32)
        for row in range(lengths.max()):
            expected_chars = self._chars.take(passage_starts + row, mode="clip")
            next_costs = costs + (text[row : row + len(band_offsets)] != expected_chars)
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            # Insertions move right along the DP row, at a cost of one edit each.
            np.copyto(
                costs,
                np.minimum.accumulate(next_costs - band_offsets) + band_offsets,
                where=row < lengths,
            )
        return costs.min(axis=0), band_starts + lengths + costs.argmin(axis=0)


def _concat_code_points(
    texts: Sequence[str | None], gap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalise and concatenate texts, with ``gap`` separators around each.

    Returns the code points, and the start offset and length of each text.
    """
    texts = list(map(normalise, texts))
    lengths = np.fromiter(map(len, texts), np.int64)
    chars = np.frombuffer(
        (_SEPARATOR * gap).join(["", *texts, ""]).encode("utf-32-le"), "<u4"
    )
    return chars, lengths_to_offsets(lengths + gap)[:-1] + gap, lengths


def _hash_qgrams(chars: np.ndarray, q: int) -> np.ndarray:
    hashes = np.zeros(max(len(chars) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += chars[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes
