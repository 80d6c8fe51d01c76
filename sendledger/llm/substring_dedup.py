"""Remove every occurrence of long repeated word sequences, using relative Lempel-Ziv parsing.

``repeats`` partitions the corpus into reference blocks and routes each passage by anchor to the
only block that can contain its windows. There the passage is factored greedily against the
block's index (Kuruppu, Puglisi and Zobel, 2010), and long factors become duplicate spans.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rtrim

from sendledger.llm.anchors import GRAM_SIZE
from sendledger.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    gather,
    expand_ranges,
    to_space_delimited_words,
    split_words,
)
from sendledger.llm.passages import Passages, SymbolSequence, WindowSearch
from sendledger.llm.repeats import TaskSizing, remove_repeats

MIN_WORDS = 35


def remove_repeated_words(
    docs: DataFrame, min_words: int = MIN_WORDS, sizing: TaskSizing = TaskSizing()
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that occurs more than once in the corpus.

    Returns per row: ``doc_id``, ``n_words``, the maximal removed ``spans`` as word offsets, and the
    ``kept`` words joined by spaces. Sequences never cross document boundaries, may repeat within a
    document, and are matched against the original input. A null text has no words, and nothing is
    removed from a text shorter than ``min_words``. Ids are ignored, so duplicate rows match each
    other. Empty input returns no rows.
    """
    search = WindowSearch(
        min_words, min(min_words, GRAM_SIZE), _to_word_symbols, _find_repeated_windows
    )
    return remove_repeats(docs, search, sizing).select(
        "doc_id",
        col("length").alias("n_words"),
        "spans",
        rtrim(col("kept").cast("string")).alias("kept"),
    )


class ReferenceBlock:
    """A sequence of word ids and its suffix array, built by prefix doubling.

    Each passage ends with a unique sentinel id, so matches never cross passage boundaries.
    """

    def __init__(self, word_ids: np.ndarray, max_match_length: int):
        self._ranks = [word_ids]
        self._order = np.argsort(word_ids)
        while (width := 2 ** (len(self._ranks) - 1)) < max_match_length:
            keys = self._ranks[-1] << 32
            keys[:-width] |= self._ranks[-1][width:] + 1
            self._order = np.argsort(keys)
            ranks = np.empty_like(word_ids)
            ranks[self._order] = lengths_to_offsets(np.diff(keys[self._order]) > 0)
            self._ranks.append(ranks)
        self._place = np.empty_like(self._order)
        self._place[self._order] = np.arange(len(word_ids))

    def longest_match(self, starts: np.ndarray) -> np.ndarray:
        """Return the length in words of each start's longest match elsewhere in the block."""
        ranks = self._place[starts]
        prev_starts = self._order[ranks - 1]
        next_starts = self._order[(ranks + 1) % len(self._order)]
        return np.maximum(
            self._shared(starts, prev_starts), self._shared(starts, next_starts)
        )

    def factor(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Greedily factor all passages in lockstep and return the sorted factor starts and ends.

        A word that occurs nowhere else becomes a single-word factor.
        """
        factors = []
        while len(starts):
            factors.append((starts, starts + np.maximum(self.longest_match(starts), 1)))
            unfinished = factors[-1][1] < ends
            starts = factors[-1][1][unfinished]
            ends = ends[unfinished]
        return tuple(np.sort(np.hstack(factors)))

    def _shared(self, starts: np.ndarray, other_starts: np.ndarray) -> np.ndarray:
        lengths = np.zeros(len(starts), np.int64)
        for level, ranks in reversed(list(enumerate(self._ranks))):
            lengths += (
                ranks[starts + lengths] == ranks[other_starts + lengths]
            ) * 2**level
        return lengths


def _to_word_symbols(texts: pa.Array) -> SymbolSequence:
    """Encode each word by hashing every byte with its preceding byte and summing the hashes."""
    data, word_offsets, text_offsets = to_space_delimited_words(texts)
    padded = np.concatenate([np.frombuffer(b" ", np.uint8), data])
    byte_pairs = np.ndarray(len(data), "<u2", padded, strides=(1,))
    pair_hashes = (
        np.arange(1 << 16, dtype=np.uint64) ** 3 * HASH_MULTIPLIER >> 56
    ).astype(np.uint8)
    sums = np.cumsum(pair_hashes[byte_pairs], dtype=np.uint8)[word_offsets[1:] - 1]
    return SymbolSequence(
        np.diff(sums, prepend=np.uint8(0)), text_offsets, data, word_offsets
    )


def _find_repeated_windows(block: Passages, min_words: int) -> np.ndarray:
    distinct, inverse_indices = block.distinct()
    words, offsets = split_words(distinct.content.cast(pa.large_string()))
    word_ids = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    # One extra copy of a duplicated passage is enough to match it, however often it occurs.
    num_passages = len(distinct.windows)
    lengths = np.diff(offsets)
    passage_ids = np.concatenate(
        [np.arange(num_passages), np.flatnonzero(distinct.copies > 1)]
    )
    text = np.insert(
        gather(word_ids, offsets[passage_ids], lengths[passage_ids]),
        np.cumsum(lengths[passage_ids]),
        len(word_ids) + np.arange(len(passage_ids)),
    )
    reference = ReferenceBlock(text, lengths.max())
    passage_starts = offsets[:-1] + np.arange(num_passages)
    starts, ends = reference.factor(passage_starts, passage_starts + lengths)

    is_repeat = np.zeros(len(text), bool)
    is_repeat[expand_ranges(starts, np.maximum(ends - starts - min_words + 1, 0))] = (
        True
    )
    # Greedy parsing splits a repeat across at most two factors: the remainder fits in the next one.
    range_starts = np.maximum(starts[:-1], ends[:-1] - min_words) + 1
    range_ends = np.minimum(ends[:-1], ends[1:] - min_words + 1)
    straddling = expand_ranges(
        range_starts,
        np.maximum(range_ends - range_starts, 0) * (ends[:-1] == starts[1:]),
    )
    is_repeat[straddling] = reference.longest_match(straddling) >= min_words
    return gather(is_repeat, passage_starts[inverse_indices], block.windows)
