"""Encode texts as token ids with a byte-level BPE tokenizer. Runs on executors."""

import codecs
import string
from array import array
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sendledger.llm.arrays import to_binary_array, flatten_to_bytes, to_list_array

MAX_CACHED_WORDS = 400_000
MAX_CACHED_WORD_LENGTH = 14
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Characters with this lead byte or higher are recent enough that Unicode tables may disagree.
_ASTRAL_LEAD_BYTE = 0xF0


class CachedWordEncoder:
    """Encodes each distinct word once, producing the same ids as tokenizing the full text.

    A byte-level tokenizer never merges a letter with the punctuation that follows it, and always
    starts a new token at a space that precedes a visible character. Texts can therefore be split
    safely at those boundaries.
    """

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if not _splits_at_spaces(tokenizer):
            raise ValueError(
                "The tokenizer must be byte-level and leave the text unchanged"
            )
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        added_bytes = [token.content.encode() for token in added_tokens]
        ambiguous_bytes = _UNICODE_SPACE_LEAD_BYTES + bytes(
            token[0] for token in added_bytes
        )
        self._opens_word = (np.arange(256) > ord(" ")) & ~_build_byte_mask(
            ambiguous_bytes
        )
        self._is_punctuation = _build_byte_mask(
            set(string.punctuation.encode()).difference(*added_bytes)
        )
        self._is_letter = _build_byte_mask(string.ascii_letters.encode())
        self._packed_ids = _TokenIdCache(tokenizer)

    def encode(self, texts: pa.Array, eos_id: int) -> pa.ListArray:
        """Return the token ids of each text, with ``eos_id`` appended."""
        data, text_offsets = flatten_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        space_idx = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[space_idx] = self._opens_word[data[space_idx + 1]]
        punctuation_idx = np.flatnonzero(self._is_punctuation[data])
        is_boundary[punctuation_idx] = self._is_letter[data[punctuation_idx - 1]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = to_binary_array(data, word_offsets).dictionary_encode()
        packed = list(map(self._packed_ids.__getitem__, np.asarray(words.dictionary)))
        ids, id_offsets = flatten_to_bytes(
            pa.array(packed, pa.large_binary()).take(words.indices)
        )
        ids = ids.view(np.intc)
        offsets = (
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // ids.itemsize
        )
        return to_list_array(
            np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))
        )


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str) -> CachedWordEncoder:
    """Return the per-process encoder, whose word cache is reused across tasks."""
    return CachedWordEncoder(tokenizer_json)


class _TokenIdCache(dict[bytes, bytes]):
    """Maps words to packed token ids. Caches a bounded number of short words, which recur most."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        # The byte-level alphabet maps visible bytes to themselves and others to code points >= 256.
        alphabet = sorted(ByteLevel.alphabet())
        remapped_chars = (char for char in alphabet if ord(char) > 255)
        self._spelling = "".join(
            chr(byte) if chr(byte) in alphabet else next(remapped_chars)
            for byte in range(256)
        )

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if text.removeprefix(" ").isalpha() and (
            text.isascii() or max(word) < _ASTRAL_LEAD_BYTE
        ):
            # The pre-tokenizer would not split this word further, so call the model directly.
            mapped_word, _ = codecs.charmap_decode(word, "strict", self._spelling)
            ids = [token.id for token in self._model.tokenize(mapped_word)]
        else:
            ids = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        packed = array("i", ids).tobytes()
        if len(word) <= MAX_CACHED_WORD_LENGTH and len(self) < MAX_CACHED_WORDS:
            self[word] = packed
        return packed


def _build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            " " in token.content or token.lstrip or token.rstrip for token in added
        )
    )
