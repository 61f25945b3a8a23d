"""Batch tokenization with word-level deduplication and caching.

Token ids are packed as little-endian uint32, so concatenating the bytes concatenates the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Tokenizer

ID_BYTES = 4

_CACHE_BYTES = 96 * 2**20
_ENTRY_BYTES = 140
_WORDS_PER_CALL = 128
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿА-я]+[.,]?$"
_SPACING_PROBE = " It's one, \t2 -\n\nthree\x0b\x0c.\r\n"
_NORMALIZATION_PROBE = "The THE The. Étude, STRAße. Да, s. A,"


def _encode_by_word(
    texts: pa.Array, encode_words: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode the batch's distinct words with ``encode_words`` and concatenate the ids per text."""
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.flatten().dictionary_encode()
    ids = encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
    return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")


def _normalize_plain_words(words: pa.Array) -> pa.Array:
    """Lowercase A-Z and split off a trailing period or comma, in alphabetic words only."""
    normalized = pc.ascii_lower(words)
    for punctuation in ".,":
        normalized = pc.replace_substring(normalized, punctuation, f" {punctuation}")
    return pc.if_else(
        pc.match_substring_regex(words, _PLAIN_WORD_PATTERN), normalized, words
    )


class Encoder:
    """Wrap a ``tokenizers`` file; ``encode`` maps an Arrow array of texts to packed token ids.

    If the tokenizer discards whitespace, a word's ids are independent of context and are cached,
    up to about ``cache_bytes``. If it also ignores case and splits off punctuation, those variants
    of a word share one cache entry. Two probe texts determine which optimizations are safe.
    """

    def __init__(self, tokenizer_file: str, cache_bytes: int = _CACHE_BYTES):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = {}
        self._known_bytes = 0
        self._cache_bytes = cache_bytes
        probes = pa.array([_SPACING_PROBE, _NORMALIZATION_PROBE])
        strategies = (self._by_plain_word, self._by_word, self._whole)
        self.encode = next(
            fn for fn in strategies if fn(probes).equals(self._whole(probes))
        )

    def _by_plain_word(self, texts: pa.Array) -> pa.Array:
        return _encode_by_word(
            texts, lambda words: self._by_word(_normalize_plain_words(words))
        )

    def _by_word(self, texts: pa.Array) -> pa.Array:
        return _encode_by_word(texts, self._recall)

    def _whole(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            (self._tokenize(text.as_py())[1] for text in texts), pa.binary()
        )

    def _tokenize(self, text: str) -> tuple[Encoding, bytes]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return encoding, np.array(encoding.ids, "<u4").tobytes()

    def _recall(self, distinct_words: pa.Array) -> pa.Array:
        if self._known_bytes > self._cache_bytes:
            self._known, self._known_bytes = {}, 0
        words = distinct_words.to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(self._known.get, words), object, len(words))
        for misses in map(
            list, batched(np.flatnonzero(np.equal(ids, None)), _WORDS_PER_CALL)
        ):
            ids[misses] = np.fromiter(self._learn(words[misses]), object)
        return pa.array(ids, pa.binary())

    def _learn(self, words: Sequence[str]) -> list[bytes]:
        """Tokenize and cache the words in one call, at about half the cost of per-word calls."""
        line = " ".join(words)
        encoding, packed = self._tokenize(line)
        word_starts = np.cumsum([0, *(len(word) + 1 for word in words)])
        bounds = ID_BYTES * np.searchsorted(
            [start for start, _ in encoding.offsets], word_starts
        )
        ids = [packed[start:end] for start, end in pairwise(bounds.tolist())]
        self._known.update(zip(words, ids))
        self._known_bytes += len(line) + len(packed) + _ENTRY_BYTES * len(words)
        return ids
