"""Byte-level BPE token counting without generating token ids.

The token count of a piece of text is its byte count minus the number of merges applied, so only the
merge ranks are needed, not the vocabulary.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from functools import cache, partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8, octet_length
from tokenizers.pre_tokenizers import ByteLevel

from claimgraph.llm.documents import text_or_empty
from claimgraph.llm.workers import WordCache, apply_python_udf

# The byte-level pre-tokenizer always splits before a word's leading space, so this split is safe.
_LEADING_SPACE = re.compile(r" (?=\S)")


def count_merges(piece: str, ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the BPE merges in ``piece``, applying them lowest rank first and then left to right.

    Symbols are stored in a doubly linked list and candidate pairs in a min-heap. Candidates
    invalidated by an earlier merge are skipped when popped, so n symbols take O(n log n) time.
    """
    symbols: list[str | None] = [None, *piece, None]
    prev_index = list(range(-1, len(symbols) - 1))
    next_index = list(range(1, len(symbols) + 1))
    candidates = [
        (ranks[pair], left)
        for left, pair in enumerate(pairwise(piece), 1)
        if pair in ranks
    ]
    heapify(candidates)
    n_merges = 0
    while candidates:
        rank, left = heappop(candidates)
        right = next_index[left]
        if ranks.get((symbols[left], symbols[right])) == rank:
            symbols[left], symbols[right] = symbols[left] + symbols[right], None
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            n_merges += 1
            for start in (prev_index[left], left):
                if (
                    rank := ranks.get((symbols[start], symbols[next_index[start]]))
                ) is not None:
                    heappush(candidates, (rank, start))
    return n_merges


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_model_options)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    )


class TokenCounter:
    """Counts tokens using a byte-level BPE tokenizer file from the ``tokenizers`` library."""

    def __init__(self, tokenizer_file: str):
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{tokenizer_file} is not a plain byte-level BPE tokenizer"
            )
        merges = config["model"]["merges"]
        pairs = (pair.split() if isinstance(pair, str) else pair for pair in merges)
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added_token = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        self._splitter = ByteLevel(add_prefix_space=False)
        self._after_space = WordCache(lambda word: self._count_chunk(f" {word}"))

    def _count_chunk(self, chunk: str) -> int:
        pieces = self._splitter.pre_tokenize_str(chunk)
        return sum(len(piece) - count_merges(piece, self._ranks) for piece, _ in pieces)

    def count(self, text: str) -> int:
        segments = self._added_token.split(text)
        total = len(segments) - 1
        for segment in segments:
            first, *rest = _LEADING_SPACE.split(segment)
            total += self._count_chunk(first) + sum(
                map(self._after_space.__getitem__, rest)
            )
        return total


@cache
def _get_token_counter(tokenizer_file: str) -> TokenCounter:
    return TokenCounter(tokenizer_file)


def _count_text_tokens(tokenizer_file: str, text: str) -> int:
    return _get_token_counter(tokenizer_file).count(text)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns to ``docs`` without a shuffle.

    A special token that appears in the text counts as one token, and no special tokens are added.
    Null and empty texts have zero bytes and tokens, and long texts are never truncated. All rows
    and columns are preserved, including duplicate rows and null ids, except that existing columns
    with these two names are overwritten. Empty input produces empty output. The tokenizer file must
    be available on every executor.
    """
    n_tokens = apply_python_udf(
        partial(_count_text_tokens, tokenizer_file),
        "bigint",
        make_valid_utf8(text_or_empty()),
    )
    n_bytes = octet_length(text_or_empty()).cast("long")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens})
