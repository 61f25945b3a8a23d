"""Tests for token counting against the `tokenizers` library."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimgraph.llm import queries
from claimgraph.llm.token_counts import TokenCounter, count_merges, count_tokens
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_text,
)
from tests.support.tables import bag, read_rows

TOKENIZER_FILE = queries.get_tokenizer_path(queries.COUNTING_TOKENIZER)
LIBRARY = Tokenizer.from_file(TOKENIZER_FILE)
COUNTER = TokenCounter(TOKENIZER_FILE)
FRAGMENTS = [
    *" \n\t\x1c\x85\u00a0\u180e'.1",
    "  ",
    "s",
    "re",
    "the",
    "aaa",
    "é",
    "<|endoftext|>",
]


def count_bytes_and_tokens(text):
    return len((text or "").encode()), len(
        LIBRARY.encode(text or "", add_special_tokens=False)
    )


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert count_merges("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    assert count_merges("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges("", {}) == 0


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map("".join)
)
def test_token_count_matches_reference_tokenizer(text):
    assert COUNTER.count(text) == count_bytes_and_tokens(text)[1]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(queries.get_tokenizer_path(queries.PACKING_TOKENIZER))


def test_handles_edge_cases_and_preserves_columns(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 50_000)),
        (3, "one"),
        (20, "ab" * 50_000),
    ]
    result_df = count_tokens(
        create_corpus_df(spark, rows, True).selectExpr("*", "'old' AS n_bytes"),
        TOKENIZER_FILE,
    )
    assert bag(result_df) == bag(
        (*row, *CONFLICTING_COLUMNS, *count_bytes_and_tokens(row[1])) for row in rows
    )
    assert count_tokens(create_corpus_df(spark, []), TOKENIZER_FILE).collect() == []


def test_token_counts_query_matches_reference(spark, sample):
    expected = [
        (doc["doc_id"], *count_bytes_and_tokens(doc["text"]))
        for doc in read_rows(sample, "documents")
    ]
    assert bag(queries.token_counts(spark, sample)) == bag(
        (*row, row[2] > 1024) for row in expected
    )
