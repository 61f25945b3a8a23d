"""Tests for collocation mining against a brute-force n-gram count."""

import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from claimgraph.llm import collocations, queries
from claimgraph.llm.collocations import (
    build_chunk_dictionary,
    find_frequent_phrases,
    mine_collocations,
    parse,
    score_phrases,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    ascii_lower,
    generate_text,
    sliding_windows,
)
from tests.support.tables import bag, create_df, read_rows

SCHEMA = "lang string, text string"


def reference_ngram_counts(rows, max_words):
    counts = defaultdict(Counter)
    for lang, text in rows:
        lang_counts = counts["und" if lang is None else lang]
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            lang_counts[()] += len(words)
            for size in range(1, max_words + 1):
                lang_counts.update(sliding_windows(words, size))
    return counts


def reference_collocations(rows, top_k=2000, max_words=3, min_count=10):
    for lang, counts in reference_ngram_counts(rows, max_words).items():
        candidates = {
            phrase
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= min_count
        }
        subsumed = {
            subphrase
            for phrase in candidates
            for size in range(2, len(phrase))
            for subphrase in sliding_windows(phrase, size)
            if 100 * counts[phrase] >= 50 * counts[subphrase]
        }
        scored = []
        for phrase in candidates - subsumed:
            split_counts = [
                (counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))
            ]
            scores = [
                10**6 * counts[phrase] ** 2 // (left * right)
                for left, right in split_counts
            ]
            weakest_split = split_counts[scores.index(min(scores))]
            scored.append(
                (
                    " ".join(phrase),
                    counts[phrase],
                    *weakest_split,
                    counts[()],
                    min(scores),
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1))


@given(
    st.lists(st.sampled_from([b"a", b"b", b"c", b"."])),
    st.integers(1, 3),
    st.integers(1, 5),
)
def test_chunks_overlap_and_reconstruct_input(tokens, overlap, chunk_tokens):
    chunks = [
        chunk.split() for chunk in parse(overlap, chunk_tokens, b" ".join(tokens))
    ]
    assert [token for chunk in chunks for token in chunk[:-overlap]] == tokens
    assert all(
        prev[-overlap:] == curr[:overlap] for prev, curr in zip(chunks, chunks[1:])
    )
    inner_chunks = {tuple(chunk) for chunk in chunks[1:-1]}
    assert not any(
        a != b and b[: len(a)] == a for a in inner_chunks for b in inner_chunks
    )


def test_chunk_dictionary_deduplicates_passage_at_any_offset(spark):
    rows = [
        ("en", f"{generate_text(n, n)} {generate_text(0, 3000)}") for n in range(1, 51)
    ]
    chunks = build_chunk_dictionary(create_df(spark, SCHEMA, rows), 2, 16).collect()
    assert (
        sum(len(row.chunk) for row in chunks) < sum(len(text) for _, text in rows) / 20
    )


def test_collocations_query_matches_reference(spark, sample):
    rows = [(doc["lang"], doc["text"]) for doc in read_rows(sample, "documents")]
    assert bag(queries.collocations(spark, sample)) == bag(reference_collocations(rows))


def test_handles_edge_cases_ties_and_subsumed_phrases(spark):
    rows = [(lang, text) for lang in (None, "und", "") for text in EDGE_CASE_TEXTS * 2]
    rows += [("en", "New York\tCity, new  york. CITY hall")] * 3 + [
        ("en", "la " * 20_000)
    ]
    rows += [("tie", f"{word} x{word}") for word in ("b", "a", "￮", "😀", "é")] * 3
    rows += [("xx", generate_text(n, 200, vocabulary=12)) for n in range(20)] + [
        ("long", generate_text(1, 80_000))
    ]
    conflicting_cols = {
        name: lit(1)
        for name in [*CONFLICTING_COLUMNS, "chunk", "phrase", "f", "a", "n", "rank"]
    }
    docs_df = create_df(spark, SCHEMA, rows).withColumns(conflicting_cols)
    assert bag(mine_collocations(docs_df, 150, 4, 3)) == bag(
        reference_collocations(rows, 150, 4, 3)
    )


@pytest.mark.parametrize(("chunk_tokens", "most_bits"), [(1, 2**28), (7, 64)])
def test_counts_are_independent_of_chunk_and_bitmap_size(
    spark, monkeypatch, chunk_tokens, most_bits
):
    monkeypatch.setattr(collocations, "_MOST_BITS", most_bits)
    rows = [
        ("en", generate_text(n % 30, 300, vocabulary=40).replace("tee", "."))
        for n in range(40)
    ]
    counts = reference_ngram_counts(rows, 3)["en"].items()
    result_df = find_frequent_phrases(
        create_df(spark, SCHEMA, rows), 3, 3, chunk_tokens
    )
    assert bag(result_df) == bag(
        ("en", " ".join(phrase), count) for phrase, count in counts if count >= 3
    )


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 3 * 10**14
    left_count = 9 * 10**14
    right_count = 10**15 + 1
    rows = [
        ("en", "x y", phrase_count),
        ("en", "x", left_count),
        ("en", "y", right_count),
    ]
    scored_df = score_phrases(
        create_df(spark, "lang string, phrase string, f bigint", rows)
    )
    assert bag(scored_df) == bag(
        [("en", "x y", phrase_count, left_count, right_count, 99_999)]
    )


@pytest.mark.parametrize(
    "rows", [[], [("en", None), ("en", "..."), ("en", "too rare")]]
)
def test_returns_empty_result_without_frequent_phrases(spark, rows):
    assert mine_collocations(create_df(spark, SCHEMA, rows)).collect() == []
