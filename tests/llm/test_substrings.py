"""Tests for repeated substring removal against a brute-force sliding-window count."""

from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimgraph.llm import queries, substrings
from claimgraph.llm.substrings import remove_repeated_spans
from claimgraph.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_corpus_df,
    find_repeated_word_positions,
    generate_text,
    sliding_windows,
    words,
)
from tests.support.tables import bag, read_rows

LARGE_SHARD_SETTINGS = {"shard_words": 200_000}
SMALL_SHARD_SETTINGS = {"shard_words": 400}
sequences = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=12)


def reference_span_removal(rows, window_size):
    tokenized_docs = [words(text) for _, text in rows]
    for (doc_id, _), doc_words, removed in zip(
        rows, tokenized_docs, find_repeated_word_positions(tokenized_docs, window_size)
    ):
        yield doc_id, [
            word for pos, word in enumerate(doc_words) if pos not in removed
        ], sorted(removed)


def run_span_removal(docs_df, window_size, settings):
    for row in remove_repeated_spans(docs_df, window_size, **settings).collect():
        assert all(
            a.end < b.start for a, b in zip(row.removed_spans, row.removed_spans[1:])
        )
        yield row.doc_id, words(row.text), [
            pos for span in row.removed_spans for pos in range(*span)
        ]


@given(st.lists(st.tuples(sequences, st.integers(1, 2)), max_size=4), sequences)
def test_matching_statistics_return_longest_repeated_suffix_lengths(passages, text):
    def count_occurrences(ngram):
        return sum(
            n * sliding_windows(passage, len(ngram)).count(tuple(ngram))
            for passage, n in passages
        )

    expected = [
        max(
            (
                end - start
                for start in range(end)
                if count_occurrences(text[start:end]) > 1
            ),
            default=0,
        )
        for end in range(1, len(text) + 1)
    ]
    assert list(SuffixAutomaton(passages).matching_statistics(text)) == expected


def test_repeated_substrings_query_matches_reference(spark, sample):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_rows(sample, "documents")]
    assert bag(queries.repeated_substrings(spark, sample)) == bag(
        (
            doc_id,
            len(kept_words) + len(removed),
            len(removed),
            sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for doc_id, kept_words, removed in reference_span_removal(rows, 35)
    )


@pytest.mark.parametrize("settings", [LARGE_SHARD_SETTINGS, SMALL_SHARD_SETTINGS])
def test_handles_edge_cases_and_widely_shared_passage(spark, settings):
    shared_text = generate_text(1, 60)
    threshold_text = generate_text(2, 35)
    short_text = generate_text(3, 34)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, threshold_text),
        (None, f"x\t{threshold_text}\ny"),
    ]
    rows += [(20, f"{short_text} a {short_text}")]
    rows += [(21, generate_text(4, 40))] * 2 + [
        (21, generate_text(5, 40)),
        (22, "la " * 35),
        (23, "di " * 36),
    ]
    rows += [
        (24, "do re mi " * 2000),
        (
            25,
            f"{generate_text(6, 50)} {generate_text(7, 50_000)} {generate_text(6, 50)}",
        ),
    ]
    rows += [
        (n, f"{generate_text(n, n % 40)} {shared_text} {generate_text(n + 999, 20)}")
        for n in range(100, 200)
    ]
    actual = run_span_removal(create_corpus_df(spark, rows, True), 35, settings)
    assert bag(actual) == bag(reference_span_removal(rows, 35))


@pytest.mark.parametrize("settings", [LARGE_SHARD_SETTINGS, SMALL_SHARD_SETTINGS])
def test_removes_random_repeats_in_small_vocabulary(spark, settings):
    rows = [(n, generate_text(n, 3 * n, vocabulary=3)) for n in range(40)]
    assert bag(run_span_removal(create_corpus_df(spark, rows), 9, settings)) == bag(
        reference_span_removal(rows, 9)
    )


def near_copies():
    base_words = generate_text(1, 120).split()
    for n in range(5000):
        yield n, " ".join(
            [*base_words[: n % 120], f"edit{n // 2}", *base_words[n % 120 + 1 :]]
        )


def texts_with_one_passage():
    return (
        (
            n,
            f"{generate_text(n, 30)} {generate_text(-1, 40)} {generate_text(n + 9999, 30)}",
        )
        for n in range(2, 3000)
    )


@pytest.mark.parametrize("crowd", [near_copies, texts_with_one_passage])
def test_intermediate_rows_and_shard_sizes_are_bounded_under_skew(
    spark, monkeypatch, crowd
):
    row_counts = []
    shard_sizes = []
    original_shared = substrings._shared
    original_match = substrings._match

    def spy_shared(occurrences_df, copies):
        row_counts.append(occurrences_df.count())
        return original_shared(occurrences_df, copies)

    def spy_match(shard_members_df, window_size):
        shard_sizes.extend(
            size
            for _, size in shard_members_df.groupBy("shard").sum("n_words").collect()
        )
        return original_match(shard_members_df, window_size)

    monkeypatch.setattr(substrings, "_shared", spy_shared)
    monkeypatch.setattr(substrings, "_match", spy_match)
    rows = list(crowd())
    assert bag(run_span_removal(create_corpus_df(spark, rows), 35, {})) == bag(
        reference_span_removal(rows, 35)
    )
    first_pass_rows, second_pass_rows = row_counts
    assert second_pass_rows < 2 * first_pass_rows < 25 * len(rows)
    assert max(shard_sizes) < 125_000 and sum(shard_sizes) < 50 * len(rows)


def test_preserves_whitespace_and_extra_columns(spark):
    rows = [(1, " a\tb  X Y Z\nc\n"), (2, "X Y\nZ"), (3, None)]
    expected = [(1, " a\tb  c\n"), (2, ""), (3, None)]
    result_df = remove_repeated_spans(create_corpus_df(spark, rows, True), 3).drop(
        "removed_spans"
    )
    assert bag(result_df) == bag((*row, *CONFLICTING_COLUMNS) for row in expected)
    assert remove_repeated_spans(create_corpus_df(spark, [])).collect() == []
