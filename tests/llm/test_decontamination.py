"""Tests for benchmark decontamination against SQL and a brute-force n-gram search."""

import re
from hashlib import sha256

import pytest

from claimgraph.llm import decontamination, queries
from claimgraph.plans.sql import load_sql
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_corpus_df,
    generate_text,
    sliding_windows,
)
from tests.support.tables import assert_matches_sql, bag, create_df

BENCHMARK_ITEMS = [
    (10, "What is the capital of the old northern kingdom, and who founded it?"),
    (9, "what is the capital of the old northern kingdom and why"),
    (9, "what is the capital of the old northern kingdom and why"),
    (2, "École 42"),
    (None, "nameless item"),
    (3, None),
    (4, "?!"),
]
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (
        20,
        "(Intro) WHAT is-the capital\nof the old northern kingdom; and who founded it? Outro.",
    ),
    (21, "what is the capital of the old northern kingdom"),
    (22, "École 42, École 42 but école 42"),
    (22, "École 42, École 42 but école 42"),
    (22, "another text under the same id"),
    (None, "a nameless item"),
    (None, f"{generate_text(1, 100_000)} École 42"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_df(spark, "item_id bigint, text string", items)


def reference_contamination(doc_id, text):
    def tokenize(raw_text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(raw_text))

    doc_words = tokenize(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        size = min(10, len(tokenize(item_text)))
        item_ngrams = set(sliding_windows(tokenize(item_text), size)) - {()}
        for start, ngram in enumerate(sliding_windows(doc_words, size)):
            if ngram in item_ngrams:
                matched_positions.update(range(start, start + size))
                item_ids.add(item_id)
    return doc_id, len(doc_words), len(matched_positions), sorted(item_ids - {None})


def test_benchmark_overlap_query_matches_sql(spark, sample):
    result_df = queries.benchmark_overlap(spark, sample)
    assert_matches_sql(result_df, load_sql("benchmark_overlap"), sample)


@pytest.mark.parametrize("broadcast_bytes", [300, 2**20])
def test_edge_cases_match_reference_with_single_or_multiple_scans(
    spark, broadcast_bytes
):
    docs_df = create_corpus_df(spark, ROWS, True)
    result_df = decontamination.find_contamination(
        docs_df, benchmark(spark), 10, broadcast_bytes
    )
    assert bag(result_df.drop("spans")) == bag(
        reference_contamination(*row) for row in ROWS
    )


def test_edge_case_digests_match_reference(spark, tmp_path):
    create_corpus_df(spark, ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    benchmark(spark).write.parquet(str(tmp_path / "benchmark.parquet"))
    expected = []
    for *fields, item_ids in (reference_contamination(*row) for row in ROWS):
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        expected.append((*fields, len(item_ids), digest, fields[-1] > 0))
    assert bag(queries.benchmark_overlap(spark, str(tmp_path))) == bag(expected)


def test_only_non_alphanumeric_ascii_separates_words(spark):
    chars = [*map(chr, range(256)), "\u2003", "\U0001f600"]
    rows = [(ord(char), f"{char}NAMELESS{char}{char}item{char}") for char in chars]
    result_df = decontamination.find_contamination(
        create_corpus_df(spark, rows), benchmark(spark)
    )
    assert bag(result_df.drop("spans")) == bag(
        reference_contamination(*row) for row in rows
    )


def test_removes_contaminated_documents_and_spans(spark):
    docs_df = create_corpus_df(spark, ROWS, True)
    clean_rows = [
        (*row, *CONFLICTING_COLUMNS)
        for row in ROWS
        if not reference_contamination(*row)[2]
    ]
    assert bag(decontamination.drop_contaminated(docs_df, benchmark(spark))) == bag(
        clean_rows
    )

    trimmed_rows = [(20, "(Intro) Outro."), *[(22, "but école 42")] * 2, (None, "a ")]
    trimmed_rows.append((None, f"{generate_text(1, 100_000)} "))
    expected = clean_rows + [(*row, *CONFLICTING_COLUMNS) for row in trimmed_rows]
    assert bag(
        decontamination.remove_contaminated_spans(docs_df, benchmark(spark))
    ) == bag(expected)


def test_handles_empty_benchmark_and_empty_corpus(spark):
    docs_df = create_corpus_df(spark, ROWS[:12])
    assert bag(decontamination.drop_contaminated(docs_df, benchmark(spark, []))) == bag(
        ROWS[:12]
    )
    assert (
        decontamination.find_contamination(
            create_corpus_df(spark, []), benchmark(spark)
        ).collect()
        == []
    )
