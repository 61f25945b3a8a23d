"""Tests for text quality metrics and the filter rules applied to them."""

import re

import pytest
from pyspark.errors import ArrayIndexOutOfBoundsException
from pyspark.sql.functions import assert_true, element_at, length

from claimgraph.llm import quality_rules, queries
from claimgraph.llm.quality_rules import Rule, RuleProfile
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_corpus_df,
    find_repeated_word_positions,
    generate_text,
    words,
)
from tests.support.tables import bag, read_rows

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_quality_metrics(text):
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(find_repeated_word_positions([doc_words], 3)[0]),
    )


def passes_reference_rules(text):
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = (
        reference_quality_metrics(text)
    )
    return (
        n_words >= 50
        and 2 * n_repeat_words <= n_words
        and 2 * n_dup_lines <= sum(bool(words(line)) for line in text.split("\n"))
        and 10 * n_symbols <= n_words
        and 2 * sum(map(str.isupper, text)) <= word_chars
        and 2 * n_words <= word_chars <= 15 * n_words
    )


def test_quality_verdicts_query_matches_reference_and_labels(spark, sample):
    verdicts_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample).collect()
    }
    for doc in read_rows(sample, "documents"):
        row = verdicts_by_id[doc["doc_id"]]
        assert row[1:6] == reference_quality_metrics(doc["text"])
        assert row.base_failed == (
            row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        )
        assert row.kept == passes_reference_rules(doc["text"]) and not (
            row.base_failed and row.kept
        )
    labelled_rows = [
        (label["quality"], verdicts_by_id[label["doc_id"]])
        for label in read_rows(sample, "labels")
    ]
    label_matches = [
        quality == row.kept for quality, row in labelled_rows if row.n_words >= 50
    ]
    assert sum(label_matches) >= 0.95 * len(label_matches)


def test_edge_case_metrics_match_reference(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "a a a a"),
        (20, "x\n \n \nx\nx\r\n#y\n#y"),
    ]
    # This text is long enough to cause hash collisions between distinct n-grams.
    rows.append((21, generate_text(1, 200_000, vocabulary=300)))
    result_df = quality_rules.assess_quality(
        create_corpus_df(spark, rows, True), quality_rules.BASE_RULES
    )
    assert bag(result_df.select("doc_id", *METRIC_COLUMNS)) == bag(
        (n, *reference_quality_metrics(t)) for n, t in rows
    )


def test_each_rule_rejects_violating_documents(spark):
    valid_text = generate_text(1, 80)
    invalid_texts = [
        None,
        generate_text(1, 49),
        f"{generate_text(1, 30)} {generate_text(1, 30)}",
        valid_text + "\nmenu" * 4,
        valid_text.replace(" ", " | "),
        valid_text.upper(),
        " ".join(word * 6 for word in valid_text.split()),
    ]
    valid_rows = [
        (None, valid_text),
        (None, valid_text),
        (9, generate_text(2, 50)),
        (10, valid_text + "\nmenu" * 3),
    ]
    docs_df = create_corpus_df(spark, [*enumerate(invalid_texts), *valid_rows], True)
    assert bag(quality_rules.keep_passing(docs_df)) == bag(
        (*row, *CONFLICTING_COLUMNS) for row in valid_rows
    )


def test_rules_are_profiled_and_ordered_by_selectivity_per_cost(spark):
    docs_df = create_corpus_df(
        spark, [(n, generate_text(n, 10 if n < 3 else 60)) for n in range(12)]
    )
    profiles = quality_rules.profile_rules(docs_df, quality_rules.BASE_RULES)
    assert [profile.selectivity for profile in profiles] == [0.25, 0]

    a, b, c, d = quality_rules.RULES[:4]
    profile_args = [(a, 0, 2), (b, 0.5, 10), (c, 0.1, 1), (d, 0, 1)]
    assert quality_rules.order_rules([RuleProfile(*args) for args in profile_args]) == [
        c,
        b,
        d,
        a,
    ]


def test_rules_short_circuit_after_first_rejection(spark):
    raising_rule = Rule("trap", lambda m: assert_true(m["n_words"] >= 50).isNotNull())
    metrics_df = spark.range(100).toDF("n_words")
    is_rejected = quality_rules.any_rule_rejects(
        [quality_rules.BASE_RULES[0], raising_rule], metrics_df
    )
    assert metrics_df.filter(~is_rejected).count() == 50


def test_later_rule_metrics_are_skipped_for_rejected_documents(spark, monkeypatch):
    def profile_in_given_order(docs_df, rules, *_):
        return [RuleProfile(rule, 1 / rank, 1) for rank, rule in enumerate(rules, 1)]

    monkeypatch.setattr(quality_rules, "profile_rules", profile_in_given_order)
    min_words_rule = quality_rules.BASE_RULES[0]
    raising_rule = Rule("trap", lambda m: length(element_at(m["words"], 50)) > 99)
    docs_df = create_corpus_df(
        spark, [(n, generate_text(n, 10 * n)) for n in range(10)]
    ).repartition(2)
    assert (
        quality_rules.keep_passing(docs_df, [min_words_rule, raising_rule]).count() == 5
    )
    assert (
        sum(
            row.kept
            for row in quality_rules.assess_quality(
                docs_df, [min_words_rule, raising_rule]
            ).collect()
        )
        == 5
    )
    with pytest.raises(ArrayIndexOutOfBoundsException):
        quality_rules.assess_quality(docs_df, [raising_rule, min_words_rule]).collect()


def test_empty_corpus_returns_no_rows(spark):
    assert quality_rules.assess_quality(create_corpus_df(spark, [])).collect() == []
