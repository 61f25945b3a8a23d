"""Tests for the joins and column expressions shared by the corpus operators."""

from pyspark.sql.functions import expr, lit

from claimgraph.llm import documents
from tests.llm.support import create_corpus_df
from tests.support.tables import bag


def test_key_bitmap_prefilters_join_and_tolerates_false_positives(spark, monkeypatch):
    docs_df = create_corpus_df(spark, [(n, f"text {n}") for n in range(500)])
    facts_df = docs_df.filter("doc_id < 20").select(
        documents.document_key(), lit(True).alias("fact")
    )
    assert [df.count() for df in documents.split_by_key_bitmap(docs_df, facts_df)] == [
        20,
        480,
    ]

    monkeypatch.setattr(documents, "_BITMAP_BITS", 128)
    assert documents.split_by_key_bitmap(docs_df, facts_df)[0].count() > 20
    joined_df = documents.join_by_document_key(docs_df, facts_df).select(
        "row.doc_id", "fact"
    )
    assert bag(joined_df) == bag((n, n < 20 or None) for n in range(500))


def test_merges_adjacent_and_overlapping_spans(spark):
    spans = expr("array((9, 12), (0, 5), (1, 2), (5, 7), (9, 10))").cast(
        documents.SPANS_SCHEMA
    )
    assert spark.range(1).select(documents.merge_spans(spans)).first()[0] == [
        (0, 7),
        (9, 12),
    ]
