"""Tests for line deduplication against an in-memory reference implementation."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from claimgraph.llm import queries
from claimgraph.llm.line_runs import LineHashStore
from claimgraph.llm.lines import hash_lines, remove_duplicate_lines, remove_seen_lines
from claimgraph.plans.sql import load_sql
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_corpus_df,
    generate_text,
)
from tests.support.tables import assert_matches_sql, bag


def reference_line_dedup(ordered_rows):
    first_doc_ids = {}
    for doc_id, text in ordered_rows:
        lines = (text or "").split("\n")
        keys = [ascii_lower(line.strip(" \t\n\v\f\r")) for line in lines]
        drop_mask = [
            len(key) >= 10 and first_doc_ids.setdefault(key, doc_id) != doc_id
            for key in keys
        ]
        deduped_text = "\n".join(
            line for line, dropped in zip(lines, drop_mask) if not dropped
        )
        yield doc_id, text and deduped_text, [
            line_no for line_no, dropped in enumerate(drop_mask) if dropped
        ]


def test_duplicate_lines_query_matches_sql(spark, sample):
    assert_matches_sql(
        queries.duplicate_lines(spark, sample), load_sql("duplicate_lines"), sample
    )


@pytest.mark.parametrize(("batches", "broadcast_bytes"), [(1, 2**20), (7, -1)])
def test_handles_edge_cases_and_skewed_lines(
    spark, configure, batches, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    long_text = "\n".join(f"line number {n}" for n in range(30_000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (-5, "Ten chars!\nnine char\nten chars!"),
        (50, long_text),
    ]
    rows += [
        (30, "\t TEN CHARS!\r\nnine char\n ten chars!"),
        (51, f"{long_text}\nits own end"),
    ]
    rows += [
        (31, "ÉCOLE NORMALE\n😀😀😀"),
        (32, "École normale\nécole normale\n😀😀😀"),
    ]
    rows += [(33, "a repeated row")] * 2 + [(33, "a repeated row\nten chars!")]
    rows += [(34, "a repeated row")] * 2 + [
        (None, "a repeated row\nwithout any id")
    ] * 2
    rows += [
        (n, f"{generate_text(n, 5)}\nall rights reserved\n{generate_text(n // 3, 4)}")
        for n in range(99, 400)
    ]
    docs_df = create_corpus_df(spark, rows, True).withColumns(
        {"dropped": lit(1), "dropped_lines": lit(1)}
    )
    result_df = remove_duplicate_lines(docs_df, batches=batches)
    assert result_df.columns == docs_df.columns
    ordered_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    assert bag(result_df) == bag(
        (*row[:2], *CONFLICTING_COLUMNS, 1, row[2])
        for row in reference_line_dedup(ordered_rows)
    )


def test_empty_corpus_returns_no_rows(spark):
    assert remove_duplicate_lines(create_corpus_df(spark, [])).collect() == []


def test_batches_are_compacted_and_replay_is_idempotent(spark, tmp_path):
    batches = [
        [
            (
                -n,
                f"{generate_text(n, 4)}\n{generate_text(n // 2, 4)}\n{generate_text(n + 1, 4)}",
            )
        ]
        for n in range(7)
    ]
    expected = list(reference_line_dedup(row for batch in batches for row in batch))
    store_dir = str(tmp_path / "it's here")
    store = LineHashStore(spark, store_dir, buckets=3, growth=2)
    for batch_id, batch in enumerate(batches):
        assert bag(
            remove_seen_lines(create_corpus_df(spark, batch), store, batch_id)
        ) == bag([expected[batch_id]])
    assert store.runs() == [(0, 3, 2, 3), (4, 5, 1, 3), (6, 6, 0, 3)]
    assert [
        len(list(run_dir.glob("*.parquet"))) <= 3
        for run_dir in Path(store_dir).iterdir()
    ] == [True] * 3

    # Simulate the partial output left by a job that fails mid-write.
    Path(store_dir, "run-7-7-0-3.stopped").mkdir()
    reopened_store = LineHashStore(spark, store_dir, growth=2)
    assert bag(
        remove_seen_lines(create_corpus_df(spark, batches[2]), reopened_store, 2)
    ) == bag([expected[2]])
    assert bag(
        remove_seen_lines(create_corpus_df(spark, batches[2]), reopened_store, 7)
    ) == bag([(-2, "", [0, 1, 2])])
    with pytest.raises(ValueError, match="before batch 8"):
        remove_seen_lines(create_corpus_df(spark, []), reopened_store, 9)


def test_stored_runs_are_merge_joined_without_shuffle_or_sort(
    spark, tmp_path, monkeypatch
):
    plans = []
    original_save = DataFrameWriter.saveAsTable

    def capture_plan(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", capture_plan)
    store = LineHashStore(spark, str(tmp_path), buckets=3)
    for batch_id in range(3):
        docs_df = create_corpus_df(
            spark, [(n, generate_text(n + 50 * batch_id, 5)) for n in range(100)]
        )
        store.admit(batch_id, hash_lines(docs_df, 10))
    assert store.read().count() == 200
    operators = re.findall(
        r"SortMergeJoin|Sort \[|Exchange|HashAggregate|Bucketed: true", plans[-1]
    )
    batch_operators = [
        "Sort [",
        "Exchange",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    assert operators == ["SortMergeJoin"] * 2 + batch_operators + ["Bucketed: true"] * 2
    assert "Python" not in plans[-1]
