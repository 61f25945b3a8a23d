"""End-to-end tests for the corpus pipeline, from raw documents to packed sequences."""

from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from claimgraph.llm import queries
from claimgraph.scratch import materialize
from claimgraph.sources.tables import table_path
from tests.llm.support import EDGE_CASE_TEXTS, create_corpus_df, generate_text
from tests.support.tables import bag, create_df

BENCHMARK_QUESTION = generate_text(99, 15)
# The name and email address are synthetic.
PII_TEXT = f"{generate_text(4, 80)} write to Christopher at jo.doe@example.com"


def write_corpus(spark, data_dir, docs_df) -> str:
    docs_df.write.parquet(table_path(str(data_dir), "documents"))
    benchmark_df = create_df(
        spark, "item_id bigint, text string", [(1, BENCHMARK_QUESTION)]
    )
    benchmark_df.write.parquet(table_path(str(data_dir), "benchmark"))
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    long_text = generate_text(1, 20_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, f"{long_text} again"),
        *[(22, generate_text(2, 80))] * 2,
    ]
    rows += [
        (23, f"{generate_text(3, 80)} {BENCHMARK_QUESTION}"),
        (24, PII_TEXT),
        (None, generate_text(5, 80)),
    ]
    docs_df = create_corpus_df(spark, rows, True).selectExpr(
        "*", "length(text) AS n_chars"
    )
    data_dir = write_corpus(spark, tmp_path, docs_df)
    columns = docs_df.columns
    expected_ids_per_stage = [
        [20, 21, 22, 22, 23, 24],
        [20, 22, 23, 24],
        [20, 22, 24],
        [20, 22, 24],
    ]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_per_stage):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.columns == columns
        assert bag(docs_df.select("doc_id")) == bag(
            [doc_id] for doc_id in [*expected_ids, None]
        )
    changed_texts = [row.text for row in docs_df.collect() if row[:2] not in rows]
    assert len(changed_texts) == 1 and "jo.doe" not in changed_texts[0]
    assert docs_df.filter("n_chars != length(text)").isEmpty()

    pieces_df = queries.build_training_pieces(docs_df)
    assert bag(corpus_pipeline.run(spark, data_dir).select(pieces_df.columns)) == bag(
        pieces_df
    )


def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (None, None),
        (None, PII_TEXT),
        (3, BENCHMARK_QUESTION),
        (3, BENCHMARK_QUESTION),
    ]
    docs_df = create_corpus_df(spark, rows, True).selectExpr(
        "*", "bigint(NULL) AS n_chars", "map(1, 2) AS hit"
    )
    data_dir = write_corpus(spark, tmp_path, docs_df)

    def count_output_rows(stage):
        return len(stage(spark, docs_df, data_dir).collect())

    with ThreadPoolExecutor() as pool:
        assert list(
            pool.map(count_output_rows, dict(corpus_pipeline.STAGES).values())
        ) == [1, 3, 4, 6, 6]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, create_corpus_df(spark, []))
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_cli_exits_without_surrogate_key(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", str(tmp_path), str(tmp_path / "packed")]
    )
    with pytest.raises(SystemExit):
        corpus_pipeline.main()
    assert queries.SURROGATE_KEY_SETTING in capsys.readouterr().err


@pytest.mark.parametrize(
    "query",
    [queries.benchmark_overlap, queries.quality_verdicts, queries.pseudonymised_texts],
)
def test_native_spark_queries_run_without_python_workers(
    spark, tmp_path, monkeypatch, query
):
    data_dir = write_corpus(
        spark,
        tmp_path,
        create_corpus_df(spark, [(1, PII_TEXT), (2, BENCHMARK_QUESTION)]),
    )
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-interpreter")
    assert len(query(spark, data_dir).collect()) == 2
