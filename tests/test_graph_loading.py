"""Tests for graph store loads: deduplication by ID, idempotency, and interrupted runs."""

import csv
import gzip
import shutil
from pathlib import Path

import pytest

from claimgraph.catalog import CHEM_DISEASE, PHENO
from claimgraph.plans.loading import jobs
from claimgraph.plans.loading.queries import (
    graph_summary,
    release_diff,
    source_completeness,
)
from claimgraph.sources.exports import write_graph_csv
from claimgraph.sources.ledger import Ledger
from claimgraph.sources.store import GraphStore, open_graph, create_scratch_store
from claimgraph.sources.tables import read_table
from tests.support.tables import bag, write_tables


def content(store):
    return tuple(map(bag, store.graph()))


def list_files(folder):
    return sorted(folder.rglob("*"))


def inject_edge_write_failure(monkeypatch):
    original_write = Ledger._write

    def failing_write(table, *args):
        if table.path.endswith("/edges"):
            raise KeyboardInterrupt
        return original_write(table, *args)

    monkeypatch.setattr(Ledger, "_write", failing_write)


def test_deduplicates_nodes_and_edges_by_id(spark, tmp_path):
    def make_row(line_no, chemical, chemical_id, outcome, outcome_id, pubmed_ids):
        return (
            line_no,
            chemical,
            chemical_id,
            None,
            outcome,
            outcome_id,
            *[None] * 4,
            pubmed_ids,
        )

    folder = write_tables(
        tmp_path / "tables",
        chem_disease=[
            make_row(1, "Lead", "C1", "Gout", "D1", "1"),
            make_row(2, "Plumbum", "C1", "Gout", "D1", "2"),
            make_row(3, "Lead", "", "Fever", "C1", "3"),
            make_row(4, "Zinc", "X", "Rash", "X", None),
        ],
        pheno_interactions=[(1, "Lead", "C1", None, "Gout", "D1")],
    )
    store = jobs.load_dumps(spark, folder, str(tmp_path / "store"))
    nodes, edges = content(store)
    assert nodes == bag(
        [
            ("C1", "Lead", "Chemical"),
            ("D1", "Gout", "Disease"),
            ("Lead", "Lead", "Chemical"),
            ("X", "Zinc", "Chemical"),
        ]
    )
    assert edges == bag(
        [
            ("C1", "D1", "ASSOCIATED_WITH", CHEM_DISEASE.name, ["1"]),
            ("Lead", "C1", "ASSOCIATED_WITH", CHEM_DISEASE.name, ["3"]),
            ("X", "X", "ASSOCIATED_WITH", CHEM_DISEASE.name, []),
            ("C1", "D1", "ASSOCIATED_WITH", PHENO.name, []),
        ]
    )
    assert tuple(graph_summary(spark, store.location).first()) == (4, 4)

    files_before = list_files(tmp_path)
    jobs.load_dumps(spark, folder, store.location)
    assert list_files(tmp_path) == files_before


def test_resumed_load_matches_uninterrupted_load(spark, odd, tmp_path, monkeypatch):
    reference_store = jobs.load_dumps(spark, odd, str(tmp_path / "unbroken"))
    store = GraphStore.create(spark, str(tmp_path / "stopped"))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        inject_edge_write_failure(patch)
        jobs.resume_load(spark, odd, store.location)

    def resume_and_get_actions():
        return {
            row.action for row in jobs.resume_load(spark, odd, store.location).collect()
        }

    assert resume_and_get_actions() == {"loaded"}
    assert content(store) == content(reference_store)
    files_before = list_files(tmp_path)
    assert resume_and_get_actions() == {"skipped"}
    assert list_files(tmp_path) == files_before


def test_replace_source_is_interruptible_and_idempotent(spark, odd, monkeypatch):
    reference_store, store = (
        create_scratch_store(spark, open_graph(spark, odd)) for _ in range(2)
    )
    _, old_edges = content(store)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        inject_edge_write_failure(patch)
        jobs.replace_source(spark, PHENO, odd, store.location)
    assert content(store)[1] == old_edges

    expected = content(jobs.replace_source(spark, PHENO, odd, reference_store.location))
    for _ in range(2):
        assert (
            content(jobs.replace_source(spark, PHENO, odd, store.location)) == expected
        )


def test_empty_dump_deletes_edges_and_missing_dump_raises(spark, odd, empty, tmp_path):
    graph = open_graph(spark, odd)
    store = create_scratch_store(spark, graph)
    with pytest.raises(FileNotFoundError, match=PHENO.name):
        jobs.replace_source(spark, PHENO, str(tmp_path), store.location)
    jobs.replace_source(spark, PHENO, empty, store.location)
    assert content(store) == (
        bag(graph.nodes),
        bag(graph.edges.filter(f"source != '{PHENO.name}'")),
    )


def test_merging_small_feed_into_large_store_is_idempotent(spark, sample, configure):
    graph = open_graph(spark, sample)
    feed = read_table(spark, sample, "triplet_feed")
    small_feed = feed.filter("record_id < 40")
    expected = content(
        jobs.merge_feed(small_feed, create_scratch_store(spark, graph).location)
    )

    store = create_scratch_store(spark, graph)
    configure({"spark.sql.autoBroadcastJoinThreshold": 12_000})
    for _ in range(2):
        assert content(jobs.merge_feed(small_feed, store.location)) == expected


def test_graph_csv_export_includes_all_nodes_and_rejects_dangling_edges(
    spark, odd, tmp_path
):
    def read_csv_parts(path):
        headers, records = set(), []
        for part in Path(path).glob("part-*"):
            with part.open(encoding="utf-8", newline="") as file:
                header, *rows = csv.reader(file)
            headers.add(",".join(header))
            records += rows
        return headers, bag(records)

    graph = open_graph(spark, odd)
    paths = write_graph_csv(graph, str(tmp_path), typed_headers=True)
    assert read_csv_parts(paths["nodes"]) == (
        {"ontology_id:ID,name,node_type"},
        bag(graph.nodes),
    )

    node_ids = {node.ontology_id for node in graph.nodes.collect()}
    valid_edges = [
        (
            head,
            tail,
            "RELATES_TO",
            predicate,
            source,
            "|".join(p for p in pmids if p is not None),
        )
        for head, tail, predicate, source, pmids in graph.edges.collect()
        if head in node_ids and tail in node_ids
    ]
    header = ":START_ID,:END_ID,:TYPE,predicate,source,pubmed_ids:string[]"
    assert read_csv_parts(paths["relationships"]) == ({header}, bag(valid_edges))
    assert (
        read_csv_parts(paths["rejects"])[1].total()
        == graph.edges.count() - len(valid_edges)
        > 0
    )


def test_missing_store_raises_clear_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no graph store"):
        graph_summary(spark, str(tmp_path))


def test_unreadable_store_is_not_treated_as_empty(spark, odd, tmp_path):
    graph = open_graph(spark, odd)
    for name, df in graph._asdict().items():
        df.write.parquet(str(tmp_path / "plain" / name))
    GraphStore.create(spark, str(tmp_path / "store")).restore(graph)
    shutil.copytree(
        tmp_path / "store", tmp_path / "unmarked", ignore=shutil.ignore_patterns("_*")
    )
    for name in ("plain", "unmarked"):
        for open_store in (graph_summary, GraphStore.create):
            with pytest.raises(ValueError, match="cannot read the store"):
                open_store(spark, str(tmp_path / name))


@pytest.mark.parametrize("query", [source_completeness, release_diff])
def test_release_checks_require_dumps(spark, query):
    with pytest.raises(FileNotFoundError, match="no dump"):
        query(spark, create_scratch_store(spark).location)


def test_load_delivery_is_idempotent(spark, tmp_path):
    delivery_dir, raw_dir, store_dir = (
        tmp_path / name for name in ("delivery", "raw", "store")
    )
    delivery_dir.mkdir()
    for file_no, text in {
        2: b"Lead,C1,,Gout,D1\r\n",
        10: b"Pb,C1,,Gout,D1,,,,,1\n",
    }.items():
        (delivery_dir / f"{CHEM_DISEASE.name}.{file_no}.csv.gz").write_bytes(
            gzip.compress(text)
        )
    nodes = [("C1", "Lead", "Chemical"), ("D1", "Gout", "Disease")]
    edges = [("C1", "D1", "ASSOCIATED_WITH", CHEM_DISEASE.name, [])]
    for _ in range(2):
        store = jobs.load_delivery(
            spark, str(delivery_dir), str(raw_dir), str(store_dir)
        )
        assert content(store) == (bag(nodes), bag(edges))
