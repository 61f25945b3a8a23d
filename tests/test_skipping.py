"""Test data skipping for small batches and single lookups on large stores of synthetic graphs."""

from pathlib import Path
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from claimgraph.catalog import CHEM_DISEASE
from claimgraph.model import EDGE_SCHEMA, FEED_SCHEMA, NODE_SCHEMA, Lookup
from claimgraph.operators.graph import Graph
from claimgraph.operators.lookup import match_edges
from claimgraph.scratch import materialize
from claimgraph.sources import edge_index, skipping
from claimgraph.sources.ledger import Ledger
from claimgraph.sources.skipping import KEY_HASH, PAGE_ROWS
from claimgraph.sources.store import (
    run_lookup,
    open_edge_index,
    open_graph,
    open_name_index,
)
from claimgraph.streaming import feed
from claimgraph.streaming.runner import read_table_stream
from tests.support.metrics import measured_work
from tests.support.stores import ring, stored
from tests.support.tables import create_arrow_table, bag, create_df, read_rows


@pytest.fixture(autouse=True)
def large_from_100_kb(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": 100_000})


def create_ten_record_stream(spark, input_dir):
    """Create a stream of five edges that exist in a large ring graph and five to new nodes."""
    defaults = dict(
        head="a", head_type="Chemical", tail="b", tail_type="Disease", source="lab"
    )
    defaults |= dict(predicate="CAUSES", pubmed_ids=["new"])
    endpoints = [
        (f"N{n * 999}", f"N{n * 999 + 1}" if n % 2 else f"new {n}") for n in range(10)
    ]
    rows = [
        defaults | dict(record_id=n, head_id=h, tail_id=t)
        for n, (h, t) in enumerate(endpoints)
    ]
    input_dir.mkdir()
    pq.write_table(create_arrow_table(FEED_SCHEMA, rows), input_dir / "0.parquet")
    return read_table_stream(spark, str(input_dir), FEED_SCHEMA)


@pytest.mark.parametrize("job", [feed.merge_feed, feed.pool_evidence])
def test_micro_batch_reads_do_not_grow_with_store_size(spark, tmp_path, job):
    stream = create_ten_record_stream(spark, tmp_path / "inbox")
    rows_read = []

    def run_job(store, run_name):
        job(stream, store.location, f"{store.location}-{run_name}").awaitTermination()

    for size in (100_000, 800_000):
        store = stored(spark, tmp_path / str(size), ring(spark, size))
        with measured_work(spark) as metrics:
            run_job(store, "first")
        rows_read.append(metrics.rows_read)
    assert rows_read[1] < 1.25 * rows_read[0] < 45 * PAGE_ROWS

    run_job(store, "again")
    assert store.edges.read().count() == size + 5
    n_cited = store.edges.read().filter("array_contains(pubmed_ids, 'new')").count()
    assert n_cited == (5 if job is feed.merge_feed else 10)


def test_micro_batch_lists_only_partitions_containing_its_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skipping, "FOLDER_BYTES", 1000)
    store = stored(
        spark, tmp_path / "store", Graph(*map(materialize, ring(spark, 60_000)))
    )
    existing_files = {path.as_uri() for path in Path(store.location).rglob("*.parquet")}
    listed_files, original_scan = set(), Ledger._scan

    def scan_and_record_files(*args):
        df = original_scan(*args)
        listed_files.update(df.inputFiles())
        return df

    with monkeypatch.context() as patch:
        patch.setattr(Ledger, "_scan", scan_and_record_files)
        stream = create_ten_record_stream(spark, tmp_path / "inbox")
        feed.merge_feed(
            stream, store.location, str(tmp_path / "progress")
        ).awaitTermination()
    n_listed = len(set(map(unquote, listed_files)) & set(map(unquote, existing_files)))
    assert len(existing_files) >= 512 and 10 < n_listed < 40
    assert store.graph().summary().first() == (60_005, 60_005)
    assert store.edges.read().filter("array_contains(pubmed_ids, 'new')").count() == 5


def test_writes_with_different_hash_partition_counts_read_as_one_table(
    spark, tmp_path, monkeypatch
):
    def create_batch(step):
        df = spark.range(0, 3000, step, 1).selectExpr(
            "nullif(id, 0) AS id", f"{step} AS value"
        )
        return materialize(df)

    def assert_key_lookups_match():
        for ids in ([None, 1, 2, 3, 6, -1], [], range(3000)):
            keys_df = create_df(spark, "id int", zip(ids))
            expected = [
                (key, latest_values[key]) for key in ids if key in latest_values
            ]
            assert bag(table.read_keys(keys_df)) == bag(expected)
            assert bag(table.absent(keys_df.dropna())) == bag(
                zip(set(ids) - latest_values.keys())
            )

    schema = "id bigint, value bigint"
    table = Ledger(spark, str(tmp_path / "a [b] {c}"), schema, ["id"], lit("only"))
    for step, partition_bytes in {1: 20, 2: 200, 3: 9999}.items():
        monkeypatch.setattr(skipping, "FOLDER_BYTES", partition_bytes)
        (table.append if step == 1 else table.upsert)(create_batch(step))
    write_dirs = sorted(Path(table.path).iterdir())
    assert [
        len(list(write_dir.glob("*/hash_start=*"))) for write_dir in write_dirs
    ] == [256, 16, 0]
    latest_values = {
        key or None: step for step in (1, 2, 3) for key in range(0, 3000, step)
    }
    assert_key_lookups_match()
    table.compact()
    assert_key_lookups_match()


def test_inflated_join_size_estimate_does_not_trigger_hash_partitioning(spark):
    df = materialize(spark.range(100_000).selectExpr("xxhash64(id) AS id"))
    assert skipping.hash_partition(df.join(df, "id").join(df, "id"), ["id"]) == {}


def test_large_write_produces_sorted_non_overlapping_files(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    table = Ledger(spark, str(tmp_path), "id bigint", ["id"], expr("string(id % 2)"))
    table.append(spark.range(50_000))
    for partition in "01":
        paths = list(Path(tmp_path).glob(f"*/part={partition}/*.parquet"))
        hashes_per_file = sorted(
            pq.read_table(path)[KEY_HASH].to_pylist() for path in paths
        )
        assert len(hashes_per_file) > 2 and sum(hashes_per_file, []) == sorted(
            sum(hashes_per_file, [])
        )


def test_read_keys_handles_multiple_versions_null_keys_and_unhashed_rows(
    spark, tmp_path
):
    schema = "id bigint, kind string, value bigint"
    Ledger(spark, str(tmp_path), schema).append(
        create_df(spark, schema, [(-1, "early", 0)])
    )
    table = Ledger(spark, str(tmp_path), schema, ["id", "kind"])
    table.append(
        spark.range(600_000).selectExpr("id", "'a' AS kind", "xxhash64(id) AS value")
    )
    table.upsert(
        spark.range(0, 600_000, 2).selectExpr("id", "'a' AS kind", "hash(id) AS value")
    )
    table.upsert(create_df(spark, schema, [(0, "a", 7), (None, None, 8)]))
    keys = [(n * 1001, "a") for n in range(250)] + [
        (-1, "early"),
        (None, None),
        (5, "absent"),
    ]
    keys_df = create_df(spark, "id int, kind string", keys)
    with measured_work(spark) as metrics:
        actual = bag(table.read_keys(keys_df))
    expected = table.read().filter(
        "id % 1001 = 0 AND id < 250250 OR id < 0 OR id IS NULL"
    )
    assert actual == bag(expected) and metrics.rows_read < 2.2 * len(keys) * PAGE_ROWS
    assert bag(table.absent(keys_df.dropna())) == bag([(5, "absent")])


def test_name_index_lookup_avoids_full_node_scan(spark, tmp_path):
    store = stored(spark, tmp_path, ring(spark, 30_000))
    assert open_name_index(spark, store.location) is None
    store.names.build()
    [name] = store.nodes.read().filter("ontology_id = 'N77'").select("name").first()
    lookup = Lookup(name[:14], "head")
    graph = store.graph()
    with measured_work(spark) as metrics:
        actual = bag(match_edges(graph, lookup, open_name_index(spark, store.location)))
    assert len(actual) == 1 and actual == bag(match_edges(graph, lookup))
    assert metrics.rows_read - graph.edges.count() < 10_000


def test_name_index_matches_full_scan_after_merges(spark, odd, tmp_path, monkeypatch):
    store = stored(spark, tmp_path, open_graph(spark, odd))
    store.names.build()
    new_nodes = [
        ("new 1", "Tetra🧪ethyl İLEAD", "Chemical"),
        ("new 2", "abc bcd", "Chemical"),
    ]
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        # Simulate a merge that fails after writing the index but before writing the nodes.
        patch.setattr(
            store.names,
            "add",
            lambda df, original_add=store.names.add: len(original_add(df)),
        )
        store.add_nodes(
            create_df(spark, NODE_SCHEMA, [*new_nodes, ("lost", "lead", "Chemical")])
        )
    store.add_nodes(create_df(spark, NODE_SCHEMA, new_nodes))
    nodes = [
        tuple(node.values()) for node in read_rows(odd, "stored_nodes")
    ] + new_nodes
    for term in [
        "lead",
        "e",
        "",
        "LEAD",
        "a🧪e",
        "İlead".lower(),
        "abcd",
        "no such name",
    ]:
        expected = bag(node for node in nodes if term in node[1].lower())
        assert (
            bag(store.names.containing(term)[["ontology_id", "name", "node_type"]])
            == expected
        )


def test_lookup_with_both_indexes_avoids_full_node_and_edge_scans(spark, tmp_path):
    store = stored(spark, tmp_path, ring(spark, 40_000))
    assert open_edge_index(spark, store.location) is None
    store.names.build()
    store.ends.build()
    [name] = store.nodes.read().filter("ontology_id = 'N77'").select("name").first()
    lookup = Lookup(name[:14], "tail", "CAUSES")
    with measured_work(spark) as metrics:
        actual = bag(run_lookup(spark, store.location, lookup))
    assert len(actual) == 1 and actual == bag(match_edges(store.graph(), lookup))
    assert metrics.rows_read < 20 * PAGE_ROWS


def test_edge_index_stays_consistent_across_all_write_modes(
    spark, tmp_path, monkeypatch
):
    def create_edges(tails, source="lab", paper="1"):
        return create_df(
            spark,
            EDGE_SCHEMA,
            [("a", tail, "CAUSES", source, [paper]) for tail in tails],
        )

    def summarize_lookup(*lookup_args):
        matches = run_lookup(spark, store.location, Lookup(*lookup_args)).collect()
        return " ".join(match.tail_name + match.evidence for match in sorted(matches))

    dump_name = CHEM_DISEASE.name
    nodes = create_df(
        spark, NODE_SCHEMA, [(name, name, "Chemical") for name in "abcdefgh"]
    )
    store = stored(
        spark,
        tmp_path,
        Graph(nodes, create_edges("ab").union(create_edges("c", dump_name))),
    )
    store.ends.build()
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        # Simulate a merge that fails after writing the index but before writing the edges.
        patch.setattr(
            store.ends,
            "add",
            lambda df, original_add=store.ends.add: len(original_add(df)),
        )
        store.add_edges(create_edges("dh"))
    store.add_edges(create_edges("d"))
    store.upsert_edges(create_edges("be", paper="2"))
    store.replace_edges(create_edges("f", dump_name), dump_name)

    assert summarize_lookup("a", "head") == "a1 b2 d1 e2 f1"
    assert summarize_lookup("a", "head", "CAUSES", dump_name) == "f1"
    assert summarize_lookup("e", "tail") == "e2" and summarize_lookup("c", "tail") == ""
    assert any("edge_index" in folder for folder in store.compact())
    assert [table.read().count() for table in store.ends.tables] == [5, 5]
    monkeypatch.setattr(edge_index, "MOST_KEYS", 0)
    assert summarize_lookup("b", "tail", None, "lab") == "b2"
