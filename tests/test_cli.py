"""End-to-end CLI tests, from file ingestion to lookups. The dump is synthetic."""

import gzip
import json

import pyarrow.parquet as pq
import pytest

from claimgraph.catalog import CHEM_DISEASE
from claimgraph.cli import main
from claimgraph.model import GRAPH_QUERY_SCHEMA
from tests.support.tables import create_arrow_table, bag


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main(list(map(str, args)))
        return capsys.readouterr().out

    return run_cli


def test_end_to_end_from_ingestion_to_lookup(spark, tmp_path, run):
    delivery_dir, raw_dir, store_dir, matches_dir = map(
        tmp_path.joinpath, ("delivery", "raw", "store", "found")
    )
    delivery_dir.mkdir()
    dump = b"# heading\nZinc,C1,,Alopecia,D1,therapeutic,,,,1|2\nZINC,C2,,alopecia,D1,therapeutic\n"
    (delivery_dir / f"{CHEM_DISEASE.name}.csv.gz").write_bytes(gzip.compress(dump))

    assert f"|{CHEM_DISEASE.name}.csv|landed |" in run("land", delivery_dir, raw_dir)
    assert json.loads(run("unify", raw_dir, tmp_path / "output")) == {
        "before": 2,
        "after": 1,
        "by_source": {CHEM_DISEASE.name: 1},
        "by_predicate": {"TREATS": 1},
    }
    run("load", raw_dir, store_dir)
    assert len(json.loads(run("compact", store_dir))) == 2
    assert "|3      |2      |" in run("summary", store_dir)
    assert "Alopecia" in run("query", "node_profiles", store_dir)
    name_by_id_sql = "SELECT name FROM nodes WHERE ontology_id = :id"
    assert "ZINC" in run(
        "sql", store_dir, name_by_id_sql, "--parameters", '{"id": "C2"}'
    )

    log_path = tmp_path / "log.parquet"
    count_query = "MATCH ()-[e]->() RETURN count(e) AS n"
    pq.write_table(
        create_arrow_table(GRAPH_QUERY_SCHEMA, [(7, count_query, None)]), log_path
    )
    assert "|log   |7       |ok " in run(
        "run-queries", store_dir, log_path, tmp_path / "results"
    )

    run("index-names", store_dir)
    run("index-edges", store_dir)
    run(
        "lookup",
        store_dir,
        "tail",
        "Alopec",
        "--predicate",
        "TREATS",
        "--save",
        matches_dir,
    )
    matches_df = spark.read.parquet(str(matches_dir)).select(
        "row_no", "head_name", "evidence"
    )
    assert bag(matches_df) == bag([(1, "ZINC", ""), (2, "Zinc", "1|2")])


def test_rejects_invalid_arguments(run):
    with pytest.raises(SystemExit):
        run("watch-dumps", "landing", "store")
