"""Tests for the triplet extraction rules and the outputs and counts of the triplet jobs."""

import csv
import json
from pathlib import Path

import pytest

from claimgraph.catalog import CHEM_DISEASE, EXPOSURE, PHENO, SOURCES
from claimgraph.model import TRIPLET_FIELDS
from claimgraph.operators.triplets import source_triplets, unify
from claimgraph.plans.sql import load_sql
from claimgraph.plans.triplets import jobs
from claimgraph.sources import exports
from claimgraph.sources.dumps import open_dumps, rejected_records
from claimgraph.sources.tables import read_table
from tests.support.tables import bag, run_sql, write_tables


def make_disease_row(line_no, chemical, disease, **overrides):
    return {
        "line_no": line_no,
        "chemicalname": chemical,
        "diseasename": disease,
        **overrides,
    }


def make_exposure_row(line_no, chemical, disease, phenotype, **overrides):
    names = {
        "exposurestressorname": chemical,
        "diseasename": disease,
        "phenotypename": phenotype,
    }
    return {
        "line_no": line_no,
        "diseaseid": "D",
        "phenotypeid": "P",
        **names,
        **overrides,
    }


def list_exported_files(spark, export_dir):
    path = exports.get_current_export_path(spark, str(export_dir)).removeprefix("file:")
    return sorted(Path(path).glob("part-*"))


def test_deduplication_keeps_first_row_within_then_across_sources(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        chem_disease=[
            make_disease_row(9, "Lead", "Gout", chemicalid="later", pubmedids="9"),
            make_disease_row(5, "Lead", "Gout", chemicalid="NA", pubmedids="5"),
            make_disease_row(7, "lead ", "Gout", chemicalid="other case"),
            make_disease_row(1, " Lead", "lead "),
            make_disease_row(2, "NULL", "Gout"),
            make_disease_row(3, " ", "Gout"),
        ],
        exposure_events=[
            make_exposure_row(
                1, "LEAD", "gout", None, outcomerelationship="association"
            )
        ],
    )
    triplets_df = source_triplets(open_dumps(spark, input_dir))
    columns = ["source", "line_no", "head", "head_id", "pubmed_ids"]
    unique_rows = [
        (CHEM_DISEASE.name, 5, "Lead", None, ["5"]),
        (CHEM_DISEASE.name, 3, "", None, []),
    ]
    duplicate_rows = [
        (CHEM_DISEASE.name, 7, "lead", "other case", []),
        (EXPOSURE.name, 1, "LEAD", None, []),
    ]
    assert bag(triplets_df.select(columns)) == bag(unique_rows + duplicate_rows)
    assert bag(unify(triplets_df.repartition(5)).select(columns)) == bag(unique_rows)


def test_exposure_outcome_falls_back_from_disease_to_phenotype(spark, tmp_path):
    rows = [
        make_exposure_row(1, "Lead", "Gout", "p1"),
        make_exposure_row(2, "Lead", "Gout", "p2"),
        make_exposure_row(3, "Lead", None, "p1"),
        make_exposure_row(4, "Lead", "n/a", "p1"),
        make_exposure_row(5, "Lead", " ", "p1"),
        make_exposure_row(6, "Lead", None, None),
        make_exposure_row(7, "Lead", "lead", "p1"),
    ]
    input_dir = write_tables(tmp_path, exposure_events=rows)
    result = jobs.extract_source(spark, EXPOSURE, input_dir, str(tmp_path / "out"))
    assert bag(result.rows.select("line_no", "tail", "tail_id", "tail_type")) == bag(
        [
            (1, "Gout", "D", "Disease"),
            (2, "Gout", "D", "Disease"),
            (3, "p1", None, "Phenotype"),
            (5, "", "D", "Disease"),
        ]
    )
    assert result.counts == {"loaded": 7, "cleaned": 5, "produced": 4}


def test_counts_are_reported_when_all_rows_are_filtered_out(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, pheno_interactions=[{"line_no": 1}, {"line_no": 2}]
    )
    counts = jobs.extract_source(spark, PHENO, input_dir, str(tmp_path / "out")).counts
    assert counts == {"loaded": 2, "cleaned": 0, "produced": 0}


def test_outputs_contain_same_triplets_and_are_overwritten_on_rerun(
    spark, odd, tmp_path, caplog
):
    result = jobs.unify_dumps(spark, odd, str(tmp_path))
    triplets = [row.asDict() for row in result.rows.select(*TRIPLET_FIELDS).collect()]

    json_files = list_exported_files(spark, tmp_path / "unified_json")
    json_records = [
        json.loads(line)
        for path in json_files
        for line in path.read_bytes().splitlines()
    ]
    assert {tuple(record) for record in json_records} == {TRIPLET_FIELDS}
    assert bag(json_records) == bag(triplets)

    csv_records = []
    for path in list_exported_files(spark, tmp_path / "unified_csv"):
        with path.open(encoding="utf-8", newline="") as file:
            header, *data_rows = csv.reader(file)
        assert tuple(header) == exports.CSV_FIELDS
        csv_records += data_rows
    flattened = [
        triplet | {"pubmed_ids": "|".join(triplet["pubmed_ids"])}
        for triplet in triplets
    ]
    assert bag(csv_records) == bag(
        [row[name] or "" for name in exports.CSV_FIELDS] for row in flattened
    )

    _, sql_counts = run_sql(f"FROM ({load_sql('unified_counts')}) ORDER BY place", odd)
    for dimension in ("source", "predicate"):
        expected = {
            label: n
            for row_dimension, label, n, _ in sql_counts
            if row_dimension == dimension
        }
        assert result.counts[f"by_{dimension}"] == expected
        assert list(result.counts[f"by_{dimension}"].values()) == list(
            expected.values()
        )
    assert result.counts["before"] == len(run_sql(load_sql("source_triplets"), odd)[1])
    assert result.counts["after"] == len(triplets)

    rerun = jobs.unify_dumps(spark, str(tmp_path / "nowhere"), str(tmp_path))
    assert all(f"no dump of {source.name}" in caplog.text for source in SOURCES)
    assert rerun.rows.columns == result.rows.columns and rerun.counts["after"] == 0
    assert jobs.open_triplets_table(spark, str(tmp_path)).read().isEmpty()
    assert exports.read_json(spark, str(tmp_path / "unified_json")).isEmpty()
    assert exports.read_csv_records(spark, str(tmp_path / "unified_csv")).isEmpty()


def test_get_current_export_path_raises_before_first_export(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        exports.get_current_export_path(spark, str(tmp_path))


def test_validation_writes_accepted_and_rejected_tables(spark, odd, tmp_path):
    counts = jobs.validate_feed(
        read_table(spark, odd, "triplet_feed"), str(tmp_path)
    ).counts
    verdicts = {
        row[0]: row[1] for row in run_sql(load_sql("validate_triplets"), odd)[1]
    }
    accepted_df = jobs.open_accepted_submissions(spark, str(tmp_path)).read()
    accepted_df = accepted_df.selectExpr("record_id", "'ok'")
    rejected_df = (
        jobs.open_rejected_submissions(spark, str(tmp_path))
        .read()
        .select("record_id", "verdict")
    )
    assert bag(accepted_df) + bag(rejected_df) == bag(verdicts.items())
    assert counts == {"accepted": accepted_df.count(), "skipped": rejected_df.count()}
    assert len(set(verdicts.values())) == 8


def test_ragged_records_are_rejected_only_when_too_long(spark, odd, tmp_path):
    ragged_df = jobs.report_ragged_records(
        read_table(spark, odd, "dump_records"), str(tmp_path)
    )
    rejected_df = (
        rejected_records(spark, str(tmp_path), "ragged")
        .read()
        .select("position", "reason")
    )
    assert bag(rejected_df) == bag(
        ragged_df.filter("problem = 'too_long'").select("record_no", "problem")
    )
    assert 0 < rejected_df.count() < ragged_df.count()


def test_tied_counts_are_ordered_by_first_occurrence(spark, tmp_path):
    rows = [
        make_disease_row(1, "a", "b"),
        make_disease_row(2, "c", "d", directevidence="therapeutic"),
    ]
    input_dir = write_tables(tmp_path / "tables", chem_disease=rows)
    counts = jobs.unify_dumps(spark, input_dir, str(tmp_path / "output")).counts
    assert list(counts["by_predicate"]) == ["ASSOCIATED_WITH", "TREATS"]


def test_exports_round_trip_through_import(spark, odd, tmp_path):
    unified_df = jobs.unify_dumps(spark, odd, str(tmp_path)).rows
    for file_format, fields in {
        "json": TRIPLET_FIELDS,
        "csv": exports.CSV_FIELDS,
    }.items():
        export_dir = str(tmp_path / f"unified_{file_format}")
        output_dir = str(tmp_path / file_format)
        imported_df = jobs.import_files(spark, [export_dir], output_dir).rows
        expected_df = (
            unified_df.replace("", None) if file_format == "csv" else unified_df
        )
        assert bag(imported_df.select(*fields)) == bag(expected_df.select(*fields))


def test_import_parses_pubmed_ids_from_array_string_or_number(spark, tmp_path):
    raw_ids = [["1|2", None, " 3"], "4| 5||4", 123456789012345678, None, '["6"]']
    lines = [
        json.dumps({"record_id": n, "pubmed_ids": value})
        for n, value in enumerate(raw_ids)
    ]
    # The last line is intentionally malformed.
    (tmp_path / "feed.jsonl").write_text("\n".join([*lines, "", '{"head": ']))
    imported_df = jobs.import_files(
        spark, [str(tmp_path / "feed.jsonl")], str(tmp_path / "output")
    ).rows
    expected = [
        ["1|2", "3"],
        ["4", "5", "4"],
        ["123456789012345678"],
        [],
        ['["6"]'],
        [],
    ]
    assert bag(imported_df.select("record_id", "pubmed_ids")) == bag(
        enumerate(expected)
    )


def test_malformed_records_are_rejected_with_source_file_and_raw_text(spark, tmp_path):
    valid_triplet = dict(
        head="a",
        head_type="Chemical",
        predicate="CAUSES",
        tail="b",
        tail_type="Disease",
    )
    line = json.dumps(valid_triplet | {"source": "lab"})
    # These records are intentionally malformed.
    malformed_lines = [
        '{"head": "a", "tail": ',
        f"{line} junk",
        line + line,
        f"[{line}]",
        "null",
        "oops",
    ]
    file_contents = {
        "a.ndjson": "\n".join([line, *malformed_lines, "{}", "\r"]).encode(),
        "b.CSV": b'head,tail\na,b,surplus\ncaf\xe9,b\n"open,b\n',
        "c.csv": b"a,b\n",
    }
    input_dir = tmp_path / "submitted"
    input_dir.mkdir()
    for file_name, content in file_contents.items():
        (input_dir / file_name).write_bytes(content)
    assert (
        jobs.import_files(spark, [str(input_dir)], str(tmp_path)).counts["accepted"]
        == 1
    )
    rejected_df = jobs.open_rejected_submissions(spark, str(tmp_path)).read()
    assert bag(
        rejected_df.selectExpr("substring_index(file, '/', -1)", "verdict", "raw_text")
    ) == bag(
        [
            *(("a.ndjson", "bad_json", text) for text in malformed_lines),
            ("a.ndjson", "no_head", None),
            ("b.CSV", "too_long", "a,b,surplus"),
            ("b.CSV", "bad_encoding", "caf\ufffd,b"),
            ("b.CSV", "unclosed_quote", '"open,b'),
            ("c.csv", "no_header", "a,b"),
        ]
    )

    (input_dir / "d.tsv").write_text("head\ttail\n")
    for input_path in (input_dir, input_dir / "d.tsv"):
        with pytest.raises(ValueError, match="d.tsv is named neither"):
            jobs.import_files(spark, [str(input_path)], str(tmp_path))
