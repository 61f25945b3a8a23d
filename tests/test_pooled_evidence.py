"""Test paper aggregation for small and large statements, using synthetic dump rows."""

import pytest

from claimgraph.catalog import CHEM_DISEASE, EXPOSURE
from claimgraph.plans.evidence import statements
from claimgraph.plans.evidence.queries import pooled_evidence
from claimgraph.plans.sql import load_sql
from tests.support.metrics import measured_work
from tests.support.tables import assert_matches_sql, bag, write_tables


def write_dump_tables(folder, chem_disease, exposures=()):
    def build_rows(source, claims):
        columns = [source.roles[role] for role in ("chemical", "disease", "evidence")]
        return [dict(zip(columns, claim), line_no=n) for n, claim in enumerate(claims)]

    return write_tables(
        folder,
        chem_disease=build_rows(CHEM_DISEASE, chem_disease),
        exposure_events=build_rows(EXPOSURE, exposures),
        pheno_interactions=[],
    )


def test_does_not_shuffle_one_row_per_paper(spark, tmp_path):
    evidence_values = [
        "|".join(map(str, range(start, start + 20))) for start in (10, 20)
    ]
    folder = write_dump_tables(
        tmp_path,
        [(f"c{n}", "d", evidence) for evidence in evidence_values for n in range(500)],
    )
    with measured_work(spark) as metrics:
        actual = bag(
            pooled_evidence(spark, folder)[
                "n_rows", "n_papers", "n_papers_lost", "papers"
            ]
        )
    assert actual == {(2, 30, 10, "|".join(map(str, range(10, 40)))): 500}
    assert metrics.rows_shuffled < 3 * 500


def test_large_statement_deduplicates_papers_before_shuffle(spark, tmp_path):
    papers = [str(7919 * n * n) for n in range(200)]
    folder = write_dump_tables(
        tmp_path, [("c", "d", f"{a}|{b}") for a in papers for b in papers]
    )
    with measured_work(spark) as metrics:
        actual = bag(
            pooled_evidence(spark, folder)["n_rows", "n_papers_lost", "papers"]
        )
    assert actual == bag([(200 * 200, 199, "|".join(sorted(papers)))])
    assert metrics.bytes_shuffled < 20_000


@pytest.mark.parametrize(
    ("pooled_bytes", "broadcast_bytes"), [(1000, 2**20), (5, 2**20), (0, -1)]
)
def test_edge_case_rows_aggregate_identically_in_small_and_large_statements(
    spark, tmp_path, configure, monkeypatch, pooled_bytes, broadcast_bytes
):
    monkeypatch.setattr(statements, "_POOLED_BYTES", pooled_bytes, raising=False)
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    claims = [("Lead", "Gout", "9| 10 ||9"), *[(" LEAD", "gout", "10|é|　2 3")] * 2]
    claims += [("Zinc", "Gout", None), ("Zinc", "Gout", "7"), ("Tin", "Gout", "NA")]
    claims += [
        (" ", "Gout", " | "),
        (None, "Gout", "1"),
        ("Lead", None, "1"),
        ("a", "A", "1"),
    ]
    folder = write_dump_tables(tmp_path, claims, [("Iron", "Gout", "8")])
    pooled_df = pooled_evidence(spark, folder)
    expected = [
        ("lead", 3, 4, 2, "10|2 3|9|é"),
        ("zinc", 2, 1, 1, "7"),
        ("tin", 1, 0, 0, ""),
        ("", 1, 0, 0, ""),
        ("iron", 1, 1, 0, "8"),
    ]
    assert bag(
        pooled_df["head_key", "n_rows", "n_papers", "n_papers_lost", "papers"]
    ) == bag(expected)
    assert_matches_sql(pooled_df, load_sql("pooled_evidence"), folder)
