"""Entry points that run the evidence reports on a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimgraph.catalog import CHEM_DISEASE, EXPOSURE, PHENO
from claimgraph.plans.evidence import papers, statements
from claimgraph.sources.dumps import open_dumps, require_dump
from claimgraph.sources.store import open_edges


def pooled_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """List each unified statement's papers and count those lost to keep-first deduplication."""
    return statements.aggregate_statement_papers(open_dumps(spark, folder))


def source_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the overlap between sources to show what each one contributes."""
    return statements.compute_source_overlap(open_dumps(spark, folder))


def inferred_link_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return each chemical's top ten inferred disease links that have no curated evidence."""
    return statements.rank_inferred_links(require_dump(spark, folder, CHEM_DISEASE))


def exposure_study_context(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the study metadata of each exposure statement, which its triplet omits."""
    return statements.aggregate_study_context(require_dump(spark, folder, EXPOSURE))


def pheno_action_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure agreement on effect direction per chemical-phenotype pair, using all actions."""
    return statements.compute_action_agreement(require_dump(spark, folder, PHENO))


def paper_index(spark: SparkSession, folder: str) -> DataFrame:
    """Report, for each paper, how much of the graph cites it and how many edges cite only it."""
    return papers.build_paper_index(open_edges(spark, folder))


def conflicting_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Return the chemical-outcome pairs with opposing claims, with paper counts for each side."""
    return papers.find_conflicting_claims(open_edges(spark, folder))
