"""Entry points that run the triplet jobs and audits on a folder of tables.

Jobs write to the application's scratch folder. For persistent output, call ``jobs`` directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimgraph.catalog import CHEM_DISEASE, EXPOSURE, PHENO, SOURCES, Source
from claimgraph.functions.text import join_list
from claimgraph.model import TRIPLET_FIELDS, TRIPLET_SCHEMA
from claimgraph.operators.triplets import extract_raw_triplets, unify
from claimgraph.plans.triplets import audits, jobs
from claimgraph.scratch import scratch_path
from claimgraph.sources import exports
from claimgraph.sources.dumps import open_dumps
from claimgraph.sources.tables import read_table


def flatten_triplets(
    triplets_df: DataFrame, position_col: str = "line_no"
) -> DataFrame:
    """Select a position column and the ten triplet fields, with ``pubmed_ids`` as a string."""
    return triplets_df.withColumn("pubmed_ids", join_list("pubmed_ids")).select(
        position_col, *TRIPLET_FIELDS
    )


def _run_source_etl(spark: SparkSession, folder: str, source: Source) -> DataFrame:
    result = jobs.extract_source(spark, source, folder, scratch_path(spark, "triplets"))
    return flatten_triplets(result.rows)


def chem_disease_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Extract chemical-disease triplets, deriving the predicate from the curator's label."""
    return _run_source_etl(spark, folder, CHEM_DISEASE)


def exposure_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Extract exposure triplets; the outcome is the disease, falling back to the phenotype."""
    return _run_source_etl(spark, folder, EXPOSURE)


def pheno_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Extract chemical-phenotype triplets, deriving the predicate from the first action."""
    return _run_source_etl(spark, folder, PHENO)


def unify_triplets(spark: SparkSession, folder: str) -> DataFrame:
    """Run the main batch job and return one triplet per statement across all dumps."""
    return flatten_triplets(
        jobs.unify_dumps(spark, folder, scratch_path(spark, "unify")).rows
    )


def unify_with_missing_source(spark: SparkSession, folder: str) -> DataFrame:
    """Return the output of the main batch job when the chemical-disease dump is missing."""
    locations = {
        **dict.fromkeys(SOURCES, folder),
        CHEM_DISEASE: scratch_path(spark, "awaited"),
    }
    return flatten_triplets(
        jobs.unify_dumps(spark, locations, scratch_path(spark, "unify")).rows
    )


def export_triplets_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the unified triplets as CSV and return the raw text of each written record."""
    output = scratch_path(spark, "csv")
    exports.write_csv(unify(extract_raw_triplets(open_dumps(spark, folder))), output)
    return exports.read_csv_records(spark, output)


def export_triplets_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export the valid submitted triplets as JSON Lines and read them back."""
    output = scratch_path(spark, "json")
    jobs.export_feed(read_table(spark, folder, "triplet_feed"), output)
    return exports.read_json(spark, output, f"record_id bigint, {TRIPLET_SCHEMA}")


def validate_triplets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each submitted triplet, normalized, with ``ok`` or its rejection reason."""
    feed_df = read_table(spark, folder, "triplet_feed")
    validated_df = jobs.validate_feed(feed_df, scratch_path(spark, "feed")).rows
    pubmed_ids = join_list("pubmed_ids").alias("pubmed_ids")
    return validated_df.select(
        "record_id", "verdict", "head", "predicate", "tail", "source", pubmed_ids
    )


def ragged_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw records with too many or too few fields, to help debug a bad delivery."""
    records_df = read_table(spark, folder, "dump_records")
    return jobs.report_ragged_records(records_df, scratch_path(spark, "ragged"))


def missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the null, missing-value token, blank, padded and plain values in each dump column."""
    return audits.profile_missing_values(
        {s: read_table(spark, folder, s.table) for s in SOURCES}
    )


def predicate_label_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """List the dumps' relation labels, showing which fall back to a source's default predicate."""
    return audits.compute_label_coverage(open_dumps(spark, folder))


def stage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows remaining per source after each stage of the main batch job."""
    return audits.count_rows_by_stage(open_dumps(spark, folder))


def row_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Map each dump row to its drop reason or to the unified triplet that represents it."""
    return audits.row_lineage(open_dumps(spark, folder)).drop(
        "file_no", "winner_file_no"
    )


def unified_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the unified triplets in total, by source and by predicate."""
    return audits.unified_counts(open_dumps(spark, folder))


def preview_triplets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first three triplets and the total triplet count for each source."""
    return audits.preview_sources(open_dumps(spark, folder))
