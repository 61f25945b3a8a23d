"""Batch jobs that transform source dumps and submitted records into persisted triplets."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct

from claimgraph.catalog import Source, get_source_attribute
from claimgraph.model import FEED_SCHEMA, TRIPLET_FIELDS, TRIPLET_SCHEMA
from claimgraph.operators.joins import union_all
from claimgraph.operators.ranking import keep_first_per_key
from claimgraph.operators.tally import StageCounters
from claimgraph.operators.triplets import (
    CLAIM_KEY,
    DUMP_ORDER,
    claims_to_triplets,
    extract_claims,
    deduplicate_feed,
    has_required_names,
    is_valid_claim,
    source_triplets,
    unify,
    filter_valid_triplets,
    validate_triplets,
)
from claimgraph.plans.triplets.audits import is_kept_after_cleaning, find_ragged_records
from claimgraph.scratch import materialize, materialize_measured, temporary_tables
from claimgraph.sources import exports
from claimgraph.sources.dumps import Locations, open_dumps, rejected_records
from claimgraph.sources.ledger import Ledger
from claimgraph.sources.submissions import read_submissions

log = logging.getLogger(__name__)


class JobResult(NamedTuple):
    """A job's output, read back from storage, and its row count metrics."""

    rows: DataFrame
    counts: dict


def open_triplets_table(
    spark: SparkSession, output: str, name: str = "unified"
) -> Ledger:
    """Open a Parquet table under ``output`` of triplets with their dump file and line numbers."""
    return Ledger(
        spark, f"{output}/{name}", f"file_no bigint, line_no bigint, {TRIPLET_SCHEMA}"
    )


def open_accepted_submissions(spark: SparkSession, output: str) -> Ledger:
    """Open the table under ``output`` of submitted triplets that passed validation."""
    return Ledger(spark, f"{output}/accepted_triplets", FEED_SCHEMA)


def open_rejected_submissions(spark: SparkSession, output: str) -> Ledger:
    """Open the table under ``output`` of submitted triplets that failed validation.

    Each row has a ``verdict``. Imported rows also have their source ``file`` and, if they could
    not be parsed, their ``raw_text``.
    """
    schema = f"verdict string, {FEED_SCHEMA}, file string, raw_text string"
    return Ledger(spark, f"{output}/rejected_triplets", schema, ["record_id"])


@temporary_tables()
def extract_source(
    spark: SparkSession, source: Source, folder: str, output: str
) -> JobResult:
    """Clean one dump and write its triplets under ``output``, to a table named after the source.

    The counts are ``loaded`` (input rows), ``cleaned`` (rows remaining after cleaning) and
    ``produced`` (output triplets).
    """
    counters = StageCounters()
    dumps = open_dumps(
        spark, {source: folder}, rejected_records(spark, output, source.name)
    )
    claims_df = counters.count(extract_claims(dumps), loaded=True)
    deduped_df = keep_first_per_key(
        claims_df.filter(has_required_names()), CLAIM_KEY, DUMP_ORDER
    )
    deduped_df = deduped_df.withColumn("sound", is_valid_claim())
    deduped_df = counters.count(
        deduped_df, cleaned=is_kept_after_cleaning(), produced=col("sound")
    )
    saved_df = open_triplets_table(spark, output, source.name).replace(
        claims_to_triplets(deduped_df.filter("sound"))
    )
    counts = counters.result()
    log.info("%s: %s", source.name, counts)
    return JobResult(saved_df, counts)


@temporary_tables()
def unify_dumps(spark: SparkSession, locations: Locations, output: str) -> JobResult:
    """Run the main batch job: clean all dumps and write the first triplet of each statement.

    Writes ``unified`` (Parquet), ``unified_json``, ``unified_csv`` and, for CSV input,
    ``rejected_records`` under ``output``. A rerun overwrites all of them. The counts are the
    triplets ``before`` and ``after`` deduplication, with the latter broken down ``by_source`` and
    ``by_predicate``. Breakdowns are sorted by descending count, then by first occurrence.
    """
    counters = StageCounters()
    dumps = open_dumps(spark, locations, rejected_records(spark, output))
    triplets_df = counters.count(source_triplets(dumps), before=True)
    saved_df = open_triplets_table(spark, output).replace(unify(triplets_df))
    exports.write_json(saved_df.drop("file_no", "line_no"), f"{output}/unified_json")
    exports.write_csv(saved_df, f"{output}/unified_csv")

    first_seen = F.min(
        struct(get_source_attribute(col("source"), "rank"), "file_no", "line_no")
    )
    file_counts_df = saved_df.groupBy("source", "predicate", "file_no").agg(
        count("*").alias("n"), F.min("line_no").alias("line_no")
    )
    group_counts_df = file_counts_df.groupBy("source", "predicate").agg(
        first_seen.alias("first"), F.sum("n").alias("n")
    )
    by_source, by_predicate = Counter(), Counter()
    for row in sorted(group_counts_df.collect(), key=lambda row: row.first):
        by_source[row.source] += row.n
        by_predicate[row.predicate] += row.n
    counts = {
        **counters.result(),
        "after": by_source.total(),
        "by_source": dict(by_source.most_common()),
        "by_predicate": dict(by_predicate.most_common()),
    }
    log.info("unified triplets: %s", counts)
    return JobResult(saved_df, counts)


@temporary_tables()
def validate_feed(feed: DataFrame, output: str) -> JobResult:
    """Deduplicate and validate submitted triplets, writing them to accepted and rejected tables.

    The result contains the rows of both tables, with their ``verdict``.
    """
    return _write_by_verdict(validate_triplets(deduplicate_feed(feed)), output)


def _write_by_verdict(validated_df: DataFrame, output: str) -> JobResult:
    spark = validated_df.sparkSession
    is_valid = col("verdict") == "ok"
    staged_df, counts = materialize_measured(
        validated_df, accepted=count_if(is_valid), skipped=count_if(~is_valid)
    )
    accepted_df = open_accepted_submissions(spark, output).replace(
        staged_df.filter(is_valid)
    )
    rejected_df = open_rejected_submissions(spark, output).replace(
        staged_df.filter(~is_valid)
    )
    log.info("submitted triplets: %s", counts)
    return JobResult(
        union_all([rejected_df, accepted_df.withColumn("verdict", lit("ok"))]), counts
    )


@temporary_tables()
def import_files(
    spark: SparkSession, locations: Sequence[str], output: str
) -> JobResult:
    """Like ``validate_feed``, but read CSV or JSON Lines files, such as this library's exports.

    The ``verdict`` of an unparsable record is the ``fault`` reported by ``read_submissions``.
    """
    validated_df = validate_triplets(
        keep_first_per_key(read_submissions(spark, locations), ["record_id"], ["file"])
    )
    return _write_by_verdict(
        validated_df.withColumn("verdict", coalesce("fault", "verdict")), output
    )


def export_feed(feed: DataFrame, output: str) -> str:
    """Export the deduplicated, valid submitted triplets as JSON Lines and return the path."""
    valid_df = filter_valid_triplets(deduplicate_feed(feed))
    return exports.write_json(valid_df.select("record_id", *TRIPLET_FIELDS), output)


def report_ragged_records(records_df: DataFrame, output: str) -> DataFrame:
    """Return raw records with the wrong field count; write overlong ones to the rejects table."""
    ragged_df = materialize(find_ragged_records(records_df))
    too_long_df = ragged_df.filter("problem = 'too_long'")
    rejected_records(records_df.sparkSession, output, "ragged").replace(
        too_long_df.withColumnsRenamed({"record_no": "position", "problem": "reason"})
    )
    return ragged_df
