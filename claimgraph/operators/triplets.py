"""Convert dump rows and submitted records to triplets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    when,
)

from claimgraph.catalog import COLUMN_ROLES, SourceFrames, Source, get_source_name
from claimgraph.functions.text import fold, split_list, strip, clean_list
from claimgraph.model import CHEMICAL, DISEASE, NODE_TYPES, PHENOTYPE, PREDICATES
from claimgraph.operators.joins import union_all
from claimgraph.operators.ranking import keep_first_per_key
from claimgraph.scratch import materialize

# Sort orders that determine which dump row or feed record is kept during deduplication.
DUMP_ORDER = ("source_rank", "file_no", "line_no")
FEED_ORDER = ("record_id",)

# Deduplication key for claims within a source. Names must match exactly.
CLAIM_KEY = ("source_rank", "chemical", "predicate", "disease", "phenotype")
# Deduplication key for statements across sources. Names are compared case-insensitively.
STATEMENT_KEY = ("head_key", "predicate", "tail_key")


def _extract_source_claims(dump: DataFrame, source: Source) -> DataFrame:
    position_cols = [name for name in dump.columns if name not in source.columns]
    role_exprs = [
        f"{source.roles.get(role, 'CAST(NULL AS string)')} AS {role}"
        for role in COLUMN_ROLES
    ]
    with_predicate = dump.withColumn(
        "predicate", source.label_rules.predicate(source.label_column)
    )
    return with_predicate.selectExpr(
        f"{source.rank} AS source_rank", *position_cols, "predicate", *role_exprs
    )


def extract_claims(dumps: SourceFrames) -> DataFrame:
    """Union all dumps into a common schema: row position, predicate and one column per role."""
    return union_all(
        _extract_source_claims(dump, source) for source, dump in dumps.items()
    )


def has_required_names() -> Column:
    """Return whether a claim has a chemical and an outcome. Blank names count as present."""
    return expr(
        "chemical IS NOT NULL AND (disease IS NOT NULL OR phenotype IS NOT NULL)"
    )


def is_valid_claim() -> Column:
    """Return whether a claim's chemical and outcome differ, or null if either name is missing."""
    return fold("chemical") != fold(coalesce("disease", "phenotype"))


def claims_to_triplets(claims: DataFrame) -> DataFrame:
    """Populate the ten triplet fields. For the tail, a disease takes precedence over a phenotype."""
    has_disease = isnotnull("disease")
    return claims.withColumns(
        {
            "head": strip("chemical"),
            "head_id": col("chemical_id"),
            "head_type": lit(CHEMICAL),
            "tail": strip(coalesce("disease", "phenotype")),
            "tail_id": when(has_disease, col("disease_id")).otherwise(
                col("phenotype_id")
            ),
            "tail_type": when(has_disease, DISEASE).otherwise(PHENOTYPE),
            "source": get_source_name("source_rank"),
            "pubmed_ids": split_list("evidence"),
        }
    )


def extract_raw_triplets(dumps: SourceFrames) -> DataFrame:
    """Return one triplet per valid claim row, including duplicates."""
    return claims_to_triplets(extract_claims(dumps).filter(is_valid_claim()))


def _deduplicate_claims(dumps: SourceFrames, within: Sequence[str] = ()) -> DataFrame:
    return keep_first_per_key(
        extract_claims(dumps).filter(is_valid_claim()),
        [*within, *CLAIM_KEY],
        DUMP_ORDER,
    )


def source_triplets(dumps: SourceFrames) -> DataFrame:
    """Return triplets deduplicated within each source, keeping the first row of each claim."""
    return claims_to_triplets(_deduplicate_claims(dumps))


def materialize_source_triplets(
    dumps: SourceFrames, within: Sequence[str] = ()
) -> DataFrame:
    """Compute ``source_triplets`` eagerly, for jobs that read the result more than once.

    With ``within=["file_no"]``, each file is deduplicated separately.
    """
    return claims_to_triplets(materialize(_deduplicate_claims(dumps, within)))


def with_statement_key(triplets: DataFrame) -> DataFrame:
    """Add the lower-cased head and tail names as ``head_key`` and ``tail_key``."""
    return triplets.withColumns({"head_key": lower("head"), "tail_key": lower("tail")})


def unify(triplets: DataFrame, order_by: Sequence[str] = DUMP_ORDER) -> DataFrame:
    """Keep the first triplet per statement key, which excludes ids, types and sources.

    The first row of a statement is also the first of its claim, so passing ``extract_raw_triplets``
    gives the same result as ``source_triplets`` and saves a shuffle.
    """
    return keep_first_per_key(with_statement_key(triplets), STATEMENT_KEY, order_by)


def validate_triplets(records: DataFrame) -> DataFrame:
    """Normalize submitted triplets and add a ``verdict``: ``ok`` or the first validation error."""

    def is_null_or_not_in(column: str, allowed_values: Sequence[str]) -> Column:
        return isnull(column) | ~col(column).isin(*allowed_values)

    verdict = (
        when(isnull("head"), "no_head")
        .when(is_null_or_not_in("head_type", NODE_TYPES), "bad_head_type")
        .when(is_null_or_not_in("predicate", PREDICATES), "bad_predicate")
        .when(isnull("tail"), "no_tail")
        .when(is_null_or_not_in("tail_type", NODE_TYPES), "bad_tail_type")
        .when(isnull("source"), "no_source")
        .when(fold("head") == fold("tail"), "self_loop")
        .otherwise("ok")
    )
    return records.withColumns(
        {
            "verdict": verdict,
            "head": strip("head"),
            "tail": strip("tail"),
            "pubmed_ids": clean_list("pubmed_ids"),
        }
    )


def filter_valid_triplets(records: DataFrame) -> DataFrame:
    """Return the normalized triplets that pass ``validate_triplets``."""
    return validate_triplets(records).filter("verdict = 'ok'").drop("verdict")


def deduplicate_feed(records: DataFrame) -> DataFrame:
    """Deduplicate the feed by ``record_id``. Redelivered records are exact copies."""
    return keep_first_per_key(records, ["record_id"], FEED_ORDER)
