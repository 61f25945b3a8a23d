"""Evidence reports over all dump rows, including those that statement deduplication drops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode_outer,
    expr,
    getbit,
    lit,
    min_by,
    octet_length,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from claimgraph.catalog import EXPOSURE, SOURCES, SourceFrames
from claimgraph.functions.predicates import ACTION_VERBS, CURATOR_LABELS
from claimgraph.functions.text import (
    parse_decimal,
    join_list,
    collect_sorted_list,
    split_list,
    parse_integer,
)
from claimgraph.operators.joins import skew_join
from claimgraph.operators.ranking import top_k_per_group
from claimgraph.operators.triplets import (
    DUMP_ORDER,
    STATEMENT_KEY,
    extract_raw_triplets,
    with_statement_key,
)
from claimgraph.scratch import materialize
from claimgraph.session import default_setting

_SOURCE_BITMASK_SQL = "bit_or(shiftleft(1, source_rank))"
# Maximum evidence bytes per statement, including duplicates, to shuffle to one task unexploded.
_POOLED_BYTES = 2**18
_OBJECT_HASH_AGG_CONF = "spark.sql.execution.useObjectHashAggregateExec"


def _collect_distinct_values(
    df: DataFrame, array_col: Column | str, name: str
) -> DataFrame:
    """Collect an array column's distinct values per statement, as a sorted string and a count.

    Values are deduplicated first, so the rows of a skewed statement are partitioned by value.
    """
    distinct_values = df.select(
        *STATEMENT_KEY, explode_outer(array_col).alias("value")
    ).distinct()
    return distinct_values.groupBy(*STATEMENT_KEY).agg(
        count("value").alias(f"n_{name}"), collect_sorted_list("value").alias(name)
    )


def aggregate_statement_papers(dumps: SourceFrames) -> DataFrame:
    """Collect the papers across each statement's rows and count those missing from its first row.

    Exploding to one row per paper would repeat the statement's names, so evidence strings are
    shuffled whole in the same aggregation as the totals. Only statements whose evidence exceeds
    ``_POOLED_BYTES`` are exploded, along with any whose key hash collides with theirs.
    """
    triplets = with_statement_key(extract_raw_triplets(dumps)).withColumn(
        "hash", F.hash(*STATEMENT_KEY)
    )
    is_large = (F.sum(octet_length("evidence")) > _POOLED_BYTES).alias("is_large")
    large_hashes = materialize(
        triplets.groupBy("hash").agg(is_large).filter("is_large").hint("rebalance")
    )
    flagged = skew_join(triplets, large_hashes, ["hash"], "left")
    totals = flagged.groupBy(*STATEMENT_KEY).agg(
        count("*").alias("n_rows"),
        expr(f"bit_count({_SOURCE_BITMASK_SQL}) AS n_sources"),
        min_by("evidence", struct(*DUMP_ORDER)).alias("kept"),
        expr("collect_set(evidence) FILTER (WHERE is_large IS NULL) AS cells"),
    )
    large_statement_papers = _collect_distinct_values(
        flagged.filter("is_large"), "pubmed_ids", "papers"
    )
    statement_papers = (
        totals.join(large_statement_papers.hint("merge"), list(STATEMENT_KEY), "left")
        .withColumn("pool", sort_array(array_distinct(split_list(join_list("cells")))))
        .withColumn("n_papers", coalesce("n_papers", size("pool")))
        .withColumn("papers", coalesce("papers", join_list("pool")))
    )
    n_papers_lost = col("n_papers") - size(array_distinct(split_list("kept")))
    count_cols = [
        "n_rows",
        "n_sources",
        "n_papers",
        n_papers_lost.alias("n_papers_lost"),
    ]
    # With this many groups, object hash aggregation would fall back to a sort that stores each
    # row's names twice.
    with default_setting(triplets.sparkSession, _OBJECT_HASH_AGG_CONF, "false"):
        return materialize(
            statement_papers.select(*STATEMENT_KEY, *count_cols, "papers")
        )


def compute_source_overlap(dumps: SourceFrames) -> DataFrame:
    """Count the statements and chemical-outcome pairs for each combination of sources."""
    grains_sql = "stack(2, 'statement', predicate, 'pair', NULL) AS (grain, predicate)"
    source_names = (
        when(getbit("bits", lit(source.rank)) == 1, source.name)
        for source in sorted(SOURCES, key=lambda source: source.name)
    )
    return (
        with_statement_key(extract_raw_triplets(dumps))
        .selectExpr("head_key", "tail_key", "source_rank", grains_sql)
        .groupBy("grain", *STATEMENT_KEY)
        .agg(expr(f"{_SOURCE_BITMASK_SQL} AS bits"))
        .groupBy("grain", "bits")
        .agg(count("*").alias("n_items"))
        .select("grain", concat_ws("|", *source_names).alias("sources"), "n_items")
    )


def rank_inferred_links(chem_disease: DataFrame, k: int = 10) -> DataFrame:
    """Return each chemical's top ``k`` uncurated diseases by inference score, then gene count."""
    is_curated = CURATOR_LABELS.named_predicate(
        CURATOR_LABELS.label("directevidence")
    ).isNotNull()
    inferred_pairs = (
        chem_disease.dropna(subset=["chemicalid", "diseaseid"])
        .groupBy("chemicalid", "diseaseid")
        .agg(
            bool_or(is_curated).alias("curated"),
            F.max(parse_decimal("inferencescore")).alias("best_score"),
            count_distinct("inferencegenesymbol").alias("n_genes"),
        )
        .filter("NOT curated AND best_score IS NOT NULL")
    )
    order_by = [desc("best_score"), desc("n_genes"), "diseaseid"]
    top_links = top_k_per_group(inferred_pairs, ["chemicalid"], order_by, k)
    return top_links.selectExpr(
        "chemicalid", "int(place)", "diseaseid", "best_score", "n_genes"
    )


def aggregate_study_context(exposures: DataFrame) -> DataFrame:
    """Aggregate each exposure statement's paper count, countries, years and largest study size."""
    study_cols = {
        "places": split_list("studycountries"),
        "began": parse_integer("enrollmentstartyear"),
        "ended": parse_integer("enrollmentendyear"),
        "people": parse_integer("numberofreceptors"),
    }
    triplets = with_statement_key(
        extract_raw_triplets({EXPOSURE: exposures.withColumns(study_cols)})
    )
    totals = triplets.groupBy(*STATEMENT_KEY).agg(
        count("*").alias("n_rows"),
        F.min("began").alias("first_year"),
        F.max("ended").alias("last_year"),
        F.max("people").alias("largest_study"),
    )
    for distinct_values in (
        _collect_distinct_values(triplets, "pubmed_ids", "papers"),
        _collect_distinct_values(triplets, "places", "countries"),
    ):
        totals = totals.join(distinct_values, list(STATEMENT_KEY))
    stat_cols = ["first_year", "last_year", "largest_study"]
    return totals.select(*STATEMENT_KEY, "n_rows", "n_papers", "countries", *stat_cols)


def compute_action_agreement(interactions: DataFrame) -> DataFrame:
    """Count rows per chemical and phenotype that report an increase, decrease, both or neither."""
    action_predicates = transform(
        split_list("interactionactions"), ACTION_VERBS.predicate
    )
    return (
        interactions.dropna(subset=["chemicalid", "phenotypeid"])
        .withColumn("actions", action_predicates)
        .selectExpr(
            "*",
            "array_contains(actions, 'INCREASES') AS up",
            "array_contains(actions, 'DECREASES') AS down",
        )
        .groupBy("chemicalid", "phenotypeid")
        .agg(
            expr("count_if(up AND NOT down) AS n_up"),
            expr("count_if(down AND NOT up) AS n_down"),
            expr("count_if(up AND down) AS n_mixed"),
            expr("count_if(NOT up AND NOT down) AS n_other"),
            count_distinct("organismid").alias("n_organisms"),
        )
    )
