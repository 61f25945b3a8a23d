"""Data quality reports for the dumps and row-level audits of the main batch job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    octet_length,
    row_number,
    struct,
    when,
)

from claimgraph.catalog import (
    EXPOSURE,
    SOURCES,
    SourceFrames,
    Source,
    get_source_attribute,
    get_source_name,
)
from claimgraph.functions.cells import count_fields, is_data_record
from claimgraph.functions.text import MISSING_TOKENS_SQL, strip
from claimgraph.operators.joins import skew_join, union_all
from claimgraph.operators.ranking import keep_first_per_key, top_k_per_group
from claimgraph.operators.triplets import (
    CLAIM_KEY,
    DUMP_ORDER,
    STATEMENT_KEY,
    claims_to_triplets,
    extract_claims,
    has_required_names,
    is_valid_claim,
    extract_raw_triplets,
    source_triplets,
    unify,
    with_statement_key,
)
from claimgraph.scratch import materialize

_CELL_CLASSES = ("n_null", "n_token", "n_blank", "n_padded", "n_plain")


def is_kept_after_cleaning() -> Column:
    """Return whether a claim's first row passes cleaning; requires the ``sound`` validity column.

    An exposure row has no single outcome until it is converted to a triplet, so its self-loops are
    only filtered out at that stage.
    """
    return col("sound") | (has_required_names() & (col("source_rank") == EXPOSURE.rank))


def find_ragged_records(records: DataFrame) -> DataFrame:
    """Return unparsed records whose ``raw_text`` has too many or too few fields for their source."""
    source = col("source")
    text = col("raw_text")
    n_cells = col("n_cells")
    problem = when(
        n_cells > get_source_attribute(source, "max_cells"), "too_long"
    ).when(n_cells < get_source_attribute(source, "min_cells"), "too_short")
    return (
        records.filter(is_data_record(text))
        .withColumn("n_cells", count_fields(text))
        .select(
            "record_no",
            "source",
            "file_no",
            "n_cells",
            problem.alias("problem"),
            "raw_text",
        )
        .filter("problem IS NOT NULL")
    )


def profile_missing_values(tables: SourceFrames) -> DataFrame:
    """Count null, missing-value token, blank, whitespace-padded and plain cells per raw column."""
    cell = col("cell")
    cell_class = (
        when(cell.isNull(), 0)
        .when(expr(f"cell IN ({MISSING_TOKENS_SQL})"), 1)
        .when(col("kept") == 0, 2)
        .when(col("kept") < octet_length(cell), 3)
        .otherwise(4)
    )
    count_exprs = [
        expr(f"count_if(class = {i}) AS {name}") for i, name in enumerate(_CELL_CLASSES)
    ]

    def profile_table(source: Source, table: DataFrame) -> DataFrame:
        cells = (
            table.selectExpr(
                f"posexplode(array({', '.join(source.columns)})) AS (id, cell)"
            )
            .withColumn("kept", octet_length(strip(cell)))
            .select("id", cell_class.alias("class"))
        )
        all_column_ids = table.sparkSession.range(0, source.max_cells, numPartitions=1)
        counts = union_all([cells, all_column_ids]).groupBy("id").agg(*count_exprs)
        return counts.selectExpr(
            f"'{source.table}' AS table_name",
            f"split('{' '.join(source.columns)}', ' ')[CAST(id AS int)] AS column_name",
            f"{' + '.join(_CELL_CLASSES)} AS n_rows",
            *_CELL_CLASSES,
        )

    return union_all(profile_table(source, table) for source, table in tables.items())


def compute_label_coverage(dumps: SourceFrames) -> DataFrame:
    """Return each relation label's row count, mapped predicate and whether it has an explicit rule."""

    def compute_source_coverage(source: Source, dump: DataFrame) -> DataFrame:
        rules = source.label_rules
        mapped_predicate = rules.named_predicate(col("label"))
        label_counts = dump.groupBy(
            rules.label(source.label_column).alias("label")
        ).count()
        return label_counts.select(
            lit(source.name).alias("source"),
            "label",
            coalesce(mapped_predicate, lit(rules.default)).alias("predicate"),
            mapped_predicate.isNotNull().alias("recognised"),
            col("count").alias("n_rows"),
        )

    return union_all(
        compute_source_coverage(source, dump) for source, dump in dumps.items()
    )


def count_rows_by_stage(dumps: SourceFrames) -> DataFrame:
    """Count the rows remaining after each stage of the main batch job, per source and in ``total``."""
    claims = extract_claims(dumps)
    cleaning_counts = (
        claims.groupBy(*CLAIM_KEY)
        .count()
        .withColumn("sound", is_valid_claim())
        .select(
            "source_rank",
            col("count").alias("n_loaded"),
            when(has_required_names(), col("count")).alias("n_named"),
            when(is_kept_after_cleaning(), 1).alias("n_cleaned"),
            when(col("sound"), 1).alias("n_produced"),
        )
    )
    unify_counts = (
        with_statement_key(claims_to_triplets(claims))
        .groupBy(*STATEMENT_KEY)
        .agg(F.min("source_rank").alias("source_rank"))
        .selectExpr("source_rank", "CAST(head_key != tail_key AS int) AS n_unified")
    )
    all_sources = claims.sparkSession.range(0, len(SOURCES), numPartitions=1)
    stages = ("n_loaded", "n_named", "n_cleaned", "n_produced", "n_unified")
    return (
        union_all(
            [
                cleaning_counts,
                unify_counts,
                all_sources.selectExpr("CAST(id AS int) AS source_rank"),
            ]
        )
        .rollup("source_rank")
        .agg(*(expr(f"coalesce(sum({stage}), 0) AS {stage}") for stage in stages))
        .select(
            coalesce(get_source_name("source_rank"), lit("total")).alias("source"),
            *stages,
            expr("n_produced - n_unified AS n_removed"),
        )
    )


def row_lineage(dumps: SourceFrames) -> DataFrame:
    """Return each row's status (``fate``) and the position of the unified triplet it maps to."""
    claim_key = struct(*CLAIM_KEY).alias("claim")
    position = struct(*DUMP_ORDER)
    triplets = with_statement_key(source_triplets(dumps))
    first_occurrences = materialize(
        triplets.select(*STATEMENT_KEY, claim_key, position.alias("first"))
    )
    canonical_rows = keep_first_per_key(first_occurrences, STATEMENT_KEY, ["first"])
    canonical_rows = canonical_rows.selectExpr(*STATEMENT_KEY, "first AS winner")
    claim_lineage = skew_join(first_occurrences, canonical_rows, STATEMENT_KEY).drop(
        *STATEMENT_KEY
    )

    claims = extract_claims(dumps).select(
        claim_key, position.alias("at"), has_required_names().alias("named")
    )
    status_sql = """CASE WHEN NOT named THEN 'missing_name'
                   WHEN first IS NULL THEN 'self_loop'
                   WHEN at != first THEN 'source_duplicate'
                   WHEN at != winner THEN 'unify_duplicate'
                   ELSE 'kept' END AS fate"""
    return skew_join(claims, claim_lineage, ["claim"], "left").select(
        get_source_name("at.source_rank").alias("source"),
        "at.file_no",
        "at.line_no",
        expr(status_sql),
        get_source_name("winner.source_rank").alias("winner_source"),
        col("winner.file_no").alias("winner_file_no"),
        col("winner.line_no").alias("winner_line_no"),
    )


def unified_counts(dumps: SourceFrames) -> DataFrame:
    """Count unified triplets in total, by source and by predicate, ranking ties by first occurrence."""
    partial_counts = (
        unify(extract_raw_triplets(dumps))
        .groupBy("source_rank", "file_no", "predicate")
        .agg(count("*").alias("n"), F.min("line_no").alias("line_no"))
        .withColumns(
            {"source": get_source_name("source_rank"), "at": struct(*DUMP_ORDER)}
        )
    )
    unpivot_sql = "stack(3, 'total', 'all', 'source', source, 'predicate', predicate)"
    zero_total = partial_counts.sparkSession.sql(
        "SELECT 'total' AS dimension, 'all' AS label, 0L AS n"
    )
    rank_window = Window.partitionBy("dimension").orderBy(desc("n_triplets"), "at")
    return (
        union_all(
            [
                partial_counts.selectExpr(
                    f"{unpivot_sql} AS (dimension, label)", "n", "at"
                ),
                zero_total,
            ]
        )
        .groupBy("dimension", "label")
        .agg(F.sum("n").alias("n_triplets"), F.min("at").alias("at"))
        .select(
            "dimension",
            "label",
            "n_triplets",
            row_number().over(rank_window).alias("place"),
        )
    )


def preview_sources(dumps: SourceFrames, num_rows: int = 3) -> DataFrame:
    """Return the first ``num_rows`` triplets of each source, with its total triplet count."""
    triplets = source_triplets(dumps)
    totals = triplets.groupBy("source_rank").agg(count("line_no").alias("n_triplets"))
    first_rows = top_k_per_group(
        triplets, ["source_rank"], DUMP_ORDER, num_rows, "row_no"
    )
    return first_rows.join(totals, "source_rank").selectExpr(
        "source", "int(row_no)", "head", "predicate", "tail", "tail_type", "n_triplets"
    )
