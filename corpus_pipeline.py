"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --py-files claimgraph.zip --conf spark.claimgraph.surrogates.secret=<key>
        corpus_pipeline.py <tables> <output>

The ``<tables>`` directory must contain ``documents.parquet`` and ``benchmark.parquet``. Each stage
reads the full output of the previous one, materialized as Parquet in the shared checkpoint
directory. All stages except the last preserve the input columns, whatever their names, and all
accept empty input. Texts are never truncated, and ids may be null or duplicated.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from claimgraph.llm import queries
from claimgraph.llm.decontamination import drop_contaminated
from claimgraph.llm.documents import text_or_empty
from claimgraph.llm.packing import pack_pieces
from claimgraph.llm.quality_rules import keep_passing
from claimgraph.llm.simhash import drop_near_duplicates
from claimgraph.llm.surrogates import replace_personal_data
from claimgraph.scratch import materialize, release
from claimgraph.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    Exact duplicates are either all kept or all dropped.
    """
    return keep_passing(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster of near-duplicates.

    Null and empty texts form a single cluster.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with the benchmark. Null and empty texts are kept."""
    benchmark = queries.read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, queries.BENCHMARK_WINDOW)


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates. No rows are dropped, and null texts remain null.

    If there is an integer ``n_chars`` column, it is adjusted by the change in text length.
    """
    key = queries.get_surrogate_key(spark)
    given_names = queries.read_custom_given_names(spark, sf_dir)
    replace_pii = partial(replace_personal_data, key=key, given_names=given_names)
    if dict(docs.dtypes).get("n_chars") not in ("int", "bigint"):
        return replace_pii(docs)
    n_chars = col("n_chars")
    text_length = length(text_or_empty())
    pseudonymised_df = replace_pii(docs.withColumn("n_chars", n_chars - text_length))
    return pseudonymised_df.withColumn("n_chars", n_chars + text_length)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return chunks of each document's token ids with their positions in the packed sequences.

    Null text is treated as empty.
    """
    packed = pack_pieces(queries.build_training_pieces(docs), queries.SEQUENCE_TOKENS)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_surrogates", pseudonymise),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed chunks."""
    docs = queries.read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        previous = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = SparkSession.getActiveSession() or build_session()
    if not spark.conf.get(queries.SURROGATE_KEY_SETTING, ""):
        parser.error(
            f"set {queries.SURROGATE_KEY_SETTING}, or anybody can reverse the surrogates"
        )
    run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
