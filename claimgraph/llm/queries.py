"""Corpus operators with their production settings, each run on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, n_chars), ``benchmark`` (item_id, text),
``labels`` (doc_id, quality), ``pages`` (page_id, url, html) and, optionally, ``given_names`` (name,
gender). Tokenizer files are loaded from the directory in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import logging
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    floor,
    log2,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    split,
)

from claimgraph import files
from claimgraph.llm.collocations import mine_collocations
from claimgraph.llm.decontamination import find_contamination
from claimgraph.llm.documents import text_or_empty, count_covered_words, split_words
from claimgraph.llm.lines import remove_duplicate_lines
from claimgraph.llm.main_text import extract_main_text
from claimgraph.llm.packing import pack_pieces, tokenize_into_pieces
from claimgraph.llm.quality_classifier import fit_quality_model, score_quality
from claimgraph.llm.quality_rules import (
    BASE_METRICS,
    BASE_RULES,
    any_rule_rejects,
    assess_quality,
)
from claimgraph.llm.simhash import find_near_duplicate_groups
from claimgraph.llm.substrings import remove_repeated_spans
from claimgraph.llm.surrogates import replace_personal_data
from claimgraph.llm.token_counts import count_tokens
from claimgraph.llm.url_filter import apply_url_rules
from claimgraph.sources.tables import table_path

log = logging.getLogger(__name__)

SEQUENCE_TOKENS = 4096
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
BENCHMARK_WINDOW = 10
REPEAT_WINDOW = 35
QUALITY_THRESHOLD = 0.3
COLLOCATIONS_PER_LANGUAGE = 2000
MIN_DUPLICATE_LINE_LENGTH = 10
SURROGATE_KEY_SETTING = "spark.claimgraph.surrogates.secret"
URL_RULES = (
    {"host": "net", "path": "/", "verdict": "block"},
    {"host": "example.net", "path": "/en/", "verdict": "allow"},
    {"host": "example.com", "path": "/de/", "verdict": "block"},
    {"host": "org", "path": "/fr/", "verdict": "allow"},
)


def read_corpus_table(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def get_tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the secret key from the Spark config. Without one, anyone can recompute surrogates."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, "")
    if not key:
        log.warning(
            "%s is not set, so surrogates are not secret", SURROGATE_KEY_SETTING
        )
    return key


def read_custom_given_names(spark: SparkSession, folder: str) -> DataFrame | None:
    """Read the optional ``given_names`` table, or return None if it does not exist."""
    table_exists = files.exists(spark, table_path(folder, "given_names"))
    return read_corpus_table(spark, folder, "given_names") if table_exists else None


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit one sequence, each with a CRC-32 of its token ids."""
    pieces = tokenize_into_pieces(
        docs, get_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document piece a position in the packed training sequences."""
    pieces = build_training_pieces(read_corpus_table(spark, folder))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those over the token limit."""
    counts = count_tokens(
        read_corpus_table(spark, folder), get_tokenizer_path(COUNTING_TOKENIZER)
    )
    over_limit = col("n_tokens") > TOKEN_LIMIT
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    docs = read_corpus_table(spark, folder)
    groups = find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarize the matched items."""
    benchmark = read_corpus_table(spark, folder, "benchmark")
    contamination = find_contamination(
        read_corpus_table(spark, folder), benchmark, BENCHMARK_WINDOW
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics, whether it fails a base rule, and whether it passes all rules."""
    assessed = assess_quality(read_corpus_table(spark, folder))
    base_failed = any_rule_rejects(BASE_RULES, assessed).alias("base_failed")
    return assessed.select("doc_id", *BASE_METRICS, base_failed, "kept")


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words removed from each document by substring deduplication, and hash the rest."""
    docs = read_corpus_table(spark, folder).select("doc_id", "text")
    deduplicated = remove_repeated_spans(docs, REPEAT_WINDOW).select(
        "doc_id",
        split_words(text_or_empty()).alias("kept"),
        count_covered_words(col("removed_spans")).alias("n_removed"),
    )
    return deduplicated.select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a quality model trained with 20% of the ids held out.

    The recorded size is the only metadata feature, so the model cannot score on language or source
    names. A document with a null id is in neither split: it is scored, and ``held_out`` is null.
    """
    docs = read_corpus_table(spark, folder).withColumn(
        "size_class", floor(log2("n_chars"))
    )
    train_labels = read_corpus_table(spark, folder, "labels").filter(~_is_held_out())
    model = fit_quality_model(
        docs, train_labels.selectExpr("doc_id", "quality AS label"), ["size_class"]
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return score_quality(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def pseudonymised_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the personal data in each text with surrogates, and count the replaced mentions."""
    docs = read_corpus_table(spark, folder).select("doc_id", "text")
    given_names = read_custom_given_names(spark, folder)
    pseudonymised = replace_personal_data(
        docs, get_surrogate_key(spark), "replacements", given_names
    )
    return pseudonymised.selectExpr(
        "doc_id", "text", "bigint(size(replacements)) AS n_replaced"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each page and its length in characters."""
    extracted = extract_main_text(read_corpus_table(spark, folder, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the rule that matched."""
    pages = read_corpus_table(spark, folder, "pages").select("page_id", "url")
    return apply_url_rules(
        pages, spark.createDataFrame(pa.Table.from_pylist(URL_RULES))
    ).drop("url")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most strongly associated bigrams and trigrams per language, with their counts."""
    return mine_collocations(
        read_corpus_table(spark, folder), COLLOCATIONS_PER_LANGUAGE
    )


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's lines dropped as duplicates of earlier ones, and hash the remaining text."""
    docs = read_corpus_table(spark, folder).select("doc_id", "text")
    # Count before deduplicating, since a text with all lines removed looks like one empty line.
    docs = docs.withColumn("n_lines", size(split(text_or_empty(), "\n")).cast("long"))
    return remove_duplicate_lines(docs, MIN_DUPLICATE_LINE_LENGTH).select(
        "doc_id",
        "n_lines",
        size("dropped_lines").cast("long").alias("n_dropped"),
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )
