"""Extract the search term from a free-text question, using completed forms as labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    struct,
    when,
)

from claimgraph.functions.text import fold, strip
from claimgraph.operators.joins import probe_join
from claimgraph.plans.learning.question_intent import (
    ANY_PREDICATE,
    has_valid_intent,
    is_held_out,
    predict_intents,
)
from claimgraph.scratch import materialize

_DELIMITER_PATTERN = r"[\s,.:;!?]+"


def _tokenize(text: Column | str) -> Column:
    """Split text losslessly into words, runs of delimiters and other single characters."""
    return regexp_extract_all(
        text, lit(rf"(?s)[\p{{L}}\p{{N}}\p{{M}}]+|{_DELIMITER_PATTERN}|."), 0
    )


def _learn_stop_words(train_df: DataFrame) -> DataFrame:
    """Return each ``word`` that occurs outside search terms at least two more times than inside."""
    segments = (
        train_df.select(fold("question").alias("text"), fold("term").alias("term"))
        .filter("contains(text, term)")
        .selectExpr("stack(2, replace(text, term, ' '), 1, term, -1) AS (part, vote)")
    )
    votes_by_word = segments.withColumn("word", explode(_tokenize("part"))).groupBy(
        "word"
    )
    return materialize(
        votes_by_word.agg(F.sum("vote").alias("n")).filter("n > 1").select("word")
    )


def _extract_terms(questions: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Extract each question's term by trimming leading and trailing stop words and delimiters."""
    tokenized = questions.select(
        "question_id", _tokenize(fold("question")).alias("tokens")
    )
    words = tokenized.select(
        "question_id", posexplode("tokens").alias("position", "word")
    )
    words = words.filter(~col("word").rlike(_DELIMITER_PATTERN))
    term_spans = (
        probe_join(words, stop_words, ["word"], "left_anti")
        .groupBy("question_id")
        .agg(F.min("position").alias("first"), F.max("position").alias("last"))
    )
    term = strip(expr("array_join(slice(tokens, first + 1, last - first + 1), '')"))
    return tokenized.join(term_spans, "question_id", "left").select(
        "question_id", nullif(term, lit("")).alias("predicted_term")
    )


def predict_lookups(questions: DataFrame) -> DataFrame:
    """Predict every question's form fields from its text alone, without an external model.

    The term is the text that remains after trimming learned stop words from both ends.
    Questions with a complete form are ``labelled``, and ``recovered`` if all predictions match it.
    """
    is_labelled = has_valid_intent() & coalesce(fold("term") != "", lit(False))
    terms = _extract_terms(
        questions, _learn_stop_words(questions.filter(is_labelled & ~is_held_out()))
    )
    form_fields = struct(
        fold("term"), "direction", coalesce("predicate", lit(ANY_PREDICATE))
    )
    prediction_cols = [
        f"predicted_{name}" for name in ("term", "direction", "predicate")
    ]
    matches_form = when(col("labelled"), col("form") == struct(*prediction_cols))
    return (
        questions.select("question_id", form_fields.alias("form"))
        .join(terms, "question_id")
        .join(predict_intents(questions, is_labelled), "question_id")
        .select(
            "question_id",
            "labelled",
            "held_out",
            *prediction_cols,
            matches_form.alias("recovered"),
        )
    )
