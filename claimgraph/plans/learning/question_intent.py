"""Predict the direction and predicate of a free-text question, using completed forms as labels.

The model is naive Bayes over all phrases (unigrams and bigrams) in the training examples. It is
stored as a DataFrame with one row per phrase.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_prepend,
    array_union,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode_outer,
    expr,
    lit,
    ln,
    regexp_extract_all,
    struct,
    zip_with,
)

from claimgraph.functions.text import fold
from claimgraph.model import EDGE_ENDPOINTS, PREDICATES
from claimgraph.operators.joins import (
    fits_broadcast,
    probe_join,
    repartition_for_fanout,
)
from claimgraph.scratch import materialize, materialize_measured

HOLDOUT_MODULUS = 5
ANY_PREDICATE = "ANY"
_CLASSES = {"direction": EDGE_ENDPOINTS, "predicate": (ANY_PREDICATE, *PREDICATES)}
# Pseudo-count that smooths each phrase's class distribution towards the priors. Rare phrases are
# mostly entity names, so this leaves them with almost no effect on the predicted intent.
_PRIOR_EXAMPLES = 10
# Scores are fixed-point integers in this unit, so that their sums do not depend on row order.
_SCORE_UNIT = 1e-6
# Few phrases occur in at least this fraction of the examples, regardless of training set size,
# so they are safe to broadcast.
_COMMON_PHRASE_FRACTION = 0.001


def has_valid_intent() -> Column:
    """Check that a question's form has a valid direction and a valid or null predicate."""
    predicate = col("predicate")
    is_valid = col("direction").isin(*EDGE_ENDPOINTS) & (
        predicate.isNull() | predicate.isin(*PREDICATES)
    )
    return coalesce(is_valid, lit(False))


def is_held_out() -> Column:
    return col("question_id") % HOLDOUT_MODULUS == 0


def _extract_ngrams(question_col: str) -> Column:
    """Extract a question's distinct unigrams and bigrams, with start and end markers."""
    tokens = regexp_extract_all(fold(question_col), lit(r"[\p{L}\p{N}]+|[?:]"), 0)
    left_padded = array_prepend(tokens, "^")
    right_padded = array_append(tokens, "$")
    return array_union(
        left_padded,
        zip_with(left_padded, right_padded, lambda a, b: concat_ws(" ", a, b)),
    )


def _class_count_columns() -> dict[str, Column]:
    return {
        class_name: count_if(col("trains") & (col(target) == class_name))
        for target, classes in _CLASSES.items()
        for class_name in classes
    }


def _argmax_class(classes: Sequence[str], priors: Mapping[str, float]) -> Column:
    """Return the highest-scoring class, or the first class if there were no training examples."""
    class_scores = [
        struct(
            (col(class_name) + round(log(priors[class_name]) / _SCORE_UNIT)).alias(
                "score"
            ),
            lit(class_name),
        )
        for class_name in classes
        if class_name in priors
    ]
    return array_max(array(*class_scores))["col2"] if class_scores else lit(classes[0])


def _join_phrase_weights(
    occurrences: DataFrame, model: DataFrame, n_examples: int
) -> DataFrame:
    """Join model weights to phrase occurrences, broadcasting common phrases to avoid a shuffle."""
    if fits_broadcast(model):
        return probe_join(occurrences, model, ["phrase"], "left")
    common_weights = broadcast(
        model.filter(col("n_uses") >= _COMMON_PHRASE_FRACTION * n_examples)
    )
    rare_occurrences = probe_join(
        occurrences.join(common_weights, "phrase", "left_anti"),
        model,
        ["phrase"],
        "left",
    )
    return occurrences.join(common_weights, "phrase").unionByName(rare_occurrences)


def predict_intents(
    questions: DataFrame, is_labelled: Column | None = None
) -> DataFrame:
    """Predict the direction and predicate of every question from its text alone.

    Trains on the questions that match ``is_labelled``, by default all with valid form fields. A
    null predicate is treated as ``ANY``. Every fifth question is ``held_out`` for evaluation.
    """
    featurized = repartition_for_fanout(questions, "question_id").select(
        "question_id",
        (has_valid_intent() if is_labelled is None else is_labelled).alias("labelled"),
        is_held_out().alias("held_out"),
        "direction",
        coalesce("predicate", lit(ANY_PREDICATE)).alias("predicate"),
        _extract_ngrams("question").alias("phrases"),
    )
    count_cols = _class_count_columns()
    features_df, class_counts = materialize_measured(
        featurized.withColumn("trains", expr("labelled AND NOT held_out")), **count_cols
    )
    n_examples = sum(class_counts[direction] for direction in EDGE_ENDPOINTS)
    priors = {class_name: n / n_examples for class_name, n in class_counts.items() if n}

    def compute_log_lift(class_name: str) -> Column:
        lift = (count_cols[class_name] / priors[class_name] + _PRIOR_EXAMPLES) / (
            count("*") + _PRIOR_EXAMPLES
        )
        return (ln(lift) / _SCORE_UNIT).cast("bigint").alias(class_name)

    occurrences = features_df.withColumn("phrase", explode_outer("phrases")).drop(
        "phrases"
    )
    n_uses = count("*").alias("n_uses")
    model = (
        occurrences.filter("trains")
        .groupBy("phrase")
        .agg(n_uses, *map(compute_log_lift, priors))
    )
    key_cols = ["question_id", "labelled", "held_out"]
    scores = (
        _join_phrase_weights(
            occurrences.select(*key_cols, "phrase"), materialize(model), n_examples
        )
        .groupBy(*key_cols)
        .agg(
            count("*"),
            *(
                coalesce(F.sum(class_name), lit(0)).alias(class_name)
                for class_name in priors
            ),
        )
    )
    prediction_cols = (
        _argmax_class(classes, priors).alias(f"predicted_{target}")
        for target, classes in _CLASSES.items()
    )
    return scores.select(*key_cols, *prediction_cols)
