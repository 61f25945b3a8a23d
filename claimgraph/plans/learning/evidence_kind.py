"""Classify chemical-disease pairs as therapeutic or marker, training on the curated pairs."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, count_if, exp, expr, lit

from claimgraph.functions.predicates import CURATOR_LABELS
from claimgraph.functions.text import parse_decimal
from claimgraph.operators.joins import skew_join
from claimgraph.scratch import materialize, materialize_measured

HOLDOUT_MODULUS = 5
# Pseudo-count that smooths each chemical's or disease's label rate towards the global prior.
PRIOR_PAIRS = 2
_PAIR_KEY = ["chemicalid", "diseaseid"]


def _build_labelled_pairs(chem_disease: DataFrame) -> DataFrame:
    """Return each pair with its ``label`` and a training ``target``, which is null if held out."""
    predicate = CURATOR_LABELS.predicate("directevidence")
    return (
        chem_disease.dropna(subset=_PAIR_KEY)
        .groupBy(*_PAIR_KEY)
        .agg(
            bool_or(predicate == "TREATS").alias("treats"),
            bool_or(predicate == "MARKER_MECHANISM").alias("marks"),
            (F.min("line_no") % HOLDOUT_MODULUS == 0).alias("held_out"),
            F.max(parse_decimal("inferencescore")).alias("score"),
        )
        .withColumn("label", expr("CASE WHEN treats != marks THEN int(treats) END"))
        .withColumn("target", expr("if(held_out, NULL, label)"))
    )


def predict_treatment_probabilities(chem_disease: DataFrame) -> DataFrame:
    """Return every chemical-disease pair with its curated ``label``, if any, and ``p_treats``.

    Fits a logistic regression on three features: the therapeutic rate of the chemical's other
    curated pairs, the same rate for the disease, and the pair's inference score. About one pair in
    five is ``held_out`` for evaluation, and its label does not affect any prediction.
    """
    pairs, metrics = materialize_measured(
        _build_labelled_pairs(chem_disease),
        known=count("target"),
        treats=count_if(col("target") == 1),
    )
    prior = (metrics["treats"] + 1) / (metrics["known"] + 2)
    output_cols = [*_PAIR_KEY, "label", "held_out"]
    if metrics["treats"] in (0, metrics["known"]):
        return pairs.select(*output_cols, lit(prior).alias("p_treats"))

    features_df = pairs
    features = [expr("1 / (1 + coalesce(score, 0))")]
    for key in _PAIR_KEY:
        label_counts = (
            pairs.filter("target IS NOT NULL")
            .groupBy(key)
            .agg(
                F.sum("target").alias(f"{key}_treats"),
                count("target").alias(f"{key}_known"),
            )
        )
        features_df = skew_join(features_df, label_counts, [key], "left")
        # Leave-one-out target encoding: exclude the pair's own label to avoid target leakage.
        n_treats = expr(f"coalesce({key}_treats, 0) - coalesce(target, 0)")
        n_labelled = expr(f"coalesce({key}_known, 0) - int(target IS NOT NULL)")
        features.append((n_treats + PRIOR_PAIRS * prior) / (n_labelled + PRIOR_PAIRS))
    features_df = materialize(
        features_df.select(*output_cols, "target", array(*features).alias("x"))
    )

    train_df = features_df.filter("target IS NOT NULL")
    estimator = LogisticRegression(
        labelCol="target", regParam=0.001, maxIter=25, tol=1e-4
    )
    model = estimator.fit(train_df.withColumn("features", array_to_vector(col("x"))))
    weighted_features = (
        col("x")[i] * float(weight) for i, weight in enumerate(model.coefficients)
    )
    log_odds = sum(weighted_features, lit(model.intercept))
    return features_df.select(
        *output_cols, (1 / (1 + exp(-log_odds))).alias("p_treats")
    )
