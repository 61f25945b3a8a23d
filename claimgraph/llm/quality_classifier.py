"""A document quality classifier based on a factorisation machine (Rendle 2010).

The features are hashed words, text structure statistics, and any metadata columns specified by the
caller. Each pairwise feature interaction is modelled as the dot product of two latent vectors.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from math import log1p, tanh
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, broadcast, col, concat_ws, lit, xxhash64

from claimgraph.llm.documents import text_or_empty
from claimgraph.llm.workers import apply_python_udf
from claimgraph.operators.ranking import keep_first_per_key

# Byte classes whose relative frequencies in a text serve as structure features.
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"#*$%&|<>=_~^{}[]\\/@",
    b" \t",
    b"\n",
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte in range(256)] for byte_class in _BYTE_CLASSES], float
)
_N_STATISTICS = len(_BYTE_CLASSES) + 5
_N_KNOTS = 9
_N_STRUCTURE_FEATURES = _N_STATISTICS * _N_KNOTS
_N_METADATA_FEATURES = 4096

SparseFeatures = tuple[np.ndarray, np.ndarray]


def _extract_structure_features(
    text: bytes, word_hashes: np.ndarray, counts: np.ndarray
) -> SparseFeatures:
    """Encode statistics in [0, 1], interpolating each between two knots for nonlinear effects."""
    lines = text.split(b"\n")
    n_words = max(len(word_hashes), 1)
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    statistics = [
        *(_BYTE_CLASS_MATRIX @ histogram / max(len(text), 1)),
        1 - len(counts) / n_words,
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / n_words,
        (counts.max(initial=1) - 1) / n_words,
        1 - len(set(lines)) / len(lines),
        min(log1p(len(word_hashes)) / 12, 1) ** 2,
    ]
    position = np.sqrt(statistics) * (_N_KNOTS - 1)
    knot = np.minimum(position.astype(int), _N_KNOTS - 2)
    lower_index = np.arange(_N_STATISTICS) * _N_KNOTS + knot
    upper_weight = position - knot
    return np.concatenate([lower_index, lower_index + 1]), np.concatenate(
        [1 - upper_weight, upper_weight]
    )


def inputs_of(
    word_buckets: int, text: bytes, metadata: Sequence[str]
) -> SparseFeatures:
    """Return a document's sparse feature vector as indices and values."""
    word_hashes = np.fromiter(map(crc32, text.lower().split()), np.int64)
    buckets, counts = np.unique(word_hashes % word_buckets, return_counts=True)
    word_weights = np.log1p(counts)
    knot_indices, knot_weights = _extract_structure_features(text, word_hashes, counts)
    tag_buckets = np.array(
        sorted({crc32(tag.encode()) % _N_METADATA_FEATURES for tag in metadata}),
        np.int64,
    )
    indices = [
        knot_indices,
        _N_STRUCTURE_FEATURES + tag_buckets,
        _N_STRUCTURE_FEATURES + _N_METADATA_FEATURES + buckets,
    ]
    values = [
        knot_weights,
        np.ones(len(tag_buckets)),
        word_weights / (np.linalg.norm(word_weights) or 1),
    ]
    return np.concatenate(indices).astype(np.int32), np.concatenate(values).astype(
        np.float32
    )


@dataclass
class FactorisationMachine:
    """Each row of ``parameters`` holds a feature's linear weight followed by its latent factors."""

    bias: float
    parameters: np.ndarray
    word_buckets: int
    metadata: tuple[str, ...]

    def logit(self, indices: np.ndarray, values: np.ndarray) -> float:
        """Compute the logit in linear time, with interactions as (sum(x)^2 - sum(x^2)) / 2."""
        terms = self.parameters[indices] * values[:, None]
        sums = terms.sum(axis=0)
        interactions = (np.square(sums[1:]).sum() - np.square(terms[:, 1:]).sum()) / 2
        return float(self.bias + sums[0] + interactions)

    def probability(self, indices: np.ndarray, values: np.ndarray) -> float:
        return (1 + tanh(self.logit(indices, values) / 2)) / 2

    def gradient(self, indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the gradient of the logit with respect to the parameter rows at ``indices``."""
        terms = self.parameters[indices] * values[:, None]
        coefficients = terms.sum(axis=0) - terms
        coefficients[:, 0] = 1
        return coefficients * values[:, None]


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``sample_rows`` labelled documents are used."""

    sample_rows: int = 10_000
    word_buckets: int = 2**16
    rank: int = 8
    epochs: int = 4
    step: float = 0.05
    shrinkage: float = 0.01
    seed: int = 0


def _build_metadata_tags(metadata: Sequence[str]) -> Column:
    tags = (concat_ws("=", lit(name), col(name).cast("string")) for name in metadata)
    return array(*tags).cast("array<string>")


def _collect_training_examples(
    docs: DataFrame, labels: DataFrame, metadata: Sequence[str], config: TrainingConfig
) -> list[tuple[SparseFeatures, float]]:
    targets = labels.filter(col("label").isin(0, 1)).groupBy("doc_id").agg(avg("label"))
    matched_targets = targets.toDF("doc_id", "target").join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sample = matched_targets.orderBy(xxhash64("doc_id")).limit(config.sample_rows)
    texts = docs.select(
        "doc_id",
        text_or_empty().cast("binary").alias("text"),
        _build_metadata_tags(metadata),
    )
    labelled = texts.toDF("doc_id", "text", "tags").join(broadcast(sample), "doc_id")
    features = apply_python_udf(
        partial(inputs_of, config.word_buckets),
        "struct<numbers:array<int>,values:array<float>>",
        "text",
        "tags",
    )
    deduplicated = keep_first_per_key(labelled, ["doc_id"], ["text", "tags"])
    table = (
        deduplicated.select("doc_id", "target", features.alias("inputs"))
        .toArrow()
        .sort_by("doc_id")
    )
    return [
        ((row["numbers"].values.to_numpy(), row["values"].values.to_numpy()), target)
        for row, target in zip(table["inputs"], table["target"].to_pylist())
    ]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    config: TrainingConfig = TrainingConfig(),
) -> FactorisationMachine:
    """Train on ``labels`` (``doc_id`` and a 0/1 ``label``), minimising log loss with AdaGrad.

    ``metadata`` names the columns of ``docs`` to use as categorical features. Sampling is by id
    hash, so training is deterministic. Labels that are null, have a null id or match no document
    are ignored. Multiple labels for one id are averaged, and if an id has multiple texts, the first
    in sort order is used. With no labels, every document scores about 0.5.
    """
    examples = _collect_training_examples(docs, labels, metadata, config)
    rng = np.random.default_rng(config.seed)
    n_features = _N_STRUCTURE_FEATURES + _N_METADATA_FEATURES + config.word_buckets
    n_positive = sum(target for _, target in examples)
    model = FactorisationMachine(
        bias=log1p(n_positive) - log1p(len(examples) - n_positive),
        parameters=rng.normal(0, 0.01, (n_features, 1 + config.rank)).astype(
            np.float32
        ),
        word_buckets=config.word_buckets,
        metadata=tuple(metadata),
    )
    grad_sq_sums = np.full_like(model.parameters, 0.01)
    for _ in range(config.epochs):
        for i in rng.permutation(len(examples)):
            (indices, values), target = examples[i]
            grad = (model.probability(indices, values) - target) * model.gradient(
                indices, values
            )
            grad += config.shrinkage * model.parameters[indices]
            grad_sq_sums[indices] += np.square(grad)
            model.parameters[indices] -= (
                config.step * grad / np.sqrt(grad_sq_sums[indices])
            )
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Add a ``score`` column with the predicted probability of label 1, without a shuffle.

    The size of the broadcast model depends only on its bucket count and rank. Null text is treated
    as empty, long text is not truncated, and null metadata is a separate category. Identical inputs
    get identical scores. All rows and columns are preserved, including duplicate rows and null ids,
    except that an existing ``score`` is overwritten. Empty input yields an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score(text: bytes, tags: list[str]) -> float:
        return broadcast_model.value.probability(
            *inputs_of(broadcast_model.value.word_buckets, text, tags)
        )

    text = text_or_empty().cast("binary")
    return docs.withColumn(
        "score",
        apply_python_udf(score, "double", text, _build_metadata_tags(model.metadata)),
    )
