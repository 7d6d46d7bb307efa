"""Text quality grading by ordinal regression with a cumulative logit link (McCullagh, 1980).

One weight vector over hashed text features gives a latent score, and ordered thresholds map that
score to grades: ``P(grade >= g) = sigmoid(weights . features - threshold[g])``.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from staylift.llm.arrays import to_list_array, to_struct_array, mix64
from staylift.llm.fitting import minimize, sample_labels, sigmoid, join_texts
from staylift.llm.tables import with_struct_fields
from staylift.llm.words import Chunk, Words, apply_text_udf

# Word shapes distinguish uppercase letters, digits and other letters. Punctuation is unchanged.
WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(0x80, 0x100)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)

# Number of preceding words checked for repetition.
REPEAT_WINDOW_WORDS = 3

# Pseudocount added to the word count when normalizing features, so short texts are weak evidence.
PRIOR_WORDS = 16


@dataclass(frozen=True)
class OrdinalModel:
    """Ordinal model with ascending ``grades``, ``thresholds`` between them and shared ``weights``."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def grade_probabilities(self, texts: Chunk) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per grade."""
        words = Words(texts, lower=False)
        word_scores = sum(
            self.weights[indices]
            for indices in _feature_indices(words, len(self.weights))
        )
        latent = words.sum_per_text(word_scores) / (words.counts + PRIOR_WORDS)
        latent[words.counts == 0] = -np.inf
        tail_probs = sigmoid(latent[:, None] - self.thresholds)
        return -np.diff(tail_probs, prepend=1, append=0)


def fit_quality(
    docs_df: DataFrame,
    ratings_df: DataFrame,
    max_rows: int = 10_000,
    n_features: int = 4096,
    l2_penalty: float = 0.01,
) -> OrdinalModel:
    """Fit a quality model to document ratings (``doc_id``, numeric ``grade``; higher is better).

    At most ``max_rows`` ratings are sampled by hash. Executors reduce each full text to at most
    ``n_features`` values, and only those are collected. Ratings that contain a null, or have no
    matching document with words, are dropped. ``l2_penalty`` applies to the summed loss.
    """

    def extract_features(chunks: Iterator[Chunk]) -> Iterator[pa.Array]:
        for chunk in chunks:
            words = Words(chunk, lower=False)
            flat_indices = [
                words.owners * n_features + indices
                for indices in _feature_indices(words, n_features)
            ]
            flat_indices, counts = np.unique(
                np.concatenate(flat_indices), return_counts=True
            )
            text_indices, feature_indices = np.divmod(flat_indices, n_features)
            frequencies = counts / (words.counts + PRIOR_WORDS)[text_indices]
            yield to_struct_array(
                slots=to_list_array(
                    feature_indices.astype(np.int32), text_indices, len(chunk)
                ),
                shares=to_list_array(
                    frequencies.astype(np.float32), text_indices, len(chunk)
                ),
            )

    sample_df = sample_labels(
        ratings_df.selectExpr("doc_id", "double(grade) AS grade"), max_rows
    )
    sparse_features = apply_text_udf(
        extract_features, "STRUCT<slots: ARRAY<INT>, shares: ARRAY<FLOAT>>"
    )
    examples_df = (
        with_struct_fields(join_texts(sample_df, docs_df), sparse_features)
        .drop("text")
        .where("size(slots) > 0")
    )
    examples = examples_df.toArrow().sort_by(
        [("doc_id", "ascending"), ("grade", "ascending")]
    )
    return _maximize_likelihood(examples, n_features, l2_penalty)


def grade_documents(
    docs_df: DataFrame,
    model: OrdinalModel,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (``P(grade >= min_grade)``) and ``selected``.

    A row is selected if that probability is at least ``min_probability``. A null text, or one
    without words, gets the lowest grade with probability 1. A model fitted on no ratings selects
    every row and returns null for both numbers. Each row is scored on its full text alone, so ids
    and duplicates have no effect. Other columns pass through; the three outputs are overwritten.
    """

    def predict_grades(chunks: Iterator[Chunk]) -> Iterator[pa.Array]:
        for chunk in chunks:
            expected_grades = tail_probs = np.full(len(chunk), np.nan)
            if len(model.grades):
                probs = model.grade_probabilities(chunk)
                expected_grades = (probs * model.grades).sum(axis=1)
                tail_probs = probs[:, model.grades >= min_grade].sum(axis=1).clip(0, 1)
            yield to_struct_array(
                expected_grade=pa.array(expected_grades, from_pandas=True),
                tail_probability=pa.array(tail_probs, from_pandas=True),
                selected=~(tail_probs < min_probability),
            )

    prediction_schema = (
        "STRUCT<expected_grade: DOUBLE, tail_probability: DOUBLE, selected: BOOLEAN>"
    )
    return with_struct_fields(
        docs_df, apply_text_udf(predict_grades, prediction_schema)
    )


def _feature_indices(words: Words, n_features: int) -> list[np.ndarray]:
    """Return hashed feature indices for each word's identity, shape and repetition pattern."""
    char_classes = np.frombuffer(words.data.translate(WORD_SHAPE_TABLE), np.uint8)
    shape = np.minimum(words.ends - words.starts, 15) // 2
    for position in (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    ):
        shape = shape << 8 | char_classes[position]
    repeat_mask = np.zeros_like(shape)
    text_word_keys = words.hashes + words.owners.view(np.uint64)
    for lag in range(1, REPEAT_WINDOW_WORDS + 1):
        repeat_mask[lag:] |= (text_word_keys[lag:] == text_word_keys[:-lag]) << lag
    return [
        (key % n_features).view(np.int64)
        for key in (words.hashes, mix64(shape), mix64(repeat_mask))
    ]


def _maximize_likelihood(
    examples: pa.Table, n_features: int, l2_penalty: float
) -> OrdinalModel:
    grades, ranks = np.unique(examples["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(grades, np.zeros(0), np.zeros(n_features))
    sizes = pc.list_value_length(examples["slots"]).to_numpy()
    offsets = np.cumsum(sizes) - sizes
    feature_indices = pc.list_flatten(examples["slots"]).to_numpy().astype(np.intp)
    frequencies = pc.list_flatten(examples["shares"]).to_numpy()

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split the parameters into weights and threshold steps.

        The first threshold is unconstrained; later steps are exponentiated to keep them positive.
        """
        weights, first_threshold, log_steps = np.split(
            params, [n_features, n_features + 1]
        )
        return weights, np.concatenate(
            [first_threshold, np.exp(log_steps.clip(-30, 30))]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, steps = unpack_params(params)
        thresholds = np.concatenate([[-np.inf], np.cumsum(steps), [np.inf]])
        latent = np.add.reduceat(weights[feature_indices] * frequencies, offsets)
        lower_logit = thresholds[ranks] - latent
        upper_logit = latent - thresholds[ranks + 1]
        width = thresholds[ranks + 1] - thresholds[ranks]
        loss = (
            np.logaddexp(0, lower_logit)
            + np.logaddexp(0, upper_logit)
            - np.log(-np.expm1(-width))
        )
        lower_grad = sigmoid(lower_logit)
        upper_grad = sigmoid(upper_logit)
        width_term = np.exp(-width) / -np.expm1(-width)
        weight_grad = np.bincount(
            feature_indices,
            np.repeat(upper_grad - lower_grad, sizes) * frequencies,
            n_features,
        )
        threshold_grad = (
            np.bincount(ranks, lower_grad + width_term)[1:]
            - np.bincount(ranks, upper_grad + width_term)[:-1]
        )
        step_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.concatenate(
            [[1], steps[1:]]
        )
        gradient = np.concatenate([weight_grad + l2_penalty * weights, step_grad])
        return loss.sum() + l2_penalty / 2 * (weights @ weights), gradient

    weights, steps = unpack_params(
        minimize(objective, np.zeros(n_features + len(grades) - 1))
    )
    return OrdinalModel(grades, np.cumsum(steps), weights)
