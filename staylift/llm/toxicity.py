"""Sentence-level toxicity detection with a string-kernel support vector machine (SVM).

The kernel (see ``string_kernel``) is approximated on a few landmark words by the Nyström method
(Williams and Seeger, 2001), which makes the SVM linear. It is trained on labelled sentences.
Document labels are propagated to sentences as in multiple-instance learning (Andrews et al., 2003):
every sentence of a clean text is clean, and the highest-scoring sentence of a toxic text is toxic.
Each round selects every text's highest-scoring sentence under the current model, then refits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc

from staylift.llm.arrays import to_list_array, to_struct_array, run_starts
from staylift.llm.fitting import minimize, sample_labels, sigmoid, join_texts
from staylift.llm.string_kernel import (
    Landmarks,
    Sentences,
    SubsequenceKernel,
    normalize_words,
)
from staylift.llm.tables import with_struct_fields
from staylift.llm.words import Chunk, SpanCache, apply_text_udf, slice_spans
from staylift.operators.relational import aggregate, union_all
from staylift.sources.scratch import scratch_tables

DISTINCT_WORDS_EXPR = (
    r"explode(array_distinct(regexp_extract_all(lower(text), '[\\p{L}\\p{N}]+', 0)))"
)

# Each toxic text votes for up to this many candidate words as landmarks. Words below this fraction
# of the text's highest odds are skipped, because its top word already explains the label.
NOMINATIONS, NOMINATION_SHARE = 4, 0.2
MAX_CANDIDATE_WORDS = 20_000

# Minimum smoothed odds, toxic texts / (clean texts + 2), for a word to be a landmark candidate, and
# for it to also be used as a one-word toxic training sentence.
SUSPECT_ODDS, TOXIC_ODDS = 1.0, 1.5

# Words that reach these odds and this fraction of the maximum are augmented with obfuscated forms.
DISGUISED_ODDS, DISGUISED_SHARE = 4.0, 0.35

# A toxic text is skipped as uninformative unless its highest-scoring sentence has at least this
# similarity to some landmark.
MIN_EVIDENCE = 0.5

# Maps a decision value of 1, the SVM's margin boundary, to a score of 0.95.
SCORE_SLOPE = 3.0


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model whose sentence margin is ``bias`` plus a weighted sum of landmark kernels."""

    landmarks: Landmarks
    weights: np.ndarray
    bias: float

    def word_margins(self, spans: list[bytes]) -> np.ndarray:
        batches = self.landmarks.similarities(normalize_words(spans))
        return np.concatenate(
            [np.einsum("ij,j->i", batch, self.weights) for batch in batches]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows_per_class: int = 5000,
    n_landmarks: int = 256,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    cost: float = 3.0,
    rounds: int = 3,
) -> ToxicityModel:
    """Fit a model to ``labels`` (``doc_id``, ``toxic`` 0 or 1) of sentences or longer ``docs``.

    Up to ``max_rows_per_class`` labels per class are sampled by hash. Their texts stay on the
    executors; each round collects ``n_landmarks`` features per text. ``cost`` is the SVM's C
    parameter, the weight of the squared hinge loss. Invalid and null labels are ignored, and texts
    are deduplicated. Unless two toxic texts share a word, the model classifies everything as clean.
    """
    targets = labels.selectExpr("doc_id", "int(toxic) AS toxic")
    strata = [
        sample_labels(targets.filter(f"toxic = {label}"), max_rows_per_class)
        for label in (0, 1)
    ]
    with scratch_tables(docs.sparkSession) as materialize:
        sample = materialize(
            join_texts(union_all(strata), docs).select("text", "toxic").distinct()
        )
        words = sample.selectExpr(
            "xxhash64(text) AS text_hash", "toxic", f"{DISTINCT_WORDS_EXPR} AS word"
        )
        counts = materialize(
            aggregate(words, ["word"], "sum(toxic) AS toxic", "sum(1 - toxic) AS clean")
        )
        odds = _toxic_word_odds(words, counts, n_landmarks - n_landmarks // 4)
        negatives = _find_hard_negatives(
            counts, Landmarks(list(odds), kernel), n_landmarks // 4
        )
        landmarks = Landmarks([*odds, *negatives], kernel)
        augmented = list(landmarks.similarities(_augment_toxic_words(odds)))
        model = ToxicityModel(
            landmarks, np.repeat([1.0, 0.0], [len(odds), len(negatives)]), -1.0
        )
        clean = np.zeros((0, len(landmarks.words)), np.float32)
        for _ in range(rounds if odds else 0):
            top_toxic, top_clean = _worst_sentence_features(sample, model)
            toxic = np.unique(top_toxic[top_toxic.max(axis=1) >= MIN_EVIDENCE], axis=0)
            clean = np.unique(np.concatenate([clean, top_clean]), axis=0)
            model = _fit_svm(
                landmarks, np.concatenate([toxic, *augmented]), clean, cost
            )
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each text's ``worst_sentence`` and its ``score`` (0 to 1, toxic at 0.5 or above).

    The sentence is ASCII-lowercased, and ties go to the first one. A text that is null or has no
    words gets a null sentence and the score of an empty one. Each row is scored independently on
    its full text, so IDs and duplicates have no effect. Existing columns with these two names are
    replaced; all others pass through.
    """

    def score_chunks(chunks: Iterator[Chunk]) -> Iterator[pa.Array]:
        cache = SpanCache(model.word_margins)
        for chunk in chunks:
            sentences = Sentences(chunk)
            word_margins = cache.values(
                sentences.data, sentences.word_starts, sentences.word_ends
            )
            margins = np.bincount(
                sentences.word_sentences, word_margins, len(sentences.owners)
            )
            top_idx = np.lexsort((-margins, sentences.owners))[
                run_starts(sentences.owners)
            ]
            max_margins = np.zeros(len(chunk))
            top_sentences = np.full(len(chunk), None)
            max_margins[sentences.owners[top_idx]] = margins[top_idx]
            spans = slice_spans(
                sentences.data, sentences.starts[top_idx], sentences.ends[top_idx]
            )
            top_sentences[sentences.owners[top_idx]] = [
                span.decode(errors="replace") for span in spans
            ]
            yield to_struct_array(
                score=sigmoid(SCORE_SLOPE * (max_margins + model.bias)),
                worst_sentence=pa.array(top_sentences, pa.string()),
            )

    return with_struct_fields(
        docs,
        apply_text_udf(score_chunks, "STRUCT<score: DOUBLE, worst_sentence: STRING>"),
    )


def _toxic_word_odds(
    words: DataFrame, counts: DataFrame, n_words: int
) -> dict[str, float]:
    """Return the odds of the candidate words that receive the most votes from toxic texts.

    Candidates occur in many toxic texts and few clean ones. Each text votes only for its top words,
    so the rare words of one heavily duplicated text cannot dominate the result.
    """
    candidates = counts.selectExpr("word", "toxic / (clean + 2) AS odds")
    candidates = candidates.filter(f"odds >= {SUSPECT_ODDS}")
    candidates = candidates.orderBy(desc("odds"), "word").limit(MAX_CANDIDATE_WORDS)
    window = "OVER (PARTITION BY text_hash ORDER BY odds DESC, word)"
    votes = (
        words.filter("toxic = 1")
        .join(broadcast(candidates), "word")
        .selectExpr(
            "*", f"row_number() {window} AS place", f"first(odds) {window} AS worst"
        )
        .filter(f"place <= {NOMINATIONS} AND odds >= {NOMINATION_SHARE} * worst")
        .groupBy("word", "odds")
        .count()
    )
    top_words = votes.orderBy(desc("count"), desc("odds"), "word").take(n_words)
    return {row.word: row.odds for row in top_words}


def _find_hard_negatives(
    counts: DataFrame, landmarks: Landmarks, n_words: int
) -> list[str]:
    """Return the clean words most similar to the toxic ``landmarks``.

    Adding them as landmarks lets the model distinguish them from the toxic words.
    """
    clean_words = counts.filter("clean > greatest(toxic, 1)").selectExpr("word AS text")
    scored = score_toxicity(
        clean_words, ToxicityModel(landmarks, np.ones(len(landmarks.words)), -1.0)
    )
    return [row.text for row in scored.orderBy(desc("score"), "text").take(n_words)]


def _augment_toxic_words(odds: dict[str, float]) -> list[str]:
    """Return the toxic words, plus obfuscated variants of those with the highest odds.

    Each variant inserts an asterisk or a repeated character at an interior position.
    """
    threshold = max(DISGUISED_ODDS, DISGUISED_SHARE * max(odds.values(), default=0))
    return [word for word in odds if odds[word] >= TOXIC_ODDS] + [
        word[:pos] + char + word[pos:]
        for word in odds
        if odds[word] >= threshold
        for pos in range(1, len(word), 1 + len(word) // 32)
        for char in ("*", word[pos])
    ]


def _worst_sentence_features(
    sample: DataFrame, model: ToxicityModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the kernel features of each text's highest-scoring sentence, as ``(toxic, clean)``."""
    features = _landmark_kernels("worst_sentence", model.landmarks).alias("features")
    table = score_toxicity(sample, model).select("toxic", features).toArrow()
    matrix = pc.list_flatten(table["features"]).to_numpy().reshape(len(table), -1)
    is_toxic = table["toxic"].to_numpy() == 1
    return matrix[is_toxic], matrix[~is_toxic]


def _landmark_kernels(sentence_col: str, landmarks: Landmarks) -> Column:
    def compute_kernels(chunks: Iterator[Chunk]) -> Iterator[pa.Array]:
        for chunk in chunks:
            sentences = Sentences(chunk)
            text_idx = sentences.owners[sentences.word_sentences]
            sums = np.zeros((len(chunk), len(landmarks.words)))
            for batch in landmarks.similarities(sentences.words()):
                np.add.at(sums, text_idx[: len(batch)], batch)
                text_idx = text_idx[len(batch) :]
            rows = np.repeat(np.arange(len(chunk)), len(landmarks.words))
            yield to_list_array(sums.astype(np.float32).ravel(), rows, len(chunk))

    return apply_text_udf(compute_kernels, "ARRAY<FLOAT>", sentence_col)


def _fit_svm(
    landmarks: Landmarks, toxic: np.ndarray, clean: np.ndarray, cost: float
) -> ToxicityModel:
    """Fit a linear SVM on Nyström features.

    These are the kernel values times the inverse square root of the landmarks' kernel matrix.
    """
    eigvals, eigvecs = np.linalg.eigh(
        np.concatenate(list(landmarks.similarities(landmarks.words)))
    )
    whitening = eigvecs[:, eigvals > 1e-9] / np.sqrt(eigvals[eigvals > 1e-9])
    # Add the empty sentence as a clean example to constrain the bias even without clean texts.
    examples = np.vstack([toxic, clean, np.zeros(len(eigvals))]) @ whitening
    labels = np.where(np.arange(len(examples)) < len(toxic), 1.0, -1.0)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        slack = np.maximum(0, 1 - labels * (examples @ weights + bias))
        margin_grad = -2 * cost * labels * slack
        loss = weights @ weights / 2 + cost * (slack @ slack)
        return loss, np.append(weights + margin_grad @ examples, margin_grad.sum())

    params = minimize(objective, np.zeros(examples.shape[1] + 1))
    return ToxicityModel(landmarks, whitening @ params[:-1], float(params[-1]))
