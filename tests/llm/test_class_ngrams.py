import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from staylift.llm import class_ngrams, queries
from staylift.llm.class_ngrams import fit_and_score, score_texts
from staylift.llm.word_classes import (
    FIRST_OPEN_CLASS,
    RARE_CLASS,
    ClusteringSettings,
    run_exchange_clustering,
    hash_tokens,
)
from tests.llm.corpus import EDGE_CASE_DOCS, documents, tokenize
from tests.support import assert_same_rows

PARTS_OF_SPEECH = [
    [f"{pos_tag}{n}" for n in range(12)] for pos_tag in ("article", "noun", "verb")
]
SMALL_CLUSTERING = ClusteringSettings(n_classes=5, n_core=30)


def generate_sentence(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for words in PARTS_OF_SPEECH * 6)


GRAMMATICAL_DOCS = [(doc_id, generate_sentence(doc_id)) for doc_id in range(200)]


def hash_word(word: str) -> int:
    return int(hash_tokens([word.encode()])[0].view(np.int64)[0])


def test_exchange_clustering_reaches_local_optimum():
    tokens = np.random.default_rng(0).zipf(1.3, 3000) % 14
    bigram_counts = np.zeros((14, 14))
    np.add.at(bigram_counts, (np.roll(tokens, 1), tokens), 1)

    def log_likelihood(classes: np.ndarray) -> float:
        joint_counts = Counter(
            zip(classes[np.roll(tokens, 1)], classes[tokens])
        ).values()
        class_counts = Counter(classes[tokens]).values()
        return sum(n * math.log(n) for n in joint_counts) - 2 * sum(
            n * math.log(n) for n in class_counts
        )

    best_classes = run_exchange_clustering(bigram_counts, 6, max_sweeps=50)
    for word in range(1, 13):
        for target_class in range(FIRST_OPEN_CLASS, 6):
            candidate_classes = np.where(
                np.arange(14) == word, target_class, best_classes
            )
            assert (
                log_likelihood(candidate_classes) <= log_likelihood(best_classes) + 1e-6
            )


def test_model_learns_parts_of_speech_and_word_order(spark):
    model, _ = fit_and_score(
        documents(spark, GRAMMATICAL_DOCS), lit(False), SMALL_CLUSTERING
    )
    classes = {row.word: row["class"] for row in model.vocabulary.collect()}
    pos_classes = sorted(
        sorted({classes[hash_word(word)] for word in words})
        for words in PARTS_OF_SPEECH
    )
    assert pos_classes == [[2], [3], [4]]
    texts = [
        (0, generate_sentence(999)),
        (1, " ".join(reversed(generate_sentence(999).split()))),
    ]
    original_row, reversed_row = sorted(
        score_texts(documents(spark, texts), model).collect()
    )
    assert (
        original_row.score
        > original_row.base_score
        == pytest.approx(reversed_row.base_score)
    )
    assert reversed_row.score < reversed_row.base_score


@pytest.mark.parametrize(
    "common_words", [1, 500, 1 << 22], ids=["joined", "mixed", "broadcast"]
)
def test_scores_match_per_token_reference(spark, monkeypatch, common_words):
    monkeypatch.setattr(class_ngrams, "MAX_COMMON_WORDS", common_words)
    rows = [*GRAMMATICAL_DOCS, *EDGE_CASE_DOCS]
    docs = documents(spark, rows, "held_out", "score", "classes")
    model, scores = fit_and_score(docs, expr("doc_id % 5 = 1"), SMALL_CLUSTERING)

    def is_held_out(doc_id: int | None) -> bool:
        return doc_id is not None and doc_id % 5 == 1

    counts = Counter(
        w
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for w in [*tokenize(text), ""]
    )
    class_by_hash = {row.word: row["class"] for row in model.vocabulary.collect()}
    class_by_word = {word: class_by_hash[hash_word(word)] for word in counts}
    class_totals = Counter({RARE_CLASS: 0.5})
    for word, count in counts.items():
        class_totals[class_by_word[word]] += count + 0.5
    assert model.train_tokens == counts.total()
    assert model.transitions.sum(axis=-1) == pytest.approx(1)

    def compute_expected_scores(text: str | None) -> tuple:
        tokens = [*tokenize(text), ""]
        history = (0, 0)
        unigram_log_probs = []
        model_log_probs = []
        for token in tokens:
            word_class = class_by_word.get(token, RARE_CLASS)
            smoothed_count = counts[token] + 0.5
            unigram_log_probs.append(
                math.log10(
                    smoothed_count / (model.train_tokens + 0.5 * (len(counts) + 1))
                )
            )
            model_log_probs.append(
                math.log10(
                    model.transitions[*history, word_class]
                    * smoothed_count
                    / class_totals[word_class]
                )
            )
            history = history[1], word_class
        return (
            len(tokens),
            sum(token in counts for token in tokens),
            sum(unigram_log_probs),
            sum(model_log_probs),
        )

    assert_same_rows(
        scores.drop("perplexity"),
        [
            (doc_id, is_held_out(doc_id), *compute_expected_scores(text))
            for doc_id, text in rows
        ],
    )


def test_empty_training_set(spark):
    assert fit_and_score(documents(spark, []), lit(False))[1].collect() == []
    _, scores = fit_and_score(documents(spark, [(1, "a b")]), lit(True))
    assert_same_rows(scores, [(1, True, 3, 0, 0.0, 0.0, 1.0)])


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample_data):
    scores = queries.language_model_scores(spark, sample_data).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 1 for doc_id in scores.doc_id
    ]
    assert set(scores.train_tokens) == {scores[~scores.held_out].n_tokens.sum()}
    assert (
        scores[scores.held_out].score.sum() > scores[scores.held_out].base_score.sum()
    )
