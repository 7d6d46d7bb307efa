import math
import os
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from staylift.llm import queries
from staylift.llm.string_kernel import Landmarks, Sentences, SubsequenceKernel
from staylift.llm.tables import read_table
from staylift.llm.toxicity import fit_toxicity, score_toxicity
from staylift.llm.words import slice_spans
from staylift.sources.local import create_local_dataframe
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
)

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"

# Used to generate synthetic toxic sentences for the tests.
INSULTS = ["idiot", "stupid", "worthless", "scumbag"]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = []
    labels = [(None, 1), (9001, 0), (9002, None), (9006, 0), (1, 7)]
    for doc_id in range(400):
        word = rng.choice(
            INSULTS if doc_id % 4 == 0 else ["", "", "", "idiom", "worth"]
        )
        rows.append(
            (doc_id, f"{generate_text(doc_id, 5)} {word} {generate_text(-doc_id, 4)}.")
        )
        labels.append((doc_id, int(word in INSULTS)))
    docs_df = documents(spark, rows + EDGE_CASE_DOCS, "toxic")
    return fit_toxicity(
        docs_df, create_local_dataframe(spark, labels + labels[-9:], LABELS_SCHEMA)
    )


@given(st.lists(st.text("abé1", max_size=9), min_size=1, max_size=5))
def test_kernel_matches_reference_implementation(words):
    kernel = SubsequenceKernel()

    def dot(a: str, b: str) -> float:
        weights = [Counter(), Counter()]
        for counter, word in zip(weights, [f"^{a}$", f"^{b}$"]):
            for i, j, k in combinations(range(len(word)), 3):
                if k - i - 2 <= kernel.max_gap:
                    counter[word[i], word[j], word[k]] += kernel.decay ** (k - i - 2)
        return sum(
            weight * weights[1][subsequence]
            for subsequence, weight in weights[0].items()
        )

    expected = [
        [dot(a, b) / (math.sqrt(dot(a, a) * dot(b, b)) or 1) for b in words]
        for a in words
    ]
    (actual,) = Landmarks(words, kernel).similarities(words)
    assert actual == pytest.approx(np.array(expected) ** kernel.degree)


def test_splits_sentences_at_punctuation_and_rejoins_split_words():
    sentences = Sentences([b"Go go.go! A b c\nnext", b"", b"d end"])
    assert slice_spans(sentences.data, sentences.starts, sentences.ends) == [
        b"go go.go",
        b"a b c",
        b"next",
        b"d end",
    ]
    assert sentences.owners.tolist() == [0, 0, 0, 2]
    assert sorted(sentences.words()) == [
        "a",
        "abc",
        "b",
        "c",
        "d",
        "end",
        "go",
        "gogo",
        "next",
    ]


def test_flags_obfuscated_insults_but_not_clean_text(spark, model):
    obfuscated = [
        "IDIOT",
        "i.d.i.o.t",
        "s t u p i d",
        "scum-bag",
        "stuupid",
        "worthxless",
        "idiiot",
    ]
    rows = [
        (1, f"{generate_text(word, 50)}. You {word} there. {generate_text(0, 9)}")
        for word in obfuscated
    ]
    rows += [(0, generate_text(f"clean {n}", 200)) for n in range(50)] + [
        (0, "a studio idiom of worth")
    ]
    scored = score_toxicity(documents(spark, rows), model).collect()
    assert [row.worst_sentence for row in scored if row.score >= 0.5] == [
        f"you {word.lower()} there" for word in obfuscated
    ]


def test_flags_insult_at_end_of_long_text_but_not_edge_case_documents(spark, model):
    rows = [*EDGE_CASE_DOCS, (1, f"{LONG_TEXT} idiot")]
    scored = score_toxicity(documents(spark, rows, "score"), model).collect()
    assert_colliding_columns_preserved(scored)
    assert [0.5 <= row.score <= 1 for row in scored] == [False] * len(
        EDGE_CASE_DOCS
    ) + [True]
    assert scored[0].score == scored[1].score > 0
    assert scored[0].worst_sentence is None


def test_predicts_non_toxic_without_training_data(spark):
    empty_model = fit_toxicity(
        documents(spark, []), create_local_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert (
        score_toxicity(documents(spark, [(1, "idiot")]), empty_model).first().score
        < 0.5
    )
    assert score_toxicity(documents(spark, []), empty_model).collect() == []


def test_held_out_recall_and_false_positive_rate(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir)
    labeled_pdf = scores_df.join(
        read_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    assert list(labeled_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labeled_pdf.doc_id
    ]
    positive_rates = labeled_pdf[labeled_pdf.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[1] >= 0.85
    assert positive_rates[0] <= 0.02
