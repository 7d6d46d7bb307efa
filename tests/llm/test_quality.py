import random

import numpy as np
import pytest

from staylift.llm import queries
from staylift.llm.quality import fit_quality, grade_documents
from staylift.llm.tables import read_table
from staylift.sources.local import create_local_dataframe
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
)

RATINGS_SCHEMA = "doc_id BIGINT, grade INT"

# Fraction of words replaced with synthetic spam, by grade.
SPAM_SHARES = {1: 0.9, 2: 0.6, 3: 0.3, 5: 0.0}


def rated(number: int) -> tuple[int, str]:
    rng = random.Random(number)
    grade = rng.choice(list(SPAM_SHARES))
    words = generate_text(number, 150).split()
    return grade, " ".join(
        "BUY!!" if rng.random() < SPAM_SHARES[grade] else word for word in words
    )


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark, [(n, rated(n)[1]) for n in range(400)] + EDGE_CASE_DOCS, "grade"
    )
    ratings = [(n, rated(n)[0]) for n in [0, *range(400)]] + [
        (None, 1),
        (9001, 9),
        (9004, None),
    ]
    return fit_quality(
        docs_df, create_local_dataframe(spark, ratings, RATINGS_SCHEMA), max_rows=300
    )


def test_predicts_grades_for_unseen_documents(spark, model):
    assert model.grades.tolist() == list(SPAM_SHARES)
    assert (np.diff(model.thresholds) > 0).all()
    unseen_df = documents(spark, map(rated, range(1000, 1200)))
    graded_pdf = grade_documents(unseen_df, model, min_grade=3).toPandas()
    assert (graded_pdf.expected_grade - graded_pdf.doc_id).abs().mean() < 0.1
    assert (graded_pdf.selected == (graded_pdf.doc_id >= 3)).mean() > 0.98


def test_predictions_for_identical_texts_match_rating_distribution(spark):
    grades = [0] * 20 + [1] * 30 + [2] * 50
    docs_df = documents(spark, [(n, "the same words") for n in range(100)])
    fitted_model = fit_quality(
        docs_df, create_local_dataframe(spark, enumerate(grades), RATINGS_SCHEMA)
    )
    row = grade_documents(docs_df, fitted_model, min_grade=1).first()
    assert (row.expected_grade, row.tail_probability) == pytest.approx(
        (1.3, 0.8), abs=0.002
    )


def test_grades_edge_case_documents(spark, model):
    spam_text = LONG_TEXT + " BUY!!" * 200_000
    docs_df = documents(spark, [*EDGE_CASE_DOCS, (1, spam_text)], "selected")
    graded = grade_documents(docs_df, model, min_grade=3).collect()
    assert_colliding_columns_preserved(graded)
    predictions = {
        row.text: (row.expected_grade, row.tail_probability, row.selected)
        for row in graded
    }
    assert len(graded) == len(EDGE_CASE_DOCS) + 1
    assert predictions[None] == predictions[""] == (1, 0, False)
    assert (predictions[LONG_TEXT][2], predictions[spam_text][2]) == (True, False)


def test_fit_quality_handles_no_ratings_or_single_grade(spark):
    docs_df = documents(spark, [(1, "a")])
    empty_model = fit_quality(
        documents(spark, []), create_local_dataframe(spark, [], RATINGS_SCHEMA)
    )
    assert grade_documents(docs_df, empty_model, 1).first()[-3:] == (None, None, True)
    assert grade_documents(documents(spark, []), empty_model, 1).collect() == []
    constant_model = fit_quality(
        docs_df, create_local_dataframe(spark, [(1, 4)], RATINGS_SCHEMA)
    )
    assert grade_documents(docs_df, constant_model, 1).first()[-3:] == (4, 1, True)


def test_separates_low_and_high_quality_held_out_documents(
    spark, sample_data, tmp_path
):
    labels_df = read_table(spark, sample_data, "labels")
    labels_df.where("doc_id % 3 != 0").write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_data}/documents.parquet")
    graded_df = queries.quality_grades(spark, str(tmp_path))
    held_out_pdf = graded_df.join(
        labels_df.where("doc_id % 3 = 0"), "doc_id"
    ).toPandas()
    selection_rates = held_out_pdf.groupby("quality").selected.mean()
    assert selection_rates[1] >= 0.98
    assert selection_rates[0] <= 0.1
