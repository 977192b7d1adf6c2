"""Tests for the ordinal quality model: gradients, parameter recovery and document scoring."""

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents,
    create_edge_case_documents,
    prose,
)
from tests.support import assert_same_rows, create_df
from tillhouse.llm.quality_model import (
    SparseFeatures,
    OrdinalModel,
    fit,
    score_documents,
    loss_gradients,
    ordered_thresholds,
    train,
)
from tillhouse.llm.sampling import sample_documents

RATING_SCHEMA = "doc_id long, grade int"


def test_loss_gradients_match_finite_differences():
    def loss(scores, steps):
        model = OrdinalModel(np.arange(4), ordered_thresholds(steps), np.zeros(0))
        return -np.log(
            model.probabilities(scores)[np.arange(len(levels)), levels]
        ).sum()

    rng = np.random.default_rng(1)
    scores = rng.normal(size=12)
    levels = np.arange(12) % 4
    steps = rng.normal(size=3)
    score_grad, step_grad = loss_gradients(scores, levels, steps)
    base_loss = loss(scores, steps)
    assert score_grad == pytest.approx(
        [(loss(scores + h, steps) - base_loss) / 1e-7 for h in np.eye(12) * 1e-7],
        abs=1e-4,
    )
    assert step_grad == pytest.approx(
        [(loss(scores, steps + h) - base_loss) / 1e-7 for h in np.eye(3) * 1e-7],
        abs=1e-4,
    )


def test_fit_recovers_parameters_of_known_five_grade_model():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(6400, 3))
    weights = [2.0, -1.0, 0.0]
    thresholds = [-2.0, -0.5, 1.0, 3.0]
    grades = 1 + np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    model = fit(
        SparseFeatures(*np.indices(features.shape).reshape(2, -1), features.ravel()),
        grades,
        penalty=1e-4,
    )
    assert model.grades.tolist() == [1, 2, 3, 4, 5]
    assert model.weights[:3] == pytest.approx(weights, abs=0.3)
    assert model.thresholds == pytest.approx(thresholds, abs=0.3)


@pytest.mark.overlapped
def test_edge_case_rows_and_ratings_produce_valid_probabilities(spark):
    docs = create_edge_case_documents(spark)
    ratings = [
        (1, 5),
        (1, 4),
        (2, None),
        (None, 3),
        (3, 1),
        (6, 4),
        (7, 1),
        (8, 2),
        (99, 9),
    ]
    model = train(docs, create_df(spark, ratings, RATING_SCHEMA))
    assert model.grades.tolist() == [1, 2, 4]
    rows = score_documents(docs, model, min_grade=4).collect()
    assert_same_rows([row[:1] for row in rows], [row[:1] for row in EDGE_CASE_TEXTS])
    assert all(
        0.999 < row.expected_grade < 4.001 and 0 <= row.tail_probability <= 1
        for row in rows
    )
    assert {row[1:] for row in rows if row.doc_id in (3, 4, 5)} == {(1.0, 0.0, False)}


@pytest.mark.overlapped
def test_single_grade_has_probability_one_and_empty_ratings_keep_all_documents(spark):
    docs = create_documents(spark, [prose(1)])
    for ratings, expected in (
        ([(0, 3)], (0, 3.0, 1.0, True)),
        ([], (0, None, None, True)),
    ):
        assert score_documents(
            docs, train(docs, create_df(spark, ratings, RATING_SCHEMA)), min_grade=3
        ).collect() == [expected]


@pytest.mark.overlapped
def test_training_sample_respects_document_and_byte_limits(spark):
    docs = create_documents(spark, ["x" * 10] * 200 + ["y" * 5000])
    assert sample_documents(docs, max_documents=30, max_bytes=9000).count() == 30
    assert (
        sample_documents(docs.union(docs), max_documents=500, max_bytes=1005).count()
        == 100
    )
