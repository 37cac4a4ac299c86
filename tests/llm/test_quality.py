import math
from random import Random

import numpy as np
import pytest

from ordermill.llm.quality import (
    BIAS_INDEX,
    TrainingConfig,
    make_quality_scorer,
    train_classifier,
)
from ordermill.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents,
    generate_text,
)


def train_model(spark, texts, labels, parts=3, **options):
    labels_df = create_small_dataframe(spark, labels, "doc_id long, label int")
    return train_classifier(
        create_documents(spark, texts, parts), labels_df, TrainingConfig(**options)
    )


def score_texts(spark, weights, texts):
    scores = collect_by_id(
        create_documents(spark, enumerate(texts)).select(
            "doc_id", make_quality_scorer(spark, weights)("text")
        )
    )
    return [scores[doc_id][0] for doc_id in range(len(texts))]


def test_two_ftrl_updates_match_manual_calculation(spark):
    alpha, beta, l1, l2 = 0.5, 1.0, 0.1, 2.0
    first_bias = (0.5 - l1) / ((beta + 0.5) / alpha + l2)
    gradient = 1 / (1 + math.exp(-first_bias)) - 1
    gradient_norm = math.hypot(0.5, gradient)
    second_bias = (0.5 - gradient + (gradient_norm - 0.5) / alpha * first_bias - l1) / (
        (beta + gradient_norm) / alpha + l2
    )

    weights = train_model(
        spark, {1: None}, [(1, 1)], epochs=2, alpha=alpha, beta=beta, l1=l1, l2=l2
    )
    assert np.flatnonzero(weights).tolist() == [BIAS_INDEX]
    assert weights[BIAS_INDEX] == pytest.approx(second_bias)
    assert score_texts(spark, weights, [None, "", "unseen words"]) == pytest.approx(
        [1 / (1 + math.exp(-second_bias))] * 3
    )


def test_learns_word_order_regardless_of_partitioning(spark, spark_at_scale):
    rng = Random(0)
    texts = [
        f"{generate_text(rng, 4)} {'now buy' if doc_id % 2 else 'buy now'} {generate_text(rng, 4)}"
        for doc_id in range(500)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(400)]
    weights = train_model(spark, enumerate(texts), labels)
    assert [round(score) for score in score_texts(spark, weights, texts[400:])] == [
        0,
        1,
    ] * 50
    assert np.array_equal(
        weights,
        train_model(spark_at_scale, [*enumerate(texts)] * 2, labels * 2, parts=7),
    )


def test_max_rows_limits_training_sample(spark):
    texts = {doc_id: f"w{doc_id}" for doc_id in range(300)}
    weights = train_model(
        spark, texts, [(doc_id, doc_id % 2) for doc_id in texts], max_rows=20, l1=0
    )
    assert 20 < np.count_nonzero(weights) < 25


def test_handles_edge_case_rows_and_long_texts(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x"),
        (50, "fine words here"),
        (51, "BAD!! JUNK!!"),
    ]
    labels = [
        (0, 1),
        (1, None),
        (2, 7),
        (3, 0),
        (3, 1),
        (None, 1),
        (99, 0),
        (50, 1),
        (51, 0),
    ]
    weights = train_model(spark, rows, labels)
    prefix = "fine words here " * 50_000
    *edge_case_scores, good_score, bad_score = score_texts(
        spark, weights, [*EDGE_CASE_TEXTS, prefix, prefix + "BAD!! JUNK!! " * 250_000]
    )
    assert (
        all(0 < score < 1 for score in edge_case_scores)
        and len(set(edge_case_scores[:4])) == 1
    )
    assert good_score > 0.5 > bad_score


def test_scores_default_to_half_without_labelled_documents(spark):
    for texts, labels in (({}, [(1, 1)]), ({1: "words"}, [])):
        weights = train_model(spark, texts, labels)
        assert score_texts(spark, weights, ["words", None]) == [0.5, 0.5]
    assert score_texts(spark, weights, []) == []
