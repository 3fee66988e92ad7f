"""Tests for the attention network and the quality classifier."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    create_edge_case_documents,
    prose,
)
from tests.support import to_multiset, create_df
from tillwatch.llm import queries
from tillwatch.llm.attention import AttentionNetwork
from tillwatch.llm.passages import describe_passages
from tillwatch.llm.quality import QualityClassifier
from tillwatch.llm.tables import read_table


def create_labels_df(spark, labels):
    return create_df(spark, "doc_id bigint, quality bigint", labels)


def with_spam(seed: int) -> str:
    """Generate a text of ten synthetic passages, replacing one with spam if ``seed`` is odd."""
    passages = [
        prose(seed * 10 + index, 200).encode("ascii", "ignore")[:512]
        for index in range(10)
    ]
    if seed % 2:
        passages[seed // 2 % 10] = passages[0].upper().replace(b" ", b"!! ")[:512]
    return b"".join(passages).decode()


@pytest.fixture(scope="module")
def classifier(spark):
    labels = create_labels_df(spark, [(seed, 1 - seed % 2) for seed in range(100)])
    return QualityClassifier.fit(documents(spark, map(with_spam, range(100))), labels)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.integers(256, size=(9, 6))
    sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])
    network = AttentionNetwork.untrained(features.mean(axis=0), 0.5)
    network.weights["classify"] += rng.normal(size=32)

    def compute_loss() -> float:
        probs, _ = network.predict(features, sizes)
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    for name, gradient in network.gradients(features, sizes, labels).items():
        perturbation = rng.normal(size=gradient.shape) * 1e-7
        loss_before = compute_loss()
        network.weights[name] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        ), name


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["ab", "ab", "", "ab ab ab ab", prose(1, 300), "", "é"]
    per_text_features = [describe_passages(pa.array([text]))[0] for text in texts]
    assert np.array_equal(
        describe_passages(pa.array(texts))[0], np.vstack(per_text_features)
    )


def test_attention_identifies_spam_passage_in_held_out_documents(spark, classifier):
    held_out = documents(spark, {seed: with_spam(seed) for seed in range(100, 160)})
    assert to_multiset(classifier.keep_good(held_out).select("doc_id")) == to_multiset(
        (seed,) for seed in range(100, 160, 2)
    )
    for row in classifier.score(held_out).filter("doc_id % 2 = 1").collect():
        assert (row.n_passages, row.key_passage) == (10, row.doc_id // 2 % 10)


def test_scores_all_edge_case_rows(spark, classifier):
    scored = classifier.score(
        create_edge_case_documents(spark).withColumn("score", F.lit("replaced"))
    )
    assert scored.filter("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_ROWS)
    assert_extra_columns_preserved(scored)
    assert classifier.score(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "labels, kept",
    [([], 2), ([(0, None), (1, 0), (1, 1)], 2), ([(0, 0), (0, 0), (None, 1)], 0)],
)
def test_prediction_is_constant_when_a_class_is_missing(spark, labels, kept):
    docs = documents(spark, ["one", None])
    assert (
        QualityClassifier.fit(docs, create_labels_df(spark, labels))
        .keep_good(docs)
        .count()
        == kept
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, map(with_spam, range(40)))
    labels = create_labels_df(spark, [(seed, 1 - seed % 2) for seed in range(40)])

    def fit_feature_means(df, **limits):
        return QualityClassifier.fit(
            df, labels, steps=1, **limits
        ).network.centre.tolist()

    assert (
        fit_feature_means(docs, max_passages=120)
        == fit_feature_means(docs.repartition(5), max_passages=129)
        != fit_feature_means(docs)
    )


def test_query_is_accurate_on_held_out_labels(spark, medium_tables):
    scores = queries.quality_scores(spark, medium_tables).filter("held_out")
    labelled_scores = scores.join(read_table(spark, medium_tables, "labels"), "doc_id")
    recalls = dict(
        labelled_scores.groupBy("quality")
        .agg(F.avg(F.expr("int(predicted = quality)")))
        .collect()
    )
    assert recalls[0] > 0.85 and recalls[1] > 0.97
