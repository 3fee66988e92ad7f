"""A document quality classifier that learns attention weights over passages from document-level labels."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    from_byte_buffer,
    sizes_to_offsets,
    iter_text_slices,
    to_byte_buffer,
)
from tillwatch.llm.attention import AttentionNetwork
from tillwatch.llm.documents import (
    select_keyed_texts,
    get_unused_column_name,
    text_or_empty,
)
from tillwatch.llm.passages import FEATURE_COUNT, describe_passages
from tillwatch.storage.scratch import Workspace

QUALITY_THRESHOLD = 0.7

_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class QualityClassifier:
    """Classifies each document as a bag of passages. Scoring needs no shuffle and ships a model under 100 KB per task."""

    network: AttentionNetwork

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 8_000,
        max_passages: int = 100_000,
        steps: int = 600,
    ) -> "QualityClassifier":
        """Train on ``labels``, which has the columns ``doc_id`` and ``quality`` (1 for good, 0 for bad).

        Whole documents are sampled in order of their id hash, up to the ``max_documents`` or ``max_passages`` limit.
        Null and conflicting labels are ignored. If only one class is present, the model always predicts that class.
        With no labels, it classifies every text as good.
        """
        features, sizes, targets = _collect_training_sample(
            docs, labels, max_documents, max_passages
        )
        if len(set(targets)) < 2:
            return cls(
                AttentionNetwork.untrained(
                    np.zeros(FEATURE_COUNT, np.float32), 0.99 if targets.all() else 0.01
                )
            )
        return cls(AttentionNetwork.fit(features, sizes, targets, steps))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the columns ``score`` (the probability that the document is good), ``n_passages`` and ``key_passage``.

        ``key_passage`` is the zero-based index of the passage with the highest attention weight. Null or empty text
        counts as one empty passage.
        """
        prediction_col = get_unused_column_name(docs, "judged")
        scored = docs.withColumn(prediction_col, self._judge(text_or_empty()))
        return scored.withColumns(
            {name: F.col(prediction_col)[name] for name in _PREDICTION_FIELDS}
        ).drop(prediction_col)

    def keep_good(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged."""
        return docs.filter(self._judge(text_or_empty())["score"] >= threshold)

    def _judge(self, text: Column) -> Column:
        network = self.network

        @F.arrow_udf("score double, n_passages bigint, key_passage bigint")
        def predict_quality(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _score_texts(chunk, network)
                    for chunk in iter_text_slices(texts, _SLICE_BYTES)
                ]
            )

        return predict_quality(text)


_PREDICTION_FIELDS = ("score", "n_passages", "key_passage")


def _score_texts(texts: pa.Array, network: AttentionNetwork) -> pa.Array:
    features, sizes = describe_passages(texts)
    scores, attention = network.predict(features, sizes)
    key_passages = [
        weights.argmax() for weights in np.split(attention, np.cumsum(sizes)[:-1])
    ]
    return pa.StructArray.from_arrays(
        [scores, sizes, pa.array(key_passages)], _PREDICTION_FIELDS
    )


def _collect_training_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_passages: int
) -> list[np.ndarray]:
    """Collect the passage features, passage counts and labels of the sampled documents."""

    @F.arrow_udf("binary")
    def extract_passage_features(texts: pa.Array) -> pa.Array:
        chunks = map(describe_passages, iter_text_slices(texts, _SLICE_BYTES))
        return pa.concat_arrays(
            [
                from_byte_buffer(rows, sizes_to_offsets(sizes) * FEATURE_COUNT)
                for rows, sizes in chunks
            ]
        )

    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"), F.max("quality").alias("best"))
        .filter("label = best")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    # Safe to broadcast: the sample has at most max_documents ids.
    labelled = select_keyed_texts(docs).join(
        F.broadcast(sampled_labels), F.col("document.doc_id") == F.col("doc_id")
    )
    doc_hash = F.xxhash64("document").alias("lot")
    doc_features = labelled.select(
        doc_hash, "label", extract_passage_features("text").alias("features")
    )
    with Workspace(docs.sparkSession) as workspace:
        bags = workspace.store(
            doc_features.withColumn(
                "size", (F.length("features") / FEATURE_COUNT).cast("long")
            )
        )
        bag_sizes = (
            bags.filter(F.col("size") <= max_passages).select("lot", "size").distinct()
        )
        bag_sizes = bag_sizes.orderBy("lot").limit(max_documents).toArrow()
        sampled_hashes = bag_sizes["lot"].to_numpy()[
            np.cumsum(bag_sizes["size"].to_numpy()) <= max_passages
        ]
        in_sample = (
            (F.col("lot") <= int(sampled_hashes[-1])) & (F.col("size") <= max_passages)
            if len(sampled_hashes)
            else F.lit(False)
        )
        sample = bags.filter(in_sample).dropDuplicates(["lot"]).toArrow().sort_by("lot")
    features, _ = to_byte_buffer(sample["features"].combine_chunks())
    return [
        features.reshape(-1, FEATURE_COUNT),
        sample["size"].to_numpy(),
        sample["label"].to_numpy(),
    ]
