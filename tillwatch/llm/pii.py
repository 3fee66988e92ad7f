"""PII detection and redaction using rule-based patterns plus candidate spans classified by boosted trees."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tillwatch.llm.arrays import iter_text_slices, to_byte_buffer
from tillwatch.llm.boosting import BoostedTrees
from tillwatch.llm.documents import text_or_empty, with_text
from tillwatch.llm.pii_spans import (
    CANDIDATE_KINDS,
    RULE_BASED_KINDS,
    Span,
    find_candidate_spans,
    find_rule_based_spans,
    iter_candidate_lines,
    extract_span_features,
)

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "confidence": pa.float64(),
        }
    )
)
_LABELLED_SCHEMA = pa.schema(
    {
        "lot": pa.int64(),
        "kind": pa.string(),
        "features": pa.binary(),
        "personal": pa.bool_(),
    }
)

_KIND_ORDER = {
    kind: rank for rank, kind in enumerate(RULE_BASED_KINDS + CANDIDATE_KINDS)
}
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class PiiModel:
    """A PII detector with calibrated ``trees`` and a probability threshold for redacting each candidate kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    def spans(self, text: Column) -> Column:
        """Return a non-null text's spans (``kind``, ``start``, ``end``, ``confidence``), sorted by start, then kind."""

        @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
        def detect_pii_spans(texts: pa.Array) -> pa.Array:
            chunks = iter_text_slices(texts, _SLICE_BYTES)
            return pa.concat_arrays(
                [
                    pa.array(self._find(chunk.to_pylist()), _SPANS_TYPE)
                    for chunk in chunks
                ]
            )

        return detect_pii_spans(text)

    def redacted(self, text: Column) -> Column:
        """Return the redacted text, or null if it has no PII, which avoids sending most texts back to the JVM."""

        @F.arrow_udf("string")
        def redact_texts(texts: pa.Array) -> pa.Array:
            chunks = (
                chunk.to_pylist() for chunk in iter_text_slices(texts, _SLICE_BYTES)
            )
            detections = (
                pair for chunk in chunks for pair in zip(chunk, self._find(chunk))
            )
            return pa.array(
                [
                    _redact_spans(raw_text, spans) if spans else None
                    for raw_text, spans in detections
                ],
                pa.string(),
            )

        return redact_texts(text)

    def _find(self, texts: list[str]) -> list[list[tuple]]:
        lines = [
            (row, offset, line)
            for row, text in enumerate(texts)
            for offset, line in iter_candidate_lines(text)
        ]
        candidates = [find_candidate_spans(line) for _, _, line in lines]
        features = [
            extract_span_features(line, span)
            for (_, _, line), spans in zip(lines, candidates)
            for span in spans
        ]
        probs = iter(
            self.trees.probabilities(_to_feature_matrix(pa.array(features))).tolist()
            if features
            else ()
        )
        spans_by_row = [[] for _ in texts]
        for (row, offset, line), spans in zip(lines, candidates):
            for (kind, start, end), prob in self._select(line, list(zip(spans, probs))):
                spans_by_row[row].append((kind, offset + start, offset + end, prob))
        return spans_by_row

    def _select(
        self, line: str, scored_spans: list[tuple[Span, float]]
    ) -> list[tuple[Span, float]]:
        """Select all rule-based spans, then non-overlapping candidates that meet their threshold, most probable first."""
        selected, covered = [], bytearray(len(line))
        eligible = [
            (span, prob)
            for span, prob in scored_spans
            if prob >= self.thresholds[span.kind]
        ]
        eligible.sort(
            key=lambda candidate: (-candidate[1], candidate[0].start - candidate[0].end)
        )
        for span, prob in [
            *((span, 1.0) for span in find_rule_based_spans(line)),
            *eligible,
        ]:
            if span.kind in RULE_BASED_KINDS or 1 not in covered[span.start : span.end]:
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
                selected.append((span, prob))
        return sorted(
            selected, key=lambda entry: (entry[0].start, _KIND_ORDER[entry[0].kind])
        )


def fit_pii_model(
    examples: DataFrame, precision: float = 0.98, max_candidates: int = 50_000
) -> PiiModel:
    """Train on texts annotated with ``spans`` (``kind``, ``start``, ``end``), e.g. from ``generate_synthetic_examples``.

    A candidate is labelled positive if it exactly matches an annotated span. At most ``max_candidates`` are sampled by
    text hash. Candidates from two thirds of the texts train the trees. The rest are held out to calibrate the trees and
    to find each kind's lowest threshold, starting at 0.5, that achieves ``precision``. A kind that never achieves it
    is not redacted.
    """
    texts = examples.select(text_or_empty().alias("text"), "spans").withColumn(
        "lot", F.xxhash64("text")
    )
    labelled = texts.mapInArrow(_label_candidates, from_arrow_schema(_LABELLED_SCHEMA))
    sample = labelled.orderBy(*_LABELLED_SCHEMA.names).limit(max_candidates).toArrow()
    labels = sample["personal"].to_numpy()
    kinds = sample["kind"].to_numpy()
    held_out = sample["lot"].to_numpy() % 3 == 0
    if len(set(zip(labels, held_out))) < 4:
        raise ValueError(
            "the examples have too few personal or too few harmless candidates to learn from"
        )

    features = _to_feature_matrix(sample["features"].combine_chunks())
    trees = BoostedTrees.fit(features[~held_out], labels[~held_out]).calibrated(
        features[held_out], labels[held_out]
    )
    probs = trees.probabilities(features)
    held_out_masks = {kind: held_out & (kinds == kind) for kind in CANDIDATE_KINDS}
    return PiiModel(
        trees,
        {
            kind: _find_threshold(probs[mask], labels[mask], precision)
            for kind, mask in held_out_masks.items()
        },
    )


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add a ``spans`` column of detected PII. Null text has none. Only rule-based spans of different kinds can overlap."""
    return docs.withColumn("spans", model.spans(text_or_empty()))


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as ``[EMAIL]``. Null text becomes an empty string.

    Overlapping spans are merged into one placeholder, using the kind of the first span.
    """
    return with_text(docs, F.coalesce(model.redacted(text_or_empty()), text_or_empty()))


def _redact_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _label_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for example in batch.to_pylist():
            annotated_spans = {
                (span["kind"], span["start"], span["end"])
                for span in example["spans"] or ()
            }
            for offset, line in iter_candidate_lines(example["text"]):
                for span in find_candidate_spans(line):
                    is_pii = (
                        span.kind,
                        offset + span.start,
                        offset + span.end,
                    ) in annotated_spans
                    rows.append(
                        (
                            example["lot"],
                            span.kind,
                            extract_span_features(line, span),
                            is_pii,
                        )
                    )
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_LABELLED_SCHEMA))
        )


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return to_byte_buffer(features)[0].reshape(len(features), -1)


def _find_threshold(probs: np.ndarray, labels: np.ndarray, precision: float) -> float:
    for threshold in np.arange(50, 100) / 100:
        if (
            selected_labels := labels[probs >= threshold]
        ).size and selected_labels.mean() >= precision:
            return float(threshold)
    return float("inf")
