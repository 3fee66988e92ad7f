"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import re
import time
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    create_edge_case_documents,
    prose,
)
from tests.support import to_multiset
from tillwatch.llm import queries
from tillwatch.llm.boosting import BoostedTrees
from tillwatch.llm.pii import find_pii, fit_pii_model, redact_pii
from tillwatch.llm.pii_examples import generate_synthetic_examples
from tillwatch.llm.pii_spans import (
    find_candidate_spans,
    find_rule_based_spans,
    iter_candidate_lines,
)


def reference_luhn_check(digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


FRAGMENTS = [
    *"@.-_+ (\né07",
    "a@b.c",
    "1.2",
    ".0255",
    "256",
    "4111 1111 1111 1111",
    "+1 555 0100",
]

REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 12 <= len(digits) <= 19 and reference_luhn_check(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 9 <= len(digits) <= 15),
}


def find_reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], list(map(int, re.findall("[0-9]", match[0]))))
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(
        generate_synthetic_examples(
            documents(spark, [prose(seed, 80) for seed in range(50)])
        )
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_rule_based_spans_match_reference_patterns(parts):
    text = "".join(parts)
    lines = iter_candidate_lines(text)
    actual = [
        (kind, offset + start, offset + end)
        for offset, line in lines
        for kind, start, end in find_rule_based_spans(line)
    ]
    assert sorted(actual) == sorted(find_reference_spans(text))


@pytest.mark.parametrize("unit", ["a", "1", "a@", "a.", "+1 ", ":", "a at ", "A1"])
def test_long_repetitive_lines_take_linear_time(unit):
    line = unit * 50_000
    start_time = time.process_time()
    find_rule_based_spans(line)
    find_candidate_spans(line)
    assert time.process_time() - start_time < 3


def test_boosted_trees_learn_feature_interaction_and_are_calibrated():
    rng = np.random.default_rng(0)
    features = rng.integers(10, size=(9000, 3)).astype(np.uint8)
    true_probs = np.where((features[:, 0] > 2) ^ (features[:, 2] > 6), 0.9, 0.2)
    labels = rng.random(9000) < true_probs
    trees = BoostedTrees.fit(features[:5000], labels[:5000], trees=8, depth=2)
    trees = trees.calibrated(features[5000:8000], labels[5000:8000])
    assert (
        np.abs(trees.probabilities(features[8000:]) - true_probs[8000:]).mean() < 0.03
    )


def test_high_precision_and_recall_on_held_out_examples(spark, model):
    examples = generate_synthetic_examples(
        documents(spark, ["other words than those that the model saw " * 9]), 8_000
    )
    held_out = examples.offset(6_000).withColumnRenamed("spans", "known")
    true_positives = false_negatives = false_positives = 0
    for row in find_pii(held_out, model).collect():
        if row.known:
            covered = any(
                span.start <= row.known[0].start and row.known[0].end <= span.end
                for span in row.spans
            )
            true_positives = true_positives + covered
            false_negatives = false_negatives + (not covered)
        else:
            false_positives += any(span.confidence < 1 for span in row.spans)
    assert (
        true_positives / (true_positives + false_negatives) > 0.9
        and false_positives / true_positives < 0.03
    )


def test_redaction_depends_on_context(spark, model):
    expected = {
        "Write to ann@mail.example or +44 20 7946 0000.": "Write to [EMAIL] or [PHONE].",
        "😀 from 10.0.0.17 4111111111111111 today": "😀 from [IP] [ACCOUNT_NUMBER] today",
        "first\nplease call 2025550147 soon": "first\nplease call [LOCAL_PHONE] soon",
        "it is (202) 555-0147, thanks": "it is [LOCAL_PHONE], thanks",
        "ask ann [at] mail [dot] org for it": "ask [SPELLED_EMAIL] for it",
        "ssn: 000-12-3456": "ssn: [NATIONAL_ID]",
        "pay to DE89 3704 0044 0532 0130 00 now": "pay to [IBAN] now",
        'token = "0f1e2d3c4b5a69788796a5b4c3d2e1f00f1e2d3c"': 'token = "[SECRET]"',
        "a 1.2.3.4@mail.example b": "a [EMAIL] b",
    }
    non_pii_texts = [
        "your order 2025550147 has left",
        "commit 0f1e2d3c4b5a69788796a5b4c3d2e1f00f1e2d3c fixes it",
        "on 2024-02-17 at 12:45:21, version 3.14.1, ISBN 978-3-1614-8410-0",
    ]
    texts = [*expected, *non_pii_texts]
    redacted = (
        redact_pii(documents(spark, texts).withColumn("n_chars", F.lit(0)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in redacted] == [*expected.values(), *non_pii_texts]
    assert all(row.n_chars == len(row.text) for row in redacted)


def test_edge_case_rows_pass_through_unredacted(spark, model):
    redacted = redact_pii(create_edge_case_documents(spark), model)
    assert to_multiset(redacted.select("doc_id", "text")) == to_multiset(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )
    assert_extra_columns_preserved(redacted)
    assert find_pii(documents(spark, []), model).isEmpty()


def test_fit_raises_without_candidate_spans(spark):
    with pytest.raises(ValueError, match="too few"):
        fit_pii_model(generate_synthetic_examples(documents(spark, []), count=0))


def test_query_includes_all_rule_based_spans_and_ignores_plain_text(
    spark, medium_tables
):
    table = pq.read_table(f"{medium_tables}/documents.parquet")
    texts = dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    for row in queries.personal_data(spark, medium_tables).collect():
        expected_spans = [
            ":".join(map(str, span)) for span in find_reference_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == sha256(",".join(expected_spans).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected_spans)
        assert set(expected_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]", texts[row.doc_id])
