"""Tests for fuzzy line deduplication."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    brute_force_components,
    documents,
    replace_random_words,
    create_edge_case_documents,
    prose,
)
from tests.support import to_multiset
from tillwatch.llm import queries
from tillwatch.llm.lines import drop_duplicate_lines, strip_duplicate_lines


def brute_force_line_dedup(texts: dict[int, str]) -> list[tuple]:
    lines = {doc_id: text.split("\n") for doc_id, text in texts.items()}
    normalized = {
        (doc_id, i): line.strip().lower()
        for doc_id in lines
        for i, line in enumerate(lines[doc_id])
    }
    shingles = {
        key: {line[n : n + 7] for n in range(max(len(line) - 6, 1))}
        for key, line in normalized.items()
        if line
    }

    def is_similar(a: set, b: set) -> bool:
        return 0.8 <= len(a) / len(b) <= 1.25 and 100 * len(a & b) >= 80 * len(a | b)

    components = brute_force_components(shingles, is_similar)
    rows = []
    for doc_id, doc_lines in lines.items():
        deduped = [
            line
            for i, line in enumerate(doc_lines)
            if components.get((doc_id, i), (doc_id, i)) == (doc_id, i)
        ]
        rows.append(
            (
                doc_id,
                "\n".join(deduped),
                sum(bool(line.strip()) for line in doc_lines),
                len(doc_lines) - len(deduped),
            )
        )
    return rows


def test_keeps_first_similar_line_unchanged(spark):
    notice = (
        "All rights reserved by the publisher of this made-up magazine, in the year"
    )
    texts = [
        f"Hi\n\n  {notice} 2023\r\nhi",
        f"{notice.upper()} 2024\n\nown words\n",
        f"{notice} 2023",
    ]
    docs = documents(spark, texts).withColumn("n_chars", F.lit(-1))
    cleaned = [f"Hi\n\n  {notice} 2023\r", "\nown words\n", ""]
    assert to_multiset(drop_duplicate_lines(docs)) == to_multiset(
        [
            (0, cleaned[0], len(cleaned[0]), 3, 1),
            (1, cleaned[1], len(cleaned[1]), 2, 1),
            (2, "", 0, 1, 1),
        ]
    )
    assert to_multiset(strip_duplicate_lines(docs).drop("n_chars")) == to_multiset(
        enumerate(cleaned[:2])
    )


def test_dense_clusters_and_transitive_chains_match_brute_force(spark):
    lines = [replace_random_words(prose(1, 60), seed, seed % 4) for seed in range(90)]
    for step in range(20):
        lines.append(replace_random_words(lines[-1], 100 + step, 2))
    lines += [f"{prose(2, 30)} {prose(seed, 12)}" for seed in range(200, 240)]
    texts = {doc_id: "\n".join(lines[doc_id::30]) for doc_id in range(30)}
    assert to_multiset(
        drop_duplicate_lines(documents(spark, texts), block_items=4)
    ) == to_multiset(brute_force_line_dedup(texts))


def test_query_matches_brute_force(spark, small_tables):
    table = pq.read_table(f"{small_tables}/documents.parquet")
    expected = brute_force_line_dedup(
        dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    )
    assert to_multiset(queries.deduplicated_lines(spark, small_tables)) == to_multiset(
        expected
    )


def test_keeps_each_distinct_edge_case_row_once(spark):
    cleaned = strip_duplicate_lines(create_edge_case_documents(spark))
    assert to_multiset(cleaned.select("doc_id", "text")) == to_multiset(
        {(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS}
    )
    assert cleaned.columns == create_edge_case_documents(spark).columns
    assert_extra_columns_preserved(cleaned)


def test_deduplicates_lines_of_null_characters(spark):
    # Synthetic input simulating text from a zero-padded file.
    texts = ["\0" * 7, "\0" * 40 + "\nown words"]
    assert to_multiset(drop_duplicate_lines(documents(spark, texts))) == to_multiset(
        [(0, texts[0], 1, 0), (1, "own words", 2, 1)]
    )


def test_finds_similar_lines_after_multibyte_characters_and_invalid_utf8(spark):
    # Synthetic input: the second text starts with invalid UTF-8 bytes.
    line = prose(1, 40)
    rows = [
        (0, f"語😀\n{line}".encode()),
        (1, b"\xff\xfe\n" + f"{line}!\nend".encode()),
    ]
    raw = spark.createDataFrame(rows, "doc_id bigint, text binary")
    cleaned = drop_duplicate_lines(raw.withColumn("text", F.col("text").cast("string")))
    assert to_multiset(cleaned) == to_multiset(
        [(0, f"語😀\n{line}", 2, 0), (1, "\ufffd\ufffd\nend", 3, 1)]
    )


def test_handles_empty_input(spark):
    assert drop_duplicate_lines(documents(spark, [])).isEmpty()


def test_preserves_line_positions_across_signature_batches(spark):
    last_lines = [prose(seed, 12) for seed in range(3)]
    docs = documents(
        spark,
        [
            f"{prose(9, 20)}\n" * 25_000 + f"\t\x0b\x0c\r \n{line}"
            for line in last_lines
        ],
    ).coalesce(1)
    cleaned = [f"\t\x0b\x0c\r \n{line}" for line in last_lines]
    assert to_multiset(drop_duplicate_lines(docs)) == to_multiset(
        [
            (0, f"{prose(9, 20)}\n{cleaned[0]}", 25_001, 24_999),
            *[(n, cleaned[n], 25_001, 25_000) for n in (1, 2)],
        ]
    )
