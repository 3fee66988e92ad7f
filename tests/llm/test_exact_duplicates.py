"""Tests for the cuckoo filter and the exact-duplicate index built on it."""

from hashlib import sha256
from itertools import count

import pytest

from tests.llm.corpus import documents, create_edge_case_documents, run_corpus_sql
from tests.support import to_multiset
from tillwatch.llm import queries, queries_sql
from tillwatch.llm.cuckoo import CuckooFilter, FilterFullError
from tillwatch.llm.exact_duplicates import DigestIndex, find_exact_duplicate_groups


def digest(value: object) -> bytes:
    return sha256(str(value).encode()).digest()


def collect_dedup_results(df):
    return to_multiset(df.drop("text_sha256"))


def test_filter_has_no_false_negatives_and_supports_deletion():
    members = [digest(number) for number in range(7_500)]
    cuckoo = CuckooFilter(bytes(CuckooFilter.holding(members, 0)))
    assert cuckoo.capacity == 8192
    assert sum(digest(-number) in cuckoo for number in range(1, 40_000)) < 15
    for removed in members[::2]:
        cuckoo.remove(removed)
    assert all(member in cuckoo for member in members[1::2])
    assert sum(removed in cuckoo for removed in members[::2]) < 5


def test_adding_to_full_filter_raises():
    cuckoo = CuckooFilter.holding([], 8)
    with pytest.raises(FilterFullError):
        for number in range(9):
            cuckoo.add(digest(number))


def test_index_resizes_persists_and_supports_deletion(spark, tmp_path):
    def open_index() -> DigestIndex:
        return DigestIndex(spark, str(tmp_path), buckets=2)

    def count_filter_bytes() -> int:
        return sum(len(row.slots) for row in open_index().filters.read().collect())

    first = open_index().insert(
        documents(spark, {5: "a  b", 3: "a\tb", 4: "c", 6: " c"})
    )
    assert collect_dedup_results(first) == to_multiset(
        [(3, 3, 2, True), (5, 3, 2, False), (4, 4, 1, True), (6, 6, 1, True)]
    )
    initial_bytes = count_filter_bytes()

    new_texts = {doc_id: f"text {doc_id}" for doc_id in range(100, 400)}
    second = open_index().insert(documents(spark, {1: "a b", **new_texts}))
    assert collect_dedup_results(second) == to_multiset(
        [(1, 3, 3, False), *((doc_id, doc_id, 1, True) for doc_id in new_texts)]
    )
    assert count_filter_bytes() > 10 * initial_bytes

    open_index().delete(documents(spark, ["a b", "never stored"]))
    assert to_multiset(
        open_index().find(documents(spark, ["a b", "c", "text  399", "new"]))
    ) == to_multiset([(1, 4), (2, 399)])
    assert collect_dedup_results(
        open_index().insert(documents(spark, {9: "a b"}))
    ) == to_multiset([(9, 9, 1, True)])


def test_false_positive_is_kept_and_stays_indexed_after_deleting_colliding_entry(
    spark, tmp_path
):
    cuckoo = CuckooFilter.holding([digest("original")], 0)
    colliding_text = next(str(number) for number in count() if digest(number) in cuckoo)
    index = DigestIndex(spark, str(tmp_path), buckets=1)
    index.insert(documents(spark, {1: "original"}))
    assert collect_dedup_results(
        index.insert(documents(spark, {2: colliding_text}))
    ) == to_multiset([(2, 2, 1, True)])
    index.delete(documents(spark, ["original"]))
    assert to_multiset(
        index.find(documents(spark, ["original", colliding_text]))
    ) == to_multiset([(1, 2)])


def test_handles_edge_case_rows(spark):
    singletons = [(doc_id, doc_id, 1, True) for doc_id in (3, 4, 5, 6, 6, 7, None)]
    assert collect_dedup_results(
        find_exact_duplicate_groups(create_edge_case_documents(spark))
    ) == to_multiset([(1, 1, 2, True), (2, 1, 2, False), *singletons])


def test_handles_empty_input(spark):
    assert find_exact_duplicate_groups(documents(spark, [])).isEmpty()


def test_query_matches_sql(spark, medium_tables):
    expected = run_corpus_sql(medium_tables, queries_sql.EXACT_DUPLICATES)
    assert False in expected["kept"].to_pylist()
    assert to_multiset(queries.exact_duplicates(spark, medium_tables)) == to_multiset(
        expected
    )
