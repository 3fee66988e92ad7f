"""Tests for MinHash signatures, union-find and near-duplicate detection against a brute-force reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    brute_force_components,
    documents,
    replace_random_words,
    create_edge_case_documents,
    prose,
    run_corpus_sql,
)
from tests.support import to_multiset, create_df
from tillwatch.llm import queries, queries_sql
from tillwatch.llm.arrays import align_batches_to_groups
from tillwatch.llm.minhash import HyperMinHash, MinHash
from tillwatch.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillwatch.llm.union_find import union_find
from tillwatch.storage.scratch import Workspace


def generate_signature_pairs(
    sketch: MinHash, num_pairs: int, num_shared: int, num_unique: int
):
    """Return the left and right signatures and set sizes for ``num_pairs`` pairs of random sets."""
    elements = np.random.default_rng(num_shared + num_unique).integers(
        2**64, size=(num_pairs, num_shared + 2 * num_unique), dtype=np.uint64
    )
    sizes = np.full(num_pairs, num_shared + num_unique)
    sides = (elements[:, : num_shared + num_unique], elements[:, num_unique:])
    return *[sketch.signatures(side.reshape(-1), sizes) for side in sides], sizes, sizes


@pytest.mark.parametrize("sketch", [HyperMinHash(50, 5), MinHash(16, 5)])
@pytest.mark.parametrize("own", [1, 10, 300])
def test_jaccard_estimates_are_unbiased_and_lsh_bands_meet_expected_recall(sketch, own):
    a, b, *sizes = generate_signature_pairs(sketch, 1000, 6 * own, own)
    assert sketch.estimate(a, b, *sizes).mean() == pytest.approx(0.75, abs=0.005)
    assert sketch.may_reach(0.75, a, b, *sizes).all()
    assert (sketch.band_keys(a) == sketch.band_keys(b)).any(
        axis=1
    ).mean() >= sketch.recall(0.75) - 0.01


@pytest.mark.parametrize("size", [20, 2000])
def test_estimate_corrects_for_random_collisions_between_disjoint_sets(size):
    sketch = HyperMinHash(50, 5)
    a, b, *sizes = generate_signature_pairs(sketch, 4000, 0, size)
    assert abs(sketch.estimate(a, b, *sizes).mean()) < (a == b).mean() / 4


@pytest.mark.parametrize("sketch", [HyperMinHash(50, 5), MinHash(16, 5)])
def test_multiplicative_fixed_points_yield_mostly_distinct_registers(sketch):
    signatures = sketch.signatures(
        np.array([0, 1 << 31, 1 << 63], np.uint64), np.ones(3, np.int64)
    )
    assert all(len(set(registers)) > 0.9 * sketch.registers for registers in signatures)


def test_groups_are_not_split_across_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [], [1], [2, 2], [2, 3], [4])
    ]
    assert [
        batch["key"].to_pylist() for batch in align_batches_to_groups(batches, "key")
    ] == [[1, 1, 1], [2, 2, 2], [3], [4]]


@pytest.mark.parametrize("shard_links", [1000, 40])
def test_union_find_handles_chain_and_star_graphs_in_one_or_many_shards(
    spark, shard_links
):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((node, 999) for node in range(100, 200)),
        (500, 500),
        (999, 100),
    ]
    with Workspace(spark) as workspace:
        forest = to_multiset(
            union_find(
                create_df(spark, "id bigint, root bigint", edges),
                len(edges),
                workspace,
                shard_links,
            )
        )
    assert forest == to_multiset(
        [
            *((node, 0) for node in range(1, 60)),
            *((node, 100) for node in [*range(101, 200), 999]),
        ]
    )


def get_word_shingles(text: str) -> set:
    words = text.split(" ")
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


@pytest.mark.parametrize("block_items", [256, 4])
def test_dense_and_near_threshold_clusters_match_brute_force(spark, block_items):
    base, passage = prose(1, 150), prose(2, 80)
    texts = [replace_random_words(base, seed, 1 + seed % 6) for seed in range(80)]
    texts += [f"{passage} {prose(seed, seed % 40)}" for seed in range(101, 180)]
    for step in range(15):
        texts.append(replace_random_words(texts[-1], step, 2))
    texts += [base] * 20 + [prose(seed, 60) for seed in range(200, 220)]
    random.Random(0).shuffle(texts)

    shingles = dict(enumerate(get_word_shingles(text.strip()) for text in texts))
    expected = brute_force_components(
        shingles, lambda a, b: 100 * len(a & b) >= 75 * len(a | b)
    )
    assert 30 < len(set(expected.values())) < 150
    assert to_multiset(
        find_near_duplicate_groups(documents(spark, texts), block_items=block_items)
    ) == to_multiset(
        (doc_id, len(shingles[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in expected.items()
    )


def test_threshold_is_inclusive_and_normalization_is_ascii_only(spark):
    texts = [
        "a b c d e f g",
        "A\tb  c\nd e f g h",
        "k l m n o p",
        "k l m n o p q",
        "É x",
        "é x",
        " é\vX",
        "é\xa0x",
    ]
    groups = (
        find_near_duplicate_groups(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.component_id for row in groups] == [0, 0, 2, 3, 4, 5, 5, 7]
    assert [row.n_shingles for row in groups] == [3, 4, 2, 3, 1, 1, 1, 1]


def test_keeps_each_distinct_edge_case_row_once(spark):
    deduped = drop_near_duplicates(create_edge_case_documents(spark))
    assert to_multiset(deduped.select("doc_id")) == to_multiset(
        (doc_id,) for doc_id in (1, 2, 3, 4, 5, 6, 6, 7, None)
    )
    assert deduped.columns == create_edge_case_documents(spark).columns
    assert_extra_columns_preserved(deduped)


def test_prefers_document_with_non_null_id(spark):
    docs = create_df(
        spark, "doc_id bigint, text string", [(None, "same words"), (9, "same words")]
    )
    assert to_multiset(find_near_duplicate_groups(docs)) == to_multiset(
        [(None, 1, 9, False), (9, 1, 9, True)]
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_sql(spark, medium_tables):
    expected = run_corpus_sql(medium_tables, queries_sql.NEAR_DUPLICATES)
    assert False in expected["kept"].to_pylist()
    assert to_multiset(queries.near_duplicates(spark, medium_tables)) == to_multiset(
        expected
    )
