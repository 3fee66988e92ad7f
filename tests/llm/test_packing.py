"""Tests for token counting and best-fit sequence packing."""

import base64
import random
from collections import defaultdict

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents, create_edge_case_documents
from tests.support import to_multiset, create_df
from tillwatch.llm import queries
from tillwatch.llm.byte_pairs import SPLIT_PATTERN, BytePairs
from tillwatch.llm.packing import (
    pack_best_fit,
    fill_sequences,
    pack_documents,
    plan_sequences,
    estimate_transformer_costs,
)


@pytest.fixture(scope="module")
def tokenizer():
    return BytePairs.load()


@pytest.fixture(scope="module")
def encode_whole(tokenizer):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, tokenizer.rank_file.splitlines())
    }
    encoding = tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: [*encoding.encode_ordinary(text or ""), len(ranks)]


def build_packing_plan(spark, lengths, costs, **options):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return plan_sequences(
        create_df(spark, "doc_id bigint, text_hash bigint, length bigint", rows),
        costs,
        **options
    )


def brute_force_best_fit(sizes, costs):
    def estimate_fill(length, pending):
        fill = 0
        for size in pending:
            fill += size * (fill + size <= length)
        return fill

    bins, pending = [], sorted(sizes, reverse=True)
    while pending:
        candidates = [
            bin_ for bin_ in bins if bin_["fill"] + pending[0] <= bin_["length"]
        ]
        if not candidates:
            lengths = [length for length in costs if length >= pending[0]]
            candidates = [
                {
                    "length": min(
                        lengths,
                        key=lambda length: costs[length]
                        / estimate_fill(length, pending),
                    ),
                    "fill": 0,
                }
            ]
            bins += candidates
        min(candidates, key=lambda bin_: bin_["length"] - bin_["fill"])[
            "fill"
        ] += pending.pop(0)
    return [bin_["fill"] for bin_ in bins]


@given(st.lists(st.integers(1, 32), max_size=40))
def test_best_fit_matches_brute_force(sizes):
    costs = estimate_transformer_costs((8, 16, 32), model_width=8, overhead=1)
    assert pack_best_fit(sorted(sizes), costs)[2] == brute_force_best_fit(sizes, costs)


@pytest.mark.parametrize(
    "lengths, costs, sequences",
    [
        ([6, 6, 6], {10: 10, 20: 21}, [(20, 18)]),
        ([5, 5, 5, 5], {10: 10, 20: 21}, [(10, 10), (10, 10)]),
        ([17, 9, 3], {10: 10, 20: 12}, [(20, 20), (10, 9)]),
        ([45, 0, None], {10: 10, 20: 21}, [(20, 20), (20, 20), (10, 5)]),
    ],
    ids=[
        "a longer bin wastes less",
        "shorter bins cost less",
        "an underfilled bin is downsized",
        "long ones are cut",
    ],
)
def test_sequence_lengths_are_chosen_by_cost(spark, lengths, costs, sequences):
    plan = build_packing_plan(spark, lengths, costs).dropDuplicates(["sequence_id"])
    assert to_multiset(
        plan.select("sequence_length", "sequence_tokens")
    ) == to_multiset(sequences)


def test_equal_length_documents_are_balanced_across_shards(spark):
    plan = build_packing_plan(spark, [3] * 900, {9: 9}, shard_documents=100)
    shards = plan.groupBy(F.shiftright("sequence_id", 32)).count().collect()
    assert len(shards) == 9 and max(row["count"] for row in shards) < 150
    assert plan.select("sequence_id").distinct().count() < 300 + 9


def test_splitting_on_spaces_preserves_tokenization(spark, tokenizer, encode_whole):
    rng = random.Random(0)
    parts = [
        " ",
        " ",
        "\n",
        "\xa0",
        "\u3000",
        "\u2003",
        "\x1f",
        "\x85",
        "'s",
        "it",
        "é",
        "7",
        "!",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=size % 25)) for size in range(500)]
    tokenized = documents(spark, texts).select(
        "text", tokenizer.encode(F.col("text")), tokenizer.count(F.col("text"))
    )
    for text, token_ids, count in tokenized.collect():
        assert token_ids == encode_whole(text) and count == len(token_ids)


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer, encode_whole):
    plan = pack_documents(create_edge_case_documents(spark), tokenizer)
    sequences = {
        row.sequence_id: row
        for row in fill_sequences(
            plan, create_edge_case_documents(spark), tokenizer
        ).collect()
    }
    restored = defaultdict(list)
    for chunk in plan.orderBy("token_start").collect():
        sequence = sequences[chunk.sequence_id]
        end = chunk.position + chunk.n_tokens
        assert (
            len(sequence.tokens) == chunk.sequence_length and end in sequence.boundaries
        )
        restored[chunk.doc_id, chunk.text_hash] += sequence.tokens[chunk.position : end]
    assert sorted(restored.values()) == sorted(
        encode_whole(text) for _, text in set(EDGE_CASE_ROWS)
    )


def test_handles_empty_input(spark, tokenizer):
    assert pack_documents(documents(spark, []), tokenizer).isEmpty()


def test_query_uses_multiple_sequence_lengths_with_minimal_padding(
    spark, medium_tables
):
    sequences = (
        queries.packed_sequences(spark, medium_tables)
        .groupBy("sequence_id", "sequence_length")
        .sum("n_tokens")
    )
    _, lengths, token_counts = zip(*sequences.collect())
    assert len(set(lengths)) > 2 and all(map(int.__le__, token_counts, lengths))
    assert sum(token_counts) / sum(lengths) > 0.99
