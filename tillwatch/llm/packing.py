"""Pack documents into training sequences of several allowed lengths using best-fit decreasing bin packing.

A document is split only if it exceeds the maximum sequence length (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). The chunks are hash-partitioned into shards of bounded size, and each shard is packed by one task.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.byte_pairs import BytePairs
from tillwatch.llm.documents import select_keyed_texts
from tillwatch.session import prepare_session
from tillwatch.storage.scratch import materialize_counted

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)

_PIECE_COLUMNS = ("doc_id", "text_hash", "token_start", "n_tokens")
_PLAN_SCHEMA = (
    "doc_id bigint, text_hash bigint, token_start bigint, n_tokens bigint, "
    "sequence_id bigint, sequence_length bigint, sequence_tokens bigint, position bigint"
)


def estimate_transformer_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    model_width: int = 2048,
    overhead: float = 64,
) -> dict[int, float]:
    """Estimate the training cost of a sequence of each length, in token equivalents, regardless of padding.

    The cost is a fixed ``overhead``, plus a term linear in the length, plus a quadratic attention term that equals
    the linear term at a length of ``12 * model_width``.
    """
    return {
        length: overhead + length * (1 + length / (12 * model_width))
        for length in lengths
    }


def pack_documents(
    docs: DataFrame,
    tokenizer: BytePairs,
    costs: Mapping[int, float] | None = None,
    shard_documents: int = 2_000,
) -> DataFrame:
    """Count each document's tokens and build a packing plan with :func:`plan_sequences`.

    A null or empty text yields only the end-of-text token. Duplicate rows are packed once.
    """
    lengths_df = select_keyed_texts(docs).select(
        "document.doc_id",
        F.col("document.version").alias("text_hash"),
        tokenizer.count(F.col("text")).alias("length"),
    )
    return plan_sequences(lengths_df, costs, shard_documents)


def plan_sequences(
    lengths_df: DataFrame,
    costs: Mapping[int, float] | None = None,
    shard_documents: int = 2_000,
) -> DataFrame:
    """Return a plan with one row per chunk of each distinct ``doc_id`` and ``text_hash`` with a positive ``length``.

    A chunk covers ``n_tokens`` tokens from ``token_start`` and is placed at ``position`` in sequence ``sequence_id``,
    which has capacity ``sequence_length`` and holds ``sequence_tokens`` tokens. ``costs`` maps each allowed length to
    its cost and defaults to :func:`estimate_transformer_costs`. Ties are broken by id, so the plan does not depend on
    how the input is partitioned.
    """
    costs = dict(
        sorted((estimate_transformer_costs() if costs is None else costs).items())
    )
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError(
            "there must be a sequence length, and all lengths and costs must be positive"
        )
    max_length = max(costs)
    prepare_session(lengths_df.sparkSession)
    typed_df = lengths_df.select(
        *[F.col(name).cast("long") for name in ("doc_id", "text_hash", "length")]
    )
    distinct_df, n_documents = materialize_counted(typed_df.distinct())
    n_shards = max(1, math.ceil(n_documents / shard_documents))

    def pack_group(key: tuple, chunks: pa.Table) -> pa.Table:
        return _pack_shard(key[0].as_py(), chunks, costs)

    return (
        distinct_df.filter("length > 0")
        .withColumn(
            "token_start",
            F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(max_length))),
        )
        .withColumn(
            "n_tokens",
            F.least(F.col("length") - F.col("token_start"), F.lit(max_length)),
        )
        .select(
            *_PIECE_COLUMNS,
            F.pmod(F.xxhash64(*_PIECE_COLUMNS), F.lit(n_shards)).alias("shard"),
        )
        .groupBy("shard")
        .applyInArrow(pack_group, _PLAN_SCHEMA)
    )


def fill_sequences(
    plan_df: DataFrame, docs: DataFrame, tokenizer: BytePairs
) -> DataFrame:
    """Build the planned sequences: ``tokens``, padded with end-of-text, and ``boundaries``, the chunk end offsets."""
    tokens_df = (
        select_keyed_texts(docs)
        .distinct()
        .select("document", tokenizer.encode(F.col("text")).alias("tokens"))
    )
    doc_chunks_df = plan_df.groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct(*plan_df.columns)).alias("pieces")
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("document.doc_id")) & (
        F.col("text_hash") == F.col("document.version")
    )
    token_slices = F.expr(
        "transform(pieces, piece -> named_struct('sequence_id', piece.sequence_id, 'length', piece.sequence_length, "
        "'end', piece.position + piece.n_tokens, 'tokens', slice(tokens, piece.token_start + 1, piece.n_tokens)))"
    )
    packed_tokens = F.flatten("pieces.tokens")
    padding = F.array_repeat(
        F.lit(tokenizer.end_of_text),
        (F.col("length") - F.size(packed_tokens)).cast("int"),
    )
    return (
        doc_chunks_df.join(tokens_df, join_condition)
        .select(F.inline(token_slices))
        .groupBy("sequence_id", "length")
        .agg(F.sort_array(F.collect_list(F.struct("end", "tokens"))).alias("pieces"))
        .select(
            "sequence_id",
            F.concat(packed_tokens, padding).alias("tokens"),
            F.col("pieces.end").alias("boundaries"),
        )
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack chunks largest first, returning each chunk's bin, its offset in that bin, and each bin's token count.

    ``sizes`` must be sorted in ascending order. Each chunk goes into the open bin where it leaves the least free
    space. If it fits in none, a new bin is opened with the length that has the lowest cost per token, based on how
    many tokens the remaining chunks could fill it with.
    """
    prefix_sums = [0, *accumulate(sizes)]
    bin_ids = [0] * len(sizes)
    positions = [0] * len(sizes)
    bin_loads = []
    open_bins = []
    for chunk_index in reversed(range(len(sizes))):
        best_fit_index = bisect_left(open_bins, (sizes[chunk_index],))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            eligible_lengths = [
                length for length in costs if length >= sizes[chunk_index]
            ]
            free_space = min(
                eligible_lengths,
                key=lambda length: costs[length]
                / _estimate_greedy_fill(length, sizes, prefix_sums, chunk_index + 1),
            )
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bin_ids[chunk_index], positions[chunk_index] = bin_id, bin_loads[bin_id]
        bin_loads[bin_id] += sizes[chunk_index]
        if free_space > sizes[chunk_index]:
            insort(open_bins, (free_space - sizes[chunk_index], bin_id))
    return bin_ids, positions, bin_loads


def _estimate_greedy_fill(
    capacity: int, sizes: Sequence[int], prefix_sums: list[int], n_pending: int
) -> int:
    """Return a bin's token count after repeatedly adding the largest of the first ``n_pending`` chunks that fits."""
    free_space = capacity
    while n_pending := bisect_right(sizes, free_space, hi=n_pending):
        start = bisect_left(prefix_sums, prefix_sums[n_pending] - free_space)
        free_space = free_space - prefix_sums[n_pending] + prefix_sums[start]
        n_pending = start
    return capacity - free_space


def _pack_shard(
    shard_id: int, chunks: pa.Table, costs: Mapping[int, float]
) -> pa.Table:
    chunks = chunks.select(_PIECE_COLUMNS).sort_by(
        [(name, "ascending") for name in ("n_tokens", *_PIECE_COLUMNS[:-1])]
    )
    bin_ids, positions, bin_loads = map(
        np.array, pack_best_fit(chunks["n_tokens"].to_pylist(), costs)
    )
    sequence_lengths = np.array(
        [
            min((length for length in costs if length >= load), key=costs.get)
            for load in bin_loads
        ]
    )
    placement_columns = {
        "sequence_id": shard_id << 32 | bin_ids,
        "sequence_length": sequence_lengths[bin_ids],
        "sequence_tokens": bin_loads[bin_ids],
        "position": positions,
    }
    return pa.table({name: chunks[name] for name in _PIECE_COLUMNS} | placement_columns)
