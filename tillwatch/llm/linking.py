"""Cluster similar texts with MinHash LSH, without capping bucket sizes or materializing all pairs in a bucket.

The result is equivalent to estimating the similarity of every pair that shares a bucket and then verifying it on the
full shingle sets:

1. Deduplicate texts with the same normalized form into one item.
2. Verify every item against one pivot per bucket. This connects a group of near-duplicates of any size in
   linear time.
3. Only pairs from different connected components can still affect the result. Split the buckets that contain such
   pairs into tiles of bounded size, and screen the signatures within each tile.
4. Tile the remaining candidates again, this time with their texts, and compute a spanning forest for each tile.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    from_byte_buffer,
    sizes_to_offsets,
    to_byte_buffer,
    mix_bits,
    align_batches_to_groups,
)
from tillwatch.llm.minhash import MinHash
from tillwatch.llm.shingles import Shingling
from tillwatch.llm.union_find import union_find
from tillwatch.operators.skew import join_lookup
from tillwatch.session import get_shuffle_partitions
from tillwatch.storage.scratch import Workspace

BLOCK_ITEMS = 256

# An item with more shingles than this counts as proportionally more than one item when sizing blocks.
_SHINGLES_PER_ITEM = 1000

_KEYS_PER_RANGE = 200_000

# Small tiles are verified together in batches of roughly this many shingles.
_SHINGLES_PER_BATCH = 1 << 15


def cluster_similar_items(
    signatures_df: DataFrame,
    add_text: Callable[[DataFrame], DataFrame],
    shingling: Shingling,
    workspace: Workspace,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return one row per ``digest`` with its minimum ``place`` and, as ``first``, the minimum ``place`` in its cluster.

    ``signatures_df`` has an orderable ``place`` and the fields of :meth:`Shingling.signed`, for texts that have shingles.
    ``add_text`` adds a ``text`` column to rows with a ``place``; it is called once, and only for items that share a
    bucket. A tile is a pair of blocks of about ``block_items`` items each; the block size does not affect the result.
    The returned DataFrame is valid until ``workspace`` is closed.
    """
    deduplicated_df = signatures_df.groupBy("digest").agg(
        F.min("place").alias("place"),
        F.first("size").alias("size"),
        F.first("signature").alias("signature"),
    )
    items_df, item_count = workspace.store_counted(
        deduplicated_df.withColumn("id", F.monotonically_increasing_id())
    )
    members_df, member_count = workspace.store_counted(
        _find_shared_buckets(items_df, item_count, shingling.sketch)
    )
    if not member_count:
        return items_df.select("digest", "place", F.col("place").alias("first"))

    # Recomputing signatures for the few candidates is cheaper than carrying all signatures through the join.
    texts_df = add_text(
        items_df.select("id", "place").join(members_df, "id", "left_semi")
    )
    with_signatures_df = texts_df.withColumn("signed", shingling.signed(F.col("text")))
    candidates_df = workspace.store(
        with_signatures_df.select(
            "id", "place", "text", "signed.size", "signed.signature"
        )
    )
    forest_df = _SimilarityLinker(
        candidates_df, shingling, workspace, block_items
    ).forest(members_df)

    labeled_df = _with_component(candidates_df.select("id", "place"), forest_df)
    canonical_df = join_lookup(
        labeled_df.drop("place"),
        labeled_df.groupBy("component").agg(F.min("place").alias("first")),
        "component",
    )
    return items_df.join(canonical_df, "id", "left").select(
        "digest", "place", F.coalesce("first", "place").alias("first")
    )


def _find_shared_buckets(
    items_df: DataFrame, item_count: int, sketch: MinHash
) -> DataFrame:
    """Return ``bucket`` and ``id`` for every band in which one of the ``item_count`` items collides with another.

    Band keys are packed for the shuffle into one row per batch and key range. Two members are enough to show that a
    bucket is shared, so each batch sends only two to the bucket's range. The remaining members of a hot bucket are
    hash-partitioned by id to avoid skew.
    """
    ranges = max(
        get_shuffle_partitions(items_df.sparkSession),
        math.ceil(item_count * sketch.bands / _KEYS_PER_RANGE),
    )
    packed_keys_df = items_df.select("id", "signature").mapInArrow(
        partial(_partition_band_keys, sketch=sketch, ranges=ranges),
        "range bigint, buckets binary, ids binary, surplus binary",
    )
    return packed_keys_df.groupBy("range").applyInArrow(
        _filter_shared_bucket_members, "bucket bigint, id bigint"
    )


def _with_component(df: DataFrame, forest_df: DataFrame) -> DataFrame:
    return (
        df.join(forest_df, "id", "left")
        .withColumn("component", F.coalesce("root", "id"))
        .drop("root")
    )


class _SimilarityLinker:
    """Finds similarity edges in ``candidates_df``, which has ``id``, ``text``, ``size`` and ``signature`` columns."""

    def __init__(
        self,
        candidates_df: DataFrame,
        shingling: Shingling,
        workspace: Workspace,
        block_items: int,
    ):
        self.candidates = candidates_df
        self.shingling = shingling
        self.work = workspace
        self.block_items = block_items

    def forest(self, members_df: DataFrame) -> DataFrame:
        """Return ``id`` and ``root`` for every item connected to one with a smaller id, directly or transitively."""
        pivots_df = members_df.groupBy("bucket").agg(
            F.min("id").alias("pivot"), F.count("*").alias("members")
        )
        non_pivots_df, uncompared_count = self.work.store_counted(
            join_lookup(members_df, pivots_df, "bucket").where("id != pivot"),
            "members > 2",
        )
        pivot_edges_df, pivot_edge_count = self.work.store_counted(
            self._links_to_pivots(non_pivots_df)
        )
        forest_df = union_find(pivot_edges_df, pivot_edge_count, self.work)
        if not uncompared_count:
            return forest_df

        sizes_df = _with_component(self.candidates.select("id", "size"), forest_df)
        remaining_df, hot_member_count = self.work.store_counted(
            non_pivots_df.where("members > 2").join(sizes_df, "id").drop("pivot"),
            f"members > {self.block_items}",
        )
        screened_df = self._suspects(
            self._without_loners(remaining_df) if hot_member_count else remaining_df
        )
        unverified_df, unverified_count = self.work.store_counted(screened_df)
        if not unverified_count:
            return forest_df
        new_edges_df, new_edge_count = self.work.store_counted(
            self._verified(self._tiles(unverified_df).drop("size", "major"))
        )
        return (
            union_find(
                forest_df.unionByName(new_edges_df),
                pivot_edge_count + new_edge_count,
                self.work,
            )
            if new_edge_count
            else forest_df
        )

    def _links_to_pivots(self, non_pivots_df: DataFrame) -> DataFrame:
        pairs_df = non_pivots_df.select("pivot", "id").distinct()
        tiled_df = pairs_df.selectExpr(
            "xxhash64(pivot, id) AS tile", "explode(array(pivot, id)) AS id"
        )
        return self._verified(
            tiled_df.withColumns({"side": F.col("id"), "component": F.col("id")}),
            only_pairs=True,
        )

    def _without_loners(self, members_df: DataFrame) -> DataFrame:
        """Prune texts from hot buckets when they share a common passage but are otherwise unique.

        A shingle that occurs in only one item across these buckets cannot contribute to any overlap. An item with too
        many unique shingles therefore cannot match any of the others. Counting them takes linear time, whereas
        pairwise screening would take quadratic time.
        """
        hot_buckets_df, hot_bucket_count = self.work.store_counted(
            self._layout(members_df).where("minor_blocks > 1").select("bucket")
        )
        if not hot_bucket_count:
            return members_df
        hot_members_df = members_df.join(hot_buckets_df, "bucket", "left_semi")
        unmatchable_df = (
            self.candidates.join(hot_members_df, "id", "left_semi")
            .select(
                "id",
                "size",
                F.explode(self.shingling.hashes(F.col("text"))).alias("shingle"),
            )
            .groupBy("shingle")
            .agg(
                F.min("id").alias("id"),
                F.min("size").alias("size"),
                F.count("*").alias("holders"),
            )
            .where("holders = 1")
            .groupBy("id", "size")
            .agg(F.count("*").alias("private"))
            .where(
                100 * (F.col("size") - F.col("private"))
                < self.shingling.percent * F.col("size")
            )
        )
        pruned_df = hot_members_df.join(unmatchable_df, "id", "left_anti")
        return self.work.store(
            members_df.join(hot_buckets_df, "bucket", "left_anti").unionByName(
                pruned_df
            )
        )

    def _suspects(self, members_df: DataFrame) -> DataFrame:
        """Return the members whose signature is similar to one from another component in the same bucket.

        Rows are re-keyed with the bucket's largest component as their new ``bucket``. This merges the many buckets
        that a large component shares with the same outside items, so its texts are not shuffled once per band.
        """
        with_signatures_df = self._tiles(members_df).join(
            self.candidates.select("id", "signature"), "id"
        )
        return self._per_tile(
            with_signatures_df,
            _screen_candidates,
            "bucket bigint, id bigint, component bigint, size bigint",
        ).distinct()

    def _verified(self, tiled_df: DataFrame, only_pairs: bool = False) -> DataFrame:
        with_texts_df = tiled_df.join(self.candidates.drop("place"), "id")
        return self._per_tile(
            with_texts_df, _verify_candidates, "id bigint, root bigint", only_pairs
        )

    def _layout(self, members_df: DataFrame) -> DataFrame:
        """Return each multi-component bucket's largest (``major``) component and block counts for it and the rest."""
        weight = F.greatest(F.col("size"), F.lit(_SHINGLES_PER_ITEM))
        block_capacity = self.block_items * _SHINGLES_PER_ITEM
        return (
            members_df.groupBy("bucket", "component")
            .agg(F.sum(weight).alias("room"))
            .groupBy("bucket")
            .agg(
                F.max(F.struct("room", "component")).alias("major"),
                F.sum("room").alias("room"),
            )
            .where("room > major.room")
            .select(
                "bucket",
                F.col("major.component").alias("major"),
                F.ceil(F.col("major.room") / block_capacity).alias("major_blocks"),
                F.ceil((F.col("room") - F.col("major.room")) / block_capacity).alias(
                    "minor_blocks"
                ),
            )
        )

    def _tiles(self, members_df: DataFrame) -> DataFrame:
        """Replicate each member into one ``tile`` per block that it must be compared with.

        Blocks of the largest component are never paired with each other, and rows with the same ``side`` are not
        compared. When a block is paired with itself, every row gets a distinct ``side``.
        """
        in_major = F.col("component") == F.col("major")
        minor_blocks = F.col("minor_blocks")
        id_hash = F.xxhash64("id")
        block = F.when(
            in_major, minor_blocks + F.pmod(id_hash, "major_blocks")
        ).otherwise(F.pmod(id_hash, minor_blocks))
        partner_count = minor_blocks + F.when(in_major, 0).otherwise(
            F.col("major_blocks")
        )
        return (
            join_lookup(members_df, self._layout(members_df), "bucket")
            .withColumn("block", block)
            .withColumn("partner", F.explode(F.sequence(F.lit(0), partner_count - 1)))
            .select(
                F.xxhash64(
                    "bucket",
                    F.least("block", "partner"),
                    F.greatest("block", "partner"),
                ).alias("tile"),
                F.when(F.col("block") == F.col("partner"), F.col("id"))
                .otherwise(-1 - F.col("block"))
                .alias("side"),
                *("id", "component", "size", "major"),
            )
        )

    def _per_tile(
        self,
        tiled_df: DataFrame,
        map_func: Callable,
        schema: str,
        only_pairs: bool = False,
    ) -> DataFrame:
        # AQE coalesces partitions by byte size, which reflects the cost of pairs but not of comparisons in larger tiles.
        num_partitions = get_shuffle_partitions(tiled_df.sparkSession)
        partitioned_df = (
            tiled_df.repartition("tile")
            if only_pairs
            else tiled_df.repartition(num_partitions, "tile")
        )
        return partitioned_df.sortWithinPartitions("tile").mapInArrow(
            partial(map_func, shingling=self.shingling), schema
        )


def _get_signature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return to_byte_buffer(batch["signature"])[0].view(np.uint16).reshape(len(batch), -1)


def _partition_band_keys(
    batches: Iterable[pa.RecordBatch], sketch: MinHash, ranges: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        buckets = sketch.band_keys(_get_signature_matrix(batch)).reshape(-1)
        ids = np.repeat(batch["id"].to_numpy(), sketch.bands)
        is_surplus = pd.Index(buckets).duplicated()
        is_surplus[is_surplus] = pd.Index(buckets[is_surplus]).duplicated()
        range_ids = (
            np.where(is_surplus, mix_bits(ids.view(np.uint64)), buckets.view(np.uint64))
            % ranges
        )
        order = np.argsort(range_ids.astype(np.min_scalar_type(ranges)), kind="stable")
        sizes = np.bincount(range_ids.view(np.int64))
        offsets = sizes_to_offsets(sizes[sizes > 0])
        columns = {"buckets": buckets, "ids": ids, "surplus": is_surplus}
        packed = {
            name: from_byte_buffer(values[order], offsets * values.itemsize)
            for name, values in columns.items()
        }
        yield pa.record_batch({"range": np.flatnonzero(sizes), **packed})


def _filter_shared_bucket_members(parcels: pa.Table) -> pa.Table:
    buckets, ids, is_surplus = (
        to_byte_buffer(parcels[name].combine_chunks())[0]
        for name in ("buckets", "ids", "surplus")
    )
    members = pa.table({"bucket": buckets.view(np.int64), "id": ids.view(np.int64)})
    return members.filter(
        is_surplus.view(bool) | pd.Index(buckets.view(np.int64)).duplicated(keep=False)
    )


def _find_candidate_pairs(
    batch: pa.RecordBatch, shingling: Shingling
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of pairs that share a tile, are not yet connected and have similar signatures."""
    tile, side, component, size = (
        batch[name].to_numpy() for name in ("tile", "side", "component", "size")
    )
    signatures = _get_signature_matrix(batch)
    remaining_in_tile = np.searchsorted(tile, tile, side="right") - np.arange(
        1, len(batch) + 1
    )
    indices = np.arange(len(batch))
    for offset in range(1, remaining_in_tile.max() + 1):
        indices = indices[remaining_in_tile[indices] >= offset]
        a = indices[
            (side[indices] != side[indices + offset])
            & (component[indices] != component[indices + offset])
        ]
        if len(a):
            b = a + offset
            is_candidate = shingling.sketch.may_reach(
                shingling.percent / 100, signatures[a], signatures[b], size[a], size[b]
            )
            yield a[is_candidate], b[is_candidate]


def _screen_candidates(
    batches: Iterable[pa.RecordBatch], shingling: Shingling
) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(batches, "tile"):
        is_candidate = np.zeros(len(batch), bool)
        for a, b in _find_candidate_pairs(batch, shingling):
            is_candidate[a] = is_candidate[b] = True
        yield batch.select(["major", "id", "component", "size"]).rename_columns(
            {"major": "bucket"}
        ).filter(is_candidate)


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], shingling: Shingling
) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(batches, "tile"):
        pairs = np.concatenate(
            [
                np.empty((0, 2), int),
                *map(np.column_stack, _find_candidate_pairs(batch, shingling)),
            ]
        )
        if not len(pairs):
            continue
        pairs, tile = pairs[np.argsort(pairs[:, 0])], batch["tile"].to_numpy()
        tile_offsets = sizes_to_offsets(batch["size"].to_numpy())[
            np.searchsorted(tile, tile[pairs[:, 0]])
        ]
        split_indices = np.flatnonzero(np.diff(tile_offsets // _SHINGLES_PER_BATCH)) + 1
        edges = [
            edge
            for chunk in np.split(pairs, split_indices)
            for edge in _find_spanning_edges(chunk, batch, shingling)
        ]
        endpoints = np.array(edges, np.int64).reshape(-1, 2)
        yield pa.record_batch({"id": endpoints[:, 0], "root": endpoints[:, 1]})


def _find_spanning_edges(
    pairs: np.ndarray, batch: pa.RecordBatch, shingling: Shingling
) -> list[tuple]:
    """Verify row pairs on their full shingle sets and return spanning forest edges, skipping already connected pairs."""
    parent: dict[int, int] = {}
    indices = np.unique(pairs)
    shingles = dict(
        zip(indices.tolist(), shingling.exact_sets(batch["text"].take(indices)))
    )

    def find_root(node: int) -> int:
        while node in parent:
            parent[node] = node = parent.get(parent[node], parent[node])
        return node

    component = dict(
        zip(indices.tolist(), batch["component"].to_numpy()[indices].tolist())
    )
    for a, b in map(np.ndarray.tolist, pairs):
        min_root, max_root = sorted((find_root(component[a]), find_root(component[b])))
        if min_root != max_root and shingling.similar(shingles[a], shingles[b]):
            parent[max_root] = min_root
    return list(parent.items())
