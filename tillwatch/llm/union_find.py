"""Distributed union-find: each task merges its links locally, and joins propagate the roots between tasks."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.skew import join_lookup
from tillwatch.storage.scratch import Workspace


def union_find(
    links: DataFrame,
    num_links: int,
    workspace: Workspace,
    links_per_shard: int = 500_000,
) -> DataFrame:
    """Map each node to the smallest node in its connected component, given links between ``id`` and ``root``.

    Root nodes have no output row. Links are hash-partitioned into shards of about ``links_per_shard``. The first pass
    hashes both endpoints, which leaves a high-degree node at most one link per shard. Later passes hash the larger
    endpoint, which avoids skew when all members of a huge component point to one root. Between merges, pointer jumping
    redirects each link to its root's root, halving long paths. Every pass is materialized, so losing an executor
    recomputes only the latest one.
    """
    num_shards = max(1, math.ceil(num_links / links_per_shard))

    def merge_within_shards(df: DataFrame, *shard_keys: str) -> DataFrame:
        sharded = df.withColumn(
            "shard", F.pmod(F.xxhash64(*shard_keys), F.lit(num_shards))
        ).groupBy("shard")
        return sharded.applyInArrow(
            _union_find_shard, "id bigint, root bigint, moved boolean"
        )

    forest = workspace.store(
        merge_within_shards(
            links.select("id", "root", F.lit(False).alias("moved")), "id", "root"
        )
    )
    needs_merge = num_shards > 1
    while needs_merge:
        next_roots = (
            forest.groupBy("id")
            .agg(F.min("root").alias("onward"))
            .withColumnRenamed("id", "root")
        )
        compressed_links = join_lookup(forest, next_roots, "root", "left").select(
            "id",
            F.coalesce("onward", "root").alias("root"),
            F.col("onward").isNotNull().alias("moved"),
        )
        forest, needs_merge = workspace.store_counted(
            merge_within_shards(compressed_links, "id"), "moved"
        )
    return forest.drop("moved")


def _union_find_shard(links: pa.Table) -> pa.Table:
    """Run union-find on one shard, using union by smallest node and full path compression.

    A node is flagged as ``moved`` unless all its links already pointed to its root.
    """
    nodes, endpoints = np.unique(
        np.stack([links["id"].to_numpy(), links["root"].to_numpy()]),
        return_inverse=True,
    )
    src, dst = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (parent[src] != parent[dst]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    link_changed = links["moved"].to_numpy() | (parent[src] != dst)
    moved = np.zeros(len(nodes), bool)
    moved[np.maximum(src, dst)[link_changed]] = True
    is_child = parent != np.arange(len(nodes))
    return pa.table(
        {
            "id": nodes[is_child],
            "root": nodes[parent[is_child]],
            "moved": moved[is_child],
        }
    )
