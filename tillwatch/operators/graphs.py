"""Graph algorithms built on joins and aggregations. Iterations are materialized, so executor loss reruns only one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.skew import join_lookup
from tillwatch.storage.scratch import materialize, materialize_counted

# Adjacency lists of high-degree nodes are split into chunks of about this length to bound the row size.
NEIGHBOURS_PER_LIST = 1000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the edges (``a``, ``b``) with its ``component``, the smallest node connected to it.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). Long chains halve in each iteration, and the number of edges never grows. Neighbours
    are only aggregated or joined, so those of a high-degree node are never collected in a single task.
    """
    links = edges.filter("a != b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    links, changed_count = materialize_counted(links)
    while changed_count:
        links, changed_count = materialize_counted(
            _small_star(materialize(_large_star(links))), "moved"
        )
    endpoints = F.explode(F.array("high", "low")).alias("node")
    return links.select(endpoints, F.col("low").alias("component")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = (
        links.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    return join_lookup(links, min_neighbours, "low", "left").select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("least"))
    is_relinked = F.col("low") != F.col("least")
    return (
        join_lookup(links, min_neighbours, "high")
        .groupBy(
            F.when(is_relinked, F.col("low")).otherwise(F.col("high")).alias("high"),
            F.col("least").alias("low"),
        )
        .agg(F.bool_or(is_relinked | F.col("moved")).alias("moved"))
    )


def find_nearest_sources(sources: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return ``node``, ``distance`` and ``nearest`` source for every node reachable from a ``node`` in ``sources``.

    Nodes are neighbours if they share a group in ``memberships`` (``node``, ``group``); a node may be in at most
    two groups. Distances propagate through the groups, which avoids enumerating the pairs within a large group.
    Ties are broken by the smallest source.

    Along chains of two-member groups, distances also propagate over shortcuts that double in length with each
    iteration (path doubling). A chain of n nodes therefore takes about 2 log2(n) iterations instead of n.
    """
    initial = sources.select(
        "node", F.lit(0).alias("distance"), F.col("node").alias("nearest")
    )
    distances, improved_count = materialize_counted(
        initial.withColumn("improved", F.lit(True))
    )
    walks, walk_count = materialize_counted(_build_initial_walks(memberships))
    shortcuts = walks.limit(0)
    while improved_count:
        if walk_count:
            walks, walk_count = materialize_counted(_double_walks(walks))
            shortcuts = shortcuts.unionByName(walks)
        distances, improved_count = materialize_counted(
            _relax_distances(distances, memberships, shortcuts), "improved"
        )
    return distances.drop("improved")


def _build_initial_walks(memberships: DataFrame) -> DataFrame:
    """Build a one-step walk in each direction for every two-member group.

    A walk tracks its ``first`` and ``last`` group to prevent backtracking, and its ``least`` group to detect cycles.
    """
    groups = memberships.groupBy("group").agg(
        F.min("node").alias("a"),
        F.max("node").alias("b"),
        F.count("*").alias("members"),
    )
    return groups.filter("members = 2").selectExpr(
        "stack(2, a, b, b, a) AS (node, target)",
        "1 AS length",
        "group AS first",
        "group AS last",
        "group AS least",
    )


def _double_walks(walks: DataFrame) -> DataFrame:
    join_condition = F.expr(
        "a.target = b.node AND a.last != b.first AND a.least != b.least"
    )
    return (
        walks.alias("a")
        .join(walks.alias("b"), join_condition)
        .selectExpr(
            "a.node",
            "b.target",
            "a.length + b.length",
            "a.first",
            "b.last",
            "least(a.least, b.least)",
        )
        .toDF(*walks.columns)
    )


def _relax_distances(
    distances: DataFrame, memberships: DataFrame, shortcuts: DataFrame
) -> DataFrame:
    """Propagate newly improved distances to neighbours and keep the shortest for each node."""
    frontier = distances.filter("improved").drop("improved")
    min_path = F.min(
        F.struct((F.col("distance") + 1).alias("distance"), "nearest")
    ).alias("way")
    by_group = join_lookup(
        memberships,
        memberships.join(frontier, "node").groupBy("group").agg(min_path),
        "group",
    )
    by_shortcut = shortcuts.join(frontier, "node").selectExpr(
        "target AS node", "distance + length AS distance", "nearest"
    )
    candidates = (
        by_group.select("node", "way.*")
        .unionByName(by_shortcut)
        .withColumn("improved", F.lit(True))
    )
    return (
        candidates.unionByName(distances.withColumn("improved", F.lit(False)))
        .groupBy("node")
        .agg(F.min(F.struct("distance", "nearest", "improved")).alias("way"))
        .select("node", "way.*")
    )


def personalized_pagerank(
    edges: DataFrame, sources: DataFrame, steps: int, damping: float
) -> DataFrame:
    """Return ``node``, ``degree`` and ``rank`` after ``steps`` PageRank iterations that restart at ``sources.node``.

    ``edges`` holds each undirected edge ``a``, ``b`` once. Sources outside the graph are ignored.

    The update is linear, so the rank is a weighted sum of the initial distribution after 0, 1, 2, ... hops. Each step
    thus propagates only the rank received in the previous one, which in a bipartite graph is on one side at a time.
    """
    edges = materialize(edges)
    source_flags = sources.select("node", F.lit(True).alias("is_source")).distinct()
    degrees = (
        edges.select(F.explode(F.array("a", "b")).alias("node"))
        .groupBy("node")
        .agg(F.count("*").alias("degree"))
    )
    indexed_nodes = degrees.join(source_flags, "node", "left").withColumn(
        "id", F.monotonically_increasing_id()
    )
    nodes, source_count = materialize_counted(indexed_nodes, "is_source")
    adjacency = materialize(_build_adjacency_lists(edges, nodes))

    residual = nodes.filter("is_source").select(
        "id", F.lit(1 / max(source_count, 1)).alias("rank")
    )
    accumulated = nodes.select("id", F.lit(0.0).alias("rank"))
    for _ in range(steps):
        accumulated = accumulated.unionByName(
            residual.withColumn("rank", F.col("rank") * (1 - damping))
        )
        contribution = (F.col("rank") * damping / F.col("degree")).alias("rank")
        # Force a sort-merge join: the ranks compress so well on disk that Spark would broadcast more than fits in memory.
        messages = adjacency.join(residual.hint("merge"), "id").select(
            F.explode("neighbours").alias("id"), contribution
        )
        residual = materialize(messages.groupBy("id").agg(F.sum("rank").alias("rank")))
    ranks = (
        accumulated.unionByName(residual).groupBy("id").agg(F.sum("rank").alias("rank"))
    )
    return nodes.join(ranks, "id").select("node", "degree", "rank")


def _build_adjacency_lists(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build adjacency lists (``id``, ``degree``, ``neighbours``), which are far cheaper to shuffle than edge rows."""
    for endpoint in ("a", "b"):
        node_lookup = nodes.selectExpr(
            f"node AS {endpoint}",
            f"id AS {endpoint}_id",
            f"degree AS {endpoint}_degree",
        )
        edges = edges.join(node_lookup, endpoint).drop(endpoint)
    return (
        edges.selectExpr(
            "stack(2, a_id, a_degree, b_id, b_id, b_degree, a_id) AS (id, degree, neighbour)"
        )
        .withColumn(
            "list_no",
            F.pmod(
                F.xxhash64("neighbour"), F.ceil(F.col("degree") / NEIGHBOURS_PER_LIST)
            ),
        )
        .repartition("id", "list_no")
        .groupBy("id", "list_no", "degree")
        .agg(F.collect_list("neighbour").alias("neighbours"))
        .drop("list_no")
    )
