"""Graph analytics on clients linked by shared identifiers and cards linked by shared terminals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.text import blank_to_null
from tillwatch.operators.graphs import (
    connected_components,
    find_nearest_sources,
    personalized_pagerank,
)
from tillwatch.operators.reviews import filter_confirmed_fraud
from tillwatch.operators.skew import join_lookup
from tillwatch.storage.scratch import materialize


def find_identity_rings(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Assign each client to a ring: the connected component of clients linked by shared passports or phones.

    Each client is linked only to the lowest client id sharing an identifier, which yields the same components as
    linking all pairs.
    """
    edges = _find_shared_identifiers(clients).select(
        F.col("node").alias("a"), F.col("first_bearer").alias("b")
    )
    components = connected_components(edges).withColumnRenamed("node", "client_id")
    blacklisted_clients = _find_blacklisted_clients(clients, blacklist).withColumn(
        "listed", F.lit(True)
    )
    members = materialize(
        clients.select("client_id")
        .join(components, "client_id", "left")
        .join(blacklisted_clients, "client_id", "left")
        .select(
            "client_id", F.coalesce("component", "client_id").alias("ring_id"), "listed"
        )
    )
    rings = members.groupBy("ring_id").agg(
        F.count("*").alias("ring_size"), F.count("listed").alias("listed_members")
    )
    return join_lookup(members, rings, "ring_id").select(
        "client_id", "ring_id", "ring_size", "listed_members"
    )


def compute_blacklist_distance(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return the nearest blacklisted client and its distance for each client reachable via shared passports or phones."""
    sources = _find_blacklisted_clients(clients, blacklist).withColumnRenamed(
        "client_id", "node"
    )
    distances = find_nearest_sources(
        sources, materialize(_find_shared_identifiers(clients).select("node", "group"))
    )
    return distances.select(
        F.col("node").alias("client_id"),
        "distance",
        F.col("nearest").alias("nearest_client"),
    )


def propagate_risk(
    transactions: DataFrame,
    reviews: DataFrame,
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Score risk with personalized PageRank on the card-terminal graph, seeded from cards with confirmed fraud."""
    card_node = F.concat(F.lit("c"), "card_num")
    terminal_node = F.concat(F.lit("t"), "terminal")
    edges = (
        transactions.select(card_node.alias("a"), terminal_node.alias("b"))
        .dropna()
        .distinct()
    )
    seed_nodes = filter_confirmed_fraud(transactions, reviews).select(
        card_node.alias("node")
    )
    return personalized_pagerank(edges, seed_nodes, iterations, damping).select(
        F.when(F.col("node").startswith("c"), "card")
        .otherwise("terminal")
        .alias("node_type"),
        F.substr("node", F.lit(2)).alias("node_id"),
        "degree",
        F.col("rank").alias("risk"),
    )


def _find_shared_identifiers(clients: DataFrame) -> DataFrame:
    """Return one row per client (``node``) and passport or phone (``group``) shared with another client."""
    identifiers = F.array(
        F.concat(F.lit("passport "), blank_to_null("passport_num")),
        F.concat(F.lit("phone "), blank_to_null("phone")),
    )
    client_identifiers = clients.select(
        F.col("client_id").alias("node"),
        F.explode(F.array_compact(identifiers)).alias("group"),
    )
    identifier_stats = client_identifiers.groupBy("group").agg(
        F.min("node").alias("first_bearer"), F.count("*").alias("bearers")
    )
    return join_lookup(
        client_identifiers, identifier_stats.filter("bearers > 1"), "group"
    )


def _find_blacklisted_clients(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    listed_passports = blacklist.select(
        F.trim("passport_num").alias("listed_passport")
    ).distinct()
    join_condition = blank_to_null("passport_num") == F.col("listed_passport")
    return join_lookup(clients, listed_passports, join_condition, "left_semi").select(
        "client_id"
    )
