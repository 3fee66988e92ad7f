"""Test graph algorithms against Python reference implementations and community detection on synthetic fraud rings."""

import random
from datetime import timedelta

import pytest

from tests.samples import make_master_data, make_transaction, write_tables
from tests.support import at, to_multiset, day, create_df
from tillwatch.analytics.communities import detect_fraud_communities
from tillwatch.operators import graphs
from tillwatch.operators.graphs import connected_components, find_nearest_sources
from tillwatch.queries.networks import card_fraud_communities


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components_with_chains_hubs_and_random_edges(spark, seed):
    rng = random.Random(seed)
    nodes = rng.sample(range(10_000), 700)
    edges = [
        *zip(nodes[:300], nodes[1:300]),
        *((nodes[300], spoke) for spoke in nodes[301:400]),
    ]
    edges += [tuple(rng.sample(nodes[400:], 2)) for _ in range(200)] * 2
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        component_by_node |= dict.fromkeys(
            merged := component_by_node[a] | component_by_node[b], merged
        )
    actual_df = connected_components(create_df(spark, "a bigint, b bigint", edges))
    assert to_multiset(actual_df) == to_multiset(
        (node, min(component)) for node, component in component_by_node.items()
    )


def test_nearest_sources_with_hubs_cycles_and_long_chain(spark):
    rng = random.Random(4)
    node_groups = {node: rng.sample(range(100), 2) for node in range(100)}
    node_groups |= {node: [node - 1, node] for node in range(100, 600)}
    node_groups |= {node: [node, 600 + (node + 1) % 25] for node in range(600, 625)}
    sources = [0, 1, 2, 100, 600, 610, 9999]

    visited = frontier = {source: (0, source) for source in sources}
    while frontier:
        candidates = sorted(
            ((d + 1, nearest), group)
            for n, (d, nearest) in frontier.items()
            for group in node_groups.get(n, [])
        )
        frontier = {
            n: label
            for label, group in reversed(candidates)
            for n in node_groups
            if group in node_groups[n] and n not in visited
        }
        visited = visited | frontier

    memberships = [
        (node, group) for node, groups in node_groups.items() for group in groups
    ]
    actual_df = find_nearest_sources(
        create_df(spark, "node bigint", zip(sources)),
        create_df(spark, "node bigint, group bigint", memberships),
    )
    assert to_multiset(actual_df) == to_multiset(
        (node, *label) for node, label in visited.items()
    )


def test_pagerank_matches_reference_and_bounds_hub_adjacency_lists(spark, monkeypatch):
    edges = [("hub", str(spoke)) for spoke in range(200)] + [
        ("0", "1"),
        ("1", "2"),
        ("far", "off"),
    ]
    directed_edges = [*edges, *[(b, a) for a, b in edges]]
    degrees = {
        node: sum(a == node for a, _ in directed_edges) for node, _ in directed_edges
    }
    ranks = personalization = {node: 0.5 * (node in ("0", "7")) for node in degrees}
    for _ in range(3):
        ranks = {
            n: 0.15 * personalization[n]
            + 0.85 * sum(ranks[a] / degrees[a] for a, b in directed_edges if b == n)
            for n in degrees
        }

    materialize = graphs.materialize
    materialized_dfs = []
    monkeypatch.setattr(
        graphs,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    monkeypatch.setattr(graphs, "NEIGHBOURS_PER_LIST", 10)
    sources_df = create_df(spark, "node string", [("0",), ("7",), ("7",), ("unknown",)])
    actual = graphs.personalized_pagerank(
        create_df(spark, "a string, b string", edges), sources_df, 3, 0.85
    ).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(degrees.items())
    assert {row.node: row.rank for row in actual} == pytest.approx(
        ranks, rel=1e-12, abs=0
    )
    list_sizes = [
        len(row.neighbours)
        for df in materialized_dfs
        if "neighbours" in df.columns
        for row in df.collect()
    ]
    assert sum(list_sizes) == len(directed_edges) and max(list_sizes) <= 30


def test_detects_synthetic_rings_and_ignores_busy_terminal_traffic(spark):
    rng = random.Random(6)
    rings = {
        f"ring{n}-0": [f"ring{n}-{member}" for member in range(size)]
        for n, size in enumerate((2, 4, 7))
    }
    background_cards = [f"public-{i}" for i in range(150)]
    all_cards = [
        *background_cards,
        *(card for cards in rings.values() for card in cards),
    ]

    feed = [
        make_transaction(at(1, rng.randrange(500)), card, f"T{rng.randrange(40)}")
        for card in all_cards
        for _ in range(8)
    ]
    feed += [
        make_transaction(at(2, hour), card, "busy shop")
        for hour in range(24)
        for card in rng.sample(all_cards, 30)
    ]
    for cards in rings.values():
        for _ in range(6):
            hour, terminal = rng.randrange(500), f"T{rng.randrange(40)}"
            sampled_cards = rng.sample(cards, max(2, len(cards) - 1))
            feed += [
                make_transaction(at(1, hour, 5), card, terminal)
                for card in [*sampled_cards, "never flagged"]
            ]

    actual_df = detect_fraud_communities(
        create_df(spark, "txn_feed", feed),
        create_df(spark, "card_num string", zip(all_cards)),
    )
    assert to_multiset(
        actual_df.select("community_id", "cards", "card_num")
    ) == to_multiset(
        (ring_id, len(cards), card)
        for ring_id, cards in rings.items()
        for card in cards
    )


@pytest.mark.parametrize("shifted", [False, True])
def test_detects_rings_among_repeat_customers_unless_dates_are_shifted(
    spark, tmp_path, shifted
):
    rng = random.Random(8)
    rings = {
        f"ring{n}-0": [f"ring{n}-{member}" for member in range(size)]
        for n, size in enumerate((2, 3, 5, 8))
    }
    all_cards = [
        *(f"regular-{i}" for i in range(300)),
        *(card for cards in rings.values() for card in cards),
    ]

    def sample_hour():
        return at(rng.randint(1, 35), rng.randint(8, 20))

    usual_terminals = {card: rng.sample(range(60), 2) for card in all_cards}
    visits = [
        (card, sample_hour(), rng.choice(usual_terminals[card]))
        for card in all_cards
        for _ in range(rng.randint(20, 70))
    ]
    for cards in rings.values():
        for _ in range(10):
            hour, terminal = sample_hour(), rng.randrange(60)
            visits += [
                (card, hour, terminal)
                for card in rng.sample(cards, max(2, len(cards) - 1))
            ]
    date_offsets = {
        card: timedelta(days=shifted * (i % 17)) for i, card in enumerate(all_cards)
    }
    feed = [
        make_transaction(hour + date_offsets[card], card, f"T{terminal}")
        for card, hour, terminal in visits
    ]
    tables_dir = write_tables(
        tmp_path, txn_feed=feed, **make_master_data(*all_cards, contract_ends=day(0))
    )

    ring_members = [
        (ring_id, card, True) for ring_id, cards in rings.items() for card in cards
    ]
    actual_df = card_fraud_communities(spark, tables_dir).selectExpr(
        "community_id", "card_num", "lift > 5"
    )
    assert to_multiset(actual_df) == to_multiset([] if shifted else ring_members)
