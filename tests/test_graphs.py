"""Test the graph algorithms against pure Python reference implementations."""

import itertools
import random
from collections import Counter

import pytest

from chattide.operators.audience_links import link_audiences
from chattide.operators.communities import find_communities
from chattide.operators.graph import connected_components, find_roots
from chattide.operators.overlap import (
    get_channel_members,
    generate_candidate_pairs,
    find_overlapping_pairs,
)
from chattide.plans.audiences import (
    detect_communities,
    group_channels,
    estimate_audience_similarity,
)
from chattide.sql_text import with_shared_ctes
from tests.compare import fetch_sql_rows, values


def reference_page_rank(edge_weights: Counter, iterations: int) -> dict[str, float]:
    nodes = {node for edge in edge_weights for node in edge}
    out_weights = Counter()
    for (source, _), weight in edge_weights.items():
        out_weights[source] += weight
    ranks = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations if nodes else 0):
        dangling_mass = sum(ranks[node] for node in nodes if not out_weights[node])
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (source, target), weight in edge_weights.items():
            contributions[target] += ranks[source] * weight / out_weights[source]
        ranks = {node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes}
    return ranks


def modularity(edges: list[tuple], community_by_node: dict) -> float:
    total_volume = 2 * sum(weight for *_, weight in edges)
    internal_weight = sum(
        2 * weight
        for a, b, weight in edges
        if community_by_node[a] == community_by_node[b]
    )
    volumes = Counter()
    for a, b, weight in edges:
        volumes[community_by_node[a]] += weight
        volumes[community_by_node[b]] += weight
    return internal_weight / total_volume - sum(
        (volume / total_volume) ** 2 for volume in volumes.values()
    )


def test_mention_influence_matches_reference_page_rank(results):
    statement = """FROM (SELECT user_id, unnest(list_distinct(mentions)) AS target
        FROM shared_first_chat) WHERE user_id != target"""
    mentions = fetch_sql_rows(results.data_dir, with_shared_ctes(statement))
    rows = results.rows("mention_influence")
    influence = {row["user_id"]: row["influence"] for row in rows}
    assert influence == pytest.approx(
        reference_page_rank(Counter(mentions), 20), rel=1e-9
    )
    mention_counts = Counter({row["user_id"]: row["mentions"] for row in rows})
    assert mention_counts == Counter(target for _, target in mentions)


def test_connected_components_of_long_chain_and_star(spark):
    chain = [f"n{i}" for i in range(200)]
    random.Random(1).shuffle(chain)
    spokes = [f"s{i}" for i in range(50)]
    edges = [
        *itertools.pairwise(chain),
        *(("zhub", spoke) for spoke in spokes),
        ("b", "a"),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "source string, target string")
    )
    expected_groups = [chain, [*spokes, "zhub"], ["a", "b"]]
    assert values(components_df) == sorted(
        (node, min(group)) for group in expected_groups for node in group
    )


def test_find_roots_of_deep_tree(spark):
    parents = [(node, node - 1) for node in range(1, 70)] + [(101, 100), (102, 100)]
    roots_df = find_roots(spark.createDataFrame(parents, "node long, parent long"))
    assert values(roots_df) == [
        *((n, 0, n) for n in range(1, 70)),
        (101, 100, 1),
        (102, 100, 1),
    ]


@pytest.mark.parametrize("hub, pull", [("hub", 8), ("0", 18)])
def test_hub_does_not_merge_communities(spark, hub, pull):
    cliques = [[f"{prefix}{i}" for i in range(6)] for prefix in "abcd"]
    edges = [
        (a, b, 5) for clique in cliques for a, b in itertools.combinations(clique, 2)
    ]
    edges += [(hub, channel, pull) for clique in cliques for channel in clique]
    edges_df = spark.createDataFrame(edges, "source string, target string, weight long")
    community_by_node = dict(values(find_communities(edges_df)))
    assert (
        len(
            {
                (channel[0], community_by_node[channel])
                for clique in cliques
                for channel in clique
            }
        )
        == 4
    )
    assert len(set(community_by_node.values())) >= 4


def test_each_channel_is_assigned_exactly_one_community(results):
    rows = results.rows("channel_communities")
    channels = fetch_sql_rows(
        results.data_dir, "SELECT DISTINCT channel_id FROM chat_messages"
    )
    assert sorted((row["channel_id"],) for row in rows) == sorted(channels)
    community_sizes = Counter(row["community_id"] for row in rows)
    assert all(
        row["community_size"] == community_sizes[row["community_id"]] for row in rows
    )


@pytest.mark.parametrize("results", ["sample"], indirect=True)
def test_community_modularity_exceeds_threshold(results):
    statement = (
        "SELECT channel_a, channel_b, shared FROM shared_overlaps WHERE shared > 1"
    )
    edges = fetch_sql_rows(results.data_dir, with_shared_ctes(statement))
    rows = results.rows("channel_communities")
    assert (
        modularity(edges, {row["channel_id"]: row["community_id"] for row in rows})
        > 0.3
    )


def test_shared_bots_generate_no_candidate_pairs(spark):
    """Enumerating every channel pair would produce five billion rows."""
    messages_df = spark.range(100_000).selectExpr(
        "string(id) AS channel_id",
        "explode(array('bot', 'second bot', concat('fan', id div 2))) AS user_id",
    )
    pairs_df = find_overlapping_pairs(get_channel_members(messages_df), min_shared=3)
    assert values(pairs_df.groupBy("shared").count()) == [(3, 50_000)]


def test_links_counted_by_class_match_brute_force(spark):
    rng = random.Random(5)
    bots = [f"bot{n}" for n in range(6)]
    humans = [f"person{n}" for n in range(150)]
    audiences = {
        f"{n:03}": {
            *rng.sample(bots, rng.randrange(6)),
            *rng.sample(humans, rng.choice([0, 3, 3, 8])),
            *(f"fan{n}-{i}" for i in range(rng.choice([0, 0, 12, 40]))),
        }
        for n in range(150)
    }
    expected_edges = [
        (a, b)
        for (a, audience_a), (b, audience_b) in itertools.combinations(
            audiences.items(), 2
        )
        if len(audience_a & audience_b) >= max(3, len(audience_a | audience_b) / 10)
    ]
    rows = [(channel, user) for channel, users in audiences.items() for user in users]
    members_df = get_channel_members(
        spark.createDataFrame(rows, ["channel_id", "user_id"])
    )
    edges_df, link_counts_df = link_audiences(
        members_df, min_shared=3, union_parts=10, ordinary_reach=6
    )
    degrees = dict(values(link_counts_df.groupBy("channel_id").sum("links")))
    assert Counter(degrees) == Counter(itertools.chain(*expected_edges))
    expected_edges_df = spark.createDataFrame(expected_edges, ["source", "target"])
    assert values(connected_components(edges_df)) == values(
        connected_components(expected_edges_df)
    )


def make_channel_pairs_with_shared_bots(spark, num_channels: int, audience_size: int):
    """Build channel pairs with identical audiences, with five bots shared by all channels."""
    df = spark.range(num_channels * audience_size).selectExpr(
        f"id div {audience_size} c", f"id % {audience_size} n"
    )
    return df.selectExpr(
        "string(c) AS channel_id", "n || '-' || if(n < 5, 0, c div 2) user_id"
    )


@pytest.mark.parametrize("chatters, group_size", [(40, 2), (12, 20_000)])
def test_grouping_avoids_enumerating_pairs_that_share_bots(spark, chatters, group_size):
    """With 12 chatters per channel, the shared bots are enough to link all 200 million pairs."""
    groups_df = group_channels(
        make_channel_pairs_with_shared_bots(spark, 20_000, chatters)
    )
    actual = values(groups_df.groupBy("group_size", "links").count())
    assert actual == [(group_size, group_size - 1, 20_000)]


def test_shared_bots_generate_no_similarity_candidates(spark):
    similarities_df = estimate_audience_similarity(
        make_channel_pairs_with_shared_bots(spark, 20_000, 40)
    )
    assert values(similarities_df.groupBy("similarity").count()) == [(1, 10_000)]


def test_shared_bots_do_not_merge_communities(spark):
    """Each bot alone would link 200 million pairs."""
    communities_df = detect_communities(
        make_channel_pairs_with_shared_bots(spark, 20_000, 6)
    )
    channel_pairs_df = communities_df.selectExpr(
        "bigint(channel_id) div 2", "community_id", "link_weight"
    ).distinct()
    assert values(channel_pairs_df.groupBy("link_weight").count()) == [(6, 10_000)]
    assert communities_df.filter("community_size > 2").count() < 100


def test_tiling_emits_each_pair_once_for_high_degree_chatter(spark):
    memberships_df = spark.createDataFrame(
        [(str(n), "bot") for n in range(600)], ["channel_id", "user_id"]
    )
    pair_stats_df = generate_candidate_pairs(
        get_channel_members(memberships_df)
    ).selectExpr("count(*)", "max(count)")
    assert values(pair_stats_df) == [(600 * 599 // 2, 1)]
