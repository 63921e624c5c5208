"""Link channels with similar audiences, even when bots alone create a very large number of links.

Low-degree chatters are in few channels, so their channel pairs can be enumerated. Links formed by
high-degree chatters alone depend only on a channel's high-degree members and its audience size.
Channels that match on both form an equivalence class, and those links are counted between classes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattide.operators.graph import symmetrize_edges
from chattide.operators.joins import lookup, union_by_name
from chattide.operators.overlap import (
    PAIR_KEY,
    generate_candidate_pairs,
    join_pair_attributes,
    with_membership_count,
)
from chattide.workspace import materialize

# A chatter in more channels than this is high-degree. The threshold does not affect results.
HIGH_DEGREE_THRESHOLD = 128


def link_audiences(
    members: DataFrame,
    min_shared: int,
    union_parts: int,
    ordinary_reach: int = HIGH_DEGREE_THRESHOLD,
) -> tuple[DataFrame, DataFrame]:
    """Link channels with overlap >= `min_shared` and Jaccard similarity >= 1 / `union_parts`.

    Returns edges (`source`, `target`) with the same connected components as the full link graph,
    and (`channel_id`, `links`) rows that sum to each channel's degree.
    """

    def is_linked(
        overlap: Column, size_a: str = "size_a", size_b: str = "size_b"
    ) -> Column:
        union_size = F.col(size_a) + F.col(size_b) - overlap
        return (overlap >= min_shared) & (union_parts * overlap >= union_size)

    is_high_degree = F.col("reach") > ordinary_reach
    high_degree_members = members.filter(is_high_degree).select("channel_id", "user_id")
    digest = [
        F.bit_xor(F.when(is_high_degree, F.xxhash64(F.lit(seed), "user_id")))
        for seed in range(2)
    ]
    channels = materialize(
        members.groupBy("channel_id").agg(
            F.count("*").alias("size"),
            F.count_if(is_high_degree).alias("wide"),
            F.struct(*digest).cast("struct<high bigint, low bigint>").alias("digest"),
        )
    )
    sizes = channels.drop("digest")

    # Enumerate the pairs that need at least one low-degree chatter to meet the thresholds.
    candidates = join_pair_attributes(
        materialize(generate_candidate_pairs(members.filter(~is_high_degree))), sizes
    )
    candidates = materialize(
        candidates.filter(is_linked(F.col("count") + F.least("wide_a", "wide_b")))
    )
    high_degree_overlap = F.zeroifnull("by_wide")
    explicit_edges = materialize(
        candidates.join(
            _count_shared_high_degree_members(candidates, high_degree_members),
            PAIR_KEY,
            "left",
        )
        .filter(
            is_linked(F.col("count") + high_degree_overlap)
            & ~is_linked(high_degree_overlap)
        )
        .selectExpr("channel_a AS source", "channel_b AS target")
    )

    # Represent each equivalence class by its smallest channel id.
    eligible_channels = channels.filter(is_linked(F.col("wide"), "size", "wide"))
    class_keys = ["size", "wide", "digest"]
    classes = materialize(
        eligible_channels.groupBy(*class_keys).agg(
            F.min("channel_id").alias("leader"), F.count("*").alias("peers")
        )
    )
    representatives = classes.selectExpr("leader AS channel_id", "size", "peers")
    class_pairs = generate_candidate_pairs(
        with_membership_count(
            lookup(high_degree_members, representatives, ["channel_id"], "left_semi")
        )
    )
    class_links = materialize(
        join_pair_attributes(class_pairs, representatives).filter(
            is_linked(F.col("count"))
        )
    )
    cliques = classes.filter(is_linked(F.col("wide"), "size", "size"))
    partial_degrees = union_by_name(
        class_links.selectExpr("channel_a AS leader", "peers_b AS links"),
        class_links.selectExpr("channel_b AS leader", "peers_a AS links"),
        cliques.selectExpr("leader", "peers - 1 AS links"),
    )
    class_degrees = partial_degrees.groupBy("leader").agg(F.sum("links").alias("links"))
    channel_degrees = materialize(
        lookup(eligible_channels, classes.join(class_degrees, "leader"), class_keys)
    )

    edges = union_by_name(
        explicit_edges,
        class_links.selectExpr("channel_a AS source", "channel_b AS target"),
        channel_degrees.filter("channel_id != leader")
        .select("channel_id", "leader")
        .toDF(*explicit_edges.columns),
    )
    endpoints = symmetrize_edges(explicit_edges).selectExpr(
        "source AS channel_id", "1 AS links"
    )
    return edges, union_by_name(
        endpoints, channel_degrees.select("channel_id", "links")
    )


def _count_shared_high_degree_members(
    pairs: DataFrame, high_degree_members: DataFrame
) -> DataFrame:
    """Count each pair's shared high-degree members (`by_wide`), probing from the side with fewer."""
    ordered_pair_sql = (
        "if(wide_a <= wide_b, array(channel_a, channel_b), array(channel_b, channel_a))"
    )
    ordered_pairs = pairs.selectExpr(
        *PAIR_KEY,
        f"{ordered_pair_sql}[0] AS channel_id",
        f"{ordered_pair_sql}[1] AS other",
    )
    probes = lookup(ordered_pairs, high_degree_members, ["channel_id"])
    shared_members = lookup(
        probes,
        high_degree_members.toDF("other", "user_id"),
        ["other", "user_id"],
        "left_semi",
    )
    return shared_members.groupBy(*PAIR_KEY).agg(F.count("*").alias("by_wide"))
