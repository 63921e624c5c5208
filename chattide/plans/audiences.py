"""Audience overlap, similarity, communities and migration between channels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chattide.functions.times import MINUTE, period_number, add_seconds
from chattide.operators.audience_links import link_audiences
from chattide.operators.communities import find_communities
from chattide.operators.graph import connected_components
from chattide.operators.joins import lookup, union_by_name, tiled_join, with_group_total
from chattide.operators.ordered import bucket_activity
from chattide.operators.overlap import (
    PAIR_KEY,
    get_channel_members,
    generate_candidate_pairs,
    find_overlapping_pairs,
    split_top_members_by_reach,
    join_pair_attributes,
    with_membership_count,
)
from chattide.operators.ranking import top_n_per_key
from chattide.sources.tables import read_messages, read_sessions
from chattide.workspace import materialize

MIN_SHARED_CHATTERS = 3
MIN_MIGRATING_CHATTERS = 3
MIGRATION_WINDOW_SECONDS = 5 * MINUTE

SIMILARITY_MIN_CHATTERS = 10
# Set below 0.2 so that estimation error does not drop pairs whose true similarity is just 0.2.
SIMILARITY_THRESHOLD = 0.17
# Sketches of this length estimate similarity with a standard error of at most 0.016.
_SKETCH_LENGTH = 1000
# Similar channels share at least 20% of each audience, so they overlap even without this fraction.
_HIGH_REACH_FRACTION = 0.15

# Fixed-point weight of one chatter. Integer weights make sums independent of aggregation order.
_CHATTER_WEIGHT = 1_000_000


def compute_audience_overlaps(
    messages: DataFrame, min_shared: int = MIN_SHARED_CHATTERS
) -> DataFrame:
    """Return channel pairs with at least `min_shared` common chatters, and their Jaccard index."""
    jaccard = F.expr("shared / (chatters_a + chatters_b - shared)")
    return find_overlapping_pairs(get_channel_members(messages), min_shared).withColumn(
        "jaccard", jaccard
    )


def channel_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the channel pairs that share chatters, with their audience similarity."""
    return compute_audience_overlaps(read_messages(spark, data_dir))


def estimate_audience_similarity(messages: DataFrame) -> DataFrame:
    """Estimate the Jaccard index of similar channels using bottom-k MinHash sketches.

    Candidate pairs are generated from the users in each sketch. Similar channels share at least
    four users, so each can exclude its three highest-reach users, and more as its audience grows.
    Bots therefore generate candidates only when they account for most of the overlap. All remaining
    users must generate candidates, because as few as one of them may be shared.
    """
    members = get_channel_members(messages)
    hashed = members.withColumn("hash", F.xxhash64("user_id"))
    audience_sizes = (
        members.groupBy("channel_id")
        .count()
        .filter(F.col("count") >= SIMILARITY_MIN_CHATTERS)
    )
    sampled = materialize(
        top_n_per_key(hashed, ["channel_id"], ["hash", "user_id"], _SKETCH_LENGTH)
        .drop("place")
        .join(audience_sizes, "channel_id")
    )
    max_excluded = int(_SKETCH_LENGTH * _HIGH_REACH_FRACTION)

    def get_exclusion_limit(audience_size: Column) -> Column:
        return F.least(
            F.greatest(audience_size * _HIGH_REACH_FRACTION, F.lit(3)),
            F.lit(max_excluded),
        )

    exclusion_limit = get_exclusion_limit(F.col("count"))
    _, remaining_members = split_top_members_by_reach(
        sampled.filter("reach > 1"), "channel_id", max_excluded, exclusion_limit
    )
    # Both sides exclude users in the same order, so the larger side's limit bounds the number of
    # shared users that were excluded.
    larger_size = F.greatest("count_a", "count_b")
    max_shared = F.least(
        F.col("count") + get_exclusion_limit(larger_size), "count_a", "count_b"
    )
    min_union_size = F.least(
        F.col("count_a") + F.col("count_b") - max_shared, F.lit(_SKETCH_LENGTH)
    )
    candidates = join_pair_attributes(
        materialize(generate_candidate_pairs(remaining_members)), audience_sizes
    ).filter(
        (F.least("count_a", "count_b") >= SIMILARITY_THRESHOLD * larger_size)
        & (max_shared / min_union_size >= SIMILARITY_THRESHOLD)
    )
    sketches = sampled.groupBy("channel_id").agg(F.collect_list("hash").alias("sketch"))
    union_sketch = F.slice(
        F.sort_array(F.array_union("sketch_a", "sketch_b")), 1, _SKETCH_LENGTH
    )
    shared_hashes = F.array_intersect(
        union_sketch, F.array_intersect("sketch_a", "sketch_b")
    )
    return (
        join_pair_attributes(materialize(candidates), sketches)
        .select(
            *PAIR_KEY,
            (F.size(shared_hashes) / F.size(union_sketch)).alias("similarity"),
        )
        .filter(F.col("similarity") >= SIMILARITY_THRESHOLD)
    )


def approx_similar_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which channels have similar audiences, for when exact overlaps are too expensive."""
    return estimate_audience_similarity(read_messages(spark, data_dir))


def group_channels(messages: DataFrame) -> DataFrame:
    """Group channels into connected components, linking pairs with a Jaccard index of 0.1 or more."""
    links, link_counts = link_audiences(
        get_channel_members(messages), MIN_SHARED_CHATTERS, union_parts=10
    )
    grouped = materialize(
        union_by_name(
            messages.select("channel_id").distinct(),
            connected_components(links).selectExpr("node AS channel_id", "component"),
            link_counts,
        )
        .groupBy("channel_id")
        .agg(
            F.coalesce(F.min("component"), "channel_id").alias("group_id"),
            F.zeroifnull(F.sum("links")).alias("links"),
        )
    )
    grouped_with_size = with_group_total(grouped, ["group_id"], F.lit(1), "group_size")
    return grouped_with_size.select("channel_id", "group_id", "group_size", "links")


def channel_audience_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group channels that are directly or transitively connected by shared audiences."""
    return group_channels(read_messages(spark, data_dir))


def detect_communities(messages: DataFrame) -> DataFrame:
    """Assign each channel to a community in the shared-chatter graph.

    A chatter links every pair of their channels with weight 1 / (reach - 1) (Newman, 2001). These
    links are never materialized: chatters are nodes in a bipartite graph instead. Even the weakest
    links therefore count, and a bot adds only one edge per channel.

    `community_id` is the smallest channel ID in the community. `link_weight` is the total weight of
    the channel's links, measured in chatters, and `inner_share` is the fraction of that weight
    within its community. An isolated channel forms its own community.
    """
    multi_channel_members = get_channel_members(messages).filter("reach > 1")
    edges = multi_channel_members.selectExpr(
        "'c' || channel_id AS source",
        "'u' || user_id AS target",
        f"ceil({_CHATTER_WEIGHT} / (reach - 1)) AS weight",
    )
    labels = find_communities(edges).filter("node LIKE 'c%'")
    labels = labels.selectExpr("substring(node, 2) AS channel_id", "community")
    labeled_members = materialize(lookup(multi_channel_members, labels, ["channel_id"]))
    link_weights = with_group_total(
        labeled_members, ["user_id", "community"], F.lit(1), "near"
    ).selectExpr(
        "channel_id",
        f"{_CHATTER_WEIGHT} AS weight",
        f"{_CHATTER_WEIGHT} * (near - 1) div (reach - 1) AS inside",
    )
    channels = materialize(
        union_by_name(messages.select("channel_id").distinct(), labels, link_weights)
        .groupBy("channel_id")
        .agg(
            F.struct(
                F.isnull(F.min("community")),
                F.coalesce(F.min("community"), "channel_id"),
            )
            .cast("struct<alone boolean, label string>")
            .alias("scene"),
            F.zeroifnull(F.sum("weight") / _CHATTER_WEIGHT).alias("link_weight"),
            (F.sum("inside") / F.sum("weight")).alias("inner_share"),
        )
    )
    communities = channels.groupBy("scene").agg(
        F.min("channel_id").alias("community_id"), F.count("*").alias("community_size")
    )
    return lookup(channels, communities, ["scene"]).select(
        "channel_id", "community_id", "community_size", "link_weight", "inner_share"
    )


def channel_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster channels into dense communities, even when large channels connect them all."""
    return detect_communities(read_messages(spark, data_dir))


def find_audience_migrations(sessions: DataFrame, messages: DataFrame) -> DataFrame:
    """Find other channels where several of a session's chatters posted shortly after it ended.

    A bot would pair every ended session with every channel it visits. To avoid this, each session's
    highest-reach chatters, too few to meet the migration threshold on their own, are only checked
    against the destinations of the remaining chatters.
    """
    ended_sessions = sessions.filter(F.isnotnull("ended_at")).selectExpr(
        "stream_id", "channel_id AS from_channel_id", "ended_at"
    )
    chatters = with_membership_count(messages.select("stream_id", "user_id"))
    high_reach_chatters, remaining_chatters = split_top_members_by_reach(
        chatters, "stream_id", MIN_MIGRATING_CHATTERS - 1
    )
    activity = messages.selectExpr(
        "user_id", "channel_id AS to_channel_id", "event_time"
    ).dropna()
    activity_buckets = bucket_activity(
        activity, ["user_id", "to_channel_id"], "event_time", MIGRATION_WINDOW_SECONDS
    )

    def find_destinations(members: DataFrame, *extra_keys: str) -> DataFrame:
        # The migration window spans the end of one time bucket and the start of the next.
        bucket = period_number("ended_at", MIGRATION_WINDOW_SECONDS)
        in_window = (F.col("last_time") >= F.col("ended_at")) & (
            F.col("first_time") < add_seconds("ended_at", MIGRATION_WINDOW_SECONDS)
        )
        session_members = lookup(
            members.select("stream_id", "user_id", *extra_keys),
            ended_sessions,
            ["stream_id"],
        )
        session_members = materialize(
            session_members.withColumn("cell", F.explode(F.array(bucket, bucket + 1)))
        )
        return (
            tiled_join(
                session_members, activity_buckets, ["user_id", "cell", *extra_keys]
            )
            .filter(in_window & (F.col("to_channel_id") != F.col("from_channel_id")))
            .select("stream_id", "to_channel_id", "from_channel_id", "user_id")
        )

    migration_keys = ["stream_id", "to_channel_id", "from_channel_id"]
    user_count = F.count_distinct("user_id").alias("movers")
    candidates = materialize(
        find_destinations(remaining_chatters).groupBy(*migration_keys).agg(user_count)
    )
    probes = lookup(
        candidates.select("stream_id", "to_channel_id"),
        high_reach_chatters,
        ["stream_id"],
    )
    high_reach_counts = (
        find_destinations(probes, "to_channel_id")
        .groupBy(*migration_keys)
        .agg(user_count)
    )
    totals = (
        union_by_name(candidates, high_reach_counts)
        .groupBy(*migration_keys)
        .agg(F.sum("movers").alias("movers"))
    )
    migrations = materialize(totals.filter(F.col("movers") >= MIN_MIGRATING_CHATTERS))
    with_audience_size = lookup(
        migrations, chatters.groupBy("stream_id").count(), ["stream_id"]
    )
    return with_audience_size.selectExpr(
        *migration_keys, "movers", "movers / count AS share"
    )


def audience_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which channels a session's chatters move to right after it ends, such as in a raid."""
    return find_audience_migrations(
        read_sessions(spark, data_dir), read_messages(spark, data_dir)
    )
