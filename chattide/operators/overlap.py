"""Find channels with shared chatters while avoiding the pair explosion caused by bots.

Two sets with at least t common members still intersect after each excludes fewer than t of its most
frequent members (prefix filtering: Chaudhuri, Ganti and Kaushik, 2006). Candidate pairs are
generated from the remaining members, and excluded members are only checked against those pairs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chattide.operators.graph import symmetrize_edges
from chattide.operators.joins import lookup, union_by_name, with_group_total
from chattide.operators.ranking import top_n_per_key
from chattide.workspace import materialize

PAIR_KEY = ["channel_a", "channel_b"]

# Self-join a chatter's channels in blocks of about this many per side to bound the work per task.
_BLOCK_SIZE = 256


def with_membership_count(memberships: DataFrame) -> DataFrame:
    """Materialize distinct (set, `user_id`) rows with `reach`, the number of sets per user."""
    deduplicated = memberships.dropna().distinct()
    return materialize(with_group_total(deduplicated, ["user_id"], F.lit(1), "reach"))


def get_channel_members(messages: DataFrame) -> DataFrame:
    """Return the distinct (channel, user) pairs with each user's channel count as `reach`."""
    return with_membership_count(messages.select("channel_id", "user_id"))


def split_top_members_by_reach(
    members: DataFrame, key: str, max_members: int, per_key_limit: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split each set's members into the top members by reach and the rest.

    Each set has at most `max_members` top members, further capped by `per_key_limit` if given.
    """
    top_members = top_n_per_key(
        members, [key], [F.desc("reach"), "user_id"], max_members
    )
    if per_key_limit is not None:
        top_members = top_members.filter(F.col("place") <= per_key_limit)
    top_members = materialize(top_members.drop("place"))
    return top_members, members.join(top_members, [key, "user_id"], "left_anti")


def generate_candidate_pairs(members: DataFrame) -> DataFrame:
    """Return the channel pairs that share any of `members`, with the number shared as `count`."""
    num_blocks = F.ceil(F.col("reach") / _BLOCK_SIZE)
    replicated = members.filter("reach > 1").select(
        "user_id",
        "reach",
        "channel_id",
        F.pmod(F.xxhash64("channel_id"), num_blocks).alias("own"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("other"),
    )
    left = replicated.toDF("user_id", "reach", "channel_a", "row", "column")
    right = replicated.toDF("user_id", "reach", "channel_b", "column", "row").drop(
        "reach"
    )
    pairs = left.join(right, ["user_id", "row", "column"]).filter(
        "channel_a < channel_b"
    )
    return pairs.groupBy(*PAIR_KEY).count()


def join_pair_attributes(pairs: DataFrame, channels: DataFrame) -> DataFrame:
    """Join the non-key columns of `channels` to each pair, with the suffixes `_a` and `_b`."""
    attribute_cols = [name for name in channels.columns if name != "channel_id"]
    for side in "ab":
        renamed = channels.selectExpr(
            f"channel_id AS channel_{side}",
            *(f"{name} AS {name}_{side}" for name in attribute_cols),
        )
        pairs = lookup(pairs, renamed, [f"channel_{side}"])
    return pairs


def _flag_excluded_members(members: DataFrame, min_shared: int) -> DataFrame:
    """Flag fewer than `min_shared` of each channel's highest-reach members as `aside`.

    Channels that cannot share `min_shared` members are dropped. The window processes one row per
    distinct reach, and n memberships have at most sqrt(2n) distinct reach values.
    """
    multi_channel_members = members.filter("reach > 1")
    reach_window = Window.partitionBy("channel_id").orderBy(F.desc("reach"))
    cutoffs = (
        multi_channel_members.groupBy("channel_id", "reach")
        .count()
        .withColumn("so_far", F.sum("count").over(reach_window))
        .filter(F.col("so_far") >= min_shared)
        .groupBy("channel_id")
        .agg(F.max("reach").alias("cutoff"))
    )
    members_with_cutoff = lookup(multi_channel_members, cutoffs, ["channel_id"])
    return materialize(
        members_with_cutoff.selectExpr(*members.columns, "reach > cutoff AS aside")
    )


def _count_shared_members(members: DataFrame, min_shared: int) -> DataFrame:
    """Return the exact `shared` count for every pair with at least `min_shared` common members."""
    members = _flag_excluded_members(members, min_shared)
    candidates = materialize(generate_candidate_pairs(members.filter("NOT aside")))

    # Look up each side's excluded members in the other side. Members excluded by both count once.
    excluded_members = members.filter("aside").selectExpr(
        "channel_id AS source", "user_id"
    )
    directed_pairs = symmetrize_edges(
        candidates.select(*PAIR_KEY).toDF("source", "target")
    )
    probes = lookup(directed_pairs, excluded_members, ["source"])
    excluded_matches = (
        lookup(
            probes,
            members.withColumnRenamed("channel_id", "target"),
            ["target", "user_id"],
        )
        .filter("NOT aside OR source < target")
        .select(F.least("source", "target"), F.greatest("source", "target"), F.lit(1))
        .toDF(*candidates.columns)
    )
    totals = (
        union_by_name(candidates, excluded_matches)
        .groupBy(*PAIR_KEY)
        .agg(F.sum("count").alias("shared"))
    )
    return materialize(totals.filter(F.col("shared") >= min_shared))


def find_overlapping_pairs(members: DataFrame, min_shared: int) -> DataFrame:
    """Return all channel pairs with at least `min_shared` common members, with exact counts.

    `members` is the output of `get_channel_members`.
    """
    if min_shared < 2:
        raise ValueError(
            "A single shared chatter, such as a bot, would link every pair."
        )
    pairs = _count_shared_members(members, min_shared)
    audience_sizes = members.groupBy("channel_id").agg(F.count("*").alias("chatters"))
    return join_pair_attributes(pairs, audience_sizes).select(
        *PAIR_KEY, "shared", "chatters_a", "chatters_b"
    )
