"""Channel recommendations from an item-based neighbour model (Deshpande and Karypis, 2004)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattide.functions.times import utc_timestamp_literal
from chattide.models.linear import DEFAULT_SPLIT
from chattide.operators.graph import symmetrize_edges
from chattide.operators.joins import lookup, union_by_name
from chattide.operators.ordered import with_window_measures, sum_before
from chattide.operators.overlap import get_channel_members
from chattide.operators.ranking import top_n_per_key
from chattide.sources.tables import read_messages
from chattide.workspace import materialize, materialize_with_metric

# Smoothing prior: each channel gets this many extra chatters who behave like the platform average.
_PRIOR_CHATTERS = 10
# Target number of candidates per task, regardless of the total.
_TASK_CANDIDATES = 250_000


def _rank_by_popularity(members: DataFrame) -> DataFrame:
    """Return each channel's `chatters` count, `share` of all memberships and zero-based `rank`."""
    channel_sizes, total_memberships = materialize_with_metric(
        members.groupBy("channel_id").agg(F.count("*").alias("chatters")),
        F.sum("chatters"),
    )
    with_sort_key = channel_sizes.withColumn("smallness", -F.col("chatters"))
    ranked = with_window_measures(
        with_sort_key, [], ["smallness", "channel_id"], rank=sum_before(F.lit(1))
    )
    share = F.col("chatters") / F.lit(total_memberships)
    return materialize(
        ranked.select("channel_id", "chatters", share.alias("share"), "rank")
    )


def _get_home_channels(history: DataFrame) -> DataFrame:
    """Return the channel where each chatter posts most (`home`) and their channel count (`reach`)."""
    message_counts = (
        history.filter(F.isnotnull("user_id")).groupBy("user_id", "channel_id").count()
    )
    home = F.min(F.struct(-F.col("count"), "channel_id"))["channel_id"].alias("home")
    return materialize(
        message_counts.groupBy("user_id").agg(home, F.count("*").alias("reach"))
    )


def _rank_neighbours(
    members: DataFrame, home_channels: DataFrame, channels: DataFrame
) -> DataFrame:
    """Return channels with nonzero affinity to each `home`, with `score` and zero-based `rank`."""
    non_home_members = lookup(members.drop("reach"), home_channels, ["user_id"]).filter(
        "channel_id != home"
    )
    edges = symmetrize_edges(
        non_home_members.selectExpr("home AS source", "channel_id AS target")
    )
    edges = materialize(
        edges.groupBy(*edges.columns).count().toDF("home", "channel_id", "shared")
    )
    with_home_size = lookup(
        edges, channels.selectExpr("channel_id AS home", "chatters"), ["home"]
    )
    score = F.col("shared") / (F.col("chatters") + _PRIOR_CHATTERS) + F.col("share")
    scored = lookup(
        with_home_size, channels.select("channel_id", "share"), ["channel_id"]
    ).select("home", "channel_id", score.alias("score"), (-score).alias("lack"))
    return with_window_measures(
        materialize(scored), ["home"], ["lack", "channel_id"], rank=sum_before(F.lit(1))
    )


def _repartition_by_chatter(
    candidates: DataFrame, home_channels: DataFrame, places: int
) -> DataFrame:
    """Repartition by `user_id`, scaling the partition count with the number of candidates.

    Candidates barely shrink in map-side aggregation and compress well in the shuffle, so tasks that
    Spark sizes by bytes would each hold millions of them in a hash table.
    """
    (estimated_rows,) = home_channels.agg(
        F.zeroifnull(F.sum(3 * F.col("reach") + 2 * places))
    ).first()
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    return candidates.repartition(
        max(parallelism, estimated_rows // _TASK_CANDIDATES + 1), "user_id"
    )


def recommend_channels(history: DataFrame, places: int) -> DataFrame:
    """Return each chatter's top `places` channels among those they have not posted in.

    A channel's score is its affinity to the chatter's home channel plus its popularity. Affinity
    counts the chatters whose home is one of the two channels and who also post in the other. That
    is one edge per membership, so all edges are kept, and even a bot adds at most one per channel.

    Only a chatter's own channels are excluded, so their recommendations must be within the top
    `reach + places` entries of their home channel's ranking or of the popularity ranking.
    """
    members = get_channel_members(history)
    channels = _rank_by_popularity(members)
    home_channels = _get_home_channels(history)
    candidate_ranks = home_channels.withColumn(
        "rank", F.explode(F.sequence(F.lit(0), F.col("reach") + places - 1))
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast these.
    candidate_ranks = candidate_ranks.hint("merge")
    related = lookup(
        candidate_ranks,
        _rank_neighbours(members, home_channels, channels),
        ["home", "rank"],
    )
    popular = lookup(candidate_ranks, channels, ["rank"])
    candidates = union_by_name(
        related.select("user_id", "channel_id", "score"),
        popular.selectExpr("user_id", "channel_id", "share AS score"),
        members.selectExpr("user_id", "channel_id", "true AS known"),
    )
    scored = (
        _repartition_by_chatter(candidates, home_channels, places)
        .groupBy("user_id", "channel_id")
        .agg(F.max("score").alias("score"), F.count("known").alias("known"))
        .filter("known = 0")
    )
    recommendations = top_n_per_key(
        scored, ["user_id"], [F.desc("score"), "channel_id"], places
    )
    return recommendations.select("user_id", "place", "channel_id", "score")


def channel_recommendations(
    spark: SparkSession, data_dir: str, split: str = DEFAULT_SPLIT, places: int = 5
) -> DataFrame:
    """Recommend new channels to every chatter based on chat history before `split`."""
    history = read_messages(spark, data_dir).filter(
        F.col("event_time") < utc_timestamp_literal(split)
    )
    return recommend_channels(history, places)
