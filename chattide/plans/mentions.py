"""Graph analysis of chat mentions: user influence and conversation threads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattide.functions.times import MINUTE, add_seconds
from chattide.operators.graph import find_roots, page_rank
from chattide.operators.joins import with_group_total
from chattide.operators.ordered import as_of_join
from chattide.sources.frames import parse_chat_with_mentions, deduplicate_chat
from chattide.sources.tables import read_frames
from chattide.workspace import materialize

THREAD_SECONDS = 5 * MINUTE


def rank_influence(frames: DataFrame, iterations: int) -> DataFrame:
    """Run PageRank on the mention graph, excluding self-mentions.

    Each message counts once per mentioned user.
    """
    edges = (
        deduplicate_chat(
            parse_chat_with_mentions(frames).drop("channel_id", "event_time")
        )
        .selectExpr("user_id AS source", "explode(mentions) AS target")
        .filter("source != target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(materialize(edges), iterations).toDF(
        "user_id", "mentions", "influence"
    )


def mention_influence(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Rank chatters by their influence in the mention graph."""
    return rank_influence(read_frames(spark, data_dir), iterations)


def build_threads(frames: DataFrame) -> DataFrame:
    """Return each reply with its parent message, thread root, depth and thread size.

    The parent is the first mentioned user's latest earlier message in the same channel, provided
    it is at most `THREAD_SECONDS` older than the reply.
    """
    chat = parse_chat_with_mentions(frames).withColumn(
        "addressee", F.get("mentions", 0)
    )
    messages = materialize(deduplicate_chat(chat.drop("mentions")))
    columns = ["channel_id", "event_time", "event_id"]
    matched = as_of_join(
        messages.select(*columns, "addressee").dropna(),
        messages.selectExpr(*columns, "user_id AS addressee").dropna(),
        ["channel_id", "addressee"],
        "event_time",
        ["event_time", "event_id"],
        strict=True,
    )
    replies = materialize(
        matched.filter(
            F.col("event_time") <= add_seconds("match.event_time", THREAD_SECONDS)
        ).select(
            "event_id", "channel_id", F.col("match.event_id").alias("parent_event_id")
        )
    )
    roots = find_roots(
        replies.selectExpr("event_id AS node", "parent_event_id AS parent")
    )
    threads = with_group_total(roots, ["root"], F.lit(1), "replies").selectExpr(
        "node AS event_id",
        "root AS root_event_id",
        "depth",
        "replies + 1 AS thread_size",
    )
    return replies.join(threads, "event_id")


def conversation_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct conversation threads by following mentions back to the root message."""
    return build_threads(read_frames(spark, data_dir))
