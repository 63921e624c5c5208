"""Match mentions to their replies.

A stream-stream join would pair each mention with every later message in the reply window and delay
unanswered mentions. Instead, a mention is written immediately and upserted if an earlier or first
reply arrives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chattide.functions.times import MICROS, MINUTE, micros_between, add_seconds
from chattide.operators.key_index import (
    first_per_new_key,
    detect_new_keys,
    with_new_keys,
)
from chattide.operators.ordered import as_of_join, get_time_bounds
from chattide.sinks.tables import Table
from chattide.sources.frames import FRAME_ORDER, parse_chat_with_mentions, parse_chat
from chattide.sources.tables import stream_frames
from chattide.streaming.runner import await_query, start_foreach_batch
from chattide.workspace import resolve_output_folder

REPLY_SECONDS = 2 * MINUTE

_MESSAGE_SCHEMA = (
    "event_id string, channel_id string, user_id string, event_time timestamp, "
    "mentions array<string>"
)
_MATCH_KEY = ("event_id", "mentioned_user_id")
_MATCH_SCHEMA = (
    "event_id string, mentioned_user_id string, channel_id string, reply_event_id string, "
    "wait_micros bigint"
)


def match_replies(
    source_messages: DataFrame, candidate_messages: DataFrame
) -> DataFrame:
    """Match each mention to the mentioned user's next message in the same channel.

    Self-mentions are excluded. Reply columns are null if no reply follows within `REPLY_SECONDS`.
    """
    join_keys = ["channel_id", "mentioned_user_id"]
    mentions = (
        source_messages.withColumn("mentioned_user_id", F.explode("mentions"))
        .filter("NOT mentioned_user_id <=> user_id")
        .select(*join_keys, "event_id", "event_time")
    )
    candidate_replies = candidate_messages.filter(F.isnotnull("user_id")).selectExpr(
        "channel_id", "user_id AS mentioned_user_id", "event_time", "event_id"
    )
    order_cols = ["event_time", "event_id"]
    matched = as_of_join(
        mentions,
        candidate_replies,
        join_keys,
        "event_time",
        order_cols,
        strict=True,
        ahead=True,
    )
    wait_micros = micros_between("event_time", "match.event_time")
    in_reply_window = wait_micros <= REPLY_SECONDS * MICROS
    return matched.select(
        "event_id",
        "mentioned_user_id",
        "channel_id",
        F.when(in_reply_window, F.col("match.event_id")).alias("reply_event_id"),
        F.when(in_reply_window, wait_micros).alias("wait_micros"),
    )


def replies_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of mentions and their replies. Reply columns are null if unanswered."""
    return Table(spark, f"{folder}/mention_replies", _MATCH_SCHEMA, _MATCH_KEY)


def start_replies(
    frames: DataFrame, folder: str, follow: bool = False
) -> StreamingQuery:
    """Upsert matches for the mentions that each batch's new messages contain or could reply to."""
    matches = replies_table(frames.sparkSession, folder)
    messages = Table(frames.sparkSession, f"{folder}/mention_messages", _MESSAGE_SCHEMA)

    def deduplicate(batch_df: DataFrame) -> DataFrame:
        return first_per_new_key(batch_df, ["event_id"], FRAME_ORDER)

    def update_matches(new_messages: DataFrame, batch_id: int) -> None:
        messages.write(new_messages, batch_id)
        min_time, max_time = get_time_bounds(new_messages, "event_time")
        event_time = F.col("event_time")
        in_range = event_time.between(
            add_seconds(min_time, -REPLY_SECONDS), add_seconds(max_time, REPLY_SECONDS)
        )
        candidates = messages.read(where=in_range)
        matches.write(
            match_replies(candidates.filter(event_time <= max_time), candidates),
            batch_id,
        )

    new_ids = detect_new_keys(parse_chat(frames).select("event_id"))
    stream = with_new_keys(parse_chat_with_mentions(frames), new_ids)
    return start_foreach_batch(
        stream, update_matches, matches.checkpoint, follow, prepare=deduplicate
    )


def stream_mention_replies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match live mentions to the mentioned chatter's next message, keeping unanswered mentions."""
    folder = resolve_output_folder(spark, output_dir, "replies")
    await_query(start_replies(stream_frames(spark, data_dir), folder))
    return replies_table(spark, folder).read()
