"""Builders for small input tables. All channels, chatters and chat messages are synthetic."""

import json
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from chattide import schemas

BASE_TIME = datetime(2025, 3, 9, 22, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def at(seconds: float) -> datetime:
    """Return `BASE_TIME` offset by the given number of seconds."""
    return BASE_TIME + timedelta(seconds=seconds)


def format_iso_timestamp(seconds: float) -> str:
    return at(seconds).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the table's declared schema. Missing columns are null."""
    columns = [column.split(" ") for column in schemas.SCHEMAS[table_name].split(", ")]
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def append_table_file(data_dir: Path | str, table_name: str, rows: list[dict]) -> None:
    """Atomically add a Parquet file to a table, as an upstream writer would."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(table_name, rows), table_dir / f"_{file_name}")
    (table_dir / f"_{file_name}").rename(table_dir / file_name)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table to `data_dir`. Omitted tables are written empty."""
    for table_name in schemas.SCHEMAS:
        append_table_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def make_raw_record(
    offset: int, value: bytes | None, appended: float = 0, partition: int = 0
) -> dict:
    return {
        "record_offset": offset,
        "topic_partition": partition,
        "appended_at": at(appended),
        "record_value": value,
    }


def make_topic_record(
    offset: int, event_id: str, seconds: float, **fields: object
) -> dict:
    """Build a topic record whose append time follows offset order."""
    event = {
        "event_id": event_id,
        "channel_id": "42",
        "timestamp": format_iso_timestamp(seconds),
        **fields,
    }
    return make_raw_record(offset, json.dumps(event).encode(), appended=offset)


def message(event_id: str, seconds: float, **columns: object) -> dict:
    timestamps = {"event_time": at(seconds), "ingested_at": at(seconds + 2)}
    return {"event_id": event_id, "channel_id": "42", **timestamps, **columns}


def session(
    stream_id: str, start: float, end: float | None = None, **columns: object
) -> dict:
    timestamps = {"started_at": at(start), "ended_at": None if end is None else at(end)}
    return {"stream_id": stream_id, "channel_id": "42", **timestamps, **columns}


def make_rate_row(
    start: float, count: int, window_seconds: int = 60, **columns: object
) -> dict:
    window = {"start_window": at(start), "end_window": at(start + window_seconds)}
    return {"channel_id": "42", **window, "message_count": count, **columns}


def make_poll(minute: int, stream_id: str | None, status: int | None = 200) -> dict:
    """Build the poll for `minute`, with channel 42 live as `stream_id`, or offline if None."""
    stream = {
        "id": stream_id,
        "user_id": "42",
        "user_name": "Channel",
        "started_at": format_iso_timestamp(-30),
    }
    return {
        "poll_id": minute,
        "collector_id": 1,
        "polled_at": at(60 * minute),
        "channel_ids": ["42"],
        "http_status": status,
        "body": json.dumps({"data": [stream] if stream_id else []}),
    }


def collector(collector_id: int, *channel_ids: str) -> dict:
    users = [
        {"login": f"login{channel_id}", "id": channel_id} for channel_id in channel_ids
    ]
    return {
        "collector_id": collector_id,
        "login_list": ",".join(user["login"] for user in users),
        "http_status": 200,
        "body": json.dumps({"data": users}),
    }


def raw_frame(
    frame_id: int, text: str, received: float = 0, collector_id: int = 1
) -> dict:
    timestamps = {"received_at": at(received)}
    return {
        "frame_id": frame_id,
        "collector_id": collector_id,
        **timestamps,
        "frame": text,
    }


def notification(
    timestamp: str | None, subscription_type: str = "channel.chat.message", **event
) -> str:
    metadata = {
        "message_type": "notification",
        "subscription_type": subscription_type,
        "message_timestamp": timestamp,
    }
    return json.dumps({"metadata": metadata, "payload": {"event": event}})


def make_chat_frame(
    frame_id: int,
    event_id: str,
    seconds: float,
    channel_id: str = "42",
    **event: object,
) -> dict:
    text = notification(
        format_iso_timestamp(seconds),
        message_id=event_id,
        broadcaster_user_id=channel_id,
        **event,
    )
    return raw_frame(frame_id, text, received=seconds)
