"""Consumer that streams the topic to the message log, both rate tables and the console.

Each output is a separate query because each has a different lateness tolerance: the log accepts
arbitrarily late events, while the rates use the watermark delay of their `Grain`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chattide import schemas
from chattide.files import exists
from chattide.functions.times import utc_timestamp_literal
from chattide.operators.joins import sum_by_key
from chattide.operators.key_index import (
    get_input_rows,
    first_per_new_key,
    with_new_keys,
)
from chattide.operators.live import nullify_unknown_sessions, find_unknown_sessions
from chattide.operators.rates import (
    CHAT_GROUP_KEY,
    PER_FIVE_SECONDS,
    PER_MINUTE,
    Grain,
    compute_channel_rates,
    count_by_chat_group,
)
from chattide.sinks.console import print_rows
from chattide.sinks.folders import BatchFolder
from chattide.sinks.store import ParquetStore, Store
from chattide.sinks.tables import Table
from chattide.sources.events import (
    LABEL_FIELDS,
    REJECT_SCHEMA,
    get_arrival_order_columns,
    decode_records,
    parse_events,
    rejected_records,
    filter_valid_events,
)
from chattide.sources.replay import PacedReplay
from chattide.sources.tables import read_topic, stream_topic
from chattide.streaming.runner import QueryGroup, await_query, start_foreach_batch
from chattide.workspace import measured, resolve_output_folder

CONSOLE_INTERVAL = "5 seconds"

_CONSOLE_SCHEMA = (
    "start_window timestamp, end_window timestamp, channel_id string, channel_name string, "
    "stream_id string, message_count bigint"
)


def to_log_rows(events: DataFrame) -> DataFrame:
    """Project events to the message log schema, setting `ingested_at` to the current time."""
    return events.select(
        "event_id",
        *CHAT_GROUP_KEY,
        "user_id",
        "username",
        F.col("text").alias("text_message"),
        "event_time",
        F.current_timestamp().alias("ingested_at"),
    )


def rejected_records_table(spark: SparkSession, folder: str) -> Table:
    """Return the consumer's dead-letter table for invalid records."""
    return Table(spark, f"{folder}/rejected_records", REJECT_SCHEMA)


def start_decoder(group: QueryGroup, records: DataFrame, folder: str) -> BatchFolder:
    """Add a long-running query to `group` that decodes each record once into the returned folder.

    Downstream queries stream from that folder instead of the topic, reading only the columns
    they need.
    """
    spark = records.sparkSession
    path = f"{folder}/decoded_records"
    checkpoint = f"{path}.checkpoint"
    if exists(spark, f"{folder}/{schemas.MESSAGES}.checkpoint") and not exists(
        spark, checkpoint
    ):
        raise ValueError(
            f"The outputs in {folder} began without a decoder, and would count its records again. "
            "Write to a new folder."
        )
    num_partitions = spark.sparkContext.defaultParallelism
    repartitioned = records.repartition(
        num_partitions, "topic_partition", "record_offset"
    )
    stream = decode_records(repartitioned).drop("timestamp")
    sink = BatchFolder(spark, path, stream.schema)
    group.add(
        start_foreach_batch(
            stream, sink.commit, checkpoint, follow=True, single_pass=True
        )
    )
    return sink


def start_message_log(
    records: DataFrame, store: Store, folder: str, follow: bool = False
) -> StreamingQuery:
    """Deduplicate events by id and append them to the log, regardless of lateness."""
    rejects_table = rejected_records_table(records.sparkSession, folder)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        decoded = get_input_rows(batch_df)
        rejects_table.write(rejected_records(decoded), batch_id)
        events = filter_valid_events(decoded)
        new_events = first_per_new_key(
            filter_valid_events(batch_df),
            ["event_id"],
            get_arrival_order_columns(events),
        )
        with measured(
            find_unknown_sessions(events, store.read(schemas.SESSIONS))
        ) as unknown_sessions:
            store.write(
                schemas.MESSAGES,
                to_log_rows(nullify_unknown_sessions(new_events, unknown_sessions)),
                batch_id,
            )

    new_ids = store.unlogged(parse_events(records, details=()).select("event_id"))
    stream = with_new_keys(decode_records(records).drop("timestamp"), new_ids)
    return start_foreach_batch(
        stream, append_batch, f"{folder}/{schemas.MESSAGES}.checkpoint", follow
    )


def start_rates(
    records: DataFrame, grain: Grain, store: Store, folder: str, follow: bool = False
) -> StreamingQuery:
    """Upsert changed running totals per channel and window. Redeliveries are not deduplicated."""

    def upsert_batch(counts: DataFrame, batch_id: int) -> None:
        with measured(
            find_unknown_sessions(counts, store.read(schemas.SESSIONS))
        ) as unknown_sessions:
            updates = nullify_unknown_sessions(counts, unknown_sessions).withColumn(
                "updated_at", F.current_timestamp()
            )
            store.write(grain.table, updates, batch_id)

    counts = compute_channel_rates(
        parse_events(records, LABEL_FIELDS), grain, get_arrival_order_columns(records)
    )
    return start_foreach_batch(
        counts, upsert_batch, f"{folder}/{grain.table}.checkpoint", follow
    )


def console_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of the latest total for each group printed to the console."""
    return Table(
        spark,
        f"{folder}/console_counts",
        _CONSOLE_SCHEMA,
        ["start_window", *CHAT_GROUP_KEY],
    )


def start_console(
    records: DataFrame,
    folder: str,
    follow: bool = False,
    interval: str = CONSOLE_INTERVAL,
) -> StreamingQuery:
    """Print every changed minute count per channel, name and session.

    Any backlog is printed immediately. With `follow`, changes are then printed every `interval`.
    """
    table = console_table(records.sparkSession, folder)

    def write_and_print(counts: DataFrame, batch_id: int) -> None:
        table.write(counts, batch_id)
        print_rows(counts, f"Counts that changed in batch {batch_id}")

    counts = count_by_chat_group(parse_events(records, LABEL_FIELDS), PER_MINUTE)
    return start_foreach_batch(
        counts, write_and_print, table.checkpoint, follow, interval=interval
    )


def start_tables(
    group: QueryGroup,
    records: DataFrame,
    store: Store,
    folder: str,
    follow: bool = False,
) -> None:
    """Start the queries for the message log and both rate tables, and add them to `group`."""
    group.add(start_message_log(records, store, folder, follow))
    group.add(start_rates(records, PER_MINUTE, store, folder, follow))
    group.add(start_rates(records, PER_FIVE_SECONDS, store, folder, follow))


def start_consumer(
    group: QueryGroup,
    records: DataFrame,
    store: Store,
    folder: str,
    follow: bool = False,
    console_interval: str = CONSOLE_INTERVAL,
) -> None:
    """Start all four output queries and add them to `group`."""
    start_tables(group, records, store, folder, follow)
    group.add(start_console(records, folder, follow, console_interval))


def message_log_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the topic into the stored message log, and return the log."""
    folder = resolve_output_folder(spark, output_dir, "log")
    store = ParquetStore(spark, folder, seed_dir=data_dir)
    await_query(start_message_log(stream_topic(spark, data_dir), store, folder))
    return store.read(schemas.MESSAGES)


def _upsert_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None, grain: Grain
) -> DataFrame:
    folder = resolve_output_folder(spark, output_dir, "rates")
    store = ParquetStore(spark, folder, seed_dir=data_dir)
    await_query(start_rates(stream_topic(spark, data_dir), grain, store, folder))
    return store.read(grain.table).drop("updated_at")


def minute_rate_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the topic into the stored 1-minute rates, and return the table."""
    return _upsert_rates(spark, data_dir, output_dir, PER_MINUTE)


def five_second_rate_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the topic into the stored 5-second rates, and return the table."""
    return _upsert_rates(spark, data_dir, output_dir, PER_FIVE_SECONDS)


def minute_counts_console(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Print the running minute counts as they change, and return each group's latest value.

    With `follow`, keep printing every five seconds until the query is stopped.
    """
    folder = resolve_output_folder(spark, output_dir, "console")
    await_query(start_console(stream_topic(spark, data_dir), folder, follow))
    return console_table(spark, folder).read()


def consumer_stop_and_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_at: str = "2025-03-09 23:00:00",
) -> DataFrame:
    """Consume the topic into empty tables up to `stop_at` (UTC), then restart and consume the rest.

    Returns per-channel counts of events received and events retained by each output, showing how
    many the watermarks drop after an outage at that time.
    """
    folder = resolve_output_folder(spark, output_dir, "consumer")
    store = ParquetStore(spark, folder)
    replay = PacedReplay(spark, f"{folder}/topic")
    records = read_topic(spark, data_dir)
    is_after_stop = F.col("appended_at") >= utc_timestamp_literal(stop_at)
    for _ in replay.deliver(records, is_after_stop.cast("long")):
        with QueryGroup() as group:
            start_tables(group, replay.read_stream(), store, folder)
            group.wait()
    return sum_by_key(
        ["channel_id"],
        parse_events(records, details=()).selectExpr("channel_id", "1 AS received"),
        store.read(schemas.MESSAGES).selectExpr("channel_id", "1 AS logged"),
        store.read(PER_MINUTE.table).selectExpr(
            "channel_id", "message_count AS minute_total"
        ),
        store.read(PER_FIVE_SECONDS.table).selectExpr(
            "channel_id", "message_count AS five_second_total"
        ),
    )
