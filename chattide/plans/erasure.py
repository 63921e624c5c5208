"""Apply right-to-erasure requests to stored and raw chat data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattide import schemas
from chattide.functions.strict_json import with_json_object
from chattide.functions.times import utc_date
from chattide.operators.joins import sum_by_key
from chattide.sinks.folders import publish
from chattide.sources.tables import read_payloads, read_table
from chattide.workspace import resolve_output_folder

# Tables that identify chatters, mapped to the timestamp column used in the erasure report.
_TIME_COLUMNS = {
    schemas.MESSAGES: "event_time",
    schemas.IMPORTED_MESSAGES: "event_time",
    schemas.CHATTER_LABELS: "labelled_at",
    schemas.TOPIC: "appended_at",
    schemas.FRAMES: "received_at",
}
# Raw tables, mapped to (JSON column, schema to parse, path to the author's id).
_RAW_TABLE_SPECS = {
    schemas.TOPIC: ("record_value", "user_id string", "user_id"),
    schemas.FRAMES: (
        "frame",
        "payload struct<event struct<chatter_user_id string>>",
        "payload.event.chatter_user_id",
    ),
}


def exclude_chatters(
    df: DataFrame, table_name: str, user_ids: Sequence[str]
) -> DataFrame:
    """Filter out rows authored by any of `user_ids`, leaving the remaining rows unchanged.

    A raw payload that is not a valid JSON object has no reliable author, so it is dropped if it
    contains one of the ids in double quotes. Valid payloads that only mention the users are kept.
    """
    should_erase = F.col("user_id").isin(*user_ids)
    columns = df.columns
    if table_name in _RAW_TABLE_SPECS:
        payload_col, json_schema, author_path = _RAW_TABLE_SPECS[table_name]
        json_text = F.try_validate_utf8(F.col(payload_col).cast("string"))
        df = with_json_object(df, "_json", json_text, json_schema)
        quoted_ids = F.lit([f'"{user_id}"' for user_id in user_ids]).cast(
            "array<binary>"
        )
        contains_user_id = F.exists(
            quoted_ids,
            lambda quoted_id: F.contains(F.col(payload_col).cast("binary"), quoted_id),
        )
        author_matches = F.col(f"_json.{author_path}").isin(*user_ids)
        should_erase = F.when(F.isnull("_json"), contains_user_id).otherwise(
            author_matches
        )
    return df.filter(~should_erase.eqNullSafe(True)).select(*columns)


def chatter_erasure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    user_ids: Sequence[str] = ("58204417",),
) -> DataFrame:
    """Write all chat tables without the given chatters, and count erased and kept rows per day."""
    folder = resolve_output_folder(spark, output_dir, "erasure")

    def build_count_deltas(df: DataFrame, table_name: str, **deltas: int) -> DataFrame:
        row_dates = df.select(
            F.lit(table_name).alias("table_name"),
            utc_date(_TIME_COLUMNS[table_name]).alias("row_date"),
        )
        return row_dates.withColumns(
            {metric: F.lit(delta) for metric, delta in deltas.items()}
        )

    count_deltas = []
    for table_name in _TIME_COLUMNS:
        source_df = (read_payloads if table_name in _RAW_TABLE_SPECS else read_table)(
            spark, data_dir, table_name
        )
        retained_df = publish(
            exclude_chatters(source_df, table_name, user_ids), folder, table_name
        )
        count_deltas.append(
            build_count_deltas(
                read_table(spark, data_dir, table_name), table_name, erased=1
            )
        )
        count_deltas.append(
            build_count_deltas(retained_df, table_name, erased=-1, kept=1)
        )
    return sum_by_key(["table_name", "row_date"], *count_deltas)
