"""Merge strategies that reduce the versions of each row to its current state.

Each version has the `batch_id` that wrote it; pre-existing rows use `STORED_VERSION`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattide.operators.joins import sum_by_key
from chattide.operators.ranking import last_per_key

STORED_VERSION = -1


def latest_version(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest version of each key, unless that version is a tombstone (`withdrawn`)."""
    latest = last_per_key(versions, keys, ["batch_id"]).drop("batch_id")
    return (
        latest.filter(~F.col("withdrawn")) if "withdrawn" in latest.columns else latest
    )


def sum_of_versions(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the value columns across all versions of each key."""
    return sum_by_key(keys, versions.drop("batch_id"))


def compute_changeset(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the upserts and tombstones that turn `old` into `new` under `latest_version`."""
    values = F.struct(*(name for name in new.columns if name not in keys))
    return (
        new.select(*keys, values.alias("new"))
        .join(old.select(*keys, values.alias("old")), list(keys), "full")
        .filter("NOT new <=> old")
        .selectExpr(*keys, "coalesce(new, old) AS row", "new IS NULL AS withdrawn")
        .select(*keys, "row.*", "withdrawn")
    )


def current_rates(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each window's versions, keeping the first channel name and session and the latest count.

    `updated_at` is the latest write time, or null if the row was inserted but never updated.
    """
    first_version = F.min(F.struct("batch_id", "channel_name", "stream_id"))
    last_version = F.max(
        F.struct("batch_id", "end_window", "message_count", "updated_at")
    )
    is_insert_only = F.expr(
        f"first.batch_id = last.batch_id AND last.batch_id != {STORED_VERSION}"
    )
    return (
        versions.groupBy(*keys)
        .agg(first_version.alias("first"), last_version.alias("last"))
        .select(
            *keys,
            "first.channel_name",
            "first.stream_id",
            "last.end_window",
            "last.message_count",
            F.when(~is_insert_only, F.col("last.updated_at")).alias("updated_at"),
        )
    )


def current_sessions(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep each session's initial attributes and first non-null end time, so it is never reopened."""
    first_version = F.min(
        F.struct("batch_id", "channel_id", "channel_name", "started_at")
    )
    ended_at = F.min_by(
        "ended_at", F.when(F.col("ended_at").isNotNull(), F.col("batch_id"))
    )
    return (
        versions.groupBy(*keys)
        .agg(first_version.alias("first"), ended_at.alias("ended_at"))
        .select(
            *keys,
            "first.channel_id",
            "first.channel_name",
            "first.started_at",
            "ended_at",
        )
        .filter(F.col("channel_id").isNotNull())
    )
