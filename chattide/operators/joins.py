"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattide.operators.skew import estimate_splits_per_key
from chattide.sizes import is_small
from chattide.workspace import cached, materialize

# Approximate number of left rows per key in each tile of a tiled join.
_TILE_ROWS = 64


def lookup(
    rows: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to a `dimension` that has few rows per key.

    A small dimension is broadcast. Otherwise hot keys, including null, are salted across several
    tasks, and only the dimension rows for those keys are replicated.
    `how` is inner, left, left_semi or left_anti.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join.")
    if is_small(dimension):
        return rows.join(F.broadcast(dimension), list(keys), how)
    parts = estimate_splits_per_key(rows, keys)
    if parts is None:
        return rows.join(dimension, list(keys), how)
    return salted_join(rows, dimension, keys, parts, how)


def salted_join(
    rows: DataFrame, dimension: DataFrame, keys: Sequence[str], parts: Column, how: str
) -> DataFrame:
    """Run a salted `lookup`, where `parts` gives the number of salt buckets for each key."""
    return _join_salted(_add_salt(rows, keys, parts), dimension, keys, parts, how)


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a salted many-to-many inner join for keys with many distinct rows on both sides."""
    num_tiles = F.ceil(F.count("*") / _TILE_ROWS).alias("_tiles")
    hot_keys = materialize(left.groupBy(*keys).agg(num_tiles).filter("_tiles > 1"))
    sides = (
        lookup(side, hot_keys, keys, "left").fillna({"_tiles": 1})
        for side in (left, right)
    )
    return salted_join(*sides, [*keys, "_tiles"], F.col("_tiles"), "inner").drop(
        "_tiles"
    )


def anti_join_history(
    rows: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `rows` whose key is not in `history`. Expects one input row per key.

    For a small input, a large history is scanned for the incoming keys instead of being shuffled.
    """
    keys = list(keys)
    existing_keys = history.select(*keys)
    incoming_keys = rows.select(*keys)
    if not is_small(existing_keys):
        if is_small(incoming_keys):
            existing_keys = existing_keys.join(
                F.broadcast(incoming_keys), keys, "left_semi"
            )
        existing_keys = existing_keys.distinct()
    return rows.join(existing_keys, keys, "left_anti").select(*rows.columns)


@contextmanager
def repeated_lookup(
    rows: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Yield `join(dimension, how)`, a reusable `lookup` that shuffles `rows` only once."""
    if is_small(rows):
        yield lambda dimension, how: lookup(rows, dimension, keys, how)
        return
    parts = estimate_splits_per_key(rows, keys)
    if parts is None:
        parts = F.lit(1)
    with cached(
        _add_salt(rows, keys, parts).repartition(*keys, "_salt")
    ) as salted_rows:
        yield lambda dimension, how: _join_salted(
            salted_rows, dimension, keys, parts, how
        )


def _add_salt(rows: DataFrame, keys: Sequence[str], parts: Column) -> DataFrame:
    """Add a `_salt` column that is deterministic across task retries.

    The row hash spreads a key concentrated in one partition, and the partition id spreads duplicate
    rows. Timestamps are hashed when available: they vary enough and avoid reading wide columns.
    """
    hashable_fields = [
        (name, dtype)
        for name, dtype in rows.dtypes
        if name not in keys and "map<" not in dtype
    ]
    hash_cols = [name for name, dtype in hashable_fields if dtype == "timestamp"] or [
        name for name, _ in hashable_fields
    ]
    raw_salt = F.hash(F.lit(0), *hash_cols).cast("long") + F.spark_partition_id()
    return rows.withColumn("_salt", F.pmod(raw_salt, parts).cast("int"))


def _join_salted(
    salted_rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    parts: Column,
    how: str,
) -> DataFrame:
    replicated = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), parts.cast("int") - 1))
    )
    return salted_rows.join(replicated, [*keys, "_salt"], how).drop("_salt")


def with_group_total(
    rows: DataFrame, keys: Sequence[str], value: Column | str, output_col: str
) -> DataFrame:
    """Add the group sum of `value` to each row without shuffling a whole group to one task."""
    return lookup(rows, rows.groupBy(*keys).agg(F.sum(value).alias(output_col)), keys)


def union_by_name(*parts: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Grouping the result combines several sources in one shuffle, avoiding outer joins.
    """
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows


def sum_by_key(keys: Sequence[str], *parts: DataFrame) -> DataFrame:
    """Union the inputs and sum every non-key column per key, defaulting missing sums to 0."""
    rows = union_by_name(*parts)
    value_cols = [name for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in value_cols)
    )
