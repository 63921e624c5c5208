"""Select the first, last or top N rows per key, with map-side reduction before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, as sorted by `order`."""
    return _select_row_per_key(df, keys, order, F.min)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row for each key, as sorted by `order`."""
    return _select_row_per_key(df, keys, order, F.max)


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    aggregated = df.groupBy(*keys).agg(
        agg_func(F.struct(*order, *other_cols)).alias("_row")
    )
    return aggregated.select(*keys, "_row.*").select(*df.columns)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows for each key, with their 1-based row number in `place`.

    Spark also applies the `row_number` limit within each task before the shuffle, so even a large
    group shuffles at most `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)
