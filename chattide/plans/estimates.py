"""Approximate reports built on bounded-size sketches with known error bounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattide.functions.sketches import distinct_sketch
from chattide.functions.times import micros_between, utc_date
from chattide.operators.joins import union_by_name
from chattide.sinks.folders import publish
from chattide.sources.tables import read_messages
from chattide.workspace import materialize_with_metric, resolve_output_folder

# The rank error of an approximate quantile over n rows is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def build_daily_sketches(messages: DataFrame) -> DataFrame:
    """Count authored messages and build an HLL sketch of their authors per channel and UTC date."""
    return (
        messages.filter(F.isnotnull("user_id"))
        .groupBy("channel_id", utc_date("event_time").alias("event_date"))
        .agg(F.count("*").alias("messages"), distinct_sketch("user_id").alias("sketch"))
    )


def combine_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct chatters from any set of daily sketches; null keys mark rollup rows."""
    agg_exprs = [
        F.zeroifnull(F.sum("messages")).alias("messages"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("chatters"),
    ]
    daily_estimates = sketches.withColumn(
        "chatters", F.hll_sketch_estimate("sketch")
    ).drop("sketch")
    grouping_sets = (["channel_id"], ["event_date"], [])
    return union_by_name(
        daily_estimates,
        *(sketches.groupBy(*keys).agg(*agg_exprs) for keys in grouping_sets),
    )


def approx_unique_chatters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an HLL sketch of chatters per channel and day, then estimate distinct counts."""
    sketches = build_daily_sketches(read_messages(spark, data_dir))
    folder = resolve_output_folder(spark, output_dir, "sketches")
    return combine_sketches(publish(sketches, folder, "chatter_sketches"))


def estimate_lag_quantiles(messages: DataFrame) -> DataFrame:
    """Estimate ingestion lag quantiles per channel and overall (null `channel_id`)."""
    lag = micros_between("event_time", "ingested_at")
    agg_exprs = [
        F.count("*").alias("messages"),
        F.percentile_approx(lag, [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias("lags"),
    ]
    return union_by_name(
        messages.groupBy("channel_id").agg(*agg_exprs), messages.agg(*agg_exprs)
    ).selectExpr(
        "channel_id",
        "messages",
        "lags[0] AS p50_micros",
        "lags[1] AS p95_micros",
        "lags[2] AS p99_micros",
    )


def approx_ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 ingestion lag for every channel."""
    return estimate_lag_quantiles(read_messages(spark, data_dir))


def find_frequent_texts(messages: DataFrame, min_support: float) -> DataFrame:
    """Find texts whose share of all non-null texts is at least `min_support`.

    The first pass (Misra-Gries) keeps 2 / `min_support` counters per task and has no false
    negatives. The second counts only those candidates, so the long tail is never shuffled.
    """
    texts = messages.select("text_message").dropna()
    frequent_items = texts.freqItems(["text_message"], min_support / 2).toDF("texts")
    candidates = F.broadcast(
        frequent_items.select(F.explode("texts").alias("candidate"))
    )
    counts, total = materialize_with_metric(
        texts.join(candidates, F.col("text_message") == F.col("candidate"), "left")
        .groupBy(F.col("candidate").alias("text_message"))
        .agg(F.count("*").alias("estimated_count")),
        F.sum("estimated_count"),
    )
    return counts.filter(
        F.isnotnull("text_message") & (F.col("estimated_count") / total >= min_support)
    )


def approx_frequent_lines(
    spark: SparkSession, data_dir: str, min_support: float = 0.002
) -> DataFrame:
    """Return the most frequent message texts across all channels."""
    return find_frequent_texts(read_messages(spark, data_dir), min_support)
