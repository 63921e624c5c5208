"""Mix sources to target weights using full copies and Pareto order sampling (Rosén, 1997).

Sizes and targets are word counts. Only a narrow table of sizes is processed, and a source's
documents are never sorted or collected: its sample is selected from a histogram of their ranks.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chattide.llm.batches import (
    Columns,
    get_passthrough_columns,
    build_output_schema,
    map_texts,
    small_batches,
    split_words,
    text_or_empty,
)
from chattide.operators.joins import lookup
from chattide.workspace import materialize

_DRAW_KEYS = ["stratum", "draw"]


def count_words(documents: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `source` and `size` (word count, split on ASCII whitespace)."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        return {
            **get_passthrough_columns(batch),
            "size": np.diff(split_words(batch["text"])[1]),
        }

    texts = documents.select("doc_id", "source", text_or_empty())
    return map_texts(texts, count_batch, build_output_schema(texts, "size bigint"))


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, in code point order, nulls last."""
    source_idx = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit([float(weight) for weight in cycle])[source_idx % len(cycle)]
    return documents.select("source").distinct().withColumn("weight", weight)


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    total_share: float = 1.5,
    max_copies: int = 2,
    size_power: float = 0.5,
    draws: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Return each row's `doc_id`, `size`, `source_size`, `target`, `taken`, `copies` and `source`.

    A budget of `total_share` times the total word count is allocated to sources by `weight`. Each
    target is capped at `max_copies` times the source's size, and the excess is redistributed. A
    source is first copied in full as many times as its target allows. The remainder is sampled
    with inclusion probabilities proportional to document size raised to `size_power`. Documents
    whose probability reaches 1 are always selected. The others are ranked by the ratio of random
    odds to inclusion odds, and the sample size is fixed at the sum of their probabilities. Of
    `draws` candidate samples, the one whose word count is closest to the target is used.

    Random numbers are hashes of the ID and `seed`, so results are deterministic and duplicate rows
    get the same number of copies. Null is treated as a separate source. Sources without a positive
    weight and texts without words get no copies.
    """
    # Wrap the source in a struct to make the join key null-safe.
    stratum = F.struct("source").alias("stratum")
    with small_batches(documents):
        doc_sizes = materialize(count_words(documents)).select(
            "doc_id", "size", stratum
        )
    size_counts = materialize(doc_sizes.groupBy("stratum", "size").count())
    weights = (
        weights.groupBy(stratum)
        .agg(F.max("weight").alias("weight"))
        .filter("weight > 0")
    )
    targets = materialize(
        _compute_source_targets(size_counts, weights, total_share, max_copies)
    )
    size_measure = F.pow("size", size_power)
    plan = materialize(_with_inclusion_scale(size_counts, targets, size_measure))

    inclusion_prob = F.least(F.col("scale") * size_measure, F.lit(1.0))
    candidates = lookup(doc_sizes, plan, ["stratum"]).withColumn(
        "chance", inclusion_prob
    )
    cutoffs = materialize(_select_best_cutoffs(candidates, plan, draws, seed))
    is_sampled = F.when(F.col("chance") == 1, True).otherwise(
        _sampling_rank(seed) <= F.col("cut")
    )
    copies = (F.col("whole") + F.zeroifnull(is_sampled.cast("int"))) * (
        F.col("size") > 0
    ).cast("int")
    return lookup(candidates, cutoffs, ["stratum"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.cast("int").alias("copies"),
        "stratum.source",
    )


def _water_filling_level(
    total: Column, cap: Column, weight: Column, window: WindowSpec
) -> Column:
    """Return the water-filling level assuming that only the preceding rows are capped.

    `window` must be ordered by cap / weight. The maximum over all rows is the level x at which the
    sum of min(cap, x * weight) equals `total`.
    """
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    uncapped_weight = F.sum(weight).over(all_rows) - F.zeroifnull(
        F.sum(weight).over(preceding_rows)
    )
    return F.try_divide(
        total - F.zeroifnull(F.sum(cap).over(preceding_rows)), uncapped_weight
    )


def _compute_source_targets(
    size_counts: DataFrame, weights: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Compute each source's `target`, full copies (`whole`) and words left to sample (`rest`)."""
    size = F.col("source_size")
    weight = F.zeroifnull("weight")
    all_rows = Window.partitionBy()
    cap = F.when(weight > 0, size * max_copies).otherwise(0)
    cap_window = Window.orderBy(F.try_divide(cap, weight), "stratum")
    full_copies = F.zeroifnull(F.floor(F.try_divide("target", size)))
    return (
        size_counts.groupBy("stratum")
        .agg(F.sum(F.col("size") * F.col("count")).alias("source_size"))
        .join(weights, "stratum", "left")
        .withColumn(
            "level",
            _water_filling_level(
                F.sum(size).over(all_rows) * total_share, cap, weight, cap_window
            ),
        )
        .withColumn(
            "target", F.least(cap, F.zeroifnull(F.max("level").over(all_rows)) * weight)
        )
        .withColumns(
            {"whole": full_copies, "rest": F.col("target") - full_copies * size}
        )
        .drop("level", "weight")
    )


def _with_inclusion_scale(
    size_counts: DataFrame, targets: DataFrame, size_measure: Column
) -> DataFrame:
    """Add the probability `scale` and the sampling targets for documents with probability below 1.

    A source of n words has at most sqrt(2n) distinct sizes, which bounds the window partitions.
    """
    word_count = F.col("size") * F.col("count")
    source_window = Window.partitionBy("stratum")
    level = _water_filling_level(
        F.col("rest"),
        word_count,
        word_count * size_measure,
        source_window.orderBy(F.desc("size")),
    )
    inclusion_prob = F.col("scale") * size_measure
    eligible_count = F.when(
        (F.col("size") > 0) & (inclusion_prob < 1), F.col("count")
    ).otherwise(0)
    return (
        size_counts.join(targets, "stratum")
        .withColumn("level", level)
        .withColumn("scale", F.zeroifnull(F.max("level").over(source_window)))
        .groupBy(*targets.columns, "scale")
        .agg(
            F.ceil(F.sqrt(F.sum(eligible_count))).alias("bins"),
            F.sum(eligible_count * inclusion_prob).alias("sample_size"),
            F.sum(eligible_count * inclusion_prob * F.col("size")).alias(
                "sample_words"
            ),
        )
    )


def _sampling_rank(seed: int) -> Column:
    """Return q = random odds / inclusion odds, mapped monotonically to 0..1 by q / (1 + q)."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "draw", "doc_id"), 12) + 0.5
    ) / 2**52
    numerator = uniform * (1 - F.col("chance"))
    return numerator / (numerator + F.col("chance") * (1 - uniform))


def _select_best_cutoffs(
    candidates: DataFrame, plan: DataFrame, draws: int, seed: int
) -> DataFrame:
    """Return each source's best `draw` and its `cut`, the highest selected rank (if any)."""
    draw_id = F.explode(F.sequence(F.lit(0), F.lit(draws - 1)))
    # Round the sample size up in a proportion of the draws matching its fractional part.
    quota = F.floor(F.col("sample_size") + (F.col("draw") + 0.5) / draws)
    ranked = (
        candidates.filter("size > 0 AND chance > 0 AND chance < 1")
        .withColumn("draw", draw_id)
        .withColumns({"rank": _sampling_rank(seed), "wanted": quota, "words": F.lit(0)})
        .withColumn("bin", F.floor(F.col("rank") * F.col("bins")))
    )
    cutoff_bins = materialize(_find_quota_positions(ranked, "bin").drop("drawn"))
    cutoff_bin_docs = lookup(
        ranked.drop("wanted", "words"), cutoff_bins, [*_DRAW_KEYS, "bin"]
    )
    samples = plan.withColumn("draw", draw_id).join(
        _find_quota_positions(cutoff_bin_docs, "rank"), _DRAW_KEYS, "left"
    )
    abs_error = F.round(F.abs(F.zeroifnull("drawn") - F.col("sample_words")), 3)
    best_draw = F.min(
        F.struct(abs_error.alias("miss"), "draw", F.col("rank").alias("cut"))
    )
    return (
        samples.groupBy("stratum")
        .agg(best_draw.alias("best"))
        .select("stratum", "best.*")
    )


def _find_quota_positions(ranked: DataFrame, position_col: str) -> DataFrame:
    """Find the `position_col` value at which each draw reaches its quota of `wanted` documents.

    `drawn` is the cumulative word count through that position. The returned `wanted` and `words`
    are the remaining quota and the cumulative word count just before it.
    """
    cumulative_window = Window.partitionBy(*_DRAW_KEYS).orderBy(position_col)
    cumulative_words = F.col("words") + F.sum("size").over(cumulative_window)
    return (
        ranked.groupBy(*_DRAW_KEYS, "wanted", "words", position_col)
        .agg(F.count("*").alias("count"), F.sum("size").alias("size"))
        .select(
            *_DRAW_KEYS,
            position_col,
            "count",
            (
                F.col("wanted")
                - F.sum("count").over(cumulative_window)
                + F.col("count")
            ).alias("wanted"),
            (cumulative_words - F.col("size")).alias("words"),
            cumulative_words.alias("drawn"),
        )
        .filter("wanted BETWEEN 1 AND count")
        .drop("count")
    )
