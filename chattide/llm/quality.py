"""Quality filtering based on perplexity under a language model trained on trusted text."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chattide.llm.kneser_ney import (
    KneserNeyModel,
    compute_perplexities,
    text_fingerprint,
)
from chattide.operators.joins import lookup
from chattide.workspace import materialize

# Relative bin width of the histogram of distinct texts used to estimate quantiles.
_BIN_WIDTH = 0.001
# Minimum number of trusted symbols for a language's trusted quantiles to be meaningful.
_MIN_SYMBOLS = 1000
# With at least this many, perplexity on unseen prose is only about 5% above that on training texts.
_SUFFICIENT_SYMBOLS = 100_000
# Between the thresholds, assume unseen prose is within a factor of two of the trusted perplexities.
_NEAR_BINS = math.log(2) / _BIN_WIDTH


def sample_trusted_documents(
    documents: DataFrame, trusted_ids: DataFrame, max_documents: int = 200_000
) -> DataFrame:
    """Sample up to `max_documents` trusted ids by hash and return the matching documents.

    The limit bounds the size of the training set. It also allows the ids to be broadcast, which
    avoids shuffling the text.
    """
    ids = trusted_ids.select("doc_id").distinct()
    sampled_ids = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    return documents.join(F.broadcast(sampled_ids), "doc_id", "left_semi")


def classify_quality(
    documents: DataFrame,
    model: KneserNeyModel,
    quantiles: tuple[float, float] = (0.4, 0.6),
    tolerance: float = 1.35,
    grace_bits: float = 24,
) -> DataFrame:
    """Return `doc_id`, `lang`, `n_symbols`, `perplexity`, `low`, `high` and `keep` for each row.

    A document is kept if its perplexity is between `low` and `high`. These bounds are the two
    `quantiles` over the trusted (training) texts of its language, widened by the factor
    `tolerance`. Garbled or stuttering text scores above the range and highly repetitive text below
    it. No fixed fraction is dropped, so a clean corpus is retained in full. A text may also exceed
    a bound by `grace_bits` in total, so that a short text is not rejected for one rare word.

    A model overfits when it has little training text. For such a language, the bounds are extended
    to include the quantiles of all its texts that score near the trusted ones. With almost no
    trusted text, the quantiles of all its texts are used; with the defaults, these are reliable as
    long as under 40% of the texts are low quality.

    A null language is treated as a separate language. Empty and null texts are always rejected and
    are excluded from the quantiles. Duplicate texts within a language count once and get the same
    decision.
    """
    scored = compute_perplexities(
        documents.select("doc_id", "lang", "text", text_fingerprint()), model
    )
    # Wrap the join key in a struct to make the join null-safe.
    scored = scored.withColumn("language", F.struct("lang"))
    histogram = _build_histogram(scored.filter("n_symbols > 0"), model.texts)
    bounds = materialize(_compute_quantile_bounds(histogram, quantiles))
    margin_factor = tolerance * F.pow(2, grace_bits / (F.col("n_symbols") + 1))
    with_bounds = lookup(scored, bounds, ["language"], "left").withColumns(
        {"low": F.col("low") / margin_factor, "high": F.col("high") * margin_factor}
    )
    keep = (F.col("n_symbols") > 0) & F.col("perplexity").between(
        F.col("low"), F.col("high")
    )
    return with_bounds.select(
        "doc_id", "lang", "n_symbols", "perplexity", "low", "high", keep.alias("keep")
    )


def _build_histogram(scored: DataFrame, trusted: DataFrame) -> DataFrame:
    """Count distinct `texts`, `trusted` texts and trusted `symbols` per `language` and `bin`."""
    bin_number = F.floor(F.log(F.min("perplexity")) / _BIN_WIDTH)
    return (
        scored.groupBy("language", "fingerprint")
        .agg(bin_number.alias("bin"), F.min("n_symbols").alias("n_symbols"))
        .join(trusted.withColumn("known", F.lit(True)), "fingerprint", "left")
        .groupBy("language", "bin")
        .agg(
            F.count("*").alias("texts"),
            F.count("known").alias("trusted"),
            F.sum(F.when(F.col("known"), F.col("n_symbols"))).alias("symbols"),
        )
    )


def _compute_quantile_bounds(
    histogram: DataFrame, quantiles: tuple[float, float]
) -> DataFrame:
    """Return the outer edges of the bins containing the two quantiles, for each language."""
    language_window = Window.partitionBy("language")

    def find_quantile_bins(weight_col: str) -> list[Column]:
        cum_weight = F.sum(weight_col).over(language_window.orderBy("bin"))
        cdf = F.try_divide(cum_weight, F.sum(weight_col).over(language_window))
        return [
            F.min(F.when(cdf >= q, F.col("bin"))).over(language_window)
            for q in quantiles
        ]

    symbols = F.col("symbols")
    first_bin, last_bin = (
        F.when(symbols >= _MIN_SYMBOLS, edge) for edge in find_quantile_bins("trusted")
    )
    is_near_trusted = F.col("bin").between(
        F.col("first") - _NEAR_BINS, F.col("last") + _NEAR_BINS
    )
    weight = F.when(symbols >= _SUFFICIENT_SYMBOLS, F.col("trusted")).when(
        F.isnull("first") | is_near_trusted, F.col("texts")
    )
    lower_bin, upper_bin = find_quantile_bins("weight")
    return (
        histogram.withColumn("symbols", F.sum("symbols").over(language_window))
        .withColumns({"first": first_bin, "last": last_bin})
        .withColumn("weight", weight)
        .withColumns(
            {
                "first": F.least("first", lower_bin),
                "last": F.greatest("last", upper_bin),
            }
        )
        .groupBy("language")
        .agg(
            F.exp(F.min("first") * _BIN_WIDTH).alias("low"),
            F.exp((F.max("last") + 1) * _BIN_WIDTH).alias("high"),
        )
    )
