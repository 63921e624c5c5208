"""An interpolated modified Kneser-Ney model (Chen and Goodman, 1998) over UTF-8 bytes.

A byte-level model needs no tokenizer or vocabulary, so it handles all scripts and penalizes unusual
casing and symbols as much as unusual words. The model is two tables, accessed only through joins.

A few bytes of context cannot detect a repeated word, so each consecutive repeat is encoded as the
single byte `REPEAT_MARKER`, whose probability is learned from the training texts.

Each n-gram is packed into one integer: a leading 1 followed by its bytes. This lets n-grams of all
orders share a table, and right-shifting an n-gram by one byte gives its context.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chattide.llm.batches import (
    Columns,
    lengths_to_offsets,
    byte_lengths,
    get_passthrough_columns,
    build_output_schema,
    map_texts,
    sized_batches,
    small_batches,
    segment_sums,
    text_bytes,
    text_or_empty,
)
from chattide.llm.blocks import TextBlocks
from chattide.workspace import materialize

MAX_ORDER = 7
# Neither byte occurs in UTF-8.
TEXT_START, TEXT_END = b"\xfe", b"\xff"
REPEAT_MARKER = "\x1a"
_REPEATED_WORD_PATTERN = r"(?<!\S)(\S++) (?=\1(?!\S))"
_ALPHABET_SIZE = 256
_CACHE_SIZED_BYTES = 2**17
# N-grams and their scores use about 30x the memory of the text, so blocks are processed in slices.
_SLICE_BYTES = 2**19


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted Kneser-Ney model.

    P(byte | context) = n-gram `share` + context `backoff` * P(byte | shorter context), where
    `share` is the discounted probability. `texts` holds the `fingerprint` of each training text.
    """

    order: int
    shares: DataFrame
    backoffs: DataFrame
    texts: DataFrame


def text_fingerprint() -> Column:
    """Return the hash of `text` used to identify duplicates."""
    return F.xxhash64("text").alias("fingerprint")


def fit_kneser_ney(corpus: DataFrame, order: int = 4) -> KneserNeyModel:
    """Fit the model on distinct `text` values. An empty corpus gives a uniform distribution."""
    if not 2 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 2 to {MAX_ORDER}.")

    def count_ngrams(batch: pa.RecordBatch) -> Columns:
        value_counts = pc.value_counts(_grams(batch, order))
        return {
            "gram": value_counts.field("values"),
            "count": value_counts.field("counts"),
        }

    fingerprint_counts = materialize(corpus.groupBy(text_fingerprint()).count())
    encoded_texts = _deduplicate_texts(
        corpus, fingerprint_counts.filter("count > 1")
    ).select(_encode_repeated_words())
    partial_counts = map_texts(encoded_texts, count_ngrams, "gram bigint, count bigint")
    with small_batches(encoded_texts):
        top_order_counts = materialize(
            partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))
        )
    counts = materialize(
        top_order_counts.withColumn("size", F.lit(order)).unionByName(
            _count_continuations(top_order_counts, order)
        )
    )
    # A context has at most 256 continuations, so window partitions stay small.
    context_window = Window.partitionBy("context")
    total = F.sum("count").over(context_window)
    weights = materialize(
        counts.withColumns(
            {"context": F.shiftright("gram", 8), "discount": _discount(counts, order)}
        ).select(
            "gram",
            "context",
            ((F.col("count") - F.col("discount")) / total).alias("share"),
            (F.sum("discount").over(context_window) / total).alias("backoff"),
        )
    )
    backoffs = weights.groupBy("context").agg(F.min("backoff").alias("backoff"))
    discounted_probs = weights.select("gram", "share")
    return KneserNeyModel(
        order,
        discounted_probs,
        materialize(backoffs),
        fingerprint_counts.select("fingerprint"),
    )


def _deduplicate_texts(rows: DataFrame, duplicate_fingerprints: DataFrame) -> DataFrame:
    """Return the distinct texts, shuffling only those that match `duplicate_fingerprints`."""
    texts = rows.select(text_fingerprint(), "text")
    unique_texts, duplicate_texts = (
        texts.join(F.broadcast(duplicate_fingerprints), "fingerprint", how)
        for how in ("left_anti", "left_semi")
    )
    return unique_texts.select("text").union(duplicate_texts.select("text").distinct())


def _encode_repeated_words() -> Column:
    return F.regexp_replace(
        text_or_empty(), _REPEATED_WORD_PATTERN, REPEAT_MARKER
    ).alias("text")


def _ngram_suffix(size: int) -> Column:
    sentinel_bit = _ALPHABET_SIZE**size
    return F.col("gram") % sentinel_bit + sentinel_bit


def _count_continuations(top_order_ngrams: DataFrame, order: int) -> DataFrame:
    """Count the distinct bytes that precede each lower-order n-gram."""
    suffix_pairs = [
        F.struct(F.lit(size), _ngram_suffix(size), _ngram_suffix(size + 1))
        for size in range(1, order)
    ]
    extensions = top_order_ngrams.select(F.inline(F.array(*suffix_pairs))).toDF(
        "size", "gram", "longer"
    )
    return extensions.distinct().groupBy("size", "gram").count()


def _discount(counts: DataFrame, order: int) -> Column:
    """Return each n-gram's discount, based on its size and its count (1, 2 or 3+)."""
    rare_counts = (
        counts.filter("count <= 4")
        .groupBy("size", F.col("count").alias("times"))
        .count()
    )
    counts_of_counts = {
        (size, k): num_ngrams for size, k, num_ngrams in rare_counts.collect()
    }

    def estimate_discount(size: int, k: int) -> float:
        n_1, n_2, n_k, n_next = (
            counts_of_counts.get((size, n), 0) for n in (1, 2, k, k + 1)
        )
        # The estimate is undefined or degenerate when a count of counts is missing.
        if not n_1 or not n_k:
            return k / 2
        discount = k - (k + 1) * n_1 / (n_1 + 2 * n_2) * n_next / n_k
        return discount if 0 < discount < k else k / 2

    discounts = [
        [estimate_discount(size, k) for k in (1, 2, 3)] for size in range(1, order + 1)
    ]
    return F.lit(discounts)[F.col("size") - 1][
        F.least("count", F.lit(3)).cast("int") - 1
    ]


def gram_probabilities(ngrams: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Return the `probability` of the last byte of each distinct `gram` of the model's order.

    Each order is computed on its own distinct suffixes, so no join key has more than 256 rows.
    """
    suffixes = F.array(*(_ngram_suffix(size) for size in range(1, model.order + 1)))
    top_order_ngrams = ngrams.select("gram").distinct()
    required_ngrams = materialize(
        top_order_ngrams.select(F.explode(suffixes).alias("gram")).distinct()
    )
    probabilities = None
    for size in range(1, model.order + 1):
        current_ngrams = _filter_by_ngram_size(
            required_ngrams, "gram", size
        ).withColumns(
            {"context": F.shiftright("gram", 8), "shorter": _ngram_suffix(size - 1)}
        )
        if probabilities is None:
            current_ngrams = current_ngrams.withColumn(
                "probability", F.lit(1 / _ALPHABET_SIZE)
            )
        else:
            current_ngrams = current_ngrams.join(
                probabilities.withColumnRenamed("gram", "shorter"), "shorter"
            )
        interpolated = F.zeroifnull("share") + F.coalesce(
            "backoff", F.lit(1.0)
        ) * F.col("probability")
        probabilities = (
            current_ngrams.join(
                _filter_by_ngram_size(model.backoffs, "context", size - 1),
                "context",
                "left",
            )
            .join(_filter_by_ngram_size(model.shares, "gram", size), "gram", "left")
            .select("gram", interpolated.alias("probability"))
        )
    return probabilities


def _filter_by_ngram_size(rows: DataFrame, gram: str, size: int) -> DataFrame:
    return rows.filter(
        F.col(gram).between(_ALPHABET_SIZE**size, 2 * _ALPHABET_SIZE**size - 1)
    )


def compute_perplexities(rows: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Replace `text` with `n_symbols` (bytes and repeat markers) and its per-symbol `perplexity`.

    The end-of-text marker is also scored, so perplexity is defined for empty and null texts.
    """
    order = model.order

    def get_distinct_ngrams(batch: pa.RecordBatch) -> Columns:
        chunk_ngrams = [
            pc.unique(_grams(chunk, order)) for chunk in _split_block(batch)
        ]
        return {"gram": pc.unique(pa.chunked_array(chunk_ngrams))}

    def score_block(batch: pa.RecordBatch, probabilities: pa.Table) -> Columns:
        ngrams = probabilities["gram"].combine_chunks()
        neg_log_probs = -np.log(probabilities["probability"].to_numpy())
        nll_sums = []
        for chunk in _split_block(batch):
            indices = pc.index_in(_grams(chunk, order), ngrams).to_numpy()
            nll_sums.append(
                segment_sums(
                    neg_log_probs[indices],
                    lengths_to_offsets(byte_lengths(chunk["text"]) + 1),
                )
            )
        lengths = byte_lengths(batch["text"])
        cross_entropy = np.concatenate(nll_sums) / (lengths + 1)
        return {
            **get_passthrough_columns(batch),
            "n_symbols": lengths,
            "perplexity": np.exp(cross_entropy),
        }

    blocks = TextBlocks(rows.withColumn("text", _encode_repeated_words()))
    with small_batches(rows):
        block_ngrams = materialize(blocks.ask(get_distinct_ngrams, "gram bigint"))
    block_probs = block_ngrams.join(gram_probabilities(block_ngrams, model), "gram")
    scored = blocks.answer(
        block_probs,
        score_block,
        build_output_schema(rows, "n_symbols bigint, perplexity double"),
    )
    scored = materialize(scored.drop("block"))
    blocks.discard()
    return scored


def _split_block(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return sized_batches([block.select(["text"])], _SLICE_BYTES)


def _grams(batch: pa.RecordBatch, order: int) -> pa.ChunkedArray:
    """Return the n-gram ending at each byte of each text, including the end-of-text marker."""
    chunks = []
    for sub_batch in sized_batches([batch.select(["text"])], _CACHE_SIZED_BYTES):
        texts = sub_batch["text"].cast(pa.binary())
        padded = pc.binary_join_element_wise(
            TEXT_START * (order - 1), texts, TEXT_END, b""
        )
        data, text_offsets = text_bytes(padded)
        ngrams = np.ones(len(data) - order + 1, np.int64)
        for offset in range(order):
            ngrams <<= 8
            ngrams |= data[offset : offset + len(ngrams)]
        cross_boundary_idx = text_offsets[1:-1, None] - np.arange(1, order)
        chunks.append(np.delete(ngrams, cross_boundary_idx.ravel()))
    return pa.chunked_array(chunks)
