"""Score documents with a class-based bigram model (Brown et al., 1992).

P(word | previous word) = P(class | previous class) * P(word | class). Text is ASCII-lowercased and
split on ASCII whitespace, with one end token per document. Words are identified by a 64-bit hash.
Every word has its own count in a distributed table and, unless it is rare, its own clustering slot.
The vocabulary is therefore never truncated, and no word gets its class through a slot collision.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from chattide.llm.batches import (
    Columns,
    get_passthrough_columns,
    build_output_schema,
    map_texts,
    shuffle_partitions,
    segment_sums,
    text_or_empty,
)
from chattide.llm.blocks import TextBlocks
from chattide.llm.word_classes import (
    BOUNDARY_SLOT,
    RARE_SLOT,
    RUNS_SCHEMA,
    cluster_slots,
    count_pairs,
)
from chattide.workspace import materialize

# Absolute discount subtracted from each word count. Each class redistributes the discounted mass
# uniformly over its words plus one entry for unknown words.
DISCOUNT = 0.75
_END_TOKEN_HASH = np.uint64(xxh3_64_intdigest(b"")).view(np.int64)
_COUNT_BATCH_BYTES = 2**23
_SHARDS_PER_PARTITION = 2


@dataclass(frozen=True)
class ClassModel:
    """A fitted model: vocabulary counts (`word`, `count`) and small per-slot and per-class arrays.

    `frequent` holds the sorted hashes of the words that have a dedicated slot.
    """

    counts: DataFrame
    frequent: np.ndarray
    class_of: np.ndarray
    transitions: np.ndarray
    class_words: np.ndarray


def fit_class_model(
    training_df: DataFrame, classes: int = 32, sweeps: int = 3, min_count: int = 20
) -> ClassModel:
    """Count the unigrams and bigrams in `text` and cluster the words into classes.

    The exchange algorithm runs `sweeps` passes, each of which may reassign every word once. Words
    seen fewer than `min_count` times share a separate class, since overfitting their few contexts
    would lower held-out likelihood. The model is independent of row order and partitioning.
    """
    if not 3 <= classes <= 256:
        raise ValueError("There can be 3 to 256 classes.")
    texts_df = training_df.select(text_or_empty())
    num_shards = _SHARDS_PER_PARTITION * shuffle_partitions(texts_df)

    def count_words(batch: pa.RecordBatch) -> Columns:
        word_hashes, token_ids, _ = _tokenize(batch["text"])
        return {"word": word_hashes, "count": np.bincount(token_ids)}

    def count_slot_pairs(batch: pa.RecordBatch) -> Columns:
        word_hashes, token_ids, _ = _tokenize(batch["text"])
        return count_pairs(
            lookup_slots(word_hashes, broadcast_hashes.value)[token_ids], num_shards
        )

    batch_counts_df = map_texts(
        texts_df, count_words, "word bigint, count bigint", _COUNT_BATCH_BYTES
    )
    counts_df = materialize(
        batch_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    frequent_df = counts_df.filter(
        (F.col("count") >= min_count) & (F.col("word") != int(_END_TOKEN_HASH))
    )
    frequent_hashes, frequencies = (
        column.to_numpy() for column in frequent_df.toArrow().sort_by("word").columns
    )
    broadcast_hashes = texts_df.sparkSession.sparkContext.broadcast(frequent_hashes)
    bigrams_df = map_texts(texts_df, count_slot_pairs, RUNS_SCHEMA, _COUNT_BATCH_BYTES)
    slot_to_class, transitions = cluster_slots(bigrams_df, frequencies, classes, sweeps)
    broadcast_hashes.destroy()
    words_per_class = _count_words_per_class(counts_df.count(), slot_to_class, classes)
    return ClassModel(
        counts_df, frequent_hashes, slot_to_class, transitions, words_per_class
    )


def _count_words_per_class(
    vocab_size: int, slot_to_class: np.ndarray, classes: int
) -> np.ndarray:
    counts = np.bincount(slot_to_class[RARE_SLOT + 1 :], minlength=classes)
    counts[BOUNDARY_SLOT] = min(vocab_size, 1)
    counts[RARE_SLOT] = vocab_size - counts.sum()
    return counts


def score_documents(documents_df: DataFrame, model: ClassModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score`, `score` and
    `perplexity` for each document.

    `score` is the log10 probability of the text. `base_score` is a baseline from an add-one
    smoothed unigram model with the same counts. Null or empty text is scored as a single end token.
    Both scores are always finite, even if the model was trained on an empty corpus.
    """
    broadcast_hashes = documents_df.sparkSession.sparkContext.broadcast(model.frequent)
    broadcast_classes = documents_df.sparkSession.sparkContext.broadcast(model.class_of)
    tokens_per_class = model.transitions.sum(axis=1)
    train_tokens = int(tokens_per_class.sum())
    vocab_size = int(model.class_words.sum())
    log_transition = np.log10(
        (model.transitions + 1) / (tokens_per_class[:, None] + len(tokens_per_class))
    )
    words_per_class = model.class_words
    pseudocounts = np.where(
        words_per_class > 0, DISCOUNT * words_per_class / (words_per_class + 1), 1
    )

    def extract_distinct_words(batch: pa.RecordBatch) -> Columns:
        word_hashes, _, _ = _tokenize(batch["text"])
        return {"word": word_hashes, "place": np.arange(len(word_hashes))}

    def score_batch(batch: pa.RecordBatch, known_words: pa.Table) -> Columns:
        word_hashes, token_ids, bounds = _tokenize(batch["text"])
        counts = np.zeros(len(word_hashes), np.int64)
        counts[known_words["place"].to_numpy()] = known_words["count"].to_numpy()
        classes = broadcast_classes.value[
            lookup_slots(word_hashes, broadcast_hashes.value)
        ]
        smoothed_counts = np.maximum(counts - DISCOUNT, 0) + pseudocounts[classes]
        emission = smoothed_counts / np.maximum(tokens_per_class, 1)[classes]
        log_emission = np.where(classes == BOUNDARY_SLOT, 0, np.log10(emission))
        log_unigram = np.log10((counts + 1) / (train_tokens + vocab_size + 1))
        token_classes = classes[token_ids]
        scores = segment_sums(
            log_transition[np.roll(token_classes, 1), token_classes]
            + log_emission[token_ids],
            bounds,
        )
        return {
            **get_passthrough_columns(batch),
            "n_tokens": np.diff(bounds),
            "n_known": segment_sums((counts > 0)[token_ids], bounds),
            "train_tokens": np.full(batch.num_rows, train_tokens),
            "base_score": segment_sums(log_unigram[token_ids], bounds),
            "score": scores,
            "perplexity": 10 ** (-scores / np.diff(bounds)),
        }

    texts_df = documents_df.select("doc_id", text_or_empty())
    blocks = TextBlocks(texts_df)
    known_words_df = blocks.ask(extract_distinct_words, "word bigint, place int").join(
        model.counts, "word"
    )
    count_fields = "n_tokens bigint, n_known bigint, train_tokens bigint"
    schema = build_output_schema(
        texts_df, f"{count_fields}, base_score double, score double, perplexity double"
    )
    return blocks.answer(known_words_df.drop("word"), score_batch, schema).drop("block")


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the 64-bit hash identifying each word. The empty string represents the end token."""
    hashes = map(
        xxh3_64_intdigest, words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    return np.fromiter(hashes, np.uint64, len(words)).view(np.int64)


def lookup_slots(hashes: np.ndarray, frequent_hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to slots. Words in the sorted `frequent_hashes` get a dedicated slot."""
    indices = np.searchsorted(frequent_hashes, hashes)
    is_frequent = indices < len(frequent_hashes)
    is_frequent[is_frequent] = (
        frequent_hashes[indices[is_frequent]] == hashes[is_frequent]
    )
    return np.select(
        [hashes == _END_TOKEN_HASH, is_frequent],
        [BOUNDARY_SLOT, RARE_SLOT + 1 + indices],
        RARE_SLOT,
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word hashes, each token's index into them, and per-text token offsets."""
    # Append a space and trim leading whitespace so each text splits into its words plus one "".
    padded_texts = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(texts, " ", "")
    )
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(padded_texts))
    encoded = tokens.flatten().dictionary_encode()
    return (
        hash_words(encoded.dictionary),
        encoded.indices.to_numpy(),
        tokens.offsets.to_numpy(),
    )
