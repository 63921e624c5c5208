"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chattide.llm.batches import (
    Columns,
    lengths_to_offsets,
    get_passthrough_columns,
    build_output_schema,
    map_texts,
    small_batches,
    split_words,
    segment_sums,
    text_bytes,
    text_or_empty,
)
from chattide.llm.hamming import BITS, hamming_links
from chattide.operators.graph import connected_components
from chattide.operators.joins import lookup
from chattide.workspace import materialize

_SEED = 42


def fingerprint_documents(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `doc_id` and a 64-bit SimHash `fingerprint` for each row.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's ASCII-lowercased
    shingles, including duplicates. A text with fewer than `shingle_words` words forms a single
    shingle. Null texts and texts without words have fingerprint 0.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        hashes, offsets = _shingle_hashes(batch["text"], shingle_words)
        hash_bytes = np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8).T)
        fingerprints = np.zeros(batch.num_rows, np.int64)
        for bit in range(BITS):
            bit_counts = segment_sums(hash_bytes[bit // 8] >> bit % 8 & 1, offsets)
            fingerprints |= (2 * bit_counts > np.diff(offsets)).astype(np.int64) << bit
        return {**get_passthrough_columns(batch), "fingerprint": fingerprints}

    texts = documents.select("doc_id", text_or_empty())
    return map_texts(
        texts, fingerprint_batch, build_output_schema(texts, "fingerprint bigint")
    )


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and the near-duplicate group's `component_id` for each row.

    Documents are linked if the Hamming distance of their fingerprints is at most `max_distance`.
    Fingerprints are deduplicated before the search, so a group of exact duplicates costs no more
    than one text. Duplicate rows are preserved and share a component. `component_id` is the
    smallest `doc_id` in the connected component, and is null only if all of its ids are null.
    """
    with small_batches(documents):
        fingerprints = materialize(fingerprint_documents(documents, shingle_words))
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = materialize(
        hamming_links(
            distinct_fingerprints.select("fingerprint"), max_distance
        ).distinct()
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = materialize(
        distinct_fingerprints.join(components, "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = lookup(members, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return lookup(fingerprints, assignments, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all shingle hashes and each text's offsets into it."""
    words, text_offsets = split_words(pc.ascii_lower(texts))
    word_bytes, word_starts = text_bytes(pc.binary_join_element_wise(words, " ", ""))
    word_counts = np.diff(text_offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    shingle_offsets = lengths_to_offsets(shingle_counts)
    start_indices = np.arange(shingle_offsets[-1]) + np.repeat(
        (text_offsets - shingle_offsets)[:-1], shingle_counts
    )
    end_indices = start_indices + np.repeat(
        np.minimum(word_counts, shingle_words), shingle_counts
    )
    data = word_bytes.tobytes()
    spans = zip(word_starts[start_indices].tolist(), word_starts[end_indices].tolist())
    hashes = [xxh64_intdigest(data[start : end - 1], _SEED) for start, end in spans]
    return np.fromiter(hashes, "<u8", len(hashes)), shingle_offsets
