"""Turn raw documents into token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data folder with the labels and the
benchmark. Every stage but the last preserves the columns of `docs`, including any extra ones. Empty
input produces empty output. Stages key on both ID and content, so rows with null or duplicate IDs
are evaluated independently, and identical rows are treated the same way.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chattide.llm.decontamination import find_contamination
from chattide.llm.kneser_ney import fit_kneser_ney
from chattide.llm.mixing import cyclic_weights, mix_sources
from chattide.llm.quality import classify_quality, sample_trusted_documents
from chattide.llm.queries import SOURCE_WEIGHTS, write_and_list_tokens
from chattide.llm.simhash import group_near_duplicates
from chattide.llm.tables import (
    DOCUMENT_COLUMNS,
    read_corpus_table,
    read_documents,
    read_trusted_ids,
)
from chattide.workspace import materialize

# Maximum size, in 64-bit words, of the broadcast bitmap that marks rejected rows.
_BITMAP_WORDS = 2**20


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no text or are rejected by a model trained on trusted documents."""
    model = fit_kneser_ney(
        sample_trusted_documents(docs, read_trusted_ids(spark, sf_dir))
    )
    return _exclude_rejected_docs(
        docs, classify_quality(_with_row_key_as_doc_id(docs), model).filter("NOT keep")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the lowest ID in each group."""
    groups = group_near_duplicates(
        _with_row_key_as_doc_id(docs), shingle_words=3, max_distance=2
    )
    grouped_by_key = groups.groupBy(
        "doc_id", (F.col("doc_id") == F.col("component_id")).alias("first")
    )
    duplicates = materialize(grouped_by_key.count().filter("NOT first OR count > 1"))
    # The anti-join drops a canonical row along with its exact duplicates, so add one copy back.
    canonical_keys = duplicates.filter("first").select(F.col("doc_id").alias("row"))
    canonical_copies = (
        _flag_candidate_documents(docs, canonical_keys)
        .filter("suspect")
        .join(canonical_keys, "row", "left_semi")
    )
    return _exclude_rejected_docs(docs, duplicates).union(
        canonical_copies.dropDuplicates(["row"]).select("document.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from a benchmark item."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return _exclude_rejected_docs(
        docs,
        find_contamination(_with_row_key_as_doc_id(docs), benchmark).filter(
            "contaminated"
        ),
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting zero or more copies of each document with the same ID."""
    mix = mix_sources(
        _with_row_key_as_doc_id(docs), cyclic_weights(docs, SOURCE_WEIGHTS)
    )
    copy_counts = (
        mix.filter("copies > 0").selectExpr("doc_id AS row", "copies").distinct()
    )
    copy_number = F.explode(F.sequence(F.lit(1), "copies"))
    return (
        _to_keyed_documents(docs)
        .join(copy_counts, "row")
        .withColumn("copy", copy_number)
        .select("document.*")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to the shared folder and return each row's location and checksum."""
    return write_and_list_tokens(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in order, materializing each stage's output to Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _row_key() -> Column:
    """Build a non-null row key from the ID and a content hash. It sorts by ID with nulls last."""
    content_hash = F.xxhash64(
        *(part for name in DOCUMENT_COLUMNS for part in (name, F.isnull(name)))
    )
    return F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", content_hash.alias("content")
    )


def _with_row_key_as_doc_id(docs: DataFrame) -> DataFrame:
    return docs.select(*DOCUMENT_COLUMNS).withColumn("doc_id", _row_key())


def _to_keyed_documents(docs: DataFrame) -> DataFrame:
    """Pair each `row` key with its `document`, nested in a struct to avoid name collisions."""
    return docs.select(_row_key().alias("row"), F.struct("*").alias("document"))


def _flag_candidate_documents(docs: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Return keyed documents with a `suspect` flag for those that may be in `row_keys`.

    Like a Bloom filter, the bitmap can give false positives but no false negatives.
    """
    word_index = F.pmod("row.content", F.lit(_BITMAP_WORDS)).alias("word")
    bit_mask = F.expr("shiftleft(1L, int(shiftrightunsigned(row.content, 58)))")
    bitmap = F.broadcast(
        row_keys.groupBy(word_index).agg(F.bit_or(bit_mask).alias("marks"))
    )
    joined = (
        _to_keyed_documents(docs).select("*", word_index).join(bitmap, "word", "left")
    )
    return joined.withColumn("suspect", F.zeroifnull("marks").bitwiseAND(bit_mask) != 0)


def _exclude_rejected_docs(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join `docs` against `rejected`, shuffling only the candidates flagged by the bitmap.

    A saturated bitmap slows the join but does not change the result.
    """
    rejected_keys = materialize(
        rejected.select(F.col("doc_id").alias("row")).distinct()
    )
    flagged_docs = _flag_candidate_documents(docs, rejected_keys)
    false_positives = flagged_docs.filter("suspect").join(
        rejected_keys, "row", "left_anti"
    )
    return (
        flagged_docs.filter("NOT suspect")
        .unionByName(false_positives)
        .select("document.*")
    )
