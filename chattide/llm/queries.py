"""Jobs that run each corpus operator on the tables in a data directory, with production settings.

The operators return texts, spans and files. These jobs reduce large outputs to counts and digests,
which are cheap to store and to compare between runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chattide.llm.chat_format import (
    ChatTemplate,
    format_conversations,
    extract_loss_text,
)
from chattide.llm.class_model import fit_class_model, score_documents
from chattide.llm.decontamination import find_contamination
from chattide.llm.kneser_ney import fit_kneser_ney
from chattide.llm.mixing import cyclic_weights, mix_sources
from chattide.llm.pii import fit_detector, redact_personal_data
from chattide.llm.pii_candidates import KINDS
from chattide.llm.pii_examples import generate_synthetic_examples
from chattide.llm.quality import classify_quality, sample_trusted_documents
from chattide.llm.repeats import remove_repeats
from chattide.llm.simhash import group_near_duplicates
from chattide.llm.tables import read_corpus_table, read_documents, read_trusted_ids
from chattide.llm.token_files import read_token_files, write_token_files
from chattide.llm.top_k import quantize, top_inner_products
from chattide.workspace import resolve_output_folder

SOURCE_WEIGHTS = (3, 1, 2)
TOKENIZER_NAME = "word_bpe_49k.json"
END_ID = 2


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts by kind and a digest of the validated ones."""
    detector = fit_detector(generate_synthetic_examples(spark))
    return summarize_spans(
        redact_personal_data(read_documents(spark, data_dir), detector)
    )


def summarize_spans(redactions: DataFrame) -> DataFrame:
    """Serialize spans as `kind:start:stop`, sorted by kind and start, and count validated spans."""

    def serialize_spans(spans: Column) -> Column:
        def to_sortable_entry(span: Column) -> Column:
            text = F.concat_ws(":", span.kind, span.start, span.stop).alias("text")
            return F.struct(
                F.array_position(F.lit(list(KINDS)), span.kind), span.start, text
            )

        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry))["text"], ","
        )

    validated_spans = F.filter("spans", lambda span: span.proven)

    def count_validated(kind: str) -> Column:
        return F.size(F.filter(validated_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    return redactions.select(
        "doc_id",
        *(
            count_validated(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(serialize_spans(validated_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items each document contains with at most 20% of their words changed."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "contaminated",
        F.size("matches").alias("n_items"),
        F.array_min("matches.distance").alias("least_distance"),
        F.array_join("matches.item_id", ",").alias("items"),
    )


def summarize_conversation_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the re-parsed turns and the text selected by the loss mask.

    Long conversations are rendered and parsed in parts. SHA-256 digests of parts cannot be
    combined, so the two strings to be hashed are the only ones reassembled.
    """
    template = ChatTemplate()
    parsed = format_conversations(turns, template).withColumn(
        "turns", template.parse(F.col("formatted"))
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parts = parsed.withColumns(
        {
            "n_turns": F.size("turns"),
            "lines": F.array_join(lines, ""),
            "loss": extract_loss_text(
                F.col("formatted"), F.col("loss_spans"), template
            ),
            "formatted_chars": F.length("formatted"),
        }
    )
    sorted_parts = F.sort_array(
        F.collect_list(F.struct(F.isnull("part"), "part", "lines", "loss"))
    )
    split_conversations = parts.filter("NOT whole").groupBy("conv_id")
    reassembled = split_conversations.agg(
        *(
            F.array_join(sorted_parts[name], "").alias(name)
            for name in ("lines", "loss")
        ),
        *(
            F.sum(name).alias(name)
            for name in ("n_turns", "formatted_chars", "n_escaped")
        ),
        F.bool_and("round_trip").alias("round_trip"),
    )
    return reassembled.union(parts.filter("whole").select(*reassembled.columns)).select(
        "conv_id",
        "n_turns",
        F.sha2("lines", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_escaped",
        "round_trip",
    )


def quality_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on trusted documents and return each document's perplexity and `keep` flag."""
    documents = read_documents(spark, data_dir)
    model = fit_kneser_ney(
        sample_trusted_documents(documents, read_trusted_ids(spark, data_dir))
    )
    return classify_quality(documents, model)


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 50
) -> DataFrame:
    """Return the top five matches for each embedding whose id is a multiple of `query_every`."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return top_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the corpus size."""
    documents = read_documents(spark, data_dir)
    return mix_sources(documents, cyclic_weights(documents, SOURCE_WEIGHTS))


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of at least 200 bytes and summarize each document's removed and kept bytes."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token files and return a per-document manifest."""
    return write_and_list_tokens(
        read_documents(spark, data_dir), output_dir, tokenizer_dir
    )


def write_and_list_tokens(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files and read back each document's offset, length and checksum.

    `output_dir` defaults to a new directory under the shared directory. `tokenizer_dir` defaults to
    the environment variable `TOKENIZER_DIR`.
    """
    spark = documents.sparkSession
    tokens_dir = resolve_output_folder(spark, output_dir, "tokens")
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    write_token_files(documents, tokens_dir, tokenizer_file, END_ID)
    tokenized = read_token_files(spark, tokens_dir)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class model with a 1/7 holdout and return every document's probability under it."""
    documents = read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    scored = score_documents(documents, fit_class_model(documents.filter(~held_out)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), *scored.drop("doc_id").columns
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
