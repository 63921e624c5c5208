"""Readers for corpus tables, each a Parquet file or directory at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from chattide.sizes import is_underpartitioned

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, which is expected to have at least the columns listed in `SCHEMAS`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning across all cores if there are too few input files."""
    documents = read_corpus_table(spark, data_dir, "documents")
    if is_underpartitioned(documents):
        return documents.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return documents


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `doc_id` of each document labelled high quality and not labelled toxic."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")
