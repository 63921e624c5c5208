"""Test that task memory usage stays bounded regardless of partition size."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattide.llm import batches, kneser_ney, token_files
from chattide.llm.decontamination import find_contamination
from chattide.llm.mixing import cyclic_weights, mix_sources
from chattide.llm.queries import END_ID, TOKENIZER_NAME
from chattide.llm.simhash import group_near_duplicates
from chattide.llm.tokenizing import TextEncoder
from tests.llm.corpus import generate_random_text, table

TEXT_COUNT = 1200
ARROW_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def corpus(spark) -> DataFrame:
    """Return about 7 MB of synthetic text in a single partition."""
    text = F.concat_ws(" ", F.lit(generate_random_text(random.Random(1), 900)), "id")
    ids = spark.range(TEXT_COUNT, numPartitions=1)
    return ids.withColumn("text", text).selectExpr(
        "id AS doc_id", "text", "hex(id % 3) AS source"
    )


@pytest.fixture
def refuse_large_transfers(monkeypatch) -> None:
    """Fail any task that receives an Arrow batch larger than twice BATCH_BYTES."""
    rebatch = batches.sized_batches
    max_bytes = 2 * batches.BATCH_BYTES

    def check_batch_size(batch: pa.RecordBatch) -> pa.RecordBatch:
        if batch.nbytes > max_bytes:
            raise MemoryError(f"{batch.nbytes} bytes came at once.")
        return batch

    for module in (batches, token_files):
        monkeypatch.setattr(
            module,
            "sized_batches",
            lambda batch_iter, n: rebatch(map(check_batch_size, batch_iter), n),
        )


@pytest.mark.usefixtures("refuse_large_transfers")
@pytest.mark.parametrize(
    "step", ["quality", "near_dedup", "decontamination", "mixing", "tokens"]
)
def test_python_workers_receive_small_arrow_batches(
    spark, corpus, tokenizer_dir, tmp_path, step
):
    benchmark = table(
        spark, "benchmark", [{"item_id": 1, "text": "a made up question"}]
    )

    def round_trip_token_files() -> DataFrame:
        output_dir = str(tmp_path / "tokens")
        tokenizer_path = f"{tokenizer_dir}/{TOKENIZER_NAME}"
        token_files.write_token_files(
            corpus, output_dir, tokenizer_path, END_ID, parts=1
        )
        return token_files.read_token_files(spark, output_dir)

    steps = {
        "quality": lambda: kneser_ney.compute_perplexities(
            corpus, kneser_ney.fit_kneser_ney(corpus)
        ),
        "near_dedup": lambda: group_near_duplicates(corpus),
        "decontamination": lambda: find_contamination(corpus, benchmark),
        "mixing": lambda: mix_sources(corpus, cyclic_weights(corpus, [1])),
        "tokens": round_trip_token_files,
    }
    assert steps[step]().count() == TEXT_COUNT
    assert spark.conf.get(ARROW_MAX_BATCH_BYTES_KEY, None) is None


def test_small_batches_preserves_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(ARROW_MAX_BATCH_BYTES_KEY, "4096")
    with batches.small_batches(session.range(1)):
        assert session.conf.get(ARROW_MAX_BATCH_BYTES_KEY) == "4096"


def test_scoring_does_not_materialize_all_ngrams_in_a_block(corpus, monkeypatch):
    tail_df = corpus.filter(F.col("doc_id") >= TEXT_COUNT - 3)
    model = kneser_ney.fit_kneser_ney(tail_df)
    original_grams = kneser_ney._grams

    def extract_ngrams_with_limit(batch: pa.RecordBatch, order: int) -> pa.ChunkedArray:
        ngrams = original_grams(batch, order)
        if ngrams.nbytes > 2**23:
            raise MemoryError(f"{ngrams.nbytes} bytes of grams were made at once.")
        return ngrams

    monkeypatch.setattr(kneser_ney, "_grams", extract_ngrams_with_limit)
    scored = sorted(kneser_ney.compute_perplexities(corpus, model).collect())
    assert len(scored) == TEXT_COUNT
    assert scored[-3:] == sorted(
        kneser_ney.compute_perplexities(tail_df, model).collect()
    )


def test_cache_miss_does_not_copy_word_cache(tokenizer_dir):
    encoder = TextEncoder(
        Path(tokenizer_dir, TOKENIZER_NAME).read_text(encoding="utf-8")
    )
    pool = pa.default_memory_pool()
    baseline_bytes = pool.bytes_allocated()
    encoder.encode(pa.array([f"{number:040}" for number in range(10_000)]))
    cache_bytes = pool.bytes_allocated() - baseline_bytes
    total_bytes_before = pool.total_bytes_allocated()
    encoder.encode(pa.array(["another"]))
    assert pool.total_bytes_allocated() - total_bytes_before < cache_bytes / 4
