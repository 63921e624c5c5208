"""Test that each pipeline stage is applied to the output of the previous stage."""

import random
from collections import Counter

from chattide.llm.tables import DOCUMENT_COLUMNS
from chattide.workspace import materialize
from corpus_pipeline import STAGES, run
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    generate_random_text,
    collect_sorted_rows,
    table,
    write_corpus,
)


def test_injected_bad_records_are_removed_at_the_expected_stage(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text = generate_random_text(rng, 30)

    def make_document(doc_id: int | None, text: str | None) -> dict:
        return {
            "doc_id": doc_id,
            "text": text,
            "source": rng.choice(["a", "b", "c", None]),
        }

    # Different texts must remain separate documents even if their IDs are null or duplicated.
    clean = [
        make_document(n, generate_random_text(rng, 300))
        for n in (*range(40), 39, None, None)
    ]
    clean.append(make_document(50, generate_random_text(rng, 40_000)))
    low_quality = [
        make_document(60, "$$$ ".join(benchmark_text.upper().split())),
        make_document(61, None),
        make_document(62, ""),
    ]
    duplicates = [
        make_document(70, clean[3]["text"]),
        make_document(71, clean[-1]["text"] + " the"),
        clean[5],
    ]
    contaminated = [
        make_document(
            80,
            f"{generate_random_text(rng, 200)} {benchmark_text.replace(' ', ' the ', 2)}",
        )
    ]
    data_dir = write_corpus(
        tmp_path,
        labels=[{"doc_id": n, "quality": 1} for n in range(30)]
        + [{"doc_id": 60, "quality": 0}],
        benchmark=[{"item_id": 1, "text": benchmark_text}],
    )

    docs = table(spark, "documents", clean + low_quality + duplicates + contaminated)
    outputs = {}
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        outputs[name] = collect_sorted_rows(docs)
        assert (
            docs.columns == [*DOCUMENT_COLUMNS, *CONFLICTING_COLUMN_NAMES]
            or name == "tokens"
        )

    def count_records(rows: list[dict]) -> Counter:
        return Counter((row["doc_id"], row["text"], row["source"]) for row in rows)

    assert count_records(outputs["quality"]) == count_records(
        clean + duplicates + contaminated
    )
    assert count_records(outputs["near_dedup"]) == count_records(clean + contaminated)
    assert count_records(outputs["decontamination"]) == count_records(clean)
    mixed_counts = count_records(outputs["mixing"])
    assert (
        mixed_counts.keys() <= count_records(clean).keys()
        and max(mixed_counts.values()) == 2
    )
    assert [row["doc_id"] for row in outputs["tokens"]] == [
        row["doc_id"] for row in outputs["mixing"]
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run(spark, write_corpus(tmp_path)).count() == 0
