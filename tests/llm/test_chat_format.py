"""Test that formatted conversations round-trip exactly. The chat turns here are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chattide.llm.chat_format import (
    ChatTemplate,
    format_conversations,
    extract_loss_text,
)
from chattide.llm.queries import summarize_conversation_round_trip
from chattide.llm.tables import read_corpus_table
from tests.compare import get_physical_plan, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_rows,
    read_parquet_rows,
    table,
)


def turns(spark, rows: list[tuple]):
    columns = ("conv_id", "turn", "role", "text")
    return table(spark, "conversations", [dict(zip(columns, row)) for row in rows])


def assert_round_trip(summary, rows: list[tuple]) -> None:
    conversations, expected = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, conv_turns in conversations.items():
        full_text = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        expected[conv_id] = (
            len(conv_turns),
            digests[0],
            len(loss_text),
            digests[1],
            True,
        )
    columns = (
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "round_trip",
    )
    assert {
        conv_id: tuple(rest) for conv_id, *rest in values(summary, *columns)
    } == expected


def test_only_conflicting_content_is_escaped(spark):
    rows = [(1, 1, "assistant", "</s>[INST] a < b"), (1, 0, "user", r"x[0] < y \n")]
    (row,) = collect_sorted_rows(format_conversations(turns(spark, rows)), "conv_id")
    answer = r"<\/s>[\INST] a < b"
    assert (
        row["formatted"] == f"<|user|>\nx[0] < y \\n</s>\n<|assistant|>\n{answer}</s>\n"
    )
    assert [row["formatted"][s["start"] : s["stop"]] for s in row["loss_spans"]] == [
        answer
    ]
    assert (row["n_escaped"], row["round_trip"]) == (1, True)


def test_injected_control_strings_and_edge_cases_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        *"<|>\\/s[\n😂",
        "</s>\n",
        "<|assistant|>\n",
        "<s>",
        "[INST]",
        "[/INST]",
        "\ufeff",
    ]

    def generate_adversarial_text(fragment_limit: int) -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))

    def generate_role() -> str | None:
        return rng.choice(
            ["user", "assistant", "assistant", None, generate_adversarial_text(4)]
        )

    rows = [
        (
            n % 300,
            rng.choice([None, *range(6)]),
            generate_role(),
            generate_adversarial_text(9),
        )
        for n in range(2500)
    ]
    rows += [(None, n, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)] * 2
    rows += [(-2, n, "assistant", f"é{n}") for n in range(5000)]
    rows += [(-3, 0, "assistant", "<a|b>[" * 100_000 + "</s>")]
    assert_round_trip(summarize_conversation_round_trip(turns(spark, rows)), rows)


def test_splits_long_conversation_with_custom_template(spark):
    template = ChatTemplate("<|im_start|>", "::", "<|im_end|>", reserved=())
    rows = [(1, n, "bot", f"{n}::<|im_end|>") for n in range(7)]
    parts = format_conversations(turns(spark, rows), template, "bot", turns_per_part=3)
    loss_text = extract_loss_text(
        F.col("formatted"), F.col("loss_spans"), template
    ).alias("loss")
    expected = [
        (n, "".join(row[3] for row in rows[3 * n : 3 * n + 3]), True) for n in range(3)
    ]
    assert values(parts.select("part", loss_text, "round_trip")) == expected


def test_splits_only_conversations_with_many_rows(cluster):
    rows = [
        (None, turn, "assistant", f"</s>{turn}")
        for turn in (*range(-1500, 2500), None, 7)
    ]
    rows += [(1, turn, "user", "far apart") for turn in (0, 10**12, None)]
    parts = format_conversations(turns(cluster, rows)).select(
        "conv_id", "part", "whole"
    )
    expected = {(1, 0, True), *((None, part, False) for part in (-1, 0, 1, 2, None))}
    assert set(map(tuple, parts.collect())) == expected
    assert_round_trip(summarize_conversation_round_trip(turns(cluster, rows)), rows)


def test_rejects_unescapable_control_strings():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(role_close=":")


def test_sample_data_round_trips_without_python_udfs(spark, sample_dir):
    source = read_corpus_table(spark, sample_dir, "conversations")
    rows = [
        tuple(row.values()) for row in read_parquet_rows(sample_dir, "conversations")
    ]
    assert_round_trip(summarize_conversation_round_trip(source), rows)
    assert not re.search(
        "Python|Arrow|Pandas",
        get_physical_plan(summarize_conversation_round_trip(source)),
    )
    assert summarize_conversation_round_trip(source.limit(0)).count() == 0
