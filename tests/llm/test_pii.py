"""Test PII detection and redaction. All addresses, numbers and keys are synthetic test data."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from chattide.llm.pii import find_min_cost_threshold, fit_detector, redact_personal_data
from chattide.llm.pii_candidates import find_candidate_spans
from chattide.llm.pii_examples import generate_synthetic_examples
from chattide.llm.queries import summarize_spans
from chattide.llm.tables import read_corpus_table
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_rows,
    read_parquet_rows,
    table,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": ("[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_synthetic_examples(spark))


def assert_valid_spans(report, texts: list[str | None]) -> list[set[str]]:
    """Check rule-based spans against the reference and return the model's extra spans per text."""
    model_spans = []
    for row, text in zip(collect_sorted_rows(report), texts, strict=True):
        rule_spans = []
        for kind, (pattern, is_valid) in REFERENCE_RULES.items():
            matches = [m for m in re.finditer(pattern, text or "") if is_valid(m[0])]
            rule_spans += [f"{kind}:{m.start()}:{m.end()}" for m in matches]
            assert row[f"n_{kind}"] == len(matches), text
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(rule_spans).encode()).hexdigest()
        ), text
        reported_spans = [span for span in row["spans"].split(",") if span]
        assert [span for span in reported_spans if span in rule_spans] == rule_spans
        model_spans.append(set(reported_spans) - set(rule_spans))
    return model_spans


def test_rule_based_spans_match_reference(spark, detector):
    rng = random.Random(1)
    fragments = [
        *"a@.+- ()019😂\n",
        "b@c.d",
        "1.2.",
        "255",
        "256",
        "0007.",
        "4111 1111 1111 1111",
    ]
    fragments += ["+1 (555) 010-9999", "10.0.0.1", "378282246310005"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    texts += [*EDGE_CASE_TEXTS, "a@b.c_d@e.f", "999.1.1.1.1", "1.1.1.1 " * 3000]
    redacted_df = redact_personal_data(documents(spark, texts), detector)
    assert_valid_spans(summarize_spans(redacted_df), texts)


def test_long_repetitive_input_does_not_overflow_or_hang(spark, detector):
    runs = [
        "a" * 200_000,
        "1" * 200_000,
        "1 " * 50_000,
        "x@y" + ".z" * 50_000,
        "+1" + "-" * 50_000,
    ]
    corpus = documents(spark, [f"{run}\nto: me@here.example" for run in runs])
    actual = collect_sorted_rows(redact_personal_data(corpus, detector))
    assert all(row["redacted"].endswith("to: [EMAIL]") for row in actual)


def test_detector_uses_format_and_context(spark, detector):
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    redactions = {
        "\ufeffé😂 ann@mail.example, 10.0.0.1.": "\ufeffé😂 [EMAIL], [IP].",
        "Reach me at (555) 010-4477 tonight": "Reach me at [PHONE] tonight",
        "+1 (555) 010-4477": "[PHONE]",
        "My SSN is 078-05-1120.": "My SSN is [NATIONAL_ID].",
        "ann [at] mail [dot] example wrote": "[EMAIL] wrote",
        f'token = "{key}"': 'token = "[SECRET]"',
        "card no. 1234 5678 9012 3456 expires": "card no. [CARD] expires",
        "from 2001:db8:85a3:0:0:8a2e:370:7334": "from [IP]",
        "pay to DE89370400440532013000 now": "pay to [IBAN] now",
        "+49 30 1234567@fax.example!": "[PHONE]!",
    }
    non_pii_texts = [
        f"commit {key}",
        "order 1234 5678 9012 3456",
        "on 2024-05-17 at 12:30:45",
    ]
    non_pii_texts += [
        "version 300.1.2.3",
        "it cost 1.250.000 in 1998-2003",
        "ISBN 978-3-16-148410-1",
    ]
    redactions |= {text: text for text in non_pii_texts} | {None: "", "": ""}
    actual = collect_sorted_rows(
        redact_personal_data(documents(spark, list(redactions)), detector)
    )
    assert [row["redacted"] for row in actual] == list(redactions.values())


def test_detects_spans_in_text_without_digits_or_at_signs(spark, detector):
    # The key and email addresses are synthetic test data.
    redactions = {'token = "qHzKwpRtYvBnLmXcDfGsJaWe"': 'token = "[SECRET]"'}
    for obfuscated_at in ("[At]", "[aT]", "(At)", "(aT)"):
        redactions[f"ann {obfuscated_at} mail [dot] example"] = "[EMAIL]"
    corpus = documents(spark, list(redactions))
    candidates = collect_sorted_rows(
        corpus.select(
            "doc_id", find_candidate_spans(F.col("text"))["kind"].alias("kinds")
        )
    )
    assert [row["kinds"] for row in candidates] == [["secret"]] + [["email"]] * 4
    actual = collect_sorted_rows(redact_personal_data(corpus, detector))
    assert [row["redacted"] for row in actual] == list(redactions.values())


def test_recall_and_precision_on_held_out_examples(spark, detector):
    held_out = generate_synthetic_examples(spark, 7500).toArrow().to_pylist()[6000:]
    predictions = collect_sorted_rows(
        redact_personal_data(documents(spark, [r["text"] for r in held_out]), detector)
    )
    expected, actual = (
        {
            (n, span["start"], span["stop"])
            for n, row in enumerate(rows)
            for span in row["spans"]
        }
        for rows in (held_out, predictions)
    )
    assert len(expected & actual) >= 0.9 * len(expected) and len(
        expected & actual
    ) >= 0.9 * len(actual)


def test_threshold_trades_off_false_negatives_and_false_positives():
    score_label_counts = [(0.1, 0, 50), (0.3, 0, 3), (0.3, 1, 2), (0.9, 1, 50)]
    assert find_min_cost_threshold(score_label_counts, miss_cost=1) == 0.5
    assert find_min_cost_threshold(score_label_counts, miss_cost=2) == pytest.approx(
        0.2
    )
    assert find_min_cost_threshold([], miss_cost=2) == 0.5


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, detector):
    corpus = table(
        spark, "documents", [{"doc_id": n, "text": "a@b.c"} for n in (1, 1, None)]
    )
    actual = collect_sorted_rows(redact_personal_data(corpus, detector))
    assert [(row["doc_id"], len(row["spans"])) for row in actual] == [
        (1, 1),
        (1, 1),
        (None, 1),
    ]
    assert redact_personal_data(corpus.limit(0), detector).count() == 0


def test_redacts_sample_data_without_shuffles_or_python_udfs(
    spark, sample_dir, detector
):
    corpus = read_corpus_table(spark, sample_dir, "documents")
    report = summarize_spans(redact_personal_data(corpus, detector))
    assert not re.search("Exchange|Python|Arrow|Pandas", get_physical_plan(report))
    texts = [row["text"] for row in read_parquet_rows(sample_dir, "documents")]
    secret_matches = [re.finditer('(?<=token = ")[0-9a-f]{40}', text) for text in texts]
    expected = [
        {f"secret:{m.start()}:{m.end()}" for m in matches} for matches in secret_matches
    ]
    assert any(expected) and assert_valid_spans(report, texts) == expected
